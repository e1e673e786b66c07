"""Test the REST source with synthetic responses and records, without network connections."""

import io
import json
import time
import urllib.error
import urllib.request
from email.message import Message
from itertools import count
from urllib.response import addinfourl

import pytest

from tests.builders import write_data_dir, api_response
from tests.comparison import connect, values
from tillstar.plans.jobs import ingest_rest_api
from tillstar.quality.jobs import validate_posts, validate_users
from tillstar.quality.quarantine import get_quarantine_table
from tillstar.sources.http import RetryPolicy, call, build_endpoint_requests, http_get
from tillstar.sources.jobs import rest_fetch_outcomes, scan_rest_json
from tillstar.sources.rest import (
    build_configured_requests,
    get_failed_fetches_table,
    summarize_fetches,
    land_responses,
)
from tillstar.storage.tables import Load

REQUEST = {"fetch_id": 1, "endpoint": "/users", "url": "https://service.example/users"}
USER = {"id": 1, "name": "Ana", "username": "ana", "email": "ana@shop.example"}


@pytest.fixture
def service(monkeypatch):
    """Return a function that mocks HTTP responses and returns a log of requests and sleeps."""
    events = []

    def mock_responses(*responses):
        response_iter = iter(responses)

        def urlopen(url, timeout):
            events.append(f"call within {timeout}")
            status = next(response_iter)
            body = io.BytesIO("[é]".encode())
            if isinstance(status, Exception):
                raise status
            if status >= 400:
                raise urllib.error.HTTPError(url, status, "refused", Message(), body)
            return addinfourl(body, Message(), url, status)

        monkeypatch.setattr(urllib.request, "urlopen", urlopen)
        monkeypatch.setattr(
            time, "sleep", lambda delay: delay and events.append(f"wait {delay}")
        )
        return events

    return mock_responses


def test_failures_are_retried_with_backoff(service):
    events = service(500, TimeoutError(), 200)
    attempts = call(REQUEST, RetryPolicy(), http_get)
    actual = [(row["attempt"], row["http_status"], row["body"]) for row in attempts]
    assert actual == [(1, 500, "[é]"), (2, None, None), (3, 200, "[é]")]
    assert events == [
        "call within 30",
        "wait 2",
        "call within 30",
        "wait 4",
        "call within 30",
    ]


@pytest.mark.parametrize("script, used", [((200, 200), 1), ((204, 503, 404, 200), 3)])
def test_retries_stop_on_success_or_max_attempts(service, script, used):
    service(*script)
    assert len(call(REQUEST, RetryPolicy(), http_get)) == used


def test_slow_response_body_times_out(service, monkeypatch):
    service(200)
    with monkeypatch.context() as patch, pytest.raises(TimeoutError):
        patch.setattr(time, "monotonic", count(0, 31).__next__)
        http_get(REQUEST["url"], 1, 30)


def test_executors_fetch_and_land_each_endpoint_once(spark, tmp_path):
    (tmp_path / "users").write_text(json.dumps([USER, USER]))
    requests_df = build_endpoint_requests(
        spark, tmp_path.as_uri() + "/", ["/users", "/missing"]
    )
    policy = RetryPolicy(delay_seconds=0)
    load = Load()
    target = str(tmp_path / "target")
    landed_df = land_responses(requests_df, target, load, policy)
    expected = [("/missing", "failed", 3, 0), ("/users", "ok", 1, 2)]
    columns = ("endpoint", "outcome", "attempts_used", "record_count")
    assert values(summarize_fetches(landed_df, policy), *columns) == expected

    (tmp_path / "users").write_text("[]")
    assert values(land_responses(requests_df, target, load, policy)) == values(
        landed_df
    )


def test_retry_policy_is_configurable(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path, api_responses=[api_response(1, "/users", [USER], attempt=4)]
    )
    columns = ("outcome", "attempts_used", "wait_seconds")
    assert values(rest_fetch_outcomes(spark, data_dir), *columns) == [("failed", 3, 6)]
    custom_policy = RetryPolicy(max_attempts=5, delay_seconds=10)
    assert values(rest_fetch_outcomes(spark, data_dir, custom_policy), *columns) == [
        ("ok", 4, 60)
    ]


def test_json_types_are_validated_and_invalid_records_quarantined(spark, tmp_path):
    valid_cases = [
        {"id": "2"},
        {"id": 3.0},
        {"id": 1e18},
        {"id": -4, "phone": None, "extra": {"a": 1}},
    ]
    invalid_cases = [
        {"id": 2.5},
        {"id": 1e19},
        {"id": None, "name": 5},
        {"website": []},
    ]
    records = [USER | overrides for overrides in valid_cases + invalid_cases]
    data_dir = write_data_dir(
        tmp_path, api_responses=[api_response(7, "/users", records)]
    )
    valid_df = validate_users(spark, data_dir, data_dir)
    assert values(valid_df, "item_no", "user_id") == [
        (1, 2),
        (2, 3),
        (3, 10**18),
        (4, -4),
    ]
    quarantine_df = get_quarantine_table(spark, data_dir).read()
    assert values(
        quarantine_df.selectExpr("source_file", "row_id", "record['id']", "reasons")
    ) == [
        ("/users#7", 5, "2.5", [("id", "wrong_type")]),
        ("/users#7", 6, "1.0E19", [("id", "wrong_type")]),
        ("/users#7", 7, "null", [("id", "missing"), ("name", "wrong_type")]),
        ("/users#7", 8, "1", [("website", "wrong_type")]),
    ]


def test_field_name_is_used_only_when_alias_is_absent(spark, tmp_path):
    post = {"id": 1, "title": "", "body": "", "user_id": 5}
    records = [post, post | {"userId": 6}, post | {"userId": None}]
    data_dir = write_data_dir(
        tmp_path, api_responses=[api_response(1, "/posts", records)]
    )
    assert values(validate_posts(spark, data_dir), "item_no", "user_id") == [
        (1, 5),
        (2, 6),
    ]


def test_scanned_records_match_stdlib_json_parser(spark, odd_sample):
    success_sql = """SELECT DISTINCT ON (endpoint, fetch_id) endpoint, fetch_id, body
        FROM api_responses WHERE http_status = 200 AND attempt BETWEEN 1 AND 3
        ORDER BY attempt, response_id"""
    expected = {}
    for endpoint, fetch_id, body in connect(odd_sample).execute(success_sql).fetchall():
        try:
            records = json.loads(body or "")
        except ValueError:
            continue
        if type(records) is list and all(type(record) is dict for record in records):
            expected |= {
                (endpoint, fetch_id, i): item for i, item in enumerate(records, start=1)
            }
    scanned = scan_rest_json(spark, odd_sample).collect()
    assert len(scanned) == len(expected)
    assert {row[:3]: json.loads(row.record) for row in scanned} == expected


def test_accepts_large_values_deep_nesting_and_duplicate_keys(
    spark, tmp_path, configure
):
    configure({"spark.sql.variant.allowDuplicateKeys": "false"})
    template = '[{"id":1,"userId":1,"title":"","body":"%s","x":%s}]'
    extras = ["1" * 1200, '{"k":1,"k":2}', "[" * 1500 + "]" * 1500]
    bodies = [
        template % ("b" * 21_000_000, 0),
        *(template % ("b", extra) for extra in extras),
    ]
    responses = [
        api_response(fetch_id, "/posts", body) for fetch_id, body in enumerate(bodies)
    ]
    posts_df = validate_posts(spark, write_data_dir(tmp_path, api_responses=responses))
    lengths = values(posts_df.selectExpr("fetch_id", "length(body)"))
    assert lengths == [(0, 21_000_000), (1, 1), (2, 1), (3, 1)]


def test_trailing_content_and_invalid_responses_are_recorded_as_failed_fetches(
    spark, tmp_path
):
    suffixes = [',"page":2', ',"closed":true} junk', ",[{}]", "]}", '],"x":[[]', " 1"]
    reasons = dict.fromkeys(
        ["[{}]" + suffix for suffix in suffixes], "not_an_array_of_objects"
    )
    reasons |= {
        "[{},1]": "not_an_array_of_objects",
        '{"a":1}': "not_an_array",
        " ": "empty_body",
    }
    responses = [
        api_response(fetch_id, "/hours", body) for fetch_id, body in enumerate(reasons)
    ]
    responses += [
        api_response(50, "/hours", "[{}]", http_status=500),
        api_response(51, "/hours", " [ ]\n"),
    ]
    report_df = ingest_rest_api(
        spark, write_data_dir(tmp_path, api_responses=responses), str(tmp_path)
    )
    assert values(report_df, "failed_fetches", "records_read") == [(1, 0)]
    failures = values(
        get_failed_fetches_table(spark, str(tmp_path)).read(), "fetch_id", "reason"
    )
    assert failures == [*enumerate(reasons.values()), (50, "no_answer")]


def test_api_url_and_endpoints_are_read_from_spark_conf(spark, configure):
    assert build_configured_requests(spark) is None
    configure({"spark.tillstar.api.url": "https://service.example/"})
    assert build_configured_requests(spark).count() == 3
    configure({"spark.tillstar.api.endpoints": "/a, /b"})
    urls = [url for (url,) in values(build_configured_requests(spark), "url")]
    assert urls == ["https://service.example/a", "https://service.example/b"]
