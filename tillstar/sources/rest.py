"""Land raw REST API responses and parse them into records."""

import uuid
from http import HTTPStatus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.datasets import SCHEMAS
from tillstar.quality.api import RESOURCES
from tillstar.sources.http import (
    RetryPolicy,
    Transport,
    build_endpoint_requests,
    fetch,
    http_get,
)
from tillstar.storage import files
from tillstar.storage.tables import Load, Table

# With the parser's default string and number limits, one long value would fail a whole response.
# The parser is recursive, so nesting depth stays capped to avoid a stack overflow.
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "fault",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": "2000",
}


def build_configured_requests(spark: SparkSession) -> DataFrame | None:
    """The requests for the service at the session's `spark.tillstar.api.url`, if that is set.

    `spark.tillstar.api.endpoints` lists its paths with commas; by default, those with a schema.
    """
    url = spark.conf.get("spark.tillstar.api.url", None)
    default_endpoints = ",".join(resource.endpoint for resource in RESOURCES)
    endpoints = spark.conf.get("spark.tillstar.api.endpoints", default_endpoints).split(
        ","
    )
    return (
        build_endpoint_requests(spark, url, [path.strip() for path in endpoints])
        if url
        else None
    )


def land_responses(
    requests_df: DataFrame,
    target: str,
    load: Load,
    policy: RetryPolicy = RetryPolicy(),
    transport: Transport = http_get,
) -> DataFrame:
    """Run the requests once, then write every raw response under `target` and read it back."""
    table = Table(
        requests_df.sparkSession,
        files.join(target, "responses"),
        SCHEMAS["api_responses"],
    )
    table.write(fetch(requests_df, policy, transport), load)
    return table.read_loads([load.name])


def get_failed_fetches_table(spark: SparkSession, target: str) -> Table:
    """Return the table of fetches with no usable response and their reasons, kept for retrying."""
    schema = "fetch_id bigint, endpoint string, loaded_at timestamp_ntz, reason string"
    return Table(spark, files.join(target, "failed_fetches"), schema, sparse=True)


def parse_responses(responses_df: DataFrame, policy: RetryPolicy) -> DataFrame:
    """Return one row per fetch with its successful `attempt` and parsed `records`.

    Uses the first HTTP 200 response within the policy's attempt limit; `attempt` is null if there
    is none. `records` is null unless the body is a JSON array containing only objects. When it is
    null, `reason` explains why.

    JSON allows duplicate keys, but Spark only accepts them with a session config. This function
    enables that config and leaves it on, because the result is evaluated lazily.
    """
    responses_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    within_limit = F.col("attempt").between(1, policy.max_attempts)
    is_success = within_limit & (F.col("http_status") == HTTPStatus.OK.value)
    sort_key = F.when(is_success, F.struct("attempt", "response_id"))
    fetches_df = responses_df.groupBy("fetch_id", "endpoint").agg(
        F.min_by("attempt", sort_key).alias("attempt"),
        F.min_by("body", sort_key).alias("body"),
    )
    reason = (
        F.when(F.isnotnull("records"), None)
        .when(F.isnull("attempt"), "no_answer")
        .when(F.col("body").rlike(r"\A\s*\["), "not_an_array_of_objects")
        .when(F.col("body").rlike(r"\S"), "not_an_array")
        .otherwise("empty_body")
    )
    parsed_df = _parse_body(fetches_df, F.col("body"))
    return parsed_df.select(
        "fetch_id", "endpoint", "attempt", "records", reason.alias("reason")
    )


def summarize_fetches(
    responses_df: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return each fetch's outcome, attempt count, total backoff time and record count."""
    attempts = F.coalesce("attempt", F.lit(policy.max_attempts))
    outcome = F.when(F.isnull("attempt"), "failed").when(
        F.isnull("records"), "unusable"
    )
    return parse_responses(responses_df, policy).select(
        "fetch_id",
        "endpoint",
        outcome.otherwise("ok").alias("outcome"),
        attempts.alias("attempts_used"),
        ((attempts * (attempts - 1) / 2).cast("int") * policy.delay_seconds).alias(
            "wait_seconds"
        ),
        F.coalesce(F.array_size("records"), F.lit(0))
        .cast("bigint")
        .alias("record_count"),
    )


def extract_records(
    responses_df: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return one row per `record`, with its endpoint, fetch ID and 1-based `item_no`."""
    return explode_records(parse_responses(responses_df, policy))


def explode_records(fetches_df: DataFrame) -> DataFrame:
    """Explode the output of `parse_responses` into one row per record, as in `extract_records`."""
    # With a non-outer explode, the optimizer would infer a filter that parses each body again.
    items = F.posexplode_outer("records").alias("place", "record")
    exploded_df = fetches_df.select("fetch_id", "endpoint", items)
    return exploded_df.filter("place IS NOT NULL").selectExpr(
        "endpoint", "fetch_id", "place + 1 AS item_no", "record"
    )


def _parse_body(fetches_df: DataFrame, body: Column) -> DataFrame:
    """Parse `body` into `records`, keeping values as variants to distinguish 7 from "7".

    Spark ignores trailing text after a JSON value. To detect it, the body is wrapped in an envelope
    and must be followed directly by a sentinel. The sentinel is random so that a body cannot spoof
    it or reopen the envelope.
    """
    sentinel = f"seal_{uuid.uuid4().hex}"
    envelope = F.concat(
        F.lit(f'{{"{sentinel}":['), body, F.lit(f',[{{"{sentinel}":0}}]]}}')
    )
    schema = f"{sentinel} array<array<map<string,variant>>>, fault string"
    records, trailer = (F.get(f"parsed.{sentinel}", index) for index in (0, 1))
    is_well_formed = F.isnull("parsed.fault") & F.map_contains_key(
        F.get(trailer, 0), sentinel
    )
    parsed_df = fetches_df.withColumn(
        "parsed", F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)
    )
    return parsed_df.withColumn(
        "records", F.when(is_well_formed & F.forall(records, F.isnotnull), records)
    )
