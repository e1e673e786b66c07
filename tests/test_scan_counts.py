"""Check how many times load jobs scan their inputs, using Spark's event log.

Event logging must be enabled at session startup, so the jobs run in a separate process.
"""

import json
import multiprocessing
import re
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tillstar.datasets import table_path
from tillstar.plans.jobs import ingest_rest_api
from tillstar.quality.feeds import FEEDS
from tillstar.session import build_session, changed_settings
from tillstar.warehouse.jobs import incremental_load, load_warehouse

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
}
JOBS = {incremental_load: {}, ingest_rest_api: {}, load_warehouse: LARGE_TABLE_CONF}


def run_logged(folder: Path) -> None:
    conf = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": folder.as_uri(),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.shuffle.partitions": "4",
    }
    with build_session("local[4]", conf) as spark:
        for job, overrides in JOBS.items():
            with changed_settings(spark, overrides):
                job(spark, str(folder / job.__name__)).collect()


@pytest.fixture(scope="module")
def scans(small_sample, tmp_path_factory) -> Counter:
    """Return the scan count (rows read / table row count) for each job and table."""
    folder = tmp_path_factory.mktemp("events")
    for job in JOBS:
        (folder / job.__name__).symlink_to(small_sample)
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        pool.submit(run_logged, folder).result()

    scan_by_accumulator_id = {}
    scan_counts = Counter()
    for event in map(json.loads, next(folder.glob("local-*")).read_text().splitlines()):
        nodes = [event["sparkPlanInfo"]] if "sparkPlanInfo" in event else []
        for node in nodes:
            nodes += node["children"]
            if match := re.search(
                r"(\w+)/(\w+)\.parquet", node["metadata"].get("Location", "")
            ):
                rows_metric = next(
                    metric
                    for metric in node["metrics"]
                    if metric["name"] == "number of output rows"
                )
                scan_by_accumulator_id[rows_metric["accumulatorId"]] = match.groups()
        for accumulator in event.get("Stage Info", {}).get("Accumulables", []):
            if accumulator["ID"] in scan_by_accumulator_id:
                job, table = scan_by_accumulator_id[accumulator["ID"]]
                # Scanning a copy of a stored table also reads its appended rows, so cap at 1.
                row_count = pq.read_metadata(table_path(small_sample, table)).num_rows
                scan_counts[job, table] += min(int(accumulator["Value"]) / row_count, 1)
    return scan_counts


def test_feeds_are_scanned_once_across_all_batches(scans):
    assert [scans["incremental_load", feed.table] for feed in FEEDS] == [1, 1, 1, 1]


def test_api_responses_are_scanned_once(scans):
    assert scans["ingest_rest_api", "api_responses"] == 1


def test_large_load_and_report_scan_facts_at_most_four_times(scans):
    assert 1 <= scans["load_warehouse", "dw_fact"] <= 4
