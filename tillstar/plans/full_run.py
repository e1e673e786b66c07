"""End-to-end ETL: sources, staging files, normalized tables, staging tables and star schema."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.datasets import SCHEMAS
from tillstar.normalized.store import NormalizedStore
from tillstar.operators.concurrency import run_concurrently
from tillstar.plans import catalog
from tillstar.plans.audit import RunAudit
from tillstar.plans.ingest import (
    SOURCE_ERRORS,
    IngestResult,
    ingest_api,
    ingest_csv,
    ingest_queries,
    write_run_summary,
)
from tillstar.plans.settings import RunSettings
from tillstar.quality.feeds import FEEDS, FEEDS_WITH_UNIT_PRICE
from tillstar.sources.http import build_endpoint_requests
from tillstar.sources.rest import land_responses
from tillstar.storage.tables import Load
from tillstar.warehouse.loader import load_delivery
from tillstar.warehouse.star import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """The ingestion result or error for each source type, and the tables the run loaded."""

    sources: dict[str, IngestResult]
    failures: dict[str, Exception]
    summary: DataFrame
    normalized: NormalizedStore
    warehouse: Warehouse
    load: Load

    def audit(self) -> DataFrame:
        """Read this run's rows from the audit table."""
        run_audit = RunAudit(self.warehouse.spark, self.warehouse.path)
        return run_audit.counts.read_loads([self.load.name])

    def lacks_input(self) -> bool:
        """Return whether an entire source failed or an input file was skipped."""
        has_skipped_files = (
            "csv" in self.sources and not self.sources["csv"].problems.isEmpty()
        )
        return bool(self.failures) or has_skipped_files

    def inventory(self) -> DataFrame:
        """Return the row count and control total of every persisted sales table."""
        return catalog.inventory(self.warehouse.spark, self.warehouse.path)


def run_etl(
    spark: SparkSession, settings: RunSettings, load: Load | None = None
) -> RunResult:
    """Ingest all sources and load the sales data into the normalized tables and the star schema.

    A failed source is reported without stopping the others. An interrupted run is safe to retry:
    no normalized or star schema rows are lost or duplicated. The same holds for staged rows if the
    retry uses the same `load`.
    """
    load = load or Load()
    sources, failures = ingest_all_sources(spark, settings, load)
    valid_dfs = dict(sources["csv"].valid) if "csv" in sources else {}
    if "api" in sources:
        valid_dfs["comments"] = sources["api"].valid["comments"]
    normalized = catalog.get_normalized_store(spark, settings.target)
    warehouse = Warehouse(spark, settings.target, settings.calendar)
    staging_dfs = (
        valid_dfs if settings.derive_unit_price else _zero_unit_prices(valid_dfs)
    )
    try:
        summary, *_ = run_concurrently(
            spark,
            partial(write_run_summary, spark, sources, settings.target),
            _make_timed_step("normalised tables", normalized.load, valid_dfs, load),
            _make_timed_step(
                "star",
                load_delivery,
                warehouse,
                staging_dfs,
                load,
                strict=settings.strict,
            ),
        )
    finally:
        # Audit every run that staged its rows, even if the star schema load then rejects them.
        if load.name in warehouse.staging.deliveries():
            RunAudit(spark, settings.target).record(
                load, sources, failures, warehouse.staging
            )
    return RunResult(sources, failures, summary, normalized, warehouse, load)


def ingest_all_sources(
    spark: SparkSession, settings: RunSettings, load: Load
) -> tuple[dict[str, IngestResult], dict[str, Exception]]:
    """Ingest the configured sources concurrently and return results and errors by source type."""
    target, steps = settings.target, {}
    if settings.csv_folder:
        folder = settings.csv_folder
        routes = settings.csv_routes
        feeds = FEEDS_WITH_UNIT_PRICE if settings.delivered_unit_price else FEEDS
        steps["csv"] = _make_timed_step(
            "CSV files", ingest_csv, spark, folder, target, load, routes, feeds
        )
    if settings.query_folder:
        run_query = (
            partial(settings.database.query, spark) if settings.database else spark.sql
        )
        steps["sql"] = _make_timed_step(
            "queries", ingest_queries, spark, settings.query_folder, target, run_query
        )
    if settings.api_responses or settings.api_base_url:
        steps["api"] = _make_timed_step(
            "REST service", _ingest_rest_source, spark, settings, load
        )
    sources, failures = {}, {}

    def try_ingest(kind: str) -> None:
        try:
            sources[kind] = steps[kind]()
        except SOURCE_ERRORS as error:
            log.error("going on without the %s source: %s", kind, error)
            failures[kind] = error

    run_concurrently(spark, *(partial(try_ingest, kind) for kind in steps))
    return sources, failures


def _make_timed_step(
    label: str, step: Callable, *args: object, **kwargs: object
) -> Callable:
    """Return a callable that runs `step` with the given arguments and logs its duration."""

    def run_timed() -> object:
        start = time.monotonic()
        result = step(*args, **kwargs)
        log.info("%s: done in %.1f s", label, time.monotonic() - start)
        return result

    return run_timed


def _ingest_rest_source(
    spark: SparkSession, settings: RunSettings, load: Load
) -> IngestResult:
    if settings.api_responses:
        responses_df = spark.read.schema(SCHEMAS["api_responses"]).parquet(
            settings.api_responses
        )
    else:
        requests_df = build_endpoint_requests(
            spark, settings.api_base_url, settings.api_endpoints
        )
        responses_df = land_responses(
            requests_df, settings.target, load, settings.retry
        )
    return ingest_api(responses_df, settings.target, load, settings.retry)


def _zero_unit_prices(valid_dfs: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        entity: (
            df.withColumn("unit_price", F.lit("0.00"))
            if entity == "order_lines"
            else df
        )
        for entity, df in valid_dfs.items()
    }
