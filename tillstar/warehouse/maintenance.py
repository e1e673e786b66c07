"""Fact table maintenance: late-arriving data recovery, deduplication and monthly summaries."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.calendar import DEFAULT_CALENDAR, Calendar
from tillstar.functions.money import sum_stored_amount, total
from tillstar.functions.text import fold
from tillstar.operators.frames import first_per_key
from tillstar.operators.joins import HotKeys, skew_join
from tillstar.storage.scratch import materialize
from tillstar.storage.tables import Load, SnapshotTable, Table
from tillstar.warehouse.facts import FACT_NATURAL_KEY, FactMatcher, append_facts
from tillstar.warehouse.star import Warehouse

MONTHLY_SUMMARY_SCHEMA = """year int, month int, category_key bigint, line_count bigint,
    units bigint, revenue decimal(22,2), last_loaded_at timestamp_ntz"""


def recover_lines(warehouse: Warehouse, load: Load) -> DataFrame:
    """Backfill staged lines rejected because their order or dimensions came in another delivery.

    Each order and product pair without a fact is retried once, matching its first line and the
    order's first row against the current dimensions. Pending deliveries are left for their own
    run. Returns the recovered lines, each with its `cause`.
    """
    staged = warehouse.staging.feed_rows(warehouse.staging.processed_deliveries())
    star = warehouse.star()
    lines = first_per_key(staged["order_lines"], ["order_id", "product_id"], "row_id")
    orders = first_per_key(staged["orders"], ["order_id"], "row_id")
    matched = FactMatcher(orders, star).match(lines, star.facts)
    recovered = materialize(matched.filter("reason IS NULL"))
    append_facts(warehouse, recovered, load)
    is_cross_batch = F.col("batch_id") != F.col("order_batch_id")
    return recovered.withColumn(
        "cause",
        F.when(is_cross_batch, "order_in_other_batch").otherwise("late_dimension"),
    )


class DeduplicationResult(NamedTuple):
    kept: DataFrame
    removed: DataFrame
    report: DataFrame


def deduplicate_facts(facts: DataFrame) -> DeduplicationResult:
    """Keep the oldest fact per order and product, and report the totals overstated by duplicates.

    Only the three key columns are shuffled to find duplicates. If there are few duplicates, the
    full rows are then filtered without a shuffle.
    """
    key_counts = facts.groupBy(*FACT_NATURAL_KEY).agg(
        F.min("fact_key").alias("kept_fact_key"), F.count("*").alias("copies")
    )
    duplicate_keys = materialize(key_counts.filter("copies > 1").drop("copies"))
    duplicates = materialize(
        skew_join(facts, duplicate_keys, HotKeys(facts, FACT_NATURAL_KEY, ["fact_key"]))
    )
    is_redundant = F.col("fact_key") != F.col("kept_fact_key")
    payload = F.struct(
        "customer_key", "date_key", "quantity", "line_total", fold("order_status")
    )
    report = duplicates.groupBy(*FACT_NATURAL_KEY, "kept_fact_key").agg(
        F.count_if(is_redundant).alias("removed_lines"),
        total(F.when(is_redundant, F.col("line_total"))).alias("removed_revenue"),
        (F.min(payload) != F.max(payload)).alias("conflicting"),
    )
    removed = duplicates.filter(is_redundant)
    return DeduplicationResult(facts.join(removed, "fact_key", "anti"), removed, report)


def clean_facts(facts: SnapshotTable, archive: Table) -> DataFrame:
    """Move duplicate rows from `facts` to `archive` and return the deduplication report.

    The archive is written first, under a deterministic load name, so a failure and restart can
    neither lose a fact nor archive it twice.
    """
    load = Load(f"cleanup-{len(facts.loads()) + 1}")
    deduplicated, removed, report = deduplicate_facts(facts.read())
    archive.write(removed, load)
    facts.write(deduplicated, load)
    return report


class MonthlySummary:
    """Sales per month and category, updated incrementally without rescanning old facts."""

    def __init__(
        self, spark: SparkSession, path: str, calendar: Calendar = DEFAULT_CALENDAR
    ):
        self.table = SnapshotTable(spark, path, MONTHLY_SUMMARY_SCHEMA)
        self._calendar = calendar

    def merge(self, facts: DataFrame, load: Load) -> None:
        """Merge one load's facts, including late-arriving ones. Repeating a load is a no-op."""
        daily = facts.groupBy("date_key", "category_key").agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            sum_stored_amount("line_total").alias("revenue"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        existing = self.table.read()
        combined = existing.unionByName(
            self._calendar.describe(daily).select(*existing.columns)
        )
        merged = combined.groupBy("year", "month", "category_key").agg(
            *(F.sum(name).alias(name) for name in ("line_count", "units", "revenue")),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
        self.table.write(merged, load)
