"""Summary tables maintained by streaming jobs.

Neither stream has a watermark, so late data is always counted. State still stays small: one row
per day and category, or per day and source file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.calendar import DEFAULT_CALENDAR, Calendar
from tillstar.operators.concurrency import run_concurrently
from tillstar.quality.feeds import ORDER_LINES
from tillstar.quality.quarantine import get_quarantine_table
from tillstar.quality.rules import all_rules_pass
from tillstar.storage import files
from tillstar.storage.tables import Load, SnapshotTable, Table
from tillstar.streaming.runner import StreamSettings, read_file_stream, start_stream


class DailyRevenue:
    """Line count, units and revenue per day and category, updated as facts are loaded."""

    SCHEMA = """calendar_date date, category_key bigint, line_count bigint, units bigint,
        revenue decimal(22,2)"""
    KEY = ("calendar_date", "category_key")

    def __init__(
        self, spark: SparkSession, path: str, calendar: Calendar = DEFAULT_CALENDAR
    ):
        self.table = SnapshotTable(spark, path, self.SCHEMA)
        self._calendar = calendar

    def follow(self, source_path: str, settings: StreamSettings) -> StreamingQuery:
        facts = read_file_stream(self.table.spark, source_path, "dw_fact", settings)
        daily_totals = (
            self._calendar.describe(facts)
            .groupBy(*self.KEY)
            .agg(
                F.count("*").alias("line_count"),
                F.sum("quantity").alias("units"),
                F.sum("line_total").alias("revenue"),
            )
        )
        return start_stream(daily_totals, self._upsert, settings, output_mode="update")

    def _upsert(self, updates_df: DataFrame, load: Load) -> None:
        unchanged_df = self.table.read().join(updates_df, list(self.KEY), "anti")
        self.table.write(unchanged_df.unionByName(updates_df), load)


class FeedQualityMonitor:
    """Splits incoming order lines into clean and quarantined rows, and tracks the reject rate."""

    SCHEMA = (
        "window_start date, source_file string, rows_read bigint, rows_invalid bigint"
    )
    KEY = ("window_start", "source_file")

    def __init__(self, spark: SparkSession, path: str, window_days: int = 7):
        self.spark = spark
        self.clean = Table(spark, files.join(path, "clean"), ORDER_LINES.schema)
        self.quarantine = get_quarantine_table(spark, path)
        self._windows = SnapshotTable(spark, files.join(path, "windows"), self.SCHEMA)
        self._window_days = window_days

    def follow(self, source_path: str, settings: StreamSettings) -> StreamingQuery:
        stream_df = read_file_stream(
            self.spark, source_path, ORDER_LINES.table, settings
        )
        return start_stream(stream_df, self._write, settings)

    def reject_rates(self) -> DataFrame:
        """Return the reject rate per source file, over sliding windows starting each midnight."""
        return self._windows.read().withColumn(
            "reject_rate", F.expr("rows_invalid / rows_read")
        )

    def _write(self, raw_df: DataFrame, load: Load) -> None:
        valid_df, invalid_df = ORDER_LINES.validate(raw_df)
        run_concurrently(
            self.spark,
            lambda: self.clean.write(valid_df, load),
            lambda: self.quarantine.write(invalid_df, load),
            lambda: self._windows.write(self._add_to_windows(raw_df), load),
        )

    def _add_to_windows(self, raw_df: DataFrame) -> DataFrame:
        """Add a batch to the window counts, pre-aggregating by day to avoid exploding raw rows."""
        parsed_df = ORDER_LINES.parse(raw_df).withColumn(
            "day", F.col("received_at").cast("date")
        )
        daily_counts = parsed_df.groupBy("day", "source_file").agg(
            F.count("*").alias("rows_read"),
            F.count_if(~all_rules_pass(ORDER_LINES.rules())).alias("rows_invalid"),
        )
        exploded_df = daily_counts.selectExpr(
            "*", f"explode(sequence(0, {self._window_days - 1})) AS back"
        )
        new_counts = exploded_df.withColumn("window_start", F.date_sub("day", "back"))
        stored_counts = self._windows.read()
        grouped = stored_counts.unionByName(
            new_counts.select(*stored_counts.columns)
        ).groupBy(*self.KEY)
        return grouped.agg(
            *(F.sum(name).alias(name) for name in ("rows_read", "rows_invalid"))
        )
