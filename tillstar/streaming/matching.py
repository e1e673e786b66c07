"""Stream-stream interval join of order lines and orders.

Spark's built-in stream-stream join drops rows behind the watermark and cannot be repartitioned
once started, so rows are buffered in tables instead. Each micro-batch is joined to the buffered
rows within the join window, and its hot order keys get the same skew handling as in a batch join.
"""

from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.calendar import seconds_since_year_one
from tillstar.operators.concurrency import run_concurrently
from tillstar.operators.frames import (
    cast_to_schema,
    empty_frame,
    local_frame,
    union_all,
)
from tillstar.operators.joins import (
    HotKeys,
    skew_join,
    lookup_join,
    prune_by_keys_if_large,
)
from tillstar.quality.feeds import ORDER_LINES, ORDERS, Feed
from tillstar.quality.rules import all_rules_pass
from tillstar.storage import files
from tillstar.storage.tables import Load, Table
from tillstar.streaming.runner import StreamSettings, read_file_stream, start_stream

_SECONDS_PER_DAY = 86_400


class Period(NamedTuple):
    """An inclusive time range, in whole seconds since year 1."""

    first: int
    last: int

    def widened(self, seconds: int) -> "Period":
        return Period(self.first - seconds, self.last + seconds)


class StreamIncrement(NamedTuple):
    """One stream's rows in a micro-batch, their time range, and the previous max event time."""

    rows: DataFrame
    period: Period | None
    clock_before: int

    @property
    def clock(self) -> int:
        return (
            max(self.clock_before, self.period.last)
            if self.period
            else self.clock_before
        )


class StreamBuffer:
    """The valid rows of one stream, stored as Parquet partitioned by day.

    A replayed micro-batch appends its rows again. They are deduplicated on read, so `row_id` must
    be unique within a micro-batch.
    """

    def __init__(self, spark: SparkSession, path: str, payload_schema: str):
        self.spark = spark
        self.path = path
        self._schema = (
            f"row_id bigint, order_id bigint, moment decimal(18,6), {payload_schema}"
        )

    def add(self, df: DataFrame, load: Load) -> StreamIncrement:
        """Append a micro-batch. Rows with a null `row_id` only advance event time."""
        df = cast_to_schema(df, self._schema).filter("moment IS NOT NULL")
        previous_max_time = self.clock(without=load)
        period = None
        min_time, max_time = df.agg(
            F.floor(F.min("moment")), F.ceil(F.max("moment"))
        ).first()
        if min_time is not None:
            period = Period(int(min_time), int(max_time))
            day = F.floor(F.floor("moment") / _SECONDS_PER_DAY)
            output_df = df.withColumns(
                {"load": F.lit(load.name), "day": day.cast("bigint")}
            )
            output_df.hint("rebalance", "day").write.parquet(
                self.path, "append", partitionBy="day"
            )
        return StreamIncrement(
            df.filter("row_id IS NOT NULL"), period, previous_max_time
        )

    def within(self, period: Period, without: Load | None = None) -> DataFrame:
        """Read the rows in `period`, without listing or opening files in other day partitions."""
        first_day, last_day = (second // _SECONDS_PER_DAY for second in period)
        df = self._read(
            [day for day in self._days() if first_day <= day <= last_day], without
        )
        predicate = F.isnotnull("row_id") & F.col("moment").between(*period)
        return df.filter(predicate).distinct().drop("load")

    def clock(self, without: Load | None = None) -> int:
        """Return the max event time, reading older days only if newer ones are fully excluded."""
        days, num_days = self._days(), 1
        while days:
            [max_time] = (
                self._read(days[-num_days:], without)
                .agg(F.ceil(F.max("moment")))
                .first()
            )
            if max_time is not None:
                return int(max_time)
            days, num_days = days[:-num_days], 2 * num_days
        return 0

    def _days(self) -> list[int]:
        return files.list_partition_values(self.spark, self.path, "day")

    def _read(self, days: list[int], without: Load | None) -> DataFrame:
        schema = f"{self._schema}, load string"
        if not days:
            return empty_frame(self.spark, schema)
        # Given the root path, Spark would list the files of every partition before pruning.
        partition_paths = (
            files.literal(files.join(self.path, f"day={day}")) for day in days
        )
        df = self.spark.read.schema(schema).parquet(*partition_paths)
        return df.filter(F.col("load") != without.name) if without else df


class OrderLineMatcher:
    """Joins each valid line to the rows of its order received within `join_window` of it.

    Once both streams have advanced `allowed_lateness` past a line's join window, an unmatched line
    is emitted without an order. Rows that old are expired: a later micro-batch reads them only if
    it contains an equally old row. Such late rows are matched normally, and a late order
    supersedes the unmatched results for its lines.
    """

    SCHEMA = """line_row_id bigint, order_row_id bigint, order_id bigint, customer_id bigint,
        total_price decimal(18,2), lag_seconds bigint"""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lines_path: str,
        orders_path: str,
        join_window: timedelta = timedelta(days=7),
        allowed_lateness: timedelta = timedelta(hours=1),
    ):
        self.spark = spark
        self.lines = StreamBuffer(
            spark, files.join(path, "lines"), "total_price decimal(18,2)"
        )
        self.orders = StreamBuffer(
            spark, files.join(path, "orders"), "customer_id bigint"
        )
        self._reports = Table(spark, files.join(path, "reports"), self.SCHEMA)
        self._inboxes = {ORDER_LINES: lines_path, ORDERS: orders_path}
        self._reach = int(join_window.total_seconds())
        self._patience = int((join_window + allowed_lateness).total_seconds())

    def follow(self, settings: StreamSettings) -> StreamingQuery:
        stream_df = union_all(self._events(feed, settings) for feed in self._inboxes)
        return start_stream(stream_df, self._advance, settings)

    def read(self) -> DataFrame:
        """Return all matches so far, plus the lines that expired without a match."""
        results_df = self._reports.read()
        matched_df = results_df.filter("order_row_id IS NOT NULL")
        unmatched_df = results_df.filter("order_row_id IS NULL").join(
            matched_df, "line_row_id", "anti"
        )
        return matched_df.unionByName(unmatched_df)

    def close_until(self, cutoff: datetime) -> None:
        """Signal that no more matches are expected for rows received up to `cutoff`.

        Event time advances only with new rows, so the last lines would otherwise never expire.
        This writes a heartbeat row containing only a timestamp to both source directories.
        """
        heartbeat_time = cutoff + timedelta(seconds=self._patience + 1)
        heartbeat_df = local_frame(
            self.spark, [(heartbeat_time,)], "received_at timestamp_ntz"
        )
        for source_path in self._inboxes.values():
            heartbeat_df.write.mode("append").parquet(source_path)

    def _events(self, feed: Feed, settings: StreamSettings) -> DataFrame:
        raw_df = read_file_stream(self.spark, self._inboxes[feed], feed.table, settings)
        events_df = feed.parse(raw_df).filter(
            all_rules_pass(feed.rules()) | F.isnull("row_id")
        )
        return events_df.select(
            F.lit(feed.entity).alias("entity"),
            "row_id",
            seconds_since_year_one("received_at").alias("moment"),
            *(F.expr(field.value).alias(field.name) for field in feed.fields),
        )

    def _advance(self, batch_df: DataFrame, load: Load) -> None:
        is_line = F.col("entity") == ORDER_LINES.entity
        lines, orders = run_concurrently(
            self.spark,
            partial(self.lines.add, batch_df.filter(is_line), load),
            partial(self.orders.add, batch_df.filter(~is_line), load),
        )
        results = [
            empty_frame(self.spark, self.SCHEMA),
            self._run_out(lines, orders, load),
        ]
        if lines.period:
            candidate_orders = self.orders.within(lines.period.widened(self._reach))
            results.append(self._pairs(lines.rows, candidate_orders))
        if orders.period:
            buffered_lines = self.lines.within(
                orders.period.widened(self._reach), without=load
            )
            results.append(self._pairs(buffered_lines, orders.rows))
        self._reports.write(union_all(results), load)

    def _run_out(
        self, lines: StreamIncrement, orders: StreamIncrement, load: Load
    ) -> DataFrame:
        """Return the unmatched lines that expired in this micro-batch or arrived expired."""
        previous_watermark = (
            min(lines.clock_before, orders.clock_before) - self._patience
        )
        watermark = min(lines.clock, orders.clock) - self._patience
        buffered_lines = self.lines.within(
            Period(previous_watermark, watermark), without=load
        )
        expired_lines = buffered_lines.union(lines.rows).filter(
            F.col("moment") < watermark
        )
        min_time = min(
            previous_watermark, lines.period.first if lines.period else watermark
        )
        lookup_period = Period(min_time, watermark).widened(self._reach)
        return self._unmatched(expired_lines, self.orders.within(lookup_period))

    def _unmatched(self, lines: DataFrame, orders: DataFrame) -> DataFrame:
        """Return the lines with no order row in their join window, avoiding a many-to-many join.

        Order rows are grouped into time buckets as long as the join window. If any row in a bucket
        is within a line's window, so is the earliest or the latest. Two timestamps per bucket are
        therefore enough, regardless of how many rows the order has.
        """
        event_time = F.col("moment")
        bucket = event_time - event_time % self._reach if self._reach else event_time
        bounds = F.array_distinct(F.array(F.min(event_time), F.max(event_time))).alias(
            "ends"
        )
        bucket_bounds = orders.groupBy("order_id", bucket).agg(bounds)
        order_times = bucket_bounds.groupBy("order_id").agg(
            F.flatten(F.collect_list("ends")).alias("moments")
        )
        joined_df = lookup_join(lines, order_times, ["order_id"], "row_id", "left")
        has_match = F.exists(
            "moments", lambda ordered_at: F.abs(event_time - ordered_at) <= self._reach
        )
        unmatched_df = joined_df.filter(~has_match.eqNullSafe(True)).drop("moments")
        return unmatched_df.withColumnRenamed("row_id", "line_row_id")

    def _pairs(self, lines: DataFrame, orders: DataFrame) -> DataFrame:
        lines = lines.withColumnRenamed("row_id", "line_row_id")
        orders = prune_by_keys_if_large(orders, lines, "order_id")
        orders = orders.withColumnsRenamed(
            {"row_id": "order_row_id", "moment": "ordered_at"}
        )
        line_hot_keys = HotKeys(lines, ["order_id"], ["line_row_id"])
        order_hot_keys = HotKeys(orders, ["order_id"], ["order_row_id"])
        joined_df = skew_join(lines, orders, line_hot_keys, "inner", order_hot_keys)
        lag = F.col("moment") - F.col("ordered_at")
        return joined_df.filter(F.abs(lag) <= self._reach).withColumn(
            "lag_seconds", lag.cast("bigint")
        )
