"""Streaming job that tracks the current status of every order."""

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.text import fold
from tillstar.operators.frames import last_per_key
from tillstar.operators.joins import prune_by_keys_if_large
from tillstar.operators.ordered import with_window_measures, previous_non_null
from tillstar.quality.feeds import ORDERS
from tillstar.storage import files
from tillstar.storage.tables import Load, SnapshotTable, Table
from tillstar.streaming.runner import StreamSettings, read_file_stream, start_stream


class OrderStatusTracker:
    """Tracks order status from rows that arrive in `row_id` order.

    Orders never expire, so the state is kept in a table rather than the streaming state store.
    Each micro-batch appends the new state of the affected orders to a changelog and rewrites
    nothing. Every `fold_every` micro-batches, the changelog is compacted into a snapshot with one
    row per order, so reading the current state never scans the full history.
    """

    SCHEMA = """order_id bigint, first_status string, current_status string, rows_seen bigint,
        status_changes bigint, updated_at timestamp_ntz, row_id bigint"""

    def __init__(self, spark: SparkSession, path: str, fold_every: int = 64):
        self.changes = Table(spark, path, self.SCHEMA)
        self._folded = SnapshotTable(spark, files.join(path, "folded"), self.SCHEMA)
        self._fold_every = fold_every

    def follow(self, source_path: str, settings: StreamSettings) -> StreamingQuery:
        orders = ORDERS.valid(
            read_file_stream(self.changes.spark, source_path, ORDERS.table, settings)
        )
        # Map each row to the initial state of a single-row order.
        states = orders.withColumn("status", fold("status")).selectExpr(
            "order_id",
            "status AS first_status",
            "status AS current_status",
            "1L AS rows_seen",
            "0L AS status_changes",
            "received_at AS updated_at",
            "row_id",
        )
        return start_stream(states, self._advance, settings)

    def current(self) -> DataFrame:
        return _get_latest_states(self._states()).drop("row_id")

    def _advance(self, batch_df: DataFrame, load: Load) -> None:
        if not self.changes.has(load):
            self.changes.write(self._new_states(batch_df), load)
        if len(self._unfolded()) >= self._fold_every:
            self._folded.write(_get_latest_states(self._states()), load)

    def _unfolded(self) -> list[str]:
        """List the uncompacted changelog loads. A snapshot is named after its last included load."""
        snapshots = self._folded.loads()
        return list(
            takewhile(
                lambda name: name not in snapshots, reversed(self.changes.loads())
            )
        )

    def _states(self) -> DataFrame:
        return self.changes.read_loads(self._unfolded()).union(self._folded.read())

    def _new_states(self, batch_df: DataFrame) -> DataFrame:
        candidate_states = prune_by_keys_if_large(self._states(), batch_df, "order_id")
        previous_states = _get_latest_states(candidate_states).join(
            batch_df.select("order_id").distinct(), "order_id", "semi"
        )
        with_previous_status = with_window_measures(
            previous_states.unionByName(batch_df),
            ["order_id"],
            ["row_id"],
            before=previous_non_null(F.col("current_status")),
        )
        change_count = F.sum("status_changes") + F.count_if(
            F.col("before") != F.col("first_status")
        )
        return with_previous_status.groupBy("order_id").agg(
            F.min_by("first_status", "row_id").alias("first_status"),
            F.max_by("current_status", "row_id").alias("current_status"),
            F.sum("rows_seen").alias("rows_seen"),
            change_count.alias("status_changes"),
            F.max_by("updated_at", "row_id").alias("updated_at"),
            F.max("row_id").alias("row_id"),
        )


def _get_latest_states(states: DataFrame) -> DataFrame:
    return last_per_key(states, ["order_id"], "rows_seen")
