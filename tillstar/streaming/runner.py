"""The file source, trigger and exactly-once sink shared by all streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstar.datasets import SCHEMAS
from tillstar.session import changed_settings
from tillstar.storage.scratch import materialize, scratch_scope
from tillstar.storage.tables import Load

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint, trigger and state store settings for a streaming query.

    With a trigger `interval` such as "1 minute", the query runs until stopped. Without one, it
    processes the files available at startup and then terminates.

    State is stored on disk. `state_partitions` overrides the session's shuffle partition count for
    the query; each partition writes a few files per micro-batch. It cannot be changed once the
    checkpoint exists.
    """

    checkpoint: str
    interval: str | None = None
    max_files_per_batch: int | None = None
    state_partitions: int | None = None

    def partitions(self, spark: SparkSession) -> int:
        return self.state_partitions or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )


def read_file_stream(
    spark: SparkSession, source_path: str, table_name: str, settings: StreamSettings
) -> DataFrame:
    """Stream Parquet files from `source_path` using the declared schema of `table_name`."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if settings.max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", settings.max_files_per_batch)
    return reader.parquet(source_path)


def start_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, Load], None],
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to `write_batch`, with a load name that is stable across replays.

    Tables skip committed loads, which turns Spark's at-least-once delivery into exactly-once. Each
    batch is materialized first. This commits the stream's state even if `write_batch` is a no-op,
    and lets it read the batch repeatedly and plan joins using the batch's actual size.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark):
            write_batch(
                materialize(batch_df, spark), Load(f"stream-{query_id}-{batch_id}")
            )

    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    shuffle_conf = {"spark.sql.shuffle.partitions": str(settings.partitions(spark))}
    # A streaming query copies the session configuration when it starts.
    with changed_settings(spark, shuffle_conf | _ROCKSDB_STATE_SETTINGS):
        return writer.option("checkpointLocation", settings.checkpoint).start()
