"""Size checks based on optimizer statistics. None of them triggers a Spark job."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.session import get_java_class

_SMALL_TASK_FRACTION = 1 / 16
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Above this limit, tracking shuffle blocks costs more than letting tasks spill.
_MAX_SHUFFLE_PARTITIONS = 50_000


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether `rows` is within the session's broadcast threshold."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= _get_broadcast_threshold(rows.sparkSession)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the tables that `rows` is computed from."""
    inputs = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(inputs.apply(index).stats().sizeInBytes()) for index in range(inputs.size())
    )


def fits_single_partition(rows: DataFrame) -> bool:
    """Return whether the total input of `rows` is within the advisory shuffle partition size."""
    return estimate_input_bytes(rows) <= _get_advisory_partition_bytes(
        rows.sparkSession
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the input of `rows` is too small to justify an extra job (4 MB by default)."""
    spark = rows.sparkSession
    limit = min(
        _get_broadcast_threshold(spark),
        _get_advisory_partition_bytes(spark) * _SMALL_TASK_FRACTION,
    )
    return estimate_input_bytes(rows) <= limit


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count, before adaptive execution coalesces them."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def tune_shuffle_partitions(spark: SparkSession, data_bytes: int) -> None:
    """Increase the shuffle partition count to fit `data_bytes`, unless it is explicitly set."""
    config_keys = ("spark.sql.shuffle.partitions", _INITIAL_PARTITIONS_KEY)
    num_partitions = min(
        data_bytes // _get_advisory_partition_bytes(spark), _MAX_SHUFFLE_PARTITIONS
    )
    if num_partitions > get_shuffle_partitions(spark) and not any(
        spark.conf.get(key, None) for key in config_keys
    ):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, num_partitions)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _get_advisory_partition_bytes(spark: SparkSession) -> int:
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return get_java_class(
        spark, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(advisory_size)
