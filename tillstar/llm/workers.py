"""Helpers for applying Python functions to DataFrame text columns in Arrow batches."""

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


class _PickleByValue:
    """Unpickles as the wrapped value, even on workers where the value's class is not installed."""

    def __init__(self, value: Any):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_with_code(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a model or vocabulary. Each worker deserializes it once and reuses its caches."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def make_batch_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function over a batch of texts. Nulls become empty strings."""
    broadcast_func = broadcast_with_code(spark, func)

    @F.arrow_udf(return_type)
    def batch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield broadcast_func.value(texts.fill_null(""))

    return lambda text: batch_udf(sanitize_utf8(text))


def make_text_udf(
    spark: SparkSession, func: Callable[[str], Any], return_type: str
) -> Callable[[Column | str], Column]:
    """Like `make_batch_udf`, but for a function that takes a single text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    return make_batch_udf(spark, apply_to_batch, return_type)


def count_document_frequencies(
    texts: DataFrame, bucket_func: Callable[[str], np.ndarray], num_buckets: int
) -> np.ndarray:
    """Return each bucket's document frequency in `text`, followed by the total row count.

    Each task accumulates counts in one array, and Spark sums the partial counts.
    """
    broadcast_func = broadcast_with_code(texts.sparkSession, bucket_func)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets + 1, np.int64)
        for batch in batches:
            counts[num_buckets] += batch.num_rows
            for text in batch["text"].fill_null(""):
                np.add.at(counts, broadcast_func.value(text.as_py()), 1)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    sanitized_df = texts.select(sanitize_utf8("text").alias("text"))
    partial_counts_df = sanitized_df.mapInArrow(
        count_partition, "bucket long, texts long"
    )
    totals = partial_counts_df.groupBy("bucket").sum("texts").toArrow()
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), num_buckets + 1)


def sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8, which Spark accepts but Python rejects, with U+FFFD."""
    return F.make_valid_utf8(text)
