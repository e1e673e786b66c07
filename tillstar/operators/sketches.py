"""Mergeable, bounded-size data sketches."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPLITS_PER_MERGE = 256


class SketchAggregator(NamedTuple):
    """Aggregate expressions to build a sketch from rows and to merge partial sketches."""

    build: Column
    merge: Callable[[str], Column]


def aggregate_sketches(
    rows: DataFrame, by: Sequence[str], count_col: str, **sketches: SketchAggregator
) -> DataFrame:
    """Compute each group's sketches and exact row count (`count_col`). Empty input gives no rows.

    Each input split produces one sketch per group. These are merged in two stages, because a
    single task could not handle the sketches from a million splits.
    """
    merge_group_id = F.floor(F.spark_partition_id() / _SPLITS_PER_MERGE)
    build_exprs = (sketch.build.alias(name) for name, sketch in sketches.items())
    merge_exprs = (sketch.merge(name).alias(name) for name, sketch in sketches.items())
    return (
        rows.withColumns({"_all": F.lit(True), "_merge_no": merge_group_id})
        .groupBy("_all", *by, "_merge_no")
        .agg(F.count("*").alias(count_col), *build_exprs)
        .groupBy("_all", *by)
        .agg(F.sum(count_col).alias(count_col), *merge_exprs)
        .drop("_all")
    )


def find_frequent_values(
    rows: DataFrame, column: str, min_share: float, by: Sequence[str] = ()
) -> DataFrame:
    """Find the values that make up at least `min_share` of their group's rows, in a single pass.

    Returns `by`, `column`, the value's count `estimate` and the group's exact `total`. There are no
    false negatives. Estimates never undercount, and overcount by less than half of `min_share`, so
    each group returns at most 2 / `min_share` rows.
    """
    max_tracked = F.lit(math.ceil(8 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    sketch = SketchAggregator(
        F.call_function("approx_top_k_accumulate", column, max_tracked),
        lambda sketches: F.call_function("approx_top_k_combine", sketches, max_tracked),
    )
    merged = aggregate_sketches(rows, by, "total", sketch=sketch)
    entries = F.inline(F.call_function("approx_top_k_estimate", "sketch", top_k))
    return merged.select(*by, entries.alias(column, "estimate"), "total").filter(
        F.col("estimate") / F.col("total") >= min_share
    )
