"""Window functions that scale to groups of any size.

A standard window sorts each group in a single task. Here, rows are range-partitioned by both the
group keys and the sort order, so a large group spans many partitions, called slices. Windows are
evaluated within each slice, then combined with summaries of the group's other slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstar.storage.scratch import materialize

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be evaluated per slice and combined across slices."""

    value: Column
    summarise: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    within_slice: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> WindowMeasure:
    """Sum the group's values up to and including the current row. Values must not be null."""
    return WindowMeasure(
        value,
        summarise=F.sum,
        across_slices=lambda sums, window: F.sum(sums).over(_cumulative_window(window)),
        within_slice=lambda values, rows: F.sum(values).over(
            _cumulative_window(rows, inclusive=True)
        ),
        combine=_add_offset,
    )


def row_number() -> WindowMeasure:
    return running_sum(F.lit(1))


def group_sum(value: Column) -> WindowMeasure:
    """Sum the values of the entire group. Values must not be null."""
    return WindowMeasure(
        value,
        summarise=F.sum,
        across_slices=lambda sums, window: F.sum(sums).over(_unbounded_window(window))
        - sums,
        within_slice=lambda values, rows: F.sum(values).over(_unbounded_window(rows)),
        combine=_add_offset,
    )


def previous_non_null(value: Column) -> WindowMeasure:
    """Take the last non-null value from the group's preceding rows."""

    def lag_non_null(values: Column, window: WindowSpec) -> Column:
        return F.last(values, ignorenulls=True).over(_cumulative_window(window))

    def last_non_null(values: Column) -> Column:
        return F.max_by(values, F.when(values.isNotNull(), F.col("_place")))

    return WindowMeasure(value, last_non_null, lag_non_null, lag_non_null, F.coalesce)


def next_value(value: Column) -> WindowMeasure:
    """Take the value from the group's next row. Values must not be null."""

    def lead(values: Column, window: WindowSpec) -> Column:
        return F.lead(values).over(window)

    return WindowMeasure(
        value, lambda values: F.min_by(values, "_place"), lead, lead, F.coalesce
    )


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed over rows grouped by `keys` and sorted by `order`.

    `order` must be unique within each group. If `keys` is empty, the whole table is one group.
    """
    sliced = _slice(rows, [*keys, *order])
    window = Window.partitionBy("_slice", *keys).orderBy("_place")
    results = {
        name: measure.within_slice(measure.value, window)
        for name, measure in measures.items()
    }
    if (num_slices := _count_slices(sliced)) > 1:
        # Safe to broadcast: only a slice's first and last groups span slices, so two rows at most each.
        offsets = F.broadcast(_compute_partition_offsets(sliced, keys, measures))
        # Hash partitioning by slice ID would give some tasks several slices and others none.
        sliced = (
            sliced.repartitionById(num_slices, F.col("_slice"))
            .withColumn("_part", F.struct("_slice", *keys))
            .join(offsets, "_part", "left")
        )
        for name, measure in measures.items():
            results[name] = measure.combine(results[name], F.col("_carried")[name])
    return sliced.withColumns(results).select(*rows.columns, *measures)


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], name: str, after: int = 0
) -> DataFrame:
    """Assign consecutive row numbers in `order`, starting at `after` + 1."""
    sliced = _slice(rows, order)
    row_num = F.col("_place") % (1 << _ROW_BITS) + (after + 1)
    if _count_slices(sliced) > 1:
        # Safe to broadcast: one row per slice.
        offsets = F.broadcast(
            _compute_partition_offsets(sliced, [], {"rows": row_number()})
        )
        sliced = sliced.join(offsets, F.col("_slice") == F.col("_part._slice"), "left")
        row_num = _add_offset(row_num, F.col("_carried.rows"))
    return sliced.select(*rows.columns, row_num.alias(name))


def lower_median(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Return each group's exact `median` and `size`, taking the lower of two middle values.

    `histogram` has one row per group and value, with the number of occurrences in `count_col`.
    """
    frequency = F.col(count_col)
    counts = histogram.select(*keys, value_col, count_col)
    ranked = with_window_measures(
        counts,
        keys,
        [value_col],
        upto=running_sum(frequency),
        size=group_sum(frequency),
    )
    cumulative, size = F.col("upto"), F.col("size")
    medians = ranked.filter(
        (2 * cumulative >= size) & (2 * (cumulative - frequency) < size)
    )
    return medians.select(*keys, F.col(value_col).alias("median"), "size")


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time: str,
    tie_break: str,
    **values: Column,
) -> DataFrame:
    """Add to each row the `values` of the latest version of its key at or before the row's `time`.

    Both DataFrames need `time` and a unique `tie_break`; the highest `tie_break` wins among versions
    with equal times. The inputs are unioned and sorted, so a row never matches multiple versions.
    """
    payload = F.struct(*(value.alias(name) for name, value in values.items()))
    changes = versions.select(*keys, time, tie_break, payload.alias("_version"))
    timeline = rows.unionByName(changes, allowMissingColumns=True)
    is_left_row = F.col("_version").isNull()
    forward_filled = with_window_measures(
        timeline,
        keys,
        [time, is_left_row, tie_break],
        _known=previous_non_null(F.col("_version")),
    )
    return forward_filled.filter(is_left_row).select(*rows.columns, "_known.*")


def _slice(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort into slices, materialized because bounds vary between plans."""
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = materialize(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    )
    return indexed_df.withColumn(
        "_slice", F.shiftright("_place", _ROW_BITS).cast("int")
    )


def _count_slices(sliced: DataFrame) -> int:
    return len(sliced.inputFiles())


def _compute_partition_offsets(
    sliced: DataFrame, keys: Sequence[str], measures: Mapping[str, WindowMeasure]
) -> DataFrame:
    """For each `_part` of a multi-slice group, compute the other slices' offsets as `_carried`."""
    summaries = sliced.groupBy("_slice", *keys).agg(
        *(
            measure.summarise(measure.value).alias(name)
            for name, measure in measures.items()
        )
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    offsets = (
        measure.across_slices(F.col(name), window).alias(name)
        for name, measure in measures.items()
    )
    return summaries.select(
        F.struct("_slice", *keys).alias("_part"),
        F.struct(*offsets).alias("_carried"),
        F.count("*").over(_unbounded_window(window)).alias("_slices"),
    ).filter("_slices > 1")


def _cumulative_window(window: WindowSpec, inclusive: bool = False) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _add_offset(local: Column, carried: Column) -> Column:
    return local + F.coalesce(carried, F.lit(0))
