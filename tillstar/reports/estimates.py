"""Approximate metrics based on sketches, whose size does not grow with the fact table."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.sketches import (
    SketchAggregator,
    find_frequent_values,
    aggregate_sketches,
)
from tillstar.warehouse.star import StarSnapshot

PERCENTILES = (25, 50, 75, 90, 99)

# 2^14 registers per sketch, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_DISTINCT_COUNT_COLUMNS = {
    "customers": "customer_key",
    "products": "product_key",
    "order_count": "order_id",
}
# At this size, the rank error is below 0.02% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 16_384


def monthly_sketches(star: StarSnapshot) -> DataFrame:
    """Return one row per month with its line count and a HyperLogLog sketch of each counted key."""
    aggregators = {
        name: SketchAggregator(F.hll_sketch_agg(key, _HLL_LG_CONFIG_K), F.hll_union_agg)
        for name, key in _DISTINCT_COUNT_COLUMNS.items()
    }
    dated_facts_df = star.calendar.describe(star.facts)
    return aggregate_sketches(
        dated_facts_df, ["year", "quarter", "month"], "line_count", **aggregators
    )


def estimate_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Merge monthly sketches into distinct count estimates per month, quarter, year and overall."""
    periods = F.array(
        F.format_string("%d-%02d", "year", "month"),
        F.format_string("%d-Q%d", "year", "quarter"),
        F.format_string("%d", "year"),
        F.lit("all"),
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in _DISTINCT_COUNT_COLUMNS
    )
    exploded_df = sketches_df.withColumn("period", F.explode(periods))
    return exploded_df.groupBy("period").agg(
        F.sum("line_count").alias("line_count"), *estimates
    )


def estimate_line_total_quantiles(
    star: StarSnapshot, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles per category and year with KLL sketches. Each is an observed line total."""
    cents = (F.col("line_total") * 100).cast("bigint")
    aggregator = SketchAggregator(
        F.kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE), F.kll_merge_agg_bigint
    )
    group_cols = ["category_key", "year"]
    sketches_df = aggregate_sketches(
        star.calendar.describe(star.facts), group_cols, "line_count", sketch=aggregator
    )
    probabilities = F.lit([percentile / 100 for percentile in percentiles])
    quantiles = F.kll_sketch_get_quantile_bigint("sketch", probabilities)
    exploded_quantiles = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), quantiles)
    )
    line_total = (F.col("cents") * Decimal("0.01")).cast("decimal(12,2)")
    return sketches_df.select(
        "*", exploded_quantiles.alias("percentile", "cents")
    ).select(*group_cols, "percentile", "line_count", line_total.alias("line_total"))


def find_heavy_hitters(facts_df: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find products and customers with at least `min_share` of all order lines, in a single scan."""
    keys_df = facts_df.selectExpr(
        "stack(2, 'product', product_key, 'customer', customer_key) AS (entity, entity_key)"
    )
    heavy_hitters_df = find_frequent_values(
        keys_df, "entity_key", min_share, by=["entity"]
    )
    return heavy_hitters_df.withColumnsRenamed(
        {"estimate": "estimated_lines", "total": "total_lines"}
    )
