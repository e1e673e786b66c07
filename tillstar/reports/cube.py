"""Sales cube over year, country, segment and category."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillstar.functions.money import sum_stored_amount, total
from tillstar.functions.text import fold
from tillstar.operators.joins import lookup_join
from tillstar.warehouse.star import StarSnapshot


def build_cube(star: StarSnapshot) -> DataFrame:
    """Build all 16 grouping sets with exact customer counts. `rolled_up` is the grouping bitmask.

    A plain cube would expand each fact row 16 times ahead of a distinct count. Instead, year and
    category are rolled up per customer first. Each customer has one country and one segment, so
    customer counts are additive across those two dimensions.
    """
    sales_df = (
        star.calendar.describe(star.facts)
        .groupBy("customer_key", "category_key", "year")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            sum_stored_amount("line_total").alias("revenue"),
        )
    )
    categories_df = star.categories.select("category_key", "category_name")
    enriched_df = lookup_join(sales_df, categories_df, ["category_key"], "customer_key")
    per_customer_df = _group_by_grouping_sets(
        enriched_df, ["customer_key"], "year", "category_name"
    ).agg(
        (8 * F.grouping("year") + F.grouping("category_name")).alias("outer_bits"),
        *_sum_measures(),
    )
    customers_df = star.customers.select(
        "customer_key",
        fold("country").alias("country"),
        fold("segment").alias("segment"),
    )
    group_cols = ["outer_bits", "year", "category_name"]
    cells_df = (
        per_customer_df.join(customers_df, "customer_key")
        .groupBy(*group_cols, "country", "segment")
        .agg(F.count("*").alias("customers"), *_sum_measures())
    )
    cube_df = _group_by_grouping_sets(cells_df, group_cols, "country", "segment").agg(
        (4 * F.grouping("country") + 2 * F.grouping("segment")).alias("inner_bits"),
        F.sum("customers").alias("customers"),
        *_sum_measures(),
    )
    return cube_df.selectExpr(
        "int(outer_bits + inner_bits) AS rolled_up",
        "year",
        "country",
        "segment",
        "category_name",
        "line_count",
        "customers",
        "units",
        "revenue",
    )


def _group_by_grouping_sets(
    df: DataFrame, group_cols: list[str], col_a: str, col_b: str
) -> GroupedData:
    """Group by `group_cols` combined with every subset of `col_a` and `col_b`."""
    grouping_sets = [
        group_cols + subset for subset in ([col_a, col_b], [col_a], [col_b], [])
    ]
    return df.groupingSets(grouping_sets, *group_cols, col_a, col_b)


def _sum_measures() -> list[Column]:
    counts = [F.sum(name).alias(name) for name in ("line_count", "units")]
    return [*counts, total("revenue").alias("revenue")]
