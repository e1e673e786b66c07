"""Star schema row counts and control totals, for reconciling a load against its sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import sum_stored_amount
from tillstar.functions.parsing import AMOUNT_TYPE
from tillstar.operators.frames import union_all
from tillstar.operators.joins import HotKeys, skew_join
from tillstar.warehouse.star import StarSnapshot

_AMOUNT_COLUMN_BY_TABLE = {"dim_product": "price", "fact_sales": "line_total"}


def compute_table_stats(
    df: DataFrame,
    table_name: str,
    amount_col: str | None = None,
    key: str | None = None,
) -> DataFrame:
    """Return one row with `row_count`, the control total `amount`, and optional `distinct_keys`."""
    control_total = (
        F.coalesce(F.sum(F.col(amount_col).cast(AMOUNT_TYPE)), F.lit(0))
        if amount_col
        else F.lit(None)
    )
    key_aggs = [F.count_distinct(key).alias("distinct_keys")] if key else []
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        control_total.cast("decimal(28,2)").alias("amount"),
        *key_aggs,
    )


def compute_star_stats(star: StarSnapshot, count_keys: bool = False) -> DataFrame:
    """Compute stats for the three loaded dimensions and the facts, each keyed by its first column."""
    return union_all(
        compute_table_stats(
            df,
            name,
            _AMOUNT_COLUMN_BY_TABLE.get(name),
            key=df.columns[0] if count_keys else None,
        )
        for name, df in star.tables().items()
    )


def compute_monthly_totals(star: StarSnapshot) -> DataFrame:
    """Aggregate facts by month and category, excluding those with a missing dimension row."""
    facts = star.calendar.describe(star.facts)
    foreign_keys = ("customer_key", "product_key", "category_key")
    hot_customers, hot_products, hot_categories = HotKeys.of_each(
        star.facts, foreign_keys, "fact_key"
    )
    for dimension_df, hot_keys in (
        (star.customers, hot_customers),
        (star.products, hot_products),
    ):
        facts = skew_join(facts, dimension_df.select(*hot_keys.keys), hot_keys, "semi")
    category_names = star.categories.select("category_key", "category_name")
    return (
        skew_join(facts, category_names, hot_categories)
        .groupBy("year", "month", "category_name")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("customer_key").alias("customers"),
            F.count_distinct("product_key").alias("products"),
            F.sum("quantity").alias("units"),
            sum_stored_amount("line_total").alias("revenue"),
        )
    )
