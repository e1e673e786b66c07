"""Order-level aggregates. The fact table and the dashboard are at order-line grain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import total, truncated_mean
from tillstar.functions.text import fold
from tillstar.operators.ordered import lower_median
from tillstar.storage.scratch import materialize
from tillstar.warehouse.star import StarSnapshot


def aggregate_orders(facts_df: DataFrame) -> DataFrame:
    """Aggregate to one row per order, taking customer, date and status from the lowest fact key."""
    return facts_df.groupBy("order_id").agg(
        F.min_by("customer_key", "fact_key").alias("customer_key"),
        F.min_by("date_key", "fact_key").alias("date_key"),
        fold(F.min_by("order_status", "fact_key")).alias("status"),
        F.max_by("category_key", F.struct("line_total", "fact_key")).alias(
            "main_category_key"
        ),
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        total("line_total").alias("order_value"),
    )


def summarize_order_values(star: StarSnapshot) -> DataFrame:
    """Compute the count, mean and exact median of order values per year and status."""
    group_cols = ["year", "status"]
    histogram_df = materialize(
        star.calendar.describe(aggregate_orders(star.facts))
        .groupBy(*group_cols, "order_value")
        .agg(F.count("*").alias("orders"), F.sum("line_count").alias("lines"))
    )
    revenue = total(F.col("order_value") * F.col("orders"))
    totals_df = histogram_df.groupBy(*group_cols).agg(
        F.sum("orders").alias("order_count"),
        F.sum("lines").alias("line_count"),
        revenue.alias("revenue"),
        truncated_mean(revenue, F.sum("orders")).alias("avg_order_value"),
    )
    medians_df = lower_median(histogram_df, group_cols, "order_value", "orders")
    return totals_df.join(
        medians_df.selectExpr(*group_cols, "median AS median_order_value"), group_cols
    )
