"""Product reports: ABC classification, price outliers, discounts and days of stock cover."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import as_total, sum_stored_amount
from tillstar.functions.text import fold
from tillstar.normalized.offers import accepted_parents, prepare_order_lines
from tillstar.operators.frames import last_per_key
from tillstar.operators.joins import lookup_join
from tillstar.operators.ordered import (
    as_of_join,
    group_sum,
    lower_median,
    with_window_measures,
    row_number,
    running_sum,
)
from tillstar.quality.feeds import FeedFrames
from tillstar.storage.scratch import materialize
from tillstar.warehouse.star import StarSnapshot


def compute_abc_classes(
    star: StarSnapshot, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all products by revenue and classify each by the revenue share ranked above it."""
    revenue_df = star.facts.groupBy("product_key").agg(
        sum_stored_amount("line_total").alias("revenue")
    )
    products_df = star.products.join(revenue_df, "product_key", "left").select(
        "product_key",
        fold("category").alias("category"),
        as_total("revenue").alias("revenue"),
    )
    order_by = [F.desc("revenue"), "product_key"]
    revenue = F.col("revenue")
    ranked_df = with_window_measures(
        with_window_measures(
            products_df, ["category"], order_by, category_rank=row_number()
        ),
        [],
        order_by,
        rank_no=row_number(),
        cumulative=running_sum(revenue),
        all_earned=group_sum(F.greatest(revenue, F.lit(0))),
    )
    # Negative revenue sorts last, so it never affects the running sum of a positive-revenue row.
    scaled_preceding_revenue = 100 * (F.col("cumulative") - revenue)
    abc_class = (
        F.when(revenue <= 0, "C")
        .when(scaled_preceding_revenue < a_percent * F.col("all_earned"), "A")
        .when(scaled_preceding_revenue < b_percent * F.col("all_earned"), "B")
        .otherwise("C")
    )
    return ranked_df.select(
        "product_key",
        "revenue",
        "rank_no",
        "category_rank",
        as_total("cumulative").alias("cumulative_revenue"),
        abc_class.alias("abc_class"),
    )


def find_price_outliers(facts_df: DataFrame, factor: int = 3) -> DataFrame:
    """Return fact rows priced over `factor` times above or below their product's exact median."""
    priced_df = facts_df.filter("unit_price > 0").select(
        "fact_key", "product_key", "unit_price"
    )
    histogram_df = priced_df.groupBy("product_key", "unit_price").count()
    medians_df = materialize(
        lower_median(histogram_df, ["product_key"], "unit_price", "count")
    )
    price = F.col("unit_price")
    median = F.col("median")
    direction = F.when(price > factor * median, "high").when(
        factor * price < median, "low"
    )
    flagged_df = lookup_join(priced_df, medians_df, ["product_key"], "fact_key").select(
        *priced_df.columns,
        median.alias("median_price"),
        F.col("size").alias("priced_lines"),
        direction.alias("direction"),
    )
    return flagged_df.filter("direction IS NOT NULL")


def compute_discounts(order_lines_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Compute each valid order line's discount against the list price as of its `received_at`."""
    columns = ["row_id", "product_id", "quantity", "total_price"]
    priced_df = as_of_join(
        order_lines_df.select(*columns, "received_at"),
        products_df,
        ["product_id"],
        time="received_at",
        tie_break="row_id",
        price_row_id=F.col("row_id"),
        list_price=F.col("price"),
    )
    # Casting quantity to 19 digits keeps the result within 38 digits, so it is never rounded.
    list_total = F.col("list_price") * F.col("quantity").cast("decimal(19,0)")
    discount = (list_total - F.col("total_price")).cast("decimal(38,2)")
    return priced_df.select(
        *columns, "price_row_id", "list_price", discount.alias("discount")
    )


def days_of_cover(
    valid_feeds: FeedFrames, until: date, lookback_days: int = 90
) -> DataFrame:
    """Divide each product's latest stock by its mean daily sales in the window ending `until`."""
    parent_dfs = accepted_parents(valid_feeds)
    is_recent = F.col("order_day").between(until - timedelta(lookback_days - 1), until)
    recent_orders_df = parent_dfs["orders"].filter(is_recent)
    sales_df = prepare_order_lines(
        valid_feeds["order_lines"], recent_orders_df, parent_dfs["products"]
    ).winners()
    units_sold_df = sales_df.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold")
    )
    latest_stock_df = last_per_key(valid_feeds["products"], ["product_id"], "row_id")
    return latest_stock_df.join(units_sold_df, "product_id", "left").select(
        "product_id",
        "stock",
        F.coalesce("units_sold", F.lit(0)).alias("units_sold"),
        (F.col("stock").cast("double") * lookback_days / F.col("units_sold")).alias(
            "days_of_cover"
        ),
    )
