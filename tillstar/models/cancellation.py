"""Predict which orders are likely to be cancelled. Reported revenue includes these orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import fold
from tillstar.models.probability import fit_probability_model, log_size, target_encode
from tillstar.operators.joins import HotKeys, skew_join, lookup_join
from tillstar.reports.orders import aggregate_orders
from tillstar.storage.scratch import materialize
from tillstar.warehouse.star import StarSnapshot


def predict_cancellation_risk(star: StarSnapshot, cutoff_date_key: int) -> DataFrame:
    """Train on orders through `cutoff_date_key` and predict each later order's cancellation risk."""
    segments_df = star.customers.select(
        "customer_key", fold("segment").alias("segment")
    )
    hot_customers = HotKeys(star.facts, ["customer_key"], ["order_id"])
    enriched_df = skew_join(
        aggregate_orders(star.facts), segments_df, hot_customers, "left"
    )
    orders_df = materialize(
        enriched_df.withColumn("cancelled", F.col("status") == "cancelled")
    )
    is_train = F.col("date_key") <= cutoff_date_key
    train_df = orders_df.filter(is_train)
    features = [*map(log_size, ("order_value", "line_count", "units"))]
    for column in ("segment", "main_category_key"):
        encodings_df = materialize(target_encode(train_df, column, "cancelled"))
        orders_df = lookup_join(orders_df, encodings_df, [column], "order_id", "left")
        features.append(F.coalesce(f"{column}_effect", F.lit(0.0)))
    probability = fit_probability_model(
        orders_df.filter(is_train), "cancelled", features
    )
    scoring_df = orders_df.filter(F.col("date_key") > cutoff_date_key)
    return scoring_df.select(
        "order_id",
        "customer_key",
        "order_value",
        "cancelled",
        probability.alias("cancel_probability"),
    )
