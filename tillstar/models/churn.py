"""Predict customer churn, defined as making no purchase in the next period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.models.probability import fit_probability_model, log_size
from tillstar.storage.scratch import materialize


def predict_churn(
    facts: DataFrame, cutoff_date_key: int, horizon_days: int
) -> DataFrame:
    """Predict each customer's probability of no purchase in the `horizon_days` after the cutoff.

    Covers customers with an order on or before `cutoff_date_key`. The model is trained on a
    snapshot taken one horizon earlier, whose labels are known by the cutoff. Facts after the cutoff
    only populate `churned`, for evaluation.
    """
    date_key = F.col("date_key").cast("bigint")
    as_of = F.col("as_of")
    is_observed = date_key <= as_of
    orders_df = (
        facts.withColumn(
            "as_of",
            F.explode(
                F.array(F.lit(cutoff_date_key - horizon_days), F.lit(cutoff_date_key))
            ),
        )
        .filter(date_key <= as_of + horizon_days)
        .groupBy(
            "as_of",
            "customer_key",
            F.when(is_observed, F.col("order_id")).alias("order_id"),
        )
        .agg(
            F.min(F.when(is_observed, as_of - date_key)).alias("age"),
            F.sum(F.when(is_observed, F.col("line_total"))).alias("value"),
        )
    )
    # Purchases in the prediction window collapse into one row per customer with a null order id.
    history_df = orders_df.groupBy("as_of", "customer_key").agg(
        F.min("age").alias("recency_days"),
        F.max("age").alias("tenure_days"),
        F.count("order_id").alias("order_count"),
        F.count_if(F.col("age") < horizon_days).alias("recent_orders"),
        F.sum("value").alias("revenue"),
        F.every(F.isnotnull("order_id")).alias("churned"),
    )
    customers_df = materialize(history_df.filter("order_count > 0"))
    missed_orders = (
        F.col("order_count") / (F.col("tenure_days") + 1) * F.col("recency_days")
    )
    feature_columns = (
        "recency_days",
        "tenure_days",
        "order_count",
        "recent_orders",
        "revenue",
    )
    features = [log_size(column) for column in (*feature_columns, missed_orders)]
    probability = fit_probability_model(
        customers_df.filter(as_of < cutoff_date_key), "churned", features
    )
    predictions_df = customers_df.filter(as_of == cutoff_date_key).withColumn(
        "churn_probability", probability
    )
    return predictions_df.select(
        "customer_key", "recency_days", "order_count", "churned", "churn_probability"
    )
