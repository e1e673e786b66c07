"""Model jobs on a data directory's star schema. Data after a cut-off is never used for training."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.models.cancellation import predict_cancellation_risk
from tillstar.models.categories import suggest_categories
from tillstar.models.churn import predict_churn
from tillstar.models.forecast import forecast_revenue
from tillstar.models.recommendations import recommend
from tillstar.models.segments import cluster_customers
from tillstar.warehouse.star import read_star

MID_YEAR = date(2025, 6, 30)
THIRD_QUARTER_END = date(2025, 9, 30)
YEAR_END = date(2025, 12, 31)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five RFM segments, since most only have the default segment."""
    return cluster_customers(read_star(spark, data_dir).facts)


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = THIRD_QUARTER_END,
    until: date = YEAR_END,
) -> DataFrame:
    """Forecast daily revenue per category after the cut-off, with a flat baseline and actuals."""
    star = read_star(spark, data_dir)
    return forecast_revenue(star, star.calendar.key(cut_off), star.calendar.key(until))


def customer_churn(
    spark: SparkSession, data_dir: str, cut_off: date = MID_YEAR, until: date = YEAR_END
) -> DataFrame:
    """Predict each buyer's probability of no purchase after the cut-off, with the actual label."""
    star = read_star(spark, data_dir)
    return predict_churn(star.facts, star.calendar.key(cut_off), (until - cut_off).days)


def product_recommendations(
    spark: SparkSession, data_dir: str, cut_off: date = MID_YEAR
) -> DataFrame:
    """Recommend ten products per buyer, excluding those they had purchased by the cut-off."""
    star = read_star(spark, data_dir)
    is_purchase = (F.col("quantity") > 0) & (
        F.col("date_key") <= star.calendar.key(cut_off)
    )
    return recommend(star.facts.filter(is_purchase))


def product_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each uncategorised product and for a held-out test set."""
    return suggest_categories(read_star(spark, data_dir))


def order_cancellation_risk(
    spark: SparkSession, data_dir: str, cut_off: date = MID_YEAR
) -> DataFrame:
    """Predict cancellation risk for orders after the cut-off from size, contents and customer."""
    star = read_star(spark, data_dir)
    return predict_cancellation_risk(star, star.calendar.key(cut_off))
