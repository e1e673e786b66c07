"""Streaming job entry points. Each uses default tables under `target` and returns its query."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstar.storage import files
from tillstar.streaming.loads import stream_customers, stream_facts
from tillstar.streaming.matching import OrderLineMatcher
from tillstar.streaming.order_status import OrderStatusTracker
from tillstar.streaming.runner import StreamSettings
from tillstar.streaming.summaries import DailyRevenue, FeedQualityMonitor
from tillstar.warehouse.star import Warehouse


def fact_load(
    spark: SparkSession, target: str, settings: StreamSettings, lines_path: str
) -> StreamingQuery:
    """Load incoming order lines as facts, using the warehouse's current orders and dimensions."""
    return stream_facts(Warehouse(spark, target), None, lines_path, settings)


def customer_dimension(
    spark: SparkSession, target: str, settings: StreamSettings, customers_path: str
) -> StreamingQuery:
    """Insert incoming customers into the warehouse, skipping duplicates and existing IDs."""
    return stream_customers(Warehouse(spark, target), customers_path, settings)


def feed_quality(
    spark: SparkSession, target: str, settings: StreamSettings, lines_path: str
) -> StreamingQuery:
    """Split incoming lines into clean and quarantined rows, and count both over 7-day windows."""
    return FeedQualityMonitor(spark, files.join(target, "feed_quality")).follow(
        lines_path, settings
    )


def order_line_match(
    spark: SparkSession,
    target: str,
    settings: StreamSettings,
    lines_path: str,
    orders_path: str,
) -> StreamingQuery:
    """Join lines to orders received within a week of them, and report unmatched lines."""
    path = files.join(target, "line_matches")
    return OrderLineMatcher(spark, path, lines_path, orders_path).follow(settings)


def daily_revenue(
    spark: SparkSession, target: str, settings: StreamSettings, facts_path: str
) -> StreamingQuery:
    """Maintain revenue per day and category, updating earlier days for late-arriving facts."""
    path = files.join(target, "daily_revenue")
    calendar = Warehouse(spark, target).calendar
    return DailyRevenue(spark, path, calendar).follow(facts_path, settings)


def order_status(
    spark: SparkSession, target: str, settings: StreamSettings, orders_path: str
) -> StreamingQuery:
    """Track each order's current status and how often it has changed."""
    return OrderStatusTracker(spark, files.join(target, "order_statuses")).follow(
        orders_path, settings
    )
