"""Report jobs for a data directory. Jobs that write output use `target` or a scratch path."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.datasets import read_table
from tillstar.functions.calendar import DEFAULT_CALENDAR
from tillstar.quality.feeds import (
    ORDER_LINES,
    PRODUCTS,
    read_feeds,
    filter_valid_rows,
    materialize_feeds,
)
from tillstar.reports import (
    baskets,
    cube,
    customers,
    estimates,
    orders,
    products,
    trends,
)
from tillstar.reports.dashboard import SalesReports
from tillstar.sources.rest import extract_records
from tillstar.storage.scratch import new_scratch_path
from tillstar.storage.tables import publish
from tillstar.warehouse.star import read_star


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall line, customer and product counts, revenue, mean line total and units."""
    return _reports(spark, data_dir).summary()


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count and revenue per month in date order, labelled like `January 2024`."""
    monthly_df = _reports(spark, data_dir).months()
    return monthly_df.select(
        "year", "month", "month_name", "period", "line_count", "revenue"
    )


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, units, revenue and mean line total per month, in date order."""
    metrics = ("line_count", "units", "revenue", "avg_line_total")
    return (
        _reports(spark, data_dir)
        .months()
        .select("year", "month", "month_name", *metrics)
    )


def sales_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count and revenue per quarter in date order, labelled like `Q1 2024`."""
    quarterly_df = _reports(spark, data_dir).quarters()
    return quarterly_df.select("year", "quarter", "period", "line_count", "revenue")


def quarterly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and units per quarter, in date order."""
    return (
        _reports(spark, data_dir)
        .quarters()
        .select("year", "quarter", "revenue", "units")
    )


def sales_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count and revenue for weekends versus weekdays."""
    return (
        _reports(spark, data_dir)
        .day_types()
        .select("day_type", "line_count", "revenue")
    )


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, revenue and mean line total per category, highest revenue first."""
    category_df = _reports(spark, data_dir).categories()
    return category_df.select(
        "category_name", "line_count", "revenue", "avg_line_total", "rank_no"
    )


def category_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by revenue, with line count, units and unweighted mean unit price."""
    metrics = ("line_count", "units", "revenue", "avg_unit_price")
    return (
        _reports(spark, data_dir)
        .categories()
        .select("category_name", *metrics, "rank_no")
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers by revenue, merging those with the same name and country."""
    top_df = _reports(spark, data_dir).top_customers()
    return top_df.select("rank_no", "full_name", "country", "line_count", "revenue")


def top_customers_with_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall top 10 customers by revenue, grouped by name, country and segment."""
    group_cols = ("full_name", "country", "segment")
    top_df = _reports(spark, data_dir).top_customers(group_cols)
    return top_df.select("rank_no", *group_cols, "line_count", "revenue")


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by units sold, merging those with the same name and category."""
    top_df = _reports(spark, data_dir).top_products()
    return top_df.select("rank_no", "product_name", "category", "units", "revenue")


def top_products_with_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by units sold, grouped by name, category and list price."""
    group_cols = ("product_name", "category", "price")
    return (
        _reports(spark, data_dir)
        .top_products(group_cols)
        .select("rank_no", *group_cols, "units", "revenue")
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish all seven dashboard panels together, from a single scan to keep them consistent."""
    panels_df = SalesReports(read_star(spark, data_dir), single_scan=True).panels()
    return publish(
        panels_df, target or new_scratch_path(spark, "dashboard"), "dashboard"
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube by year, country, segment and category, for slicing without the fact table."""
    return cube.build_cube(read_star(spark, data_dir))


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per category with prior-month, prior-year and year-to-date values."""
    return trends.compute_monthly_growth(read_star(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per category, with moving averages and a running total."""
    return trends.compute_moving_averages(read_star(spark, data_dir))


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's mean daily revenue by month of year, relative to its overall mean."""
    return trends.compute_seasonality(read_star(spark, data_dir))


def order_value_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and the mean and median order value per year and status."""
    return orders.summarize_order_values(read_star(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend, for campaign targeting."""
    return customers.compute_rfm_scores(read_star(spark, data_dir).facts)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and revenue per monthly customer cohort and months since first purchase."""
    return customers.compute_cohort_activity(read_star(spark, data_dir))


def customer_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the customer records that belong to the same person, with total revenue per group."""
    return customers.find_duplicate_groups(read_star(spark, data_dir))


def customer_api_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each REST API user's post count, comments received and revenue matched by email."""
    records_df = extract_records(read_table(spark, data_dir, "api_responses"))
    return customers.summarize_api_activity(records_df, read_star(spark, data_dir))


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative revenue: A is the first 80%, B the next 15%, C the rest."""
    return products.compute_abc_classes(read_star(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows priced over 3x above or below the product median, e.g. decimal errors."""
    return products.find_price_outliers(read_star(spark, data_dir).facts)


def line_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid order line's discount against the list price as of its arrival time."""
    valid_feeds = filter_valid_rows(
        read_feeds(spark, data_dir, [ORDER_LINES, PRODUCTS])
    )
    return products.compute_discounts(
        valid_feeds["order_lines"], valid_feeds["products"]
    )


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days of stock cover per product, based on sales in the calendar's last 90 days."""
    valid_feeds = materialize_feeds(filter_valid_rows(read_feeds(spark, data_dir)))
    return products.days_of_cover(valid_feeds, until=DEFAULT_CALENDAR.last_day)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cross-sell product pairs that co-occur in 3 or more orders, with confidence and lift."""
    return baskets.find_product_pairs(read_star(spark, data_dir).facts)


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of any size that occur in at least 20 orders, as candidates for bundles."""
    return baskets.find_frequent_itemsets(read_star(spark, data_dir).facts)


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on the co-purchase graph to identify the products central to baskets."""
    return baskets.compute_product_centrality(read_star(spark, data_dir).facts)


def approx_distinct_kpis(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish monthly sketches and estimate distinct customers, products and orders per period."""
    sketches_df = estimates.monthly_sketches(read_star(spark, data_dir))
    published_df = publish(
        sketches_df, target or new_scratch_path(spark, "sketches"), "monthly_sketches"
    )
    return estimates.estimate_distinct_counts(published_df)


def approx_line_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and upper percentiles of line totals per category and year."""
    return estimates.estimate_line_total_quantiles(read_star(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products and customers with at least 0.1% of all order lines, using bounded memory."""
    return estimates.find_heavy_hitters(read_star(spark, data_dir).facts)


def _reports(spark: SparkSession, data_dir: str) -> SalesReports:
    return SalesReports(read_star(spark, data_dir))
