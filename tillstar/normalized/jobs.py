"""Jobs that load feeds into the normalised tables at `target` (default: a new scratch path)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstar.normalized.offers import find_violations
from tillstar.normalized.store import NormalizedStore
from tillstar.operators.frames import union_all
from tillstar.quality.feeds import (
    CUSTOMERS,
    FEEDS,
    ORDERS,
    PRODUCTS,
    Feed,
    read_feeds,
    filter_valid_rows,
    materialize_feeds,
)
from tillstar.storage.scratch import new_scratch_path
from tillstar.storage.tables import Load


def load_normalized(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load all five tables and return the inserted, skipped and rejected row counts per table."""
    store = NormalizedStore(spark, target or new_scratch_path(spark, "normalized"))
    valid_feeds = materialize_feeds(filter_valid_rows(read_feeds(spark, data_dir)))
    load = Load()
    store.load(valid_feeds, load)
    return store.account(valid_feeds, load)


def load_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert each new customer's first row that meets the constraints, and return the table."""
    return _load_table(spark, data_dir, target, [CUSTOMERS], "customers")


def load_categories(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert new categories from the product feed, with IDs and spelling by first occurrence."""
    categories_df = _load_table(spark, data_dir, target, [PRODUCTS], "categories")
    return categories_df.drop("folded_name").withColumnRenamed("row_id", "first_row_id")


def load_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert each new product's first row that meets the constraints and has a category."""
    return _load_table(spark, data_dir, target, [PRODUCTS], "products")


def load_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert each new order's first row that has a valid date and an existing customer."""
    return _load_table(spark, data_dir, target, [CUSTOMERS, ORDERS], "orders")


def load_order_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert the first valid line per existing order and product, including its unit price."""
    return _load_table(spark, data_dir, target, FEEDS, "order_lines")


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every column constraint that the valid rows would violate, without loading them."""
    return union_all(
        find_violations(feed, feed.valid(feed.read(spark, data_dir))) for feed in FEEDS
    )


def _load_table(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    feeds: Sequence[Feed],
    table: str,
) -> DataFrame:
    store = NormalizedStore(spark, target or new_scratch_path(spark, "normalized"))
    store.load(
        materialize_feeds(filter_valid_rows(read_feeds(spark, data_dir, feeds))), Load()
    )
    return store.tables[table].read().drop("loaded_at")
