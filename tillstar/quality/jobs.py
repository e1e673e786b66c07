"""Validation jobs for the feeds in a data directory. Output goes under `target`, or to scratch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.datasets import read_table
from tillstar.operators.frames import union_all
from tillstar.quality.api import COMMENTS, POSTS, USERS, ApiResource
from tillstar.quality.audit import (
    compute_audit_counts,
    profile_fields,
    compute_lenient_counts,
    compute_order_lags,
)
from tillstar.quality.feeds import (
    CUSTOMERS,
    FEEDS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    Feed,
    read_feeds,
    validate_feeds,
)
from tillstar.quality.quarantine import get_quarantine_table
from tillstar.sources.rest import extract_records
from tillstar.storage.scratch import materialize, new_scratch_path
from tillstar.storage.tables import Load, publish


def validate_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return customers with a positive ID, both names and all contact fields; quarantine the rest."""
    return _validate(spark, data_dir, CUSTOMERS, target)


def validate_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return products with a positive ID, a name and valid price and stock; quarantine the rest."""
    return _validate(spark, data_dir, PRODUCTS, target)


def validate_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return orders with positive IDs; quarantine the rest. Dates are only parsed at load time."""
    return _validate(spark, data_dir, ORDERS, target)


def validate_order_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return lines with positive IDs and quantity, adding the unit price; quarantine the rest."""
    return _validate(spark, data_dir, ORDER_LINES, target)


def validate_users(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return REST API users that pass type checks, without extra fields; quarantine the rest."""
    return _validate_resource(spark, data_dir, USERS, target)


def validate_posts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return REST API posts that pass type checks, with the author as `user_id`."""
    return _validate_resource(spark, data_dir, POSTS, target)


def validate_comments(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return REST API comments that pass type checks, with the parent post as `post_id`."""
    return _validate_resource(spark, data_dir, COMMENTS, target)


def validation_rejects(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine the invalid rows of all feeds and report the failing fields of each row."""
    quarantine = get_quarantine_table(
        spark, target or new_scratch_path(spark, "rejects")
    )
    load = Load()
    _, invalid_df = validate_feeds(read_feeds(spark, data_dir))
    quarantine.write(invalid_df, load)
    return quarantine.read_loads([load.name]).select(
        F.concat(F.lit("feed_"), "entity").alias("feed"),
        "row_id",
        "batch_id",
        "source_file",
        F.size("reasons").alias("error_count"),
        F.array_join("reasons.field", ",").alias("bad_fields"),
    )


def validate_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per feed and batch, the invalid rows that would load if staging were the only check."""
    return union_all(
        compute_lenient_counts(feed, feed.read(spark, data_dir)) for feed in FEEDS
    )


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field per batch to identify broken exports and undersized columns."""
    return union_all(profile_fields(feed, feed.read(spark, data_dir)) for feed in FEEDS)


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order arrival lag per source file, which shows how long daily metrics keep changing."""
    return compute_order_lags(ORDERS.valid(ORDERS.read(spark, data_dir)))


def load_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the audit table, which accounts for every row by feed, batch and source file."""
    counts_df = union_all(
        compute_audit_counts(feed, feed.read(spark, data_dir)) for feed in FEEDS
    )
    return publish(counts_df, target or new_scratch_path(spark, "audit"), "load_audit")


def _validate(
    spark: SparkSession, data_dir: str, feed: Feed, target: str | None
) -> DataFrame:
    valid_df, invalid_df = feed.validate(feed.read(spark, data_dir))
    get_quarantine_table(spark, target or new_scratch_path(spark, "validation")).write(
        invalid_df, Load()
    )
    return valid_df.select("row_id", *feed.types, "source_file")


def _validate_resource(
    spark: SparkSession, data_dir: str, resource: ApiResource, target: str | None
) -> DataFrame:
    records_df = extract_records(read_table(spark, data_dir, "api_responses"))
    valid_df, invalid_df = resource.sort_out(materialize(resource.judge(records_df)))
    get_quarantine_table(spark, target or new_scratch_path(spark, "validation")).write(
        invalid_df, Load()
    )
    return valid_df
