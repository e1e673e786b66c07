"""Data quality metrics for each batch: validation counts, field profiles and arrival lag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.parsing import read_date
from tillstar.operators.frames import first_per_key
from tillstar.quality.feeds import Feed, Field
from tillstar.quality.rules import all_rules_pass


def compute_audit_counts(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Count the read, valid and staged rows per batch and source file."""
    is_valid = F.col("valid")
    fits_width = F.col("fits")
    flagged_df = feed.parse(raw_df).withColumns(
        {
            "feed": F.lit(feed.table),
            "valid": all_rules_pass(feed.rules()),
            "fits": all_rules_pass(feed.width_rules()),
        }
    )
    return flagged_df.groupBy("feed", "batch_id", "source_file").agg(
        F.count("*").alias("rows_read"),
        F.count_if(is_valid).alias("rows_valid"),
        F.count_if(~is_valid).alias("rows_invalid"),
        F.count_if(is_valid & fits_width).alias("rows_staged"),
        F.count_if(is_valid & ~fits_width).alias("rows_refused"),
        F.max("received_at").alias("last_received_at"),
    )


def compute_lenient_counts(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Count rows per batch that pass lenient, untyped validation, and how many are invalid."""
    passes_lenient = F.col("lenient")
    flagged_df = feed.parse(raw_df).withColumns(
        {"feed": F.lit(feed.table), "lenient": all_rules_pass(feed.lenient_rules())}
    )
    return flagged_df.groupBy("feed", "batch_id").agg(
        F.count_if(passes_lenient).alias("passed"),
        F.count_if(~passes_lenient).alias("failed"),
        F.count_if(passes_lenient & ~all_rules_pass(feed.rules())).alias(
            "passed_but_invalid"
        ),
    )


def profile_fields(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Count missing, empty, invalid and overlong values per batch and field in a single scan."""

    def build_field_stats(field: Field) -> Column:
        length = F.length(field.name)
        return F.struct(
            F.lit(field.name).alias("field"),
            F.count("*").alias("rows_read"),
            F.count_if(length.isNull()).alias("missing"),
            F.count_if(length == 0).alias("empty"),
            F.count_if(~all_rules_pass(field.rules())).alias("invalid"),
            F.count_if(length > F.lit(field.width)).alias("too_long"),
            F.max(length).alias("max_length"),
        )

    by_batch = feed.parse(raw_df).groupBy("batch_id")
    profile_df = by_batch.agg(
        F.array(*map(build_field_stats, feed.fields)).alias("fields")
    )
    return profile_df.select(
        F.lit(feed.table).alias("feed"), "batch_id", F.inline("fields")
    )


def compute_order_lags(orders_df: DataFrame) -> DataFrame:
    """Bucket orders by days from order date to first arrival, per batch and source file.

    Subsequent rows for an order, such as status updates, are excluded because they are expected to
    arrive later.
    """
    first_received_df = first_per_key(orders_df, ["order_id"], "received_at", "row_id")
    lag_df = first_received_df.withColumn(
        "lag", F.datediff("received_at", read_date(F.col("order_date")))
    )
    lag = F.col("lag")
    return lag_df.groupBy("batch_id", "source_file").agg(
        F.count("*").alias("order_count"),
        F.count_if(lag.isNull()).alias("undated"),
        F.count_if(lag < 0).alias("dated_ahead"),
        F.count_if(lag.between(0, 1)).alias("by_next_day"),
        F.count_if(lag.between(2, 7)).alias("within_week"),
        F.count_if(lag > 7).alias("later"),
    )
