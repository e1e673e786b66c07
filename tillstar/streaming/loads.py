"""Streaming loads into the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators.concurrency import background
from tillstar.operators.frames import union_all
from tillstar.operators.joins import lookup_join
from tillstar.quality.feeds import CUSTOMERS, ORDER_LINES, list_batch_ids
from tillstar.quality.rules import apply_rules
from tillstar.staging.area import STAGING_LAYOUTS
from tillstar.storage.scratch import materialize
from tillstar.storage.tables import Load
from tillstar.streaming.runner import StreamSettings, read_file_stream, start_stream
from tillstar.warehouse.dimensions import CUSTOMER
from tillstar.warehouse.facts import FACT_NATURAL_KEY, FactMatcher, write_matched
from tillstar.warehouse.star import Warehouse


def stream_customers(
    warehouse: Warehouse, inbox: str, settings: StreamSettings
) -> StreamingQuery:
    """Insert each new customer into the dimension when its first valid row arrives.

    Rows are deduplicated against the dimension itself, so the stream is stateless and known IDs
    never expire. Rows that are invalid or do not fit the target schema are quarantined.
    """
    max_used_keys = warehouse.highest_copied_keys()

    def write_batch(raw_df: DataFrame, load: Load) -> None:
        valid_df, invalid_df = CUSTOMERS.validate(raw_df)
        staged_df, staging_rejects = STAGING_LAYOUTS[CUSTOMERS.entity].admit(valid_df)
        with background(warehouse.spark) as submit:
            submit(
                CUSTOMER.insert_new, staged_df, warehouse.customers, load, max_used_keys
            )
            dimension_rejects = CUSTOMER.turn_away(
                apply_rules(CUSTOMER.clean(staged_df), CUSTOMER.rules).failed
            )
            warehouse.staging.quarantine.write(
                union_all([invalid_df, staging_rejects, dimension_rejects]), load
            )

    stream_df = read_file_stream(warehouse.spark, inbox, CUSTOMERS.table, settings)
    return start_stream(stream_df, write_batch, settings)


def stream_facts(
    warehouse: Warehouse,
    matcher: FactMatcher | None,
    inbox: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Load incoming order lines as facts, joined to the orders and dimensions of `matcher`.

    If `matcher` is None, each micro-batch uses the warehouse's current orders and dimensions.
    All lines are also written to the staging table, so `recover_lines` can load those whose order
    arrives later.

    A sale is loaded from the first delivery batch that can load it, including all its lines in
    that batch. This is based on each line's `batch_id`, so file boundaries do not matter.
    """

    def write_batch(raw_df: DataFrame, load: Load) -> None:
        valid_df, invalid_df = ORDER_LINES.validate(raw_df)
        with background(warehouse.spark) as submit:
            submit(
                warehouse.staging.write,
                {ORDER_LINES.entity: valid_df},
                load,
                invalid_df,
                "STREAM",
            )
            batch_matcher = matcher or FactMatcher(
                warehouse.staging.feed_rows()["orders"], warehouse.star()
            )
            matched_df = batch_matcher.match(
                valid_df, warehouse.facts.read(without=load), open_batches=True
            )
            if len(list_batch_ids([raw_df])) > 1:
                matched_df = _keep_earliest_batch(materialize(matched_df))
            write_matched(warehouse, matched_df, load)
        warehouse.staging.mark_processed([load.name])

    stream_df = read_file_stream(warehouse.spark, inbox, ORDER_LINES.table, settings)
    return start_stream(stream_df, write_batch, settings)


def _keep_earliest_batch(matched_df: DataFrame) -> DataFrame:
    """If several batches could load the same sale, mark all but the earliest as already loaded."""
    duplicate_keys = (
        matched_df.filter("reason IS NULL")
        .groupBy(*FACT_NATURAL_KEY)
        .agg(
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("last_batch"),
        )
        .filter("first_batch < last_batch")
    )
    duplicate_reason = F.when(
        F.col("batch_id") > F.col("first_batch"), "already_loaded"
    )
    joined_df = lookup_join(
        matched_df, duplicate_keys, FACT_NATURAL_KEY, "line_row_id", "left"
    )
    return joined_df.withColumn("reason", F.coalesce("reason", duplicate_reason))
