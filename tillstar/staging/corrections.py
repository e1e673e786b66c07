"""Apply corrections that replace or withdraw delivered rows.

A fix has a `fix_id`, the `row_id` of its target row, a `withdraw` flag, and all the fields of its
feed as strings. A fix to an order line may also include a `unit_price`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.datasets import LINEAGE_COLUMNS
from tillstar.operators.frames import union_all
from tillstar.operators.joins import (
    lookup_join_stored,
    prune_by_keys_if_large,
    disable_broadcast_if_large,
)
from tillstar.quality.feeds import FEEDS, FEEDS_WITH_UNIT_PRICE, Feed, FeedFrames
from tillstar.quality.quarantine import build_record_map
from tillstar.quality.rules import build_failure_reasons, build_single_reason
from tillstar.staging.area import StagingArea
from tillstar.storage.scratch import materialize
from tillstar.storage.tables import Load

FIX_OUTCOMES = ("replaced", "withdrawn", "refused", "ignored")

# In order of precedence: if a row has records in several states, the first one applies.
_ROW_STATES = ("pending", "withdrawn", "processed", "quarantined")


def apply_fixes(staging: StagingArea, fix_dfs: FeedFrames, delivery: Load) -> DataFrame:
    """Validate fixes, stage the replacements as a pending `delivery`, and return the outcomes.

    Only the latest fix for a row applies. It is ignored if the row is unknown, withdrawn, or staged
    and already processed. A replacement that fails validation is refused and has no effect.
    Quarantined rows can be corrected at any time.

    Outcomes are written first and take effect atomically when the delivery is marked pending. An
    interrupted call is therefore safe to retry, and rerunning a completed one changes nothing.
    """
    feeds = [feed for feed in FEEDS_WITH_UNIT_PRICE if feed.entity in fix_dfs]
    fixes_df = materialize(
        union_all(_validate_fixes(feed, fix_dfs[feed.entity]) for feed in feeds)
    )
    if not staging.fixes.has(delivery):
        outcomes_df = _add_fix_outcomes(fixes_df, _get_row_states(staging, fixes_df))
        staging.fixes.write(
            outcomes_df.withColumn("loaded_at", delivery.loaded_at), delivery
        )
    recorded_df = staging.fixes.read_loads([delivery.name])
    if not fixes_df.join(
        disable_broadcast_if_large(recorded_df), ["entity", "fix_id"], "anti"
    ).isEmpty():
        raise ValueError(
            f"other fixes were applied as {delivery.name}; give these a new name"
        )

    def get_replacements(feed: Feed) -> DataFrame:
        replacements_df = recorded_df.filter(
            (F.col("entity") == feed.entity) & (F.col("outcome") == "replaced")
        )
        fields = (F.col("record")[name].alias(name) for name in feed.names)
        return feed.valid(replacements_df.select(*LINEAGE_COLUMNS, *fields))

    staging.stage(
        {feed.entity: get_replacements(feed) for feed in feeds}, delivery, source="FIX"
    )
    return recorded_df


def _validate_fixes(feed: Feed, fixes_df: DataFrame) -> DataFrame:
    """Return the fixes with their fields in a `record` map and validation failures in `faults`."""
    missing_columns = [
        field.name
        for field in feed.fields
        if field.optional and field.name not in fixes_df.columns
    ]
    padded_df = fixes_df.withColumns(
        dict.fromkeys(missing_columns, F.lit(None).cast("string"))
    )
    return feed.parse(padded_df).select(
        F.lit(feed.entity).alias("entity"),
        "fix_id",
        "row_id",
        "withdraw",
        build_record_map(feed.names).alias("record"),
        build_failure_reasons(feed.rules() + feed.width_rules()).alias("faults"),
    )


def _get_row_states(staging: StagingArea, fixes_df: DataFrame) -> DataFrame:
    """Return the `last_fix`, `state`, lineage and pending deliveries of each targeted row."""

    def read_staged(deliveries: list[str]) -> DataFrame:
        return union_all(
            staging.tables[feed.entity]
            .read_loads(deliveries)
            .select(F.lit(feed.entity).alias("entity"), *LINEAGE_COLUMNS, "delivery")
            for feed in FEEDS
        )

    state_dfs = (
        read_staged(staging.pending_deliveries()),
        staging.fixes.read_loads(staging.deliveries()).filter("outcome = 'withdrawn'"),
        read_staged(staging.processed_deliveries()),
        staging.quarantine.read(),
    )
    history_df = union_all(
        df.withColumn("rank", F.lit(rank)) for rank, df in enumerate(state_dfs)
    )
    targets_df = fixes_df.groupBy("entity", "row_id").agg(
        F.max("fix_id").alias("last_fix")
    )
    ranked_lineage = F.struct("rank", "batch_id", "received_at", "source_file")
    pending_in = F.when(
        F.col("rank") == _ROW_STATES.index("pending"), F.col("delivery")
    )
    # Retired rows are safe to exclude: each has a replacement or withdrawal record in the history.
    retired_df = disable_broadcast_if_large(staging.retired_rows())
    return (
        targets_df.join(
            prune_by_keys_if_large(history_df, fixes_df, "row_id"),
            ["entity", "row_id"],
            "left",
        )
        .join(retired_df, ["entity", "row_id", "delivery"], "anti")
        .groupBy("entity", "row_id", "last_fix")
        .agg(
            F.min(ranked_lineage).alias("trace"),
            F.collect_set(pending_in).alias("pending_in"),
        )
        .select(
            "*", "trace.*", F.get(F.lit(list(_ROW_STATES)), "trace.rank").alias("state")
        )
    )


def _add_fix_outcomes(fixes_df: DataFrame, states_df: DataFrame) -> DataFrame:
    ignore_reason = (
        F.when(
            F.col("fix_id") < F.col("last_fix"), build_single_reason(None, "later_fix")
        )
        .when(F.isnull("state"), build_single_reason(None, "unknown_row"))
        .when(
            F.col("state") == "withdrawn",
            build_single_reason(None, "already_withdrawn"),
        )
        .when(
            F.col("state") == "processed",
            build_single_reason(None, "already_processed"),
        )
    )
    outcome = (
        F.when(ignore_reason.isNotNull(), "ignored")
        .when(F.col("withdraw"), "withdrawn")
        .when(F.size("faults") > 0, "refused")
        .otherwise("replaced")
    )
    return lookup_join_stored(
        fixes_df, states_df, ["row_id", "entity"], "fix_id"
    ).withColumns(
        {
            "outcome": outcome,
            "reasons": F.when(outcome == "refused", F.col("faults")).otherwise(
                ignore_reason
            ),
            "retires": F.when(
                outcome.isin("replaced", "withdrawn"), F.col("pending_in")
            ),
        }
    )
