"""Cross-table checks: orphaned keys, lost revenue, and normalized vs. star reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import total
from tillstar.normalized.offers import accepted_parents
from tillstar.operators.frames import union_all
from tillstar.quality.feeds import (
    CUSTOMERS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    FeedFrames,
    filter_valid_rows,
)
from tillstar.quality.rules import all_rules_pass
from tillstar.warehouse.star import StarSnapshot

# Foreign keys of the normalized tables, as (name, child feed, parent feed).
_FEED_RELATIONS = (
    ("order_customer", ORDERS, CUSTOMERS),
    ("line_order", ORDER_LINES, ORDERS),
    ("line_product", ORDER_LINES, PRODUCTS),
)


def find_feed_orphans(raw_feeds: FeedFrames) -> DataFrame:
    """Return the parent ids that valid rows reference but that the normalized load lacks.

    `cause` is `refused` if the parent was rejected, or `absent` if it was never received.
    """
    valid_feeds = filter_valid_rows(raw_feeds)
    parents_by_entity = accepted_parents(valid_feeds)
    orphan_dfs = []
    for relation, child, parent in _FEED_RELATIONS:
        id_field = parent.fields[0]
        child_counts = _count_children(
            valid_feeds[child.entity], relation, id_field.name
        )
        missing_parents = _anti_join_parents(
            child_counts, parents_by_entity[parent.entity], id_field.name
        )
        received_ids = raw_feeds[parent.entity].select(
            id_field.read().alias("parent_id"), F.lit("refused").alias("cause")
        )
        orphan_dfs.append(
            missing_parents.join(received_ids.distinct(), "parent_id", "left")
        )
    return union_all(orphan_dfs).select(
        "relation",
        "parent_id",
        "child_rows",
        F.coalesce("cause", F.lit("absent")).alias("cause"),
    )


def find_fact_orphans(star: StarSnapshot) -> DataFrame:
    """Return the foreign keys in the fact table that have no matching dimension row."""
    dimensions = {
        "customer": star.customers,
        "product": star.products,
        "category": star.categories,
    }
    orphan_dfs = [
        _anti_join_parents(
            _count_children(star.facts, f"fact_{name}", f"{name}_key"),
            dimension_df,
            f"{name}_key",
        )
        for name, dimension_df in dimensions.items()
    ]
    outside_calendar_df = star.facts.filter(~star.calendar.covers(F.col("date_key")))
    orphan_dfs.append(_count_children(outside_calendar_df, "fact_date", "date_key"))
    return union_all(orphan_dfs).withColumn("cause", F.lit("absent"))


def reconcile_orders(
    lines: DataFrame, new_facts: DataFrame, existing_facts: DataFrame
) -> DataFrame:
    """Return orders whose normalized lines and new facts differ in count or summed `total_price`."""
    combined_df = union_all(
        [
            lines.selectExpr("order_id", "total_price AS normalized"),
            new_facts.selectExpr("order_id", "total_price AS star"),
            existing_facts.selectExpr("order_id", "true AS stored"),
        ]
    )
    order_totals = combined_df.groupBy("order_id").agg(
        F.count("normalized").alias("normalized_lines"),
        F.count("star").alias("star_lines"),
        total("normalized").alias("normalized_total"),
        total("star").alias("star_total"),
        (F.count("stored") > 0).alias("in_stored_fact"),
    )
    mismatch_kind = (
        F.when(F.col("star_lines") == 0, "only_normalized")
        .when(F.col("normalized_lines") == 0, "only_star")
        .otherwise("differs")
    )
    mismatched_df = order_totals.filter(
        "normalized_lines != star_lines OR normalized_total != star_total"
    )
    return mismatched_df.select(
        "order_id", mismatch_kind.alias("kind"), *order_totals.columns[1:]
    )


def build_revenue_bridge(raw_lines: DataFrame, matched_df: DataFrame) -> DataFrame:
    """Return the signed adjustments per batch that reconcile `delivered` lines to `loaded` facts.

    A line is subtracted as `invalid` or, if none of its line-order pairs is loaded, under the
    reject reason of its first pair. `repeated_order` adds the extra facts produced by duplicate
    order rows. Unparseable amounts count as 0.
    """
    parsed_df = ORDER_LINES.parse(raw_lines).withColumn(
        "valid", all_rules_pass(ORDER_LINES.rules())
    )
    validation_steps = parsed_df.selectExpr(
        "batch_id",
        "_total_price AS total_price",
        "stack(2, 'delivered', 1L, 'invalid', if(valid, 0L, -1L)) AS (step, lines)",
    )
    load_steps = (
        matched_df.groupBy("batch_id", "line_row_id", "total_price")
        .agg(
            F.count_if(F.isnull("reason")).alias("facts"),
            F.min(F.struct("order_row_id", "reason"))["reason"].alias("reason"),
        )
        .selectExpr(
            "batch_id",
            "total_price",
            """stack(2, if(facts = 0, reason, 'repeated_order'), facts - 1, 'loaded', facts)
                AS (step, lines)""",
        )
    )
    by_step = (
        validation_steps.unionByName(load_steps)
        .filter("lines != 0")
        .groupBy("batch_id", "step")
    )
    amount = F.coalesce(F.sum(F.col("total_price") * F.col("lines")), F.lit(0))
    return by_step.agg(
        F.sum("lines").alias("lines"), amount.cast("decimal(28,2)").alias("amount")
    )


def _count_children(df: DataFrame, relation: str, foreign_key: str) -> DataFrame:
    """Count child rows per parent id. Aggregating before the join avoids skew on hot keys."""
    parent_id = F.col(foreign_key).cast("bigint").alias("parent_id")
    counts = df.groupBy(parent_id).agg(F.count("*").alias("child_rows"))
    return counts.select(F.lit(relation).alias("relation"), "*")


def _anti_join_parents(
    child_counts: DataFrame, parents: DataFrame, join_key: str
) -> DataFrame:
    return child_counts.join(
        parents.select(F.col(join_key).alias("parent_id")), "parent_id", "anti"
    )
