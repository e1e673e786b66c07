"""Change handling for existing customers, products and sales, which insert-only loads skip."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import fold
from tillstar.operators.frames import first_per_key, last_per_key, union_all
from tillstar.operators.joins import (
    HotKeys,
    skew_join,
    lookup_join,
    prune_by_keys_if_large,
)
from tillstar.operators.ordered import (
    next_value,
    number_rows,
    with_window_measures,
    previous_non_null,
    row_number,
)
from tillstar.storage.tables import Load, SnapshotTable
from tillstar.warehouse.dimensions import CUSTOMER, Dimension, MaxUsedKeys
from tillstar.warehouse.star import StarSnapshot


def find_stale_attributes(
    dimension: Dimension, staged_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return one row per stored attribute that differs from the latest staged row for its ID."""
    values = F.struct(
        *(F.col(name).cast("string").alias(name) for name in dimension.attributes)
    )
    latest_df = last_per_key(
        dimension.clean(staged_df), [dimension.id], "row_id"
    ).select(
        dimension.id,
        "row_id",
        values.alias("new"),
        dimension.version().alias("new_version"),
    )
    existing_df = first_per_key(stored_df, [dimension.id], dimension.key).select(
        dimension.id, values.alias("old"), dimension.version().alias("old_version")
    )
    comparisons = (
        F.struct(
            F.lit(name).alias("field"),
            F.col("old")[name].alias("stored_value"),
            F.col("new")[name].alias("feed_value"),
            F.col("old_version")[name]
            .eqNullSafe(F.col("new_version")[name])
            .alias("agrees"),
        )
        for name in dimension.attributes
    )
    changed_df = existing_df.join(latest_df, dimension.id).filter(
        "old_version != new_version"
    )
    comparisons_df = changed_df.select(
        F.lit(dimension.entity).alias("entity"),
        F.col(dimension.id).alias("source_id"),
        F.inline(F.array(*comparisons)),
        "row_id",
    )
    return comparisons_df.filter("NOT agrees").drop("agrees")


def find_stale_facts(
    star: StarSnapshot, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the stored facts that differ from the latest staged row for their order or sale.

    Stored values appear alongside the `delivered_` columns, which are null if nothing was staged.
    """
    latest_statuses = last_per_key(orders, ["order_id"], "row_id").selectExpr(
        "order_id", "status AS delivered_status"
    )
    latest_sales = last_per_key(lines, ["order_id", "product_id"], "row_id").selectExpr(
        "order_id",
        "product_id",
        "quantity AS delivered_quantity",
        "total_price AS delivered_total",
    )
    staged_order_ids = union_all(df.select("order_id") for df in (orders, lines))
    candidate_facts = prune_by_keys_if_large(star.facts, staged_order_ids, "order_id")
    product_ids = star.products.select("product_key", "product_id")
    facts = lookup_join(
        candidate_facts, product_ids, ["product_key"], "fact_key", "left"
    )
    hot_orders = HotKeys(candidate_facts, ["order_id"], ["fact_key"])
    hot_sales = HotKeys(
        facts, ["order_id", "product_id"], ["fact_key"], within=hot_orders
    )
    with_status = skew_join(facts, latest_statuses, hot_orders, "left")
    is_stale = (
        (fold("order_status") != fold("delivered_status"))
        | (F.col("quantity") != F.col("delivered_quantity"))
        | (F.col("line_total") != F.col("delivered_total"))
    )
    stale_df = skew_join(with_status, latest_sales, hot_sales, "left").filter(is_stale)
    return stale_df.select(
        "fact_key",
        "order_id",
        "product_id",
        "order_status",
        "delivered_status",
        "quantity",
        "delivered_quantity",
        "line_total",
        "delivered_total",
    )


def upsert_customers(
    staged_df: DataFrame, table: SnapshotTable, load: Load, max_used_keys: MaxUsedKeys
) -> None:
    """Upsert the latest row for each customer ID into the dimension (SCD Type 1).

    Surrogate keys are preserved. A row keeps its `loaded_at` unless this load changed it.
    """
    if table.has(load):
        return
    stored_df = table.read()
    latest_df = last_per_key(CUSTOMER.storable(staged_df), [CUSTOMER.id], "row_id")
    incoming_df = latest_df.select(
        CUSTOMER.id,
        F.struct(*CUSTOMER.attributes, load.loaded_at.alias("loaded_at")).alias("new"),
        CUSTOMER.version().alias("new_version"),
    )
    joined_df = lookup_join(
        stored_df, incoming_df, [CUSTOMER.id], CUSTOMER.key, "left"
    ).withColumn("differs", CUSTOMER.version() != F.col("new_version"))
    updated_df = joined_df.withColumns(
        {
            name: F.when(F.col("differs"), F.col("new")[name]).otherwise(F.col(name))
            for name in (*CUSTOMER.attributes, "loaded_at")
        }
    )
    new_df = latest_df.join(stored_df, CUSTOMER.id, "anti")
    max_key = max(table.highest(CUSTOMER.key), max_used_keys.get(CUSTOMER.key, 0))
    keyed_df = number_rows(new_df, [CUSTOMER.id], CUSTOMER.key, after=max_key)
    inserted_df = keyed_df.withColumns(
        {**CUSTOMER.defaults(load), "loaded_at": load.loaded_at}
    )
    table.write(union_all([updated_df, inserted_df]), load)


def build_customer_history(staged_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Build each customer's SCD Type 2 history: the stored row, then one version per change.

    Consecutive duplicates do not create a new version, but reverting to earlier values does.
    """
    columns = [CUSTOMER.id, *CUSTOMER.attributes]
    existing_df = first_per_key(stored_df, [CUSTOMER.id], CUSTOMER.key)
    timeline_df = union_all(
        [
            existing_df.selectExpr(
                *columns, "false AS delivered", "loaded_at AS valid_from"
            ),
            CUSTOMER.clean(staged_df).selectExpr(
                *columns, "true AS delivered", "received_at AS valid_from", "row_id"
            ),
        ]
    )
    order_by = ["delivered", "valid_from", "row_id"]
    with_previous = with_window_measures(
        timeline_df,
        [CUSTOMER.id],
        order_by,
        before=previous_non_null(CUSTOMER.version()),
    )
    changes_df = with_previous.filter(
        ~CUSTOMER.version().eqNullSafe(F.col("before"))
    ).drop("before")
    versions_df = with_window_measures(
        changes_df,
        [CUSTOMER.id],
        order_by,
        version_no=row_number(),
        valid_to=next_value(F.col("valid_from")),
    )
    return versions_df.selectExpr(
        CUSTOMER.id,
        "int(version_no) AS version_no",
        *CUSTOMER.attributes,
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
