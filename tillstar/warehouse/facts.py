"""Load staged order lines into the fact table. Each line is loaded or rejected with a reason."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import LINE_TOTAL_LIMIT, PRICE_LIMIT, QUANTITY_LIMIT
from tillstar.functions.parsing import read_date
from tillstar.functions.text import fold
from tillstar.operators.concurrency import run_concurrently
from tillstar.operators.frames import first_per_key
from tillstar.operators.joins import (
    HotKeys,
    skew_join,
    lookup_join,
    lookup_join_stored,
    prune_by_keys,
    prune_by_keys_if_large,
)
from tillstar.operators.keys import sparse_surrogate_key
from tillstar.operators.sizes import is_small
from tillstar.storage.scratch import materialize
from tillstar.storage.tables import Load, write_to_tables
from tillstar.warehouse.dimensions import build_category_lookup
from tillstar.warehouse.star import StarSnapshot, Warehouse

# The columns that identify a sale in the fact table.
FACT_NATURAL_KEY = ("order_id", "product_key")

# Sentinel for facts with a null batch id; lower than any real batch id.
_NO_BATCH_ID = -(2**32)


class FactMatcher:
    """Joins order lines to their orders and looks up customer, product, date and category keys."""

    def __init__(self, orders: DataFrame, star: StarSnapshot):
        self._calendar = star.calendar
        order_headers = orders.select(
            "order_id",
            "customer_id",
            F.col("row_id").alias("order_row_id"),
            F.col("batch_id").alias("order_batch_id"),
            F.col("status").alias("order_status"),
            star.calendar.key_of(read_date(F.col("order_date"))).alias("date_key"),
        )
        customers = star.customers.groupBy("customer_id").agg(
            F.min("customer_key").alias("customer_key")
        )
        products = star.products.select(
            "product_id", "product_key", fold("category").alias("folded_name")
        )
        # Look up customers per order and categories per product before the join to lines fans out.
        self._orders = lookup_join_stored(
            order_headers, customers, ["customer_id"], "order_row_id", "left"
        )
        self._hot_headers = HotKeys(order_headers, ["order_id"], ["order_row_id"])
        self._catalog = lookup_join(
            first_per_key(products, ["product_id"], "product_key"),
            build_category_lookup(star.categories),
            ["folded_name"],
            "product_id",
            "left",
        ).drop("folded_name")

    def prepare(self) -> "FactMatcher":
        """Materialize the order and product lookups for reuse across `match` calls."""
        tasks = (partial(materialize, df) for df in (self._orders, self._catalog))
        self._orders, self._catalog = run_concurrently(
            self._orders.sparkSession, *tasks
        )
        return self

    def match(
        self, lines: DataFrame, facts: DataFrame, open_batches: bool = False
    ) -> DataFrame:
        """Join each line to every row of its order; `reason` is null for pairs that are new facts.

        Sales already in `facts` are not loaded again. With `open_batches`, a batch may span
        several calls, so sales loaded by the line's own batch are not treated as duplicates.
        """
        lines = lines.selectExpr(
            "row_id AS line_row_id",
            "batch_id",
            "order_id",
            "product_id",
            "quantity",
            "unit_price",
            "total_price",
        )
        existing_sales = _get_distinct_sales(prune_by_keys(facts, lines, "order_id"))
        hot_order_keys = HotKeys(lines, ["order_id"], ["line_row_id"])
        with_product = lookup_join_stored(
            lines, self._catalog, ["product_id"], "line_row_id", "left"
        )
        hot_sale_keys = HotKeys(
            with_product, FACT_NATURAL_KEY, ["line_row_id"], within=hot_order_keys
        )
        with_existing = skew_join(with_product, existing_sales, hot_sale_keys, "left")
        orders = prune_by_keys_if_large(self._orders, lines, "order_id")
        matched_df = skew_join(
            with_existing,
            orders,
            hot_order_keys,
            "left",
            self._hot_headers,
            is_small(self._orders),
        )
        stored_batch_id = F.col("stored_by")
        already_loaded = (
            stored_batch_id != F.col("batch_id")
            if open_batches
            else stored_batch_id.isNotNull()
        )
        return matched_df.withColumn("reason", self._reason(already_loaded)).drop(
            "stored_by"
        )

    def _reason(self, already_loaded: Column) -> Column:
        has_overflow = (
            (F.col("quantity") >= QUANTITY_LIMIT)
            | (F.col("unit_price") >= PRICE_LIMIT)
            | (F.col("total_price") >= LINE_TOTAL_LIMIT)
        )
        return (
            F.when(F.isnull("order_row_id"), "no_order")
            .when(F.isnull("customer_key"), "unknown_customer")
            .when(F.isnull("product_key"), "unknown_product")
            .when(F.isnull("date_key"), "bad_date")
            .when(~self._calendar.covers(F.col("date_key")), "outside_calendar")
            .when(F.isnull("category_key"), "no_category")
            .when(has_overflow, "overflow")
            .when(already_loaded, "already_loaded")
        )


def append_facts(warehouse: Warehouse, matched_df: DataFrame, load: Load) -> None:
    """Append the rows from `FactMatcher.match` that have no reject reason to the fact table."""
    warehouse.facts.write(
        _to_fact_rows(warehouse, matched_df.filter("reason IS NULL"), load), load
    )


def append_rejects(warehouse: Warehouse, matched_df: DataFrame, load: Load) -> None:
    rejected_df = matched_df.filter("reason IS NOT NULL").withColumn(
        "loaded_at", load.loaded_at
    )
    warehouse.fact_rejects.write(rejected_df, load)


def write_matched(warehouse: Warehouse, matched_df: DataFrame, load: Load) -> None:
    """Append both facts and rejects in a single pass, so the upstream joins run only once."""
    tables_by_outcome = {"loaded": warehouse.facts, "rejected": warehouse.fact_rejects}
    write_to_tables(
        _to_fact_rows(warehouse, matched_df, load), "outcome", tables_by_outcome, load
    )


def with_source_ids(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Join stored facts to their dimensions to add the source ids and the product category."""
    customers = warehouse.customers.read().select("customer_key", "customer_id")
    products = warehouse.products.read().select("product_key", "product_id", "category")
    with_customer = skew_join(
        facts, customers, HotKeys(facts, ["customer_key"], ["fact_key"])
    )
    return skew_join(
        with_customer, products, HotKeys(facts, ["product_key"], ["fact_key"])
    )


def _to_fact_rows(warehouse: Warehouse, matched_df: DataFrame, load: Load) -> DataFrame:
    """Assign surrogate keys, sorting each partition by date to enable data skipping in reports."""
    fact_columns = {
        "fact_key": sparse_surrogate_key(after=warehouse.highest_fact_key()),
        "line_total": F.col("total_price"),
        "loaded_at": load.loaded_at,
    }
    with_outcome = matched_df.selectExpr(
        "*", "if(reason IS NULL, 'loaded', 'rejected') AS outcome"
    )
    sort_columns = ("outcome", "date_key", "order_id", "line_row_id", "order_row_id")
    return with_outcome.sortWithinPartitions(*sort_columns).withColumns(fact_columns)


def _get_distinct_sales(facts: DataFrame) -> DataFrame:
    """Return one row per stored sale, with the lowest batch id that loaded it."""
    batch_id = F.coalesce("batch_id", F.lit(_NO_BATCH_ID))
    return facts.groupBy(*FACT_NATURAL_KEY).agg(F.min(batch_id).alias("stored_by"))
