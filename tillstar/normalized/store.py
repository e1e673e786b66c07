"""Insert-only storage for the normalised tables. Loads add new keys and never update rows."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.normalized import offers
from tillstar.normalized.offers import Offer
from tillstar.operators.concurrency import background
from tillstar.operators.frames import union_all
from tillstar.operators.joins import anti_join_stored, lookup_join
from tillstar.operators.ordered import number_rows
from tillstar.quality.feeds import ACTIVE_PRODUCT_STATUS, FeedFrames
from tillstar.quality.quarantine import (
    to_quarantine_rows,
    get_quarantine_table,
    build_record_map,
)
from tillstar.quality.rules import all_rules_pass, build_failure_reasons
from tillstar.storage import files
from tillstar.storage.scratch import scratch_scope
from tillstar.storage.tables import Load, Table

# `row_id` identifies the source row that was inserted.
SCHEMAS = {
    "customers": """customer_id bigint, first_name string, last_name string, email string,
        phone string, city string, country string, segment string, active boolean, row_id bigint,
        loaded_at timestamp_ntz""",
    "categories": """category_id bigint, category_name string, description string, row_id bigint,
        loaded_at timestamp_ntz, folded_name string""",
    "products": """product_id bigint, product_name string, category_id bigint, price decimal(10,2),
        stock int, status string, row_id bigint, loaded_at timestamp_ntz""",
    "orders": """order_id bigint, customer_id bigint, order_date date, status string,
        row_id bigint, loaded_at timestamp_ntz""",
    "order_lines": """order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2),
        line_total decimal(12,2), row_id bigint""",
}

# Adds the target table's remaining columns to the accepted rows.
Finalizer = Callable[[DataFrame], DataFrame]


class NormalizedStore:
    """A directory containing the five normalised tables and a quarantine for rejected rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.tables = {
            name: Table(spark, files.join(path, name), schema)
            for name, schema in SCHEMAS.items()
        }
        self.quarantine = get_quarantine_table(spark, path)

    def load(self, valid_feeds: FeedFrames, load: Load) -> None:
        """Load the valid rows of each feed into their tables, parent tables first.

        A row is skipped if its key already exists or was inserted by an earlier row in this load.
        Otherwise it is rejected and quarantined if it violates a constraint, or inserted if not.
        Rejecting a parent row cascades to its child rows.
        """
        with scratch_scope(self.spark), background(self.spark) as submit:
            for name, candidates, finalize in self._offers(valid_feeds):
                table = self.tables[name]
                if not table.has(load):
                    new_df = anti_join_stored(
                        candidates.winners(), table.read(), candidates.key
                    )
                    table.write(
                        finalize(new_df).withColumn("loaded_at", load.loaded_at), load
                    )
                submit(self._quarantine, name, candidates, load)

    def account(self, valid_feeds: FeedFrames, load: Load) -> DataFrame:
        """Count the input, inserted, skipped and rejected rows per table for a completed load."""
        inputs = dict(valid_feeds)
        if "products" in valid_feeds:
            inputs["categories"] = offers.prepare_categories(
                valid_feeds["products"]
            ).rows
        count_dfs = []
        for name, rows in inputs.items():
            dfs_by_metric = {
                "offered": rows,
                "inserted": self.tables[name].read_loads([load.name]),
                "rejected": self.quarantine.read_loads([load.part(name).name]),
            }
            count_dfs += [
                df.selectExpr(f"'{name}' AS table_name", f"count(*) AS {metric}")
                for metric, df in dfs_by_metric.items()
            ]
        total, inserted, rejected = map(F.sum, ("offered", "inserted", "rejected"))
        return (
            union_all(count_dfs)
            .groupBy("table_name")
            .agg(
                total.alias("offered"),
                inserted.alias("inserted"),
                (total - inserted - rejected).alias("skipped"),
                rejected.alias("rejected"),
            )
        )

    def _offers(
        self, valid_feeds: FeedFrames
    ) -> Iterator[tuple[str, Offer, Finalizer]]:
        """Yield each table's candidates lazily, so parents are written before they are read."""
        tables = self.tables
        if "customers" in valid_feeds:
            yield "customers", offers.prepare_customers(
                valid_feeds["customers"]
            ), _finalize_customers
        if "products" in valid_feeds:
            yield "categories", offers.prepare_categories(
                valid_feeds["products"]
            ), self._finish_categories
            yield "products", offers.prepare_products(
                valid_feeds["products"]
            ), self._finish_products
        if "orders" in valid_feeds:
            candidates = offers.prepare_orders(
                valid_feeds["orders"], tables["customers"].read()
            )
            yield "orders", candidates, _finalize_orders
        if "order_lines" in valid_feeds:
            parent_dfs = (tables["orders"].read(), tables["products"].read())
            candidates = offers.prepare_order_lines(
                valid_feeds["order_lines"], *parent_dfs
            )
            yield "order_lines", candidates.materialized(), _finalize_order_lines

    def _quarantine(self, name: str, candidates: Offer, load: Load) -> None:
        table = self.tables[name]
        existing_df = table.read(without=load).select(
            *candidates.key, F.lit(True).alias("was_stored")
        )
        inserted_df = table.read_loads([load.name]).selectExpr(
            *candidates.key, "row_id AS winner_row_id"
        )
        failed_df = candidates.rows.filter(~all_rules_pass(candidates.rules))
        rejected_df = lookup_join(
            failed_df,
            union_all([existing_df, inserted_df]),
            candidates.key,
            "row_id",
            "left",
        ).filter(
            "was_stored IS NULL AND (winner_row_id IS NULL OR winner_row_id > row_id)"
        )
        with_reasons_df = rejected_df.withColumn(
            "reasons", build_failure_reasons(candidates.rules)
        )
        rows = to_quarantine_rows(
            with_reasons_df, name, build_record_map(candidates.feed.names)
        )
        self.quarantine.write(rows, load.part(name))

    def _finish_categories(self, rows: DataFrame) -> DataFrame:
        max_id = self.tables["categories"].highest("category_id")
        names_df = rows.select("category_name", "folded_name", "row_id")
        numbered_df = number_rows(names_df, ["row_id"], "category_id", after=max_id)
        return numbered_df.withColumn("description", F.lit(None))

    def _finish_products(self, rows: DataFrame) -> DataFrame:
        category_ids_df = (
            self.tables["categories"].read().select("folded_name", "category_id")
        )
        joined_df = lookup_join(rows, category_ids_df, ["folded_name"], "product_id")
        return joined_df.withColumn("status", F.lit(ACTIVE_PRODUCT_STATUS))


def _finalize_customers(rows: DataFrame) -> DataFrame:
    return rows.withColumn("active", F.lit(True))


def _finalize_orders(rows: DataFrame) -> DataFrame:
    return rows.withColumn("order_date", F.col("order_day"))


def _finalize_order_lines(rows: DataFrame) -> DataFrame:
    return rows.withColumnRenamed("total_price", "line_total")
