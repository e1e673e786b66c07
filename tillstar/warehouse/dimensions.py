"""Insert-only dimensions: new ids get a row and a surrogate key; existing ids are not updated."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.datasets import LINEAGE_COLUMNS
from tillstar.functions.money import PRICE_LIMIT
from tillstar.functions.text import fold, full_name
from tillstar.operators.concurrency import run_concurrently
from tillstar.operators.frames import first_per_key
from tillstar.operators.joins import anti_join_stored, lookup_join_stored
from tillstar.operators.ordered import number_rows
from tillstar.quality.feeds import ACTIVE_PRODUCT_STATUS
from tillstar.quality.quarantine import to_quarantine_rows, build_record_map
from tillstar.quality.rules import (
    ValidationResult,
    Rule,
    all_rules_pass,
    below,
    apply_rules,
    max_length,
    build_single_reason,
)
from tillstar.storage.tables import Load, Table

# Default description for new categories, and default category for products without one.
NEW_CATEGORY_DESCRIPTION = "Categoría importada desde staging"
NO_CATEGORY = "Sin Categoría"

FULL_NAME_WIDTH = 200

# Maps each key column to the highest surrogate key in use outside its dimension.
MaxUsedKeys = Mapping[str, int]


@dataclass(frozen=True)
class Dimension:
    """Defines how staged rows are cleaned, validated and loaded into a dimension by source id."""

    entity: str
    attributes: tuple[str, ...]
    cleaning: Callable[[], dict[str, Column]]
    rules: tuple[Rule, ...]
    defaults: Callable[[Load], dict[str, Column]]

    @property
    def id(self) -> str:
        return f"{self.entity}_id"

    @property
    def key(self) -> str:
        return f"{self.entity}_key"

    def clean(self, staged_df: DataFrame) -> DataFrame:
        cleaned_df = staged_df.withColumns(self.cleaning())
        return cleaned_df.select(self.id, *self.attributes, *LINEAGE_COLUMNS)

    def storable(self, staged_df: DataFrame) -> DataFrame:
        """Return the cleaned rows that satisfy the dimension's column constraints."""
        return self.clean(staged_df).filter(all_rules_pass(self.rules))

    def version(self) -> Column:
        """Return a struct of the normalized attributes for null-safe comparison of rows."""
        return F.struct(
            *(fold(F.col(name).cast("string")).alias(name) for name in self.attributes)
        )

    def candidates(
        self, staged_df: DataFrame, stored_df: DataFrame
    ) -> ValidationResult:
        """Split the cleaned rows whose ids are not in `stored_df` into valid and invalid rows."""
        existing_ids = stored_df.select(self.id)
        new_df = lookup_join_stored(
            self.clean(staged_df), existing_ids, [self.id], "row_id", "anti"
        )
        return apply_rules(new_df, self.rules)

    def conflicts(self, staged_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Return the new ids that are staged with conflicting attribute values."""
        version_counts = (
            self.storable(staged_df)
            .groupBy(self.id, self.version().alias("version"))
            .agg(F.count("*").alias("row_count"), F.min("row_id").alias("first_row_id"))
        )
        id_counts = version_counts.groupBy(self.id).agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("versions"),
            F.min("first_row_id").alias("first_row_id"),
        )
        return anti_join_stored(id_counts.filter("versions > 1"), stored_df, [self.id])

    def insert_new(
        self, staged_df: DataFrame, table: Table, load: Load, taken: MaxUsedKeys
    ) -> None:
        """Insert the first valid row of each new id, assigning consecutive keys in input order."""
        if table.has(load):
            return
        deduplicated_df = first_per_key(self.storable(staged_df), [self.id], "row_id")
        new_df = anti_join_stored(deduplicated_df, table.read(), [self.id])
        keyed_df = _assign_surrogate_keys(
            new_df, ["row_id", self.id], self.key, table, taken
        )
        table.write(
            keyed_df.withColumns({**self.defaults(load), "loaded_at": load.loaded_at}),
            load,
        )

    def refused(self, staged_df: DataFrame, table: Table, load: Load) -> DataFrame:
        """Return the rows of new ids that are invalid or conflict with the inserted row.

        Must be called after `insert_new`.
        """
        valid_df, invalid_df = self.candidates(staged_df, table.read(without=load))
        inserted_df = table.read_loads([load.name]).select(
            self.id, self.version().alias("chosen")
        )
        joined_df = lookup_join_stored(valid_df, inserted_df, [self.id], "row_id")
        return self.turn_away(
            invalid_df, joined_df.filter(self.version() != F.col("chosen"))
        )

    def turn_away(
        self, rejected_df: DataFrame, conflicting_df: DataFrame | None = None
    ) -> DataFrame:
        """Convert invalid rows, and any conflicting rows, to the quarantine schema."""
        if conflicting_df is not None:
            with_reasons = conflicting_df.withColumn(
                "reasons", build_single_reason(self.id, "conflict")
            )
            rejected_df = rejected_df.unionByName(
                with_reasons.select(*rejected_df.columns)
            )
        return to_quarantine_rows(
            rejected_df,
            f"{self.entity}s",
            build_record_map([self.id, *self.attributes]),
        )


CUSTOMER = Dimension(
    "customer",
    attributes=("full_name", "email", "phone", "city", "country", "segment"),
    cleaning=lambda: {"full_name": full_name("first_name", "last_name")},
    rules=(max_length("full_name", FULL_NAME_WIDTH),),
    defaults=lambda load: {
        "registered_on": F.lit(load.time.date()),
        "active": F.lit(True),
    },
)
PRODUCT = Dimension(
    "product",
    attributes=("product_name", "category", "price"),
    cleaning=lambda: {
        "product_name": F.trim("product_name"),
        "category": F.coalesce(F.trim("category"), F.lit(NO_CATEGORY)),
    },
    rules=(below("price", PRICE_LIMIT),),
    defaults=lambda load: {"status": F.lit(ACTIVE_PRODUCT_STATUS)},
)


def build_category_lookup(categories: DataFrame) -> DataFrame:
    """Map each `folded_name` to its `category_key`, using the lowest key for duplicate names."""
    by_name = categories.groupBy(fold("category_name").alias("folded_name"))
    return by_name.agg(F.min("category_key").alias("category_key"))


def insert_categories(
    staged_products: DataFrame, table: Table, load: Load, taken: MaxUsedKeys
) -> None:
    """Insert new categories referenced by staged products, even if those products are rejected."""
    if table.has(load):
        return
    staged_names = staged_products.select(F.trim("category").alias("name")).filter(
        "name != ''"
    )
    distinct_names = staged_names.groupBy(fold("name").alias("folded_name")).agg(
        F.min("name").alias("category_name")
    )
    existing_names = table.read().select(fold("category_name").alias("folded_name"))
    new_df = distinct_names.join(existing_names, "folded_name", "anti")
    keyed_df = _assign_surrogate_keys(
        new_df, ["folded_name"], "category_key", table, taken
    )
    defaults = {
        "description": F.lit(NEW_CATEGORY_DESCRIPTION),
        "loaded_at": load.loaded_at,
    }
    table.write(keyed_df.withColumns(defaults), load)


def _assign_surrogate_keys(
    new_df: DataFrame,
    order_by: list[str],
    key_column: str,
    table: Table,
    taken: MaxUsedKeys,
) -> DataFrame:
    numbered_df, max_key = run_concurrently(
        table.spark,
        partial(number_rows, new_df, order_by, key_column),
        partial(table.highest, key_column),
    )
    return numbered_df.withColumn(
        key_column, F.col(key_column) + max(max_key, taken.get(key_column, max_key))
    )
