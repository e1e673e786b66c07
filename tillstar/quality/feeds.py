"""Field definitions, parsing and validation for the four sales feeds."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.datasets import LINEAGE_SCHEMA, LINEAGE_COLUMNS, read_table
from tillstar.functions.money import unit_price
from tillstar.functions.parsing import AMOUNT_TYPE, read_amount, read_date, read_integer
from tillstar.operators.concurrency import run_concurrently
from tillstar.operators.frames import evaluate_once, union_all
from tillstar.operators.sizes import is_small
from tillstar.quality.quarantine import (
    to_quarantine_rows,
    build_record_map,
    with_validation_results,
)
from tillstar.quality.rules import (
    ValidationResult,
    Rule,
    all_rules_pass,
    apply_rules,
    max_length,
    required,
)
from tillstar.storage.scratch import materialize
from tillstar.storage.tables import Load

TEXT = "string"
INTEGER = "bigint"
AMOUNT = AMOUNT_TYPE
_PARSERS: dict[str, Callable[[Column], Column]] = {
    INTEGER: read_integer,
    AMOUNT: read_amount,
}


@dataclass(frozen=True)
class Field:
    """Definition of one field in a feed record.

    `header` is the alternative column name in CSV files and `width` is the staging column width.
    `minimum` is the lower bound on a numeric value or string length. A field with a `default` may
    be missing. An `essential` field is required even under lenient validation. `blank` is the fill
    value used when a table being conformed to the feed lacks the column entirely. An `optional`
    numeric field may be missing or empty.
    """

    name: str
    header: str | None = None
    type: str = TEXT
    minimum: int = 0
    width: int | None = None
    default: str | None = None
    essential: bool = False
    blank: str = ""
    optional: bool = False

    @property
    def value(self) -> str:
        """SQL expression for the field's value in the output of `Feed.parse`."""
        if self.type != TEXT:
            return f"_{self.name}"
        return (
            self.name
            if self.default is None
            else f"coalesce({self.name}, '{self.default}')"
        )

    def read(self) -> Column:
        """Parse a numeric field from its raw string, returning null if it is unparseable."""
        return _PARSERS[self.type](F.col(self.name))

    def rules(self) -> list[Rule]:
        rules = [] if self.default else [required(self.name)]
        if self.type != TEXT:
            rules.append(Rule(self.name, "unreadable", f"{self.value} IS NOT NULL"))
            rules.append(
                Rule(self.name, "out_of_range", f"{self.value} >= {self.minimum}")
            )
        elif self.minimum:
            rules.append(
                Rule(self.name, "too_short", f"length({self.name}) >= {self.minimum}")
            )
        if self.optional:
            is_empty = f"coalesce({self.name}, '') = ''"
            return [
                replace(rule, condition=f"{is_empty} OR {rule.condition}")
                for rule in rules
            ]
        return rules


@dataclass(frozen=True)
class Feed:
    """Schema and validation rules for one source entity. The first field is its ID."""

    entity: str
    fields: tuple[Field, ...]

    @property
    def table(self) -> str:
        return f"feed_{self.entity}"

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def types(self) -> dict[str, str]:
        """Column types of a valid row, by name. Order lines also include `unit_price`."""
        derived_types = {"unit_price": AMOUNT} if "total_price" in self.names else {}
        return {field.name: field.type for field in self.fields} | derived_types

    @property
    def schema(self) -> str:
        """DDL schema of a valid row, including the lineage columns."""
        return ", ".join(
            [LINEAGE_SCHEMA, *(f"{name} {dtype}" for name, dtype in self.types.items())]
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read_table(spark, data_dir, self.table)

    def conform(
        self, df: DataFrame, row_id: Column, source: str, load: Load
    ) -> DataFrame:
        """Conform a table from another source to this feed's raw schema for validation.

        Columns are matched by field name, falling back to the CSV header name. Only missing
        columns are filled in; existing nulls are preserved. `row_id` must be unique per row.
        """

        def to_raw_column(field: Field) -> Column:
            matching_cols = [
                name for name in (field.name, field.header) if name in df.columns
            ]
            value = (
                F.col(matching_cols[0])
                if matching_cols
                else F.lit(field.default or field.blank)
            )
            return value.cast("string").alias(field.name)

        lineage = (
            row_id.cast("bigint"),
            F.lit(None).cast("int"),
            load.loaded_at,
            F.lit(source),
        )
        lineage_cols = (
            value.alias(name)
            for name, value in zip(LINEAGE_COLUMNS, lineage, strict=True)
        )
        return df.select(*lineage_cols, *map(to_raw_column, self.fields))

    def parse(self, raw_df: DataFrame) -> DataFrame:
        """Add the parsed numeric columns used by the rules, keeping the raw string columns."""
        return evaluate_once(raw_df, self._numbers)

    def rules(self) -> list[Rule]:
        """Return the rules that a parsed row must pass to be valid."""
        return [rule for field in self.fields for rule in field.rules()]

    def width_rules(self) -> list[Rule]:
        """Return the length rules that a valid row must also pass to be staged."""
        return [
            max_length(field.name, field.width) for field in self.fields if field.width
        ]

    def lenient_rules(self) -> list[Rule]:
        """Return the not-null rules that a raw row must pass to be kept as unvalidated strings."""
        return [required(field.name) for field in self.fields if field.essential]

    def validate(self, raw_df: DataFrame) -> ValidationResult:
        """Split raw rows into typed valid rows and invalid rows in the quarantine schema."""
        valid_df, invalid_df = apply_rules(self.parse(raw_df), self.rules())
        return ValidationResult(
            self._typed(valid_df),
            self.turn_away(invalid_df, build_record_map(self.names)),
        )

    def judge(self, raw_df: DataFrame) -> DataFrame:
        """Return all rows with typed fields and validation results, for single-pass validation."""
        validated_df = with_validation_results(
            self.parse(raw_df), self.rules(), build_record_map(self.names)
        )
        return self._typed(
            validated_df,
            [name for name in validated_df.columns if name not in self.types],
        )

    def valid(self, raw_df: DataFrame) -> DataFrame:
        return self._typed(self.parse(raw_df).filter(all_rules_pass(self.rules())))

    def staged(self, raw_df: DataFrame) -> DataFrame:
        """Return the valid rows whose strings fit the staging column widths."""
        return self.valid(raw_df).filter(all_rules_pass(self.width_rules()))

    def turn_away(self, failed_df: DataFrame, record: Column) -> DataFrame:
        """Convert failed rows to the quarantine schema."""
        return to_quarantine_rows(failed_df, self.entity, record)

    @cached_property
    def _numbers(self) -> dict[str, Column]:
        return {
            field.value: field.read() for field in self.fields if field.type != TEXT
        }

    def _typed(
        self, parsed_df: DataFrame, passthrough_cols: Iterable[str] = LINEAGE_COLUMNS
    ) -> DataFrame:
        field_exprs = (f"{field.value} AS {field.name}" for field in self.fields)
        typed_df = parsed_df.selectExpr(*passthrough_cols, *field_exprs)
        if "unit_price" not in self.types:
            return typed_df
        source_price = (
            F.col("unit_price") if "unit_price" in self.names else F.lit(None)
        )
        derived_price = unit_price(F.col("total_price"), F.col("quantity"))
        return typed_df.withColumn(
            "unit_price", F.coalesce(source_price, derived_price)
        )


# Field names, CSV header names, lower bounds and staging column widths for each feed.
CUSTOMERS = Feed(
    "customers",
    (
        Field("customer_id", "CustomerID", INTEGER, minimum=1, essential=True),
        Field("first_name", "FirstName", minimum=1, width=100, essential=True),
        Field("last_name", "LastName", minimum=1, width=100, essential=True),
        Field("email", "Email", width=200),
        Field("phone", "Phone", width=100),
        Field("city", "City", width=100),
        Field("country", "Country", width=100),
        Field("segment", width=50, default="General"),
    ),
)
PRODUCTS = Feed(
    "products",
    (
        Field("product_id", "ProductID", INTEGER, minimum=1, essential=True),
        Field("product_name", "ProductName", minimum=1, width=200, essential=True),
        Field("category", "Category", width=100),
        Field("price", "Price", AMOUNT, essential=True, blank="0"),
        Field("stock", "Stock", INTEGER, blank="0"),
    ),
)
ORDERS = Feed(
    "orders",
    (
        Field("order_id", "OrderID", INTEGER, minimum=1, essential=True),
        Field("customer_id", "CustomerID", INTEGER, minimum=1, essential=True),
        Field("order_date", "OrderDate", width=50, essential=True),
        Field("status", "Status", width=50),
    ),
)
ORDER_LINES = Feed(
    "order_lines",
    (
        Field("order_id", "OrderID", INTEGER, minimum=1, essential=True),
        Field("product_id", "ProductID", INTEGER, minimum=1, essential=True),
        Field("quantity", "Quantity", INTEGER, minimum=1, essential=True, blank="0"),
        Field("total_price", "TotalPrice", AMOUNT, essential=True, blank="0"),
    ),
)
FEEDS = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_LINES)

# Variant of FEEDS where order lines have an optional unit price that overrides the derived one.
_UNIT_PRICE_FIELD = Field("unit_price", "Price", AMOUNT, optional=True)
FEEDS_WITH_UNIT_PRICE = (
    *FEEDS[:-1],
    Feed(ORDER_LINES.entity, (*ORDER_LINES.fields, _UNIT_PRICE_FIELD)),
)

# Status assigned to every newly loaded product.
ACTIVE_PRODUCT_STATUS = "Activo"

# Feed DataFrames keyed by entity name.
FeedFrames = dict[str, DataFrame]

# A valid order can have an unparseable date. Loads that need it add `order_day` and apply this rule.
VALID_ORDER_DATE_RULE = Rule("order_date", "bad_date", "order_day IS NOT NULL")


def with_order_day(orders_df: DataFrame) -> DataFrame:
    return evaluate_once(orders_df, {"order_day": read_date(F.col("order_date"))})


def read_feeds(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = FEEDS
) -> FeedFrames:
    return {feed.entity: feed.read(spark, data_dir) for feed in feeds}


def list_batch_ids(feed_dfs: Iterable[DataFrame]) -> list[int]:
    """Return the sorted batch IDs across all feeds. Safe to collect: one ID per scheduled run."""
    batch_ids_df = union_all(df.select("batch_id") for df in feed_dfs).distinct()
    return sorted(row.batch_id for row in batch_ids_df.collect())


def filter_valid_rows(raw_feeds: FeedFrames) -> FeedFrames:
    return {
        feed.entity: feed.valid(raw_feeds[feed.entity])
        for feed in FEEDS
        if feed.entity in raw_feeds
    }


def filter_stageable_rows(raw_feeds: FeedFrames) -> FeedFrames:
    return {
        feed.entity: feed.staged(raw_feeds[feed.entity])
        for feed in FEEDS
        if feed.entity in raw_feeds
    }


def materialize_feeds(feeds: FeedFrames) -> FeedFrames:
    """Materialize the feeds unless all are small, so repeated reads do not parse them again."""
    if all(map(is_small, feeds.values())):
        return feeds
    spark = next(iter(feeds.values())).sparkSession
    materialized_dfs = run_concurrently(
        spark, *(partial(materialize, df) for df in feeds.values())
    )
    return dict(zip(feeds, materialized_dfs, strict=True))


def validate_feeds(raw_feeds: FeedFrames) -> tuple[FeedFrames, DataFrame]:
    """Return the valid rows per feed and the union of all invalid rows in the quarantine schema."""
    results = {
        feed.entity: feed.validate(raw_feeds[feed.entity])
        for feed in FEEDS
        if feed.entity in raw_feeds
    }
    valid_feeds = {entity: result.passed for entity, result in results.items()}
    return valid_feeds, union_all(result.failed for result in results.values())
