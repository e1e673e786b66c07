"""The tables of the star schema."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.datasets import LINEAGE_SCHEMA, SCHEMAS, read_table, table_path
from tillstar.functions.calendar import DEFAULT_CALENDAR, Calendar
from tillstar.quality.quarantine import get_quarantine_table
from tillstar.staging.area import StagingArea
from tillstar.storage import files
from tillstar.storage.tables import Load, Table

_SURROGATE_KEYS = ("fact_key", "category_key", "customer_key", "product_key")

DATE_SCHEMA = """date_key int, calendar_date date, year int, quarter int, month int,
    month_name string, day int, weekday int, weekday_name string, week int, is_weekend boolean"""
FACT_LINEAGE = "batch_id int, line_row_id bigint, order_row_id bigint"
FACT_REJECT_SCHEMA = f"""{FACT_LINEAGE}, order_id bigint, product_id bigint,
    total_price decimal(18,2), reason string, loaded_at timestamp_ntz"""


@dataclass(frozen=True)
class StarSnapshot:
    """A point-in-time view of the star schema. Loads committed later are not visible."""

    facts: DataFrame
    categories: DataFrame
    customers: DataFrame
    products: DataFrame
    calendar: Calendar = DEFAULT_CALENDAR

    def tables(self) -> dict[str, DataFrame]:
        """Return the loaded dimensions and the facts, keyed by warehouse table name."""
        return {
            "dim_category": self.categories,
            "dim_customer": self.customers,
            "dim_product": self.products,
            "fact_sales": self.facts,
        }


class StoredStar(StarSnapshot):
    """The star schema stored in a data directory. Tables are opened lazily on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._read = partial(read_table, spark, data_dir)

    facts = cached_property(lambda self: self._read("dw_fact"))
    categories = cached_property(lambda self: self._read("dw_category"))
    customers = cached_property(lambda self: self._read("dw_customer"))
    products = cached_property(lambda self: self._read("dw_product"))


class Warehouse:
    """A directory containing the star schema, its staging area and its rejected rows.

    Tables are created on first write. Loaded rows have lineage columns that identify their source
    row; these are null for base rows copied by `start_from`.
    """

    def __init__(
        self, spark: SparkSession, path: str, calendar: Calendar | None = None
    ):
        """If `calendar` is omitted, use the one from earlier loads or fall back to the default."""

        def make_table(name: str, schema: str, sparse: bool = False) -> Table:
            return Table(spark, files.join(path, "star", name), schema, sparse)

        self.spark = spark
        self.path = path
        self.staging = StagingArea(spark, files.join(path, "staging"))
        self.dates = make_table("dim_date", DATE_SCHEMA)
        self.categories = make_table("dim_category", SCHEMAS["dw_category"])
        self.customers = make_table(
            "dim_customer", f"{SCHEMAS['dw_customer']}, {LINEAGE_SCHEMA}"
        )
        self.products = make_table(
            "dim_product", f"{SCHEMAS['dw_product']}, {LINEAGE_SCHEMA}"
        )
        self.facts = make_table("fact_sales", f"{SCHEMAS['dw_fact']}, {FACT_LINEAGE}")
        self.fact_rejects = make_table("fact_rejects", FACT_REJECT_SCHEMA, sparse=True)
        self.quarantine = get_quarantine_table(spark, files.join(path, "star"))
        stored_calendar = self._stored_calendar()
        self.calendar = calendar or stored_calendar or DEFAULT_CALENDAR
        if stored_calendar and stored_calendar.first_day != self.calendar.first_day:
            raise ValueError(
                f"the date keys in {path} count from {stored_calendar.first_day}"
            )

    def start_from(self, data_dir: str) -> "Warehouse":
        """Initialize a new warehouse from the star schema in `data_dir` without rewriting it."""
        self.categories.start_from(table_path(data_dir, "dw_category"))
        self.customers.start_from(table_path(data_dir, "dw_customer"))
        self.products.start_from(table_path(data_dir, "dw_product"))
        self.facts.start_from(table_path(data_dir, "dw_fact"))
        return self

    def fill_calendar(self) -> None:
        """Append missing days to the date dimension, so that the calendar can be extended."""
        load = Load(f"{self.calendar.first_day}_{self.calendar.last_day}")
        if not self.dates.has(load):
            days = self.calendar.days(self.spark)
            self.dates.write(
                days.filter(days.date_key > self.dates.highest("date_key")), load
            )

    def highest_copied_keys(self) -> dict[str, int]:
        """Return the maximum of each surrogate key in the base facts, computed once and cached.

        A base fact may reference a missing dimension row. That key must not be reused, or the sale
        would be attributed to the new row.
        """
        base_facts = self.facts.read_copied()
        if base_facts is None:
            return {}
        cache_path = files.join(self.facts.path, "_highest_base_keys")
        return files.load_or_compute_json(
            self.spark, cache_path, partial(highest_keys, base_facts)
        )

    def highest_fact_key(self) -> int:
        return self.facts.highest(
            "fact_key", copied=self.highest_copied_keys().get("fact_key", 0)
        )

    def star(self) -> StarSnapshot:
        # Loads write facts last, so reading them first ensures their dimension rows are visible.
        tables = (self.facts, self.categories, self.customers, self.products)
        return StarSnapshot(*(table.read() for table in tables), self.calendar)

    def _stored_calendar(self) -> Calendar | None:
        date_ranges = self.dates.loads()
        return (
            Calendar(*map(date.fromisoformat, max(date_ranges).split("_")))
            if date_ranges
            else None
        )


def highest_keys(facts: DataFrame) -> dict[str, int]:
    """Return the maximum of each surrogate key column, or an empty dict if there are no facts."""
    max_keys = facts.agg(*(F.max(key).alias(key) for key in _SURROGATE_KEYS)).first()
    return {key: value for key, value in max_keys.asDict().items() if value is not None}


def is_warehouse(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, files.join(path, "star"))


def read_star(spark: SparkSession, path: str) -> StarSnapshot:
    """Read the star schema from either a warehouse directory or a data directory."""
    if is_warehouse(spark, path):
        return Warehouse(spark, path).star()
    return StoredStar(spark, path)
