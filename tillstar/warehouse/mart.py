"""Denormalized sales mart, partitioned by month, for querying the star schema without joins."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import sum_stored_amount
from tillstar.operators.concurrency import run_concurrently
from tillstar.operators.frames import cast_to_schema
from tillstar.operators.joins import HotKeys, skew_join
from tillstar.storage import files
from tillstar.warehouse.star import StarSnapshot

MART_SCHEMA = """fact_key bigint, order_id bigint, order_status string, calendar_date date,
    year int, quarter int, month int, is_weekend boolean, customer_id bigint, full_name string,
    city string, country string, segment string, product_id bigint, product_name string,
    list_price decimal(10,2), category_name string, quantity int, unit_price decimal(10,2),
    line_total decimal(12,2)"""

# (year, month) pairs. (None, None) selects facts outside the calendar range.
YearMonths = Collection[tuple[int | None, int | None]]


class ControlTotalError(Exception):
    """Raised when the published row count or revenue does not match the fact table."""


class SalesMart:
    """A plain Parquet table partitioned by `year` and `month`, with one row per fact."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def publish(self, star: StarSnapshot, months: YearMonths | None = None) -> None:
        """Overwrite the partitions for `months` (all by default), leaving the others untouched.

        Raises `ControlTotalError` if the published row count and revenue for these months do not
        match the fact table.
        """
        facts = star.calendar.annotate(star.facts).filter(_within(months))
        denormalized = cast_to_schema(_with_dimensions(facts, star), MART_SCHEMA)
        # Rebalance so that small partitions get one file and large ones are split across tasks.
        writer = denormalized.hint("rebalance", "year", "month").write.partitionBy(
            "year", "month"
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

        dfs = (self.read().filter(_within(months)), facts)
        tasks = (
            df.agg(F.count("*"), sum_stored_amount("line_total")).first for df in dfs
        )
        written, expected = map(tuple, run_concurrently(self.spark, *tasks))
        if written != expected:
            raise ControlTotalError(
                f"{self.path} has rows and revenue {written}, not {expected}"
            )

    def read(self) -> DataFrame:
        df = self.spark.read.schema(MART_SCHEMA).parquet(files.literal(self.path))
        return cast_to_schema(df, MART_SCHEMA)


def _with_dimensions(facts: DataFrame, star: StarSnapshot) -> DataFrame:
    """Left join the dimensions, keeping unmatched facts with null attributes."""
    dimensions = (
        star.customers.select(
            "customer_key", "customer_id", "full_name", "city", "country", "segment"
        ),
        star.products.selectExpr(
            "product_key", "product_id", "product_name", "price AS list_price"
        ),
        star.categories.select("category_key", "category_name"),
    )
    hot_keys = HotKeys.of_each(
        facts, [dim_df.columns[0] for dim_df in dimensions], "fact_key"
    )
    for dim_df, dim_hot_keys in zip(dimensions, hot_keys, strict=True):
        facts = skew_join(facts, dim_df, dim_hot_keys, "left")
    return facts


def _within(months: YearMonths | None) -> Column:
    predicate = F.lit(months is None)
    for year, month in months or ():
        predicate |= F.col("year").eqNullSafe(year) & F.col("month").eqNullSafe(month)
    return predicate
