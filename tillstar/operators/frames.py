"""Helpers for creating, combining and deduplicating DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@cache
def parse_schema(schema: str) -> StructType:
    return StructType.fromDDL(schema)


def column_types(schema: str) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in parse_schema(schema)}


def cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of `schema` in order and cast them to its types."""
    dtypes = column_types(schema).items()
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in dtypes)
    )


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame using `LIMIT 0`, so the optimizer can eliminate joins with it."""
    columns = (
        f"CAST(NULL AS {dtype}) AS `{name}`"
        for name, dtype in column_types(schema).items()
    )
    return spark.sql(f"SELECT {', '.join(columns)} LIMIT 0")


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct_type = parse_schema(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    if not records:
        return empty_frame(spark, schema)
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def evaluate_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter that references it.
    It does not inline generator output, even when the generator yields a single row.
    """
    return df.select("*", F.stack(F.lit(1), *columns.values()).alias(*columns))


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row according to `order_by`.

    Spark also applies the rank limit before the shuffle, so each task emits one row per key
    regardless of how many duplicates the key has.
    """
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", row_num).where("_rank = 1").drop("_rank")


def last_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate on `keys`, keeping the last row according to `order_by`."""
    return first_per_key(df, keys, *map(F.desc, order_by))
