"""JSON Lines and CSV exports. Columns prefixed with `_` are internal and are not exported.

An export is a named directory of part files, written in parallel, that overwrites any previous
export with the same name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tillstar.storage import files

GROUP_COLUMN = "export_group"

_JSON_OPTIONS = {
    "ignoreNullFields": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def drop_internal_columns(rows: DataFrame) -> DataFrame:
    return rows.drop(*(name for name in rows.columns if name.startswith("_")))


def group_name(prefix: str, key: Column) -> Column:
    """Build the export partition value for a source, e.g. `api__users` from `api` and `/users`."""
    non_null_key = F.coalesce(key.cast("string"), F.lit("unknown"))
    return F.concat(F.lit(f"{prefix}_"), F.translate(non_null_key, "/\\", "__"))


def write_json(rows: DataFrame, folder: str, name: str) -> str:
    """Write JSON with explicit nulls and unescaped UTF-8, and return the output path."""
    path = files.join(folder, f"{name}.json")
    drop_internal_columns(rows).write.mode("overwrite").options(**_JSON_OPTIONS).json(
        path
    )
    return path


def write_json_groups(rows: DataFrame, folder: str, group: Column) -> None:
    """Write JSON partitioned by `group` in one pass, overwriting only the partitions in `rows`."""
    export_df = drop_internal_columns(rows.withColumn(GROUP_COLUMN, group))
    _build_partitioned_writer(export_df).options(**_JSON_OPTIONS).json(folder)


def write_record_groups(
    rows: DataFrame, folder: str, group: Column, record: Column
) -> None:
    """Like `write_json_groups`, for records with no shared schema, passed as a map column."""
    json_lines_df = rows.select(
        group.alias(GROUP_COLUMN), F.to_json(record).alias("value")
    )
    _build_partitioned_writer(json_lines_df).text(folder)


def write_csv(rows: DataFrame, folder: str, name: str) -> str | None:
    """Write CSV with a header and return its path. If `rows` is empty, skip it and return None.

    Strings are preserved exactly, except that nulls and empty strings both become empty fields.
    """
    if rows.isEmpty():
        return None
    path = files.join(folder, f"{name}.csv")
    drop_internal_columns(rows).write.mode("overwrite").options(**_CSV_OPTIONS).csv(
        path
    )
    return path


def read_csv_export(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read `write_csv` output as string columns. Part files are not split across tasks."""
    schema = ", ".join(f"`{name}` string" for name in columns)
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine=True)
    return reader.csv(files.literal(path)).fillna("")


def _build_partitioned_writer(rows: DataFrame) -> DataFrameWriter:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy(GROUP_COLUMN)
