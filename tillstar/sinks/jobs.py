"""Export jobs for a data directory's tables. Each returns its output, read back from the sink."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.datasets import read_table
from tillstar.operators.frames import union_all
from tillstar.quality.feeds import ORDERS, PRODUCTS, list_batch_ids
from tillstar.quality.quarantine import get_quarantine_table, build_record_map
from tillstar.sinks import exports
from tillstar.sinks.database import DatabaseTable, embedded_database
from tillstar.sources.database import SOURCE_QUERY, Database
from tillstar.storage import files
from tillstar.storage.scratch import materialize, new_scratch_path
from tillstar.storage.tables import Load

log = logging.getLogger(__name__)

DATABASE_URL_SETTING = "spark.tillstar.database.url"


def sink_json(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the customer dimension as JSON, with dates and timestamps serialized as strings."""
    customers_df = read_table(spark, data_dir, "dw_customer")
    tagged_df = customers_df.withColumn(SOURCE_QUERY, F.lit("dw_customer"))
    path = exports.write_json(
        tagged_df, target or new_scratch_path(spark, "export"), "customers"
    )
    string_casts = {
        name: F.col(name).cast("string") for name in ("registered_on", "loaded_at")
    }
    return spark.read.schema(customers_df.withColumns(string_casts).schema).json(
        files.literal(path)
    )


def sink_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the raw product feed as CSV, preserving quotes, commas and line breaks."""
    columns = ["row_id", *PRODUCTS.names]
    export_df = PRODUCTS.read(spark, data_dir).selectExpr(
        *columns, "source_file AS _source_file"
    )
    path = exports.write_csv(
        export_df, target or new_scratch_path(spark, "export"), "products"
    )
    if path is None:
        return export_df.select(*columns)
    written_df = exports.read_csv_export(spark, path, columns)
    return written_df.withColumn("row_id", F.col("row_id").cast("bigint"))


def sink_grouped(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the raw order feed as JSON, partitioned by source file."""
    output_dir = files.join(
        target or new_scratch_path(spark, "export"), "orders_by_file"
    )
    raw_df = ORDERS.read(spark, data_dir)
    group_col = exports.group_name("csv", F.col("_source_file"))
    export_df = raw_df.selectExpr(
        "row_id", *ORDERS.names, "source_file AS _source_file"
    )
    exports.write_json_groups(export_df, output_dir, group_col)
    schema = exports.drop_internal_columns(
        export_df.withColumn(exports.GROUP_COLUMN, group_col)
    ).schema
    return spark.read.schema(schema).json(files.literal(output_dir))


def sink_database_append(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append valid orders to a database table batch by batch, quarantining rejected rows.

    The JDBC URL comes from the `spark.tillstar.database.url` session setting. If it is unset, a
    local session uses an embedded, in-process database.
    """
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    if url:
        return _append_orders(spark, data_dir, target, Database(url))
    with embedded_database(spark) as database:
        return materialize(_append_orders(spark, data_dir, target, database))


def _append_orders(
    spark: SparkSession, data_dir: str, target: str | None, database: Database
) -> DataFrame:
    raw_df = ORDERS.read(spark, data_dir)
    valid_df = ORDERS.valid(raw_df)
    columns = ("row_id", *ORDERS.names)
    column_widths = {field.name: field.width for field in ORDERS.fields if field.width}
    table = DatabaseTable(database, "staged_orders", columns, column_widths)
    rejected_dfs = []
    for batch_id in list_batch_ids([raw_df]):
        result = table.append(valid_df.filter(F.col("batch_id") == batch_id))
        log.info("batch %s: appended %s rows to %s", batch_id, result.count, table.name)
        rejected_dfs.append(
            ORDERS.turn_away(result.refused, build_record_map(ORDERS.names))
        )
    if not rejected_dfs:
        return valid_df.select(*columns)
    quarantine_table = get_quarantine_table(
        spark, target or new_scratch_path(spark, "export")
    )
    quarantine_table.write(union_all(rejected_dfs), Load())
    return database.table(spark, table.name, split_by="row_id")
