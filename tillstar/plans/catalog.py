"""Catalog of the tables that full runs write under a target, for inventory and SQL queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.normalized.store import NormalizedStore
from tillstar.operators.frames import union_all
from tillstar.plans.audit import RunAudit
from tillstar.quality.quarantine import get_quarantine_table
from tillstar.sources.rest import get_failed_fetches_table
from tillstar.storage import files
from tillstar.warehouse.contents import compute_table_stats
from tillstar.warehouse.star import Warehouse

# Columns summed for control totals. No table has more than one of them.
_AMOUNT_COLUMNS = ("price", "total_price", "line_total")


def get_normalized_store(spark: SparkSession, target: str) -> NormalizedStore:
    return NormalizedStore(spark, files.join(target, "normalized"))


def read_layers(spark: SparkSession, target: str) -> dict[str, dict[str, DataFrame]]:
    """Read the current state of the fifteen sales tables, keyed by layer and table name."""
    warehouse = Warehouse(spark, target)
    normalized = get_normalized_store(spark, target)
    return {
        "normalized": {name: table.read() for name, table in normalized.tables.items()},
        "staging": {
            name: warehouse.staging.read(name) for name in warehouse.staging.tables
        },
        "star": {"dim_date": warehouse.dates.read(), **warehouse.star().tables()},
    }


def inventory(spark: SparkSession, target: str) -> DataFrame:
    """Return the row count and control total of every persisted sales table."""
    table_stats = []
    for layer, tables in read_layers(spark, target).items():
        for name, df in tables.items():
            amount_col = next(
                (column for column in _AMOUNT_COLUMNS if column in df.columns), None
            )
            table_stats.append(
                compute_table_stats(df, name, amount_col).select(
                    F.lit(layer).alias("layer"), "*"
                )
            )
    return union_all(table_stats)


def register_views(spark: SparkSession, target: str) -> list[str]:
    """Register the current state of every table as a temporary view and return the view names.

    Star schema tables keep their names. Other layers are prefixed, as in `staging_orders`. The
    `quarantine` view unions the rejected rows from every pipeline step, labeled by `step`.
    """
    views = {
        name if layer == "star" else f"{layer}_{name}": df
        for layer, tables in read_layers(spark, target).items()
        for name, df in tables.items()
    }
    warehouse = Warehouse(spark, target)
    quarantine_tables = {
        "ingest": get_quarantine_table(spark, target),
        "normalized": get_normalized_store(spark, target).quarantine,
        "staging": warehouse.staging.quarantine,
        "star": warehouse.quarantine,
    }
    views["quarantine"] = union_all(
        table.read().select(F.lit(step).alias("step"), "*")
        for step, table in quarantine_tables.items()
    )
    views["fact_rejects"] = warehouse.fact_rejects.read()
    views["failed_fetches"] = get_failed_fetches_table(spark, target).read()
    audit = RunAudit(spark, target)
    views |= {"run_audit": audit.counts.read(), "run_problems": audit.problems.read()}
    views["fixes"] = warehouse.staging.fixes.read()
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
