"""Jobs that load a data directory into the staging area at `target`, or into a temporary one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstar.datasets import read_table
from tillstar.operators.frames import union_all
from tillstar.quality.api import COMMENTS, ApiResource
from tillstar.quality.feeds import CUSTOMERS, FEEDS, ORDER_LINES, ORDERS, PRODUCTS, Feed
from tillstar.quality.rules import ValidationResult
from tillstar.sources.rest import extract_records
from tillstar.staging.area import StagingArea
from tillstar.storage.scratch import new_scratch_path
from tillstar.storage.tables import Load


def load_staging_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage the four feeds and the API comments; return staged and rejected counts per table."""
    staging, delivery = _stage(spark, data_dir, target, [*FEEDS, COMMENTS])
    return staging.account(delivery)


def stage_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage valid customers within the column length limits and return the staged rows."""
    return _staged(spark, data_dir, target, CUSTOMERS, ["row_id"])


def stage_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage valid products within the column length limits, with price and stock normalized."""
    return _staged(spark, data_dir, target, PRODUCTS, ["row_id"])


def stage_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage valid orders within the column length limits, keeping dates in their source format."""
    return _staged(spark, data_dir, target, ORDERS, ["row_id"])


def stage_order_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage valid order lines, deriving the unit price from the total price and quantity."""
    return _staged(spark, data_dir, target, ORDER_LINES, ["row_id"])


def stage_comments(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage valid API comments within the name and email length limits; bodies have no limit."""
    return _staged(spark, data_dir, target, COMMENTS, ["fetch_id", "item_no"])


def _validate(
    spark: SparkSession, data_dir: str, dataset: Feed | ApiResource
) -> ValidationResult:
    if isinstance(dataset, Feed):
        return dataset.validate(dataset.read(spark, data_dir))
    return dataset.validate(
        extract_records(read_table(spark, data_dir, "api_responses"))
    )


def _stage(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    datasets: Sequence[Feed | ApiResource],
) -> tuple[StagingArea, Load]:
    staging = StagingArea(spark, target or new_scratch_path(spark, "staging"))
    delivery = Load()
    results = {
        dataset.entity: _validate(spark, data_dir, dataset) for dataset in datasets
    }
    valid_dfs = {entity: result.passed for entity, result in results.items()}
    staging.stage(
        valid_dfs, delivery, union_all(result.failed for result in results.values())
    )
    return staging, delivery


def _staged(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    dataset: Feed | ApiResource,
    key_columns: list[str],
) -> DataFrame:
    staging, delivery = _stage(spark, data_dir, target, [dataset])
    return staging.read(dataset.entity, [delivery.name]).select(
        *key_columns, *dataset.types, "source", "processed"
    )
