"""Ingestion job for the landed REST API responses in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.datasets import read_table
from tillstar.plans.ingest import ingest_api
from tillstar.storage.scratch import new_scratch_path
from tillstar.storage.tables import Load


def ingest_rest_api(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export valid records, quarantine the rest, and report fetch and record counts by endpoint."""
    responses_df = read_table(spark, data_dir, "api_responses")
    return ingest_api(
        responses_df, target or new_scratch_path(spark, "ingest"), Load()
    ).report
