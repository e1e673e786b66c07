"""Reporting jobs for the sources in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.datasets import read_table
from tillstar.operators.frames import union_all
from tillstar.quality.feeds import FEEDS
from tillstar.sources.csv_folder import entity_of
from tillstar.sources.http import RetryPolicy
from tillstar.sources.rest import extract_records, summarize_fetches


def rest_fetch_outcomes(
    spark: SparkSession, data_dir: str, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Report API health: each fetch's outcome, attempt count, backoff time and record count."""
    return summarize_fetches(read_table(spark, data_dir, "api_responses"), policy)


def scan_rest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every REST API record, unvalidated, as a JSON string with lineage columns."""
    records_df = extract_records(read_table(spark, data_dir, "api_responses"))
    return records_df.withColumn("record", F.to_json("record"))


def route_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each source file's entity from its name and flag files that don't match their feed."""
    source_files_df = union_all(
        feed.read(spark, data_dir).select(
            F.lit(feed.entity).alias("delivered_as"), "source_file"
        )
        for feed in FEEDS
    )
    counts_df = source_files_df.groupBy("delivered_as", "source_file").agg(
        F.count("*").alias("row_count")
    )
    routed_df = counts_df.withColumn("entity", entity_of(F.col("source_file")))
    return routed_df.withColumn(
        "misrouted", F.expr("entity IS DISTINCT FROM delivered_as")
    )
