"""Shared quarantine schema for rows rejected at any stage of the pipeline."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.datasets import LINEAGE_SCHEMA, LINEAGE_COLUMNS
from tillstar.quality.rules import (
    REASONS_TYPE,
    ValidationResult,
    Rule,
    all_rules_pass,
    build_failure_reasons,
)
from tillstar.storage import files
from tillstar.storage.tables import Table

QUARANTINE_SCHEMA = f"entity string, {LINEAGE_SCHEMA}, record map<string,string>, reasons {REASONS_TYPE}"


def get_quarantine_table(spark: SparkSession, base_dir: str) -> Table:
    return Table(
        spark, files.join(base_dir, "quarantine"), QUARANTINE_SCHEMA, sparse=True
    )


def build_record_map(columns: Iterable[str]) -> Column:
    """Build a map from column name to string value, preserving nulls."""
    entries = ", ".join(f"'{name}', CAST(`{name}` AS string)" for name in columns)
    return F.expr(f"map({entries})")


def to_quarantine_rows(
    failed_df: DataFrame, entity: Column | str, record: Column
) -> DataFrame:
    """Convert rows with lineage and `reasons` columns to the quarantine schema."""
    return failed_df.select(
        F.lit(entity).alias("entity"),
        *LINEAGE_COLUMNS,
        record.alias("record"),
        "reasons",
    )


def with_validation_results(
    df: DataFrame, rules: Sequence[Rule], record: Column
) -> DataFrame:
    """Add `reasons` and `record` columns, both null for rows that pass every rule.

    If the input is expensive to compute, materialize the result before calling `sort_out`.
    """
    is_failed = F.col("_failed")
    result_cols = {
        "reasons": F.when(is_failed, build_failure_reasons(rules)),
        "record": F.when(is_failed, record),
    }
    return (
        df.withColumn("_failed", ~all_rules_pass(rules))
        .withColumns(result_cols)
        .drop("_failed")
    )


def sort_out(validated_df: DataFrame, entity: Column | str | None) -> ValidationResult:
    """Split rows with validation results into passed rows and failed rows ready for quarantine."""
    failed_df = to_quarantine_rows(
        validated_df.filter("reasons IS NOT NULL"), entity, F.col("record")
    )
    return ValidationResult(
        validated_df.filter("reasons IS NULL").drop("reasons", "record"), failed_df
    )
