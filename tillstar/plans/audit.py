"""Persistent audit log of every full run, with row counts and outcomes per source."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.concurrency import run_concurrently
from tillstar.operators.frames import empty_frame, local_frame, union_all
from tillstar.plans.ingest import IngestResult, describe_error
from tillstar.quality.api import COMMENTS
from tillstar.staging.area import StagingArea
from tillstar.storage import files
from tillstar.storage.tables import Load, Table

_SOURCE_COLUMNS_DDL = (
    "run_id string, run_at timestamp_ntz, source_kind string, source_name string"
)
COUNTS_SCHEMA = f"""{_SOURCE_COLUMNS_DDL}, rows_read bigint, rows_valid bigint, rows_invalid bigint,
    rows_staged bigint, rows_refused bigint, rows_export_only bigint, failures bigint"""
PROBLEMS_SCHEMA = f"{_SOURCE_COLUMNS_DDL}, fetch_id bigint, reason string"


class RunAudit:
    """Audit tables for pipeline runs.

    `counts` has one row per run and file, query or endpoint; `problems` has one per read failure.

    Each row read is either valid or invalid. Valid rows are staged, rejected as too long for their
    staging table, or export-only if their source has no staging table. The failure of an entire
    source is recorded in `problems` with a null `source_name`.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.counts = Table(spark, files.join(target, "run_audit"), COUNTS_SCHEMA)
        self.problems = Table(
            spark, files.join(target, "run_problems"), PROBLEMS_SCHEMA, sparse=True
        )

    def record(
        self,
        run: Load,
        sources: Mapping[str, IngestResult],
        failures: Mapping[str, Exception],
        staging: StagingArea,
    ) -> None:
        """Append a run's audit rows. Staged and rejected counts come from the written tables."""
        kind_cols = {kind: {"source_kind": F.lit(kind)} for kind in sources}
        problems = [
            result.problems.withColumns(kind_cols[kind])
            for kind, result in sources.items()
        ]
        failure_rows = [
            (kind, describe_error(error)) for kind, error in failures.items()
        ]
        problems.append(
            local_frame(self.spark, failure_rows, "source_kind string, reason string")
        )
        counts = [
            result.counts.withColumns(kind_cols[kind])
            for kind, result in sources.items()
        ]
        if counts:
            counts = [_add_outcome_counts(union_all(counts), staging, run)]

        def append(table: Table, dfs: list[DataFrame]) -> None:
            df = union_all([empty_frame(self.spark, table.schema), *dfs])
            table.write(
                df.withColumns({"run_id": F.lit(run.name), "run_at": run.loaded_at}),
                run,
            )

        writes = partial(append, self.counts, counts), partial(
            append, self.problems, problems
        )
        run_concurrently(self.spark, *writes)


def _add_outcome_counts(
    counts: DataFrame, staging: StagingArea, run: Load
) -> DataFrame:
    written_dfs = [
        staging.quarantine.read_loads([run.name]).withColumn("staged", F.lit(False))
    ]
    for entity, table in staging.tables.items():
        labels = {"entity": F.lit(entity), "staged": F.lit(True)}
        written_dfs.append(table.read_loads([run.name]).withColumns(labels))
    is_comment = F.col("entity") == COMMENTS.entity
    is_staged = F.col("staged")
    source_name = F.when(is_comment, COMMENTS.endpoint).otherwise(F.col("source_file"))
    outcomes = (
        union_all(written_dfs)
        .groupBy("entity", source_name.alias("source_name"))
        .agg(
            F.count_if(is_staged).alias("rows_staged"),
            F.count_if(~is_staged).alias("rows_refused"),
        )
    )
    derived_cols = {
        "rows_invalid": F.col("rows_read") - F.col("rows_valid"),
        "rows_export_only": F.when(F.isnull("entity"), F.col("rows_valid")).otherwise(
            0
        ),
    }
    return (
        counts.join(outcomes, ["entity", "source_name"], "left")
        .fillna(0)
        .withColumns(derived_cols)
    )
