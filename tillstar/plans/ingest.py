"""Ingestion for each source type: read, validate, quarantine, and export per source object.

Valid records are written to `exports` under `target`, one group per file, endpoint or query.
Invalid records are written to `quarantine`.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import TOTAL_TYPE
from tillstar.operators.concurrency import background, run_concurrently
from tillstar.operators.frames import empty_frame, local_frame, union_all
from tillstar.quality.api import COMMENTS, RESOURCES, ApiResource
from tillstar.quality.feeds import FEEDS, Feed
from tillstar.quality.quarantine import get_quarantine_table, sort_out
from tillstar.quality.rules import ValidationResult
from tillstar.sinks.exports import (
    group_name,
    write_json,
    write_json_groups,
    write_record_groups,
)
from tillstar.sources.csv_folder import entity_of, scan_folder
from tillstar.sources.database import SOURCE_QUERY, QueryRunner, run_stored_query
from tillstar.sources.http import RetryPolicy
from tillstar.sources.rest import (
    parse_responses,
    get_failed_fetches_table,
    explode_records,
)
from tillstar.storage import files
from tillstar.storage.scratch import materialize, scratch_scope
from tillstar.storage.tables import Load

log = logging.getLogger(__name__)

# Exceptions that can be raised when reading from a broken source.
SOURCE_ERRORS = (PySparkException, Py4JJavaError, OSError, UnicodeError)

SOURCE_KINDS = ("csv", "sql", "api")


@dataclass(frozen=True)
class IngestResult:
    """A `report` with one row per source object, and the `valid` rows by entity.

    `counts` is the report in a schema shared by all source types: `source_name`, `entity` (which
    identifies the destination staging table), `rows_read`, `rows_valid` and `failures`. `problems`
    holds the `source_name` and `reason` for each input that could not be read.
    """

    report: DataFrame
    counts: DataFrame
    problems: DataFrame
    valid: Mapping[str, DataFrame] = field(default_factory=dict)


def ingest_csv(
    spark: SparkSession,
    folder: str,
    target: str,
    load: Load,
    routes: Mapping[str, str | None] | None = None,
    known_feeds: Sequence[Feed] = FEEDS,
) -> IngestResult:
    """Route each file to a feed by file name or `routes`, and validate it against that feed.

    Records from files that match no feed pass through unchanged. Unreadable files are recorded in
    the quarantine table.
    """
    feeds = {feed.entity: feed for feed in known_feeds} | {None: None}
    with scratch_scope(spark) as materialize_scoped:
        scan = scan_folder(spark, folder)
        entity_col = entity_of(F.col("file_name"), routes)

        def ingest_entity(entity: str | None) -> DataFrame:
            entity_scan = scan.only(entity_col.eqNullSafe(entity))
            validated_df = materialize_scoped(entity_scan.judged(feeds[entity], load))
            _export_files(validated_df, feeds[entity], files.join(target, "exports"))
            return validated_df

        materialize_routes = partial(
            materialize_scoped,
            scan.files.select("file_name", entity_col.alias("entity")),
        )
        routes_df, *validated_dfs = run_concurrently(
            spark,
            materialize_routes,
            *(partial(ingest_entity, entity) for entity in feeds),
        )
    results = {
        entity: sort_out(df, entity)
        for entity, df in zip(feeds, validated_dfs, strict=True)
    }
    skipped_df = scan.skipped_files(load)
    quarantine_df = union_all(
        [skipped_df, *(result.failed for result in results.values())]
    )
    get_quarantine_table(spark, target).write(quarantine_df, load.part("csv"))
    valid_dfs = {feed.entity: results[feed.entity].passed for feed in FEEDS}
    report = _build_file_report(routes_df, validated_dfs)
    counts = _select_audit_counts(
        report, "file_name", "entity", "rows_read", "rows_valid", "0L"
    )
    problems = skipped_df.selectExpr(
        "source_file AS source_name", "reasons[0].rule AS reason"
    )
    return IngestResult(report, counts, problems, valid_dfs)


def ingest_api(
    responses_df: DataFrame,
    target: str,
    load: Load,
    retry_policy: RetryPolicy = RetryPolicy(),
) -> IngestResult:
    """Validate the records in landed REST API responses against each endpoint's schema.

    Records from endpoints without a schema pass through unchanged, including nested fields. Fetches
    without a usable response are written to `failed_fetches`. Responses are read and parsed once.
    """
    spark = responses_df.sparkSession
    exports_dir = files.join(target, "exports")
    endpoint = F.col("endpoint")
    known_endpoints = [resource.endpoint for resource in RESOURCES]
    routed_df = parse_responses(responses_df, retry_policy).withColumn(
        "route", F.array_position(F.lit(known_endpoints), endpoint)
    )
    fetches_df = materialize(routed_df, split_by=["route"])

    def ingest_resource(resource: ApiResource) -> ValidationResult:
        records_df = explode_records(
            fetches_df.filter(
                F.col("route") == known_endpoints.index(resource.endpoint) + 1
            )
        )
        result = resource.sort_out(materialize(resource.judge(records_df)))
        export_df = result.passed.select(*resource.types).withColumnRenamed(
            resource.id_name, "id"
        )
        write_json_groups(
            export_df, exports_dir, group_name("api", F.lit(resource.endpoint))
        )
        return result

    passthrough_df = explode_records(fetches_df.filter("route = 0"))
    failed_df = fetches_df.filter("reason IS NOT NULL").withColumn(
        "loaded_at", load.loaded_at
    )
    with background(spark) as submit:
        submit(get_failed_fetches_table(spark, target).write, failed_df, load)
        submit(
            write_record_groups,
            passthrough_df,
            exports_dir,
            group_name("api", endpoint),
            F.col("record"),
        )
        futures = {
            resource: submit(ingest_resource, resource) for resource in RESOURCES
        }
        results = {resource: future.result() for resource, future in futures.items()}
        quarantine_df = union_all(result.failed for result in results.values())
        get_quarantine_table(spark, target).write(quarantine_df, load.part("api"))
    report = _build_endpoint_report(fetches_df, results, passthrough_df)
    entity_expr = f"if(endpoint = '{COMMENTS.endpoint}', '{COMMENTS.entity}', NULL)"
    return IngestResult(
        report.drop("failures"),
        _select_audit_counts(
            report, "endpoint", entity_expr, "records_read", "records_valid", "failures"
        ),
        failed_df.selectExpr("endpoint AS source_name", "reason", "fetch_id"),
        {resource.entity: result.passed for resource, result in results.items()},
    )


def ingest_queries(
    spark: SparkSession,
    folder: str,
    target: str,
    run: QueryRunner,
    control_totals: Mapping[str, str] | None = None,
) -> IngestResult:
    """Run the `.sql` files in a folder concurrently and export each result without validation.

    A failed query is reported and its previous export is left intact. `control_totals` maps file
    names to a column to sum during the write, for reconciling the export with its source.
    """

    def export_query(file: files.FileInfo) -> tuple:
        amount_col = (control_totals or {}).get(file.name)
        control_total = (
            (F.sum(amount_col) if amount_col else F.lit(None))
            .cast(TOTAL_TYPE)
            .alias("amount")
        )
        observation = Observation()
        try:
            df = run_stored_query(spark, file, run)
            if df is None:
                return file.name, "empty", 0, None, None
            observed_df = df.observe(
                observation, F.count("*").alias("row_count"), control_total
            )
            group = group_name("sql", F.col(SOURCE_QUERY))
            write_json_groups(observed_df, files.join(target, "exports"), group)
        except SOURCE_ERRORS as error:
            log.error("query %s failed: %s", file.name, describe_error(error))
            return file.name, "failed", 0, None, describe_error(error)
        return (
            file.name,
            "ok",
            observation.get["row_count"],
            observation.get["amount"],
            None,
        )

    query_files = files.list_files(spark, folder, ".sql")
    outcomes_df = local_frame(
        spark,
        run_concurrently(spark, *(partial(export_query, file) for file in query_files)),
        f"query_name string, outcome string, row_count bigint, amount {TOTAL_TYPE}, reason string",
    )
    group = F.when(F.col("row_count") > 0, group_name("sql", F.col("query_name")))
    report = outcomes_df.select(
        "query_name", "outcome", group.alias("group_name"), "row_count", "amount"
    )
    failures_expr = "bigint(outcome = 'failed')"
    counts = _select_audit_counts(
        report, "query_name", "string(NULL)", "row_count", "row_count", failures_expr
    )
    problems = outcomes_df.filter("outcome = 'failed'").selectExpr(
        "query_name AS source_name", "reason"
    )
    return IngestResult(report, counts, problems)


def describe_error(error: Exception) -> str:
    """Return the first line of the error message, using the Java exception for Py4J errors."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]


def write_run_summary(
    spark: SparkSession, sources: Mapping[str, IngestResult], target: str
) -> DataFrame:
    """Write and return a single-row summary of valid record counts per source type."""
    empty_df = empty_frame(spark, ", ".join(f"{kind} bigint" for kind in SOURCE_KINDS))
    count_dfs = (
        result.counts.selectExpr(f"rows_valid AS {kind}")
        for kind, result in sources.items()
    )
    sums = union_all([empty_df, *count_dfs]).agg(*map(F.sum, SOURCE_KINDS)).first()
    totals = [count or 0 for count in sums]
    schema = ", ".join(f"{kind}_records bigint" for kind in (*SOURCE_KINDS, "total"))
    summary = local_frame(spark, [(*totals, sum(totals))], schema)
    write_json(summary, target, "etl_summary")
    return summary


def _select_audit_counts(report: DataFrame, *exprs: str) -> DataFrame:
    names = ("source_name", "entity", "rows_read", "rows_valid", "failures")
    return report.selectExpr(
        *(f"{expr} AS {name}" for expr, name in zip(exprs, names, strict=True))
    )


def _export_files(validated_df: DataFrame, feed: Feed | None, folder: str) -> None:
    valid_df = validated_df.filter("reasons IS NULL").withColumnRenamed(
        "source_file", "_source_file"
    )
    group = group_name("csv", F.col("_source_file"))
    if feed:
        write_json_groups(valid_df.select(*feed.names, "_source_file"), folder, group)
    else:
        write_record_groups(valid_df, folder, group, F.col("record"))


def _build_file_report(
    routes_df: DataFrame, validated_dfs: Sequence[DataFrame]
) -> DataFrame:
    outcome_expr = """CASE WHEN reasons IS NULL THEN 'valid' WHEN reasons[0].rule = 'ragged'
        THEN 'ragged' ELSE 'invalid' END AS outcome"""
    outcome_dfs = (
        df.selectExpr("source_file AS file_name", outcome_expr) for df in validated_dfs
    )
    count_cols = (
        F.count_if(F.col("outcome") == name).alias(f"rows_{name}")
        for name in ("valid", "invalid", "ragged")
    )
    by_file = union_all(outcome_dfs).groupBy("file_name")
    counts_df = by_file.agg(F.count("*").alias("rows_read"), *count_cols)
    files_df = routes_df.withColumn("group_name", group_name("csv", F.col("file_name")))
    return files_df.join(counts_df, "file_name", "left").fillna(0)


def _build_endpoint_report(
    fetches_df: DataFrame,
    results: Mapping[ApiResource, ValidationResult],
    passthrough_df: DataFrame,
) -> DataFrame:
    outcome_dfs = [
        fetches_df.selectExpr("endpoint", "attempt IS NULL AS failed", "reason"),
        passthrough_df.selectExpr("endpoint", "true AS valid"),
    ]
    for resource, (valid_df, invalid_df) in results.items():
        outcome_dfs.append(
            valid_df.selectExpr(f"'{resource.endpoint}' AS endpoint", "true AS valid")
        )
        outcome_dfs.append(
            invalid_df.selectExpr(
                f"'{resource.endpoint}' AS endpoint", "false AS valid"
            )
        )
    return (
        union_all(outcome_dfs)
        .groupBy("endpoint")
        .agg(
            group_name("api", F.col("endpoint")).alias("group_name"),
            F.count("failed").alias("fetches"),
            F.count_if("failed").alias("failed_fetches"),
            F.count("valid").alias("records_read"),
            F.count_if("valid").alias("records_valid"),
            F.count_if(~F.col("valid")).alias("records_invalid"),
            F.count("reason").alias("failures"),
        )
    )
