"""Staging tables and tracking of which deliveries the warehouse has processed."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.datasets import LINEAGE_SCHEMA
from tillstar.operators.concurrency import run_concurrently
from tillstar.operators.frames import cast_to_schema, union_all
from tillstar.operators.joins import disable_broadcast_if_large
from tillstar.operators.keys import sparse_surrogate_key
from tillstar.quality.api import COMMENTS, ApiResource
from tillstar.quality.feeds import FEEDS, Feed, FeedFrames
from tillstar.quality.quarantine import (
    QUARANTINE_SCHEMA,
    get_quarantine_table,
    build_record_map,
)
from tillstar.quality.rules import ValidationResult, apply_rules
from tillstar.storage import files
from tillstar.storage.tables import Ledger, Load, Table


@dataclass(frozen=True)
class StagingLayout:
    """A staging table's feed or API resource, default source label and lineage columns."""

    kind: Feed | ApiResource
    source: str
    lineage: str

    @property
    def schema(self) -> str:
        string_columns = ", ".join(f"{name} string" for name in self.kind.types)
        return f"""load_id bigint, {string_columns}, source string, loaded_at timestamp_ntz, delivery string,
            {self.lineage}"""

    def admit(self, valid_df: DataFrame) -> ValidationResult:
        """Split valid rows by the column length limits, formatting the rejects for quarantine."""
        accepted_df, rejected_df = apply_rules(valid_df, self.kind.width_rules())
        return ValidationResult(
            accepted_df,
            self.kind.turn_away(rejected_df, build_record_map(self.kind.types)),
        )


STAGING_LAYOUTS = {
    **{feed.entity: StagingLayout(feed, "CSV", LINEAGE_SCHEMA) for feed in FEEDS},
    COMMENTS.entity: StagingLayout(COMMENTS, "API", "fetch_id bigint, item_no int"),
}

FIX_SCHEMA = f"""{QUARANTINE_SCHEMA}, fix_id bigint, outcome string, retires array<string>,
    loaded_at timestamp_ntz"""


class StagingArea:
    """Append-only staging tables, with processed state tracked per delivery rather than per row.

    Rows that a correction replaces or withdraws are soft-deleted: their entry in `fixes` lists the
    deliveries in which they are retired.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.tables = {
            entity: Table(spark, files.join(path, entity), layout.schema)
            for entity, layout in STAGING_LAYOUTS.items()
        }
        self.quarantine = get_quarantine_table(spark, path)
        self.fixes = Table(spark, files.join(path, "fixes"), FIX_SCHEMA, sparse=True)
        self._staged = Ledger(spark, files.join(path, "staged_deliveries"))
        self._processed = Ledger(spark, files.join(path, "processed_deliveries"))

    def stage(
        self,
        valid_dfs: Mapping[str, DataFrame],
        delivery: Load,
        invalid_df: DataFrame | None = None,
        source: str | None = None,
    ) -> None:
        """Write a delivery, then mark it pending, so that a load never reads a partial write."""
        self.write(valid_dfs, delivery, invalid_df, source)
        self.mark_pending(delivery)

    def write(
        self,
        valid_dfs: Mapping[str, DataFrame],
        delivery: Load,
        invalid_df: DataFrame | None = None,
        source: str | None = None,
    ) -> None:
        """Append each entity's valid rows as strings, without deduplicating.

        Rows that exceed a column length limit are quarantined along with `invalid_df`. `source`
        overrides the tables' default source label.
        """
        writes = []
        quarantine_dfs = [] if invalid_df is None else [invalid_df]
        for entity, df in valid_dfs.items():
            layout = STAGING_LAYOUTS[entity]
            accepted_df, rejected_df = layout.admit(df)
            writes.append(
                partial(
                    self._append, entity, accepted_df, delivery, source or layout.source
                )
            )
            quarantine_dfs.append(rejected_df)
        if quarantine_dfs:
            writes.append(
                partial(self.quarantine.write, union_all(quarantine_dfs), delivery)
            )
        run_concurrently(self.spark, *writes)

    def mark_pending(self, delivery: Load) -> None:
        self._staged.record([delivery.name])

    def deliveries(self) -> list[str]:
        """Return the names of all fully staged deliveries, whether pending or processed."""
        return sorted(self._staged.names())

    def pending_deliveries(self) -> list[str]:
        return sorted(self._staged.names() - self._processed.names())

    def processed_deliveries(self) -> list[str]:
        return sorted(self._processed.names())

    def mark_processed(self, deliveries: Collection[str]) -> None:
        self._processed.record(deliveries)

    def read(self, entity: str, deliveries: Collection[str] | None = None) -> DataFrame:
        """Read a staging table as written, adding a `processed` flag to each row."""
        is_processed = F.col("delivery").isin(self.processed_deliveries())
        return (
            self.tables[entity]
            .read_loads(deliveries)
            .withColumn("processed", is_processed)
        )

    def feed_rows(self, deliveries: Collection[str] | None = None) -> FeedFrames:
        """Return each feed's current rows cast to its schema, scanning only `deliveries`."""
        current_dfs = self.current_rows(deliveries)
        return {
            feed.entity: cast_to_schema(current_dfs[feed.entity], feed.schema)
            for feed in FEEDS
        }

    def current_rows(self, deliveries: Collection[str] | None = None) -> FeedFrames:
        """Return each feed's staged rows, excluding those replaced or withdrawn by a correction."""
        staged_dfs = {
            feed.entity: self.tables[feed.entity].read_loads(deliveries)
            for feed in FEEDS
        }
        if not self.fixes.loads():
            return staged_dfs
        retired_df = disable_broadcast_if_large(self.retired_rows())
        return {
            entity: df.join(
                retired_df.filter(F.col("entity") == entity),
                ["row_id", "delivery"],
                "anti",
            )
            for entity, df in staged_dfs.items()
        }

    def retired_rows(self) -> DataFrame:
        """Return the `entity`, `row_id` and `delivery` of each replaced or withdrawn staged row."""
        applied_fixes_df = self.fixes.read_loads(self.deliveries())
        return applied_fixes_df.select(
            "entity", "row_id", F.explode("retires").alias("delivery")
        )

    def account(self, delivery: Load) -> DataFrame:
        """Return a delivery's `offered`, `staged` and `refused` row counts per table."""
        too_long_df = self.quarantine.read_loads([delivery.name]).filter(
            "reasons[0].rule = 'too_long'"
        )
        count_dfs = [too_long_df.selectExpr("entity AS table_name", "1 AS refused")]
        for entity, layout in STAGING_LAYOUTS.items():
            count_dfs.append(
                self.tables[entity]
                .read_loads([delivery.name])
                .selectExpr(
                    f"'{entity}' AS table_name",
                    f"'{layout.source}' AS source",
                    "count(*) AS staged",
                    f"count(DISTINCT {next(iter(layout.kind.types))}) AS distinct_ids",
                )
            )
        staged_count = F.sum("staged")
        rejected_count = F.count("refused")
        return (
            union_all(count_dfs)
            .groupBy("table_name")
            .agg(
                F.max("source").alias("source"),
                (staged_count + rejected_count).alias("offered"),
                staged_count.alias("staged"),
                rejected_count.alias("refused"),
                F.sum("distinct_ids").alias("distinct_ids"),
            )
        )

    def _append(self, entity: str, df: DataFrame, delivery: Load, source: str) -> None:
        table = self.tables[entity]
        audit_columns = {
            "load_id": sparse_surrogate_key(after=table.highest("load_id")),
            "source": F.lit(source),
            "loaded_at": delivery.loaded_at,
            "delivery": F.lit(delivery.name),
        }
        table.write(df.withColumns(audit_columns), delivery)
