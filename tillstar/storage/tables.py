"""Parquet tables written as a sequence of named loads.

Each load is a subdirectory that is committed once Spark writes its success marker. Partial writes
are therefore never read, and writing the same load twice is idempotent. Assumes a single writer
per table at a time.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.frames import cast_to_schema, column_types, empty_frame
from tillstar.operators.sizes import fits_single_partition
from tillstar.storage import files

# The suffix is random so that a retry never collides with files left by a failed attempt.
_LOAD_FOLDER_PATTERN = re.compile(r"load=(?P<number>\d+)\.(?P<name>[^.]+)\.\w+")

_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    # IDs and amounts have too many distinct values for dictionary encoding, so fall back early.
    "parquet.dictionary.page.size": 1 << 16,
}


@dataclass(frozen=True)
class Load:
    """A named, idempotent unit of writing. A retry with the same name skips committed writes."""

    name: str = field(default_factory=lambda: uuid.uuid4().hex[:16])
    time: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(tzinfo=None)
    )

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9_-]+", self.name):
            raise ValueError(
                f"a load name holds only letters, digits, _ and -: {self.name!r}"
            )

    @property
    def loaded_at(self) -> Column:
        return F.lit(self.time.isoformat()).cast("timestamp_ntz")

    def part(self, suffix: str) -> "Load":
        """Return a sub-load for one of several writes this load makes to the same table."""
        return Load(f"{self.name}-{suffix}", self.time)


class Table:
    """An append-only table consisting of the rows of all its committed loads.

    Set `sparse` for tables that receive a small fraction of the input, such as rejected rows.
    Their rows are rebalanced before writing to avoid one small file per input split.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, sparse: bool = False
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._sparse = sparse
        self._base_note = files.join(path, "_base")

    def start_from(self, base_path: str) -> None:
        """Initialize a new table as a shallow clone of a base table, which is never modified."""
        if not files.exists(self.spark, self._base_note) and not self.loads():
            fs, hadoop_path = files.resolve_hadoop_path(self.spark, base_path)
            qualified_path = fs.makeQualified(hadoop_path).toString()
            files.write_text_atomic(self.spark, self._base_note, qualified_path)

    def loads(self) -> dict[str, str]:
        """Return the directory of each committed load, keyed by load name, oldest first."""
        return {
            match["name"]: files.join(self.path, match[0]) for match in self._finished()
        }

    def has(self, load: Load) -> bool:
        return load.name in self.loads()

    def write(self, df: DataFrame, load: Load) -> None:
        """Cast `df` to the table schema and write it as `load`, unless already committed."""
        if folder := self.folder_for(load):
            df = cast_to_schema(df, self.schema)
            if self._sparse and not fits_single_partition(df):
                df = df.hint("rebalance")
            df.write.options(**_WRITE_OPTIONS).parquet(folder)

    def folder_for(self, load: Load) -> str | None:
        """Return the output directory for `load`, or None if it is already committed."""
        committed = self._finished()
        if any(match["name"] == load.name for match in committed):
            return None
        number = int(committed[-1]["number"]) + 1 if committed else 1
        return files.join(
            self.path, f"load={number:09d}.{load.name}.{uuid.uuid4().hex[:8]}"
        )

    def read(self, without: Load | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later loads.

        A retried load passes itself as `without` to read the same data as its first attempt.
        """
        return self._scan(self._folders(without))

    def read_loads(self, names: Collection[str] | None = None) -> DataFrame:
        """Read the named loads (all by default), excluding the base table's rows."""
        loads = self.loads()
        return self._scan(
            [loads[name] for name in loads if names is None or name in names]
        )

    def read_copied(self) -> DataFrame | None:
        """Read the base table's rows, or return None if this table is not a clone."""
        return self._scan(base_paths) if (base_paths := self._copied()) else None

    def highest(self, key: str, copied: int | None = None) -> int:
        """Return the maximum of a key that increases across loads, or 0 if the table is empty.

        Only the latest non-empty load is read. Pass the base table's maximum as `copied` to avoid
        scanning the base table.
        """
        for folder in reversed(
            self._folders() if copied is None else self.loads().values()
        ):
            max_key = self._scan([folder]).agg(F.max(key)).first()[0]
            if max_key is not None:
                return max_key
        return copied or 0

    def _finished(self) -> list[re.Match]:
        folders = files.finished_folders(self.spark, self.path)
        return [
            match
            for folder in folders
            if (match := _LOAD_FOLDER_PATTERN.fullmatch(folder))
        ]

    def _folders(self, without: Load | None = None) -> list[str]:
        excluded_name = without and without.name
        folders = [
            folder for name, folder in self.loads().items() if name != excluded_name
        ]
        return self._copied() + folders

    def _copied(self) -> list[str]:
        is_clone = files.exists(self.spark, self._base_note)
        return [files.read_text(self.spark, self._base_note)] if is_clone else []

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(files.literal, folders))


class SnapshotTable(Table):
    """A table that each load replaces atomically. Readers never see a mix of old and new rows."""

    def read(self, without: Load | None = None) -> DataFrame:
        return self._scan(self._folders(without)[-1:])


def write_to_tables(
    df: DataFrame, route_col: str, tables: Mapping[str, Table], load: Load
) -> None:
    """Write each row to the table named by its `route_col` value, in a single pass.

    Row order is preserved if the input is sorted by `route_col` within partitions. Tables that
    have already committed `load` are skipped.
    """
    pending = {
        route: folder
        for route, table in tables.items()
        if (folder := table.folder_for(load))
    }
    if not pending:
        return
    # All files share one schema; columns that are not in a row's target table are set to null.
    routes_by_column = defaultdict(list)
    for route, table in tables.items():
        for column in column_types(table.schema).items():
            routes_by_column[column].append(f"'{route}'")
    columns = (
        f"CAST(if({route_col} IN ({', '.join(routes)}), `{name}`, NULL) AS {dtype}) AS `{name}`"
        for (name, dtype), routes in routes_by_column.items()
    )
    spark = df.sparkSession
    first_table_path = next(iter(tables.values())).path
    with files.work_folder(spark, files.join(first_table_path, "_split")) as temp_dir:
        df.selectExpr(route_col, *columns).write.options(**_WRITE_OPTIONS).partitionBy(
            route_col
        ).parquet(temp_dir)
        for route, folder in pending.items():
            files.hand_over(spark, files.join(temp_dir, f"{route_col}={route}"), folder)


def publish(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Replace the contents of the snapshot table `name` with `df` and read it back."""
    table = SnapshotTable(df.sparkSession, files.join(folder, name), df.schema.toDDL())
    table.write(df, Load())
    return table.read()


class Ledger:
    """A persistent, append-only set of names."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def record(self, names: Collection[str]) -> None:
        """Add all of `names` atomically."""
        entry_path = files.join(self.path, f"{uuid.uuid4().hex}.txt")
        files.write_text_atomic(self.spark, entry_path, "\n".join(names))

    def names(self) -> set[str]:
        return {
            name
            for entry in files.list_files(self.spark, self.path, ".txt")
            for name in files.read_text(self.spark, entry.path).splitlines()
        }
