"""Scratch storage for intermediate results in the cluster's shared checkpoint folder.

All data is written to randomly named folders created by this process, and only those folders are
ever deleted: at the end of a `scratch_scope`, or otherwise when the application exits.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from tillstar.storage import files

_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_scoped_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstar-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    with _lock:
        checkpoint_folder = get_checkpoint_folder(spark)
        cache_key = (spark.sparkContext.applicationId, checkpoint_folder)
        if cache_key not in _application_folders:
            folder = files.join(checkpoint_folder, f"tillstar-{uuid.uuid4().hex}")
            fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _application_folders[cache_key] = folder
        return _application_folders[cache_key]


def _get_current_folder(spark: SparkSession) -> str:
    return _scoped_folder.get() or _get_application_folder(spark)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the current scratch folder."""
    return files.join(_get_current_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch data written inside the block on exit.

    Yields a `materialize` bound to the enclosing scope, for results that must outlive the block.
    """
    outer_context = copy_context()
    with files.work_folder(
        spark, files.join(_get_current_folder(spark), "scope")
    ) as folder:
        token = _scoped_folder.set(folder)
        try:
            yield lambda rows: outer_context.copy().run(materialize, rows)
        finally:
            _scoped_folder.reset(token)


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, split_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to scratch Parquet and read it back, using `spark` or the DataFrame's session.

    The copy survives executor loss, allows column pruning, and gives the optimizer accurate size
    statistics. It is partitioned by `split_by`, so filters on those columns prune partitions.
    """
    spark = spark or rows.sparkSession
    folder = new_scratch_path(spark, "rows")
    # Dictionary encoding would add a third to the write time, only to shrink short-lived data.
    writer = rows.write.option("parquet.enable.dictionary", False)
    writer.parquet(folder, partitionBy=list(split_by) or None)
    return spark.read.schema(rows.schema).parquet(files.literal(folder))
