"""Helpers for listings and small text files on Spark's configured Hadoop file system."""

import json
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from tillstar.session import get_java_class

SUCCESS_MARKER = "_SUCCESS"

_FILE_UTIL_CLASS = "org.apache.hadoop.fs.FileUtil"


@dataclass(frozen=True)
class FileInfo:
    name: str
    path: str
    size: int


def join(folder: str, *names: str) -> str:
    return posixpath.join(folder, *names)


def literal(path: str) -> str:
    """Escape glob characters in a path, since Spark readers treat paths as glob patterns."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def total_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under `folder`, recursively."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def list_files(spark: SparkSession, folder: str, suffix: str) -> list[FileInfo]:
    """List the files directly in `folder` whose names end in `suffix`, sorted by name."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    matches = []
    for status in fs.listStatus(hadoop_path):
        path = status.getPath().toString()
        if path.endswith(suffix) and status.isFile():
            matches.append(FileInfo(posixpath.basename(path), path, status.getLen()))
    return sorted(matches, key=lambda file: file.name)


def finished_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the subfolders that contain a `_SUCCESS` marker."""
    listing = _glob_paths(spark, join(literal(folder), "*", SUCCESS_MARKER))
    return sorted(re.findall(f"([^/]+)/{SUCCESS_MARKER}", listing))


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[int]:
    """Return the values of the integer partition `column` in `folder`, in ascending order."""
    listing = _glob_paths(spark, join(literal(folder), f"{column}=*"))
    return sorted(map(int, re.findall(rf"/{column}=(-?\d+)[,}}]", listing)))


def _glob_paths(spark: SparkSession, glob: str) -> str:
    fs, pattern = resolve_hadoop_path(spark, glob)
    paths = get_java_class(spark, _FILE_UTIL_CLASS).stat2Paths(fs.globStatus(pattern))
    # Return the listing as one string so that it takes a single Py4J call regardless of its size.
    return get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(paths)


def hand_over(spark: SparkSession, written: str, folder: str) -> None:
    """Move a partition of a completed write to `folder` and add a `_SUCCESS` marker there.

    Spark does not write empty partitions, so a missing source produces a folder with no data files.
    """
    (fs, source), (_, destination) = resolve_hadoop_path(
        spark, written
    ), resolve_hadoop_path(spark, folder)
    fs.mkdirs(destination.getParent())
    if fs.exists(source) and not fs.rename(source, destination):
        raise OSError(f"could not move {written} to {folder}")
    fs.create(resolve_hadoop_path(spark, join(folder, SUCCESS_MARKER))[1]).close()


@contextmanager
def work_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique temporary path starting with `prefix`, and delete it recursively on exit."""
    folder = f"{prefix}-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def load_or_compute_json(
    spark: SparkSession, path: str, work_out: Callable[[], Any]
) -> Any:
    """Load the JSON value at `path`, first computing and writing it if the file is missing."""
    if not exists(spark, path):
        write_text_atomic(spark, path, json.dumps(work_out()))
    return json.loads(read_text(spark, path))
