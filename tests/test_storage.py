from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from tests.comparison import values
from tillstar.operators.concurrency import run_concurrently
from tillstar.storage import files
from tillstar.storage.scratch import materialize, scratch_scope, get_checkpoint_folder
from tillstar.storage.tables import Ledger, Load, SnapshotTable, Table, write_to_tables


def make_failing_df(spark):
    return spark.range(0, 8, numPartitions=4).selectExpr(
        "if(id < 7, id, raise_error('lost')) id"
    )


def test_write_is_idempotent_per_load(spark, tmp_path):
    table = Table(spark, str(tmp_path / "odd [name]"), "id bigint")
    assert values(table.read()) == []
    table.write(spark.range(2), Load("b"))
    before_df = table.read()
    table.write(spark.range(5), Load("b"))
    table.write(spark.range(7, 8), Load("a"))
    assert list(table.loads()) == ["b", "a"]
    assert values(table.read()) == [(0,), (1,), (7,)]
    assert values(before_df) == values(table.read(without=Load("a"))) == [(0,), (1,)]


def test_read_ignores_files_from_uncommitted_load(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    no_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    spark.range(3).write.options(**no_marker).parquet(
        str(tmp_path / "load=000000001.first.dead")
    )
    assert not table.has(Load("first"))
    table.write(spark.range(1), Load("first"))
    assert values(table.read()) == [(0,)]


def test_failed_snapshot_write_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    table.write(spark.range(1), Load("old"))
    with pytest.raises(PySparkException):
        table.write(make_failing_df(spark), Load("new"))
    assert values(table.read()) == [(0,)]
    table.write(spark.range(5, 6), Load("new"))
    assert values(table.read()) == [(5,)]


def test_appending_to_table_copy_does_not_modify_source(spark, tmp_path):
    source_dir = tmp_path / "origin"
    spark.range(1, 3).write.parquet(str(source_dir))
    source_files = sorted(source_dir.iterdir())
    Table(spark, str(tmp_path / "copy"), "id bigint").start_from(str(source_dir))

    reopened = Table(spark, str(tmp_path / "copy"), "id bigint")
    reopened.write(spark.range(0), Load())
    assert reopened.highest("id") == 2
    reopened.write(spark.range(3, 4), Load())
    assert reopened.highest("id") == 3
    assert values(reopened.read()) == [(1,), (2,), (3,)]
    assert sorted(source_dir.iterdir()) == source_files


def test_write_to_tables_routes_rows_and_applies_each_schema(spark, tmp_path):
    schemas = {
        "small": "id bigint, size tinyint",
        "large": "id long, note string",
        "no": "id long",
    }
    tables = {
        name: Table(spark, str(tmp_path / name), schemas[name]) for name in schemas
    }
    df = spark.range(3).selectExpr("id", "id * 100 AS size", "'big' AS note")
    routed_df = df.selectExpr("*", "if(id < 2, 'small', 'large') AS kind")
    for _ in range(2):
        write_to_tables(routed_df, "kind", tables, Load("a"))
    written = [values(table.read()) for table in tables.values()]
    assert written == [[(0, 0), (1, 100)], [(2, "big")], []]
    assert all(list(table.loads()) == ["a"] for table in tables.values())
    assert len(list(tmp_path.glob("*/*"))) == len(tables)


def test_load_name_rejects_path_traversal():
    with pytest.raises(ValueError):
        Load("../elsewhere")


def test_ledger_persists_across_instances(spark, tmp_path):
    Ledger(spark, str(tmp_path)).record(["a", "b"])
    Ledger(spark, str(tmp_path)).record(["b", "c"])
    assert Ledger(spark, str(tmp_path)).names() == {"a", "b", "c"}


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        [scoped_file] = run_concurrently(
            spark, lambda: materialize(spark.range(1)).inputFiles()[0]
        )
        assert files.exists(spark, scoped_file)
    assert not files.exists(spark, scoped_file)
    assert outer_df.count() == 1


def test_checkpoint_dir_is_required_on_cluster():
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert get_checkpoint_folder(session) == "hdfs:///shared"
    session.conf = {}
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(session)


def test_concurrent_steps_complete_even_if_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
