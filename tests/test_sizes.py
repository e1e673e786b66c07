from tillstar.operators.sizes import (
    tune_shuffle_partitions,
    fits_single_partition,
    is_small,
    get_shuffle_partitions,
)

MEGABYTE, TERABYTE = 2**20, 2**40


def test_small_table_and_single_partition_size_thresholds(spark):
    dfs = [spark.range(megabytes * MEGABYTE // 8) for megabytes in (4, 5, 64, 65)]
    assert [is_small(df) for df in dfs] == [True, False, False, False]
    assert [fits_single_partition(df) for df in dfs] == [True, True, True, False]
    assert not is_small(dfs[0].union(dfs[0]).filter("id = 1"))


def test_shuffle_partitions_scale_with_data_size_unless_set_explicitly(spark):
    session = spark.newSession()
    tune_shuffle_partitions(session, TERABYTE)
    assert get_shuffle_partitions(session) == 8
    session.conf.unset("spark.sql.shuffle.partitions")
    tune_shuffle_partitions(session, MEGABYTE)
    assert get_shuffle_partitions(session) == 200
    tune_shuffle_partitions(session, TERABYTE)
    assert get_shuffle_partitions(session) == TERABYTE // (64 * MEGABYTE)
