from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparison import values
from tillstar.operators.frames import local_frame
from tillstar.operators.joins import (
    HotKeys,
    anti_join_stored,
    skew_join,
    key_ranges,
    lookup_join,
    prune_by_keys,
)
from tillstar.operators.sketches import find_frequent_values


@pytest.fixture
def rows(spark):
    """Return skewed data: half the rows have key 1; null and an unmatched key are also hot."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 1 WHEN id % 8 = 1 THEN -1 WHEN id % 8 != 3 THEN id % 50 END"
    return spark.range(4000).selectExpr("id", f"{key_expr} AS key")


@pytest.fixture
def table(spark):
    return spark.range(30).selectExpr("id AS key", "id * 10 AS value")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(rows, table, as_if_large, how):
    assert values(lookup_join(rows, table, ["key"], "id", how)) == values(
        rows.join(table, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_handles_hot_keys_on_both_sides(spark, rows, as_if_large, how):
    right_df = spark.range(40).selectExpr(
        "id AS other_id", "array(1, 5, id)[int(id % 3)] AS key"
    )
    left_hot_keys = HotKeys(rows, ["key"], ["id"])
    right_hot_keys = HotKeys(right_df, ["key"], ["other_id"])
    joined_df = skew_join(rows, right_df, left_hot_keys, how, right_hot_keys)
    assert left_hot_keys.ways and right_hot_keys.ways
    assert values(joined_df) == values(rows.join(right_df, "key", how))


def test_join_keys_may_have_different_integer_types(rows, table, as_if_large):
    int_key_df = table.withColumn("key", F.col("key").cast("int"))
    assert values(lookup_join(rows, int_key_df, ["key"], "id")) == values(
        rows.join(table, "key")
    )


def test_salting_reduces_partition_skew(rows, table, as_if_large):
    def max_partition_size(joined_df) -> int:
        joined_rows = joined_df.select(
            "value", F.spark_partition_id().alias("task")
        ).collect()
        return max(Counter(row.task for row in joined_rows).values())

    assert max_partition_size(rows.join(table, "key", "left")) >= 2000
    assert max_partition_size(lookup_join(rows, table, ["key"], "id", "left")) < 1300


def test_small_data_is_not_salted(rows):
    assert HotKeys(rows, ["key"], ["id"]).ways == {}


def test_rejects_join_types_incompatible_with_salting(rows, table):
    with pytest.raises(ValueError):
        lookup_join(rows, table, ["key"], "id", "full")


def test_pruning_applies_only_to_larger_table_and_keeps_matching_rows(
    spark, table, any_size
):
    keys_df = spark.range(10, 15, 4).selectExpr("id AS key")
    retained_keys = {row.key for row in prune_by_keys(table, keys_df, "key").collect()}
    assert {10, 14} <= retained_keys <= {10, 11, 12, 13, 14}
    assert prune_by_keys(table, keys_df.filter("key < 0"), "key").count() == 0
    assert prune_by_keys(keys_df, table, "key") is keys_df


def test_outlier_keys_do_not_widen_other_key_ranges(spark):
    min_long, max_long = -(2**63), 2**63 - 1
    outliers_df = local_frame(
        spark, [(None,), (min_long,), (7,), (max_long,)], "id bigint"
    )
    keys_df = spark.range(9000, 9900).union(outliers_df)
    assert key_ranges(keys_df, "id") == [
        (min_long, min_long),
        (7, 7),
        (9000, 9899),
        (max_long, max_long),
    ]
    assert key_ranges(keys_df, "id", most=3) == [
        (min_long, min_long),
        (7, 9899),
        (max_long, max_long),
    ]
    assert key_ranges(keys_df.filter("id IS NULL"), "id") == []


def test_pruning_keeps_sparse_and_extreme_keys(spark, as_if_large):
    keys_df = spark.range(64).selectExpr("shiftleft(1L, int(id)) AS id")
    table_df = keys_df.union(spark.range(3, 3000, 6))
    assert values(
        prune_by_keys(table_df, keys_df, "id").filter("id % 3 != 0")
    ) == values(keys_df)


def test_anti_join_stored_returns_only_new_keys(spark, table, any_size):
    incoming_df = spark.range(28, 32).selectExpr("id AS key")
    assert values(anti_join_stored(incoming_df, table, ["key"])) == [(30,), (31,)]


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(0, 60_000, numPartitions=300).selectExpr(
        "if(id % 20 = 0, -1, id) AS value"
    )
    [(value, estimate, total)] = find_frequent_values(
        df, "value", min_share=0.05
    ).collect()
    assert (value, total) == (-1, 60_000)
    assert 3000 <= estimate < 4500
