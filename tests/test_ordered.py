"""Compare the sliced window operators with plain Python on data skewed toward one key."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparison import sort_rows, values
from tillstar.operators import ordered
from tillstar.operators.frames import first_per_key, last_per_key, local_frame

SCHEMA = "key string, id int, amount int, note string"


@pytest.fixture
def rows() -> list[tuple]:
    rng = random.Random(2)
    keys = ["hot"] * 6 + ["a", "z", None]
    notes = [None] * 40 + ["x", "y"]
    records = [
        (rng.choice(keys), n, rng.randint(-9, 9), rng.choice(notes)) for n in range(300)
    ]
    return rng.sample(records, len(records))


def group_rows(rows: list[tuple]) -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1]):
        groups[row[0]].append(row)
    return groups


def test_window_measures_are_correct_across_slices(spark, rows, any_size):
    expected = []
    for group in group_rows(rows).values():
        amounts = [row[2] for row in group]
        ids = [row[1] for row in group] + [None]
        for position, row in enumerate(group, start=1):
            notes = [None] + [
                previous[3] for previous in group[: position - 1] if previous[3]
            ]
            sums = (sum(amounts[:position]), sum(amounts))
            expected.append((*row, position, *sums, notes[-1], ids[position]))
    result_df = ordered.with_window_measures(
        local_frame(spark, rows, SCHEMA),
        ["key"],
        ["id"],
        number=ordered.row_number(),
        so_far=ordered.running_sum(F.col("amount")),
        overall=ordered.group_sum(F.col("amount")),
        last_note=ordered.previous_non_null(F.col("note")),
        next_id=ordered.next_value(F.col("id")),
    )
    assert values(result_df) == sort_rows(expected)


def test_hot_key_is_split_across_partitions(spark, as_if_large):
    single_key_df = spark.range(4000).withColumn("key", F.lit(1))
    result_df = ordered.with_window_measures(
        single_key_df, ["key"], ["id"], number=ordered.row_number()
    )
    partition_sizes = (
        result_df.filter("number = id + 1")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(size for _, size in partition_sizes) == 4000
    assert max(size for _, size in partition_sizes) < 2000


def test_row_numbers_follow_sort_order_without_gaps(spark, rows, any_size):
    numbered_df = ordered.number_rows(
        local_frame(spark, rows, SCHEMA), [F.desc("id")], "n", after=50
    )
    assert values(numbered_df, "id", "n") == [(n, 350 - n) for n in range(300)]


def test_lower_median(spark, rows, any_size):
    histogram_df = local_frame(spark, rows, SCHEMA).groupBy("key", "amount").count()
    expected = [
        (key, statistics.median_low(row[2] for row in group), len(group))
        for key, group in group_rows(rows).items()
    ]
    assert values(
        ordered.lower_median(histogram_df, ["key"], "amount", "count")
    ) == sort_rows(expected)


def test_as_of_join_matches_latest_version_at_or_before_event(spark, any_size):
    rng = random.Random(3)
    events = [(rng.choice([1, 1, 1, 2, 3]), rng.randrange(30), n) for n in range(200)]
    versions = [(1, 5, 1), (1, 5, 2), (1, 28, 0), (2, 0, 3), (4, 0, 4)]
    expected = []
    for key, time, event_id in events:
        candidates = sorted(
            version for version in versions if version[0] == key and version[1] <= time
        )
        expected.append(
            (key, time, event_id, candidates[-1][2] if candidates else None)
        )
    dfs = (
        local_frame(spark, rows, "key int, time int, id int")
        for rows in (events, versions)
    )
    joined_df = ordered.as_of_join(*dfs, ["key"], "time", "id", version=F.col("id"))
    assert values(joined_df) == sort_rows(expected)


def test_first_and_last_per_key_return_whole_rows_including_nulls(spark, rows):
    df = local_frame(spark, rows, SCHEMA)
    groups = group_rows(rows).values()
    assert values(first_per_key(df, ["key"], "id")) == sort_rows(
        [group[0] for group in groups]
    )
    assert values(last_per_key(df, ["key"], "id")) == sort_rows(
        [group[-1] for group in groups]
    )


def test_row_numbers_are_stable_when_shuffle_output_is_lost(spark, any_size):
    df = spark.range(2000).repartition(5)
    numbered_df = ordered.number_rows(df, [F.desc("id")], "number").repartition(3)
    expected = [(key, 2000 - key) for key in range(2000)]
    assert values(numbered_df) == expected
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert values(numbered_df) == expected
