"""Helpers for building small synthetic test corpora."""

import random
import string

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.frames import local_frame

TEXT_SCHEMA = "doc_id long, text string"


def make_df(
    spark: SparkSession, rows: list, schema: str = TEXT_SCHEMA, partitions: int = 3
) -> DataFrame:
    return local_frame(spark, rows, schema).repartition(partitions)


def words(count: int, seed: int, alphabet: str = string.ascii_lowercase) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(
    num_words: int, seed: int, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(words(num_words, seed, alphabet))


def lines(count: int, seed: int) -> list[str]:
    return [random_text(8, 1_000_000 * seed + i) for i in range(count)]


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
