"""Skew-aware exact deduplication that avoids shuffling the largest duplicate groups.

A Misra-Gries sketch finds candidate heavy-hitter digests. An exact count verifies them and selects
the row to keep for each. The result is broadcast, so their duplicates are resolved map-side. Only
the remaining digests are shuffled, and none of those covers more than `heavy_share` of the rows.

Texts are duplicates if their SHA-256 digests match after ASCII lowercasing.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.columns import unique_column_names, lower_ascii
from tillstar.operators.frames import last_per_key
from tillstar.storage.scratch import materialize

# Gives the sketch 10,000 counters, the maximum that Spark allows.
HEAVY_HITTER_SHARE = 1e-4


def mark_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    heavy_share: float = HEAVY_HITTER_SHARE,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    In each duplicate group, regardless of text length, the row with the largest ID is kept. Null
    text is treated as empty, and null IDs have the lowest priority. Identical rows all count toward
    `group_size`, but only one is kept. Other columns are ignored. Empty input yields empty output.
    """
    digests_df = _compute_digests(docs, id_column, text_column)
    heavy_hitters_df = F.broadcast(find_heavy_hitters(digests_df, heavy_share))
    window = Window.partitionBy("text_sha256")
    infrequent_df = digests_df.join(
        heavy_hitters_df, "text_sha256", "anti"
    ).withColumns(
        {
            "group_size": F.count("*").over(window),
            "winner": F.max(_dedup_priority()).over(window),
        }
    )
    combined_df = digests_df.join(heavy_hitters_df, "text_sha256").unionByName(
        infrequent_df
    )
    return combined_df.select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_no") == F.col("winner.row_no")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    heavy_share: float = HEAVY_HITTER_SHARE,
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` marks as kept, with all input columns."""
    digest_column, winner_column = unique_column_names(docs, "digest", "winner")
    heavy_hitters_df = find_heavy_hitters(
        _compute_digests(docs, id_column, text_column), heavy_share
    )
    winners_df = heavy_hitters_df.select(
        F.col("text_sha256").alias(digest_column), F.col("winner").alias(winner_column)
    )
    candidates_df = (
        docs.withColumn(digest_column, text_digest(F.col(text_column)))
        .join(F.broadcast(winners_df), digest_column, "left")
        .filter(
            F.col(winner_column).isNull()
            | F.col(winner_column)["doc_id"].eqNullSafe(F.col(id_column))
        )
    )
    return last_per_key(
        candidates_df.drop(winner_column), [digest_column], id_column
    ).drop(digest_column)


def text_digest(text: Column) -> Column:
    return F.sha2(lower_ascii(F.coalesce(text, F.lit(""))), 256)


def find_heavy_hitters(digests_df: DataFrame, heavy_share: float) -> DataFrame:
    """Return the exact `group_size` and `winner` of each digest in over `heavy_share` of the rows.

    `freqItems` implements the Misra-Gries algorithm: each task keeps 1 / `heavy_share` counters and
    decrements them all when none is free for a new digest, and the tasks' counters are merged by
    the same rule. It may return false positives but has no false negatives. The number of counters
    bounds the size of the result.
    """
    sketch_df = digests_df.stat.freqItems(["text_sha256"], heavy_share)
    candidates_df = sketch_df.select(
        F.explode("text_sha256_freqItems").alias("text_sha256")
    )
    counts_df = (
        digests_df.join(F.broadcast(candidates_df), "text_sha256", "semi")
        .groupBy("text_sha256")
        .agg(F.count("*").alias("group_size"), F.max(_dedup_priority()).alias("winner"))
    )
    return materialize(
        counts_df.filter(F.col("group_size") > max(1, heavy_share * digests_df.count()))
    )


def _compute_digests(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Materialize digests so texts are hashed once and `row_no` is stable after executor loss."""
    return materialize(
        docs.select(
            F.col(id_column).alias("doc_id"),
            text_digest(F.col(text_column)).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    )


def _dedup_priority() -> Column:
    return F.struct("doc_id", "row_no")
