"""Corpus-wide deduplication of repeated line sequences using content-defined chunking.

A rolling hash is computed over each text's line hashes, and chunk boundaries are placed at its
local minima. A boundary depends only on a few nearby lines, not on its offset, so a passage is
chunked the same way wherever it appears.

Chunks are first counted by digest, without their text. Chunks with a duplicate digest are then
compared byte for byte, so a hash collision never causes a line to be removed. The lines at either
end of a passage may share a chunk with the surrounding text, so each match is extended line by line
from its outermost complete chunks, as in Spring and Wetherall's network redundancy elimination
(2000).
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.columns import unique_column_names
from tillstar.operators.frames import evaluate_once
from tillstar.operators.joins import lookup_join
from tillstar.operators.sizes import get_shuffle_partitions
from tillstar.storage.scratch import materialize, scratch_scope

# Blank lines attach to the preceding line, so they don't count as lines or create boundaries.
_LINE_BREAK = r"\n(?=[^\S\n]*+\S)"

# Salt each digest into buckets of about this many copies, capped at a few salts per task.
_COPIES_PER_SALT = 32
_SALTS_PER_TASK = 4

# Maps each side of a chunk to its boundary line field and the step pointing away from the chunk.
_SIDES = {"above": ("first", -1), "below": ("last", 1)}

# The first occurrence's context lines are replicated to every copy, so longer lines are hashed.
_LONG_LINE_BYTES = 4096


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for chunk boundaries and for which chunks are eligible for removal.

    The rolling hash covers `window` lines. Chunks have at least `min_lines` lines and average
    `2 * min_lines - 1`. Texts with fewer than `min_lines` lines are left unchanged. Chunks smaller
    than `min_bytes` often repeat by chance, so they are only removed as part of a longer duplicate.
    Lowering `digest_bits` causes more hash collisions, which the byte comparison has to resolve.
    """

    window: int = 2
    min_lines: int = 2
    min_bytes: int = 40
    digest_bits: int = 64

    def __post_init__(self):
        if self.window < 1 or self.min_lines < 2 or not 1 <= self.digest_bits <= 64:
            raise ValueError(
                "chunks need a window, at least two lines, and 1 to 64 digest bits"
            )


def remove_repeated_chunks(
    docs: DataFrame,
    config: ChunkingConfig = ChunkingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate chunks from each text and add `removed_chunks` and `removed_chars` columns.

    The first occurrence of each chunk is kept, ordered by id (nulls last) and then by line number.
    Later copies are removed along with any adjacent lines that match those around the first
    occurrence. Duplicates too short to contain a complete chunk are kept.

    All other lines keep their bytes and order, regardless of text length. Every row is returned.
    Null and empty texts are unchanged, and a text whose chunks are all removed becomes empty. Rows
    with the same id and text are treated as one document and get the same result; different texts
    with the same id are ordered by hash. Existing columns with the added names are overwritten.
    Empty input produces empty output.
    """
    key_col, chunks_col, lines_col, cleaned_col, row_col = unique_column_names(
        docs, "key", "removed", "lines", "text", "row"
    )
    text = F.col(text_column)
    # Make the hash nullable to match the materialized schema, so the join key needs no cast.
    text_hash = F.when(text.isNotNull(), F.xxhash64(text))
    keyed = docs.withColumn(
        key_col, F.struct(F.col(id_column).alias("id"), text_hash.alias("hash"))
    )
    with scratch_scope(docs.sparkSession) as retain:
        chunks = split_into_chunks(
            keyed.select(key_col, text_column).toDF("key", "text"), config
        )
        candidates = retain(_find_duplicate_candidates(materialize(chunks)))

    # Carry full rows through this join so that the next join can reuse its shuffle of the corpus.
    candidate_docs = evaluate_once(
        keyed.join(candidates.toDF(key_col, chunks_col), key_col),
        {row_col: F.struct("*")},
    )
    candidate_texts = candidate_docs.select(
        key_col, F.col(row_col)[text_column], chunks_col
    ).toDF("key", "text", "chunks")
    marked = keyed.join(
        _confirm_duplicates(candidate_texts).toDF(key_col, chunks_col), key_col, "left"
    )
    has_duplicates = F.col(chunks_col).isNotNull()
    marked = evaluate_once(
        marked, {lines_col: F.when(has_duplicates, F.split(text, _LINE_BREAK))}
    )
    cleaned_text = F.when(
        has_duplicates, _remove_chunks(F.col(lines_col), F.col(chunks_col))
    ).otherwise(text)
    output_columns = {
        text_column: F.col(cleaned_col),
        "removed_chunks": F.when(has_duplicates, F.size(chunks_col)).otherwise(0),
        "removed_chars": F.when(
            has_duplicates, F.length(text) - F.length(cleaned_col)
        ).otherwise(0),
    }
    deduplicated = evaluate_once(marked, {cleaned_col: cleaned_text}).withColumns(
        output_columns
    )
    return deduplicated.drop(key_col, chunks_col, lines_col, cleaned_col)


def split_into_chunks(texts: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return each removable chunk of `text` with its `key`, `first` and `last` line, and `digest`.

    `above` and `below` are the digests of the adjacent removable chunks. A duplicate passage that
    does not fully contain those chunks ends within `reach_above` and `reach_below` lines.
    """
    lines, starts = F.col("lines"), F.col("starts")
    # Evaluate each array once, because the next step indexes into it for every element.
    df = evaluate_once(texts, {"lines": F.split("text", _LINE_BREAK)})
    df = df.filter(F.size(lines) >= config.min_lines)
    df = evaluate_once(
        df, {"hashes": F.transform(lines, lambda line: F.xxhash64(line))}
    )
    df = evaluate_once(df, {"rolled": _rolling_hashes(F.col("hashes"), config.window)})
    df = evaluate_once(df, {"starts": _chunk_starts(lines, F.col("rolled"), config)})

    def chunk_end(chunk_index: Column) -> Column:
        return F.coalesce(F.get(starts, chunk_index + 1), F.size(lines))

    def compute_digest(first_line: Column, chunk_index: Column) -> Column:
        """Return the chunk's digest, or null if the chunk is too small to remove on its own."""
        line_numbers = F.sequence(first_line, chunk_end(chunk_index) - 1)
        # Only the first element of `lines` can be blank.
        starts_blank = (first_line == 0) & ~lines[0].rlike(r"\S")
        has_min_lines = (
            F.size(line_numbers) - starts_blank.cast("int") >= config.min_lines
        )
        num_bytes = F.aggregate(
            line_numbers, F.lit(-1), lambda acc, i: acc + F.octet_length(lines[i]) + 1
        )
        chunk_hash = F.xxhash64(F.transform(line_numbers, lambda i: F.get("hashes", i)))
        return F.when(has_min_lines & (num_bytes >= config.min_bytes), chunk_hash)

    # Boundaries within this many lines of either end of a passage depend on the surrounding text.
    margin = config.window + config.min_lines - 1

    def build_chunk(first_line: Column, chunk_index: Column) -> Column:
        context_start = F.greatest(F.get(starts, chunk_index - 1) - margin, F.lit(0))
        context_end = F.least(chunk_end(chunk_index + 1) + margin, F.size(lines))
        truncated_digest = F.shiftrightunsigned(
            F.get("digests", chunk_index), 64 - config.digest_bits
        )
        return F.struct(
            first_line.alias("first"),
            (chunk_end(chunk_index) - 1).alias("last"),
            truncated_digest.alias("digest"),
            F.get("digests", chunk_index - 1).alias("above"),
            F.get("digests", chunk_index + 1).alias("below"),
            (first_line - context_start).alias("reach_above"),
            (context_end - chunk_end(chunk_index)).alias("reach_below"),
        )

    df = evaluate_once(df, {"digests": F.transform(starts, compute_digest)})
    return df.select("key", F.inline(F.transform(starts, build_chunk))).filter(
        "digest IS NOT NULL"
    )


def _rolling_hashes(hashes: Column, window: int) -> Column:
    """Compute a cyclic polynomial hash: XOR the last `window` line hashes, each rotated by its lag."""

    def hash_window(window_hash: Column, line_number: Column) -> Column:
        for lag in range(1, window):
            lagged_hash = F.coalesce(F.get(hashes, line_number - lag), F.lit(0))
            rotated = F.shiftleft(lagged_hash, lag).bitwiseOR(
                F.shiftrightunsigned(lagged_hash, 64 - lag)
            )
            window_hash = window_hash.bitwiseXOR(rotated)
        return window_hash

    return F.transform(hashes, hash_window)


def _chunk_starts(
    lines: Column, rolling_hashes: Column, config: ChunkingConfig
) -> Column:
    """Return line 0 and the local minima of the rolling hash, which are at least `min_lines` apart.

    In a run of identical lines the hash is constant and has no local minimum. Such runs are split
    at a fixed stride just large enough to reach `min_bytes`, which produces the same chunks
    wherever the run starts.
    """
    min_lines = config.min_lines

    def is_chunk_start(line_number: Column) -> Column:
        def hash_at(offset: int) -> Column:
            return F.get(rolling_hashes, line_number + offset)

        minimum_checks = (
            (hash_at(0) < hash_at(-offset)) & (hash_at(0) <= hash_at(offset))
            for offset in range(1, min_lines)
        )
        constant_checks = (
            hash_at(0) == hash_at(offset) for offset in range(-min_lines, min_lines)
        )
        lines_needed = F.ceil(
            (config.min_bytes + 1) / (F.octet_length(lines[line_number]) + 1)
        )
        is_aligned = line_number % F.greatest(lines_needed, F.lit(min_lines)) == 0
        is_boundary = reduce(and_, minimum_checks) | (
            reduce(and_, constant_checks) & is_aligned
        )
        return (line_number == 0) | (
            line_number.between(min_lines, F.size(rolling_hashes) - min_lines)
            & is_boundary
        )

    return F.filter(_line_numbers(rolling_hashes), is_chunk_start)


def _find_duplicate_candidates(chunks: DataFrame) -> DataFrame:
    """Collect each document's `chunks` that have a duplicate digest, with their salt ranges.

    Copies of a digest are spread across salts, and its first occurrence is replicated to every
    salt. A chunk's `reach_*` is set to 0 except on sides where the duplicate passage may end, so
    long passages are compared only once.
    """
    max_salts = _SALTS_PER_TASK * get_shuffle_partitions(chunks.sparkSession)
    sort_key = _place()
    digest_stats = chunks.groupBy("digest").agg(
        F.count("*").alias("copies"),
        F.min(F.struct(sort_key.alias("place"), *_SIDES)).alias("earliest"),
        *(_all_values_equal(side).alias(f"same_{side}") for side in _SIDES),
    )
    repeated_chunks = lookup_join(
        chunks, materialize(digest_stats.filter("copies > 1")), ["digest"], "key"
    )
    num_salts = F.least(F.ceil(F.col("copies") / _COPIES_PER_SALT), F.lit(max_salts))
    salt = F.pmod(F.xxhash64("key", "first"), num_salts)
    is_earliest = sort_key == F.col("earliest.place")

    def context_length(side: str) -> Column:
        matches_earliest = F.col(side) == F.col("earliest")[side]
        match_continues = F.when(is_earliest, F.col(f"same_{side}")).otherwise(
            matches_earliest
        )
        return (
            F.when(match_continues, 0)
            .otherwise(F.col(f"reach_{side}"))
            .alias(f"reach_{side}")
        )

    candidate = F.struct(
        "first",
        "last",
        "digest",
        *map(context_length, _SIDES),
        F.when(is_earliest, 0).otherwise(salt).alias("from_part"),
        F.when(is_earliest, num_salts - 1).otherwise(salt).alias("to_part"),
    )
    return repeated_chunks.groupBy("key").agg(F.collect_set(candidate).alias("chunks"))


def _all_values_equal(column_name: str) -> Column:
    return (F.count(column_name) == F.count("*")) & (
        F.min(column_name) == F.max(column_name)
    )


def _confirm_duplicates(candidates: DataFrame) -> DataFrame:
    """Collect each document's candidate chunks that are byte-identical to an earlier chunk.

    Each includes the `top` and `bottom` line of the range that matches the earlier chunk's text.
    """
    lines = F.col("lines")

    def get_context_lines(chunk: Column, side: str) -> Column:
        boundary_field, step = _SIDES[side]
        return F.transform(
            F.array_repeat(chunk[boundary_field], chunk[f"reach_{side}"]),
            lambda line_number, offset: _line_comparison_key(
                lines[line_number + step * (offset + 1)]
            ),
        ).alias(side)

    def with_body_and_context(chunk: Column) -> Column:
        body = _join_selected_lines(lines, F.sequence(chunk["first"], chunk["last"]))
        context = F.struct(*(get_context_lines(chunk, side) for side in _SIDES))
        return chunk.withField("body", body.cast("binary")).withField("around", context)

    def extend_match(side: str) -> Column:
        boundary_field, step = _SIDES[side]
        line_matches = F.zip_with(f"around.{side}", f"original.{side}", F.equal_null)
        match_length = (
            F.array_position(F.array_append(line_matches, False), False).cast("int") - 1
        )
        return F.col(boundary_field) + step * match_length

    sort_key = _place()
    body_window = Window.partitionBy("digest", "part", "body")
    comparison_columns = {
        "is_later": sort_key > F.min(sort_key).over(body_window),
        "original": F.min_by("around", sort_key).over(body_window),
    }
    duplicate_range = F.struct(
        "first",
        extend_match("above").alias("top"),
        extend_match("below").alias("bottom"),
    )
    return (
        evaluate_once(candidates, {"lines": F.split("text", _LINE_BREAK)})
        .select("key", F.inline(F.transform("chunks", with_body_and_context)))
        .withColumn("part", F.explode(F.sequence("from_part", "to_part")))
        .withColumns(comparison_columns)
        .filter("is_later")
        .groupBy("key")
        .agg(F.collect_set(duplicate_range))
    )


def _line_comparison_key(line: Column) -> Column:
    """Return a line's bytes without trailing blank lines, or their SHA-256 if the line is long."""
    content = F.substring_index(line, "\n", 1)
    # The content never contains a newline, so this prefix keeps digests distinct from real lines.
    digest = F.concat(F.lit("\n"), F.sha2(content, 256))
    return (
        F.when(F.octet_length(content) > _LONG_LINE_BYTES, digest)
        .otherwise(content)
        .cast("binary")
    )


def _place() -> Column:
    """Return a sort key that orders all chunks in the corpus."""
    return F.struct(F.isnull("key.id").alias("unnamed"), "key.id", "key.hash", "first")


def _remove_chunks(lines: Column, chunks: Column) -> Column:
    removed_line_numbers = F.flatten(
        F.transform(chunks, lambda chunk: F.sequence(chunk["top"], chunk["bottom"]))
    )
    return _join_selected_lines(
        lines, F.array_except(_line_numbers(lines), removed_line_numbers)
    )


def _line_numbers(lines: Column) -> Column:
    return F.sequence(F.lit(0), F.size(lines) - 1)


def _join_selected_lines(lines: Column, line_numbers: Column) -> Column:
    """Join the lines at `line_numbers`. Avoids `slice`, which copies the whole array per chunk."""
    return F.array_join(F.transform(line_numbers, lambda i: F.get(lines, i)), "\n")
