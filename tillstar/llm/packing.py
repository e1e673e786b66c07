"""Split documents into training sequences with power-of-two lengths.

Implements dataset decomposition (Pouransari et al., 2024). Each document yields as many
maximum-length sequences as it can fill, plus one for each set bit in the remaining token count.
Sequences of equal length form a bucket that can be batched without padding, and no sequence crosses
a document boundary.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.tokens import TOKEN_TYPE, TextEncoder
from tillstar.llm.workers import make_batch_udf

# Sequence ids store the bucket from this bit upwards, which leaves room for 16 million tasks.
_BUCKET_SHIFT = 57


def pack_by_length(
    docs: DataFrame,
    encoder: TextEncoder | None = None,
    max_length: int = 2048,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and return one row per power-of-two sequence.

    Each row has `sequence_id`, `bucket`, `length` and `token_ids`, plus the source `doc_id`,
    `doc_tokens` and `start`. A document is its token ids followed by `end_id`; `doc_tokens` is its
    total token count and `start` is the sequence's offset within it. `length` is `2 ** bucket`.
    `token_ids` holds little-endian uint32 values. Sequence ids are unique and sort by bucket, but
    are not consecutive. No shuffle is required.

    Null or empty text yields one sequence containing only `end_id`, and there is no limit on text
    length. Duplicate rows each produce their own sequences. `doc_id` is passed through, even if
    null; other columns are ignored. Empty input produces empty output.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    encode_udf = make_batch_udf(docs.sparkSession, encoder or TextEncoder(), "binary")
    bytes_per_token = TOKEN_TYPE.itemsize
    doc_token_ids = F.concat(
        encode_udf(text_column), F.lit(end_id.to_bytes(bytes_per_token, "little"))
    )

    def add_token_ids(span: Column) -> Column:
        token_ids = F.substring(
            "ids", span["start"] * bytes_per_token + 1, span["length"] * bytes_per_token
        )
        return span.withField("token_ids", token_ids)

    bucket = F.bit_count(F.col("length") - 1)
    sequence_id = (
        F.shiftleft(bucket.cast("long"), _BUCKET_SHIFT)
        + F.monotonically_increasing_id()
    )
    sequences = F.transform(
        power_of_two_pieces(F.col("doc_tokens"), max_length), add_token_ids
    )
    return (
        docs.select(F.col(id_column).alias("doc_id"), doc_token_ids.alias("ids"))
        .withColumn(
            "doc_tokens", (F.octet_length("ids") / bytes_per_token).cast("long")
        )
        .select("doc_id", "doc_tokens", F.inline(sequences))
        .select(sequence_id.alias("sequence_id"), bucket.alias("bucket"), "*")
    )


def power_of_two_pieces(num_tokens: Column, max_length: int) -> Column:
    """Split `num_tokens` into power-of-two spans of `start` and `length`, longest first."""

    def make_span(start: Column, length: int) -> Column:
        return F.struct(
            start.alias("start"), F.lit(length).cast("long").alias("length")
        )

    full_spans = F.transform(
        F.array_repeat(F.lit(0), F.floor(num_tokens / max_length).cast("int")),
        lambda _, index: make_span(index.cast("long") * max_length, max_length),
    )
    # The higher bits of the count give the start offset: the tokens consumed by longer spans.
    lengths = (max_length >> shift for shift in range(1, max_length.bit_length()))
    remainder_spans = (
        F.when(
            num_tokens.bitwiseAND(length) > 0,
            make_span(num_tokens - num_tokens % (2 * length), length),
        )
        for length in lengths
    )
    return F.array_compact(F.concat(full_spans, F.array(*remainder_spans)))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write Parquet partitioned by bucket, so a data loader can read equal-length batches."""
    sequences.write.partitionBy("bucket").parquet(path)
