"""Five-stage pipeline that turns raw documents into training sequences.

Each stage is a function `(spark, docs, sf_dir)` that consumes the previous stage's full output.
All stages but the last preserve the `documents` schema. Each output is written as Parquet to the
shared checkpoint directory, so losing an executor never forces earlier stages to be recomputed.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.jobs import TRAINING_MIXTURE, read_corpus_table
from tillstar.llm.language import filter_by_language, train_language_model
from tillstar.llm.line_dedup import remove_repeated_chunks
from tillstar.llm.minhash import MinHashLSH
from tillstar.llm.mixing import mix_sources
from tillstar.llm.near_dedup import drop_near_duplicates
from tillstar.llm.packing import pack_by_length, write_buckets
from tillstar.operators.sizes import tune_shuffle_partitions
from tillstar.session import build_session
from tillstar.storage import files
from tillstar.storage.scratch import materialize, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the document labels and drop documents it cannot identify.

    A document is dropped if its text is null or has no letters, or if no language scores at least
    0.5. Its own label may be null. If the corpus has no labels, every document is dropped.
    """
    return filter_by_language(docs, train_language_model(docs), min_score=0.5)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove runs of lines that appear earlier in the corpus and recompute `n_chars`.

    A document is dropped only if deduplication empties it. Already null or empty texts are kept.
    """
    other_cols = F.struct("*").dropFields("doc_id", "text", "n_chars").alias("rest")
    deduped_df = remove_repeated_chunks(docs.select("doc_id", "text", other_cols))
    filtered_df = deduped_df.filter("removed_chunks = 0 OR text != ''").select(
        "doc_id", "text", "rest.*"
    )
    result_df = filtered_df.withColumn("n_chars", F.length("text").cast("long"))
    return result_df.select(*(f"`{name}`" for name in docs.columns))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, MinHashLSH(shingle_words=5, percent=80))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample documents so each source meets its target share of the word count."""
    return mix_sources(docs, TRAINING_MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, duplicates included, into power-of-two sequences of up to 2048 tokens."""
    sequences = pack_by_length(docs, max_length=2048)
    return sequences.withColumns(
        {"offset": F.lit(0).cast("long"), "ids_crc32": F.crc32("token_ids")}
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("mix_sources", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the training sequences."""
    docs = read_corpus_table(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_scope(spark) as persist_result:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = ArgumentParser(
        description="Turn a folder's documents into training sequences."
    )
    parser.add_argument("data_dir")
    parser.add_argument(
        "output", help="new folder, which gets one Parquet folder per length"
    )
    args, spark = parser.parse_args(), build_session()
    tune_shuffle_partitions(spark, files.total_size(spark, args.data_dir))
    write_buckets(run(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
