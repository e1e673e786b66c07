"""Jobs that apply the corpus operators to the tables in a data directory.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality),
`pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.datasets import table_path
from tillstar.llm.exact_dedup import mark_exact_duplicates
from tillstar.llm.html_text import extract_main_text
from tillstar.llm.language import identify_language, train_language_model
from tillstar.llm.line_dedup import remove_repeated_chunks
from tillstar.llm.minhash import MinHashLSH
from tillstar.llm.mixing import MixtureConfig, allocate_copies
from tillstar.llm.near_dedup import mark_near_duplicates
from tillstar.llm.neighbours import build_index, search_index
from tillstar.llm.packing import pack_by_length
from tillstar.llm.quality import score_quality, train_quality_model
from tillstar.llm.secret_scan import PATTERNS, RANDOM, find_secrets
from tillstar.storage import files

TRAINING_MIXTURE = MixtureConfig(weights=(3, 1, 2), budget=1.5, max_copies=2)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(files.literal(table_path(data_dir, table_name)))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in each document so that they can be excluded from training.

    `spans` lists all findings as `kind:start:end`. The per-kind counts and `base_sha256` cover
    known patterns, and `n_random` counts strings detected only because they tokenize poorly.
    """
    secrets = F.col("secrets")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)
        )
        return F.array_join(formatted, ",")

    def count_by_kind(kind: str) -> Column:
        matches = F.filter(secrets, lambda secret: secret.kind == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    pattern_matches = F.filter(secrets, lambda secret: secret.kind != RANDOM)
    return find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *map(count_by_kind, PATTERNS),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(secrets).alias("spans"),
        count_by_kind(RANDOM),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, and report each text's removals."""
    return remove_repeated_chunks(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. 25% are `held_out` of training to measure accuracy."""
    docs_df = read_corpus_table(spark, data_dir).withColumn(
        "held_out", _assign_fold(4) == 2
    )
    model = train_language_model(docs_df.filter("NOT held_out"))
    return identify_language(docs_df, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being labelled good. 20% are `held_out` of training.

    `predicted` is 1 for scores of at least 0.3, as false negatives cost more than false positives.
    """
    docs_df = read_corpus_table(spark, data_dir).withColumn(
        "held_out", _assign_fold(5) == 0
    )
    labels_df = read_corpus_table(spark, data_dir, "labels").filter(
        _assign_fold(5) != 0
    )
    scored_df = score_quality(
        docs_df, train_quality_model(docs_df, labels_df), threshold=0.3
    )
    return scored_df.select("doc_id", "held_out", "score", "predicted")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 80% of their word bigrams, and mark one to keep per group."""
    docs_df = read_corpus_table(spark, data_dir)
    return mark_near_duplicates(docs_df, MinHashLSH(shingle_words=2)).drop("text_hash")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum.

    Each sequence holds a single chunk, so `offset` is always 0.
    """
    return pack_by_length(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "bucket",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes under the `TRAINING_MIXTURE` weights."""
    allocation_df = allocate_copies(
        read_corpus_table(spark, data_dir), TRAINING_MIXTURE
    )
    return allocation_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours (excluding self) of vectors whose id is divisible by 100."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors_df), vectors_df.filter("vec_id % 100 = 0"), top=10
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring case, and mark one to keep per group."""
    return mark_exact_duplicates(read_corpus_table(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text, with boilerplate removed."""
    pages_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


JOBS = (
    secret_findings,
    texts_without_repeats,
    document_languages,
    document_quality,
    near_duplicate_groups,
    packed_pieces,
    source_mix,
    nearest_embeddings,
    exact_duplicate_groups,
    page_texts,
)


def _assign_fold(num_folds: int) -> Column:
    """Assign a deterministic fold by hashing `doc_id`, or -1 if the id is null."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % num_folds, F.lit(-1))
