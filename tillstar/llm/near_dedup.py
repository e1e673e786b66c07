"""Near-duplicate detection with MinHash LSH, odd sketches and exact verification.

1. Texts with the same shingle set are collapsed into one node, so exact duplicates add no work.
2. Nodes in the same LSH bucket are compared by their odd sketches. Possible matches, direct or
   transitive, form a cluster.
3. Texts are shuffled to their cluster, where matches are verified on the full shingle sets.

Each text is therefore fetched once rather than once per band or candidate pair, and pairs are never
enumerated. Nodes in buckets larger than one block are re-bucketed by their rare shingles instead.
If a cluster is a long chain, each text is verified only against its neighbours.
"""

from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.columns import unique_column_names
from tillstar.llm.linking import (
    PairPredicate,
    assign_components,
    assign_blocks,
    split_into_neighbourhoods,
    find_spanning_edges,
)
from tillstar.llm.minhash import SIGNATURE_SCHEMA, MinHashLSH
from tillstar.llm.prefix_filter import rare_shingle_buckets
from tillstar.llm.workers import make_text_udf, sanitize_utf8
from tillstar.operators.frames import first_per_key
from tillstar.operators.joins import salted_join
from tillstar.storage.scratch import materialize, scratch_scope

# Blocks are sized assuming this many shingles per text, so a block holds fewer long texts.
_TYPICAL_SHINGLE_COUNT = 100


def mark_near_duplicates(
    docs: DataFrame,
    resemblance: MinHashLSH = MinHashLSH(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_size: int = 256,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `text_hash` for each row.

    A component is a set of transitively connected near duplicates. Its id is its lowest document
    id, and that document is the one kept. Texts are never truncated. Candidate groups are searched
    in blocks of about `block_size`, which affects how work is distributed but not the result.

    Rows with a null id, or whose text is null, empty or has no words, are never matched and are
    always kept. Duplicate rows get the same result, and rows that share only an id are each
    evaluated on their own text. Other columns are ignored. Empty input produces empty output.
    """
    texts = docs.select(
        F.col(id_column), sanitize_utf8(text_column), F.xxhash64(text_column)
    )
    texts = texts.toDF("doc_id", "text", "text_hash")
    signature_udf = make_text_udf(
        docs.sparkSession, resemblance.signature, SIGNATURE_SCHEMA
    )
    with scratch_scope(docs.sparkSession) as retain:
        signatures = texts.withColumn("signature", signature_udf("text"))
        signatures = materialize(
            signatures.select("doc_id", "text_hash", "signature.*")
        )
        unique_signatures = first_per_key(
            signatures.dropna(subset=["doc_id", "digest"]), ["digest"], "doc_id"
        )
        nodes = materialize(
            unique_signatures.withColumn("node", F.monotonically_increasing_id())
        )

        edges, candidates = _find_candidates(nodes, texts, resemblance, block_size)
        components = assign_components(
            _verify_candidates(edges, candidates, resemblance, block_size)
        )

        members = materialize(
            components.join(nodes.select("node", "digest", "doc_id"), "node")
        )
        component_ids = materialize(
            members.groupBy("group").agg(F.min("doc_id").alias("lowest"))
        )
        labelled_digests = salted_join(
            members, component_ids, ["group"], "node"
        ).select("digest", "lowest")
        ids_by_digest = labelled_digests.union(
            nodes.select("digest", "doc_id")
        ).groupBy("digest")
        ids_by_digest = materialize(ids_by_digest.agg(F.min("lowest").alias("lowest")))
        component_id = F.when(
            F.col("doc_id").isNotNull(), F.coalesce("lowest", "doc_id")
        )
        marked = salted_join(
            signatures.drop("bands", "sketch"),
            ids_by_digest,
            ["digest"],
            "doc_id",
            "left",
        )
        is_kept = component_id.eqNullSafe(F.col("doc_id")).alias("kept")
        return retain(
            marked.select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                is_kept,
                "text_hash",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    resemblance: MinHashLSH = MinHashLSH(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows kept by `mark_near_duplicates` with all their columns, one per id and text."""
    (key_col,) = unique_column_names(docs, "key")
    marked = mark_near_duplicates(docs, resemblance, id_column, text_column)
    kept_keys = marked.filter("kept").select(
        F.struct("doc_id", "text_hash").alias(key_col)
    )
    join_key = F.struct(
        F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text_hash")
    )
    kept_docs = docs.withColumn(key_col, join_key).join(kept_keys, key_col, "semi")
    return first_per_key(kept_docs, [key_col], id_column).drop(key_col)


def _find_candidates(
    nodes: DataFrame, texts: DataFrame, resemblance: MinHashLSH, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return edges connecting a superset of the near duplicates, and candidate nodes with texts."""

    def match_by_sketch(buckets: DataFrame, sketches: DataFrame) -> DataFrame:
        members = buckets.join(sketches.select("node", "sketch"), "node")
        return find_spanning_edges(members, partial(_sketch_predicate, resemblance))

    # Most buckets contain a single node, so drop those before joining the sketches.
    bands = nodes.select("node", F.explode("bands").alias("group"))
    buckets = materialize(assign_blocks(bands, block_size))
    edges = match_by_sketch(buckets.filter("blocks = 1"), nodes)
    hot_bucket_nodes = buckets.filter("blocks > 1").select("node")

    candidate_nodes = (
        edges.select("node")
        .union(edges.select("root"))
        .union(hot_bucket_nodes)
        .distinct()
    )
    join_keys = ["doc_id", "text_hash"]
    nodes_with_text = (
        nodes.drop("bands").join(candidate_nodes, "node").join(texts, join_keys)
    )
    candidates = materialize(first_per_key(nodes_with_text, join_keys, "node"))
    if not hot_bucket_nodes.isEmpty():
        hot_bucket_texts = materialize(
            candidates.select("node", "text").join(hot_bucket_nodes.distinct(), "node")
        )
        shingle_buckets = rare_shingle_buckets(hot_bucket_texts, resemblance)
        edges = edges.union(
            match_by_sketch(
                assign_blocks(materialize(shingle_buckets), block_size), candidates
            )
        )
    return edges, candidates


def _verify_candidates(
    edges: DataFrame, candidates: DataFrame, resemblance: MinHashLSH, block_size: int
) -> DataFrame:
    """Return edges connecting only the true near duplicates in each cluster of candidate `edges`."""

    def with_texts(groups: DataFrame) -> DataFrame:
        sized_members = materialize(
            groups.join(candidates.select("node", "n_shingles"), "node")
        )
        weight = F.greatest("n_shingles", F.lit(_TYPICAL_SHINGLE_COUNT))
        blocked_members = assign_blocks(
            sized_members, block_size * _TYPICAL_SHINGLE_COUNT, weight
        )
        return materialize(
            blocked_members.join(candidates.select("node", "sketch", "text"), "node")
        )

    return find_spanning_edges(
        with_texts(assign_components(edges)),
        partial(_exact_predicate, resemblance),
        regroup=lambda sparse_members: with_texts(
            split_into_neighbourhoods(sparse_members, edges)
        ),
    )


def _sketch_predicate(resemblance: MinHashLSH, rows: pa.Table) -> PairPredicate:
    sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(
        len(rows), -1
    )
    return lambda left, right: resemblance.may_link(sketches[left], sketches[right])


def _exact_predicate(resemblance: MinHashLSH, rows: pa.Table) -> PairPredicate:
    sketch_filter = _sketch_predicate(resemblance, rows)
    texts = rows["text"]
    get_shingles = cache(
        lambda row_index: resemblance.shingles(texts[row_index].as_py())
    )

    def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = sketch_filter(left, right)
        pairs = zip(left[is_match].tolist(), right[is_match].tolist(), strict=True)
        is_match[is_match] = [
            resemblance.links(get_shingles(i), get_shingles(j)) for i, j in pairs
        ]
        return is_match

    return verify_pairs
