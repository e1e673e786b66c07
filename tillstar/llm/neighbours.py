"""Approximate nearest neighbour search with one Vamana graph per shard of the vectors.

Vectors are hash-partitioned by id, so shards stay balanced regardless of how the vectors cluster.
The index is a regular table with one row per node, so it can be persisted and reused. Each block of
queries runs a beam search on every shard, and the per-shard top results are merged.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.proximity_graph import GraphConfig, ProximityGraph
from tillstar.storage.scratch import materialize

INDEX_SCHEMA = """shard int, dimensions int, node int, vec_ids array<long>, vector array<double>,
    edges array<int>"""

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    vectors: DataFrame,
    config: GraphConfig = GraphConfig(),
    shard_rows: int = 16_384,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Build an `INDEX_SCHEMA` index of all valid rows, with up to about `shard_rows` per shard.

    A row is skipped if its id is null, or its vector is null, empty, all zeros or contains a null
    or non-finite value. Identical vectors within a shard share one node that lists their ids, and
    duplicate rows are dropped. Each vector dimensionality gets separate graphs. Other columns are
    ignored, and empty input produces an empty index.
    """
    valid_df = _filter_valid_vectors(vectors, id_column, vector_column)
    num_shards = max(1, math.ceil(valid_df.count() / shard_rows))

    def build_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        distinct, inverse = np.unique(
            _to_matrix(rows["vector"]) + 0.0, axis=0, return_inverse=True
        )
        order = np.random.default_rng(0).permutation(len(distinct))
        distinct = distinct[order]
        node_ids = np.argsort(order)[inverse.ravel()]
        graph = ProximityGraph.build(distinct, config)
        ids = rows["id"].to_numpy()
        edge_mask = graph.edges != graph.nowhere
        return pa.table(
            {
                "shard": pa.repeat(key[0], len(distinct)),
                "dimensions": pa.repeat(key[1], len(distinct)),
                "node": np.arange(len(distinct), dtype=np.int32),
                "vec_ids": _to_list_array(
                    ids[np.lexsort((ids, node_ids))], np.bincount(node_ids)
                ),
                "vector": _to_list_array(
                    distinct.ravel(), np.full(len(distinct), distinct.shape[1])
                ),
                "edges": _to_list_array(graph.edges[edge_mask], edge_mask.sum(axis=1)),
            }
        )

    sharded_df = valid_df.distinct().withColumn("shard", _hash_partition_id(num_shards))
    by_shard = sharded_df.repartitionById(num_shards, F.col("shard")).groupBy(
        "shard", "dimensions"
    )
    return materialize(by_shard.applyInArrow(build_shard, INDEX_SCHEMA))


def search_index(
    index: DataFrame,
    queries: DataFrame,
    top: int = 10,
    beam: int = 192,
    block_rows: int = 16_384,
    exclude_own: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the `top` approximate nearest neighbours of each query.

    The output columns are `query_id`, `rank`, `vec_id` and `score`, the Euclidean distance. Scores
    are computed in double precision on the original vectors, and ties are broken by lowest id. With
    `exclude_own`, a query never matches the row with its own id. Queries are validated like indexed
    rows and are only compared with vectors of the same dimensionality. If an id has several
    vectors, the nearest is used. A query with fewer than `top` candidates returns all of them,
    which may be none.
    """
    valid_df = _filter_valid_vectors(queries, id_column, vector_column).distinct()
    num_blocks = max(1, math.ceil(valid_df.count() / block_rows))
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    query_df = valid_df.withColumns(
        {
            "block": _hash_partition_id(num_blocks),
            "shard": _explode_partition_ids(num_shards),
        }
    )

    def search_block(nodes: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(nodes) and len(block)):
            return _RESULT_SCHEMA.empty_table()
        return _search_shard(
            nodes.sort_by("node"), block, top, max(beam, top + 1), exclude_own
        )

    cogroup_keys = ("shard", "dimensions", "block")
    candidates_df = (
        index.withColumn("block", _explode_partition_ids(num_blocks))
        .groupBy(*cogroup_keys)
        .cogroup(query_df.groupBy(*cogroup_keys))
        .applyInArrow(search_block, "query_id long, vec_id long, score double")
        .repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked_df = candidates_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(F.col("rank") <= top)


def _search_shard(
    nodes: pa.Table, queries: pa.Table, top: int, beam: int, exclude_own: bool
) -> pa.Table:
    vectors = _to_matrix(nodes["vector"])
    query_vectors = _to_matrix(queries["vector"])
    adjacency_lists = nodes["edges"].combine_chunks()
    degrees = adjacency_lists.value_lengths().to_numpy()
    edges = np.full((len(nodes), degrees.max()), len(nodes), np.int32)
    edges[np.arange(degrees.max()) < degrees[:, None]] = (
        adjacency_lists.flatten().to_numpy()
    )
    beams = ProximityGraph(vectors, edges).search(query_vectors, beam)

    ids, results = nodes["vec_ids"].to_pylist(), []
    for query_id, query, candidates in zip(
        queries["id"].to_pylist(), query_vectors, beams, strict=True
    ):
        candidates = candidates[candidates < len(nodes)]
        scores = np.sqrt(np.square(vectors[candidates] - query).sum(axis=1)).tolist()
        hits = (
            (score, vec_id)
            for score, node in zip(scores, candidates.tolist(), strict=True)
            for vec_id in ids[node][: top + 1]
            if not (exclude_own and vec_id == query_id)
        )
        nearest: dict[int, float] = {}
        for score, vec_id in sorted(hits):
            if len(nearest) < top:
                nearest.setdefault(vec_id, score)
        results += [(query_id, *hit) for hit in nearest.items()]
    return pa.Table.from_struct_array(pa.array(results, pa.struct(_RESULT_SCHEMA)))


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("vector", lambda value: value != 0)
    valid_df = df.filter(F.col("id").isNotNull() & is_finite & is_nonzero)
    return valid_df.withColumn("dimensions", F.size("vector"))


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), num_partitions).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )
