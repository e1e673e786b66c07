import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import values
from tests.llm.corpus import make_df
from tillstar.llm.neighbours import build_index, search_index
from tillstar.llm.proximity_graph import GraphConfig, ProximityGraph

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def test_recall_against_brute_force_with_a_tight_cluster(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(9000, 32))
    points[::3] = points[0] + rng.normal(size=(3000, 32)) / 100
    vectors_df = make_df(spark, list(enumerate(points.tolist())), VECTOR_SCHEMA)
    index_df = build_index(vectors_df, shard_rows=4000)
    assert index_df.select(F.explode("vec_ids")).distinct().count() == 9000
    results = values(
        search_index(
            index_df, vectors_df.filter("vec_id % 100 = 0"), beam=64, block_rows=40
        )
    )
    hits = 0
    for query_id in range(0, 9000, 100):
        distances = np.linalg.norm(points - points[query_id], axis=1)
        ranks, ids, scores = zip(*(row[1:] for row in results if row[0] == query_id))
        assert ranks == tuple(range(1, 11)) and query_id not in ids
        assert (
            list(scores)
            == sorted(scores)
            == pytest.approx(distances[list(ids)], rel=1e-12)
        )
        hits += len(set(ids) & set(np.argsort(distances)[1:11]))
    assert hits / 900 >= 0.95


def test_pruning_drops_edges_occluded_by_shorter_edges():
    collinear_points = np.random.default_rng(1).permutation(300).astype(float)[:, None]
    strict, relaxed = (
        ProximityGraph.build(collinear_points, GraphConfig(relaxation=alpha))
        for alpha in (1.0, 1.5)
    )
    assert np.count_nonzero(strict.edges[-1] != strict.nowhere) <= 2
    assert np.count_nonzero(relaxed.edges[-1] != relaxed.nowhere) > 2


def test_all_nodes_are_reachable_in_a_sparse_graph():
    points = np.random.default_rng(1).standard_cauchy(size=(3000, 24))
    assert (
        ProximityGraph.build(points, GraphConfig(degree=4, build_beam=8))
        .reachable()
        .all()
    )


def test_ties_between_identical_vectors_are_broken_by_lowest_id(spark):
    vectors_df = make_df(
        spark, [(vec_id, [1.0, vec_id // 900]) for vec_id in range(1000)], VECTOR_SCHEMA
    )
    neighbours_df = search_index(
        build_index(vectors_df, shard_rows=400), vectors_df.filter("vec_id = 1"), top=3
    )
    assert values(neighbours_df) == [(1, 1, 0, 0.0), (1, 2, 2, 0.0), (1, 3, 3, 0.0)]


def test_ignores_invalid_vectors_and_deduplicates_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(0, [1.0, 1.0]), *[(1, [4.0, 5.0])] * 2, (1, [9.0, 9.0]), (2, [1.0, 1e30])]
    rows += [(None, [1.0, 1.0]), (3, [1.0, 1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = make_df(spark, rows, VECTOR_SCHEMA).withColumns(
        {"shard": F.lit("own"), "id": F.lit("own")}
    )
    neighbours_df = search_index(
        build_index(vectors_df), vectors_df.filter("vec_id NOT IN (1, 2)")
    )
    assert values(neighbours_df) == [(0, 1, 1, 5.0), (0, 2, 2, 1e30)]


def test_empty_input(spark):
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    single_row_df = make_df(spark, [(0, [1.0])], VECTOR_SCHEMA)
    assert search_index(build_index(empty_df), single_row_df).isEmpty()
    assert search_index(build_index(single_row_df), empty_df).isEmpty()
