"""Compare the basket and graph operators with brute-force reference implementations."""

import random
from collections import Counter
from dataclasses import replace
from itertools import combinations, islice, pairwise, permutations

import numpy as np
import pytest

from tests.comparison import values
from tests.event_log import logged
from tillstar.operators.frames import local_frame, union_all
from tillstar.operators.graphs import basket_pagerank, connected_components
from tillstar.operators.itemsets import Baskets


@pytest.fixture(scope="module")
def contents() -> list[list[int]]:
    """Return many small baskets, a recurring bundle, two large baskets, a singleton and a chain."""
    rng = random.Random(4)
    small_baskets = [
        sorted(rng.sample(range(-3, 22), rng.randint(1, 7))) for _ in range(40)
    ]
    bundles = [[-1, 3, 5, 9, extra] for extra in (10, 11, 12)]
    chain = [[item, item + 1] for item in range(100, 106)]
    return [
        *small_baskets,
        *bundles,
        list(range(-3, 30)),
        list(range(-3, 30))[::2],
        [99],
        *chain,
    ]


def make_baskets(spark, contents) -> Baskets:
    rows = [
        (order_id, item) for order_id, basket in enumerate(contents) for item in basket
    ]
    items_df = local_frame(spark, rows + rows[:9], "order_id bigint, product bigint")
    return Baskets.of(items_df, "order_id", "product", tile_size=3)


def test_frequent_sets(spark, contents, any_size):
    def support(items: tuple) -> int:
        return sum(set(items) <= set(basket) for basket in contents)

    small_baskets = (basket for basket in contents if len(basket) <= 7)
    candidates = {
        items
        for basket in small_baskets
        for n in range(1, 8)
        for items in combinations(basket, n)
    }
    expected = sorted(
        (list(items), support(items)) for items in candidates if support(items) >= 4
    )
    assert max(len(items) for items, _ in expected) >= 3
    assert values(union_all(make_baskets(spark, contents).frequent_sets(4))) == expected


def test_partner_counts(spark, contents, any_size):
    pairs = {pair for basket in contents for pair in permutations(basket, 2)}
    expected = {99: 0, **Counter(item for item, _ in pairs)}
    assert dict(make_baskets(spark, contents).partner_counts().collect()) == expected


def test_task_size_stays_near_pairs_per_task(spark, tmp_path):
    # These baskets produce 87,000 pairs, and only (0, 1) occurs in more than one basket.
    df = spark.range(6000).selectExpr(
        "id div 30 AS b", "if(id % 30 < 2, id % 30, id) AS i"
    )
    baskets = replace(Baskets.of(df, "b", "i"), pairs_per_task=4000)
    with logged(spark, tmp_path) as log:
        _, pairs_df = islice(baskets.frequent_sets(1), 2)
        assert values(pairs_df.groupBy("baskets").count()) == [(1, 86_800), (200, 1)]
    assert 0 < max(log.shuffled_rows()) < 9000


def test_huge_basket_is_not_exploded_into_pairs(spark):
    huge_df = spark.range(200_000).selectExpr("0L AS basket", "id AS item")
    small_df = spark.range(2, 6).selectExpr("id div 2 AS basket", "id % 2 AS item")
    baskets = Baskets.of(huge_df.union(small_df), "basket", "item")
    assert values(union_all(baskets.frequent_sets(3))) == [
        ([0], 3),
        ([0, 1], 3),
        ([1], 3),
    ]
    assert values(baskets.partner_counts().select("partners").distinct()) == [
        (199_999,)
    ]


def test_multiple_huge_baskets_are_not_exploded_into_pairs(spark):
    # Exploding these twelve baskets into pairs would produce five billion rows.
    huge_df = spark.range(360_000).selectExpr("id div 30000 AS basket", "id AS item")
    small_df = spark.range(40, 44).selectExpr("id div 2 AS basket", "id % 2 AS item")
    baskets = Baskets.of(huge_df.union(small_df), "basket", "item")
    assert values(union_all(baskets.frequent_sets(3))) == [
        ([0], 3),
        ([0, 1], 3),
        ([1], 3),
    ]
    assert values(baskets.partner_counts().select("partners").distinct()) == [(29_999,)]

    singletons_df = spark.range(720_000).selectExpr(
        "id + 100 AS basket", "id div 2 AS item"
    )
    _, pairs_df, _ = Baskets.of(
        huge_df.union(small_df).union(singletons_df), "basket", "item"
    ).frequent_sets(3)
    assert values(pairs_df) == [([0, 1], 3)]


def test_pagerank_matches_exact_solution(spark, contents):
    edges = Counter(pair for basket in contents for pair in permutations(basket, 2))
    items = sorted({item for item, _ in edges})
    weights = np.array([[edges[src, dst] for dst in items] for src in items])
    strengths = weights.sum(axis=0)
    system = np.eye(len(items)) - 0.85 * weights / strengths
    exact_scores = np.linalg.solve(system, np.full(len(items), 0.15 / len(items)))

    actual_items, actual_strengths, scores = zip(
        *values(basket_pagerank(make_baskets(spark, contents)))
    )
    assert (list(actual_items), list(actual_strengths)) == (items, strengths.tolist())
    assert scores == pytest.approx(exact_scores, rel=1e-3)
    assert sum(scores) == pytest.approx(1)


def test_connected_components_of_long_chain_star_and_cycle(spark, any_size):
    chain = random.Random(5).sample(range(200), 200)
    star = [(1100, leaf) for leaf in range(1000, 1100)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-2, -1)]
    edges_df = local_frame(
        spark, [*pairwise(chain), *star, *cycle, (5000, 5000)], "a bigint, b bigint"
    )
    expected = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(range(1001, 1101), 1000)
    assert dict(connected_components(edges_df).collect()) == expected | {-1: -3, -2: -3}
