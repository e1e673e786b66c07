import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import values
from tests.llm.corpus import make_df, random_text, words
from tillstar.llm import linking
from tillstar.llm.linking import find_block_roots, assign_components
from tillstar.llm.minhash import MinHashLSH
from tillstar.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from tillstar.llm.prefix_filter import rare_shingle_buckets


def brute_force_components(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        tokens = text.encode().lower().split()
        starts = range(max(1, len(tokens) - shingle_size + 1) if tokens else 0)
        shingles[doc_id] = {
            tuple(tokens[start : start + shingle_size]) for start in starts
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left_set), (right_id, right_set) in combinations(shingles.items(), 2):
        if left_set and 100 * len(left_set & right_set) >= 80 * len(
            left_set | right_set
        ):
            merged = components[left_id] | components[right_id]
            components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id]))
        for doc_id in sorted(shingles)
    ]


def replace_random_words(base: list[str], num_edits: int, seed: int) -> list[str]:
    replacements = dict(
        zip(
            random.Random(seed).sample(range(len(base)), num_edits),
            words(num_edits, seed),
        )
    )
    return [replacements.get(position, word) for position, word in enumerate(base)]


@pytest.mark.parametrize("length, block_size", [(2, 256), (2, 12), (5, 12)])
def test_components_match_brute_force(spark, length, block_size):
    # A cluster of variants of one text on both sides of the similarity threshold, near-duplicates
    # of some of those variants, and a chain of overlapping windows.
    base, chain_words = words(120, 1), words(400, 2)
    cluster = [replace_random_words(base, seed % 11, seed) for seed in range(10, 160)]
    near_duplicates = [
        replace_random_words(doc, 1, seed)
        for seed, doc in enumerate(cluster[::4], 1000)
    ]
    chain = [chain_words[start : start + 100] for start in range(0, 300, 9)]
    texts = [
        *cluster,
        *near_duplicates,
        *chain,
        *(words(50, seed) for seed in range(2000, 2030)),
    ]
    random.Random(0).shuffle(texts)
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    marked_df = mark_near_duplicates(
        make_df(spark, rows), MinHashLSH(length), block_size=block_size
    )
    assert values(
        marked_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_components(rows, length)


def test_long_chain_compares_texts_only_with_neighbours(spark, monkeypatch):
    # Every 100th adjacent pair is below the similarity threshold, by too little for sketches to detect.
    chain_words = words(6000, 1)
    starts = [9 * step + 4 * (step // 100) for step in range(600)]
    random.Random(0).shuffle(starts)
    rows = [
        (doc_id, " ".join(chain_words[start : start + 100]))
        for doc_id, start in enumerate(starts)
    ]
    original_connect = linking._connect
    text_row_counts = []

    def counting_connect(blocks_df, predicate_factory):
        if "text" in blocks_df.columns:
            text_row_counts.append(blocks_df.count())
        return original_connect(blocks_df, predicate_factory)

    monkeypatch.setattr(linking, "_connect", counting_connect)
    marked_df = mark_near_duplicates(make_df(spark, rows), MinHashLSH(), block_size=16)
    assert values(
        marked_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_components(rows, 5)
    assert marked_df.filter("kept").count() == 6 and sum(text_row_counts) < 10 * len(
        rows
    )


def test_neighbourhoods_preserve_edges_between_chain_and_dense_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "_FEW_STRAY_BLOCKS", 0)
    chain_words = words(400, 2)
    cluster = [
        replace_random_words(chain_words[:100], seed % 11, seed)
        for seed in range(10, 110)
    ]
    near_duplicates = [
        replace_random_words(doc, 1, seed)
        for seed, doc in enumerate(cluster[::4], 1000)
    ]
    chain = [chain_words[start : start + 100] for start in range(0, 300, 9)]
    rows = list(enumerate(map(" ".join, [*chain[::-1], *cluster, *near_duplicates])))
    marked_df = mark_near_duplicates(make_df(spark, rows), MinHashLSH(2), block_size=12)
    assert values(
        marked_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_components(rows, 2)


def test_boilerplate_creates_no_shared_buckets_or_false_negatives(spark):
    boilerplate = random_text(160, 1)
    rows = [
        (doc_id, f"{boilerplate} {random_text(25, 10 + doc_id)}")
        for doc_id in range(400)
    ]
    rows += [
        (400 + doc_id, f"{text} {random_text(9, 500 + doc_id)}")
        for doc_id, text in rows[:3]
    ]
    lsh = MinHashLSH()
    buckets_df = rare_shingle_buckets(
        make_df(spark, rows, "node long, text string"), lsh
    )
    members_df = buckets_df.groupBy("group").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    candidates_df = members_df.filter("size(nodes) > 1").select("nodes").distinct()
    assert values(candidates_df) == [([0, 400],), ([1, 401],), ([2, 402],)]

    marked_df = mark_near_duplicates(make_df(spark, rows), lsh, block_size=16)
    assert values(
        marked_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_components(rows, 5)


def test_every_similar_pair_shares_a_rare_shingle_bucket(spark):
    rng = random.Random(1)
    vocabulary = words(14, 1)
    lsh = MinHashLSH(shingle_words=1)
    word_sets = [set(rng.sample(vocabulary, rng.randint(1, 12))) for _ in range(300)]
    rows = list(enumerate(map(" ".join, word_sets)))
    buckets_df = rare_shingle_buckets(
        make_df(spark, rows, "node long, text string"), lsh
    )
    buckets_by_node = dict(
        buckets_df.groupBy("node").agg(F.collect_set("group")).collect()
    )
    for (left_id, left_set), (right_id, right_set) in combinations(
        enumerate(word_sets), 2
    ):
        if 100 * len(left_set & right_set) >= 80 * len(left_set | right_set):
            assert set(buckets_by_node[left_id]) & set(buckets_by_node[right_id])


def test_threshold_is_exact_and_short_texts_form_one_shingle(spark, as_if_large):
    doc_a, doc_b = words(101, 1), words(101, 2)
    texts = [
        *map(" ".join, (doc_a, doc_a[:81], doc_b, doc_b[:80])),
        "Word",
        " word\n",
        "É",
        "é",
        "",
        " ",
    ]
    marked_df = mark_near_duplicates(
        make_df(spark, list(enumerate(texts))), MinHashLSH(2)
    )
    components = [
        component for _, component in values(marked_df, "doc_id", "component_id")
    ]
    assert components == [0, 0, 2, 3, 4, 4, 6, 7, 8, 9]


@pytest.mark.parametrize("shared, error", [(990, 0.008), (900, 0.025), (800, 0.035)])
def test_odd_sketch_error_decreases_with_similarity(shared, error):
    lsh = MinHashLSH(shingle_words=1)
    texts = [words(1000, seed) for seed in range(200)]
    full_sketches, prefix_sketches = (
        np.array(
            [
                np.frombuffer(lsh.signature(" ".join(doc[:size]))[3], np.uint64)
                for doc in texts
            ]
        )
        for size in (1000, shared)
    )
    assert (
        np.sqrt(
            np.mean((lsh.estimate(full_sketches, prefix_sketches) - shared / 1000) ** 2)
        )
        < error
    )
    assert (
        lsh.may_link(full_sketches, prefix_sketches).all()
        and not lsh.may_link(full_sketches[1:], full_sketches[:-1]).any()
    )


def test_block_of_duplicates_needs_one_comparison_per_member():
    compared = []

    def always_match(left, right):
        compared.extend(right)
        return np.ones(len(right), bool)

    roots = find_block_roots(np.repeat([0, 1], 500), np.arange(1000), always_match)
    assert roots.tolist() == [0] * 500 + [500] * 500 and len(compared) == 998


@pytest.mark.parametrize("links_per_task", [20, 1000])
def test_each_long_chain_is_one_component_regardless_of_partitioning(
    spark, links_per_task
):
    chains = [
        random.Random(start).sample(range(start, start + 150), 150)
        for start in (0, 200)
    ]
    edges = [(max(pair), min(pair)) for chain in chains for pair in pairwise(chain)]
    components_df = assign_components(
        make_df(spark, edges, "node long, root long"), links_per_task
    )
    assert dict(values(components_df)) == {
        node: min(chain) for chain in chains for node in chain
    }


def test_handles_nulls_duplicate_rows_long_texts_and_column_name_collisions(spark):
    long_text = random_text(150_000, 1)
    rows = [
        (1, None),
        (2, None),
        (None, "a b"),
        (3, "a b"),
        (3, "a b"),
        (3, "c"),
        (4, "C"),
    ]
    rows += [
        (5, long_text),
        (6, long_text + " more"),
        (7, long_text[:600_000] + random_text(60_000, 2)),
    ]
    docs_df = make_df(spark, rows).withColumns(
        {name: F.lit("own") for name in ("kept", "_key_0", "node")}
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in values(deduplicated_df, "doc_id")] == [
        None,
        1,
        2,
        3,
        3,
        5,
        7,
    ]


def test_empty_input(spark):
    assert drop_near_duplicates(make_df(spark, [])).isEmpty()
