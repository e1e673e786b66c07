from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.comparison import values
from tests.llm.corpus import make_df, executed_plan, random_text
from tillstar.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_exact_duplicates,
)


def test_ignores_only_ascii_case_and_treats_null_as_empty(spark):
    rows = [
        (1, "Ab É"),
        (2, "aB É"),
        (3, "ab é"),
        (4, None),
        (5, ""),
        (6, " "),
        (7, "XY"),
        (8, "xy"),
    ]
    marked_df = mark_exact_duplicates(make_df(spark, rows))
    assert values(marked_df, "doc_id", "keep_id", "group_size", "kept") == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 5, 2, False),
        (5, 5, 2, True),
        (6, 6, 1, True),
        (7, 8, 2, False),
        (8, 8, 2, True),
    ]
    assert (
        marked_df.filter("doc_id = 1").first().text_sha256
        == sha256("ab É".encode()).hexdigest()
    )


@pytest.mark.parametrize("heavy_share", [0.3, 0.02, 1e-4])
def test_result_is_independent_of_heavy_hitter_threshold(spark, heavy_share):
    rows = [(i, "hot" if i % 3 == 0 else f"text {i % 40}") for i in range(600)]
    ids_by_text = {
        text: [doc_id for doc_id, doc_text in rows if doc_text == text]
        for _, text in rows
    }
    docs = make_df(spark, rows)
    marked_df = mark_exact_duplicates(docs, heavy_share=heavy_share)
    assert values(marked_df, "doc_id", "keep_id", "group_size") == [
        (doc_id, max(ids_by_text[text]), len(ids_by_text[text]))
        for doc_id, text in rows
    ]
    deduped_df = drop_exact_duplicates(docs, heavy_share=heavy_share)
    assert values(deduped_df) == sorted(
        (max(ids), text) for text, ids in ids_by_text.items()
    )
    assert "Python" not in executed_plan(marked_df) + executed_plan(deduped_df)


def test_only_verified_heavy_hitters_are_broadcast(spark):
    rows = [(i, "hot" if i % 3 == 0 else str(i), i) for i in range(300)]
    heavy_hitters_df = find_heavy_hitters(
        make_df(spark, rows, "doc_id long, text_sha256 string, row_no long"), 0.1
    )
    assert values(heavy_hitters_df, "text_sha256", "group_size", "winner.doc_id") == [
        ("hot", 100, 297)
    ]


@pytest.mark.parametrize("heavy_share", [1.0, 1e-4])
def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark, heavy_share):
    docs = make_df(spark, [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")])
    retained_df = mark_exact_duplicates(docs, heavy_share=heavy_share).filter("kept")
    assert values(retained_df, "doc_id", "group_size") == [(None, 2), (1, 3)]
    assert values(drop_exact_duplicates(docs, heavy_share=heavy_share)) == [
        (None, "b"),
        (1, "a"),
    ]


def test_compares_long_texts_in_full_and_preserves_input_columns(spark):
    long_text = random_text(200_000, 1)
    docs = make_df(
        spark, [(1, long_text + "a"), (2, long_text + "b"), (3, long_text + "A")]
    )
    docs = docs.withColumns(
        {name: F.lit("own") for name in ("kept", "_digest_0", "winner")}
    )
    deduped_df = drop_exact_duplicates(docs)
    assert values(deduped_df.drop("text")) == [
        (2, "own", "own", "own"),
        (3, "own", "own", "own"),
    ]
    assert values(mark_exact_duplicates(docs).filter("kept"), "doc_id") == [(2,), (3,)]


def test_empty_input(spark):
    assert mark_exact_duplicates(make_df(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_df(spark, [])).isEmpty()
