import random

import pytest
from pyspark.sql import functions as F

from tests.comparison import values
from tests.llm.corpus import make_df, lines, executed_plan, random_text
from tillstar.llm.line_dedup import (
    ChunkingConfig,
    split_into_chunks,
    remove_repeated_chunks,
)
from tillstar.storage.scratch import materialize

PASSAGE = lines(40, seed=1)


def join_lines(*parts: list[str]) -> str:
    return "\n".join(line for part in parts for line in part)


def deduplicate_texts(spark, rows, chunking=ChunkingConfig()) -> dict:
    return dict(
        values(remove_repeated_chunks(make_df(spark, rows), chunking), "doc_id", "text")
    )


def test_chunks_cover_text_and_boundaries_are_shift_invariant(spark):
    rows = [(shift, join_lines(lines(shift, seed=2), PASSAGE)) for shift in (0, 1, 7)]
    chunks = values(
        split_into_chunks(
            make_df(spark, rows, "key long, text string"), ChunkingConfig()
        )
    )
    inner_boundaries = set()
    for shift, _ in rows:
        doc_chunks = [
            range(first, last + 1) for key, first, last, *_ in chunks if key == shift
        ]
        assert [line for chunk in doc_chunks for line in chunk] == list(
            range(shift + 40)
        )
        assert min(map(len, doc_chunks)) >= 2
        inner_boundaries.add(
            tuple(chunk[0] - shift for chunk in doc_chunks if chunk[0] - shift >= 2)
        )
    assert len(inner_boundaries) == 1 and len(inner_boundaries.pop()) > 8


def test_keeps_first_occurrence_of_passage_and_all_unique_lines(spark, any_size):
    unique_lines = {
        doc_id: (lines(doc_id % 5, 10 + doc_id), lines(3, 500 + doc_id))
        for doc_id in range(100)
    }
    texts = deduplicate_texts(
        spark,
        [
            (doc_id, join_lines(head, PASSAGE, tail))
            for doc_id, (head, tail) in unique_lines.items()
        ],
    )
    assert texts.pop(0) == join_lines(PASSAGE, unique_lines[0][1])
    for doc_id, text in texts.items():
        assert text == join_lines(*unique_lines[doc_id])


def test_removes_duplicate_passage_including_short_and_trailing_blank_lines(spark):
    passage = join_lines(PASSAGE[:20], list("abcde"), PASSAGE[20:])
    unique_text = join_lines(lines(4, seed=2))
    assert deduplicate_texts(
        spark, [(1, passage), (2, f"{passage}\n\n{unique_text}")]
    ) == {1: passage, 2: unique_text}


def test_removes_long_line_next_to_passage_only_on_exact_match(spark):
    long_line = random_text(50_000, seed=4)
    unique_lines = lines(2, seed=5)
    tails = {
        1: [long_line],
        2: [long_line, unique_lines[0]],
        3: [long_line + "!", unique_lines[1]],
    }
    texts = deduplicate_texts(
        spark, [(doc_id, join_lines(PASSAGE, tail)) for doc_id, tail in tails.items()]
    )
    assert texts == {
        1: join_lines(PASSAGE, tails[1]),
        2: unique_lines[0],
        3: join_lines(tails[3]),
    }


def test_collapses_long_runs_of_identical_lines(spark):
    unique_lines = {
        doc_id: (lines(doc_id, 10 + doc_id), lines(3, 500 + doc_id))
        for doc_id in range(8)
    }
    rows = [
        (doc_id, join_lines(head, [PASSAGE[doc_id]] * 51, tail))
        for doc_id, (head, tail) in unique_lines.items()
    ]
    for doc_id, text in deduplicate_texts(spark, rows).items():
        head, tail = unique_lines[doc_id]
        assert text in [
            join_lines(head, [PASSAGE[doc_id]] * copies, tail) for copies in range(1, 5)
        ]


def test_collapses_short_line_runs_once_they_fill_two_chunks(spark):
    texts = deduplicate_texts(
        spark, [(1, join_lines(["yes"] * 15)), (2, join_lines(["buy now"] * 500))]
    )
    assert texts[1] == join_lines(["yes"] * 15)
    assert texts[2] in [join_lines(["buy now"] * copies) for copies in range(1, 13)]


@pytest.mark.parametrize(
    "chunking",
    [ChunkingConfig(), ChunkingConfig(3, 3), ChunkingConfig(1, 2, digest_bits=3)],
)
def test_every_line_is_kept_in_first_document_containing_it(spark, chunking):
    rng = random.Random(1)
    line_pool = lines(300, seed=2)
    rows = []
    for doc_id in range(80):
        starts = rng.choices(range(len(line_pool)), k=4)
        excerpts = (line_pool[start : start + rng.randint(1, 20)] for start in starts)
        rows.append(
            (
                doc_id,
                join_lines(*(excerpt * rng.choice([1, 1, 7]) for excerpt in excerpts)),
            )
        )
    texts = deduplicate_texts(spark, rows, chunking)
    seen = set()
    for doc_id, text in rows:
        before, after = text.split("\n"), texts[doc_id].splitlines()
        before_iter = iter(before)
        assert all(line in before_iter for line in after) and set(before) - seen <= set(
            after
        )
        seen.update(before)


def test_hash_collisions_do_not_drop_lines(spark):
    rows = [(doc_id, join_lines(lines(8, doc_id % 6))) for doc_id in range(8)]
    expected = {doc_id: text if doc_id < 6 else "" for doc_id, text in rows}
    assert (
        deduplicate_texts(spark, rows, ChunkingConfig(digest_bits=1))
        == deduplicate_texts(spark, rows)
        == expected
    )


def test_preserves_single_lines_tiny_chunks_and_near_duplicates(spark):
    two_lines = join_lines(PASSAGE[:2])
    padded_line = f"\n{PASSAGE[5]}\n\n \n"
    texts = [
        PASSAGE[3],
        PASSAGE[3],
        "a\nb",
        "a\nb",
        two_lines,
        two_lines + " ",
        two_lines.upper(),
        padded_line,
        padded_line,
    ]
    assert deduplicate_texts(spark, list(enumerate(texts))) == dict(enumerate(texts))


def test_handles_nulls_duplicate_rows_and_column_name_collisions(spark):
    text = join_lines(PASSAGE[:3])
    rows = [(None, text), (1, None), (2, ""), (3, text), (3, text), (4, text)]
    colliding_cols = {
        name: F.lit("own") for name in ("removed_chars", "_key_0", "key", "lines")
    }
    result_df = remove_repeated_chunks(make_df(spark, rows).withColumns(colliding_cols))
    assert values(result_df, "doc_id", "text", "removed_chunks", "removed_chars") == [
        (None, "", 1, len(text)),
        (1, None, 0, 0),
        (2, "", 0, 0),
        (3, text, 0, 0),
        (3, text, 0, 0),
        (4, "", 1, len(text)),
    ]
    assert set(values(result_df, "_key_0", "key", "lines")) == {("own", "own", "own")}
    assert "Python" not in executed_plan(result_df)


def test_removes_duplicates_within_very_long_document(spark):
    unique_lines = lines(60_000, seed=3)
    (deduped_text,) = deduplicate_texts(
        spark, [(1, join_lines(unique_lines, unique_lines))]
    ).values()
    assert len(deduped_text) == len(
        join_lines(unique_lines)
    ) and deduped_text.startswith(join_lines(unique_lines))


def test_corpus_is_shuffled_once(spark, as_if_large):
    rows = [(doc_id, join_lines(PASSAGE)) for doc_id in range(3)]
    docs = make_df(spark, rows).withColumn("lang", F.lit("xx"))
    result_df = remove_repeated_chunks(materialize(docs))
    result_df.collect()
    assert "ReusedExchange [doc_id" in executed_plan(result_df)


def test_empty_input(spark):
    assert deduplicate_texts(spark, []) == {}
