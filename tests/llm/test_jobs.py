"""Run each job on the sample tables and check its output against a simple reference."""

import html
import os
import re
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.comparison import sort_rows, values
from tillstar.datasets import table_path
from tillstar.llm import expected_sql, jobs
from tillstar.llm.tokens import read_vocabulary


@pytest.fixture(scope="module")
def sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    """Map each row's id (the table's first column) to its value in `column`."""
    table = pq.read_table(table_path(data_dir, table_name))
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.exact_duplicate_groups, expected_sql.EXACT_DUPLICATE_GROUPS),
        (jobs.near_duplicate_groups, expected_sql.BIGRAM_COMPONENTS),
    ],
    ids=["exact", "near"],
)
def test_duplicate_groups_match_reference_sql(spark, sample, job, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(sample, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(sql)
        result_df = job(spark, sample)
        assert (result_df.columns, values(result_df)) == (
            expected.columns,
            sort_rows(expected.fetchall()),
        )


def test_secret_findings(spark, sample):
    rules = [
        (
            "assign",
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
            6,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    texts = column_by_id(sample, "documents", "text")
    rows = jobs.secret_findings(spark, sample).collect()
    for row in rows:
        spans = [
            (kind, *match.span())
            for kind, pattern, min_length in rules
            for match in re.finditer(pattern, texts[row.doc_id])
            if len(match[1]) >= min_length
        ]
        expected_spans = ",".join(
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda x: x[1])
        )
        assert (row.spans, row.base_sha256) == (
            expected_spans,
            sha256(expected_spans.encode()).hexdigest(),
        )
        assert [row[f"n_{kind}"] for kind, *_ in rules] == [
            expected_spans.count(kind) for kind, *_ in rules
        ]
    assert len(rows) == len(texts) and any(row.spans for row in rows)


def test_held_out_language_accuracy(spark, sample):
    labels = column_by_id(sample, "documents", "lang")
    rows = jobs.document_languages(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )


def test_held_out_quality_recall_per_class(spark, sample):
    labels = column_by_id(sample, "labels", "quality")
    rows = jobs.document_quality(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label in (0, 1):
        class_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in class_rows]) >= 0.9


def test_packed_pieces(spark, sample):
    tokenizer = Tokenizer.from_str(read_vocabulary("word_bpe_49k.json"))
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for doc_id, text in column_by_id(sample, "documents", "text").items()
    }
    packed_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in values(
        jobs.packed_pieces(spark, sample)
    ):
        assert (start, doc_tokens) == (packed_counts[doc_id], len(token_ids[doc_id]))
        assert checksum == zlib.crc32(token_ids[doc_id][start : start + length])
        packed_counts[doc_id] += length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in token_ids.items()}


def test_source_mix(spark, sample):
    word_counts = {
        doc_id: len(text.encode().split())
        for doc_id, text in column_by_id(sample, "documents", "text").items()
    }
    mix_df = jobs.source_mix(spark, sample)
    assert dict(values(mix_df, "doc_id", "size")) == word_counts
    source_stats = (
        mix_df.groupBy("source", "source_size", "target")
        .agg(F.sum("taken"), F.max("size"))
        .collect()
    )
    assert sum(row.target for row in source_stats) == pytest.approx(
        1.5 * sum(word_counts.values())
    )
    for _, source_size, target, sampled_size, max_doc_size in source_stats:
        assert (
            max(target, sampled_size) <= 2 * source_size
            and abs(sampled_size - target) <= max_doc_size / 2
        )


def test_nearest_embeddings(spark, sample):
    vectors = {
        vec_id: np.array(vec)
        for vec_id, vec in column_by_id(sample, "embeddings", "embedding").items()
    }
    expected = {
        (query_id, neighbour_id)
        for query_id in vectors
        if query_id % 100 == 0
        for neighbour_id in sorted(
            vectors,
            key=lambda vec_id: np.linalg.norm(vectors[vec_id] - vectors[query_id]),
        )[1:11]
    }
    actual = set(values(jobs.nearest_embeddings(spark, sample), "query_id", "vec_id"))
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_page_texts(spark, sample):
    expected = {}
    for page_id, page in column_by_id(sample, "pages", "html").items():
        article = page.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        expected[page_id] = "\n\n".join(filter(None, blocks))
    actual = values(jobs.page_texts(spark, sample), "page_id", "text", "n_chars")
    assert actual == [
        (page_id, text, len(text)) for page_id, text in sorted(expected.items())
    ]
