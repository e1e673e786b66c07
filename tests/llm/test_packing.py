from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.comparison import values
from tests.llm.corpus import make_df, executed_plan, random_text
from tillstar.llm.packing import pack_by_length, write_buckets
from tillstar.llm.tokens import TOKEN_TYPE, TextEncoder, read_vocabulary


def reference_encoder(vocabulary: str):
    tokenizer = Tokenizer.from_str(read_vocabulary(vocabulary))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(vocabulary):
    encoder = TextEncoder(vocabulary, cached_words=20)
    reference_encode = reference_encoder(vocabulary)
    edge_cases = st.sampled_from(
        [*" \t\n\x0b\x1c\x85\xa0\x01\u0301Σİ7", "'s", "<|endoftext|>"]
    )

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(st.lists(edge_cases | st.text(max_size=6)).map("".join), max_size=3)
    )
    def check_matches_reference(texts):
        encoded = encoder(pa.array(texts, pa.string())).to_pylist()
        assert [np.frombuffer(ids, TOKEN_TYPE).tolist() for ids in encoded] == list(
            map(reference_encode, texts)
        )

    check_matches_reference()


def test_sequences_follow_binary_decomposition_of_document_length(spark):
    sequences_df = pack_by_length(make_df(spark, [(7, "a " * 20)]), max_length=8)
    assert values(sequences_df, "start", "length", "bucket", "doc_tokens") == [
        (0, 8, 3, 21),
        (8, 8, 3, 21),
        (16, 4, 2, 21),
        (20, 1, 0, 21),
    ]


def test_written_buckets_round_trip_every_document(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "a " * 2047,
        "Ünï 😀 text",
        *(random_text(size, 1) for size in (9, 900, 60_000)),
    ]
    docs_df = make_df(spark, list(enumerate(texts))).withColumns(
        {"ids": F.lit(0), "length": F.lit(0)}
    )
    write_buckets(pack_by_length(docs_df), str(tmp_path / "buckets"))
    rows = (
        spark.read.parquet(str(tmp_path / "buckets"))
        .orderBy("doc_id", "start")
        .collect()
    )
    tokens_by_doc = defaultdict(list)
    reference_encode = reference_encoder("word_bpe_49k.json")
    for row in rows:
        ids = np.frombuffer(row.token_ids, TOKEN_TYPE).tolist()
        assert row.start == len(tokens_by_doc[row.doc_id])
        assert len(ids) == row.length == 2**row.bucket <= 2048
        tokens_by_doc[row.doc_id] += ids
    assert tokens_by_doc == {
        doc_id: [*reference_encode(text or ""), 1] for doc_id, text in enumerate(texts)
    }
    buckets = [
        bucket
        for _, bucket in sorted({row.sequence_id: row.bucket for row in rows}.items())
    ]
    assert buckets == sorted(row.bucket for row in rows)


def test_duplicate_rows_and_null_ids_get_distinct_sequences(spark):
    sequences_df = pack_by_length(
        make_df(spark, [(1, "a"), (1, "a"), (None, "a")]), end_id=9
    )
    assert values(sequences_df, "doc_id", "length") == [(None, 2), (1, 2), (1, 2)]
    assert len(set(values(sequences_df, "sequence_id"))) == 3


def test_avoids_shuffle_handles_empty_input_and_validates_max_length(spark):
    assert "Exchange" not in executed_plan(
        pack_by_length(spark.range(9).selectExpr("id doc_id", "'a' text"))
    )
    assert pack_by_length(make_df(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        pack_by_length(make_df(spark, []), max_length=1000)
