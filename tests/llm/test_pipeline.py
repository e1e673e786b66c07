import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import values
from tests.llm.corpus import make_df, lines, random_text
from tillstar.datasets import table_path
from tillstar.storage.scratch import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts: list):
    rows = [(doc_id, text, "xx", "web", len(text or "")) for doc_id, text in texts]
    return make_df(spark, rows, DOCUMENT_SCHEMA)


def ids(df) -> list:
    return [doc_id for (doc_id,) in values(df, "doc_id")]


def test_each_stage_processes_previous_stage_output(spark):
    passage = "\n".join(lines(30, 1))
    long_text = random_text(100_000, 2)
    texts = [
        (1, None),
        (2, ""),
        (3, "404"),
        (4, passage),
        (5, passage),
        (6, long_text),
        (7, long_text + " x"),
    ]
    texts += [(8, random_text(500, 3) + "\n" + passage), (9, "twice"), (9, "twice")]
    docs_df = documents(spark, texts).union(
        make_df(spark, [(None, "bare", None, None, None)], DOCUMENT_SCHEMA)
    )
    colliding_columns = (
        "score",
        "removed_chunks",
        "rest",
        "kept",
        "size",
        "copies",
        "length",
    )
    docs_df = docs_df.withColumns({name: F.lit("own") for name in colliding_columns})

    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "")))
    _, filtered_df, trimmed_df, deduplicated_df, mixed_df, packed_df = results

    assert ids(filtered_df) == [None, 4, 5, 6, 7, 8, 9, 9]
    assert ids(trimmed_df) == [None, 4, 6, 7, 8, 9, 9]
    assert trimmed_df.filter("doc_id = 8").first().text.count("\n") < 10
    assert trimmed_df.filter("NOT n_chars <=> length(text)").isEmpty()
    assert ids(deduplicated_df) == [None, 4, 6, 8, 9]
    assert (
        set(ids(mixed_df)) == set(ids(deduplicated_df)) and 5 <= mixed_df.count() <= 10
    )
    assert ids(packed_df.filter("start = 0")) == ids(mixed_df)
    for result_df in results[1:-1]:
        assert result_df.dtypes == docs_df.dtypes
        assert set(values(result_df, *colliding_columns)) == {
            ("own",) * len(colliding_columns)
        }


@pytest.mark.parametrize("count", [0, 40])
def test_full_run_upsamples_documents_by_50_percent(spark, tmp_path, count):
    docs_df = documents(
        spark, [(doc_id, random_text(50, doc_id)) for doc_id in range(count)]
    )
    docs_df.write.parquet(table_path(str(tmp_path), "documents"))
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0").count()
        == 1.5 * count
    )
