import pytest
from pyspark.sql import functions as F

from tests.comparison import values
from tests.llm.corpus import make_df, executed_plan
from tillstar.llm.mixing import MixtureConfig, allocate_copies, mix_sources

SOURCE_DOC_SCHEMA = "doc_id long, text string, source string"


def make_corpus(**sizes_by_source: list[int]) -> list[tuple]:
    rows = [
        ("w " * size, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def totals_by_source(allocation_df) -> dict:
    totals_df = allocation_df.groupBy("source", "target").agg(
        F.sum("taken"), F.max("copies")
    )
    return {source: tuple(metrics) for source, *metrics in totals_df.collect()}


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark, any_size):
    # 1,500 words at 3:1:2:3. "B" is capped at 100, then null at 560; the rest split 840 at 1:2.
    rows = make_corpus(B=[10] * 5, a=[10] * 37, b=[10] * 30) + [(99, "w\t" * 280, None)]
    allocation_df = allocate_copies(
        make_df(spark, rows, SOURCE_DOC_SCHEMA), MixtureConfig((3, 1, 2), budget=1.5)
    )
    assert totals_by_source(allocation_df) == {
        "B": (100, 100, 2),
        "a": (280, 280, 1),
        "b": (560, 560, 2),
        None: (560, 560, 2),
    }


def test_sample_is_close_to_target_and_independent_of_partitioning(spark):
    rows = make_corpus(hot=[1 + i % 50 for i in range(3000)], cold=[7, 30, 12] * 400)
    config = MixtureConfig({"hot": 1, "cold": 1}, budget=0.6)
    first_df, second_df = (
        allocate_copies(make_df(spark, rows, SOURCE_DOC_SCHEMA, partitions), config)
        for partitions in (1, 7)
    )
    assert all(
        abs(sampled_size - target) <= 25
        for target, sampled_size, _ in totals_by_source(first_df).values()
    )
    assert values(first_df, "doc_id", "copies") == values(second_df, "doc_id", "copies")
    assert "Python" not in executed_plan(first_df)


@pytest.mark.parametrize("length_bias, chances", [(0, (0.5, 0.5)), (1, (0.2, 0.6))])
def test_sampling_rates_match_inclusion_probabilities(spark, length_bias, chances):
    docs = make_df(spark, make_corpus(only=[10, 30] * 2000), SOURCE_DOC_SCHEMA)
    allocation_df = allocate_copies(
        docs, MixtureConfig((1,), budget=0.5, length_bias=length_bias)
    )
    rate_by_size = dict(allocation_df.groupBy("size").avg("copies").collect())
    assert (rate_by_size[10], rate_by_size[30]) == pytest.approx(chances, abs=0.035)


def test_upsampling_preserves_schema_and_row_values(spark):
    docs = make_df(spark, make_corpus(a=[2, 3], b=[4]), SOURCE_DOC_SCHEMA)
    docs = docs.withColumns({name: F.lit("own") for name in ("size", "row", "_key_0")})
    mixed_df = mix_sources(docs, MixtureConfig({"a": 1}, budget=9))
    assert mixed_df.dtypes == docs.dtypes
    assert values(mixed_df) == sorted(2 * values(docs.filter("source = 'a'")))


def test_handles_nulls_empty_and_long_texts_and_duplicate_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (None, "w " * 500_000, "b"),
        *[(3, "x\ny", "b")] * 2,
    ]
    allocation_df = allocate_copies(
        make_df(spark, rows, SOURCE_DOC_SCHEMA), MixtureConfig((1,))
    )
    assert values(allocation_df, "doc_id", "size", "source_size", "taken") == [
        (None, 500_000, 500_004, 500_000),
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (3, 2, 500_004, 2),
        (3, 2, 500_004, 2),
    ]


def test_empty_input(spark):
    assert mix_sources(
        make_df(spark, [], SOURCE_DOC_SCHEMA), MixtureConfig((1,))
    ).isEmpty()


def test_rejects_invalid_mixture_config():
    for kwargs in (
        {"weights": ()},
        {"weights": (-1,)},
        {"weights": (1,), "max_copies": 0},
    ):
        with pytest.raises(ValueError):
            MixtureConfig(**kwargs)
