from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import values
from tests.llm.corpus import make_df, random_text, words
from tillstar.llm.hashing import (
    char_ngram_buckets,
    code_points,
    count_buckets,
    iter_word_blocks,
)
from tillstar.llm.language import (
    LanguageTrainingConfig,
    fit_temperature,
    identify_language,
    filter_by_language,
    train_language_model,
)
from tillstar.llm.quality import (
    QualityTrainingConfig,
    score_quality,
    train_quality_model,
)
from tillstar.llm.training import sample_per_label, softmax

LABELLED_DOC_SCHEMA = "doc_id long, text string, lang string"
LABEL_SCHEMA = "doc_id long, quality int"

# Three synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "aeiklmnst", "bb": "aeobdgrst", "cc": "äöüklmzsч"}
FAST_TRAINING_CONFIG = LanguageTrainingConfig(min_steps=1000)


def make_language_rows(seeds: range, num_words: int) -> list[tuple]:
    lang_by_seed = {seed: sorted(ALPHABETS)[seed % 3] for seed in seeds}
    return [
        (seed, random_text(num_words, seed, ALPHABETS[lang]), lang)
        for seed, lang in lang_by_seed.items()
    ]


def graded(seed: int) -> tuple[str, int]:
    """Return a (text, quality label) pair. Even seeds get text corrupted in one of three ways."""
    clean_words = words(40, seed)
    corrupted_texts = [
        " ".join(word.upper() + "!!" for word in clean_words),
        " | ".join(clean_words),
        " ".join(sorted(clean_words * 6)),
    ]
    return (" ".join(clean_words), 1) if seed % 2 else (corrupted_texts[seed % 3], 0)


@pytest.fixture(scope="module")
def language_model(spark):
    edge_cases = [(None, None, "aa"), (1, "", "bb"), (1, "123", "bb"), (2, "xyz", None)]
    return train_language_model(
        make_df(
            spark,
            make_language_rows(range(150), 40) + edge_cases * 2,
            LABELLED_DOC_SCHEMA,
        ),
        FAST_TRAINING_CONFIG,
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    docs = [(seed, graded(seed)[0]) for seed in range(120)] + [
        (None, "a"),
        (200, None),
        (201, ""),
    ]
    labels = [(seed, graded(seed)[1]) for seed in range(120)]
    labels += [(None, 1), (1, None), (3, 7), (200, 0), (201, 0), (999, 1)]
    return train_quality_model(
        make_df(spark, docs * 2), make_df(spark, labels * 2, LABEL_SCHEMA)
    )


def test_block_processing_preserves_all_words_and_ngrams_of_long_text():
    text = random_text(60_000, 1, "abc")
    assert [
        word for block in iter_word_blocks(text.encode()) for word in block
    ] == text.encode().split()
    bucket_counts = count_buckets(
        char_ngram_buckets(code_points(text), range(2, 4), 18), 18
    )
    ngram_counts = Counter(
        text[i : i + n] for n in (2, 3) for i in range(len(text) - n + 1)
    )
    assert sorted(bucket_counts.values) == sorted(ngram_counts.values())


def test_sample_is_capped_per_label_and_independent_of_row_order(spark):
    rows = [(0, f"text {i}", "common") for i in range(900)] + [
        (0, "same", "rare")
    ] * 500
    first, second = (
        values(
            sample_per_label(
                make_df(spark, input_rows, LABELLED_DOC_SCHEMA, partitions),
                F.col("text"),
                F.col("lang"),
                20,
            )
        )
        for input_rows, partitions in ((rows, 2), (rows[::-1], 5))
    )
    assert first == second and Counter(label for _, label, _ in first) == {
        "common": 20,
        "rare": 1,
    }


@pytest.mark.parametrize("length, accuracy", [(60, 1.0), (2, 0.93)])
def test_language_accuracy_on_held_out_texts(language_model, length, accuracy):
    held_out = make_language_rows(range(1000, 1300), length)
    assert (
        np.mean([language_model(text)[0] == lang for _, text, lang in held_out])
        >= accuracy
    )


def test_l1_penalty_produces_sparse_weights(spark, language_model):
    sparse_model = train_language_model(
        make_df(spark, make_language_rows(range(150), 40), LABELLED_DOC_SCHEMA),
        replace(FAST_TRAINING_CONFIG, l1=0.3),
    )
    assert (
        0
        < np.count_nonzero(sparse_model.weights)
        < np.count_nonzero(language_model.weights) / 5
    )
    assert all(
        sparse_model(text)[0] == lang
        for _, text, lang in make_language_rows(range(1000, 1030), 60)
    )


def test_calibration_recovers_true_temperature():
    rng = np.random.default_rng(1)
    logits = rng.normal(size=(5000, 3)) * 6
    labels = np.array([rng.choice(3, p=probs) for probs in softmax(logits / 3)])
    assert fit_temperature(logits, labels) == pytest.approx(3, rel=0.1)
    assert fit_temperature(logits[:3], labels[:3]) == 1


def test_language_id_handles_edge_cases_and_does_not_truncate_long_text(
    spark, language_model
):
    long_text = random_text(2000, 1, ALPHABETS["aa"]) + random_text(
        150_000, 1, ALPHABETS["cc"]
    )
    docs = make_df(
        spark, [(None, None), (1, ""), (2, "12 ²½ !?"), (3, long_text), (3, long_text)]
    )
    docs = docs.withColumns({"score": F.lit("own"), "_guess_0": F.lit("own")})
    predictions = values(
        identify_language(docs, language_model), "doc_id", "lang_pred", "score"
    )
    assert predictions[:3] == [(None, "und", 0), (1, "und", 0), (2, "und", 0)]
    assert predictions[3] == predictions[4] and predictions[3][1] == "cc"
    assert (
        values(filter_by_language(docs, language_model).drop("text"))
        == [(3, "own", "own")] * 2
    )
    assert filter_by_language(docs, language_model, ("aa", "bb")).isEmpty()


def test_quality_accuracy_on_held_out_texts(quality_model):
    held_out = [graded(seed) for seed in range(1000, 1200)]
    assert (
        np.mean([(quality_model(text) >= 0.5) == label for text, label in held_out])
        >= 0.97
    )


def test_quality_score_is_softmax_over_mean_embedding(quality_model):
    buckets, weights = quality_model.subwords.shares("Some text | text")
    probs = softmax(quality_model.classes @ (weights @ quality_model.vectors[buckets]))
    assert quality_model("Some text | text") == pytest.approx(probs[1], abs=1e-4)


def test_quality_scoring_handles_edge_cases_and_does_not_truncate_long_text(
    spark, quality_model
):
    long_text = random_text(2000, 1) + " | ".join(words(150_000, 2))
    docs = make_df(
        spark, [(None, None), (1, ""), (2, long_text), (2, long_text)]
    ).withColumn("score", F.lit("x"))
    null_row, empty_row, *low_quality_rows = values(
        score_quality(docs, quality_model), "doc_id", "score", "predicted"
    )
    assert null_row[1:] == empty_row[1:] and 0 <= empty_row[1] <= 1
    assert [predicted for *_, predicted in low_quality_rows] == [0, 0]


def test_sharded_training_is_accurate_and_deterministic(spark):
    docs = [(seed, " ".join([graded(seed)[0]] * 150)) for seed in range(90)]
    labels = make_df(
        spark, [(seed, graded(seed)[1]) for seed in range(90)], LABEL_SCHEMA
    )
    config = QualityTrainingConfig(max_labelled=80, min_steps=600)
    first_model, second_model = (
        train_quality_model(make_df(spark, docs, partitions=n), labels, config)
        for n in (1, 4)
    )
    assert np.array_equal(first_model.vectors, second_model.vectors)
    assert (
        np.mean(
            [
                (first_model(text) >= 0.5) == label
                for text, label in map(graded, range(500, 600))
            ]
        )
        > 0.9
    )


def test_models_trained_on_empty_input(spark):
    empty_df = make_df(spark, [], LABELLED_DOC_SCHEMA)
    language_clf = train_language_model(empty_df)
    quality_clf = train_quality_model(empty_df, make_df(spark, [], LABEL_SCHEMA))
    assert (language_clf("some text"), quality_clf("some text")) == (("und", 0), 0.5)
    assert filter_by_language(
        make_df(spark, [(1, "some text")]), language_clf
    ).isEmpty()
    assert (
        identify_language(empty_df, language_clf).isEmpty()
        and score_quality(empty_df, quality_clf).isEmpty()
    )
