"""Language identification using sparse multinomial logistic regression.

Each text is represented as a TF-IDF vector of hashed character n-grams. The weights are fitted by
follow-the-regularised-leader (FTRL) with L1 and L2 penalties (McMahan et al., 2013), which leaves
most of them at exactly zero. Temperature scaling on a held-out set then calibrates the scores as
probabilities (Guo et al., 2017).
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.columns import unique_column_names
from tillstar.llm.hashing import (
    SparseFeatures,
    char_ngram_buckets,
    code_points,
    count_buckets,
)
from tillstar.llm.training import (
    fit_by_parameter_averaging,
    sample_per_label,
    shuffled_epoch_indices,
    softmax,
)
from tillstar.llm.workers import count_document_frequencies, make_text_udf
from tillstar.storage.scratch import scratch_scope

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred string, score double"
_EXCERPT_WORDS = (2, 5, 15)
_TEMPERATURES = np.geomspace(0.02, 20, 241)
_MIN_CALIBRATION_TEXTS = 20


@dataclass(frozen=True)
class CharNgramFeaturizer:
    """Counts character n-grams in lowercased text. Runs of non-letters collapse to one space."""

    lengths: range = range(1, 5)
    bits: int = 18

    def __call__(self, text: str) -> SparseFeatures:
        chars = code_points(f" {text.lower()} ")
        letter_mask = self._is_letter[chars]
        if not letter_mask.any():
            return SparseFeatures(np.empty(0, np.uint32), np.empty(0, np.int64))
        keep_mask = letter_mask | np.concatenate([[True], letter_mask[:-1]])
        normalized = np.where(letter_mask, chars, ord(" "))[keep_mask]
        return count_buckets(
            char_ngram_buckets(normalized, self.lengths, self.bits), self.bits
        )

    @cached_property
    def _is_letter(self) -> np.ndarray:
        return np.char.isalpha(
            np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        )


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Hyperparameters for training a language identification model.

    At most `texts_per_language` labelled texts are sampled per language, of which the fraction
    `calibration_share` is held out for temperature scaling. Document frequencies are computed over
    all texts. In each of the `passes`, every shard runs at least `min_steps` steps, so a small
    sample is trained on for several epochs.
    """

    grams: CharNgramFeaturizer = CharNgramFeaturizer()
    texts_per_language: int = 2500
    calibration_share: float = 0.15
    learning_rate: float = 2.0
    l1: float = 0.01
    l2: float = 0.01
    passes: int = 2
    min_steps: int = 6000


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Predicts a text's language and its probability. `weights` has one row per hash bucket."""

    languages: tuple[str, ...]
    grams: CharNgramFeaturizer
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def __call__(self, text: str) -> tuple[str, float]:
        features = self.features(text)
        if not (self.languages and len(features.buckets)):
            return UNDETERMINED, 0.0
        probs = softmax(self.logits(features) / self.temperature)
        return self.languages[probs.argmax()], float(probs.max())

    def features(self, text: str) -> SparseFeatures:
        """Return the L2-normalized TF-IDF vector, using sublinear term frequency."""
        buckets, counts = self.grams(text)
        values = (1 + np.log(counts, dtype=np.float32)) * self.idf.take(buckets)
        return SparseFeatures(buckets, values / np.linalg.norm(values))

    def logits(self, features: SparseFeatures) -> np.ndarray:
        weights = self.weights.take(features.buckets, axis=0)
        return (features.values @ weights + self.bias).astype(float)


def train_language_model(
    docs_df: DataFrame,
    config: LanguageTrainingConfig = LanguageTrainingConfig(),
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a model on the rows with a non-null text and label, ignoring all other columns.

    Duplicate texts count once when fitting the weights. If there are no usable rows, the model has
    no languages and predicts `und` for every text.
    """
    labelled_df = (
        docs_df.select(text_column, label_column).toDF("text", "label").dropna()
    )
    with scratch_scope(docs_df.sparkSession):
        sample_df = sample_per_label(
            labelled_df, F.col("text"), F.col("label"), config.texts_per_language
        )
        languages = tuple(
            sorted(row.label for row in sample_df.select("label").distinct().collect())
        )
        idf = _compute_idf(labelled_df, config.grams)
        zeros = np.zeros((len(idf) + 1, len(languages)), np.float32)
        model = LanguageModel(languages, config.grams, idf, zeros[:-1], zeros[-1])
        if not languages:
            return model
        is_held_out = F.pmod(F.xxhash64("draw"), 1000) < 1000 * config.calibration_share
        optimizer = _FtrlOptimizer(model, config)
        state = np.hstack([zeros, zeros])
        state = fit_by_parameter_averaging(
            sample_df.filter(~is_held_out), state, optimizer.fit, config.passes
        )
        weights = optimizer.weights(state)
        model = replace(model, weights=weights[:-1], bias=weights[-1])
        return replace(
            model,
            temperature=_calibrate_temperature(model, sample_df.filter(is_held_out)),
        )


def identify_language(
    docs_df: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language, `lang_pred`, and its probability, `score`, using only the text.

    Texts that are null, empty or contain no letters get `und` and 0. Ties are broken
    alphabetically. Rows are scored independently, without truncation or deduplication. Existing
    columns with the output names are overwritten, and empty input produces empty output.
    """
    prediction = make_text_udf(docs_df.sparkSession, model, _PREDICTION_SCHEMA)(
        text_column
    )
    return docs_df.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    languages: tuple[str, ...] | None = None,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows predicted to be in one of `languages` with a score of at least `min_score`.

    `languages` defaults to all of the model's languages. Matching rows are returned unchanged.
    """
    (temp_column,) = unique_column_names(docs_df, "guess")
    prediction = F.col(temp_column)
    is_allowed = prediction["lang_pred"].isin(
        *(model.languages if languages is None else languages)
    )
    scored_df = docs_df.withColumn(
        temp_column,
        make_text_udf(docs_df.sparkSession, model, _PREDICTION_SCHEMA)(text_column),
    )
    return scored_df.filter(is_allowed & (prediction["score"] >= min_score)).drop(
        temp_column
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that maximises the likelihood of `labels`, or 1 if there are too few.

    As in Platt scaling, the targets are smoothed to allow for one unseen error. Otherwise a model
    with no errors on the calibration set would be fully confident in every prediction.
    """
    num_examples, num_classes = logits.shape
    if num_examples < _MIN_CALIBRATION_TEXTS:
        return 1.0
    targets = (np.eye(num_classes)[labels] * num_examples + 1) / (
        num_examples + num_classes
    )
    probs = (
        softmax(logits / temperature).clip(1e-300) for temperature in _TEMPERATURES
    )
    return float(_TEMPERATURES[np.argmax([(targets * np.log(p)).sum() for p in probs])])


class _FtrlOptimizer:
    """FTRL-Proximal optimizer. Accumulates gradients and squared gradients per bucket and class."""

    def __init__(self, model: LanguageModel, config: LanguageTrainingConfig):
        self._model = model
        self._training = config
        self._classes = len(model.languages)

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative loss plus the elastic-net penalty."""
        config = self._training
        linear = state[:, : self._classes]
        squared = state[:, self._classes :]
        soft_thresholded = linear - linear.clip(-config.l1, config.l1)
        return -soft_thresholded / (
            (1 + np.sqrt(squared)) / config.learning_rate + config.l2
        )

    def fit(
        self, state: np.ndarray, texts: list[str], labels: list[str], pass_index: int
    ) -> np.ndarray:
        examples = list(self._examples(texts, labels, pass_index))
        for i in shuffled_epoch_indices(
            len(examples), self._training.min_steps, pass_index
        ):
            (buckets, values), label_index = examples[i]
            active_state = state.take(buckets, axis=0)
            weights = self.weights(active_state)
            error = softmax(values @ weights)
            error[label_index] -= 1
            gradient = np.outer(values, error)
            linear = active_state[:, : self._classes]
            squared = active_state[:, self._classes :]
            grad_norm_delta = np.sqrt(squared + gradient**2) - np.sqrt(squared)
            linear += (
                gradient - grad_norm_delta / self._training.learning_rate * weights
            )
            squared += gradient**2
            state[buckets] = active_state
        return state

    def _examples(
        self, texts: list[str], labels: list[str], seed: int
    ) -> Iterator[tuple]:
        """Yield examples for each full text, plus random excerpts for accuracy on short texts."""
        rng = np.random.default_rng(seed)
        model = self._model
        bias_bucket = np.uint32(len(model.idf))
        bias_value = np.float32(1)
        for text, label in zip(texts, labels, strict=True):
            words, variants = text.split(), [text]
            for length in _EXCERPT_WORDS:
                if length < len(words):
                    start = rng.integers(len(words) - length + 1)
                    variants.append(" ".join(words[start : start + length]))
            for buckets, values in map(model.features, variants):
                with_bias = SparseFeatures(
                    np.append(buckets, bias_bucket), np.append(values, bias_value)
                )
                yield with_bias, model.languages.index(label)


def _compute_idf(docs_df: DataFrame, featurizer: CharNgramFeaturizer) -> np.ndarray:
    doc_freqs = count_document_frequencies(
        docs_df, lambda text: featurizer(text).buckets, 1 << featurizer.bits
    )
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _calibrate_temperature(model: LanguageModel, held_out_df: DataFrame) -> float:
    logits_udf = make_text_udf(
        held_out_df.sparkSession,
        lambda text: model.logits(model.features(text)),
        "array<double>",
    )
    rows = sorted(
        held_out_df.select(
            "draw", "label", logits_udf("text").alias("logits")
        ).collect()
    )
    logits = np.array([row.logits for row in rows]).reshape(
        len(rows), len(model.languages)
    )
    return fit_temperature(
        logits, np.array([model.languages.index(row.label) for row in rows])
    )
