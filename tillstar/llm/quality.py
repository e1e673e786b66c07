"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., 2017).

A text's words, word bigrams and character n-grams are hashed into an embedding table. The mean
embedding feeds a softmax layer, and both are trained with stochastic gradient descent. Case and
punctuation are preserved because they are often the only signal of low-quality text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.hashing import (
    SparseFeatures,
    char_ngram_buckets,
    code_points,
    count_buckets,
    ngram_hashes,
    word_hashes,
)
from tillstar.llm.training import (
    fit_by_parameter_averaging,
    shuffled_epoch_indices,
    softmax,
)
from tillstar.llm.workers import make_text_udf, sanitize_utf8
from tillstar.operators.frames import first_per_key
from tillstar.storage.scratch import materialize, scratch_scope

_NUM_CLASSES = 2


@dataclass(frozen=True)
class SubwordFeaturizer:
    """Hashes a text's words, word bigrams and character n-grams into buckets.

    Words and bigrams are weighted by `word_weight` so that the far more numerous character n-grams
    do not dominate.
    """

    lengths: range = range(2, 5)
    word_weight: int = 6
    bits: int = 17

    def __call__(self, text: str) -> Iterator[np.ndarray]:
        words = word_hashes(text.encode())
        # Repeated-word bigrams share one embedding, so repetition is detected for unseen words too.
        bigrams = np.where(words[1:] == words[:-1], 0, ngram_hashes(words, 2))
        buckets = np.concatenate([words, bigrams]) >> (64 - self.bits)
        yield np.tile(buckets.astype(np.uint32), self.word_weight)
        yield from char_ngram_buckets(code_points(f" {text} "), self.lengths, self.bits)

    def shares(self, text: str) -> SparseFeatures:
        buckets, counts = count_buckets(self(text), self.bits)
        return SparseFeatures(
            buckets, (counts / max(counts.sum(), 1)).astype(np.float32)
        )


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Hyperparameters for training a quality model.

    At most `max_labelled` labelled documents are used. In each pass, a shard runs at least
    `min_steps` steps, so a small sample is trained for several epochs. The learning rate decays
    linearly to zero over all `passes`.
    """

    subwords: SubwordFeaturizer = SubwordFeaturizer()
    dimensions: int = 8
    max_labelled: int = 10_000
    learning_rate: float = 0.15
    passes: int = 3
    min_steps: int = 1500
    seed: int = 0

    def start(self) -> np.ndarray:
        """Return the initial parameters: one embedding row per bucket, then one row per class."""
        rng = np.random.default_rng(self.seed)
        shape = ((1 << self.subwords.bits) + _NUM_CLASSES, self.dimensions)
        parameters = rng.uniform(-1, 1, shape).astype(np.float32) / self.dimensions**0.5
        parameters[:-_NUM_CLASSES] /= 10
        return parameters

    def descend(
        self,
        parameters: np.ndarray,
        texts: list[str],
        labels: list[int],
        pass_index: int,
    ) -> np.ndarray:
        embeddings = parameters[:-_NUM_CLASSES]
        output_weights = parameters[-_NUM_CLASSES:]
        examples = [self.subwords.shares(text) for text in texts]
        # Averaging over many embeddings dampens updates to the mean, so scale up their step size.
        sq_norms = [float(weights @ weights) for _, weights in examples]
        step_scales = 1 / np.maximum(sq_norms, np.median(sq_norms) or 1).astype(
            np.float32
        )
        indices = shuffled_epoch_indices(
            len(examples), self.min_steps, self.seed + pass_index
        )
        for step, index in enumerate(indices):
            lr = self.learning_rate * (
                1 - (pass_index + step / len(indices)) / self.passes
            )
            buckets, weights = examples[index]
            doc_embeddings = embeddings.take(buckets, axis=0)
            mean = weights @ doc_embeddings
            error = softmax(output_weights @ mean)
            error[labels[index]] -= 1
            embeddings[buckets] = doc_embeddings - np.outer(
                weights, lr * step_scales[index] * (error @ output_weights)
            )
            output_weights -= lr * np.outer(error, mean)
        return parameters


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Predicts the probability that a text has label 1."""

    subwords: SubwordFeaturizer
    vectors: np.ndarray
    classes: np.ndarray

    def __call__(self, text: str) -> float:
        total, count = 0.0, 0
        for buckets in self.subwords(text):
            total += self._log_odds.take(buckets).sum()
            count += len(buckets)
        return float((1 + np.tanh(total / max(count, 1) / 2)) / 2)

    @cached_property
    def _log_odds(self) -> np.ndarray:
        """Log-odds per bucket. The output layer is linear, so it can be applied before averaging."""
        return self.vectors.astype(float) @ (self.classes[1] - self.classes[0])


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Train a binary classifier on a labelled sample of `docs`, using only their text.

    Labels other than 0 or 1, null ids and labels without a matching document are ignored. Null text
    is treated as empty. Rows are deduplicated by id, keeping the lowest label and the first text in
    sort order. If there are no labels, the model scores every text 0.5.
    """
    labels_df = labels.select(id_column, label_column).toDF("id", "label")
    labels_df = labels_df.filter(F.col("label").cast("double").isin(0, 1))
    texts_df = docs.select(
        F.col(id_column), F.coalesce(sanitize_utf8(text_column), F.lit(""))
    )
    texts_df = texts_df.toDF("id", "text")
    sampled_labels_df = (
        labels_df.groupBy("id")
        .agg(F.min("label").cast("int").alias("label"))
        .join(texts_df, "id", "semi")
        .withColumn(
            "draw", F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "id"), 1)
        )
        .orderBy("draw")
        .limit(config.max_labelled)
    )
    with scratch_scope(docs.sparkSession):
        # Broadcast the sampled labels so that only the matching texts are shuffled.
        train_df = materialize(
            first_per_key(
                texts_df.join(F.broadcast(sampled_labels_df), "id"), ["id"], "text"
            )
        )
        initial_parameters = config.start() * (not train_df.isEmpty())
        parameters = fit_by_parameter_averaging(
            train_df, initial_parameters, config.descend, config.passes
        )
    return QualityModel(
        config.subwords, parameters[:-_NUM_CLASSES], parameters[-_NUM_CLASSES:]
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add a quality `score` and a `predicted` label, which is 1 if `score >= threshold`.

    The score depends only on the row's full text, and null text is treated as empty. Rows are
    scored independently, without truncation or deduplication. Existing columns with these names are
    overwritten, and empty input produces empty output.
    """
    score = make_text_udf(docs.sparkSession, model, "double")(text_column)
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )
