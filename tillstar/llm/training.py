"""Shared utilities for the text classifiers: bounded per-label sampling and distributed training."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.workers import broadcast_with_code, sanitize_utf8
from tillstar.operators.frames import first_per_key
from tillstar.operators.ordered import with_window_measures, row_number
from tillstar.storage.scratch import materialize

MAX_LABELS = 1000

# Each task holds its shard's features in memory, using up to about 20 bytes per character.
_SHARD_CHARS = 4_000_000

# Trains a copy of the parameters on one shard: (parameters, texts, labels, pass index).
ShardTrainer = Callable[[np.ndarray, list[str], list, int], np.ndarray]


def sample_per_label(
    docs: DataFrame, text: Column, label: Column, max_per_label: int
) -> DataFrame:
    """Sample up to `max_per_label` distinct texts per label, returning `draw`, `label` and `text`.

    The rows with the lowest `draw` are kept. It is a hash of the text and label, so the sample is
    independent of row order and duplicates count once. Rows with a null text or label are dropped.
    """
    examples_df = docs.select(
        sanitize_utf8(text).alias("text"), label.alias("label")
    ).dropna()
    examples_df = examples_df.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text", "label"), 1)
    )
    counts_df = examples_df.groupBy("label").agg(
        F.approx_count_distinct("draw").alias("texts")
    )
    counts_df = materialize(counts_df)
    if counts_df.count() > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} labels")

    # Pre-filter with a safety margin so that little more than the sampled texts is shuffled.
    is_candidate = F.col("draw") / 2.0**63 * F.col("texts") <= 1.25 * max_per_label + 50
    prefiltered_df = (
        examples_df.join(F.broadcast(counts_df), "label")
        .filter(is_candidate)
        .drop("texts")
    )
    candidates_df = materialize(first_per_key(prefiltered_df, ["draw"], "label"))
    ranked_df = with_window_measures(
        candidates_df.select("label", "draw"), ["label"], ["draw"], place=row_number()
    )
    return materialize(
        candidates_df.join(
            ranked_df.filter(F.col("place") <= max_per_label), "draw", "semi"
        )
    )


def fit_by_parameter_averaging(
    train_df: DataFrame,
    initial_parameters: np.ndarray,
    fit_shard: ShardTrainer,
    num_passes: int,
) -> np.ndarray:
    """Train with iterative parameter mixing (McDonald, Hall and Mann, 2010).

    In each pass, every shard of `train_df` trains its own copy of the parameter matrix, and Spark
    averages the deltas. Shard assignment and row order depend only on the data, so runs are
    reproducible.
    """
    spark = train_df.sparkSession
    num_chars, num_rows = train_df.agg(F.sum(F.length("text")), F.count("*")).first()
    if not num_chars:
        return initial_parameters
    num_shards = min(math.ceil(num_chars / _SHARD_CHARS), num_rows)
    sharded_df = train_df.repartitionById(
        num_shards, (F.col("draw") % num_shards).cast("int")
    )
    delta_columns = [f"change_{i}" for i in range(initial_parameters.shape[1])]
    schema = ", ".join(["row long", *(f"{name} float" for name in delta_columns)])
    parameters = initial_parameters.copy()
    for pass_index in range(num_passes):
        broadcast_state = broadcast_with_code(
            spark, (fit_shard, parameters, pass_index)
        )

        def compute_deltas(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                fit, base_parameters, current_pass = broadcast_state.value
                shard = pa.Table.from_batches(batches).sort_by("draw").to_pydict()
                delta = (
                    fit(
                        base_parameters.copy(),
                        shard["text"],
                        shard["label"],
                        current_pass,
                    )
                    - base_parameters
                )
                changed_rows = np.flatnonzero(delta.any(axis=1))
                yield pa.record_batch(
                    [changed_rows, *delta[changed_rows].T], ["row", *delta_columns]
                )

        totals = (
            sharded_df.mapInArrow(compute_deltas, schema)
            .groupBy("row")
            .sum(*delta_columns)
            .toArrow()
        )
        row_indices, *delta_sums = (column.to_numpy() for column in totals.columns)
        parameters[row_indices] += np.column_stack(delta_sums) / num_shards
        broadcast_state.destroy()
    return parameters


def shuffled_epoch_indices(num_examples: int, min_steps: int, seed: int) -> np.ndarray:
    """Return example indices for enough full epochs to reach `min_steps`, reshuffled each epoch."""
    rng = np.random.default_rng(seed)
    num_epochs = max(1, math.ceil(min_steps / max(num_examples, 1)))
    return np.concatenate([rng.permutation(num_examples) for _ in range(num_epochs)])


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
