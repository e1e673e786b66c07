"""Mixing sources to target weights using Pareto order sampling.

Each source first contributes as many full copies of its documents as fit within its target. The
remainder is a fixed-size sample drawn with unequal probabilities, following Rosén, "On sampling
with probability proportional to size" (1997): documents are ranked by the odds of a random number
divided by their inclusion odds, and the lowest ranks are selected. Targets and sample sizes are
both measured in words.

This avoids sorting any source or shuffling any text. Each source's cut-off is found from a
histogram of ranks, and every document is compared with that cut-off in its existing partition.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.columns import unique_column_names, word_count
from tillstar.operators.frames import evaluate_once, local_frame
from tillstar.operators.joins import lookup_join
from tillstar.operators.ordered import number_rows
from tillstar.storage.scratch import materialize, scratch_scope

_RANK_BINS = 1 << 14
_RANDOM_BITS = 52


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and sampling settings for a data mixture.

    `weights` maps source names to weights. The key None refers to the null source, and unlisted
    sources have weight 0. A sequence of weights is assigned cyclically to the sources in code point
    order, nulls last. The total target is `budget` times the corpus word count. Each source is
    capped at `max_copies` times its own word count, and any shortfall is redistributed among the
    other sources by weight.

    A document's inclusion probability scales with its word count to the power of `length_bias`:
    0 gives uniform sampling and 1 gives probability proportional to size.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 2
    length_bias: float = 0.5
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.budget, self.length_bias) < 0
            or self.max_copies < 1
        ):
            raise ValueError(
                "a mixture needs weights, room for one copy, and no negative setting"
            )


def allocate_copies(
    docs: DataFrame,
    config: MixtureConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add `size` (word count), `source_size`, `target`, `copies` and `taken` (words selected).

    Each source deviates from its target by at most half the size of the document at its cut-off.
    Random numbers are derived from a hash of the seed, id and text, so results are deterministic
    regardless of partitioning and null ids are safe. Duplicate rows are all counted, tie in rank,
    and are selected or skipped together. Null is treated as a separate source. Null and empty texts
    have size 0 and receive only their source's full copies. Existing columns with the added names
    are overwritten. Empty input produces empty output.
    """
    key_col, size_col, random_col, quota_col = unique_column_names(
        docs, "key", "size", "draw", "quota"
    )
    row_hash = F.xxhash64(F.lit(config.seed), id_column, text_column)
    temp_columns = {
        key_col: _source_key(F.col(source_column)),
        size_col: word_count(F.col(text_column)),
        random_col: (F.shiftrightunsigned(row_hash, 64 - _RANDOM_BITS) + 0.5)
        / (1 << _RANDOM_BITS),
    }
    annotated = evaluate_once(docs, temp_columns)
    with scratch_scope(docs.sparkSession) as retain:
        doc_sizes = materialize(
            annotated.select(key_col, size_col, random_col).toDF("key", "size", "draw")
        )
        quotas = retain(
            _with_cut_offs(_compute_quotas(doc_sizes, config), doc_sizes, config).toDF(
                key_col, quota_col
            )
        )

    quota = F.col(quota_col)
    rank = _pareto_rank(F.col(size_col), F.col(random_col), quota, config)
    is_sampled = rank.isNotNull() & (_place(rank) <= quota["cut_off"])
    copies = quota["whole_copies"] + F.when(is_sampled, 1).otherwise(0)
    output_columns = {
        "size": F.col(size_col),
        "source_size": quota["source_size"],
        "target": quota["target"],
        "copies": copies,
        "taken": copies * F.col(size_col),
    }
    return (
        lookup_join(annotated, quotas, [key_col], random_col)
        .withColumns(output_columns)
        .drop(*temp_columns, quota_col)
    )


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each row unchanged, repeated as many times as `allocate_copies` specifies."""
    rows = docs.select(F.struct("*"), id_column, text_column, source_column)
    allocated = allocate_copies(rows.toDF("row", "doc_id", "text", "source"), config)
    return allocated.select(
        "row", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("row.*")


def _source_key(source: Column) -> Column:
    """Return a non-null join key that sorts in source order, with nulls last."""
    return F.coalesce(F.concat(F.lit("+"), source.cast("string")), F.lit("~"))


def _compute_quotas(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's `quota`: its target, number of full copies, and words left to sample."""
    sampling_mass = F.col("size").cast("decimal(19,0)") * _sampling_weight(
        F.col("size"), config
    )
    totals = doc_sizes.groupBy("key").agg(
        F.sum("size").alias("source_size"), F.sum(sampling_mass).alias("mass")
    )
    sources = materialize(_with_weights(totals, config.weights))
    source_size = F.col("source_size")
    target = F.least(
        F.col("weight") * _words_per_weight(sources, config),
        source_size * config.max_copies,
    )
    whole_copies = F.coalesce(
        F.floor(F.try_divide(target, source_size)), F.lit(0)
    ).cast("int")
    sample_words = target - whole_copies * source_size
    quota = F.struct(
        source_size,
        target.alias("target"),
        whole_copies.alias("whole_copies"),
        sample_words.alias("sample_words"),
        F.try_divide(sample_words, "mass").alias("chance_per_appeal"),
    )
    return sources.select("key", quota.alias("quota"))


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        source_weights = local_frame(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        keyed_weights = source_weights.select(
            _source_key(F.col("source")).alias("key"), "weight"
        )
        return sources.join(keyed_weights, "key", "left").fillna({"weight": 0.0})
    weight_array = F.lit([float(weight) for weight in weights])
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    return number_rows(sources, ["key"], "place").withColumn(
        "weight", weight_array[weight_index]
    )


def _words_per_weight(sources: DataFrame, config: MixtureConfig) -> float:
    """Compute words per unit weight by water-filling, so uncapped sources absorb any shortfall."""
    max_words = F.col("source_size") * config.max_copies
    rate = 0.0
    while True:
        is_capped = max_words <= F.col("weight") * rate
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_rate := (config.budget * total_words - capped_words)
                / uncapped_weight
            )
            <= rate
        ):
            return rate
        rate = next_rate


def _sampling_weight(size: Column, config: MixtureConfig) -> Column:
    """Return the sampling weight, rounded up to an integer so sums don't depend on row order."""
    return F.when(size > 0, F.ceil(F.pow(size, config.length_bias))).otherwise(0)


def _pareto_rank(
    size: Column, random_value: Column, quota: Column, config: MixtureConfig
) -> Column:
    """Return random odds divided by inclusion odds: 0 if inclusion is certain, null if impossible."""
    probability = quota["chance_per_appeal"] * _sampling_weight(size, config)
    return F.when(probability >= 1, 0.0).when(
        probability > 0,
        random_value / (1 - random_value) / (probability / (1 - probability)),
    )


def _place(rank: Column) -> Column:
    return F.struct(
        F.floor(rank / (1 + rank) * _RANK_BINS).alias("bin"), rank.alias("rank")
    )


def _with_cut_offs(
    quotas: DataFrame, doc_sizes: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Add a `cut_off` to each quota: the highest (`bin`, `rank`) included in its sample."""
    rank = _pareto_rank(F.col("size"), F.col("draw"), F.col("quota"), config)
    ranked = (
        lookup_join(doc_sizes, quotas, ["key"], "draw")
        .filter(rank.isNotNull())
        .select(
            "key", "size", "draw", "quota.sample_words", _place(rank).alias("place")
        )
        .select("*", "place.*")
    )

    def sum_preceding_words(order_column: str) -> Column:
        return F.sum("words").over(
            Window.partitionBy("key").orderBy(order_column)
        ) - F.col("words")

    cut_off_bins = materialize(
        ranked.groupBy("key", "sample_words", "bin")
        .agg(F.sum("size").alias("words"))
        .withColumn("room", F.col("sample_words") - sum_preceding_words("bin"))
        .filter("room > 0")
        .groupBy("key")
        .agg(F.max("bin").alias("bin"), F.min("room").alias("room"))
    )
    cut_off_rank = F.max(F.when(F.col("nearer"), F.col("rank")).otherwise(-1.0))
    cut_offs = (
        lookup_join(ranked, cut_off_bins, ["key", "bin"], "draw")
        .groupBy("key", "bin", "room", "rank")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "nearer", sum_preceding_words("rank") + F.col("words") / 2 <= F.col("room")
        )
        .groupBy("key", "bin")
        .agg(F.struct("bin", cut_off_rank.alias("rank")).alias("cut_off"))
    )
    return quotas.join(cut_offs, "key", "left").select(
        "key", F.col("quota").withField("cut_off", F.col("cut_off"))
    )
