"""Bucket texts by their rare shingles when MinHash bands cannot separate them.

Texts that share a lot of boilerplate collide in the same bands, whether or not they are near
duplicates. Prefix filtering (Xiao et al., 2008) separates them without false negatives: with
shingles sorted rarest first, two similar sets must share a shingle in their prefixes. Boilerplate
sorts last, so it only forms a bucket when a text contains little else.

Any ordering is correct as long as all texts use the same one. Shingles are therefore counted in a
fixed-size hash table, where collisions only affect run time, and each text selects its rarest
shingles without a shuffle.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.minhash import MinHashLSH
from tillstar.llm.workers import count_document_frequencies, make_text_udf
from tillstar.operators.joins import salted_join
from tillstar.storage.scratch import materialize

_COUNTER_BITS = 20


def rare_shingle_buckets(texts: DataFrame, lsh: MinHashLSH) -> DataFrame:
    """Assign (`node`, `text`) rows to groups so that any two near duplicates share a group.

    Consider a pair's rarest shared shingle and the similarity threshold t. Their overlap is at most
    the number of shingles remaining in either set from that position, and must be at least
    t / (1 + t) of their combined size. So each set has at least a fraction t remaining, and their
    two slacks, (1 + t) * remaining - 2 * t * size, sum to at least 0.
    """
    threshold_pct = lsh.percent

    def to_counter_indices(shingles: np.ndarray) -> np.ndarray:
        return (shingles >> (64 - _COUNTER_BITS)).astype(int)

    doc_freqs = count_document_frequencies(
        texts, lambda text: to_counter_indices(lsh.shingles(text)), 1 << _COUNTER_BITS
    )

    def extract_prefix(text: str) -> list[tuple[int, int]]:
        shingles = lsh.shingles(text)
        shingles = shingles[
            np.argsort(doc_freqs[to_counter_indices(shingles)], kind="stable")
        ]
        size = len(shingles)
        remaining = np.arange(len(shingles), 0, -1)
        is_candidate = (100 * remaining >= threshold_pct * size) & (
            doc_freqs[to_counter_indices(shingles)] > 1
        )
        slack = (100 + threshold_pct) * remaining[
            is_candidate
        ] - 2 * threshold_pct * size
        return list(
            zip(
                shingles[is_candidate].view(np.int64).tolist(),
                slack.tolist(),
                strict=True,
            )
        )

    prefix_udf = make_text_udf(
        texts.sparkSession, extract_prefix, "array<struct<group: long, slack: long>>"
    )
    prefixes_df = materialize(texts.select("node", F.inline(prefix_udf("text"))))
    max_slack_df = materialize(
        prefixes_df.groupBy("group").agg(F.max("slack").alias("widest"))
    )
    candidates_df = salted_join(prefixes_df, max_slack_df, ["group"], "node").filter(
        "slack + widest >= 0"
    )
    return candidates_df.select("node", "group")
