"""Shingling, MinHash LSH bands and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) is a bitmap in which each MinHash sample flips one
bit. Samples shared by two sets cancel out when their bitmaps are XORed, so the population count
reflects only their differences. The estimate is more precise for more similar sets.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

from tillstar.llm.hashing import ngram_hashes, mix64, word_hashes

SIGNATURE_SCHEMA = "n_shingles long, digest binary, bands array<long>, sketch binary"

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHashLSH:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their sets of `shingle_words`-word
    shingles is at least `percent` / 100. Texts are tokenized on ASCII whitespace, and A to Z are
    lowercased. A text with fewer than `shingle_words` words has one shingle. Shingles are compared
    by their 64-bit hashes.

    A pair is a candidate if all `rows` samples match in at least one of the `bands`. It is rejected
    if its odd sketch estimate is more than `tolerance` standard errors below the threshold. With
    the defaults, the false negative rate is about 3 per million for pairs exactly at the threshold,
    and far lower above it.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    rows: int = 6
    sketch_bits: int = 512
    tolerance: float = 6.0
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "shingles, bands and rows must be positive, and percent in 1 to 100"
            )
        if self.sketch_bits < 64 or self.sketch_bits % 64:
            raise ValueError("sketch_bits must be a multiple of 64")

    def shingles(self, text: str) -> np.ndarray:
        """Return the hashes of the text's distinct shingles in ascending order."""
        words = word_hashes(text.encode().lower())
        hashes = np.sort(ngram_hashes(words, min(self.shingle_words, len(words))))
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))

    def signature(self, text: str) -> tuple:
        """Return the `SIGNATURE_SCHEMA` fields. Equal shingle sets share a digest (None if empty)."""
        shingles = self.shingles(text)
        if not len(shingles):
            return 0, None, None, None
        samples = self._samples(shingles)
        bands = samples.reshape(self.bands, self.rows).sum(axis=1).view(np.int64)
        flip_counts = np.bincount(
            (samples % self.sketch_bits).astype(int), minlength=self.sketch_bits
        )
        sketch = np.packbits(flip_counts % 2 == 1).tobytes()
        return len(shingles), xxhash.xxh3_128_digest(shingles), bands, sketch

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of pairs of odd sketches, each a row of 64-bit words."""
        hamming_fraction = np.bitwise_count(left ^ right).sum(axis=1) / self.sketch_bits
        num_differences = (
            -self.sketch_bits / 2 * np.log(np.maximum(1 - 2 * hamming_fraction, 1e-300))
        )
        return np.maximum(1 - num_differences / (2 * self.bands * self.rows), 0)

    def may_link(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.estimate(left, right) >= self._lowest_estimate

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        merged = np.sort(np.concatenate([left, right]), kind="stable")
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return intersection_size > 0 and 100 * intersection_size >= self.percent * (
            len(merged) - intersection_size
        )

    def _samples(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum value under each permutation, hashed together with its multiplier."""
        keys = shingles.astype(np.uint32)[:, None]
        min_hashes = np.full_like(self._multipliers, np.iinfo(np.uint32).max)
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            permuted = keys[start : start + _SHINGLE_BATCH_SIZE] * self._multipliers
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return mix64(self._multipliers.astype(np.uint64) << 32 | min_hashes)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Random odd multipliers, each of which defines a permutation of the 32-bit integers."""
        rng = np.random.default_rng(self.seed)
        return rng.integers(1 << 32, size=self.bands * self.rows, dtype=np.uint32) | 1

    @cached_property
    def _lowest_estimate(self) -> float:
        """The similarity threshold minus a margin for sampling error and sketch bit collisions."""
        num_samples = self.bands * self.rows
        threshold = self.percent / 100
        load = 8 * num_samples * (1 - threshold) / self.sketch_bits
        sampling_variance = threshold * (1 - threshold) / num_samples
        collision_variance = (
            self.sketch_bits / 4 * (math.expm1(load) - load) / (2 * num_samples) ** 2
        )
        return threshold - self.tolerance * math.sqrt(
            sampling_variance + collision_variance
        )
