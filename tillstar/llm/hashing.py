"""Word and n-gram hashing, processed in blocks to handle arbitrarily long texts."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import xxhash

_BLOCK_SIZE = 1 << 17
_WHITE_SPACE = re.compile(rb"\s")

# Odd multipliers close to 2^32 and 2^64 divided by the golden ratio.
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class SparseFeatures(NamedTuple):
    """A sparse feature vector with unique bucket indices."""

    buckets: np.ndarray
    values: np.ndarray


def iter_word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """Split on ASCII whitespace and yield the words in blocks. Always yields at least one block."""
    start = 0
    while separator := _WHITE_SPACE.search(text, start + _BLOCK_SIZE):
        yield text[start : separator.start()].split()
        start = separator.end()
    yield text[start:].split()


def word_hashes(text: bytes) -> np.ndarray:
    hashed_blocks = (
        map(xxhash.xxh3_64_intdigest, words) for words in iter_word_blocks(text)
    )
    return np.concatenate([np.fromiter(block, np.uint64) for block in hashed_blocks])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which each input bit affects every output bit."""
    values = (values ^ (values >> 32)) * _GOLDEN_RATIO_64
    values = (values ^ (values >> 29)) * _GOLDEN_RATIO_64
    return values ^ (values >> 32)


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return one hash per sliding window of `length` consecutive `hashes`."""
    window_hashes = hashes
    for offset in range(1, length):
        window_hashes = mix64(window_hashes[:-1]) + hashes[offset:]
    return window_hashes


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def char_ngram_buckets(
    chars: np.ndarray, lengths: range, bits: int
) -> Iterator[np.ndarray]:
    """Hash character n-grams of the given `lengths` into 2^`bits` buckets, yielding the indices."""
    for start in range(0, len(chars), _BLOCK_SIZE):
        block = chars[start : start + _BLOCK_SIZE + lengths[-1] - 1]
        hashes = (block + _GOLDEN_RATIO_32) * _GOLDEN_RATIO_32
        for length in range(1, lengths[-1] + 1):
            if length > 1:
                hashes = (
                    (hashes[:-1] ^ (hashes[:-1] >> 15)) + block[length - 1 :]
                ) * _GOLDEN_RATIO_32
            if length in lengths:
                yield hashes[:_BLOCK_SIZE] >> (32 - bits)


def count_buckets(blocks: Iterable[np.ndarray], bits: int) -> SparseFeatures:
    """Count occurrences per bucket, by sorting for small inputs or a dense array for large ones."""
    buffer, dense_counts = [], None
    for block in blocks:
        buffer.append(block)
        if dense_counts is not None or sum(map(len, buffer)) > 1 << bits:
            counts = np.bincount(np.concatenate(buffer), minlength=1 << bits)
            buffer = []
            dense_counts = counts if dense_counts is None else dense_counts + counts
    if dense_counts is None:
        return SparseFeatures(*np.unique(np.concatenate(buffer), return_counts=True))
    return SparseFeatures(np.flatnonzero(dense_counts), dense_counts[dense_counts > 0])
