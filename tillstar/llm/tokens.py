"""Load vocabulary files and tokenize texts."""

import os
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKEN_TYPE = np.dtype("<u4")

# Detects whether a tokenizer encodes whitespace or merges tokens across it.
_PROBE_TEXT = " It's  42\tcafés,\r\nΟΔΟΣ \u0301a\x0b...\x0c! 7 8 "

# Delimits words that are encoded in a single call. It rarely occurs in real text.
_SEPARATOR = "\x01"
_WORDS_PER_CALL = 256
_BATCH_BYTES = 1 << 23


def read_vocabulary(path: str) -> str:
    """Read a vocabulary file. Relative paths are resolved against `$TOKENIZER_DIR`, if set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


class TextEncoder:
    """Encodes each text with a `tokenizers` file, returning token ids as `TOKEN_TYPE` bytes.

    No special tokens are added, and special token strings in the input are treated as plain text.

    Most words in a corpus are repeats. If the tokenizer discards whitespace, and therefore encodes
    each word independently, the token ids of up to `cached_words` words are cached.
    """

    def __init__(
        self, vocabulary_path: str = "word_bpe_49k.json", cached_words: int = 2_000_000
    ):
        self._definition = read_vocabulary(vocabulary_path)
        self._cached_words = cached_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        if not (self._works_by_word and len(texts)):
            return self._encode_singly(texts.to_pylist())
        batch_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _BATCH_BYTES
        boundaries = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(texts)]
        encoded = []
        for start, end in pairwise(boundaries):
            encoded.append(self._encode_by_word(texts[start:end]))
            # Arrow would otherwise retain several times the memory that one batch needs.
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(encoded)

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.values.dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")

    def _look_up(self, unique_words: pa.Array) -> pa.Array:
        """Return each word's token ids. The cache never evicts, as common words appear early."""
        input_indices = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )

        starts = range(0, len(uncached_words), _WORDS_PER_CALL)
        word_batches = (
            uncached_words.slice(start, _WORDS_PER_CALL).to_pylist() for start in starts
        )
        ids = pa.concat_arrays([self._ids, *map(self._encode_together, word_batches)])
        self._words = pa.concat_arrays([self._words, uncached_words])[
            : self._cached_words
        ]
        self._ids = ids[: self._cached_words]
        return ids.take(cache_indices)

    def _encode_together(self, words: list[str]) -> pa.Array:
        """Encode many words in one tokenizer call, at half the cost of one call per word."""
        ids = self._encode(f" {_SEPARATOR} ".join([*words, ""]))
        separator_indices = np.flatnonzero(ids == self._divider[0])
        if len(separator_indices) != len(words):
            return self._encode_singly(words)
        end_offsets = (separator_indices - np.arange(len(words))) * TOKEN_TYPE.itemsize
        buffers = (
            np.append(0, end_offsets).astype(np.int32),
            np.delete(ids, separator_indices),
        )
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, *map(pa.py_buffer, buffers)]
        )

    def _encode_singly(self, texts: list[str]) -> pa.Array:
        return pa.array([self._encode(text).tobytes() for text in texts], pa.binary())

    def _encode(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_TYPE)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _divider(self) -> np.ndarray:
        return self._encode(_SEPARATOR)

    @cached_property
    def _works_by_word(self) -> bool:
        per_word_ids = np.concatenate(
            [self._encode(word) for word in _PROBE_TEXT.split()]
        )
        return len(self._divider) == 1 and np.array_equal(
            per_word_ids, self._encode(_PROBE_TEXT)
        )
