"""Word-level caching, so that each distinct word in a partition is tokenized once.

Byte-level tokenizers pre-tokenize text with ``SPLIT_PATTERN`` and never merge across its matches. This module splits
text only where that pattern is guaranteed to split, so a text's tokens are the concatenation of its words' tokens.
"""

import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratingflow.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    split_by_byte_size,
)

# GPT-2 pre-tokenizer regex: contractions; letters, digits or symbols (each with an optional leading space); whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A word also ends where one of these follows an ASCII letter.
DELIMITERS = ".,;:!?\n"
# Special tokens start with this character. A space before a special token belongs to the preceding text.
MARKUP_START = "<"

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def _build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_VISIBLE = _build_byte_mask(
    byte
    for byte in range(0x21, 0x100)
    if byte not in (*_UNICODE_SPACE_LEAD_BYTES, ord(MARKUP_START))
)
_IS_LETTER = _build_byte_mask(string.ascii_letters.encode())
_IS_DELIMITER = _build_byte_mask(DELIMITERS.encode())


def is_word_start(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each position holds a space followed by a visible character, where the pattern always splits."""
    return (data[positions] == ord(" ")) & _IS_VISIBLE[
        data[np.minimum(positions + 1, len(data) - 1)]
    ]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning a flat array of all words and each text's offsets into it."""
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data == ord(" "))
    delimiters = np.flatnonzero(_IS_DELIMITER[data])
    is_boundary[spaces] = is_word_start(data, spaces)
    is_boundary[delimiters] = _IS_LETTER[data[delimiters - 1]]
    # Never split at a text's last byte, since the lookahead there reads from the next text.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class WordCache:
    """Encodes texts using a bounded per-word cache, calling ``encode_words`` only for cache misses."""

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.Array],
        batch_bytes: int,
        remembered_bytes: int = 8 << 20,
        split: Callable[[pa.Array], tuple[pa.Array, np.ndarray]] = split_words,
    ) -> None:
        self._encode_words = encode_words
        self._split = split
        self._batch_bytes = batch_bytes
        self._remembered_bytes = remembered_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield the token ids of the texts in order, as one list array per batch."""
        yield from map(self._encode_batch, split_by_byte_size(texts, self._batch_bytes))
        # The worker process outlives the task and would otherwise retain Arrow's freed buffers in later stages.
        pa.default_memory_pool().release_unused()

    def _encode_batch(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = self._split(texts)
        words = words.dictionary_encode()
        cache_indices = self._learn(words.dictionary)
        token_ids, word_offsets = flatten_lists(
            self._ids.take(cache_indices.take(words.indices))
        )
        # Frequent words tend to appear early, so evict the newest entries and keep the oldest.
        num_retained = np.searchsorted(
            flatten_bytes(self._words)[1][1:], self._remembered_bytes
        )
        self._words, self._ids = self._words[:num_retained], self._ids[:num_retained]
        return to_list_array(token_ids, word_offsets[text_offsets])

    def _learn(self, distinct_words: pa.Array) -> pa.Array:
        # Probe the batch with the cached words, so the hash table is only as large as the batch.
        batch_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1, np.int32)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            uncached_words = distinct_words.take(misses)
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(uncached_words)]
            )
            self._words = pa.concat_arrays([self._words, uncached_words])
        return pa.array(cache_indices)
