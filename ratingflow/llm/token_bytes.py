"""Tokenizer wrappers that map token ids to raw bytes, so that two tokenizers can be compared."""

import json
import os
import re
from collections.abc import Callable
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ratingflow.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    split_by_byte_size,
)
from ratingflow.llm.packing import encode_joined, is_plain_byte_level_bpe
from ratingflow.llm.words import WordCache, is_word_start

# SentencePiece represents a space with this character.
SPACE_MARKER = "▁"

_WORD_BATCH_BYTES = 4 << 20
_LIST_BATCH_BYTES = 1 << 18


class ByteTokenizer:
    """Encodes the words produced by ``split_on_spaces``. ``token_bytes`` maps each token id to its bytes."""

    def __init__(
        self, token_bytes: list[bytes], encode_words: Callable[[pa.Array], pa.Array]
    ) -> None:
        self.token_bytes = pa.array(token_bytes, pa.binary())
        self.token_sizes = np.diff(flatten_bytes(self.token_bytes)[1])
        self._cache = WordCache(encode_words, _WORD_BATCH_BYTES, split=_no_split)

    def encode(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each word's token ids and a mask of the words that round-trip losslessly."""
        encoded = pa.concat_arrays(list(self._cache.encode(words)))
        token_ids, word_offsets = flatten_lists(encoded)
        decoded_bytes, token_offsets = flatten_bytes(self.token_bytes.take(token_ids))
        is_lossless = pc.equal(
            to_binary_array(decoded_bytes, token_offsets[word_offsets]),
            words.view(pa.binary()),
        )
        return encoded, is_lossless.to_numpy(zero_copy_only=False)


def load_byte_level_tokenizer(tokenizer_json: str) -> ByteTokenizer:
    """Load a byte-level BPE from its ``tokenizers`` JSON. Special tokens in the input are encoded as plain text."""
    if not is_plain_byte_level_bpe(json.loads(tokenizer_json)):
        raise ValueError("the first tokenizer must be plain byte-level BPE")
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    alphabet = _byte_level_alphabet()
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    )
    token_bytes = [token.translate(alphabet).encode("latin-1") for token in tokens]
    token_sizes = np.fromiter(map(len, token_bytes), np.int32)
    return ByteTokenizer(
        token_bytes,
        partial(encode_joined, tokenizer=tokenizer, token_bytes=token_sizes),
    )


def load_sentencepiece_tokenizer(model_proto: bytes) -> ByteTokenizer:
    """Load a serialized SentencePiece model, which must prepend a space to every text."""
    processor = SentencePieceProcessor(model_proto=model_proto)
    pieces = processor.id_to_piece(list(range(len(processor))))
    if processor.normalize("a") != f"{SPACE_MARKER}a" or any(
        SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces
    ):
        raise ValueError(
            "the second tokenizer must add a space before a text, and have no piece that spans two words"
        )

    def piece_to_bytes(token_id: int, piece: str) -> bytes:
        if processor.is_byte(token_id):
            return bytes.fromhex(re.fullmatch("<0x(..)>", piece)[1])
        return (
            b""
            if processor.is_unknown(token_id)
            else piece.replace(SPACE_MARKER, " ").encode()
        )

    def encode_batch(words: pa.Array) -> pa.Array:
        token_ids = processor.encode(
            [word[1:] for word in words.to_pylist()], num_threads=1
        )
        return to_list_array(
            np.fromiter(chain.from_iterable(token_ids), np.int32),
            lengths_to_offsets(list(map(len, token_ids))),
        )

    def encode_words(words: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                encode_batch(batch)
                for batch in split_by_byte_size(words, _LIST_BATCH_BYTES)
            ]
        )

    return ByteTokenizer(
        [piece_to_bytes(*entry) for entry in enumerate(pieces)], encode_words
    )


def split_on_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split space-prefixed texts into space-prefixed words, only where both tokenizer types are guaranteed to split.

    Returns a flat array of all words and each text's offsets into it.
    """
    data, offsets = flatten_bytes(texts)
    spaces = np.flatnonzero(data == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    # Consecutive spaces can form one token, so only a single space is a safe boundary.
    is_boundary[spaces] = is_word_start(data, spaces) & (data[spaces - 1] != ord(" "))
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _no_split(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return words, np.arange(len(words) + 1)


def _byte_level_alphabet() -> dict[int, int]:
    """Map code points from U+0100 on back to the space and unprintable bytes they encode in byte-level vocabularies."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(remapped_bytes, start=0x100))
