"""Byte-level BPE tokenization by merge replay, producing the same token ids as tiktoken.

Instead of repeatedly searching each word for its best pair, a task collects the distinct words in its partition and
replays the vocabulary's merges over all of them at once, in rank order. An inverted index from token pair to
positions locates where a merge applies, and only the pairs adjacent to those positions are reindexed.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from ratingflow.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    find_run_offsets,
)
from ratingflow.llm.frames import packed, unpack_rows, sanitize_text
from ratingflow.llm.words import SPLIT_PATTERN, WordCache

_BATCH_BYTES = 12 << 20
_INDEX_BATCH_SIZE = 1 << 19
_SPLIT_BATCH_SIZE = 1 << 15
_NO_TOKEN = -1


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens indexed by id, with the merge rules that produce them.

    Attributes:
        tokens: The bytes of each token id; empty for unused ids.
        byte_ids: The token id of each single byte.
        pairs: The mergeable pairs as ``left << 32 | right``, ascending, followed by a sentinel that never matches.
        merged: The token id, which is also the rank, that each entry of ``pairs`` merges into.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray


def read_vocabulary(path: str) -> Vocabulary:
    """Read a ``.tiktoken`` rank file. The file only needs to exist on the driver."""
    entries = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return build_vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in entries}
    )


def build_vocabulary(ranks: Mapping[bytes, int]) -> Vocabulary:
    """Derive merge rules from ranks. Every byte must be a token, and every longer token a merge of lower-rank ones."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    tokens = [b""] * (max(ranks.values()) + 1)
    merges = {np.iinfo(np.int64).max: _NO_TOKEN}
    for token, rank in ranks.items():
        tokens[rank] = token
        if len(token) > 1:
            left, right = _find_final_merge(token, ranks)
            merges[left << 32 | right] = rank
    pairs, merged_ids = np.array(sorted(merges.items())).T.copy()
    byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    return Vocabulary(pa.array(tokens, pa.binary()), byte_ids, pairs, merged_ids)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize the full ``text`` into ``ids``. With ``round_trip``, also add ``decoded``, the bytes of those ids.

    There are no special tokens. Null or empty text produces no ids. Rows are encoded independently, so duplicates get
    the same ids and empty input gives empty output. When identical pairs overlap, the leftmost merges first. A very
    long text needs about 12 times its size in memory. Existing columns with the output names are replaced, and all
    others pass through.
    """
    fields = {"ids": "array<int>", **({"decoded": "binary"} if round_trip else {})}

    @arrow_udf(", ".join(f"{name} {data_type}" for name, data_type in fields.items()))
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = WordCache(partial(encode_words, vocabulary=vocabulary), _BATCH_BYTES)
        for ids in chain.from_iterable(map(cache.encode, batches)):
            columns = [ids, _decode_ids(ids, vocabulary)] if round_trip else [ids]
            yield pa.StructArray.from_arrays(columns, list(fields))

    return unpack_rows(
        packed(docs, tokens=tokenize(sanitize_text())).select("row", "tokens.*"),
        *fields,
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded``, the bytes of ``ids``. Null lists, null ids and unknown ids produce no bytes."""

    @arrow_udf("binary")
    def detokenize(ids: pa.Array) -> pa.Array:
        return _decode_ids(ids, vocabulary)

    valid_ids = F.filter(
        "ids", lambda token_id: token_id.between(0, len(vocabulary.tokens) - 1)
    )
    return df.withColumn("decoded", detokenize(valid_ids))


def encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Return the token ids of each string, encoding every match of the split pattern separately."""
    # This regex engine classifies letters as tiktoken does; Python's regex module follows a later Unicode version.
    splitter = Split(Regex(SPLIT_PATTERN), "isolated")

    def pre_tokenize(word: str) -> list[str]:
        is_single_match = word.isascii() and word.removeprefix(" ").isalpha()
        return (
            [word]
            if is_single_match
            else [match for match, _ in splitter.pre_tokenize_str(word)]
        )

    batches = (
        words[start : start + _SPLIT_BATCH_SIZE]
        for start in range(0, len(words), _SPLIT_BATCH_SIZE)
    )
    matches = pa.concat_arrays(
        [
            pa.array(
                map(pre_tokenize, batch.to_numpy(zero_copy_only=False)),
                pa.list_(pa.string()),
            )
            for batch in batches
        ]
    )
    dict_encoded = matches.flatten().dictionary_encode()
    ids, offsets = flatten_lists(
        apply_merges(dict_encoded.dictionary, vocabulary).take(dict_encoded.indices)
    )
    return to_list_array(
        ids, offsets[lengths_to_offsets(matches.value_lengths().to_numpy())]
    )


def apply_merges(words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Apply the BPE merges in rank order and return the token ids of each word. Words must be non-empty."""
    data, offsets = flatten_bytes(words)
    # Each word is a doubly linked list over its bytes. Both ends of every word point to a shared sentinel slot.
    sentinel = len(data)
    token_ids = np.append(vocabulary.byte_ids[data], np.int32(_NO_TOKEN))
    next_pos = np.arange(1, sentinel + 2, dtype=np.int32)
    prev_pos = np.arange(-1, sentinel, dtype=np.int32)
    next_pos[offsets - 1] = prev_pos[offsets] = sentinel

    inverted_index: dict[int, list[np.ndarray]] = {}
    merge_heap: list[tuple[int, int]] = []

    def get_pairs(positions: np.ndarray) -> np.ndarray:
        return (
            token_ids[positions].astype(np.int64) << 32 | token_ids[next_pos[positions]]
        )

    def index_pairs(positions: np.ndarray) -> None:
        pairs = get_pairs(positions)
        merge_indices = vocabulary.pairs.searchsorted(pairs)
        entries = np.sort(
            (merge_indices << 32 | positions)[vocabulary.pairs[merge_indices] == pairs]
        )
        merge_indices = entries >> 32
        positions = entries.astype(np.int32)
        posting_offsets = find_run_offsets(merge_indices)
        for merge_idx, (start, end) in zip(
            merge_indices[posting_offsets[:-1]].tolist(),
            pairwise(posting_offsets.tolist()),
        ):
            if merge_idx not in inverted_index:
                inverted_index[merge_idx] = []
                heapq.heappush(
                    merge_heap, (int(vocabulary.merged[merge_idx]), merge_idx)
                )
            inverted_index[merge_idx].append(positions[start:end])

    for batch_start in range(0, sentinel, _INDEX_BATCH_SIZE):
        index_pairs(
            np.arange(batch_start, min(batch_start + _INDEX_BATCH_SIZE, sentinel))
        )
    while merge_heap:
        rank, merge_idx = heapq.heappop(merge_heap)
        pair = int(vocabulary.pairs[merge_idx])
        positions = np.concatenate(inverted_index.pop(merge_idx), dtype=np.intp)
        positions = positions[get_pairs(positions) == pair]
        if len(positions) == 0:
            continue
        if pair >> 32 == pair & 0xFFFFFFFF:
            positions = _drop_overlapping_matches(np.unique(positions), next_pos)
        right_positions = next_pos[positions]
        token_ids[positions], token_ids[right_positions] = rank, _NO_TOKEN
        next_pos[positions] = next_pos[right_positions]
        prev_pos[next_pos[positions]] = positions
        index_pairs(np.concatenate([prev_pos[positions], positions]))

    token_positions = np.flatnonzero(token_ids != _NO_TOKEN)
    return to_list_array(
        token_ids[token_positions], np.searchsorted(token_positions, offsets)
    )


def _drop_overlapping_matches(
    positions: np.ndarray, next_pos: np.ndarray
) -> np.ndarray:
    """Keep every other match in a run of identical tokens, since overlapping pairs cannot both merge."""
    run_offsets = find_run_offsets(
        np.cumsum(positions != np.roll(next_pos[positions], 1))
    )
    return positions[
        (np.arange(len(positions)) - np.repeat(run_offsets[:-1], np.diff(run_offsets)))
        % 2
        == 0
    ]


def _find_final_merge(token: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
    """Return the only pair that can form ``token``, found by applying lower-rank merges to its bytes."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        rank, pos = min(
            (ranks.get(a + b, ranks[token]), pos)
            for pos, (a, b) in enumerate(pairwise(parts))
        )
        if rank >= ranks[token]:
            raise ValueError(
                f"token {token!r} is not a merge of two tokens of lower rank"
            )
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return ranks[parts[0]], ranks[parts[1]]


def _decode_ids(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    flat_ids, id_offsets = flatten_lists(ids)
    _, byte_offsets, data = vocabulary.tokens.take(flat_ids).buffers()
    return to_binary_array(
        np.frombuffer(data or b"", np.uint8),
        np.frombuffer(byte_offsets, np.int32)[id_offsets],
    )
