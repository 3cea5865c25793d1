"""Pack documents into training sequences, splitting only those that exceed the capacity (Ding et al., 2024)."""

import json
import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from ratingflow.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    offsets_to_segment_ids,
    split_by_byte_size,
)
from ratingflow.llm.bin_completion import pack_by_bin_completion
from ratingflow.llm.frames import packed, unpack_rows, sanitize_text
from ratingflow.llm.words import MARKUP_START, DELIMITERS, WordCache, is_word_start
from ratingflow.operators.joins import spread
from ratingflow.operators.ordering import add_row_numbers
from ratingflow.sources.scratch import materialize

_BATCH_BYTES = 4 << 20
_TEXT_BATCH_BYTES = 1 << 18
_WORD_BATCH_SIZE = 256
_MIN_SEARCH_STEPS = 100_000


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and split only documents longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document), ``length`` and ``ids``
    (little-endian 32-bit integers). Every piece of a document except the first has ``capacity`` tokens.
    ``tokenizer_path`` points to a JSON file for the tokenizers library and only needs to exist on the driver.

    Null or empty text yields the single token ``end_id``. Rows are chunked independently regardless of id, so duplicate
    rows yield duplicate pieces, and empty input gives empty output. Even a very long text is tokenized in one pass,
    using about 12 times its size in memory. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    by_words = is_plain_byte_level_bpe(json.loads(tokenizer_json))

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or _build_encoder(tokenizer_json, by_words)
            offset = 0
            for ids in encode(batch["text"]):
                yield _build_chunk_batch(
                    batch["doc_id"][offset : offset + len(ids)], ids, capacity, end_id
                )
                offset += len(ids)

    texts_df = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts_df.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = 2048,
    group_pieces: int = 32_768,
    steps_per_piece: int = 100,
) -> DataFrame:
    """Bin-pack rows by ``length`` into sequences of size ``capacity``, adding ``sequence_id`` and ``offset``.

    Rows are sorted by length and assigned round-robin to groups of at most ``group_pieces``, so each group has the
    same length distribution as the corpus. Each group is packed by bin completion with ``steps_per_piece`` search steps
    per row, and the packing is never worse than best fit. The result is independent of the input partitioning.

    Both columns are null for rows whose length is null, below 1 or above ``capacity``. Tied and duplicate rows each
    get their own slot, and empty input gives empty output. Other columns pass through; existing ``sequence_id`` and
    ``offset`` columns are overwritten.
    """
    keyed_df = materialize(packed(pieces_df, serial=monotonically_increasing_id()))
    tiebreaker = xxhash64(col("row").cast("string")).alias("draw")
    lengths_df = keyed_df.select(
        "serial", col("row.length").cast("long").alias("length"), tiebreaker
    )
    ranked_df = add_row_numbers(
        lengths_df.filter(col("length").between(1, capacity)),
        ["length", "draw", "serial"],
        "rank",
    )
    num_groups = max(1, -(-keyed_df.count() // group_pieces))
    assignments_df = (
        spread(
            ranked_df.select(
                "serial", "length", "rank", (col("rank") % num_groups).alias("group")
            ),
            "group",
        )
        .groupBy("group")
        .applyInArrow(
            lambda group: _pack_group(group, capacity, num_groups, steps_per_piece),
            "serial long, sequence_id long, offset long",
        )
    )
    # A shuffle hash join avoids sorting the pieces, which may include their token ids.
    return unpack_rows(
        keyed_df.join(assignments_df.hint("shuffle_hash"), "serial", "left"),
        "sequence_id",
        "offset",
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids``, ``doc_ids`` and ``lengths`` of its pieces.

    Pieces with a null ``sequence_id`` are dropped, null and duplicate document ids are preserved, and other columns
    are ignored. Empty input gives empty output.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
        "parts"
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    ).alias("ids")
    sequences_df = (
        pieces_df.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts)
    )
    metadata_cols = [
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    ]
    return sequences_df.select("sequence_id", concatenated_ids, *metadata_cols)


def is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether ``config`` defines plain byte-level BPE, which tokenizes each word independently of context."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
            pre_tokenizer.get("add_prefix_space"),
        )
        == ("ByteLevel", True, False)
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            config.get(step) for step in ("normalizer", "truncation", "padding")
        )
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            token["content"].isascii()
            and token["content"].startswith(MARKUP_START)
            and not set(token["content"]) & set(DELIMITERS + " \t\r")
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config.get("added_tokens", [])
        )
    )


def _build_encoder(
    tokenizer_json: str, by_words: bool
) -> Callable[[pa.Array], Iterator[pa.Array]]:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    if not by_words:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return partial(_encode_texts, tokenizer=tokenizer)
    vocabulary = tokenizer.get_vocab()
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
    token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
    return WordCache(
        partial(encode_joined, tokenizer=tokenizer, token_bytes=token_bytes),
        _BATCH_BYTES,
    ).encode


def _encode_texts(texts: pa.Array, tokenizer: Tokenizer) -> Iterator[pa.Array]:
    for batch in split_by_byte_size(texts, _TEXT_BATCH_BYTES):
        encodings = tokenizer.encode_batch_fast(
            batch.to_pylist(), add_special_tokens=False
        )
        yield pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def encode_joined(
    words: pa.Array, tokenizer: Tokenizer, token_bytes: np.ndarray
) -> pa.Array:
    """Encode concatenated words, which is several times faster, then split the ids per word by byte length."""
    data, offsets = flatten_bytes(words)
    is_joinable = is_word_start(data, offsets[:-1]) & (np.diff(offsets) > 1)
    is_joinable[::_WORD_BATCH_SIZE] = False
    strings = (
        data[start:end].tobytes().decode()
        for start, end in pairwise(offsets[np.append(~is_joinable, True)])
    )
    encoded = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in strings
    )
    ids = np.fromiter(chain.from_iterable(encoded), np.int32)
    return to_list_array(
        ids, np.searchsorted(lengths_to_offsets(token_bytes[ids]), offsets)
    )


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: pa.Array, capacity: int, end_id: int
) -> pa.RecordBatch:
    values, offsets = flatten_lists(token_ids)
    token_counts = np.diff(offsets) + 1
    piece_offsets = lengths_to_offsets(-(-token_counts // capacity))
    doc_index = offsets_to_segment_ids(piece_offsets)
    piece_index = np.arange(len(doc_index)) - piece_offsets[doc_index]
    end = (token_counts[doc_index] - 1) % capacity + 1 + piece_index * capacity
    length = np.minimum(end, capacity)
    piece_tokens = to_binary_array(
        np.insert(values, offsets[1:], end_id).astype("<i4", copy=False),
        lengths_to_offsets(length),
    )
    columns = [
        doc_ids.take(doc_index),
        piece_index.astype(np.int32),
        end - length,
        length,
        piece_tokens,
    ]
    return pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids"])


def _pack_group(
    group: pa.Table, capacity: int, num_groups: int, steps_per_piece: int
) -> pa.Table:
    group = group.sort_by("rank")
    lengths = group["length"].to_numpy().tolist()
    bins = pack_by_bin_completion(
        lengths, capacity, max(_MIN_SEARCH_STEPS, steps_per_piece * len(lengths))
    )
    slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    bin_offsets = lengths_to_offsets([len(bin_items) for bin_items in bins])
    bin_index = offsets_to_segment_ids(bin_offsets).astype(np.int64)
    slot_offsets = lengths_to_offsets(slot_lengths)
    # Pieces of equal length are interchangeable, so assign the n-th shortest piece to the n-th shortest slot.
    slot_order = np.argsort(slot_lengths, kind="stable")
    return pa.table(
        {
            "serial": group["serial"],
            "sequence_id": bin_index[slot_order] * num_groups
            + group["group"][0].as_py(),
            "offset": (slot_offsets[:-1] - slot_offsets[bin_offsets[bin_index]])[
                slot_order
            ],
        }
    )
