"""Byte-level alignment of two tokenizations of a corpus, for distillation between models with different vocabularies.

Tokenizer A is a byte-level BPE and B a SentencePiece model; both receive the text prefixed with a space. Token
boundaries shared by both split a text into groups. A link is a pair of A and B tokens whose byte ranges overlap.

1. Deduplicate the corpus by full text, so each distinct text is tokenized and aligned only once.
2. For each block of distinct texts, emit the token id pairs of its links, weighted by each text's occurrence count.
3. Aggregate the pair counts and join each block to the totals for its own pairs. The pair table is never collected.
4. Join the metrics of each distinct text back to all documents with that text.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    try_validate_utf8,
    unhex,
    when,
)

from ratingflow.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    offsets_to_segment_ids,
    find_run_offsets,
    split_by_byte_size,
)
from ratingflow.llm.parcels import (
    ddl_to_arrow_schema,
    make_block_id,
    serialize_table,
    union_with_schema,
    thaw,
)
from ratingflow.llm.token_bytes import (
    ByteTokenizer,
    load_byte_level_tokenizer,
    load_sentencepiece_tokenizer,
    split_on_spaces,
)
from ratingflow.operators.joins import balanced_lookup
from ratingflow.sources.scratch import materialize

METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

# Each row holds either the results for one text in a block, or the links for the whole block.
_ALIGNED_SCHEMA = (
    "block long, place int, digest binary, copies long, n_a long, n_b long, n_groups long, n_links long, "
    "groups string, texts long, a_ids array<int>, b_ids array<int>, weights array<long>, links binary"
)
_ID_BITS = 32


@dataclass(frozen=True)
class Alignment:
    """The result of ``align_tokenizers``.

    Attributes:
        documents: One row per input row, with ``doc_id``; the token counts ``n_a`` and ``n_b``; ``n_groups`` and
            ``n_links``; ``n_best``, the number of links whose pair ``is_best``; ``count_sum``, the sum of its links'
            pair counts; and ``groups``, the token ids formatted as ``a1,a2|b1;a3|b2,b3``.
        pairs: One row per linked ``a_id`` and ``b_id``, with the link ``count`` across all documents and ``is_best``,
            which is true if no other A token is linked to this B token more often.
    """

    documents: DataFrame
    pairs: DataFrame

    def vocabulary_map(self) -> DataFrame:
        """Map each observed ``b_id`` to its most frequently linked ``a_id`` (lowest on ties), with its ``share``."""
        best_a_id = F.min(when(col("is_best"), col("a_id"))).alias("a_id")
        return self.pairs.groupBy("b_id").agg(
            best_a_id, (F.max("count") / F.sum("count")).alias("share")
        )


def align_tokenizers(
    docs: DataFrame,
    byte_level_path: str,
    sentencepiece_path: str,
    store_groups_as: Callable[[Column], Column] = lambda groups: groups,
    block_bytes: int = 2 << 20,
) -> Alignment:
    """Align two tokenizers' output for each full ``text``, excluding special tokens.

    ``groups`` is about five times the size of the text; ``store_groups_as`` can shrink it before it is written, for
    example by hashing it. ``block_bytes`` sets how much text is aligned at a time and does not affect the result. A
    longer text is not split and needs about 30 times its size in memory. The two tokenizer files only need to exist
    on the driver.

    A text yields no tokens (zero metrics and empty ``groups``) if it is null, empty or invalid UTF-8, or if it does
    not round-trip through both tokenizers, for example because it contains U+2581. Every row is returned and counted
    regardless of its id, so duplicate rows each contribute to the counts. Tied pairs are all marked best. Empty input
    produces two empty tables. Other columns are ignored.
    """
    bpe_json = Path(byte_level_path).read_text(encoding="utf-8")
    sentencepiece_model = Path(sentencepiece_path).read_bytes()
    schema = ddl_to_arrow_schema(_ALIGNED_SCHEMA)

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block_counter = None, count()
        for batch in batches:
            aligner = aligner or _Aligner(
                load_byte_level_tokenizer(bpe_json),
                load_sentencepiece_tokenizer(sentencepiece_model),
            )
            offset = 0
            for texts in split_by_byte_size(batch["text"], block_bytes):
                tables = aligner.align_block(
                    batch.slice(offset, len(texts)), make_block_id(next(block_counter))
                )
                yield from union_with_schema(schema, *tables).to_batches()
                offset += len(texts)

    valid_text = coalesce(try_validate_utf8(col("text").cast("string")), lit(""))
    texts_df = docs.select("doc_id", valid_text.alias("text"))
    digest = unhex(sha2("text", 256)).alias("digest")
    prefixed_text = (
        when(col("text") == "", "").otherwise(concat(lit(" "), "text")).alias("text")
    )
    distinct_df = (
        texts_df.groupBy("text")
        .agg(F.count("*").alias("copies"))
        .select(prefixed_text, digest, "copies")
    )
    aligned_df = materialize(
        distinct_df.mapInArrow(align_partition, _ALIGNED_SCHEMA).withColumn(
            "groups", store_groups_as(col("groups"))
        )
    )

    blocks = aligned_df.filter(col("place").isNull())
    block_pairs = blocks.select(
        "block", posexplode(arrays_zip("a_ids", "b_ids", "weights"))
    )
    block_pairs = block_pairs.select("block", "pos", "col.*").toDF(
        "block", "pair", "a_id", "b_id", "weight"
    )
    pairs = materialize(_aggregate_pair_counts(block_pairs))
    pairs_with_counts = block_pairs.join(pairs, ["a_id", "b_id"], "left").fillna(
        {"count": 0, "is_best": False}
    )
    scores_df = _score_links(blocks, pairs_with_counts)
    metrics_df = materialize(
        aligned_df.join(scores_df, ["block", "place"]).select(
            "digest", "copies", *METRIC_COLUMNS, "groups"
        )
    )

    digest_counts = metrics_df.select("digest", col("copies").alias("rows"))
    documents = balanced_lookup(
        texts_df.select("doc_id", digest), metrics_df, ["digest"], counts=digest_counts
    )
    return Alignment(documents.select("doc_id", *METRIC_COLUMNS, "groups"), pairs)


def _aggregate_pair_counts(block_pairs: DataFrame) -> DataFrame:
    # A pair has zero weight if its words occur only in texts that yield no tokens.
    counts = (
        block_pairs.filter("weight > 0")
        .groupBy("a_id", "b_id")
        .agg(F.sum("weight").alias("count"))
    )
    # Each window partition is bounded by the size of A's vocabulary.
    return counts.withColumn(
        "is_best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def _score_links(blocks: DataFrame, pairs_with_counts: DataFrame) -> DataFrame:
    """Compute ``n_best`` and ``count_sum`` for each text, keyed by ``block`` and ``place``."""
    sorted_totals = sort_array(collect_list(struct("pair", "count", "is_best"))).alias(
        "totals"
    )
    totals_df = (
        pairs_with_counts.groupBy("block")
        .agg(sorted_totals)
        .select("block", "totals.count", "totals.is_best")
    )
    # Both sides of the join grow with the corpus, so neither should be broadcast.
    joined_df = blocks.select("block", "texts", "links").join(
        totals_df.hint("shuffle_hash"), "block", "left"
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, num_texts, serialized_links, *totals in zip(*batch.columns):
                text_idx, pair_idx, link_counts = (
                    column.to_numpy() for column in thaw(serialized_links).columns
                )
                text_range = np.arange(num_texts.as_py() + 1, dtype=np.int32)
                offsets = np.searchsorted(text_idx, text_range)
                count_sum, n_best = (
                    _segment_sums(
                        np.array(total.values or [], np.int64)[pair_idx] * link_counts,
                        offsets,
                    )
                    for total in totals
                )
                columns = [
                    pa.repeat(block_id, len(n_best)),
                    text_range[:-1],
                    n_best,
                    count_sum,
                ]
                yield pa.record_batch(
                    columns, names=["block", "place", "n_best", "count_sum"]
                )

    return joined_df.mapInArrow(
        score_partition, "block long, place int, n_best long, count_sum long"
    )


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


class _AlignedWords(NamedTuple):
    """Per-word ``measures``, ``groups`` and ``links``. Links are indices into the distinct token id ``pairs``."""

    measures: dict[str, np.ndarray]
    groups: pa.Array
    links: pa.Array
    pairs: np.ndarray


class _Aligner:
    """Aligns texts word by word. Both tokenizers split at word boundaries, so per-word results can be concatenated."""

    def __init__(self, a: ByteTokenizer, b: ByteTokenizer) -> None:
        self._a, self._b = a, b
        self._ids = max(len(a.token_sizes), len(b.token_sizes))
        self._written = pa.array(
            [
                f"{token_id}{delimiter}"
                for delimiter in ",|;"
                for token_id in range(self._ids)
            ],
            pa.binary(),
        )

    def align_block(
        self, texts: pa.RecordBatch, block_id: int
    ) -> tuple[pa.Table, pa.Table]:
        """Return a table with one row per text and a single-row table with the block's links."""
        word_indices, text_offsets, a_ids, b_ids = self._encode(texts["text"])
        aligned_words = self._align_words(a_ids, b_ids)
        group_bytes, word_offsets = flatten_bytes(
            aligned_words.groups.take(word_indices)
        )
        text_columns = {
            "block": np.full(len(texts), block_id),
            "place": np.arange(len(texts), dtype=np.int32),
            "digest": texts["digest"],
            "copies": texts["copies"],
            **{
                name: _segment_sums(metric[word_indices], text_offsets)
                for name, metric in aligned_words.measures.items()
            },
            "groups": _drop_last_byte(group_bytes, word_offsets[text_offsets]),
        }

        pair_idx, word_offsets = flatten_lists(aligned_words.links.take(word_indices))
        link_keys = np.sort(
            offsets_to_segment_ids(word_offsets[text_offsets]).astype(np.int64)
            << _ID_BITS
            | pair_idx
        )
        run_offsets = find_run_offsets(link_keys)
        text_idx, pair_idx = (
            ids.astype(np.int32)
            for ids in _unpack_id_pairs(link_keys[run_offsets[:-1]])
        )
        weights = np.zeros(len(aligned_words.pairs), np.int64)
        np.add.at(
            weights,
            pair_idx,
            np.diff(run_offsets) * texts["copies"].to_numpy()[text_idx],
        )
        serialized_links = serialize_table(
            pa.table(
                {"place": text_idx, "pair": pair_idx, "uses": np.diff(run_offsets)}
            ),
            "place",
            "pair",
        )
        pair_a_ids, pair_b_ids = (
            ids.astype(np.int32) for ids in _unpack_id_pairs(aligned_words.pairs)
        )
        link_columns = {
            "a_ids": [pair_a_ids],
            "b_ids": [pair_b_ids],
            "weights": [weights],
            "links": [serialized_links],
        }
        return pa.table(text_columns), pa.table(
            {"block": [block_id], "texts": [len(texts)], **link_columns}
        )

    def _encode(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]:
        """Dictionary-encode the texts' words and tokenize each distinct word. Texts that don't round-trip become empty."""
        words, text_offsets = split_on_spaces(texts)
        if len(words) == 0:
            return (
                np.empty(0, np.int32),
                text_offsets,
                *[pa.array([], pa.list_(pa.int32()))] * 2,
            )
        encoded = words.dictionary_encode()
        word_indices = encoded.indices.to_numpy()
        (a_ids, a_round_trips), (b_ids, b_round_trips) = self._a.encode(
            encoded.dictionary
        ), self._b.encode(encoded.dictionary)
        round_trips = a_round_trips & b_round_trips
        if round_trips.all():
            return word_indices, text_offsets, a_ids, b_ids
        has_tokens = _segment_sums(~round_trips[word_indices], text_offsets) == 0
        word_indices = (np.cumsum(round_trips) - 1)[
            word_indices[has_tokens[offsets_to_segment_ids(text_offsets)]]
        ]
        return (
            word_indices,
            lengths_to_offsets(np.diff(text_offsets) * has_tokens),
            a_ids.filter(round_trips),
            b_ids.filter(round_trips),
        )

    def _align_words(self, a_ids: pa.Array, b_ids: pa.Array) -> _AlignedWords:
        (a_tokens, a_list_offsets), (b_tokens, b_list_offsets) = flatten_lists(
            a_ids
        ), flatten_lists(b_ids)
        a_byte_offsets = lengths_to_offsets(self._a.token_sizes[a_tokens])
        b_byte_offsets = lengths_to_offsets(self._b.token_sizes[b_tokens])
        word_offsets = a_byte_offsets[a_list_offsets]
        boundary_counts = np.bincount(np.concatenate([a_byte_offsets, b_byte_offsets]))

        # Each span between consecutive boundaries from either tokenizer overlaps exactly one A token and one B token.
        link_starts = np.flatnonzero(boundary_counts)[:-1]
        a_idx, b_idx = (
            np.searchsorted(offsets, link_starts, "right") - 1
            for offsets in (a_byte_offsets, b_byte_offsets)
        )
        pairs, pair_idx = _factorize_by_frequency(
            a_tokens[a_idx].astype(np.int64) << _ID_BITS | b_tokens[b_idx]
        )
        link_offsets = np.searchsorted(link_starts, word_offsets)

        group_offsets = np.flatnonzero(boundary_counts == 2)
        token_ends = np.concatenate([a_byte_offsets[1:], b_byte_offsets[1:]])
        delimiter_idx = np.repeat([1, 2], [len(a_tokens), len(b_tokens)]) * (
            boundary_counts[token_ends] == 2
        )
        group_order = np.argsort(
            np.searchsorted(group_offsets, token_ends), kind="stable"
        )
        group_bytes, token_offsets = flatten_bytes(
            self._written.take(
                (np.concatenate([a_tokens, b_tokens]) + delimiter_idx * self._ids)[
                    group_order
                ]
            )
        )

        metric_offsets = (
            a_list_offsets,
            b_list_offsets,
            np.searchsorted(group_offsets, word_offsets),
            link_offsets,
        )
        return _AlignedWords(
            dict(zip(METRIC_COLUMNS, map(np.diff, metric_offsets))),
            to_binary_array(
                group_bytes, token_offsets[a_list_offsets + b_list_offsets]
            ),
            to_list_array(pair_idx, link_offsets),
            pairs,
        )


def _unpack_id_pairs(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return packed >> _ID_BITS, packed & (1 << _ID_BITS) - 1


def _factorize_by_frequency(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each value's code. Frequent values get low codes, which compress best."""
    uniques, codes, counts = np.unique(values, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    return uniques[order], np.argsort(order).astype(np.int32)[codes]


def _drop_last_byte(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    lengths = np.diff(offsets)
    trimmed = np.delete(data, offsets[1:][lengths > 0] - 1)
    return to_binary_array(
        trimmed, lengths_to_offsets(np.maximum(lengths - 1, 0))
    ).view(pa.string())
