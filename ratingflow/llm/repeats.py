"""Exact substring deduplication across documents using suffix arrays (Lee et al., 2022).

A corpus-wide suffix array is infeasible and unnecessary: equal windows only need to end up in the same suffix array.

1. Documents are hash-partitioned into blocks. Each block lists its distinct anchors; equal windows have equal anchors.
2. Anchors found in multiple documents are assigned to a group by the position of their first occurrence. The anchors
   of a duplicated passage therefore share a group, and the passage is shuffled as a unit.
3. Blocks send the passages around those anchors to their groups. Text that cannot be a duplicate is not sent.
4. Each group builds a suffix array and an LCP array, and reports windows that also occur under a smaller document ID.
5. To handle skew, a passage with too many copies for one group is split into shorter chunks and, if needed, salted
   across groups. Each of those groups emits one candidate document per distinct window for cross-group comparison.

Hashes are used only for partitioning. Every removal is based on an exact byte comparison.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64
from pyspark.sql.types import StructType

from ratingflow.llm.anchors import (
    MIN_WINDOW,
    SLICE_BYTES,
    AnchorRuns,
    find_anchor_runs,
    hash_substrings,
    hash_uint64,
)
from ratingflow.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    collect_by_key,
    sliding_uint64,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    offsets_to_segment_ids,
    find_run_offsets,
    explode_lists,
)
from ratingflow.llm.frames import (
    MAX_ID,
    compute_num_groups,
    with_row_key,
    text_bytes,
    unpack_rows,
)
from ratingflow.llm.parcels import PAYLOAD_SCHEMA, ShuffleRouter, deserialize_tables
from ratingflow.llm.suffix_array import (
    compute_lcp_array,
    get_suffix_prefixes,
    sort_suffixes,
)

_GROUPS_PER_BLOCK = 8
# Passages are shuffled in chunks of 2**_SEGMENT_BITS segments, or fewer if they have many copies.
_SEGMENT_BYTES = 128
_SEGMENT_BITS = 3
_ROW_OVERHEAD = 64
_BLOCKS_PER_MERGE = 1_024
_FAN_OUT = 256

_PASSAGES_SCHEMA = (
    "group int, is_salted boolean, id long, block int, start long, content binary"
)
_MATCHES_SCHEMA = (
    "meeting long, content array<binary>, id array<long>, block array<int>, "
    "starts array<array<long>>, length array<int>"
)
_SPANS_SCHEMA = "block int, start array<long>, end array<long>"
_RESULT_SCHEMA = (
    "n_bytes long, kept binary, removed array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class _PartitionPlan:
    length: int
    blocks: int
    max_uses: int
    route: ShuffleRouter

    @property
    def groups(self) -> int:
        return self.blocks * _GROUPS_PER_BLOCK


def find_repeats(
    docs: DataFrame,
    length: int = 50,
    whole_characters: bool = False,
    block_bytes: int = 8 << 20,
    max_uses: int = 256,
) -> DataFrame:
    """Find the bytes of ``text`` covered by a ``length``-byte substring that also occurs under a smaller ``doc_id``.

    Returns each row with ``text`` replaced by ``n_bytes``, ``removed`` (maximal duplicate spans, as ``start`` and
    ``end``) and ``kept`` (the remaining bytes, concatenated). Substrings are matched against the original input and
    never cross document boundaries. ``whole_characters`` widens spans to UTF-8 character boundaries. ``block_bytes``
    and ``max_uses`` (the anchor frequency above which skew handling applies) control task size and do not affect the
    result. A text is never split across blocks, so one larger than a block needs about 12 times its size in memory.

    Null text is treated as empty, and nothing is removed from text shorter than ``length``. A null ID sorts last. Rows
    that share an ID, including exact duplicates, are all returned and are not deduplicated against each other. Empty
    input returns an empty result. Other columns pass through; the three output columns are overwritten if present.
    """
    if length < MIN_WINDOW:
        raise ValueError(f"length must be at least {MIN_WINDOW}")
    corpus_bytes = (
        docs.agg(F.sum(F.length(text_bytes()).cast("long") + _ROW_OVERHEAD)).first()[0]
        or 0
    )
    num_blocks = compute_num_groups(docs, corpus_bytes, block_bytes)
    plan = _PartitionPlan(
        length,
        num_blocks,
        max_uses,
        ShuffleRouter(num_blocks, _FAN_OUT, rising=("block", "key")),
    )
    keyed_df = with_row_key(docs).withColumns(
        {
            "row": col("row").dropFields("text"),
            "content": text_bytes("row.text"),
            "address": pmod(xxhash64("key"), lit(plan.blocks)),
        }
    )
    # All three passes over the text reuse the same shuffle.
    blocks = plan.route.meet(keyed_df)

    anchors_df = blocks.applyInArrow(
        lambda block: _list_anchors(block, plan), PAYLOAD_SCHEMA
    )
    shared_df = plan.route.deliver(anchors_df).applyInArrow(
        lambda payloads: _find_shared_anchors(payloads, plan), PAYLOAD_SCHEMA
    )
    passages_df = blocks.cogroup(plan.route.deliver(shared_df)).applyInArrow(
        lambda block, payloads: _extract_passages(block, payloads, plan),
        _PASSAGES_SCHEMA,
    )
    spans_df = _find_repeated_spans(passages_df, plan).select(
        col("block").cast("long").alias("address"), "start", "end"
    )
    deduped_df = blocks.cogroup(plan.route.meet(spans_df)).applyInArrow(
        lambda block, spans: _remove_spans(block, spans, whole_characters),
        StructType([keyed_df.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)]),
    )
    return unpack_rows(deduped_df, "n_bytes", "removed", "kept")


def drop_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, keeping all rows and columns. Null text stays null."""
    row_struct = struct("*").withField("text", col("text").isNotNull()).alias("row")
    deduped_df = find_repeats(
        docs.select("doc_id", "text", row_struct), length, whole_characters=True
    )
    return unpack_rows(
        deduped_df, text=when(col("row.text"), col("kept").cast("string"))
    )


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block deterministically so that byte offsets are stable across passes and task retries."""
    return block.sort_by([("id", "ascending"), ("key", "ascending")])


def _compute_block_runs(
    block: pa.Table, plan: _PartitionPlan
) -> tuple[np.ndarray, AnchorRuns]:
    """Return a block's bytes and anchor runs. A key's high 32 bits are its bucket, so only the low 32 need sending."""
    data, offsets = flatten_bytes(block["content"])
    runs = find_anchor_runs(data, offsets, plan.length)
    return data, runs._replace(key=(runs.key % (plan.blocks << 32)).view(np.int64))


def _list_anchors(block: pa.Table, plan: _PartitionPlan) -> pa.Table:
    """Emit a block's distinct anchors. ``uses`` is negated if multiple documents in the block share the anchor."""
    block = _sort_block(block)
    _, runs = _compute_block_runs(block, plan)
    order = np.argsort(runs.key)
    starts, ends, row_idx, keys = (column[order] for column in runs)
    ids = block["id"].to_numpy()[row_idx]
    key_offsets = find_run_offsets(keys)[:-1]
    counts = np.add.reduceat((ends - starts) // plan.length + 1, key_offsets).astype(
        np.int32
    )
    counts[
        np.minimum.reduceat(ids, key_offsets) != np.maximum.reduceat(ids, key_offsets)
    ] *= -1
    segments = (np.minimum.reduceat(starts, key_offsets) // _SEGMENT_BYTES).astype(
        np.int16
    )
    anchors = {
        "bucket": keys[key_offsets] >> 32,
        "block": pa.repeat(block["address"][0], len(key_offsets)),
        "key": keys[key_offsets].astype(np.int32),
        "stretch": segments,
        "uses": counts,
    }
    return plan.route.send(pa.table(anchors), block["address"][0].as_py())


def _find_shared_anchors(payloads: pa.Table, plan: _PartitionPlan) -> pa.Table:
    """Find anchors that occur in multiple documents and send their group assignments back to each source block."""
    bucket = payloads["address"][0].as_py()
    anchors = deserialize_tables(payloads["parcel"]).sort_by("block")
    _, blocks, keys, segments, counts = (
        column.to_numpy() for column in anchors.columns
    )

    order = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 0xFFFFFFFF
    anchor_offsets = find_run_offsets(keys[order])
    anchor_ids = np.empty(len(keys), np.int32)
    anchor_ids[order] = offsets_to_segment_ids(anchor_offsets)
    total_counts = np.add.reduceat(
        np.abs(counts[order]), anchor_offsets[:-1], dtype=np.int64
    )

    shared_idx = np.flatnonzero(
        (np.diff(anchor_offsets) > 1)[anchor_ids] | (counts < 0)
    )
    first_idx = order[anchor_offsets[anchor_ids[shared_idx]]]
    split_bits = np.ceil(
        np.log2(np.maximum(total_counts[anchor_ids[shared_idx]] / plan.max_uses, 1))
    ).astype(np.int64)
    chunk_bits = np.maximum(_SEGMENT_BITS - split_bits, 0)
    salt_bits = np.maximum(split_bits - _SEGMENT_BITS, 0)
    global_segments = (blocks[first_idx].astype(np.int64) << 16) + segments[first_idx]
    groups = hash_uint64(global_segments >> chunk_bits << chunk_bits) % plan.groups
    assignments = {
        "bucket": blocks[shared_idx],
        "key": bucket << 32 | keys[shared_idx].view(np.uint32).astype(np.int64),
        "group": groups.astype(np.int32),
        "salt_bits": salt_bits.astype(np.int8),
    }
    return plan.route.send(pa.table(assignments), bucket)


def _extract_passages(
    block: pa.Table, payloads: pa.Table, plan: _PartitionPlan
) -> pa.Table:
    """Extract the passages whose windows have a shared anchor, merging adjacent runs routed to the same group."""
    block = _sort_block(block)
    data, runs = _compute_block_runs(block, plan)
    shared = (
        deserialize_tables(payloads["parcel"]).sort_by("key").columns
        if len(payloads)
        else [pa.array([], pa.int64())] * 4
    )
    _, shared_keys, groups, salt_bits = (column.to_numpy() for column in shared)
    shared_keys = np.append(shared_keys, plan.blocks << 32)
    key_idx = np.searchsorted(shared_keys, runs.key)
    is_shared = shared_keys[key_idx] == runs.key
    starts, ends, row_idx, key_idx = (
        column[is_shared] for column in (runs.first, runs.end, runs.row, key_idx)
    )

    num_salts = 1 << salt_bits[key_idx].astype(np.int64)
    salt = (
        hash_uint64(
            block["key"].to_numpy()[row_idx] + starts // SLICE_BYTES + row_idx
        ).view(np.int64)
        % num_salts
    )
    target_groups = ((groups[key_idx] + salt) % plan.groups).astype(np.int32)
    island_ids = np.cumsum(starts != np.roll(ends, 1))
    offsets = find_run_offsets(
        target_groups, num_salts > 1, island_ids, starts // SLICE_BYTES
    )
    first_idx = offsets[:-1]
    content = data.tobytes()
    passage_ends = ends[offsets[1:] - 1] + plan.length - 1
    return pa.table(
        {
            "group": target_groups[first_idx],
            "is_salted": num_salts[first_idx] > 1,
            "id": block["id"].take(row_idx[first_idx]),
            "block": pa.repeat(block["address"][0].cast(pa.int32()), len(first_idx)),
            "start": starts[first_idx],
            "content": pa.array(
                [
                    content[start:end]
                    for start, end in zip(starts[first_idx], passage_ends)
                ],
                pa.binary(),
            ),
        }
    )


def _find_group_matches(group: pa.Table, length: int) -> pa.Table:
    """Return a group's confirmed duplicate spans (null ``content``) and candidate windows for cross-group checks."""
    data, offsets = flatten_bytes(group["content"])
    pos_to_passage = offsets_to_segment_ids(offsets)
    order = sort_suffixes(data, length)
    window_ids = np.cumsum(
        compute_lcp_array(data, order, length) < length, dtype=np.int32
    )
    is_full_window = order + length <= offsets[1:][pos_to_passage[order]]
    order = order[is_full_window]
    window_ids = window_ids[is_full_window]
    passage_idx = pos_to_passage[order]
    ids = group["id"].to_numpy()[passage_idx]
    window_offsets = find_run_offsets(window_ids)
    is_duplicate = ids > np.repeat(
        np.minimum.reduceat(ids, window_offsets[:-1]), np.diff(window_offsets)
    )

    duplicates = np.sort(order[is_duplicate])
    run_offsets = find_run_offsets(duplicates - np.arange(len(duplicates)))
    is_candidate = ~is_duplicate & group["is_salted"].to_numpy()[passage_idx]
    sorted_keys = np.sort(
        window_ids[is_candidate].astype(np.int64) << 32 | order[is_candidate]
    )
    candidates = sorted_keys & 0xFFFFFFFF
    candidate_offsets = find_run_offsets(sorted_keys >> 32, pos_to_passage[candidates])

    def build_matches(
        content: pa.Array,
        positions: np.ndarray,
        row_offsets: np.ndarray,
        lengths: np.ndarray,
    ) -> pa.Table:
        source = group.select(["id", "block"]).take(
            pos_to_passage[positions[row_offsets[:-1]]]
        )
        starts = (
            positions
            + (group["start"].to_numpy() - offsets[:-1])[pos_to_passage[positions]]
        )
        columns = [
            content,
            *source.columns,
            to_list_array(starts, row_offsets),
            lengths.astype(np.int32),
        ]
        return pa.table(columns, names=["content", "id", "block", "starts", "length"])

    windows = to_binary_array(
        get_suffix_prefixes(data, length)[candidates[candidate_offsets[:-1]]],
        np.arange(len(candidate_offsets)),
    )
    null_content = pa.nulls(len(run_offsets) - 1, pa.binary())
    return pa.concat_tables(
        [
            build_matches(
                null_content,
                duplicates[run_offsets[:-1]],
                np.arange(len(run_offsets)),
                np.diff(run_offsets) + length - 1,
            ),
            build_matches(
                windows, candidates, candidate_offsets, np.full(len(windows), length)
            ),
        ]
    )


def _find_repeated_spans(passages_df: DataFrame, plan: _PartitionPlan) -> DataFrame:
    """Return all spans to remove. Candidates are resolved by tree aggregation to avoid skew from frequent windows."""

    def group_by_key(df: DataFrame, key: str) -> GroupedData:
        return df.repartition(plan.blocks, key).groupBy(key)

    def tree_merge(
        df: DataFrame,
        key: str,
        match_fn: Callable[[pa.Table], pa.Table],
        num_sources: int,
    ) -> DataFrame:
        num_branches = -(-num_sources // _BLOCKS_PER_MERGE)
        matches_df = group_by_key(df, key).applyInArrow(
            lambda group: _route_matches(match_fn(group), plan, num_branches),
            _MATCHES_SCHEMA,
        )
        return (
            matches_df
            if num_branches == 1
            else tree_merge(matches_df, "meeting", _merge_matches, num_branches)
        )

    matches_df = tree_merge(
        passages_df,
        "group",
        partial(_find_group_matches, length=plan.length),
        plan.blocks,
    )
    return group_by_key(matches_df, "meeting").applyInArrow(
        lambda meeting: _matches_to_spans(_merge_matches(meeting)), _SPANS_SCHEMA
    )


def _route_matches(
    matches: pa.Table, plan: _PartitionPlan, num_branches: int
) -> pa.Table:
    """Batch matches by merge key, co-locating equal windows within a tree branch. Confirmed spans pass through."""
    blocks = matches["block"].to_numpy().astype(np.int64)
    data, offsets = flatten_bytes(matches["content"].drop_null())
    bucket = blocks.copy()
    hashes = hash_substrings(sliding_uint64(data), offsets[:-1], plan.length)
    bucket[matches["content"].is_valid().to_numpy()] = hashes % plan.blocks
    return collect_by_key(
        matches.append_column(
            "meeting", [bucket * num_branches + blocks % num_branches]
        ),
        "meeting",
    )


def _merge_matches(meeting: pa.Table) -> pa.Table:
    """Mark a candidate as a duplicate (null ``content``) if its window has a smaller ID in this merge group."""
    matches = explode_lists(meeting, "meeting")
    windows = (
        matches["content"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    window_idx = windows.indices.to_numpy()
    ids = matches["id"].to_numpy()
    min_ids = np.full(len(windows.dictionary), MAX_ID)
    np.minimum.at(min_ids, window_idx, ids)
    return matches.set_column(
        0, "content", pc.if_else(ids == min_ids[window_idx], matches["content"], None)
    )


def _matches_to_spans(matches: pa.Table) -> pa.Table:
    confirmed = matches.filter(matches["content"].is_null())
    starts, offsets = flatten_lists(confirmed["starts"])
    blocks, lengths = (
        confirmed[name].to_numpy()[offsets_to_segment_ids(offsets)]
        for name in ("block", "length")
    )
    return collect_by_key(
        pa.table({"block": blocks, "start": starts, "end": starts + lengths}), "block"
    )


def _snap_to_char_boundary(
    data: np.ndarray, positions: np.ndarray, limits: np.ndarray, step: int
) -> np.ndarray:
    for _ in range(3):
        is_continuation = (positions != limits) & (
            data[np.minimum(positions, len(data) - 1)] & 0xC0 == 0x80
        )
        positions = positions + step * is_continuation
    return positions


def _remove_spans(block: pa.Table, spans: pa.Table, whole_characters: bool) -> pa.Table:
    block = _sort_block(block)
    spans = explode_lists(spans, "address").sort_by("start")
    data, offsets = flatten_bytes(block["content"])
    starts = spans["start"].to_numpy()
    ends = np.maximum.accumulate(spans["end"].to_numpy())
    row_idx = np.searchsorted(offsets, starts, side="right") - 1
    if whole_characters:
        starts = _snap_to_char_boundary(data, starts, offsets[row_idx], -1)
        ends = _snap_to_char_boundary(data, ends, offsets[row_idx + 1], 1)
    run_offsets = find_run_offsets(row_idx, np.cumsum(starts > np.roll(ends, 1)))
    starts = starts[run_offsets[:-1]]
    ends = ends[run_offsets[1:] - 1]
    doc_starts = offsets[row_idx[run_offsets[:-1]]]

    interval_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths)
    span_offsets = np.searchsorted(starts, offsets)
    removed = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.table(
        {
            "row": block["row"],
            "n_bytes": np.diff(offsets),
            "kept": to_binary_array(
                data[keep_mask],
                offsets - lengths_to_offsets(ends - starts)[span_offsets],
            ),
            "removed": to_list_array(removed, span_offsets),
        }
    )
