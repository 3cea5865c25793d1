"""Test suffix arrays and substring deduplication against naive sorting and a dictionary of all windows."""

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratingflow.llm import repeats
from ratingflow.llm.anchors import find_anchor_runs
from ratingflow.llm.arrays import lengths_to_offsets
from ratingflow.llm.suffix_array import compute_lcp_array, sort_suffixes
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    sort_rows,
    random_text,
    with_edge_case_rows,
)

low_cardinality_bytes = st.lists(st.sampled_from([0, 1, 97, 255]), max_size=120).map(
    bytes
)


def brute_force(rows: list[tuple], length: int) -> list[tuple]:
    """Return the document ID, removed byte ranges and remaining bytes for each row."""
    ranked = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_rank, result = {}, []
    for doc_id, rank, data in sorted(ranked, key=lambda row: row[1]):
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_rank.setdefault(data[start : start + length], rank) < rank:
                removed_mask[start : start + length] = b"\1" * length
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        result.append(
            (
                doc_id,
                [run.span() for run in re.finditer(b"\1+", removed_mask)],
                remaining_bytes,
            )
        )
    return sort_rows(result)


@settings(deadline=None)
@given(low_cardinality_bytes, st.integers(1, 130))
def test_suffix_and_lcp_arrays_match_brute_force(data, depth):
    array = np.frombuffer(data, np.uint8)
    suffix_array = sort_suffixes(array, depth)
    prefixes = [(data + bytes(depth))[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(data)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert compute_lcp_array(array, suffix_array, depth).tolist() == expected_lcp


def test_induced_sort_handles_long_single_byte_run():
    assert np.array_equal(
        sort_suffixes(np.ones(5_000_000, np.uint8), 50), np.arange(5_000_000)[::-1]
    )


@settings(deadline=None)
@given(st.lists(low_cardinality_bytes, min_size=1, max_size=4), st.integers(8, 51))
def test_each_window_has_one_anchor_and_equal_windows_share_a_key(parts, length):
    texts = [*parts, b"".join(parts), b"".join(reversed(parts))]
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    runs = find_anchor_runs(np.frombuffer(data, np.uint8), offsets, length)
    keys = [
        (start, key)
        for run_start, run_end, _, key in zip(*runs)
        for start in range(run_start, run_end)
    ]
    assert [start for start, _ in keys] == [
        s for a, b in zip(offsets, offsets[1:]) for s in range(a, b - length + 1)
    ]
    key_by_window = {}
    assert all(
        key_by_window.setdefault(data[start : start + length], key) == key
        for start, key in keys
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    passages = [random_text(rng, word_count) for word_count in (7, 9, 12, 40, 400)]
    texts = [
        " ".join(
            [
                random_text(rng, 5),
                *rng.sample(passages, 2),
                random_text(rng, rng.randrange(3)),
            ]
        )
        for _ in range(60)
    ]
    near_duplicates = [
        passages[-1].replace(rng.choice(passages[-1].split()), "ü") for _ in range(10)
    ]
    boundary_cases = [
        passages[3][:30],
        passages[3][30:60],
        "a" * 49,
        "a" * 50,
        "a" * 70_000,
        "q" * 200,
    ]
    return with_edge_case_rows(
        [*texts, *near_duplicates, *boundary_cases, *[texts[0]] * 30]
    )


@pytest.mark.parametrize(
    ("length", "limits"),
    [(50, {}), (50, {"block_bytes": 20_000, "max_uses": 1}), (13, {})],
)
def test_find_repeats_matches_brute_force_regardless_of_partitioning(
    spark, rows, length, limits, monkeypatch
):
    monkeypatch.setattr(repeats, "_BLOCKS_PER_MERGE", 16)
    result = repeats.find_repeats(documents(spark, rows), length, **limits).collect()
    actual = sort_rows(
        (row.doc_id, [tuple(run) for run in row.removed], bytes(row.kept))
        for row in result
    )
    assert actual == brute_force(rows, length)
    assert_passed_through(result, "kept")


def test_drop_repeats_shuffles_text_once_and_respects_utf8_boundaries(spark):
    shared = random_text(random.Random(5), 20, "abc")
    docs = documents(
        spark,
        [(1, f"é{shared}é"), (2, f"x©{shared}èy"), (3, None), (4, ""), (5, shared)],
    )
    deduplicated_df = repeats.drop_repeats(docs)
    result = deduplicated_df.collect()
    assert sort_rows(row[:2] for row in result) == [
        (1, f"é{shared}é"),
        (2, "xy"),
        (3, None),
        (4, ""),
        (5, ""),
    ]
    assert deduplicated_df.columns == docs.columns
    assert_passed_through(result)
    assert (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )
