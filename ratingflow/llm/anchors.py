"""Content-defined anchors: a sparse sample of substrings, chosen so that identical windows share the same anchor.

For each window of ``length`` bytes, the mod-minimizer scheme (Groot Koerkamp and Pibiri, 2024) selects a substring
slightly longer than half the window. The selection depends only on the window's bytes, and adjacent windows usually
select the same substring: with 50-byte windows, the anchor changes about once every 15 bytes.
"""

from typing import NamedTuple

import numpy as np

from ratingflow.llm.arrays import sliding_uint64, find_run_offsets

MIN_WINDOW = 8
# Runs never cross a multiple of this size, which also keeps the working arrays in the CPU cache.
SLICE_BYTES = 1 << 15

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class AnchorRuns(NamedTuple):
    """Runs of windows that start in ``[first, end)``, belong to text ``row`` and share the anchor hash ``key``."""

    first: np.ndarray
    end: np.ndarray
    row: np.ndarray
    key: np.ndarray


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each 64-bit integer."""
    mixed = values.astype(np.uint64, copy=False) * _HASH_MULTIPLIER
    mixed = (mixed ^ mixed >> 29) * _HASH_MULTIPLIER
    return mixed ^ mixed >> 32


def hash_substrings(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash substrings of at least eight bytes. ``words`` is the ``sliding_uint64`` view of their text."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes = hash_uint64(hashes ^ words[starts + offset])
    return hashes


def find_anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> AnchorRuns:
    """Return the anchor runs covering every window of every text, ordered by position."""
    num_windows = len(data) - length + 1
    empty = np.empty(0, np.int64)
    slice_runs = [AnchorRuns(empty, empty, empty, empty.view(np.uint64))]
    for start in range(0, num_windows, SLICE_BYTES):
        slice_runs.append(
            _find_runs_in_slice(
                data, offsets, length, start, min(start + SLICE_BYTES, num_windows)
            )
        )
    return AnchorRuns(*map(np.concatenate, zip(*slice_runs)))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _find_runs_in_slice(
    data: np.ndarray, offsets: np.ndarray, length: int, start: int, stop: int
) -> AnchorRuns:
    num_candidates = (length - 6) // 2
    anchor_bytes = length - num_candidates + 1
    seed_bytes = anchor_bytes - num_candidates

    words = sliding_uint64(data[start : stop + length - 1]).astype(np.uint64)
    positions = np.arange(len(words))
    ranked_seeds = (
        (words >> 64 - 8 * seed_bytes) * _HASH_MULTIPLIER & ~_LOW_32_BITS_MASK
    ) | positions.view(np.uint64)
    seed_pos = (
        _sliding_minimum(ranked_seeds, 2 * num_candidates)[: stop - start]
        & _LOW_32_BITS_MASK
    ).view(np.int64)
    anchor_pos = seed_pos - num_candidates * (
        seed_pos - positions[: stop - start] >= num_candidates
    )

    is_run_start = np.ones(stop - start, bool)
    is_run_start[1:] = anchor_pos[1:] != anchor_pos[:-1]
    is_run_start[offsets[slice(*np.searchsorted(offsets, [start, stop]))] - start] = (
        True
    )
    run_starts = np.flatnonzero(is_run_start)
    keys = hash_substrings(words, anchor_pos[run_starts], anchor_bytes)

    # Periodic text selects the same substring repeatedly, so merge consecutive runs with the same key.
    rows = np.searchsorted(offsets, run_starts + start, side="right") - 1
    first_idx = find_run_offsets(keys, rows)[:-1]
    run_starts = run_starts[first_idx] + start
    rows = rows[first_idx]
    keys = keys[first_idx]
    run_ends = np.minimum(
        np.append(run_starts[1:], stop), offsets[rows + 1] - length + 1
    )
    is_nonempty = run_starts < run_ends
    return AnchorRuns(
        run_starts[is_nonempty],
        run_ends[is_nonempty],
        rows[is_nonempty],
        keys[is_nonempty],
    )
