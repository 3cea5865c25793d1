"""Depth-limited two-stage suffix sorting (Itoh and Tanaka, 1999) of the bytes in a single task.

Suffixes are compared on their first ``depth`` bytes, treating the data as zero-padded. This is sufficient to find
repeats of that length, and it prevents long repeats from making the sort quadratic.
"""

from itertools import pairwise

import numpy as np

from ratingflow.llm.arrays import lengths_to_offsets, find_run_offsets

_COMPARISON_BATCH_SIZE = 1 << 15


def get_suffix_prefixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the first ``depth`` bytes of every suffix as overlapping views."""
    return np.ndarray(
        len(data),
        f"S{depth}",
        np.concatenate([data, np.zeros(depth, np.uint8)]),
        strides=(1,),
    )


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array: the start offset of every suffix, in ascending lexicographic order.

    Only S-type suffixes, which are smaller than their successor, are sorted by comparison. Every other suffix sorts
    after its successor, so one scan over the first-byte buckets visits the successors in order and induces the order
    of the remaining suffixes.
    """
    if len(data) == 0:
        return np.empty(0, np.int64)
    run_offsets = find_run_offsets(data)
    run_bytes = data[run_offsets[:-1]]
    is_s_type = np.repeat(
        np.append(run_bytes[:-1] < run_bytes[1:], False), np.diff(run_offsets)
    )
    s_suffixes = np.flatnonzero(is_s_type)
    s_suffixes = s_suffixes[
        np.argsort(get_suffix_prefixes(data, depth)[s_suffixes], kind="stable")
    ]
    bucket_offsets = np.searchsorted(data[s_suffixes], np.arange(257))

    sorted_chunks: list[np.ndarray] = []
    induced_buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced_buckets[data[-1]].append(np.array([len(data) - 1]))

    def emit_and_induce(suffixes: np.ndarray, byte: int) -> None:
        sorted_chunks.append(suffixes)
        induced = suffixes[suffixes > 0] - 1
        induced = induced[data[induced] > byte]
        induced = induced[np.argsort(data[induced], kind="stable")]
        for start, end in pairwise(find_run_offsets(data[induced]).tolist()):
            induced_buckets[data[induced[start]]].append(induced[start:end])

    run_length_by_end = np.zeros(len(data), np.int32)
    run_length_by_end[run_offsets[1:] - 1] = np.diff(run_offsets)
    for byte in np.flatnonzero(np.bincount(run_bytes)).tolist():
        # Within a bucket, induced suffixes come before S-type suffixes.
        if induced_buckets[byte]:
            run_ends = np.concatenate(induced_buckets[byte])
            emit_and_induce(_expand_runs(run_ends, run_length_by_end[run_ends]), byte)
        emit_and_induce(
            s_suffixes[bucket_offsets[byte] : bucket_offsets[byte + 1]], byte
        )
    return np.concatenate(sorted_chunks)


def _expand_runs(run_ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Induce all suffixes within one bucket at once: the run ends first, then the preceding positions, and so on."""
    distance_from_end = np.arange(lengths.sum()) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )
    return (np.repeat(run_ends, lengths) - distance_from_end)[
        np.argsort(distance_from_end, kind="stable")
    ]


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix length of each sorted suffix and its predecessor, capped at ``depth``."""
    prefixes = get_suffix_prefixes(data, depth + 1)
    lcp = np.zeros(len(suffix_array), np.int32)
    for batch_start in range(1, len(suffix_array), _COMPARISON_BATCH_SIZE):
        batch = (
            prefixes[
                suffix_array[batch_start - 1 : batch_start + _COMPARISON_BATCH_SIZE]
            ]
            .view(np.uint8)
            .reshape(-1, depth + 1)
        )
        is_mismatch = batch[1:] != batch[:-1]
        is_mismatch[:, depth] = True
        lcp[batch_start : batch_start + _COMPARISON_BATCH_SIZE] = is_mismatch.argmax(
            axis=1
        )
    return lcp
