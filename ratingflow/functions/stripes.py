"""Aggregate pair moments from one task's stripes, in small batches of businesses.

Most pairs have only one or two co-raters and are filtered out. A ``groupBy`` would buffer all of them until the
last input row and spill to disk.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from ratingflow.functions.correlation import MOMENTS

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAIRINGS_AT_ONCE = 250_000


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten integer ranges into two arrays: each element's range index and its value."""
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - np.cumsum(lengths) + lengths)[range_idx],
    )


def sum_stripes(stripes: pa.Table, min_co_raters: int) -> Iterator[pa.Table]:
    """Yield the moments of each pair ``a <= b`` that is salted or could reach ``min_co_raters``.

    The ``missing`` column is an upper bound on the number of co-raters not included in the moments.
    """
    anchor_counts, is_same_block, salt = (
        stripes[name].to_numpy() for name in ("run", "same", "salt")
    )
    entries = {
        name: pc.list_flatten(stripes[name]).to_numpy()
        for name in stripes.column_names
        if "all_" in name
    }
    items = entries["all_item"]
    stars = entries["all_stars"]
    item_codes = pa.array(items).dictionary_encode().indices.to_numpy()
    sizes = pc.list_value_length(stripes["all_item"]).to_numpy()
    ends = np.cumsum(sizes)

    stripe_idx, anchor_idx = _expand_ranges(ends - sizes, anchor_counts)
    sort_order = np.lexsort((salt[stripe_idx], items[anchor_idx]))
    stripe_idx = stripe_idx[sort_order]
    anchor_idx = anchor_idx[sort_order]
    starts = np.where(
        is_same_block[stripe_idx],
        anchor_idx,
        (ends - sizes + anchor_counts)[stripe_idx],
    )
    lengths = ends[stripe_idx] - starts
    salt = salt[stripe_idx]

    # Anchors are grouped by (business, salt). A group is never split across batches.
    is_group_start = np.concatenate(
        [[True], (np.diff(items[anchor_idx]) != 0) | (np.diff(salt) != 0)]
    )
    group_ids = np.cumsum(is_group_start)
    group_starts = np.flatnonzero(is_group_start)
    batch_starts = group_starts[
        np.unique(
            (np.cumsum(lengths) - lengths)[group_starts] // _PAIRINGS_AT_ONCE,
            return_index=True,
        )[1]
    ]
    for batch_start, batch_end in zip(
        batch_starts, [*batch_starts[1:], len(anchor_idx)]
    ):
        range_idx, right_idx = _expand_ranges(
            starts[batch_start:batch_end], lengths[batch_start:batch_end]
        )
        range_idx += batch_start
        _, pair_ids, co_raters = np.unique(
            group_ids[range_idx] << 32 | item_codes[right_idx],
            return_inverse=True,
            return_counts=True,
        )
        left_idx = anchor_idx[range_idx]
        is_ordered = items[left_idx] < items[right_idx]
        a = np.where(is_ordered, left_idx, right_idx)
        b = np.where(is_ordered, right_idx, left_idx)
        x, y = stars[a], stars[b]
        with np.errstate(all="ignore"):
            sums = [np.bincount(pair_ids, term) for term in (x, y, x * x, y * y, x * y)]

        representative_idx = np.empty_like(co_raters)
        representative_idx[pair_ids] = np.arange(len(pair_ids))
        a = a[representative_idx]
        b = b[representative_idx]
        max_missing = np.zeros_like(co_raters)
        if "all_aside" in entries:
            deferred_counts = entries["all_aside"]
            long_counts = entries["all_long"]
            max_missing += np.minimum.reduce(
                [
                    np.maximum(deferred_counts[a], deferred_counts[b]),
                    long_counts[a],
                    long_counts[b],
                ]
            )
        moments = pa.table(
            [items[a], items[b], max_missing, co_raters, *sums],
            names=["a", "b", "missing", *MOMENTS],
        )
        yield moments.filter(
            (co_raters + max_missing >= min_co_raters)
            | (salt[range_idx[representative_idx]] > 0)
        )
