"""Minimax contiguous sharding: partition ordered, indivisible groups to minimize the size of the largest shard.

Spark sorts the rows and computes running totals of their sizes. The minimum feasible capacity is then found by
binary search with a greedy feasibility check. Each check needs only the groups that span its cut points, which Spark
looks up in a table sorted by offset. Driver memory grows with the number of shards, not with the size of the table.
No Python code runs on the executors.

A group larger than the capacity gets a dedicated shard, which cannot be made any smaller. The search then runs over
all the ranges around such groups at once, so a single skewed group does not determine the size of the other shards.
"""

from bisect import bisect_left
from collections.abc import Callable
from itertools import pairwise
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    zeroifnull,
)

from ratingflow.llm.frames import packed, unpack_rows
from ratingflow.operators.ordering import add_running_totals, top_per_group
from ratingflow.sources.scratch import materialize

_Result = TypeVar("_Result")
_CACHED_LOOKUPS_PER_SHARD = 8
_GROUPS_PER_CELL = 1_024


def assign_shards(
    df: DataFrame,
    shards: int,
    group: Column,
    size: Column,
    order: Column,
    nearby_groups: int = 128,
) -> DataFrame:
    """Add ``shard`` (0-based) and ``slot``, the row's consecutive index within its shard.

    Rows are sorted by ``group`` and then ``order``, and a group is never split across shards. Using a hash as
    ``group`` shuffles the corpus; using a date or source preserves that order. The size of the largest shard is
    minimized, as is that of the largest multi-group shard. Within that limit, each cut point is as close as possible
    to an even split of its range; only a short range next to an oversized group produces a small shard. Each cut point
    lookup prefetches the closest ``nearby_groups`` groups, which saves later lookups and does not affect the result.

    Null is treated as a regular group and sorts first. A size that is null or below 1 is treated as 1. Tied and
    duplicate rows each get a distinct slot. Trailing shards are empty only if there are fewer groups than shards, and
    empty input gives an empty result. Very long texts need no special handling. Other columns pass through; existing
    ``shard`` and ``slot`` columns are overwritten.
    """
    if shards < 1 or nearby_groups < 1:
        raise ValueError("shards and nearby_groups must be positive")
    size = greatest(size.cast("long"), lit(1))
    keyed_df = materialize(
        packed(
            df, group=group, order=order, size=size, stamp=monotonically_increasing_id()
        )
    )
    offsets_df = materialize(
        add_running_totals(
            keyed_df, [], ["group", "order", "stamp"], end=col("size"), position=lit(1)
        )
    )
    boundaries = _Boundaries(offsets_df, shards, nearby_groups)
    sharded_df = _assign_shards_by_cuts(
        offsets_df,
        _compute_balanced_cuts(
            boundaries, shards, _find_min_capacity(boundaries, shards)
        ),
    )
    shard_starts = sharded_df.groupBy("shard").agg(
        F.min("position").alias("first_position")
    )
    slot = col("position") - col("first_position")
    return unpack_rows(
        sharded_df.join(broadcast(shard_starts), "shard"), "shard", slot=slot
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one new Parquet partition ``shard=N`` per shard. Reading its files in name order gives rows in slot order.

    All columns are written unchanged, including nulls. No directory is created for an empty shard.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


class _Boundaries:
    """An index of group start and end offsets, stored in Spark and bucketed into equal-width offset cells.

    Attributes:
        total: The total size of all rows.
        largest: The start and end offsets of the ``shards`` largest groups, sorted by offset.
    """

    def __init__(self, offsets_df: DataFrame, shards: int, nearby_groups: int) -> None:
        range_aggs = [
            F.min(col("end") - col("size")).alias("start"),
            F.max("end").alias("end"),
        ]
        groups = materialize(offsets_df.groupBy("group").agg(*range_aggs).drop("group"))
        num_groups, self.total = groups.agg(
            F.count("*"), zeroifnull(F.max("end"))
        ).first()
        self.largest = sorted(
            map(tuple, groups.orderBy(col("start") - col("end"), "start").take(shards))
        )
        self._cell_size = max(
            1, self.total * _GROUPS_PER_CELL // max(num_groups, _GROUPS_PER_CELL)
        )
        cell = explode(_cells_between("start", "end", self._cell_size))
        self._cells = materialize(
            groups.withColumn("cell", cell).orderBy("cell", "end")
        )
        self._nearby_groups = nearby_groups
        self._remembered_groups = _CACHED_LOOKUPS_PER_SHARD * shards * nearby_groups
        self._known = self.largest
        self._used: set[tuple[int, int]] = set()
        self._missed: set[int] = set()

    def stretches(self, capacity: int) -> tuple[list[tuple[int, int]], int]:
        """Return the offset ranges not covered by groups larger than ``capacity``, and the number of such groups."""
        oversized = [
            (start, end) for start, end in self.largest if end - start > capacity
        ]
        gaps = (
            (low, high)
            for (_, low), (high, _) in pairwise(
                [(0, 0), *oversized, (self.total, self.total)]
            )
        )
        return [(low, high) for low, high in gaps if low < high], len(oversized)

    def around(self, offset: int) -> tuple[int, int]:
        """Return the nearest boundaries at or before and at or after ``offset``, or an estimate on a cache miss."""
        offset = min(max(offset, 0), self.total)
        if offset in (0, self.total):
            return offset, offset
        index = bisect_left(self._known, (offset,))
        start, end = self._known[index - 1] if index else (0, 0)
        if end < offset:
            self._missed.add(offset)
            return offset, offset
        self._used.add((start, end))
        return end if end == offset else start, end

    def settle(self, compute: Callable[[], _Result]) -> _Result:
        """Rerun ``compute``, fetching missing groups until there are no cache misses, and return its exact result."""
        while True:
            self._used, self._missed = set(), set()
            result = compute()
            if not self._missed:
                return result
            retained = (
                self._used
                if len(self._known) > self._remembered_groups
                else self._known
            )
            self._known = sorted(
                {
                    *self.largest,
                    *retained,
                    *map(tuple, self._groups_near(sorted(self._missed)).collect()),
                }
            )

    def _groups_near(self, offsets: list[int]) -> DataFrame:
        """Return the group spanning each offset and its nearest neighbors in that cell. Only those cells are read."""
        probes = self._cells.sparkSession.range(0, 1, numPartitions=1).select(
            explode(lit(offsets)).alias("offset")
        )
        probes = probes.withColumn("cell", _cell_before("offset", self._cell_size))
        candidates = self._cells.filter(
            col("cell").isin({(offset - 1) // self._cell_size for offset in offsets})
        )
        distance = greatest(
            col("start") + 1 - col("offset"), col("offset") - col("end")
        )
        nearest = top_per_group(
            candidates.join(broadcast(probes), "cell"),
            ["offset"],
            [distance],
            self._nearby_groups,
        )
        return nearest.select("start", "end")


def _cell_before(offset_col: str, cell_size: int) -> Column:
    return expr(f"(`{offset_col}` - 1) div {cell_size}")


def _cells_between(low_col: str, high_col: str, cell_size: int) -> Column:
    return sequence(
        expr(f"`{low_col}` div {cell_size}"), _cell_before(high_col, cell_size)
    )


def _count_required_shards(
    boundaries: _Boundaries, low: int, high: int, capacity: int
) -> int:
    """Count the shards needed when each is filled greedily and every oversized group gets a dedicated shard."""
    num_required = 0
    while low < high:
        before, after = boundaries.around(min(low + capacity, high))
        low = before if before > low else after
        num_required = num_required + 1
    return num_required


def _find_min_capacity(boundaries: _Boundaries, shards: int) -> int:
    def is_feasible_with_splitting(capacity: int) -> bool:
        ranges, num_oversized = boundaries.stretches(capacity)
        return (
            num_oversized + sum(-((low - high) // capacity) for low, high in ranges)
            <= shards
        )

    def is_feasible(capacity: int) -> bool:
        return (
            boundaries.settle(
                lambda: _count_required_shards(
                    boundaries, 0, boundaries.total, capacity
                )
            )
            <= shards
        )

    lower_bound = 1 + bisect_left(
        range(1, boundaries.total), True, key=is_feasible_with_splitting
    )
    # Keeping groups intact leaves less than one group's worth of unused capacity per shard.
    max_slack = max(
        (
            end - start
            for start, end in boundaries.largest
            if end - start <= lower_bound
        ),
        default=0,
    )
    return lower_bound + bisect_left(
        range(lower_bound, lower_bound + max_slack), True, key=is_feasible
    )


def _compute_balanced_cuts(
    boundaries: _Boundaries, shards: int, capacity: int
) -> list[int]:
    """Return ``shards + 1`` cut points, allocating spare shards to the ranges with the largest average shard size."""
    ranges, num_oversized = boundaries.stretches(capacity)
    shard_counts = boundaries.settle(
        lambda: {
            bounds: _count_required_shards(boundaries, *bounds, capacity)
            for bounds in ranges
        }
    )
    for _ in range(
        shards - num_oversized - sum(shard_counts.values()) if shard_counts else 0
    ):
        shard_counts[
            max(
                shard_counts,
                key=lambda bounds: (bounds[1] - bounds[0]) / shard_counts[bounds],
            )
        ] += 1

    def split_ranges() -> set[int]:
        return {
            cut
            for bounds, count in shard_counts.items()
            for cut in _compute_even_cuts(boundaries, *bounds, count, capacity)
        }

    def find_largest_shard_split() -> int | None:
        for low, high in sorted(
            pairwise(sorted(cuts)), key=lambda bounds: bounds[0] - bounds[1]
        ):
            if interior_cuts := [
                cut for cut in boundaries.around((low + high) // 2) if low < cut < high
            ]:
                return min(interior_cuts, key=lambda cut: abs(2 * cut - low - high))
        return None

    oversized_edges = (
        edge
        for start, end in boundaries.largest
        if end - start > capacity
        for edge in (start, end)
    )
    cuts = {0, *oversized_edges, *boundaries.settle(split_ranges)}
    # A range with only a few large groups may not be able to use all of its allocated shards.
    while (
        len(cuts) <= shards
        and (cut := boundaries.settle(find_largest_shard_split)) is not None
    ):
        cuts.add(cut)
    return sorted(cuts) + [boundaries.total] * (shards + 1 - len(cuts))


def _compute_even_cuts(
    boundaries: _Boundaries, low: int, high: int, shards: int, capacity: int
) -> list[int]:
    """Split a range evenly, with cuts at most ``capacity`` apart. Greedy packing would underfill the last shards."""
    earliest_cuts = [high]
    for _ in range(shards - 1):
        earliest_cuts.append(
            boundaries.around(max(earliest_cuts[-1] - capacity, low))[1]
        )
    cuts = [low]
    for remaining_shards in range(shards, 0, -1):
        start = cuts[-1]
        target = start - (start - high) // remaining_shards
        feasible_cuts = [
            cut for cut in boundaries.around(target) if start < cut <= start + capacity
        ]
        nearest = min(feasible_cuts, key=lambda cut: abs(cut - target), default=start)
        cuts.append(max(nearest, earliest_cuts[remaining_shards - 1]))
    return cuts


def _assign_shards_by_cuts(offsets_df: DataFrame, cuts: list[int]) -> DataFrame:
    """Add ``shard``. Bucketing offsets into equal-width cells, one per shard, makes this a small equi-join."""
    cell_size = cuts[-1] // len(cuts) + 1
    shard_ranges = arrays_zip(lit(cuts[:-1]).alias("low"), lit(cuts[1:]).alias("high"))
    shard_cells = (
        offsets_df.sparkSession.range(1)
        .select(posexplode(shard_ranges).alias("shard", "limits"))
        .select("shard", "limits.*")
        .filter("low < high")
        .withColumn("cell", explode(_cells_between("low", "high", cell_size)))
    )
    bucketed_df = offsets_df.withColumn("cell", _cell_before("end", cell_size))
    return bucketed_df.join(broadcast(shard_cells), "cell").filter(
        col("end").between(col("low") + 1, col("high"))
    )
