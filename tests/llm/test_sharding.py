"""Test sharding against a dynamic programming solution over all contiguous partitions."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from ratingflow.llm import sharding
from ratingflow.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import assert_passed_through, documents, sort_rows

SCHEMA = "doc_id bigint, name int, size bigint"


def optimal_max_shard_size(sizes: list[int], shards: int) -> int:
    offsets = [0, *accumulate(sizes)]
    best = offsets
    for _ in range(shards - 1):
        best = [
            min(max(best[cut], end - offsets[cut]) for cut in range(stop + 1))
            for stop, end in enumerate(offsets)
        ]
    return best[-1]


def min_shard_count(sizes: list[int], capacity: int) -> float:
    count, remaining = 0, 0
    for size in sizes:
        count, remaining = (
            (count, remaining - size)
            if size <= remaining
            else (count + 1, capacity - size)
        )
    return count if max(sizes) <= capacity else float("inf")


def shard(spark, rows, shards):
    return assign_shards(
        documents(spark, rows, SCHEMA),
        shards,
        col("name"),
        col("size"),
        col("doc_id"),
        8,
    )


@pytest.mark.parametrize("hot_rows", [0, 150])
def test_minimises_max_shard_size_without_splitting_or_reordering_groups(
    spark, hot_rows
):
    rng = random.Random(hot_rows)
    rows = [
        (doc_id, rng.randrange(200), int(rng.paretovariate(1.5) * 50))
        for doc_id in range(300)
    ]
    rows += [(7, 120, 60)] * hot_rows + [
        (None, None, 5),
        (None, None, None),
        (1, 3, 0),
        (1, 3, -4),
    ]
    result = sorted(
        shard(spark, rows, 7).collect(), key=lambda row: (row.shard, row.slot)
    )

    assert sort_rows(row[:3] for row in result) == sort_rows(rows)
    assert [(row.name, row.doc_id) for row in result] == sort_rows(
        (name, doc_id) for doc_id, name, _ in rows
    )
    group_sizes = Counter()
    shard_sizes = Counter()
    shards_by_group = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for row in result:
        group_sizes[row.name] += max(row.size or 0, 1)
        shard_sizes[row.shard] += max(row.size or 0, 1)
        shards_by_group[row.name].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
    assert max(shard_sizes.values()) == optimal_max_shard_size(
        list(group_sizes.values()), 7
    )
    assert list(shard_sizes) == list(range(7))
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert_passed_through(result, "shard")


@pytest.mark.parametrize("huge_size", [1_000, 10**7])
def test_search_collects_only_groups_near_cut_points(spark, monkeypatch, huge_size):
    size = when(col("id") == 7_000, huge_size).otherwise(
        pmod(xxhash64("id"), lit(900)) + 1
    )
    df = spark.range(50_000).withColumn("size", size)
    collected_counts = []
    original_collect = type(df).collect

    def collect_and_count(self):
        rows = original_collect(self)
        collected_counts.append(len(rows))
        return rows

    with monkeypatch.context() as patch:
        patch.setattr(type(df), "collect", collect_and_count)
        sharded_df = assign_shards(
            df, 5, col("id"), col("size"), col("id"), nearby_groups=16
        )
    assert max(collected_counts) <= 2 * 5 * 16 and sum(collected_counts) < 1_000

    sizes = [row.size for row in df.collect()]
    max_shard_size = max(
        shard_size
        for _, shard_size in sharded_df.groupBy("shard").sum("size").collect()
    )
    assert (
        min_shard_count(sizes, max_shard_size)
        <= 5
        < min_shard_count(sizes, max_shard_size - 1)
    )


def get_shard_sizes(sharded_df) -> list[int]:
    return [
        shard_size
        for _, shard_size in sorted(sharded_df.groupBy("shard").sum("size").collect())
    ]


@pytest.mark.parametrize("hot_place", [0, 1_000, 1_800, 1_999])
def test_other_shards_stay_balanced_when_one_group_holds_a_third_of_the_bytes(
    spark, hot_place
):
    size = when(col("id") == hot_place, 50_000).otherwise(
        pmod(xxhash64("id"), lit(99)) + 1
    )
    df = spark.range(2_000).withColumn("size", size)
    *other_sizes, max_size = sorted(
        get_shard_sizes(assign_shards(df, 40, col("id"), col("size"), col("id")))
    )
    assert (len(other_sizes), max_size) == (39, 50_000)
    assert (
        0.9 * sum(other_sizes) / 39
        <= other_sizes[0]
        <= other_sizes[-1]
        <= 1.1 * sum(other_sizes) / 39
    )


class InMemoryBoundaries(sharding._Boundaries):
    """Group boundaries precomputed in memory from a list of sizes."""

    def __init__(self, sizes: list[int], shards: int) -> None:
        self._known = list(pairwise([0, *accumulate(sizes)]))
        self.total = sum(sizes)
        self.largest = sorted(
            sorted(self._known, key=lambda span: span[0] - span[1])[:shards]
        )


@settings(deadline=None, max_examples=1_000)
@given(
    st.lists(st.integers(1, 6) | st.integers(1, 60), min_size=1, max_size=10),
    st.integers(1, 8),
)
def test_balanced_cuts_minimise_largest_shard_then_largest_multi_group_shard(
    sizes, shards
):
    boundaries = InMemoryBoundaries(sizes, shards)
    offsets = [0, *accumulate(sizes)]
    cuts = sharding._compute_balanced_cuts(
        boundaries, shards, sharding._find_min_capacity(boundaries, shards)
    )

    def get_max_shard_sizes(inner_cuts) -> tuple[int, int]:
        all_spans = list(pairwise([0, *inner_cuts, offsets[-1]]))
        multi_group_spans = [
            span for span in all_spans if span not in pairwise(offsets)
        ]
        return tuple(
            max((end - start for start, end in spans), default=0)
            for spans in (all_spans, multi_group_spans)
        )

    used_shards = min(shards, len(sizes))
    assert (
        len(cuts) == shards + 1
        and len(set(cuts)) == used_shards + 1
        and set(cuts) <= set(offsets)
    )
    assert get_max_shard_sizes(cuts[1:-1]) == min(
        map(get_max_shard_sizes, combinations(offsets[1:-1], used_shards - 1))
    )


def test_writes_first_shards_in_slot_order_when_fewer_groups_than_shards(
    spark, tmp_path
):
    write_shards(
        shard(spark, [(3, 1, 2**40), (2, 1, 1), (1, 2, 9)], 5), str(tmp_path / "shards")
    )
    doc_ids_by_shard = {
        shard_dir.name: [
            doc_id
            for part in sorted(shard_dir.glob("part-*"))
            for doc_id in pq.read_table(part)[0].to_pylist()
        ]
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    }
    assert doc_ids_by_shard == {"shard=0": [2, 3], "shard=1": [1]}
