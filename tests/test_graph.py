"""Tests for connected components, k-cores and Jaccard overlap on adversarial graphs."""

import random
from collections import defaultdict
from itertools import combinations, pairwise
from pathlib import Path

import pytest

from ratingflow.operators.graph import connected_components, compute_k_core
from ratingflow.operators.matrix import RatingMatrix
from ratingflow.operators.overlap import find_overlapping_businesses
from ratingflow.sources.scratch import create_scratch_folder, scratch_scope
from tests.support import create_df, collect_sorted


def test_connected_components_of_long_chain_star_and_single_edge(spark):
    chain = random.Random(1).sample(range(400), 400)
    edges = [
        *pairwise(chain),
        *[(1_000, leaf) for leaf in range(1_001, 1_200)],
        (2_000, 2_001),
    ]
    symmetric_edges = create_df(
        spark, edges + [(b, a) for a, b in edges], "item bigint, neighbour bigint"
    )
    items_by_component = defaultdict(list)
    for item, component in collect_sorted(connected_components(symmetric_edges)):
        items_by_component[component].append(item)
    assert sorted(items_by_component.values()) == [
        list(range(400)),
        list(range(1_000, 1_200)),
        [2_000, 2_001],
    ]


def test_k_core_runs_thirty_iterations_without_keeping_intermediate_tables(spark):
    core_rows = [
        (user, business, 4.0) for user in ("u0", "v") for business in ("a", "b0")
    ]
    chain_rows = [
        (f"u{i}", f"b{i - offset}", 1.0) for i in range(1, 30) for offset in (0, 1)
    ]
    matrix = RatingMatrix.of(
        create_df(spark, core_rows + chain_rows + chain_rows, "ratings")
    )
    with scratch_scope(spark):
        assert collect_sorted(compute_k_core(matrix, min_degree=2)) == sorted(
            (*row, 2, 2) for row in core_rows
        )
        # Only the final iteration's table and the user and business degree tables remain.
        assert (
            len(
                list(
                    Path(
                        create_scratch_folder(spark).removeprefix("file:")
                    ).parent.glob("*/rows")
                )
            )
            == 3
        )


@pytest.mark.parametrize("min_jaccard", [0.3, 0.5])
def test_jaccard_overlaps_match_brute_force(cramped, min_jaccard):
    rng = random.Random(6)
    raters = {
        f"b{n:02}": {0, *rng.sample(range(1, 26), rng.randint(6, 22))}
        for n in range(60)
    }
    raters["twin"] = raters["b01"]
    rows = [
        (f"u{user}", business, 3.0)
        for business, users in raters.items()
        for user in users
    ]
    ratings = create_df(
        cramped,
        [*rows, *rows[:50], (None, "b01", 3.0), ("u99", "b01", None)],
        "ratings",
    )
    eligible = sorted(
        business for business, users in raters.items() if len(users) >= 10
    )
    pairs = [
        (a, b, len(raters[a] & raters[b]), len(raters[a] | raters[b]))
        for a, b in combinations(eligible, 2)
    ]
    expected = [
        (a, b, intersection, intersection / union)
        for a, b, intersection, union in pairs
        if intersection / union >= min_jaccard
    ]
    assert 0 < len(expected) < len(pairs)
    assert (
        collect_sorted(
            find_overlapping_businesses(RatingMatrix.of(ratings), min_jaccard)
        )
        == expected
    )
