"""Tests for tables too large to broadcast: lists are not shuffled once per pair, and results are unchanged."""

import random

import pytest
from ratingflow.operators import districts
from ratingflow.operators.factors import FactorModel
from ratingflow.operators.joins import balanced_lookup
from ratingflow.operators.matrix import RatingMatrix
from ratingflow.operators.pairs import compute_supported_pairs
from ratingflow.operators.similarity import common_raters
from ratingflow.settings import Factorisation
from ratingflow.sources.scratch import SHUFFLE_CLEANUP_SETTING, transient_shuffles
from ratingflow.sources.tables import read_table
from tests.awkward_tables import write_tables
from tests.support import create_df, timestamp_at_hour, collect_sorted
from tests.test_updates import events
from tests.traffic import ShuffleProfiler

USERS, BUSINESSES, HISTORY = 60, 60, 45
RATINGS = USERS * HISTORY
UNRATED = USERS * (BUSINESSES - HISTORY)
PAIRS = BUSINESSES * (BUSINESSES - 1) // 2


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    """Write a dense synthetic dataset in which each user rates most businesses and has requests for the rest."""
    rng, ratings, requests = random.Random(11), [], []
    for user in range(USERS):
        for position, business in enumerate(rng.sample(range(BUSINESSES), BUSINESSES)):
            rating = (
                f"u{user}",
                f"b{business}",
                float(rng.randint(1, 3) + 2 * (user % 2 == business % 2)),
            )
            if position < HISTORY:
                ratings.append(rating)
            else:
                requests.append((len(requests), *rating, None))
    return write_tables(
        tmp_path_factory.mktemp("town"), {"ratings": ratings, "requests": requests}
    )


def test_overlapping_contexts_restore_shuffle_cleanup_setting(spark):
    session = spark.newSession()
    first = transient_shuffles(session)
    second = transient_shuffles(session)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert session.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
    assert session.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None


@pytest.fixture(scope="module")
def swept(spark, tmp_path_factory):
    """Write synthetic ratings in disjoint clusters, plus 7,200 insert, update and delete events within one week."""
    rng = random.Random(12)
    cells = [
        (f"u{user}", f"b{user // 15}-{business}")
        for user in range(3_000)
        for business in range(5)
    ]
    ratings = [
        (*cell, float(rng.randint(1, 5))) for cell in cells if rng.random() < 0.85
    ]
    changes = [
        (*cell, rng.choice([None, 1.5, 2.5, 3.5, 4.5]))
        for cell in rng.sample(cells, 7_200)
    ]
    event_rows = [
        (
            n,
            *row,
            "rate" if row[2] else "withdraw",
            timestamp_at_hour(n / 60),
            timestamp_at_hour(n / 60),
        )
        for n, row in enumerate(changes)
    ]
    requests = [(n, *cell, None, None) for n, cell in enumerate(cells[::20])]
    tables = {"ratings": ratings, "rating_events": event_rows, "requests": requests}
    return write_tables(tmp_path_factory.mktemp("villages"), tables)


def test_lookup_without_hot_keys_uses_single_plain_join(large):
    left_df = large.range(5_000).toDF("key")
    lookup_df = large.range(100).selectExpr("id AS key", "-id AS value")
    profiler = ShuffleProfiler(balanced_lookup, left_df, lookup_df, ["key"], "left")
    assert (profiler.result.num_rows, profiler.result["value"].null_count) == (
        5_000,
        4_900,
    )
    assert sorted(sorted(shuffle.columns) for shuffle in profiler.shuffles) == [
        ["key"],
        ["key", "value"],
    ]


def test_detects_hot_key_among_millions_of_rows(large):
    skewed_df = large.range(0, 4_000_000, numPartitions=8).selectExpr(
        "if(id % 8 > 0, 0, id) AS key"
    )
    joined_df = balanced_lookup(
        skewed_df, large.range(100).toDF("key"), ["key"], "left"
    )
    partition_sizes = [
        size
        for _, size in collect_sorted(
            joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    assert sum(partition_sizes) == 4_000_000 and max(partition_sizes) < 3_000_000


def test_als_fit_does_not_shuffle_normal_equations(large, town):
    profiler = ShuffleProfiler(
        lambda: FactorModel.fit(
            read_table(large, town, "ratings"), Factorisation(iterations=1)
        ).users
    )
    assert profiler.result.num_rows == USERS
    assert (
        max(
            shuffle.size / shuffle.rows for shuffle in profiler.shuffles if shuffle.rows
        )
        < 200
    )


def test_common_raters_are_ranked_only_when_split_into_multiple_chunks(spark):
    raters = {"x": "pqrstuv", "y": "pqrstuv", "z": "pqr"}
    matrix = RatingMatrix.of(
        create_df(
            spark,
            [(user, business, 3.0) for business in raters for user in raters[business]],
            "ratings",
        )
    )
    profiler = ShuffleProfiler(
        common_raters, matrix, compute_supported_pairs(matrix, 2).filter("a < b"), 3
    )
    assert profiler.most_rows("slice", "user") == 7
    chunks = [
        (a + b, chunk_index, "".join(users))
        for a, b, chunk_index, users in map(dict.values, profiler.result.to_pylist())
    ]
    assert sorted(chunks) == [
        ("xy", 0, "pqr"),
        ("xy", 1, "stu"),
        ("xy", 2, "v"),
        ("xz", 0, "pqr"),
        ("yz", 0, "pqr"),
    ]


def test_building_matrix_shuffles_ratings_twice(large, town):
    profiler = ShuffleProfiler(
        lambda: RatingMatrix.of(read_table(large, town, "ratings")).cells
    )
    assert profiler.result.num_rows == RATINGS
    assert [shuffle.rows for shuffle in profiler.shuffles].count(RATINGS) == 2
