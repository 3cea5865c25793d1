"""Joins on tables too large to broadcast avoid shuffling unneeded rows and ids without changing the results."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, xxhash64
from ratingflow.operators import fingerprints, sieve
from ratingflow.operators.factor_search import recommend_by_factors
from ratingflow.operators.factors import FactorModel
from ratingflow.operators.features import FeatureLookup
from ratingflow.operators.item_cf import ItemCF
from ratingflow.operators.joins import semi_join, anti_join
from ratingflow.operators.matrix import RatingMatrix
from ratingflow.operators.profile_model import training_rows
from ratingflow.operators.ratings import resolve_ratings
from ratingflow.sources import stored
from ratingflow.sources.stored import KeyedTable
from ratingflow.sources.tables import read_table, read_unlabelled_requests
from ratingflow.streaming.job import REVIEW_SCHEMA
from ratingflow.streaming.monitoring import RequestFeedback
from tests import support
from tests.awkward_tables import write_tables
from tests.support import create_df, timestamp_at_hour, collect_sorted
from tests.traffic import ShuffleProfiler

USERS, VILLAGERS, HISTORY = 1_000, 10, 5
NUM_RATINGS = USERS * HISTORY


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def county(spark, tmp_path_factory):
    """Write synthetic user clusters with just enough co-raters per business pair, plus a few requests and events."""
    rng = random.Random(13)
    pairs = [
        (f"u{user}", f"b{user // VILLAGERS}-{business}")
        for user in range(USERS)
        for business in range(HISTORY)
    ]
    changed_pairs = rng.sample(pairs, 24)
    ratings = [
        (*pair, float(rng.randint(1, 5)))
        for pair in pairs + pairs[::50]
        if pair not in changed_pairs[:8]
    ]
    changes = [
        (*pair, None if n >= 16 else 2.5) for n, pair in enumerate(changed_pairs)
    ]
    events = [
        (
            n,
            *row,
            "rate" if row[2] else "withdraw",
            timestamp_at_hour(10 * n),
            timestamp_at_hour(10 * n),
        )
        for n, row in enumerate(changes)
    ]
    requested_pairs = (
        changed_pairs
        + pairs[::100]
        + changed_pairs[:2]
        + [(None, "b0-0"), ("u0", None)]
    )
    requests = [
        (n, *pair, None, timestamp_at_hour(0)) for n, pair in enumerate(requested_pairs)
    ]
    tables = {"ratings": ratings, "rating_events": events, "requests": requests}
    return write_tables(tmp_path_factory.mktemp("county"), tables)


def test_large_table_files_are_sorted_by_bucket_key(cramped, tmp_path):
    table = KeyedTable(
        cramped,
        str(tmp_path),
        "user_id string, n bigint",
        ["user_id", "n"],
        bucket_by=["user_id"],
    )
    table.create(
        cramped.range(1_000).selectExpr("string(id % 97) AS user_id", "id AS n")
    )
    ids_per_file = [
        pq.ParquetFile(path).read()["user_id"].to_pylist()
        for path in tmp_path.rglob("part-*")
    ]
    assert sum(map(len, ids_per_file)) == 1_000 and all(
        ids == sorted(ids) for ids in ids_per_file
    )


@pytest.mark.parametrize("words", [1, 16, 2**20])
def test_semi_and_anti_joins_are_exact_for_any_bloom_filter_size(
    large, words, monkeypatch
):
    monkeypatch.setattr(sieve, "_WORDS", words)
    keys = [None, *range(900), 3, 4]
    left_df = create_df(large, enumerate(keys), "place long, key long")
    right_df = create_df(
        large, [(key,) for key in (None, 3, *range(0, 1_000, 3))], "key int"
    )
    matches = [row for row in enumerate(keys) if row[1] is not None and row[1] % 3 == 0]
    assert collect_sorted(semi_join(left_df, right_df, "key")) == matches
    assert collect_sorted(anti_join(left_df, right_df, "key")) == [
        row for row in enumerate(keys) if row not in matches
    ]


def test_factor_search_shuffle_stays_close_to_output_size(large):
    rng = np.random.default_rng(5)
    user_factors, business_factors = (
        rng.normal(0, 0.5, (100, 2)).astype("float32") for _ in range(2)
    )
    business_biases = rng.normal(0, 0.1, 100)
    is_rated = rng.random((100, 100)) < 0.1
    user_factors[:20] /= 100
    users = [(f"u{u:02}", 3.0, user_factors[u].tolist()) for u in range(100)]
    businesses = [
        (f"b{b:02}", business_biases[b] - 0.1, business_factors[b].tolist())
        for b in range(100)
    ]
    model = FactorModel(
        create_df(
            large, users, "user_id string, user_bias double, user_factors array<float>"
        ),
        create_df(
            large,
            businesses,
            "business_id string, level double, business_factors array<float>",
        ),
        rank=2,
    )
    ratings = create_df(
        large,
        [(f"u{u:02}", f"b{b:02}", 3.0) for u, b in np.argwhere(is_rated)],
        "ratings",
    )
    profiler = ShuffleProfiler(recommend_by_factors, model, ratings)
    assert profiler.most_rows("user_id", "score") < 1.5 * profiler.result.num_rows

    scores = np.where(
        is_rated,
        -np.inf,
        business_biases + user_factors.astype(float) @ business_factors.astype(float).T,
    )
    expected = [
        (f"u{u:02}", rank, f"b{b:02}")
        for u in range(100)
        for rank, b in enumerate(np.argsort(-scores[u])[:10], 1)
    ]
    assert (
        sorted(tuple(row.values())[:3] for row in profiler.result.to_pylist())
        == expected
    )


@pytest.fixture(scope="module")
def fitted(large, county):
    return ItemCF.fit(read_table(large, county, "ratings"))


def test_deduplicated_request_pairs_are_read_without_another_shuffle(
    large, fitted, county
):
    requests = read_unlabelled_requests(large, county)
    pairs = fitted.distinct_pairs(fitted.matrix.encode(requests))
    profiler = ShuffleProfiler(lambda: pairs)
    assert profiler.result.num_rows == requests.count() - 2 and not profiler.shuffles


LONG_ID_RATINGS = [
    (f"u{u:099}", f"b{b:099}", 1.0 + (u + 2 * b) % 5)
    for u in range(30)
    for b in range(20)
]


def shuffle_bytes_per_rating(profiler: ShuffleProfiler) -> float:
    return max(
        shuffle.size
        for shuffle in profiler.shuffles
        if shuffle.rows == len(LONG_ID_RATINGS)
    ) / len(LONG_ID_RATINGS)


def test_matrix_build_does_not_shuffle_string_ids_per_rating(large):
    ratings = create_df(large, LONG_ID_RATINGS, "ratings")
    assert (
        shuffle_bytes_per_rating(
            ShuffleProfiler(lambda: RatingMatrix.of(ratings).cells)
        )
        < 64
    )


@pytest.mark.parametrize("fingerprint", [xxhash64, length])
def test_matrix_is_correct_with_and_without_hash_collisions(
    large, fingerprint, monkeypatch
):
    monkeypatch.setattr(fingerprints, "_fingerprint", fingerprint)
    user, business, _ = LONG_ID_RATINGS[0]
    dropped_rows = [
        (user, business, 0.5),
        (None, business, 5.0),
        (user, None, 5.0),
        ("other", business, None),
    ]
    matrix = RatingMatrix.of(
        create_df(large, LONG_ID_RATINGS + dropped_rows, "ratings")
    )
    assert (
        collect_sorted(matrix.decode(matrix.cells), "user_id", "business_id", "stars")
        == LONG_ID_RATINGS
    )


def test_training_feature_join_does_not_shuffle_string_ids_per_rating(large):
    ratings = create_df(large, LONG_ID_RATINGS, "ratings")
    users = create_df(
        large,
        [(n, f"u{n:099}", n, 3.0) for n in range(1, 30)],
        support.USER_PROFILE_SCHEMA,
    )
    businesses = create_df(
        large,
        [(n, f"b{n:099}", n, 4.0) for n in range(20)],
        support.BUSINESS_PROFILE_SCHEMA,
    )
    profiler = ShuffleProfiler(
        training_rows, FeatureLookup.of(ratings, users, businesses), ratings
    )
    expected = [
        (u, 3.0, b, 4.0, 1.0 + (u + 2 * b) % 5) for u in range(1, 30) for b in range(20)
    ]
    assert (
        sorted(tuple(row.values()) for row in profiler.result.to_pylist()) == expected
    )
    assert shuffle_bytes_per_rating(profiler) < 64


def test_resolve_ratings_shuffles_ids_only_for_duplicate_pairs(large, county):
    ratings = read_table(large, county, "ratings")
    profiler = ShuffleProfiler(resolve_ratings, ratings)
    max_rating_by_pair = {
        (user, business): (user, business, stars)
        for user, business, stars in collect_sorted(ratings)
    }
    assert sorted(tuple(row.values()) for row in profiler.result.to_pylist()) == list(
        max_rating_by_pair.values()
    )
    assert 0 < profiler.most_rows("user_id") < NUM_RATINGS / 10


def test_feedback_join_shuffles_only_pairs_present_on_both_sides(
    large, fitted, tmp_path
):
    job = RequestFeedback(large, str(tmp_path), fitted)
    requests = create_df(
        large,
        [(n, f"u{n}", "b", timestamp_at_hour(0)) for n in range(500)],
        job.requests.schema,
    )
    reviews = create_df(
        large,
        [
            (n, f"u{n}", "b", 4.0, timestamp_at_hour(n - 328), timestamp_at_hour(n))
            for n in range(495, 995)
        ],
        REVIEW_SCHEMA,
    )
    profiler = ShuffleProfiler(job._match, requests, reviews)
    assert sorted(profiler.result["request_id"].to_pylist()) == [495, 496]
    assert 0 < profiler.most_rows("user_id") <= 10
