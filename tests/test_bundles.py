"""Tests that shuffling large tables in bundles (compact row batches) does not change results."""

import random
from collections import defaultdict
from itertools import combinations_with_replacement

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array, struct

from ratingflow.functions import stripes
from ratingflow.operators import bundles
from ratingflow.operators.joins import balanced_lookup
from tests.awkward_tables import EDGE_CASE_IDS, write_tables
from tests.support import create_df, timestamp_at_hour, collect_sorted

USERS = 400
BUSINESSES = 40
HISTORY = 25
ASKED = 10
RATINGS, REQUESTS = USERS * HISTORY, USERS * ASKED


def session_without_broadcast_joins(spark, settings):
    session = spark.newSession()
    for name, value in {"spark.sql.autoBroadcastJoinThreshold": -1, **settings}.items():
        session.conf.set(name, str(value))
    return session


@pytest.fixture(scope="module")
def bulky(spark):
    """Return a session with a bundling threshold of zero, so every table is bundled."""
    return session_without_broadcast_joins(
        spark,
        {
            bundles.BUNDLE_THRESHOLD_SETTING: 0,
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    """Write a synthetic dataset with many ratings and requests per user and business."""
    rng, ratings, requests = random.Random(17), [], []
    for user in range(USERS):
        rows = [
            (f"u{user}", f"b{n}", float(rng.randint(1, 5)))
            for n in rng.sample(range(BUSINESSES), BUSINESSES)
        ]
        ratings += rows[:HISTORY]
        requests += [
            (ASKED * user + n, *row, None) for n, row in enumerate(rows[-ASKED:])
        ]
    tables = {
        "ratings": ratings,
        "requests": requests,
        "user_profiles": [
            (n, f"u{n}", n % 3, 3.0, None, None, None) for n in range(1, USERS)
        ],
        "business_profiles": [
            (n, f"b{n}", n % 4, 4.0, None, None, None, None)
            for n in range(1, BUSINESSES)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("town"), tables)


@pytest.mark.parametrize(
    ("how", "known"),
    [("inner", EDGE_CASE_IDS[1:]), ("left", [None, *EDGE_CASE_IDS[:4]]), ("left", [])],
)
def test_bundled_lookup_matches_plain_join(bulky, how, known, monkeypatch):
    monkeypatch.setattr(bundles, "_BUFFERED_BYTES", 1)
    left_rows = [
        (2**62 + n, key, timestamp_at_hour(n))
        for n, key in enumerate([None, *EDGE_CASE_IDS] * 3)
    ]
    left_df = create_df(bulky, left_rows, "n long, key string, at timestamp")
    lookup_rows = [
        (key, 2**62 + n, [(n, 0.5)] if n else None) for n, key in enumerate(known)
    ]
    lookup_df = create_df(
        bulky, lookup_rows, "key string, code long, list map<long, double>"
    )
    actual = balanced_lookup(left_df, lookup_df, ["key"], how, bundled=True)
    expected = left_df.join(lookup_df, "key", how)
    assert actual.dtypes == expected.dtypes and collect_sorted(
        actual
    ) == collect_sorted(expected)


def test_bundled_aggregations_match_plain_group_by(bulky):
    rows = [
        (key, code, 0.5 * n)
        for key in (None, 2**62, 2**62 + 1)
        for code in (3, None, -1)
        for n in range(2)
    ]
    df = create_df(bulky, [*rows, (0, None, None)], "key long, code long, stars double")
    totals = bundles.totals(df, ["key"], code="max", stars="sum")
    assert collect_sorted(totals) == collect_sorted(
        df.groupBy("key").agg(F.max("code"), F.sum("stars"))
    )
    expected_lists = df.groupBy("key").agg(
        sort_array(collect_list(struct("code", "stars")))
    )
    assert collect_sorted(
        bundles.collect_sorted_lists(df, ["key"], "list")
    ) == collect_sorted(expected_lists)


@pytest.mark.parametrize("at_once", [1, 50, 10**6])
def test_pair_sums_are_independent_of_batch_size(at_once, monkeypatch):
    monkeypatch.setattr(stripes, "_PAIRINGS_AT_ONCE", at_once)
    rng, terms = random.Random(18), defaultdict(list)
    histories = [
        {item: rng.randint(1, 10) / 2 for item in sorted(rng.sample(range(12), 5))}
        for _ in range(30)
    ]
    for history in histories:
        for (a, x), (b, y) in combinations_with_replacement(history.items(), 2):
            terms[a, b].append((1, x, y, x * x, y * y, x * y))
    table = pa.Table.from_pylist(
        [
            {
                "salt": 0,
                "run": 5,
                "same": True,
                "all_item": [*history],
                "all_stars": [*history.values()],
            }
            for history in histories
        ]
    )
    actual = [
        tuple(row.values())
        for batch in stripes.sum_stripes(table, 5)
        for row in batch.to_pylist()
    ]
    assert sorted(actual) == sorted(
        (*pair, 0, *map(sum, zip(*rows)))
        for pair, rows in terms.items()
        if len(rows) >= 5
    )
