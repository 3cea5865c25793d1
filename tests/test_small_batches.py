"""Small batches of requests or changes use bucket pruning on the stored tables and still return complete results."""

import random
import re
import shutil
from collections import defaultdict

import pytest

from ratingflow.jobs.publish import PublishedModel, publish_model
from ratingflow.operators import item_cf
from ratingflow.operators.item_cf import ItemCF
from ratingflow.operators.profile_model import ProfileModel
from ratingflow.settings import Boosting, Neighbourhood
from ratingflow.sources.stored import KeyedTable
from ratingflow.streaming.scoring import HybridScoring
from tests.brute_force import BruteForce
from tests.stops import stopped_while_writing
from tests.support import (
    BUSINESS_PROFILE_SCHEMA,
    USER_PROFILE_SCHEMA,
    create_df,
    collect_in_request_order,
    create_requests_df,
    collect_sorted,
)
from tests.test_streaming import FileStreamSource, run_until_caught_up
from tests.test_updates import events

SETTINGS = Neighbourhood(min_co_raters=3)
NUM_CLUSTERS = 1_000
NEIGHBOURS_SCHEMA = "business_id string, neighbour_id string, similarity double"


@pytest.fixture(scope="module")
def ratings():
    """Return clusters of four users rating four businesses, plus a business and a user that each span many clusters."""
    rng = random.Random(7)
    pairs = [(f"u{n // 4}", f"b{n // 16}-{n % 4}") for n in range(16 * NUM_CLUSTERS)]
    pairs += [(f"u{n}", "chain") for n in range(80)] + [
        ("traveller", f"b{cluster}-0") for cluster in range(30, 60)
    ]
    sparse_ratings = [
        ("p", "x", 1.0),
        ("p", "y", 2.0),
        ("q", "x", 3.0),
        ("q", "y", 3.0),
        ("r", "x", 5.0),
        ("s", "y", 4.0),
    ]
    return [*((*pair, float(rng.randint(1, 5))) for pair in pairs), *sparse_ratings]


@pytest.fixture(scope="module")
def asked():
    in_cluster_pairs = [
        (f"u{user}", f"b{user // 4}-{user % 3}") for user in range(4 * NUM_CLUSTERS)
    ]
    return [
        *in_cluster_pairs,
        *[(f"u{user}", "chain") for user in range(2 * NUM_CLUSTERS)],
        ("s", "x"),
        (None, "x"),
        ("r", None),
    ]


@pytest.fixture
def opened(monkeypatch):
    """Record the buckets read per table. All but the two exempted tables must have at least 16 buckets."""
    buckets_read = defaultdict(set)
    original_read = KeyedTable._stored

    def record_and_read(table, folders):
        for folder in folders:
            table_name, num_buckets, bucket = re.search(
                r"(\w+)/snapshots/.*/buckets=(\d+)/bucket=(\d+)", folder
            ).groups()
            assert int(num_buckets) >= 16 or table_name in (
                "long_histories",
                "crowded_weights",
            )
            buckets_read[table_name].add(bucket)
        return original_read(table, folders)

    monkeypatch.setattr(KeyedTable, "_stored", record_and_read)
    return buckets_read


def assert_opened_at_most(buckets_read, **limits):
    counts = {name: len(buckets) for name, buckets in buckets_read.items()}
    assert counts.keys() == limits.keys() and all(
        counts[name] <= limits[name] for name in limits
    ), counts


@pytest.mark.parametrize(
    ("session", "unused_way"),
    [("spark", "_predict_by_codes"), ("cramped", "_predict_by_ids")],
)
def test_batch_scores_match_for_raw_and_encoded_ids(
    request, monkeypatch, session, unused_way
):
    spark = request.getfixturevalue(session)
    rng = random.Random(5)
    settings = Neighbourhood(min_co_raters=4, k=3)
    business_ids = ["a", "B", "b", "b ", "é", "\uff5e", "\U0001f600", ""]
    ratings = [
        (f"u{rng.randrange(12)}", rng.choice(business_ids), float(rng.randint(1, 5)))
        for _ in range(90)
    ]
    ratings += [("u0", None, 3.0), (None, "a", 3.0), ("u12", "a", float("nan"))]
    reference = BruteForce(ratings, settings)
    neighbours = [
        (a, b, reference.similarity(a, b))
        for a in business_ids
        for b in business_ids
        if len(reference.common(a, b)) > 3
    ]
    pairs = [
        (user, business)
        for user in [None, *(f"u{n}" for n in range(13))]
        for business in [*business_ids, "new", None]
    ]

    monkeypatch.delattr(item_cf, unused_way)
    tables = (
        create_df(spark, ratings, "ratings"),
        create_df(spark, neighbours, NEIGHBOURS_SCHEMA),
        create_requests_df(spark, pairs * 2),
    )
    scored_df = item_cf.predict_from_links(*tables, settings, "score")
    assert scored_df.columns == ["request_id", "user_id", "business_id", "score"]
    assert collect_in_request_order(scored_df, "score") == pytest.approx(
        [reference.predict(*pair) for pair in pairs * 2]
    )


def test_large_change_set_is_compacted_immediately(cramped, tmp_path):
    table = KeyedTable(cramped, str(tmp_path), "id bigint", ["id"])
    table.create(cramped.range(0))
    table.commit(cramped.range(1_000), 1)
    table.commit(cramped.range(1_000, 1_010), 2)
    keys_df = cramped.range(3, 4)
    assert table.read_around(keys_df).count() < 300 and collect_sorted(
        table.lookup(keys_df)
    ) == [(3,)]
    assert table.read().count() == 1_010


def test_micro_batch_reads_only_required_buckets_of_published_model(
    cramped, ratings, tmp_path, opened
):
    ratings_df = create_df(cramped, ratings, "ratings")
    reference = BruteForce(ratings, SETTINGS)
    users = create_df(
        cramped, [(n, f"u{n}", n, 1.0 + n % 5) for n in range(40)], USER_PROFILE_SCHEMA
    )
    businesses = create_df(
        cramped,
        [(n, f"b{n // 4}-{n % 4}", n, 3.0) for n in range(40)],
        BUSINESS_PROFILE_SCHEMA,
    )
    profile_model = ProfileModel.of(
        ratings_df, users, businesses, Boosting(trees=1, depth=2)
    )
    publish_model(
        str(tmp_path / "models"), ItemCF.fit(ratings_df, SETTINGS), profile_model
    )

    pairs = [
        (user, business)
        for user in ("u0", "traveller", None)
        for business in ("b0-1", "b31-2", "chain", "new")
    ]
    request_source = FileStreamSource(cramped, tmp_path, "requests")
    model = PublishedModel(cramped, str(tmp_path / "models"))
    request_source.deliver(
        *[(request_id, *pair, None, None) for request_id, pair in enumerate(pairs)]
    )
    job = HybridScoring(cramped, str(tmp_path / "job"), model, model, model.trees_path)
    run_until_caught_up(job, request_source)

    limits = {"users": 3, "user_features": 3, "businesses": 4, "business_features": 4}
    assert_opened_at_most(opened, **limits, long_histories=1, crowded_weights=1)
    scored_df = job.predictions.read()
    assert collect_in_request_order(scored_df, "cf_score") == pytest.approx(
        [reference.predict(*pair) for pair in pairs]
    )
    assert collect_in_request_order(
        scored_df, "model_score"
    ) == collect_in_request_order(
        profile_model.predict(create_requests_df(cramped, pairs))
    )


def test_publish_is_atomic_and_retains_earlier_releases(spark, tmp_path):
    def publish(stars: float) -> PublishedModel:
        return publish_model(
            str(tmp_path), ItemCF.fit(create_df(spark, [("u", "a", stars)], "ratings"))
        )

    def predict_with_release(release: int | None = None) -> list[float]:
        model = PublishedModel(spark, str(tmp_path), release)
        return collect_in_request_order(
            model.predict(create_requests_df(spark, [("u", "b")]))
        )

    with pytest.raises(FileNotFoundError):
        predict_with_release()
    publish(1.0)
    with stopped_while_writing("releases", 1):
        publish(2.0)
    assert predict_with_release() == [1.0]
    assert publish(3.0).release == 1
    assert (predict_with_release(), predict_with_release(0)) == ([3.0], [1.0])
