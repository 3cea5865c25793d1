"""Streaming jobs recover from mid-batch failures and handle out-of-order events. The malformed lines are synthetic."""

import math

import pytest

from ratingflow.operators.item_cf import ItemCF
from ratingflow.operators.profile_model import ProfileModel
from ratingflow.settings import Boosting, Neighbourhood
from ratingflow.sources.lines import stream_lines
from ratingflow.sources.tables import SCHEMAS
from ratingflow.streaming.monitoring import ErrorMonitor, RequestFeedback
from ratingflow.streaming.profiles import ProfileStatsJob
from ratingflow.streaming.ratings import LatestRatings, LiveSimilarities, RatingIngest
from ratingflow.streaming.scoring import HybridScoring
from tests.stops import stopped_while_writing
from tests.support import (
    BUSINESS_PROFILE_SCHEMA,
    USER_PROFILE_SCHEMA,
    create_df,
    timestamp_at_hour,
    collect_sorted,
    write_lines,
)

RATINGS = [("u", "a", 4.0), ("v", "a", 2.0)]


class FileStreamSource:
    """A Parquet streaming source for one table, backed by a directory that tests append rows to."""

    def __init__(self, spark, parent, table):
        self.spark = spark
        self.table = table
        self.folder = parent / f"{table}_inbox"
        self.folder.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[table]).parquet(str(self.folder))

    def deliver(self, *rows):
        create_df(self.spark, rows, self.table).write.parquet(
            str(self.folder), mode="append"
        )


def run_until_caught_up(job, *sources):
    job.start(*[source.stream for source in sources]).awaitTermination()


def make_rating_event(event_id, user_id, business_id, stars, at, received=None):
    event_type = "withdraw" if stars is None else "rate"
    return (
        event_id,
        user_id,
        business_id,
        stars,
        event_type,
        timestamp_at_hour(at),
        timestamp_at_hour(at if received is None else received),
    )


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "rating_events")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture(scope="module")
def model(spark):
    """Return a model that predicts 4 for user u and 2 for user v."""
    return ItemCF.fit(create_df(spark, RATINGS, "ratings"))


def test_ingest_counts_lines_exactly_once_when_completed_batch_is_replayed(
    spark, tmp_path, folder
):
    job = RatingIngest(spark, folder)
    input_dir = tmp_path / "inbox"
    write_lines(input_dir / "1.csv", ["user_id,business_id,stars", "u,a,2", "u,a,five"])
    stream = stream_lines(spark, str(input_dir))
    job.start(stream).awaitTermination()

    write_lines(input_dir / "2.csv", ["u,a,1", "u,a,1", "v,a,3"], end="\r\n")
    with stopped_while_writing("matrix/changes", 1):
        job.start(stream).awaitTermination()
    assert collect_sorted(job.matrix.read()) == [("u", "a", 2.0, 1)]
    job.start(stream).awaitTermination()
    for commit_file in (tmp_path / "job" / "progress" / "commits").glob("*1*"):
        commit_file.unlink()
    job.start(stream).awaitTermination()

    assert collect_sorted(job.matrix.read()) == [("u", "a", 2.0, 3), ("v", "a", 3.0, 1)]
    assert collect_sorted(job.quarantine.read(), "reason", "line") == [
        ("stars is not a finite number", "u,a,five")
    ]


def test_late_event_does_not_restore_withdrawn_rating(spark, feed, folder):
    job = LatestRatings(spark, folder)
    feed.deliver(
        make_rating_event(5, "u", "a", None, at=10),
        make_rating_event(6, "u", "b", 1.0, at=10),
        make_rating_event(7, "u", None, 1.0, at=10),
    )
    run_until_caught_up(job, feed)
    feed.deliver(
        make_rating_event(8, "u", "a", 5.0, at=9),
        make_rating_event(9, "u", "b", 2.0, at=10),
        make_rating_event(6, "u", "b", 1.0, at=10),
    )
    with stopped_while_writing("matrix/changes", 2):
        run_until_caught_up(job, feed)
    run_until_caught_up(job, feed)
    assert collect_sorted(job.latest().drop("rated_at")) == [
        ("u", "a", 5, True, None),
        ("u", "b", 9, False, 2.0),
    ]
    assert collect_sorted(job.quarantine.read(), "event_id", "reason") == [
        (7, "missing business_id")
    ]


def test_similarities_recover_from_failure_between_table_commits(spark, feed, folder):
    job = LiveSimilarities(spark, folder, Neighbourhood(min_co_raters=2))
    job.store.load_ratings(create_df(spark, [*RATINGS, ("u", "b", 1.0)], "ratings"))
    feed.deliver(make_rating_event(1, "v", "b", 5.0, at=1))
    run_until_caught_up(job, feed)
    assert ("a", "b", 2, -1.0, -1.0) in collect_sorted(job.store.similarities())
    feed.deliver(make_rating_event(2, "u", "b", None, at=2))
    with stopped_while_writing("similarities/changes", 2):
        run_until_caught_up(job, feed)
    run_until_caught_up(job, feed)
    assert collect_sorted(job.store.similarities()) == [("a", "a", 2, 1.0, 1.0)]


def test_profile_stats_deduplicate_redelivered_reviews(spark, feed, folder):
    job = ProfileStatsJob(spark, folder)
    job.load_profiles(
        create_df(spark, [(1, "u", 2, 2.0), (2, "idle", 1, 1.0)], USER_PROFILE_SCHEMA),
        create_df(spark, [], BUSINESS_PROFILE_SCHEMA),
    )
    first_event = make_rating_event(1, "u", "a", 5.0, at=9_000)
    feed.deliver(first_event, first_event)
    run_until_caught_up(job, feed)
    feed.deliver(
        first_event,
        make_rating_event(2, "u", "a", 1.0, at=0),
        make_rating_event(3, "u", "a", None, at=0),
    )
    with stopped_while_writing("figures/changes", 2):
        run_until_caught_up(job, feed)
    run_until_caught_up(job, feed)
    assert collect_sorted(job.figures()) == [
        ("business", "a", 2, 2, 3.0),
        ("user", "u", 2, 4, 2.5),
    ]


def test_hybrid_scoring_resumes_with_saved_tree_model(spark, tmp_path, folder, model):
    users = create_df(spark, [(1, "u", 1, 4.0), (2, "v", 1, 2.0)], USER_PROFILE_SCHEMA)
    businesses = create_df(spark, [(1, "a", 2, 3.0)], BUSINESS_PROFILE_SCHEMA)
    ratings = create_df(spark, [("u", "a", 5.0), ("v", "a", 1.0)], "ratings")
    profile_model = ProfileModel.of(ratings, users, businesses, Boosting(trees=2))
    trees_path = str(tmp_path / "trees")
    profile_model.trees.save(trees_path)
    request_source = FileStreamSource(spark, tmp_path, "requests")

    request_source.deliver((0, "u", "a", None, None))
    job = HybridScoring(spark, folder, model, profile_model.lookup, trees_path)
    run_until_caught_up(job, request_source)
    request_source.deliver(
        (1, "v", None, 5.0, timestamp_at_hour(0)),
        (2, "u", "a", 1.0, timestamp_at_hour(0)),
    )
    with stopped_while_writing("predictions", 1):
        run_until_caught_up(job, request_source)
    run_until_caught_up(
        HybridScoring(spark, folder, model, profile_model.lookup, trees_path),
        request_source,
    )
    scores = collect_sorted(job.predictions.read().drop("user_id", "business_id"))
    assert scores == [
        pytest.approx(row) for row in [(0, 5, 4, 4.9), (1, 1, 2, 1.1), (2, 5, 4, 4.9)]
    ]


def test_error_monitor_updates_earlier_days_and_stores_late_reviews_separately(
    spark, feed, folder, model
):
    job = ErrorMonitor(spark, folder, model)
    first_event = make_rating_event(1, "u", "a", 5.0, at=1)
    feed.deliver(first_event)
    run_until_caught_up(job, feed)
    feed.deliver(
        first_event,
        make_rating_event(2, "u", "b", 1.0, at=2, received=26),
        make_rating_event(3, "u", "b", 1.0, at=2, received=26.1),
    )
    feed.deliver(make_rating_event(4, "v", "a", 2.0, at=900))
    with stopped_while_writing("daily/changes", 1):
        run_until_caught_up(job, feed)
    run_until_caught_up(job, feed)
    thirty_day_old_event = make_rating_event(5, "v", "a", 1.0, at=180)
    for _ in range(2):
        feed.deliver(first_event, thirty_day_old_event)
        run_until_caught_up(job, feed)
    assert collect_sorted(job.daily.read()) == [
        (timestamp_at_hour(0).date(), 2, pytest.approx(math.sqrt(5)), 1.0),
        (timestamp_at_hour(180).date(), 1, 1.0, 1.0),
        (timestamp_at_hour(900).date(), 1, 0.0, 0.0),
    ]
    assert collect_sorted(job.late.read(), "event_id") == [(3,)]


def test_feedback_join_matches_regardless_of_arrival_order(
    spark, tmp_path, feed, folder, model
):
    job = RequestFeedback(spark, folder, model)
    request_source = FileStreamSource(spark, tmp_path, "requests")
    early_event = make_rating_event(1, "v", "a", 1.0, at=5_000)
    request_source.deliver(
        (10, "u", "a", None, timestamp_at_hour(0)), (11, "u", "a", None, None)
    )
    feed.deliver(early_event)
    run_until_caught_up(job, request_source, feed)

    request_source.deliver((12, "v", "a", None, timestamp_at_hour(5_000)))
    unmatched_events = [
        make_rating_event(3, "u", "a", 3.0, at=168.001),
        make_rating_event(4, "u", "a", 3.0, at=-1),
        make_rating_event(5, "u", "a", 3.0, 1, 26),
    ]
    feed.deliver(
        early_event, make_rating_event(2, "u", "a", 3.0, at=168), *unmatched_events
    )
    with stopped_while_writing("feedback", 1):
        run_until_caught_up(job, request_source, feed)
    run_until_caught_up(job, request_source, feed)
    assert collect_sorted(job.feedback.read()) == [
        (10, 2, 4.0, 3.0, 168 * 3_600),
        (12, 1, 2.0, 1.0, 0),
    ]
