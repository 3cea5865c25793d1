"""Run the streaming jobs by replaying a data directory's tables as streams, and return each job's final table."""

from pyspark.sql import DataFrame, SparkSession

from ratingflow.jobs.publish import PublishedModel, publish_model
from ratingflow.operators.item_cf import ItemCF
from ratingflow.operators.profile_model import ProfileModel
from ratingflow.session import run_concurrently
from ratingflow.sources.replay import ReplayedFeed
from ratingflow.sources.scratch import create_scratch_folder
from ratingflow.sources.tables import read_table, read_tables, read_training_tables
from ratingflow.streaming.job import StreamJob
from ratingflow.streaming.monitoring import ErrorMonitor, RequestFeedback
from ratingflow.streaming.profiles import ProfileStatsJob
from ratingflow.streaming.ratings import LatestRatings, LiveSimilarities, RatingIngest
from ratingflow.streaming.scoring import CollaborativeScoring, HybridScoring

_NUM_REPLAY_BATCHES = 3


def _replay(job: StreamJob, data_dir: str, *tables: str) -> None:
    """Replay the tables in batches. After each batch, restart the job from its checkpoint to process the new data."""
    feeds = [ReplayedFeed(job.spark, data_dir, table) for table in tables]
    for _ in zip(*[feed.deliveries(_NUM_REPLAY_BATCHES) for feed in feeds]):
        job.start(*[feed.stream for feed in feeds]).awaitTermination()


def _fit_item_cf(spark: SparkSession, data_dir: str) -> ItemCF:
    return ItemCF.fit(read_table(spark, data_dir, "ratings"))


def _fit_and_publish_model(spark: SparkSession, data_dir: str) -> PublishedModel:
    return publish_model(create_scratch_folder(spark), _fit_item_cf(spark, data_dir))


def stream_ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the rating matrix as CSV files arrive."""
    job = RatingIngest(spark, create_scratch_folder(spark))
    _replay(job, data_dir, "rating_lines")
    return job.matrix.read()


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating per user and business from a stream with late, duplicate and withdrawal events."""
    job = LatestRatings(spark, create_scratch_folder(spark))
    _replay(job, data_dir, "rating_events")
    return job.latest()


def stream_profile_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update review counts and mean ratings as reviews arrive."""
    job = ProfileStatsJob(spark, create_scratch_folder(spark))
    job.load_profiles(
        *read_tables(spark, data_dir, "user_profiles", "business_profiles")
    )
    _replay(job, data_dir, "rating_events")
    return job.figures()


def stream_item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update business similarities as ratings are added, changed and withdrawn."""
    job = LiveSimilarities(spark, create_scratch_folder(spark))
    job.store.load_ratings(read_table(spark, data_dir, "ratings"))
    _replay(job, data_dir, "rating_events")
    return job.store.similarities()


def stream_score_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of requests with collaborative filtering."""
    job = CollaborativeScoring(
        spark, create_scratch_folder(spark), _fit_and_publish_model(spark, data_dir)
    )
    _replay(job, data_dir, "requests")
    return job.predictions.read()


def stream_score_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of requests with a blend of the saved tree model and collaborative filtering."""
    fitted_models = run_concurrently(
        spark,
        lambda: _fit_item_cf(spark, data_dir),
        lambda: ProfileModel.of(*read_training_tables(spark, data_dir)),
    )
    published = publish_model(create_scratch_folder(spark), *fitted_models)
    job = HybridScoring(
        spark, create_scratch_folder(spark), published, published, published.trees_path
    )
    _replay(job, data_dir, "requests")
    return job.predictions.read()


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily error metrics for collaborative filtering against incoming ratings."""
    job = ErrorMonitor(
        spark, create_scratch_folder(spark), _fit_and_publish_model(spark, data_dir)
    )
    _replay(job, data_dir, "rating_events")
    return job.daily.read()


def stream_request_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each prediction to the ratings for the same user and business made within a week after the request."""
    job = RequestFeedback(
        spark, create_scratch_folder(spark), _fit_and_publish_model(spark, data_dir)
    )
    _replay(job, data_dir, "requests", "rating_events")
    return job.feedback.read()
