"""Queries that run the file readers and end-to-end jobs on a data folder's tables and archived lines."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratingflow.jobs import grade, load, predict, split
from ratingflow.sources import delivery
from ratingflow.sources.folders import join_path
from ratingflow.sources.replay import RestoredFiles
from ratingflow.sources.scratch import create_scratch_folder
from ratingflow.sources.tables import read_training_tables


def _read(
    reader: Callable[..., DataFrame], spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    files = RestoredFiles(spark, data_dir, table)
    return files.with_archived_line_numbers(
        reader(spark, files.path(table), files.quarantine), table
    )


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the training CSV into typed ratings, excluding headers and malformed lines."""
    return _read(delivery.read_ratings, spark, data_dir, "rating_lines")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user-business pairs to score, numbered in file order."""
    return _read(delivery.read_requests, spark, data_dir, "request_lines")


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the review count and mean rating from each user's last valid JSON line."""
    return _read(delivery.read_users, spark, data_dir, "user_lines")


def read_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the review count and mean rating from each business's last valid JSON line."""
    return _read(delivery.read_businesses, spark, data_dir, "business_lines")


def load_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four files into typed tables and return the line counts for reconciliation."""
    files = RestoredFiles(spark, data_dir)
    return load.load_dataset(
        spark,
        files.folder,
        files.path("request_lines"),
        join_path(files.folder, "tables"),
    )


def _predict(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    files: RestoredFiles,
    source: str,
) -> DataFrame:
    predictions = job(
        spark,
        source,
        files.path("request_lines"),
        join_path(files.folder, "predictions.csv"),
    )
    return files.with_archived_line_numbers(predictions, "request_lines")


def item_cf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run item-based collaborative filtering on two CSV files and write a predictions CSV in request order."""
    files = RestoredFiles(spark, data_dir, "rating_lines", "request_lines")
    return _predict(predict.item_cf_job, spark, files, files.path("rating_lines"))


def user_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run equal-weight collaborative filtering on two CSV files and write a predictions CSV in request order."""
    files = RestoredFiles(spark, data_dir, "rating_lines", "request_lines")
    return _predict(predict.user_mean_job, spark, files, files.path("rating_lines"))


def rating_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees on a data folder's profile features and write a predictions CSV in request order."""
    files = RestoredFiles(spark, data_dir)
    return _predict(predict.rating_model_job, spark, files, files.folder)


def hybrid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the blend of both predictors on a data folder and write a predictions CSV in request order."""
    files = RestoredFiles(spark, data_dir)
    return _predict(predict.hybrid_job, spark, files, files.folder)


def grade_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the collaborative filtering output CSV against its request file and compute error metrics."""
    files = RestoredFiles(spark, data_dir, "rating_lines", "request_lines")
    request_file = files.path("request_lines")
    output_file = join_path(files.folder, "predictions.csv")
    predict.item_cf_job(spark, files.path("rating_lines"), request_file, output_file)
    return grade.grade_predictions_job(
        spark, output_file, request_file, files.quarantine
    )


def split_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ratings and profiles as a data folder and a held-out request file; return each rating's split."""
    output_dir = create_scratch_folder(spark)
    paths = join_path(output_dir, "delivery"), join_path(output_dir, "held_out.csv")
    return split.split_dataset_job(*read_training_tables(spark, data_dir), *paths)
