"""Views and summaries of the rating matrix."""

from pyspark.sql import DataFrame, SparkSession

from ratingflow.jobs.load import write_matrix
from ratingflow.operators import audit, graph, ratings, sketches
from ratingflow.operators.matrix import RatingMatrix
from ratingflow.operators.overlap import find_overlapping_businesses
from ratingflow.sources.outputs import Quarantine
from ratingflow.sources.scratch import create_scratch_folder
from ratingflow.sources.tables import read_table, read_tables


def resolve_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and write one rating per user and business, with counts that show duplicates and conflicts."""
    quarantine = Quarantine(create_scratch_folder(spark))
    return write_matrix(
        read_table(spark, data_dir, "ratings"), create_scratch_folder(spark), quarantine
    )


def business_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raters of each business in chunks of up to 1,000."""
    return ratings.business_raters(read_table(spark, data_dir, "ratings"))


def business_rating_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's ratings as user-to-stars maps of up to 1,000 entries."""
    return ratings.business_rating_maps(read_table(spark, data_dir, "ratings"))


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the set of businesses that each user has rated."""
    return ratings.user_histories(read_table(spark, data_dir, "ratings"))


def rating_matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sparsity and skew of the matrix for users and for businesses."""
    return audit.summarize_matrix(read_table(spark, data_dir, "ratings"))


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10-core: the subset of ratings in which every user and business has at least ten ratings."""
    return graph.compute_k_core(RatingMatrix.of(read_table(spark, data_dir, "ratings")))


def approx_overlapping_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of businesses whose rater sets have a Jaccard similarity of at least 0.5."""
    return find_overlapping_businesses(
        RatingMatrix.of(read_table(spark, data_dir, "ratings"))
    )


def approx_audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct raters per city and category, with totals."""
    return sketches.estimate_audience_sizes(
        *read_tables(spark, data_dir, "ratings", "business_profiles")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and businesses that appear in at least 0.1% of the ratings."""
    return sketches.find_hot_keys(read_table(spark, data_dir, "ratings"))
