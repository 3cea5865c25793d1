"""Queries for business similarities and for predictors that use only ratings."""

from pyspark.sql import DataFrame, SparkSession

from ratingflow.jobs.models import fit_factors_job
from ratingflow.operators import baselines, graph, item_cf, similarity, user_cf
from ratingflow.operators.matrix import RatingMatrix
from ratingflow.operators.pairs import compute_supported_pairs
from ratingflow.settings import Neighbourhood
from ratingflow.sources.folders import join_path
from ratingflow.sources.outputs import replace_table
from ratingflow.sources.scratch import create_scratch_folder
from ratingflow.sources.tables import read_ratings_and_requests, read_table


def co_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paired, mean-centred ratings for every pair of businesses with enough co-raters."""
    matrix = RatingMatrix.of(read_table(spark, data_dir, "ratings"))
    pairs = compute_supported_pairs(matrix, Neighbourhood().min_co_raters).filter(
        "a < b"
    )
    return similarity.centre_ratings(matrix, pairs, named=True)


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the similarity and weight of every pair of businesses with enough co-raters."""
    matrix = RatingMatrix.of(read_table(spark, data_dir, "ratings"))
    return replace_table(
        similarity.item_similarity(matrix), create_scratch_folder(spark)
    )


def similarity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster businesses into connected components over edges with a similarity of at least 0.8."""
    return graph.similarity_clusters(
        RatingMatrix.of(read_table(spark, data_dir, "ratings"))
    )


def business_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on the similarity graph to find the businesses a new user should be asked to rate first."""
    return graph.compute_pagerank(
        RatingMatrix.of(read_table(spark, data_dir, "ratings"))
    )


def requested_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute only the pair weights needed to score the requests, including fallback weights."""
    return item_cf.compute_request_weights(*read_ratings_and_requests(spark, data_dir))


def top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked neighbours, ratings and weights used for each item-based prediction."""
    return item_cf.explain_item_cf(*read_ratings_and_requests(spark, data_dir))


def predict_item_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request with item-based collaborative filtering."""
    return item_cf.predict_item_cf(*read_ratings_and_requests(spark, data_dir))


def predict_from_stored_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request from the persisted similarity table, as a later run would."""
    ratings, requests = read_ratings_and_requests(spark, data_dir)
    return item_cf.predict_from_similarities(
        ratings, item_similarity(spark, data_dir), requests
    )


def predict_user_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request with equal-weight collaborative filtering."""
    return baselines.predict_user_mean(*read_ratings_and_requests(spark, data_dir))


def predict_centred_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request from ratings centred on business means, clamping predictions to the star scale."""
    return item_cf.predict_centred_cf(*read_ratings_and_requests(spark, data_dir))


def approx_item_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request with approximate similarities, estimated by downsampling the longest rating lists."""
    return item_cf.predict_sampled_cf(*read_ratings_and_requests(spark, data_dir))


def predict_user_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request with user-based collaborative filtering."""
    return user_cf.predict_user_cf(*read_ratings_and_requests(spark, data_dir))


def predict_bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request as the global mean plus the user bias and the business bias."""
    return baselines.predict_bias_baseline(
        *read_ratings_and_requests(spark, data_dir)
    ).drop("user_id", "business_id")


def predict_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a latent factor model, then score every request with the saved tables."""
    ratings, requests = read_ratings_and_requests(spark, data_dir)
    return fit_factors_job(
        ratings, join_path(create_scratch_folder(spark), "factors")
    ).predict(requests)
