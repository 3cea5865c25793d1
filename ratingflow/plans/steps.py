"""Individual steps of the prediction pipelines, exposed as standalone queries for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, min_by, sqrt

from ratingflow.functions import parsing
from ratingflow.operators import (
    features,
    hybrid,
    neighbours,
    profiles,
    ratings,
    similarity,
)
from ratingflow.operators import pairs as pairing
from ratingflow.operators.baselines import predict_business_mean, predict_user_mean
from ratingflow.operators.boosting import BoostedTrees
from ratingflow.operators.item_cf import fit_for_requests, predict_item_cf
from ratingflow.operators.matrix import RatingMatrix
from ratingflow.operators.ordering import add_row_numbers
from ratingflow.operators.profile_model import ProfileModel
from ratingflow.settings import Neighbourhood
from ratingflow.sides import BUSINESS, ENTITY_TYPES, USER, EntityType
from ratingflow.sources import delivery, outputs
from ratingflow.sources.folders import join_path
from ratingflow.sources.lines import read_lines
from ratingflow.sources.scratch import materialize, create_scratch_folder
from ratingflow.sources.tables import (
    read_ratings_and_requests,
    read_table,
    read_tables,
    read_training_tables,
    read_unlabelled_requests,
)

# Input parsing and cleaning.


def drop_first_line_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treat the first request line as the header and drop every line equal to it."""
    lines = read_table(spark, data_dir, "request_lines")
    return lines.filter(col("line") != lines.agg(min_by("line", "line_no")).scalar())


def drop_literal_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rating lines that match the standard CSV header."""
    return read_table(spark, data_dir, "rating_lines").filter(
        ~delivery.is_header(col("line"), None)
    )


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three fields of each rating line as string columns."""
    fields = parsing.split_fields(col("line"), delivery.RATING_SCHEMA)
    return (
        read_table(spark, data_dir, "rating_lines")
        .withColumn("fields", fields)
        .select("line_no", "fields.*")
    )


def rating_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw ``stars`` field of each rating line and the numeric label parsed from it."""
    label = parsing.parse_rating_label(col("stars")).alias("label")
    return split_fields(spark, data_dir).select("line_no", "stars", label)


def profile_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed fields of each valid user profile line, before deduplication."""
    parsed_df = delivery.parse_profiles(read_table(spark, data_dir, "user_lines"), USER)
    return parsed_df.filter(isnull("reason")).select(
        *delivery.profile_schema(USER).names, "line_no"
    )


def project_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user and business ids of each request where both are non-null."""
    return ratings.project_pairs(read_table(spark, data_dir, "requests"))


def index_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a consecutive, zero-based ``position`` to the requests."""
    return add_row_numbers(
        read_unlabelled_requests(spark, data_dir), ["request_id"], "position"
    )


def distinct_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid ratings with exact duplicates removed."""
    return ratings.distinct_ratings(read_table(spark, data_dir, "ratings"))


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user ids in the training data."""
    return ratings.rated_ids(read_table(spark, data_dir, "ratings"), USER.key)


def distinct_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct business ids in the training data."""
    return ratings.rated_ids(read_table(spark, data_dir, "ratings"), BUSINESS.key)


# Profile features and model scoring.


def _read_latest_profiles(
    spark: SparkSession, data_dir: str, side: EntityType
) -> DataFrame:
    return profiles.resolve_profiles(
        read_table(spark, data_dir, f"{side.name}_profiles"), side
    )


def resolve_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid profile record for each user and business."""
    users, businesses = (
        profiles.to_entity_schema(_read_latest_profiles(spark, data_dir, side), side)
        for side in ENTITY_TYPES
    )
    return users.union(businesses)


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and mean rating features for each user with a profile."""
    return features.select_side_features(
        _read_latest_profiles(spark, data_dir, USER), USER
    )


def business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and mean rating features for each business with a profile."""
    return features.select_side_features(
        _read_latest_profiles(spark, data_dir, BUSINESS), BUSINESS
    )


def trained_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles of users that appear in the training data."""
    return features.build_trained_side_features(
        *read_tables(spark, data_dir, "ratings", "user_profiles"), USER
    )


def trained_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles of businesses that appear in the training data."""
    return features.build_trained_side_features(
        *read_tables(spark, data_dir, "ratings", "business_profiles"), BUSINESS
    )


def feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set, with one feature array and one label per rating."""
    ratings_df, users, businesses = read_training_tables(spark, data_dir)
    training_df = features.FeatureLookup.of(
        ratings_df, users, businesses
    ).training_features(ratings_df)
    return training_df.select(
        *ratings.PAIR_KEYS, features.feature_vector().alias("features"), "label"
    )


def score_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the tree model, then return each request's features and score."""
    model = ProfileModel.of(*read_training_tables(spark, data_dir))
    path = join_path(create_scratch_folder(spark), "model")
    model.trees.save(path)
    return BoostedTrees.load(path).score(
        model.lookup.scoring_features(read_unlabelled_requests(spark, data_dir))
    )


# Item-item similarities and weights.


def _build_supported_pairs(
    spark: SparkSession, data_dir: str
) -> tuple[RatingMatrix, DataFrame]:
    matrix = RatingMatrix.of(read_table(spark, data_dir, "ratings"))
    return matrix, pairing.compute_supported_pairs(
        matrix, Neighbourhood().min_co_raters
    )


def supported_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return business pairs with at least ten co-raters, with the sufficient statistics for their correlation."""
    return similarity.with_pair_ids(*_build_supported_pairs(spark, data_dir))


def common_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who rated both businesses of each supported pair, in chunks of up to 1,000."""
    matrix, pairs = _build_supported_pairs(spark, data_dir)
    return similarity.common_raters(matrix, pairs.filter("a < b"))


def co_rated_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating of both businesses in each supported pair, computed over their co-raters."""
    means = similarity.co_rated_means(supported_pairs(spark, data_dir))
    return means.select("item_a", "item_b", "co_raters", "mean_a", "mean_b")


def centre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dot product and norms of each supported pair's mean-centred ratings."""
    matrix, pairs = _build_supported_pairs(spark, data_dir)
    x, y = col("centred_a"), col("centred_b")
    by_pair = similarity.centre_ratings(matrix, pairs.filter("a < b")).groupBy("a", "b")
    sums = by_pair.agg(F.sum(x * y), sqrt(F.sum(x * x)), sqrt(F.sum(y * y)))
    return similarity.with_pair_ids(
        matrix, sums.toDF("a", "b", "dot_product", "norm_a", "norm_b")
    )


def _compute_pair_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    (matrix, pairs), settings = _build_supported_pairs(spark, data_dir), Neighbourhood()
    correlations_df = similarity.with_correlation(matrix, pairs, settings.min_co_raters)
    return similarity.with_pair_ids(
        matrix, similarity.with_weights(correlations_df, settings)
    )


def similarity_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supported pair's similarity, flagging pairs that use the fallback due to zero covariance."""
    pairs = _compute_pair_weights(spark, data_dir)
    return pairs.select(
        "item_a", "item_b", "similarity", isnull("correlation").alias("is_fallback")
    )


def amplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supported pair's similarity and its weight after case amplification."""
    pairs = _compute_pair_weights(spark, data_dir)
    return pairs.select("item_a", "item_b", "similarity", "weight")


# Collaborative filtering scores.


def neighbour_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's candidate neighbours with the rating its user gave them."""
    ratings_df, requests = read_ratings_and_requests(spark, data_dir)
    matrix = RatingMatrix.of(ratings_df)
    candidates = neighbours.neighbour_candidates(
        materialize(matrix.encode(requests)), matrix
    )
    return matrix.businesses.decode(
        candidates.select("request_id", "neighbour", "stars"), neighbour="neighbour_id"
    )


def neighbour_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's candidate neighbours: all businesses rated by its user."""
    return neighbour_ratings(spark, data_dir).drop("stars")


def neighbour_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights of each request's candidate neighbours, before top-k selection."""
    model, encoded_requests = fit_for_requests(
        *read_ratings_and_requests(spark, data_dir)
    )
    candidates = neighbours.neighbour_candidates(encoded_requests, model.matrix)
    weighted_df = model.partners.weigh(candidates)
    weights_df = weighted_df.select("request_id", "neighbour", "weight")
    return model.matrix.businesses.decode(weights_df, neighbour="neighbour_id")


def weighted_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collaborative filtering score of each requested pair whose user and business both have ratings."""
    model, encoded_requests = fit_for_requests(
        *read_ratings_and_requests(spark, data_dir)
    )
    return model.matrix.decode(model.score(model.distinct_pairs(encoded_requests)))


# Blending and output. The business-mean baseline serves as the second predictor here.


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to its business's mean rating and use that as the prediction."""
    return predict_business_mean(*read_ratings_and_requests(spark, data_dir))


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute business-mean and collaborative filtering predictions separately, then join them by request."""
    cf_predictions = predict_item_cf(*read_ratings_and_requests(spark, data_dir))
    return hybrid.align_predictions(attach_predictions(spark, data_dir), cf_predictions)


def blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aligned predictions with their weighted average."""
    return hybrid.with_blend(align_predictions(spark, data_dir))


def restore_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user-mean predictions sorted by ``request_id``."""
    return predict_user_mean(*read_ratings_and_requests(spark, data_dir)).orderBy(
        "request_id"
    )


def format_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format user-mean predictions as CSV output lines."""
    line = parsing.format_prediction(
        col("user_id"), col("business_id"), col("prediction")
    )
    return predict_user_mean(*read_ratings_and_requests(spark, data_dir)).select(
        "request_id", line.alias("line")
    )


def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write user-mean predictions as CSV in request order, then read the file back with line numbers."""
    path = create_scratch_folder(spark)
    outputs.write_predictions(
        predict_user_mean(*read_ratings_and_requests(spark, data_dir)),
        path,
        "request_id",
    )
    return read_lines(spark, path).select("line_no", "line")
