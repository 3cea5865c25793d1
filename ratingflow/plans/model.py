"""Queries for profile features, the tree model and the hybrid predictor."""

from pyspark.sql import DataFrame, SparkSession

from ratingflow.jobs.models import tune_model_job
from ratingflow.operators import audit, hybrid, rich_model
from ratingflow.operators.boosting import fit_with_learning_curve
from ratingflow.operators.features import FEATURES, FeatureLookup, feature_vector
from ratingflow.operators.profile_model import ProfileModel, training_rows
from ratingflow.operators.sketches import estimate_feature_quantiles
from ratingflow.sources.folders import join_path
from ratingflow.sources.outputs import Quarantine
from ratingflow.sources.scratch import create_scratch_folder
from ratingflow.sources.tables import (
    read_table,
    read_training_tables,
    read_unlabelled_requests,
)


def _load_lookup_and_ratings(
    spark: SparkSession, data_dir: str
) -> tuple[FeatureLookup, DataFrame]:
    ratings, users, businesses = read_training_tables(spark, data_dir)
    return FeatureLookup.of(ratings, users, businesses), ratings


def profile_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids whose profiles are missing, invalid, conflicting, unrated or undercounted."""
    return audit.audit_profiles(*read_training_tables(spark, data_dir))


def trained_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current profile of every user and business seen in training."""
    return FeatureLookup.of(*read_training_tables(spark, data_dir)).trained_profiles()


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ratings with user and business profile features to build the tree model's training set."""
    lookup, ratings = _load_lookup_and_ratings(spark, data_dir)
    return lookup.training_features(ratings, Quarantine(create_scratch_folder(spark)))


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add features to every request, using defaults for users and businesses not seen in training."""
    lookup = FeatureLookup.of(*read_training_tables(spark, data_dir))
    return lookup.scoring_features(
        read_unlabelled_requests(spark, data_dir)
    ).withColumn("features", feature_vector())


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's quantiles for training rows and for requests, to detect drift."""
    lookup, ratings = _load_lookup_and_ratings(spark, data_dir)
    scoring = lookup.scoring_features(read_unlabelled_requests(spark, data_dir))
    return estimate_feature_quantiles(
        {"training": lookup.training_features(ratings), "scoring": scoring}
    )


def fit_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the tree model, and return the training error after each boosting iteration."""
    folder = create_scratch_folder(spark)
    training = training_rows(
        *_load_lookup_and_ratings(spark, data_dir),
        Quarantine(join_path(folder, "quarantine"))
    )
    model, learning_curve = fit_with_learning_curve(training, FEATURES)
    model.save(join_path(folder, "model"))
    return learning_curve


def tune_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth and tree count on the labelled requests, and save the best model."""
    requests = read_table(spark, data_dir, "requests")
    model_path = join_path(create_scratch_folder(spark), "model")
    return tune_model_job(*read_training_tables(spark, data_dir), requests, model_path)


def predict_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request with the tree model."""
    return ProfileModel.of(*read_training_tables(spark, data_dir)).predict(
        read_unlabelled_requests(spark, data_dir)
    )


def explain_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each tree model prediction into the contributions of its four features."""
    return ProfileModel.of(*read_training_tables(spark, data_dir)).explain(
        read_unlabelled_requests(spark, data_dir)
    )


def predict_rich_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request with a tree model that also uses the additional profile fields."""
    return rich_model.predict_rich_model(
        *read_training_tables(spark, data_dir),
        read_unlabelled_requests(spark, data_dir)
    )


def predict_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request with the tree model, collaborative filtering and a blend of the two."""
    return hybrid.predict_hybrid(
        *read_training_tables(spark, data_dir),
        read_unlabelled_requests(spark, data_dir)
    )
