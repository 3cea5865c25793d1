"""End-to-end jobs for the four predictors, from input files to a CSV in request order.

Each job returns its predictions with the ``line_no`` of their request. Invalid lines, and rated ids
with no profile, are written to ``<output>.quarantine`` unless the job runs in strict mode.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratingflow.operators.baselines import predict_user_mean
from ratingflow.operators.boosting import BoostedTrees, fit_with_learning_curve
from ratingflow.operators.features import FEATURES, FeatureLookup
from ratingflow.operators.hybrid import predict_hybrid
from ratingflow.operators.item_cf import predict_item_cf
from ratingflow.operators.profile_model import ProfileModel, training_rows
from ratingflow.session import run_concurrently
from ratingflow.settings import MODEL_BLEND_WEIGHT, Boosting, Neighbourhood
from ratingflow.sources.delivery import (
    FileOptions,
    TrainingFiles,
    validate_ratings_file,
    validate_requests_file,
    read_input_files,
)
from ratingflow.sources.outputs import (
    require_new_model_path,
    require_safe_output,
    write_predictions,
)
from ratingflow.sources.scratch import materialize


def item_cf_job(
    spark: SparkSession,
    rating_file: str,
    request_file: str,
    output: str,
    settings: Neighbourhood = Neighbourhood(),
    options: FileOptions = FileOptions(),
) -> DataFrame:
    """Predict a rating for each request using item-based collaborative filtering."""
    return _predict_from_files(
        predict_item_cf, spark, rating_file, request_file, output, settings, options
    )


def user_mean_job(
    spark: SparkSession,
    rating_file: str,
    request_file: str,
    output: str,
    settings: Neighbourhood = Neighbourhood(),
    options: FileOptions = FileOptions(),
) -> DataFrame:
    """Predict a rating for each request using collaborative filtering with uniform weights."""
    return _predict_from_files(
        predict_user_mean, spark, rating_file, request_file, output, settings, options
    )


def rating_model_job(
    spark: SparkSession,
    folder: str,
    request_file: str,
    output: str,
    trees: Boosting | BoostedTrees = Boosting(),
    options: FileOptions = FileOptions(),
) -> DataFrame:
    """Predict a rating for each request from profile features, using newly fitted or pretrained boosted trees."""
    require_safe_output(
        spark, output, inputs=[request_file, *options.names.locate(spark, folder)]
    )
    quarantine = options.quarantine(output)
    training_files, requests = read_input_files(
        spark, folder, request_file, options, quarantine
    )
    model = ProfileModel.of(*training_files.good_rows(), trees, quarantine)
    return _materialize_and_write(model.predict(requests.good_rows()), output, options)


def hybrid_job(
    spark: SparkSession,
    folder: str,
    request_file: str,
    output: str,
    trees: Boosting | BoostedTrees = Boosting(),
    settings: Neighbourhood = Neighbourhood(),
    alpha: float = MODEL_BLEND_WEIGHT,
    options: FileOptions = FileOptions(),
) -> DataFrame:
    """Predict a rating for each request by blending the tree model with collaborative filtering."""
    require_safe_output(
        spark, output, inputs=[request_file, *options.names.locate(spark, folder)]
    )
    quarantine = options.quarantine(output)
    training_files, requests = read_input_files(
        spark, folder, request_file, options, quarantine
    )
    predictions = predict_hybrid(
        *training_files.good_rows(),
        requests.good_rows(),
        trees,
        settings,
        alpha,
        quarantine
    )
    return _materialize_and_write(predictions, output, options)


def fit_model_job(
    spark: SparkSession,
    folder: str,
    output: str,
    settings: Boosting = Boosting(),
    options: FileOptions = FileOptions(),
) -> DataFrame:
    """Fit boosted trees on a data folder, save them to the new path ``output`` and return the learning curve."""
    require_new_model_path(spark, output)
    quarantine = options.quarantine(output)
    ratings, users, businesses = TrainingFiles.read(
        spark, folder, options, quarantine
    ).good_rows()
    training_df = training_rows(
        FeatureLookup.of(ratings, users, businesses), ratings, quarantine
    )
    trees, learning_curve = fit_with_learning_curve(training_df, FEATURES, settings)
    trees.save(output)
    return learning_curve


def _predict_from_files(
    predict_fn: Callable[[DataFrame, DataFrame, Neighbourhood], DataFrame],
    spark: SparkSession,
    rating_file: str,
    request_file: str,
    output: str,
    settings: Neighbourhood,
    options: FileOptions,
) -> DataFrame:
    require_safe_output(spark, output, inputs=[rating_file, request_file])
    quarantine = options.quarantine(output)
    ratings, requests = run_concurrently(
        spark,
        lambda: validate_ratings_file(
            spark, rating_file, quarantine, options.header
        ).good_rows(),
        lambda: validate_requests_file(
            spark, request_file, quarantine, options.header
        ).good_rows(),
    )
    return _materialize_and_write(
        predict_fn(ratings, requests, settings), output, options
    )


def _materialize_and_write(
    predictions: DataFrame, output: str, options: FileOptions
) -> DataFrame:
    """Materialize and write the predictions, so scoring completes before existing output is overwritten."""
    materialized_df = materialize(predictions)
    write_predictions(materialized_df, output, "line_no", options.single_file)
    return materialized_df
