"""Validate a prediction file line by line against its request file and compute error metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, struct, when

from ratingflow.functions.scores import mae, rmse
from ratingflow.functions.validity import first_failure_reason
from ratingflow.operators.evaluation import miss_counts
from ratingflow.operators.ratings import PAIR_KEYS
from ratingflow.session import run_concurrently
from ratingflow.sources.delivery import read_labelled_requests, read_predictions
from ratingflow.sources.outputs import Quarantine
from ratingflow.sources.scratch import materialize


def grade_predictions_job(
    spark: SparkSession,
    prediction_path: str,
    request_file: str,
    quarantine: Quarantine = Quarantine(),
    header: bool = True,
) -> DataFrame:
    """Match the nth prediction line to the nth valid request and return one row of counts and error metrics.

    A row is ``mismatched`` if either side is missing, the ids differ or the prediction is not a finite number.
    Mismatches are quarantined with their reason. Metrics cover the remaining rows whose request has a ``stars`` label.
    """
    requests, predictions = run_concurrently(
        spark,
        lambda: read_labelled_requests(spark, request_file, header),
        lambda: read_predictions(spark, prediction_path),
    )
    expected = requests.select("request_id", struct(*PAIR_KEYS).alias("asked"), "stars")
    actual = predictions.select(
        "request_id", struct(*PAIR_KEYS).alias("answered"), "prediction"
    )
    reason = first_failure_reason(
        {
            "no request": isnull("asked"),
            "no prediction": isnull("answered"),
            "ids differ": col("asked") != col("answered"),
            "prediction is not a finite number": isnull("prediction"),
        }
    )
    joined = materialize(
        expected.join(actual, "request_id", "full").withColumn("reason", reason)
    )
    quarantine.hold(
        "mismatches", joined.filter(isnotnull("reason")).drop("stars", "prediction")
    )

    error = when(isnull("reason"), col("prediction") - col("stars"))
    count_cols = {
        "request_rows": "asked",
        "prediction_rows": "answered",
        "mismatched": "reason",
        "labelled": error,
    }
    count_exprs = [count(column).alias(name) for name, column in count_cols.items()]
    return joined.agg(
        *count_exprs,
        rmse(error).alias("rmse"),
        mae(error).alias("mae"),
        *miss_counts(error)
    )
