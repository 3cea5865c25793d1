"""Expressions for blending, ranking and evaluating scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, rint, sqrt, try_divide

from ratingflow.settings import MODEL_BLEND_WEIGHT


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate to the weighted sum divided by the sum of absolute weights; null if all weights are zero or null."""
    return try_divide(F.sum(weight * value), F.sum(F.abs(weight)))


def blend(
    model_score: Column, cf_score: Column, alpha: float = MODEL_BLEND_WEIGHT
) -> Column:
    """Return the hybrid score, weighting the model by ``alpha`` and collaborative filtering by ``1 - alpha``."""
    return alpha * model_score + (1 - alpha) * cf_score


def ranking_key(value: Column, decimals: int) -> Column:
    """Return an integer-valued sort key that orders like ``round(value, decimals)`` without a per-row decimal."""
    return rint(value * 10.0**decimals)


def desc_rounded(column: str, decimals: int) -> Column:
    """Return a descending sort expression that treats values equal to ``decimals`` places as ties."""
    return ranking_key(col(column), decimals).desc()


def rmse(error: Column) -> Column:
    """Aggregate errors to the root mean squared error."""
    return sqrt(avg(error * error))


def mae(error: Column) -> Column:
    """Aggregate errors to the mean absolute error."""
    return avg(F.abs(error))
