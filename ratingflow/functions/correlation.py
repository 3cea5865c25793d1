"""Pearson correlation from additive moments.

Six sums summarize the co-ratings ``x`` and ``y`` of two businesses. They support map-side aggregation and
incremental addition or removal of a rater, and are exact for whole- and half-star ratings. Spark's built-in
``corr`` has none of these properties: it fails on a constant column and does not detect a covariance of
exactly zero, where the similarity switches to its fallback value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    nanvl,
    signum,
    sqrt,
    try_divide,
    when,
)

MOMENTS = ("co_raters", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy")

# Ratings such as 3.7 have no exact binary representation and introduce rounding error in the sums.
# A covariance this small relative to those sums is treated as zero.
ZERO_COVARIANCE_TOLERANCE = 1e-13

# Up to this limit, products of sums of whole- and half-star ratings are exact as doubles, and the tolerance above
# is below their smallest nonzero covariance. Larger products are computed with decimals.
_MAX_SAFE_PRODUCT = 1e12
_MAX_EXACT_SUM = 2.0**51


def moment_terms(x: Column, y: Column) -> dict[str, Column]:
    """Return a single co-rater's contribution to each moment."""
    return dict(zip(MOMENTS, (lit(1), x, y, x * x, y * y, x * y)))


def moment_sums(x: Column, y: Column) -> list[Column]:
    """Return the aggregate expressions that compute the moments of a group of co-ratings."""
    return [F.sum(term).alias(name) for name, term in moment_terms(x, y).items()]


def pearson(min_co_raters: int) -> Column:
    """Compute Pearson correlation from the moment columns; null for too few co-raters or zero covariance."""
    n, sum_x, sum_y, sum_xx, sum_yy, sum_xy = map(col, MOMENTS)
    covariance = n * sum_xy - sum_x * sum_y
    variance_product = (n * sum_xx - sum_x * sum_x) * (n * sum_yy - sum_y * sum_y)
    has_covariance = F.abs(covariance) > ZERO_COVARIANCE_TOLERANCE * n * sqrt(
        sum_xx * sum_yy
    )
    correlation = nanvl(try_divide(covariance, sqrt(variance_product)), lit(None))
    needs_decimals = (
        n * greatest(sum_xx, sum_yy) > _MAX_SAFE_PRODUCT
    ) & _has_exact_sums()
    return when(
        n >= min_co_raters,
        when(needs_decimals, _exact_correlation()).when(has_covariance, correlation),
    )


def _has_exact_sums() -> Column:
    remainder_sum = " + ".join(f"abs({name} % 0.25d)" for name in MOMENTS[1:])
    return expr(
        f"{remainder_sum} = 0 AND greatest(sum_xx, sum_yy) <= {_MAX_EXACT_SUM}d"
    )


def _exact_correlation() -> Column:
    def determinant_sql(*names: str) -> str:
        a, b, c, d = (
            f"try_cast(try_cast(4 * {name} AS BIGINT) AS DECIMAL(18))" for name in names
        )
        return f"double({a} * {b} - {c} * {d})"

    covariance, x_variance, y_variance = (
        determinant_sql("co_raters", f"sum_{a}{b}", f"sum_{a}", f"sum_{b}")
        for a, b in ("xy", "xx", "yy")
    )
    return expr(
        f"try_divide(nullif({covariance}, 0), sqrt({x_variance} * {y_variance}))"
    )


def similarity_fallback(correlation: Column, default: float) -> Column:
    """Return the correlation, or ``default`` if it is null."""
    return coalesce(correlation, lit(float(default)))


def amplify(similarity: Column, rho: float | Column) -> Column:
    """Apply case amplification: raise the magnitude to ``rho``, preserving the sign, to favour strong similarities."""
    return signum(similarity) * F.pow(F.abs(similarity), rho)
