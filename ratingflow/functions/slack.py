"""Floating-point error bounds for the moments of a business pair.

Sums of whole- and half-star ratings are exact regardless of order or how many raters are added and removed. Other
values can lose precision: 3.7 affects the last few digits, while 1e9 absorbs the other ratings entirely, and
subtracting it again does not recover them. Three ``slack_*`` columns bound the error of all five sums:

    error of sum_xx <= slack_x        error of sum_x <= sqrt(slack_n * slack_x)
    error of sum_yy <= slack_y        error of sum_y <= sqrt(slack_n * slack_y)
    error of sum_xy <= sqrt(slack_x * slack_y)

By the Cauchy-Schwarz inequality these bounds still hold when slacks are summed, so each update just adds its own.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, rint, when

from ratingflow.functions.correlation import ZERO_COVARIANCE_TOLERANCE

ERROR_BOUND_COLUMNS = ("slack_n", "slack_x", "slack_y")

# Moments with non-negative terms, in the same order as the error bounds derived from them.
MAGNITUDE_COLUMNS = ("co_raters", "sum_xx", "sum_yy")

# The same three sums over all added and removed terms, used for moments computed by subtraction.
TURNOVER_COLUMNS = tuple(f"{name}_turnover" for name in MAGNITUDE_COLUMNS)

# Approximate maximum rounding error for a correlation to be considered reliable.
TOLERANCE = 1e-10

# For ratings up to this magnitude, sums stay exact for over 100 billion co-raters.
_MAX_EXACT_STARS = 128
_MACHINE_EPSILON = 2.0**-52
# Products of sums of squares between this value and its reciprocal neither overflow nor underflow.
_MIN_SUM_OF_SQUARES = 1e-100


def is_exactly_summable(stars: Column) -> Column:
    """Check whether these ratings, their squares and their products can be summed without rounding error."""
    return (F.abs(stars) <= _MAX_EXACT_STARS) & (stars * 2 == rint(stars * 2))


def summation_error_bounds(
    is_inexact: Column, num_additions: Column, magnitudes: list[Column]
) -> dict[str, Column]:
    """Return error bounds for sums whose absolute terms add up to ``magnitudes`` (Higham, 2002, ch. 4).

    ``magnitudes`` must follow the order of ``MAGNITUDE_COLUMNS``.
    """
    relative_error = (num_additions + 3) * _MACHINE_EPSILON
    return {
        name: when(is_inexact, relative_error * magnitude).otherwise(0.0)
        for name, magnitude in zip(ERROR_BOUND_COLUMNS, magnitudes)
    }


def initial_error_bounds(
    is_inexact: Column, magnitude_cols: Sequence[str] = MAGNITUDE_COLUMNS
) -> dict[str, Column]:
    """Return error bounds for newly aggregated moments. Pass ``TURNOVER_COLUMNS`` if any terms were subtracted."""
    return summation_error_bounds(
        is_inexact, col(magnitude_cols[0]), [col(name) for name in magnitude_cols]
    )


def is_numerically_unstable() -> Column:
    """Check whether a row's error bounds are too large to determine its correlation, or whether one is defined."""

    def determinant_sql(a: str, b: str) -> str:
        return f"(co_raters * sum_{a}{b} - sum_{a} * sum_{b})"

    def error_bound_sql(a: str, b: str) -> str:
        error_a, error_b = (f"sqrt(slack_n * slack_{side})" for side in (a, b))
        product_error = f"abs(sum_{a}) * {error_b} + abs(sum_{b}) * {error_a} + {error_a} * {error_b}"
        return f"(3 * co_raters * sqrt(slack_{a} * slack_{b}) + {product_error})"

    stability_checks = [
        *[
            f"sum_{side}{side} BETWEEN {_MIN_SUM_OF_SQUARES}d AND {1 / _MIN_SUM_OF_SQUARES}d"
            for side in "xy"
        ],
        *[
            f"{error_bound_sql(side, side)} <= {TOLERANCE}d * {determinant_sql(side, side)}"
            for side in "xy"
        ],
        f"{error_bound_sql('x', 'y')} <= {TOLERANCE}d * sqrt({determinant_sql('x', 'x')} * {determinant_sql('y', 'y')})",
        f"{error_bound_sql('x', 'y')} + {ZERO_COVARIANCE_TOLERANCE}d * co_raters * sqrt(sum_xx * sum_yy) < abs({determinant_sql('x', 'y')})",
    ]
    return expr(f"slack_n > 0 AND NOT ({' AND '.join(stability_checks)})")
