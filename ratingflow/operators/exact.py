"""Correlations that are right for any finite stars.

Nearly every pair is settled by its floating-point moments. The few whose slack leaves doubt are counted again from
their common ratings in decimal arithmetic that never rounds, with each star taken as it is written: 3.7 is 37/10.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from decimal import Context, Decimal, localcontext
from itertools import groupby, islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratingflow.functions.correlation import MOMENTS, pearson
from ratingflow.functions.slack import (
    MAGNITUDE_COLUMNS,
    ERROR_BOUND_COLUMNS,
    is_numerically_unstable,
    is_exactly_summable,
    summation_error_bounds,
)
from ratingflow.operators.joins import balanced_lookup
from ratingflow.sources.scratch import materialize

# The task code below travels with the job, so executors do not need this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Enough digits for the square of the largest double next to that of the smallest.
_EXACT_CONTEXT = Context(prec=1_500)
_ROUNDED_CONTEXT = Context(prec=25)
_BATCH_SIZE = 1_000
_SUMS_SCHEMA = "sums array<string>"

_Reducer = Callable[[Iterable[dict]], dict]


def settle(
    moments: DataFrame,
    keys: Sequence[str],
    min_co_raters: int,
    common_ratings: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add ``correlation`` to stored moments with their slack, after recounting the supported pairs that are in doubt.

    Args:
        common_ratings: For a table of ``keys``, one row per pair and common rater with the stars ``x`` and ``y``.
    """
    doubtful = (col("co_raters") >= min_co_raters) & is_numerically_unstable()
    settled = moments.select(
        *keys,
        *MOMENTS,
        *ERROR_BOUND_COLUMNS,
        pearson(min_co_raters).alias("correlation"),
    )
    if moments.where(doubtful).isEmpty():
        return settled
    recounted = compute_exact_moments(
        common_ratings(moments.where(doubtful).select(*keys)), keys
    )
    return settled.where(~doubtful).unionByName(recounted)


def compute_exact_moments(common_ratings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per pair its moments, rounded only once, their slack, and the true ``correlation`` or null without covariance.

    Equal ratings are counted first, and the others are summed where they lie. A pair's own task then adds up at most
    one row per partition, however many raters it has.
    """
    figures = (
        "co_raters long, sums array<double>, is_rounded boolean, correlation double"
    )
    totals = _reduce_by_pair(
        _compute_partial_sums(_count_rating_pairs(common_ratings, keys), keys),
        keys,
        _compute_correlation,
        figures,
    )
    named = totals.withColumns(
        {name: col("sums")[place] for place, name in enumerate(MOMENTS[1:])}
    )
    slack = summation_error_bounds(
        col("is_rounded"), lit(0), [col(name) for name in MAGNITUDE_COLUMNS]
    )
    return named.withColumns(slack).select(
        *keys, *MOMENTS, *ERROR_BOUND_COLUMNS, "correlation"
    )


def exact_leave_one_out_correlations(
    common_ratings: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Per pair and distinct ``x`` and ``y``, the true ``correlation`` once one rater with those stars is left out.

    A pair is summed once. Unrounded sums give every term back, so each rater then costs one subtraction.
    """
    counted = materialize(_count_rating_pairs(common_ratings, keys))
    totals = materialize(
        _reduce_by_pair(
            _compute_partial_sums(counted, keys),
            keys,
            _merge_partial_sums,
            _SUMS_SCHEMA,
        )
    )
    with_totals = balanced_lookup(counted, totals, keys)
    return _reduce_by_pair(
        with_totals, [*keys, "x", "y"], _leave_one_out_correlation, "correlation double"
    )


def _count_rating_pairs(common_ratings: DataFrame, keys: Sequence[str]) -> DataFrame:
    x, y = col("x"), col("y")
    return (
        common_ratings.groupBy(*keys, x, y)
        .count()
        .withColumn("is_plain", is_exactly_summable(x) & is_exactly_summable(y))
    )


def _compute_partial_sums(counted: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _reduce_by_pair(counted, keys, _sum_ratings, _SUMS_SCHEMA).repartition(*keys)


def _reduce_by_pair(
    rows: DataFrame, keys: Sequence[str], fold: _Reducer, results: str
) -> DataFrame:
    """One row per partition and pair. The rows of a pair stream through ``fold`` and are never held together."""
    columns = StructType([*rows.select(*keys).schema, *StructType.fromDDL(results)])
    schema = to_arrow_schema(columns)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        folded = (
            pair | fold(group)
            for pair, group in groupby(
                records, lambda row: {key: row[key] for key in keys}
            )
        )
        while some := list(islice(folded, _BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(some, schema)

    return rows.sortWithinPartitions(*keys).mapInArrow(fold_partition, columns)


def _sum_columns(rows: Iterable[Iterable[Decimal]]) -> list[Decimal]:
    totals = [Decimal(0)] * (len(MOMENTS) + 1)
    for terms in rows:
        totals = [total + term for total, term in zip(totals, terms)]
    return totals


def _sum_ratings(ratings: Iterable[dict]) -> dict:
    def terms(rating: dict) -> list[Decimal]:
        x = Decimal(repr(rating["x"]))
        y = Decimal(repr(rating["y"]))
        return [
            rating["count"] * term
            for term in (1, x, y, x * x, y * y, x * y, not rating["is_plain"])
        ]

    with localcontext(_EXACT_CONTEXT):
        return {"sums": [str(total) for total in _sum_columns(map(terms, ratings))]}


def _merge_partial_sums(partial_sums: Iterable[dict]) -> dict:
    with localcontext(_EXACT_CONTEXT):
        return {
            "sums": [
                str(total)
                for total in _sum_columns(
                    map(Decimal, part["sums"]) for part in partial_sums
                )
            ]
        }


def _leave_one_out_correlation(rating_with_totals: Iterable[dict]) -> dict:
    (row,) = rating_with_totals
    return {
        "correlation": _compute_correlation([row, _sum_ratings([row | {"count": -1}])])[
            "correlation"
        ]
    }


def _compute_correlation(partial_sums: Iterable[dict]) -> dict:
    with localcontext(_EXACT_CONTEXT):
        n, x, y, xx, yy, xy, not_plain = map(
            Decimal, _merge_partial_sums(partial_sums)["sums"]
        )
        covariance = n * xy - x * y
        x_spread = n * xx - x * x
        y_spread = n * yy - y * y
    with localcontext(_ROUNDED_CONTEXT):
        correlation = (
            float(covariance / (x_spread * y_spread).sqrt()) if covariance else None
        )
    sums = [float(total) for total in (x, y, xx, yy, xy)]
    return {
        "co_raters": int(n),
        "sums": sums,
        "is_rounded": not_plain > 0,
        "correlation": correlation,
    }
