"""Backtest on the rating feed, week by week, to measure the benefit of refreshing the model weekly.

All weeks are evaluated in one pass. Each rating gets a validity interval in weeks. A pair's moments as of a
week are the cumulative sum over co-ratings that have started, minus those that have ended. Where that
subtraction loses too much precision, the result is recomputed exactly from that week's co-ratings. Weeks are
identified by their Monday, in days since the Unix epoch.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    lead,
    least,
    lit,
    stack,
    struct,
    unix_date,
    when,
)

from ratingflow.functions.correlation import MOMENTS, moment_terms
from ratingflow.functions.scores import rmse
from ratingflow.functions.slack import MAGNITUDE_COLUMNS, TURNOVER_COLUMNS
from ratingflow.functions.times import utc_week
from ratingflow.operators.events import event_version, latest_events, reviews
from ratingflow.operators.item_cf import ItemCF
from ratingflow.operators.joins import fan_out
from ratingflow.operators.matrix import CODE_COLUMNS, RatingMatrix, distinct_items
from ratingflow.operators.pairs import co_ratings, compute_supported_pairs
from ratingflow.operators.ratings import PAIR_KEYS, resolve_ratings
from ratingflow.operators.sieve import split_by_bloom_filter
from ratingflow.operators.similarity import (
    symmetrize_pairs,
    filter_correlated_pairs,
    with_correlation,
)
from ratingflow.settings import Neighbourhood
from ratingflow.sources.scratch import materialize

_BEFORE_THE_FEED, _FOREVER = -(2**31), 2**31 - 1
_SUM_COLUMNS = (*MOMENTS, *TURNOVER_COLUMNS)


def run_weekly_backtest(
    ratings: DataFrame, events: DataFrame, settings: Neighbourhood = Neighbourhood()
) -> DataFrame:
    """Return the RMSE of a frozen model and of one refreshed each Monday, on the reviews received in each week."""
    week = unix_date(utc_week("received_at"))
    intervals = materialize(
        _build_rating_intervals(ratings, latest_events(events, since=week + 7))
    )
    matrix = RatingMatrix.of(intervals, "since", "until")
    requests = (
        reviews(events)
        .select("event_id", *PAIR_KEYS, "stars", week.alias("week"))
        .distinct()
        .withColumn("as_of", explode(array(lit(_BEFORE_THE_FEED), "week")))
    )
    encoded_requests = materialize(matrix.encode(requests))
    predictions = _build_model_as_of(matrix, encoded_requests, settings).predict_coded(
        encoded_requests
    )

    error = col("prediction") - col("stars")
    is_frozen = col("as_of") == _BEFORE_THE_FEED
    return predictions.groupBy(date_from_unix_date("week").alias("week_start")).agg(
        count_if(is_frozen).alias("scored"),
        rmse(when(is_frozen, error)).alias("frozen_rmse"),
        rmse(when(~is_frozen, error)).alias("refreshed_rmse"),
    )


def _build_rating_intervals(ratings: DataFrame, weekly_events: DataFrame) -> DataFrame:
    """Return each pair's ratings with their validity interval, from week ``since`` (inclusive) to ``until`` (exclusive).

    Most pairs have no events, so they get a single interval and skip the shuffle and sort by week.
    """
    splits = split_by_bloom_filter(ratings, weekly_events, PAIR_KEYS)
    possibly_changed, unchanged = (
        resolve_ratings(split).withColumn("since", lit(_BEFORE_THE_FEED))
        for split in splits
    )
    changes = possibly_changed.unionByName(weekly_events, allowMissingColumns=True)
    pair_window = Window.partitionBy(*PAIR_KEYS).orderBy("since")
    intervals = changes.select(
        *PAIR_KEYS,
        F.max(event_version()).over(pair_window)["stars"].alias("stars"),
        "since",
        lead("since", 1, _FOREVER).over(pair_window).alias("until"),
    )
    return intervals.unionByName(unchanged.withColumn("until", lit(_FOREVER)))


def _build_model_as_of(
    matrix: RatingMatrix, encoded_requests: DataFrame, settings: Neighbourhood
) -> ItemCF:
    """Build a point-in-time model with the user histories and similarities each request needs for its ``as_of`` week."""
    # A rating has at most one interval per week, which bounds the size of these lists.
    intervals = collect_list(struct("stars", "since", "until")).alias("spans")
    intervals_by_pair = matrix.cells.groupBy(*CODE_COLUMNS).agg(
        F.max("stars").alias("stars"), intervals
    )
    all_time_matrix = matrix.with_cells(materialize(intervals_by_pair))
    pairs = compute_supported_pairs(
        all_time_matrix, settings.min_co_raters, distinct_items(encoded_requests)
    )
    requested_items = encoded_requests.select("as_of", "item").distinct()
    moments = (
        fan_out(
            requested_items,
            materialize(
                symmetrize_pairs(
                    _steps(all_time_matrix, pairs), "a", "b", "step", *_SUM_COLUMNS
                )
            ),
            ["item"],
        )
        .filter(col("step") <= col("as_of"))
        .groupBy("as_of", col("item").alias("requested"), "neighbour", "a", "b")
        .agg(*[F.sum(name).alias(name) for name in _SUM_COLUMNS])
    )

    def get_co_ratings_as_of(as_of_pairs: DataFrame) -> DataFrame:
        return _build_co_rating_intervals(all_time_matrix, as_of_pairs).filter(
            _is_current()
        )

    scope = ["as_of", "requested", "neighbour"]
    correlations = with_correlation(
        matrix, moments, settings.min_co_raters, scope, get_co_ratings_as_of
    )
    similarities = filter_correlated_pairs(correlations, settings.min_co_raters).select(
        *scope, "similarity"
    )
    histories = fan_out(
        encoded_requests.select("as_of", "user").distinct(), matrix.cells, ["user"]
    )
    as_of_matrix = matrix.with_cells(histories.filter(_is_current()))
    return ItemCF.from_links(
        as_of_matrix,
        similarities.withColumnRenamed("requested", "item"),
        settings,
        scope=["as_of"],
    )


def _is_current() -> Column:
    return (col("since") <= col("as_of")) & (col("as_of") < col("until"))


def _build_co_rating_intervals(
    all_time_matrix: RatingMatrix, pairs: DataFrame
) -> DataFrame:
    """Return each user's ratings ``x`` and ``y`` of a business pair, both valid from week ``since`` to ``until``."""
    return (
        co_ratings(all_time_matrix, pairs, "spans")
        .withColumn("span_a", explode("spans_a"))
        .withColumn("span_b", explode("spans_b"))
        .select(
            *pairs.columns,
            col("span_a.stars").alias("x"),
            col("span_b.stars").alias("y"),
            greatest("span_a.since", "span_b.since").alias("since"),
            least("span_a.until", "span_b.until").alias("until"),
        )
        .filter(col("since") < col("until"))
    )


def _steps(all_time_matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    """Return each pair's moment deltas for week ``step``, and their turnover (total magnitude added or removed)."""
    terms = moment_terms(col("x"), col("y"))
    return (
        _build_co_rating_intervals(all_time_matrix, pairs.select("a", "b"))
        .select(
            "*", stack(lit(2), "since", lit(1), "until", lit(-1)).alias("step", "sign")
        )
        .filter(col("step") < _FOREVER)
        .groupBy("a", "b", "step")
        .agg(
            *[F.sum(col("sign") * term).alias(name) for name, term in terms.items()],
            *[
                F.sum(terms[magnitude_col]).alias(name)
                for name, magnitude_col in zip(TURNOVER_COLUMNS, MAGNITUDE_COLUMNS)
            ],
        )
    )
