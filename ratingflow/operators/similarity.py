"""Item-item similarity between businesses, computed over the users who rated both.

A pair of businesses is identified by the codes ``a`` and ``b``, with ``a <= b``, or by the ids ``item_a`` and ``item_b``.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from ratingflow.functions.correlation import (
    MOMENTS,
    amplify,
    moment_sums,
    moment_terms,
    pearson,
    similarity_fallback,
)
from ratingflow.functions.slack import (
    MAGNITUDE_COLUMNS,
    ERROR_BOUND_COLUMNS,
    TURNOVER_COLUMNS,
    initial_error_bounds,
    is_numerically_unstable,
    is_exactly_summable,
)
from ratingflow.operators.exact import exact_leave_one_out_correlations, settle
from ratingflow.operators.joins import balanced_lookup, semi_join
from ratingflow.operators.matrix import RatingMatrix
from ratingflow.operators.ordering import assign_chunks
from ratingflow.operators.pairs import co_ratings, compute_supported_pairs
from ratingflow.operators.ratings import CHUNK_SIZE
from ratingflow.settings import Neighbourhood
from ratingflow.sources.scratch import materialize, transient_shuffles


def compute_pair_correlations(
    matrix: RatingMatrix, min_co_raters: int, touching: DataFrame | None = None
) -> DataFrame:
    """Compute the supported pairs with their error bounds and a ``correlation`` that is accurate for any finite stars."""
    return with_correlation(
        matrix, compute_supported_pairs(matrix, min_co_raters, touching), min_co_raters
    )


def with_correlation(
    matrix: RatingMatrix,
    moments: DataFrame,
    min_co_raters: int,
    extra_keys: Sequence[str] = (),
    co_ratings_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add error bounds and the ``correlation`` to moments aggregated over this matrix, or over subsets of it.

    Args:
        moments: Pair moments. If they were derived by subtraction, they must include ``TURNOVER_COLUMNS``.
        extra_keys: Additional key columns, such as a fold, that identify the subset a row of moments covers.
        co_ratings_fn: Given a table of keys, returns the stars ``x`` and ``y`` of each common rater in that subset.
    """
    if _has_only_plain_stars(matrix):
        return moments.withColumns(
            {
                **dict.fromkeys(ERROR_BOUND_COLUMNS, lit(0.0)),
                "correlation": pearson(min_co_raters),
            }
        )
    with_bounds = _with_error_bounds(matrix, moments)
    return settle(
        with_bounds,
        [*extra_keys, "a", "b"],
        min_co_raters,
        co_ratings_fn or partial(_get_co_ratings, matrix),
    )


def leave_one_out_correlations(matrix: RatingMatrix, min_co_raters: int) -> DataFrame:
    """Compute each pair ``a < b``'s ``correlation`` with each common ``user`` left out, if enough raters remain."""
    pairs = compute_supported_pairs(matrix, min_co_raters + 1).filter("a != b")
    user_terms = moment_terms(col("x"), col("y"))
    join_keys = ["a", "b", "x", "y"]
    remaining_moments = {name: col(name) - user_terms[name] for name in MOMENTS}
    turnover = {
        name: col(magnitude) + user_terms[magnitude]
        for name, magnitude in zip(TURNOVER_COLUMNS, MAGNITUDE_COLUMNS)
    }
    moments = _get_co_ratings(matrix, pairs).withColumns(remaining_moments | turnover)
    # Exploding a single-element array blocks predicate pushdown, so a later filter does not recompute the correlation.
    output_cols = (
        "a",
        "b",
        "user",
        explode(array(pearson(min_co_raters))).alias("correlation"),
    )
    if _has_only_plain_stars(matrix):
        return moments.select(*output_cols)
    with_bounds = _with_error_bounds(matrix, moments)
    stable_df = with_bounds.filter(~is_numerically_unstable()).select(*output_cols)
    unstable_df = with_bounds.filter(is_numerically_unstable())
    if unstable_df.isEmpty():
        return stable_df
    exact_df = materialize(
        exact_leave_one_out_correlations(
            semi_join(with_bounds, unstable_df, "a", "b"), ["a", "b"]
        )
    )
    return stable_df.union(
        balanced_lookup(
            unstable_df.select(*join_keys, "user"), exact_df, join_keys
        ).select(*stable_df.columns)
    )


def _get_co_ratings(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    return co_ratings(matrix, pairs).withColumnsRenamed(
        {"stars_a": "x", "stars_b": "y"}
    )


def _has_only_plain_stars(matrix: RatingMatrix) -> bool:
    return matrix.cells.filter(~is_exactly_summable(col("stars"))).isEmpty()


def _with_error_bounds(matrix: RatingMatrix, moments: DataFrame) -> DataFrame:
    """Materialize moments with error bounds, which are zero if both businesses' stars are all exactly summable."""
    inexact_cells = matrix.cells.filter(~is_exactly_summable(col("stars")))
    inexact_items = materialize(
        inexact_cells.select("item", lit(True).alias("is_rounded")).distinct()
    )
    for side in "ab":
        moments = matrix.businesses.look_up(
            moments, inexact_items.toDF(side, f"{side}_is_rounded"), side, "left"
        )
    magnitude_cols = (
        TURNOVER_COLUMNS
        if set(TURNOVER_COLUMNS) <= set(moments.columns)
        else MAGNITUDE_COLUMNS
    )
    return materialize(
        moments.withColumns(
            initial_error_bounds(
                col("a_is_rounded") | col("b_is_rounded"), magnitude_cols
            )
        )
    )


def _correlation(moments: DataFrame, min_co_raters: int) -> Column:
    """Return the existing ``correlation`` column if there is one, or else compute it from the moments."""
    return (
        col("correlation")
        if "correlation" in moments.columns
        else pearson(min_co_raters)
    )


def compute_pair_moments(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    """Compute the moments of the given distinct pairs; ``co_raters`` is 0 for a pair without common raters."""
    with transient_shuffles(pairs.sparkSession):
        pairs = materialize(pairs.select("a", "b"))
    moments = (
        co_ratings(matrix, pairs)
        .groupBy("a", "b")
        .agg(*moment_sums(col("stars_a"), col("stars_b")))
    )
    return pairs.join(moments, ["a", "b"], "left").fillna({"co_raters": 0})


def named_co_ratings(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    """Return the ``co_ratings`` with the ids ``item_a``, ``item_b`` and ``user_id`` alongside their codes.

    Co-ratings far outnumber ratings, so the ids are decoded on the ratings and carried through the join.
    """
    decoded = matrix.decode(
        matrix.cells.withColumns({"rater": col("user"), "rated": col("item")})
    )
    rating_struct = struct("stars", "business_id", "user_id")
    cells = decoded.select("rater", "rated", "item_rows", rating_struct).toDF(
        "user", "item", "item_rows", "rating"
    )
    with transient_shuffles(pairs.sparkSession):
        cells = materialize(cells)
    fields = {
        "item_a": "rating_a.business_id",
        "item_b": "rating_b.business_id",
        "user_id": "rating_a.user_id",
        "stars_a": "rating_a.stars",
        "stars_b": "rating_b.stars",
    }
    co_ratings_df = co_ratings(matrix.with_cells(cells), pairs, "rating")
    return co_ratings_df.select(
        *pairs.columns,
        "user",
        *[col(field).alias(name) for name, field in fields.items()],
    )


def common_raters(
    matrix: RatingMatrix, pairs: DataFrame, piece_size: int = CHUNK_SIZE
) -> DataFrame:
    """Collect the sorted ids of each pair's common raters in numbered chunks, keyed by ``item_a`` and ``item_b``.

    ``pairs`` must include ``co_raters``, so that only the pairs that need several chunks are ranked.
    """
    pairs, fits_one_chunk = (
        materialize(pairs.select("a", "b", "co_raters")),
        col("co_raters") <= piece_size,
    )
    small_pairs, large_pairs = (
        pairs.filter(condition).drop("co_raters")
        for condition in (fits_one_chunk, ~fits_one_chunk)
    )
    group_keys = ["item_a", "item_b", "piece"]
    raters_df = (
        named_co_ratings(matrix, small_pairs)
        .withColumn("piece", lit(0).cast("long"))
        .select(*group_keys, "user_id")
    )
    if not large_pairs.isEmpty():
        items = large_pairs.select(explode(array("a", "b")).alias("item"))
        co_ratings_df = co_ratings(
            matrix.with_cells(materialize(semi_join(matrix.cells, items, "item"))),
            large_pairs,
        )
        chunked = with_pair_ids(
            matrix, assign_chunks(co_ratings_df, ["a", "b"], ["user"], piece_size)
        )
        raters_df = raters_df.union(
            matrix.users.decode(chunked, user="user_id").select(*raters_df.columns)
        )
    return raters_df.groupBy(*group_keys).agg(
        sort_array(collect_list("user_id")).alias("raters")
    )


def co_rated_means(moments: DataFrame) -> DataFrame:
    """Add ``mean_a`` and ``mean_b``: each business's mean stars over the common raters only."""
    count = col("co_raters")
    return moments.withColumns(
        {"mean_a": col("sum_x") / count, "mean_b": col("sum_y") / count}
    )


def centre_ratings(
    matrix: RatingMatrix, moments: DataFrame, named: bool = False
) -> DataFrame:
    """Return these pairs' co-ratings, both raw and centred on the co-rated means; keyed by ids if ``named``."""
    means = co_rated_means(moments).select("a", "b", "co_raters", "mean_a", "mean_b")
    centred_cols = [
        (col(f"stars_{side}") - col(f"mean_{side}")).alias(f"centred_{side}")
        for side in "ab"
    ]
    co_ratings_fn, keys = (
        (named_co_ratings, ["item_a", "item_b", "user_id"])
        if named
        else (co_ratings, ["a", "b", "user"])
    )
    return co_ratings_fn(matrix, means).select(
        *keys, "co_raters", "stars_a", "stars_b", *centred_cols
    )


def with_weights(moments: DataFrame, settings: Neighbourhood) -> DataFrame:
    """Add each pair's nullable ``correlation``, its ``similarity`` with the fallback applied, and its ``weight``."""
    return (
        moments.withColumn("correlation", _correlation(moments, settings.min_co_raters))
        .withColumn(
            "similarity",
            similarity_fallback(col("correlation"), settings.fallback_similarity),
        )
        .withColumn("weight", amplify(col("similarity"), settings.rho))
    )


def filter_correlated_pairs(moments: DataFrame, min_co_raters: int) -> DataFrame:
    """Keep the pairs with a non-null correlation, and add it as ``similarity``."""
    return moments.withColumn(
        "similarity", _correlation(moments, min_co_raters)
    ).filter(isnotnull("similarity"))


def symmetrize_pairs(pairs: DataFrame, *value_cols: Column | str) -> DataFrame:
    """Emit each pair in both directions, as ``item``, ``neighbour`` and ``value_cols``."""
    exploded = pairs.withColumn("item", explode(array_distinct(array("a", "b"))))
    neighbour = when(col("item") == col("a"), col("b")).otherwise(col("a"))
    return exploded.select("item", neighbour.alias("neighbour"), *value_cols)


def positive_links(
    matrix: RatingMatrix, min_co_raters: int, touching: DataFrame | None = None
) -> DataFrame:
    """Return positively correlated pairs of distinct businesses in both directions, with ``co_raters`` and ``similarity``."""
    pairs = filter_correlated_pairs(
        compute_pair_correlations(matrix, min_co_raters, touching), min_co_raters
    )
    return symmetrize_pairs(
        pairs.filter("a != b AND similarity > 0"), "co_raters", "similarity"
    )


def with_pair_ids(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    """Replace the codes ``a`` and ``b`` with the business ids ``item_a`` and ``item_b``."""
    return matrix.businesses.decode(pairs, a="item_a", b="item_b")


def with_pair_codes(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    """Add the codes ``a`` and ``b`` to the pairs whose ``item_a`` and ``item_b`` both have ratings."""
    encoded = matrix.businesses.encode(
        matrix.businesses.encode(pairs, "item_a", "a"), "item_b", "b"
    )
    return encoded.select(*pairs.columns, "a", "b")


def item_similarity(
    matrix: RatingMatrix,
    settings: Neighbourhood = Neighbourhood(),
    touching: DataFrame | None = None,
) -> DataFrame:
    """Build the similarity table, keyed by business id: every supported pair with its means, similarity and weight."""
    pairs = with_weights(
        co_rated_means(
            compute_pair_correlations(matrix, settings.min_co_raters, touching)
        ),
        settings,
    )
    columns = "a", "b", "co_raters", "mean_a", "mean_b", "similarity", "weight"
    return with_pair_ids(matrix, pairs.select(*columns))
