"""Find businesses that share most of their raters, such as duplicate listings."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, floor, greatest, least, lit

from ratingflow.operators.joins import fan_out
from ratingflow.operators.matrix import RatingMatrix
from ratingflow.operators.ordering import add_running_totals
from ratingflow.operators.pairs import co_ratings
from ratingflow.operators.similarity import with_pair_ids
from ratingflow.sources.scratch import materialize


def find_overlapping_businesses(
    matrix: RatingMatrix, min_jaccard: float = 0.5, min_raters: int = 10
) -> DataFrame:
    """Return all pairs of businesses with at least ``min_raters`` each whose rater sets reach ``min_jaccard``.

    A qualifying pair shares at least ``min_jaccard`` of each rater list. With raters sorted by ascending rating
    count, the prefixes of both lists must therefore overlap (prefix filtering; Wang et al., SIGMOD 2012).
    Only the prefixes are self-joined, and the resulting candidate pairs are verified against the full lists. Unlike
    MinHash this has no false negatives, and a user who rated everything cannot put all businesses in one bucket.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    min_prefix_overlap = math.ceil(min_jaccard * min_raters / 2)
    degree = col("degree")
    with_degree = matrix.businesses.look_up(
        matrix.cells, matrix.degrees("item").filter(degree >= min_raters), "item"
    )
    ranked = add_running_totals(
        with_degree.select("item", "user_rows", "user", "degree"),
        ["item"],
        ["user_rows", "user"],
        position=lit(1),
    )
    prefix_rows = ranked.filter(
        col("position") <= degree - floor(min_jaccard * degree) + min_prefix_overlap
    )
    prefixes = materialize(prefix_rows.select("user", "item", "degree"))

    size_ratio = least("raters_a", "raters_b") / greatest("raters_a", "raters_b")
    candidate_pairs = (
        fan_out(
            prefixes.toDF("user", "a", "raters_a"),
            prefixes.toDF("user", "b", "raters_b"),
            ["user"],
        )
        .filter((col("a") < col("b")) & (size_ratio >= min_jaccard))
        .groupBy("a", "b", (col("raters_a") + col("raters_b")).alias("both_lists"))
        .count()
        .filter(col("count") >= min_prefix_overlap)
    )
    shared_ratings = co_ratings(matrix, candidate_pairs.drop("count"))
    overlap_counts = shared_ratings.groupBy("a", "b", "both_lists").agg(
        count("*").alias("co_raters")
    )
    jaccard = col("co_raters") / (col("both_lists") - col("co_raters"))
    pairs = overlap_counts.filter(jaccard >= min_jaccard).select(
        "a", "b", "co_raters", jaccard.alias("jaccard")
    )
    return with_pair_ids(matrix, pairs)
