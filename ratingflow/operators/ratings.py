"""Validate and deduplicate ratings, and group them by business or by user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    sort_array,
    struct,
    xxhash64,
)

from ratingflow.functions.validity import is_finite, rating_rejection_reason
from ratingflow.operators.bundles import count_by_key
from ratingflow.operators.joins import fits_broadcast
from ratingflow.operators.ordering import assign_chunks
from ratingflow.operators.sieve import split_by_bloom_filter
from ratingflow.sides import ENTITY_TYPES

PAIR_KEYS = ["user_id", "business_id"]

# Maximum number of entries per array or map, so that a popular business never produces an oversized row.
CHUNK_SIZE = 1_000


def project_pairs(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the user id, business id and any ``extra_cols`` from the rows where both ids are non-null."""
    return df.filter(isnotnull("user_id") & isnotnull("business_id")).select(
        *PAIR_KEYS, *extra_cols
    )


def valid_ratings(ratings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the ratings with both ids and finite stars, including duplicates."""
    return project_pairs(ratings, "stars", *extra_cols).filter(is_finite("stars"))


def invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows that ``valid_ratings`` rejects, each with a ``reason``."""
    return ratings.withColumn("reason", rating_rejection_reason()).filter(
        isnotnull("reason")
    )


def distinct_ratings(ratings: DataFrame) -> DataFrame:
    """Return the valid ratings without exact duplicates; rows with conflicting stars are all kept."""
    return valid_ratings(ratings).distinct()


def rated_ids(ratings: DataFrame, id_col: str) -> DataFrame:
    """Return the distinct values of ``user_id`` or ``business_id`` among the valid ratings."""
    return valid_ratings(ratings).select(id_col).distinct()


def explode_by_entity(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each row into two, keyed by ``side`` and ``entity_id``: one for its user and one for its business."""
    entities = [
        struct(
            lit(entity_type.name).alias("side"), col(entity_type.key).alias("entity_id")
        )
        for entity_type in ENTITY_TYPES
    ]
    return df.select(inline(array(*entities)), *extra_cols)


def resolve_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate to one rating per user and business, keeping the highest so that row order never matters.

    A pair whose hash occurs once has no duplicates, so for a large table only the hashes and the possible duplicates
    are shuffled.
    """
    valid_df = valid_ratings(ratings)
    max_stars = F.max("stars").alias("stars")
    if valid_df.isStreaming or fits_broadcast(valid_df):
        return valid_df.groupBy(*PAIR_KEYS).agg(max_stars)
    hashed_df = valid_df.withColumn("pair_hash", xxhash64(*PAIR_KEYS))
    possible_duplicates, unique_df = split_by_bloom_filter(
        hashed_df,
        count_by_key(hashed_df, "pair_hash", "count").filter("count > 1"),
        ["pair_hash"],
    )
    return unique_df.drop("pair_hash").union(
        possible_duplicates.groupBy(*PAIR_KEYS).agg(max_stars)
    )


def resolve_with_conflicts(ratings: DataFrame) -> DataFrame:
    """Deduplicate like ``resolve_ratings``, adding each pair's ``rating_rows`` and ``distinct_stars`` counts."""
    counts_by_stars = valid_ratings(ratings).groupBy(*PAIR_KEYS, "stars").count()
    return counts_by_stars.groupBy(*PAIR_KEYS).agg(
        F.max("stars").alias("stars"),
        F.sum("count").alias("rating_rows"),
        count("*").alias("distinct_stars"),
    )


def business_raters(ratings: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Collect each business's sorted raters, in chunks. A user appears once per distinct stars value."""
    chunked = assign_chunks(
        distinct_ratings(ratings), ["business_id"], ["user_id", "stars"], chunk_size
    )
    return chunked.groupBy("business_id", "piece").agg(
        sort_array(collect_list("user_id")).alias("raters")
    )


def business_rating_maps(ratings: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Build each business's sparse rating vector as maps from user to stars, chunked by user id."""
    chunked = assign_chunks(
        resolve_ratings(ratings), ["business_id"], ["user_id"], chunk_size
    )
    entries = sort_array(collect_list(struct("user_id", "stars")))
    return chunked.groupBy("business_id", "piece").agg(
        map_from_entries(entries).alias("stars_by_user"),
        count("*").cast("int").alias("entries"),
    )


def user_histories(ratings: DataFrame, chunk_size: int | None = None) -> DataFrame:
    """Collect the sorted, distinct businesses that each user rated.

    By default each history is a single row, whose size grows with the user's activity. Pass ``chunk_size`` to
    split it into numbered chunks if some accounts have rated millions of businesses.
    """
    rated_pairs = valid_ratings(ratings).select(*PAIR_KEYS).distinct()
    group_keys = ["user_id"]
    if chunk_size is not None:
        rated_pairs = assign_chunks(
            rated_pairs, ["user_id"], ["business_id"], chunk_size
        )
        group_keys.append("piece")
    return rated_pairs.groupBy(*group_keys).agg(
        sort_array(collect_list("business_id")).alias("businesses"),
        count("*").alias("business_count"),
    )
