"""Approximate statistics from mergeable sketches, which need little memory and minimal shuffling."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    size,
    xxhash64,
)

from ratingflow.operators.features import FEATURES
from ratingflow.operators.profiles import (
    normalise_categories,
    normalised_label,
    resolve_profiles,
)
from ratingflow.operators.ratings import PAIR_KEYS, explode_by_entity, valid_ratings
from ratingflow.sides import BUSINESS, ENTITY_KEY_COLUMNS
from ratingflow.sources.scratch import materialize

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14

# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 4_000


def estimate_audience_sizes(ratings: DataFrame, businesses: DataFrame) -> DataFrame:
    """Count rated ``businesses`` and estimate distinct ``raters`` by city and category; ``''`` marks a rollup total.

    One HyperLogLog sketch of raters is built per business, so only the sketches are exploded by category.
    """
    profiles = resolve_profiles(businesses, BUSINESS, "city", "categories").select(
        "business_id",
        normalised_label(col("city")).alias("city"),
        normalise_categories(col("categories")).alias("categories"),
    )
    # Hash the ids first: the sketch ignores empty strings, which are valid ids.
    sketch = hll_sketch_agg(xxhash64("user_id"), _HLL_PRECISION).alias("sketch")
    business_sketches = (
        valid_ratings(ratings)
        .groupBy("business_id")
        .agg(sketch)
        .join(profiles, "business_id")
    )
    return (
        business_sketches.filter(isnotnull("city") & (size("categories") > 0))
        .withColumn("city", explode(array("city", lit(""))))
        .withColumn("category", explode(array_append("categories", "")))
        .groupBy("city", "category")
        .agg(
            count("*").alias("businesses"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("raters"),
        )
    )


def estimate_feature_quantiles(
    datasets: Mapping[str, DataFrame],
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate the percentiles of each model feature in each named, non-empty dataset."""
    tagged_dfs = [
        df.select(lit(name).alias("dataset"), *FEATURES)
        for name, df in datasets.items()
    ]
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = [
        percentile_approx(
            col(name).cast("double"), probabilities, _QUANTILE_ACCURACY
        ).alias(name)
        for name in FEATURES
    ]
    summary = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("dataset")
        .agg(count("*").alias("row_count"), *estimates)
    )
    per_feature = summary.unpivot(
        ["dataset", "row_count"], list(FEATURES), "feature", "estimates"
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "estimates")).alias(
        "pct", "estimate"
    )
    return per_feature.select("*", by_percentile).select(
        "dataset", "feature", "pct", "row_count", "estimate"
    )


def find_hot_keys(ratings: DataFrame, inverse_support: int = 1_000) -> DataFrame:
    """Find and count the users and businesses that occur in at least ``1 / inverse_support`` of the valid ratings.

    A frequent-items sketch yields at most ``inverse_support + 1`` candidates per entity type, with no false
    negatives. A second pass counts only those candidates, so the long tail of ids is never shuffled.
    """
    valid_df = valid_ratings(ratings)
    frequent_items = valid_df.stat.freqItems(
        PAIR_KEYS, support=1 / (inverse_support + 1)
    ).toDF(*PAIR_KEYS)
    candidates = materialize(
        explode_by_entity(frequent_items).withColumn("entity_id", explode("entity_id"))
    )
    total_rows = valid_df.count()
    grouped = (
        explode_by_entity(valid_df)
        .join(broadcast(candidates), ENTITY_KEY_COLUMNS)
        .groupBy(*ENTITY_KEY_COLUMNS)
    )
    key_counts = grouped.agg(
        count("*").alias("estimated_rows"),
        lit(total_rows).cast("long").alias("total_rows"),
    )
    return key_counts.filter(col("estimated_rows") * inverse_support >= total_rows)
