"""Sketch estimates stay within their documented error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql.functions import col, lit, sin, when

from ratingflow.operators.features import FEATURES
from ratingflow.operators.sketches import (
    estimate_audience_sizes,
    estimate_feature_quantiles,
    find_hot_keys,
)
from tests.support import create_df, collect_sorted


def test_audience_size_estimates_are_within_relative_error(spark):
    rng = random.Random(8)
    raw_attributes = {
        "a": (" Ulm", ["Bar", "bar ", None, "Deli"]),
        "b": ("ULM", ["deli"]),
        "c": ("Graz", ["Bar", ""]),
        "no city": (" ", ["Bar"]),
        "no category": ("Ulm", [None]),
        "unrated": ("Linz", ["Bar"]),
    }
    profiles = [
        (n, name, 1, 3.0, None, *attributes, True)
        for n, (name, attributes) in enumerate(raw_attributes.items())
    ]
    rows = [
        (f"u{rng.randrange(40_000)}", rng.choice(["a", "a", "b", "no city"]), 3.0)
        for _ in range(60_000)
    ]
    rows += [("", "c", 1.0), ("", "c", 2.0), ("u1", "no category", 1.0)]
    ratings = create_df(
        spark, [*rows, (None, "c", 1.0), ("u2", "unrated", math.nan)], "ratings"
    )

    normalized_attributes = {
        "a": ("ulm", ["bar", "deli"]),
        "b": ("ulm", ["deli"]),
        "c": ("graz", ["bar"]),
    }
    businesses_by_group = defaultdict(set)
    for business, (city, categories) in normalized_attributes.items():
        for key in [
            (city_key, category)
            for city_key in (city, "")
            for category in (*categories, "")
        ]:
            businesses_by_group[key].add(business)
    sizes = collect_sorted(
        estimate_audience_sizes(
            ratings, create_df(spark, profiles, "business_profiles")
        )
    )
    assert [row[:3] for row in sizes] == sorted(
        (*key, len(businesses)) for key, businesses in businesses_by_group.items()
    )
    for city, category, _, estimate in sizes:
        exact = len(
            {
                user
                for user, business, _ in rows
                if business in businesses_by_group[city, category]
            }
        )
        assert abs(estimate - exact) <= 0.05 * exact


def test_feature_quantile_estimates_are_within_rank_error(spark):
    row_id = col("id")
    features_df = (
        spark.range(50_000)
        .select(row_id * row_id, sin(row_id), row_id % 3, lit(2.5))
        .toDF(*FEATURES)
    )
    features_pdf = features_df.toPandas()
    estimates = collect_sorted(
        estimate_feature_quantiles({"many": features_df, "none": features_df.limit(0)})
    )
    assert len(estimates) == 4 * 7
    for dataset, feature, percentile, count, estimate in estimates:
        assert (dataset, count) == ("many", 50_000)
        sorted_values = sorted(features_pdf[feature])
        tolerance = 0.001 * count + 1
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance
        )


def test_finds_hot_keys_at_threshold_among_many_rare_keys(spark):
    row_id = col("id")
    user = when(row_id % 1_000 == 0, "just hot").when(
        (row_id % 1_000 == 1) & (row_id > 1), "just not"
    )
    business = when(row_id % 3 == 0, "a third")
    id_cols = [expr.otherwise(row_id.cast("string")) for expr in (user, business)]
    ratings = (
        spark.range(60_000)
        .select(*id_cols, lit(4.0))
        .toDF("user_id", "business_id", "stars")
    )
    invalid_df = create_df(spark, [("just not", "x", None)] * 500, "ratings")
    expected = [
        ("business", "a third", 20_000, 60_000),
        ("user", "just hot", 60, 60_000),
    ]
    assert collect_sorted(find_hot_keys(ratings.union(invalid_df))) == expected
