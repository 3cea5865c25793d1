"""A boosted tree model with additional features: fans, account age, city, categories and open status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, explode, lit, unix_date

from ratingflow.functions.times import utc_day
from ratingflow.operators.boosting import BoostedTrees, LabelledCells
from ratingflow.operators.features import FEATURE_DEFAULTS
from ratingflow.operators.joins import balanced_lookup, skew_aware_lookups
from ratingflow.operators.profiles import (
    normalise_categories,
    normalised_label,
    resolve_profiles,
)
from ratingflow.operators.ratings import rated_ids, valid_ratings
from ratingflow.session import run_concurrently
from ratingflow.settings import Boosting
from ratingflow.sides import BUSINESS, USER
from ratingflow.sources.scratch import materialize

# The value imputed for each feature when it is missing.
RICH_FEATURE_DEFAULTS = {
    **FEATURE_DEFAULTS,
    "fans": -1,
    "joined_day": 0,
    "is_open": -1,
    "city_effect": 0.0,
    "category_effect": 0.0,
}

# Pseudo-count of zero-residual ratings added to each city or category, shrinking its effect towards zero.
_TARGET_ENCODING_SMOOTHING = 100


def predict_rich_model(
    ratings: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    requests: DataFrame,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Fit on all ratings that have both a user and a business profile, and add a prediction to every request."""
    user_features, business_features = run_concurrently(
        ratings.sparkSession,
        lambda: materialize(_user_features(ratings, users)),
        lambda: materialize(_business_features(ratings, businesses)),
    )
    feature_cols = [
        coalesce(name, lit(default)).alias(name)
        for name, default in RICH_FEATURE_DEFAULTS.items()
    ]
    labelled_df = skew_aware_lookups(
        valid_ratings(ratings),
        "inner",
        user_id=user_features,
        business_id=business_features,
    )
    training_df = materialize(
        labelled_df.select(*feature_cols, col("stars").alias("label"))
    )
    model = BoostedTrees.fit(
        LabelledCells.unfolded(training_df, list(RICH_FEATURE_DEFAULTS), settings.bins),
        settings,
    )
    scoring_df = skew_aware_lookups(
        requests, "left", user_id=user_features, business_id=business_features
    )
    return model.score(scoring_df.select(*requests.columns, *feature_cols)).drop(
        *RICH_FEATURE_DEFAULTS
    )


def _user_features(ratings: DataFrame, users: DataFrame) -> DataFrame:
    profiles = resolve_profiles(users, USER, "fans", "joined_at")
    return profiles.join(rated_ids(ratings, "user_id"), "user_id").select(
        "user_id",
        col("review_count").alias(USER.count_feature),
        col(USER.mean).alias(USER.mean_feature),
        "fans",
        unix_date(utc_day("joined_at")).alias("joined_day"),
    )


def _business_features(ratings: DataFrame, businesses: DataFrame) -> DataFrame:
    by_business = valid_ratings(ratings).groupBy("business_id")
    totals = by_business.agg(count("*").alias("ratings"), F.sum("stars").alias("total"))
    profiles = resolve_profiles(businesses, BUSINESS, "city", "categories", "is_open")
    rated_profiles = materialize(profiles.join(totals, "business_id"))
    cities = rated_profiles.withColumn("group", normalised_label(col("city"))).dropna(
        subset="group"
    )
    categories = rated_profiles.withColumn(
        "group", explode(normalise_categories(col("categories")))
    )
    base_features = rated_profiles.select(
        "business_id",
        col("review_count").alias(BUSINESS.count_feature),
        col(BUSINESS.mean).alias(BUSINESS.mean_feature),
        col("is_open").cast("int"),
    )
    with_city = base_features.join(
        _target_encode(cities, "city_effect"), "business_id", "left"
    )
    return with_city.join(
        _target_encode(categories, "category_effect"), "business_id", "left"
    )


def _target_encode(memberships: DataFrame, output_col: str) -> DataFrame:
    """Compute a smoothed leave-one-out target encoding of each business's groups.

    The encoding is the mean residual (stars minus profile mean) of the other businesses in a group, averaged over
    the business's groups. It reduces any number of cities or categories to one number, with no vocabulary to
    collect. Excluding the business's own ratings prevents target leakage.
    """
    rating_count = col("ratings")
    residual_sum = col("total") - rating_count * col(BUSINESS.mean)
    group_totals = memberships.groupBy("group").agg(
        F.sum(residual_sum).alias("all_excess"),
        F.sum(rating_count).alias("all_ratings"),
    )
    effect = (col("all_excess") - residual_sum) / (
        col("all_ratings") - rating_count + _TARGET_ENCODING_SMOOTHING
    )
    with_totals = balanced_lookup(memberships, materialize(group_totals), ["group"])
    return with_totals.groupBy("business_id").agg(avg(effect).alias(output_col))
