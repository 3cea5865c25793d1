"""Data quality checks on the profiles and summary statistics of the rating matrix, to run before training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    max_by,
    when,
    zeroifnull,
)

from ratingflow.operators.profiles import to_entity_schema, has_valid_stats
from ratingflow.operators.ratings import PAIR_KEYS, explode_by_entity, valid_ratings
from ratingflow.sides import BUSINESS, ENTITY_KEY_COLUMNS, USER, EntityType
from ratingflow.sources.scratch import materialize


def _compute_degrees(ratings: DataFrame) -> DataFrame:
    rated_pairs = valid_ratings(ratings).select(*PAIR_KEYS).distinct()
    return (
        explode_by_entity(rated_pairs)
        .groupBy(*ENTITY_KEY_COLUMNS)
        .agg(count("*").alias("degree"))
    )


def _compute_profile_stats(profiles: DataFrame, entity_type: EntityType) -> DataFrame:
    def value_if_valid(name: str) -> Column:
        return when(has_valid_stats(entity_type), col(name))

    def has_conflicting_values(name: str) -> Column:
        return F.min(value_if_valid(name)) != F.max(value_if_valid(name))

    by_id = profiles.filter(isnotnull(entity_type.key)).groupBy(entity_type.key)
    profile_stats = by_id.agg(
        count_if(has_valid_stats(entity_type)).alias("valid_rows"),
        (
            has_conflicting_values("review_count")
            | has_conflicting_values(entity_type.mean)
        ).alias("conflicting"),
        max_by("review_count", value_if_valid("line_no")).alias("current_count"),
    )
    return to_entity_schema(profile_stats, entity_type)


def audit_profiles(
    ratings: DataFrame, users: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Return one row per id and ``problem`` that would break or bias training, with its rating count in ``rated``."""
    profile_stats = _compute_profile_stats(users, USER).union(
        _compute_profile_stats(businesses, BUSINESS)
    )
    rating_count = zeroifnull("degree")
    valid_rows = col("valid_rows")
    checks = {
        "missing": valid_rows.isNull(),
        "invalid": valid_rows == 0,
        "conflicting": col("conflicting"),
        "unrated": (valid_rows > 0) & (rating_count == 0),
        "undercount": col("current_count") < rating_count,
    }
    failed_checks = array_compact(
        array(*[when(condition, name) for name, condition in checks.items()])
    )
    entities = profile_stats.join(_compute_degrees(ratings), ENTITY_KEY_COLUMNS, "full")
    return entities.select(
        *ENTITY_KEY_COLUMNS,
        explode(failed_checks).alias("problem"),
        rating_count.alias("rated")
    )


def summarize_matrix(ratings: DataFrame) -> DataFrame:
    """Summarize sparsity and skew per entity type, including the number of rating pairs a self-join would produce.

    Quantiles are exact. They are computed from the degree histogram, which is small because n ratings have fewer
    than sqrt(2n) distinct degrees. The pair count, ``pair_rows``, is null if it overflows 64 bits.
    """
    histogram = materialize(
        _compute_degrees(ratings).groupBy("side", "degree").agg(count("*").alias("ids"))
    )
    degree = col("degree")
    entity_count = col("ids")
    entity_type_window = Window.partitionBy("side")
    cumulative = histogram.withColumns(
        {
            "ids_so_far": F.sum(entity_count).over(
                entity_type_window.orderBy("degree")
            ),
            "all_ids": F.sum(entity_count).over(entity_type_window),
        }
    )

    def quantile(percent: int) -> Column:
        return F.min(when(col("ids_so_far") * 100 >= col("all_ids") * percent, degree))

    def count_entities(condition: Column) -> Column:
        return F.sum(when(condition, entity_count).otherwise(0))

    is_user = col("side") == USER.name
    matrix_size = histogram.agg(
        count_entities(is_user).cast("double") * count_entities(~is_user)
    ).scalar()
    pair_rows = F.sum(degree.cast("decimal(38,0)") * (degree - 1) * entity_count) / 2
    summary = cumulative.groupBy("side").agg(
        F.sum(entity_count).alias("entities"),
        F.sum(degree * entity_count).alias("cells"),
        quantile(50).alias("median_degree"),
        quantile(99).alias("p99_degree"),
        F.max(degree).alias("max_degree"),
        count_entities(degree < 10).alias("under_10"),
        count_entities(degree > 100).alias("over_100"),
        pair_rows.try_cast("long").alias("pair_rows"),
    )
    density = (col("cells") / matrix_size).alias("density")
    return summary.select(*summary.columns[:3], density, *summary.columns[3:])
