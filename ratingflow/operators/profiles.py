"""Clean user and business profiles, which hold the site-reported review counts and mean stars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    isnotnull,
    lit,
    lower,
    max_by,
    nullif,
    transform,
    trim,
)

from ratingflow.functions.validity import is_finite
from ratingflow.sides import EntityType


def has_valid_stats(entity_type: EntityType) -> Column:
    """Return whether a profile row has a non-null review count and a finite mean."""
    return isnotnull("review_count") & is_finite(entity_type.mean)


def resolve_profiles(
    profiles: DataFrame, entity_type: EntityType, *extra_cols: str
) -> DataFrame:
    """Deduplicate to each id's last valid row by ``line_no``, keeping count, mean, ``line_no`` and ``extra_cols``."""
    valid_df = profiles.filter(
        isnotnull(entity_type.key) & has_valid_stats(entity_type)
    )
    columns = "review_count", entity_type.mean, "line_no", *extra_cols
    return valid_df.groupBy(entity_type.key).agg(
        *[max_by(name, "line_no").alias(name) for name in columns]
    )


def to_entity_schema(df: DataFrame, entity_type: EntityType) -> DataFrame:
    """Convert to the shared ``side``, ``entity_id``, ``mean_stars`` schema, so users and businesses can be unioned."""
    renamed = df.withColumnsRenamed(
        {entity_type.key: "entity_id", entity_type.mean: "mean_stars"}
    )
    return renamed.select(lit(entity_type.name).alias("side"), "*")


def normalised_label(label: Column) -> Column:
    """Trim and lowercase a city or category, returning null if the result is empty."""
    return nullif(lower(trim(label)), lit(""))


def normalise_categories(categories: Column) -> Column:
    """Normalise an array of categories, dropping empty and duplicate entries."""
    return array_distinct(array_compact(transform(categories, normalised_label)))
