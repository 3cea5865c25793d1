"""The four user and business profile features used by the tree model."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, isnotnull, isnull, lit

from ratingflow.operators.bundles import count_by_key
from ratingflow.operators.joins import balanced_lookup, approx_count_keys
from ratingflow.operators.matrix import Codebook, IdCodes
from ratingflow.operators.profiles import to_entity_schema, resolve_profiles
from ratingflow.operators.ratings import PAIR_KEYS, valid_ratings
from ratingflow.session import run_concurrently
from ratingflow.settings import DEFAULT_REVIEW_COUNT, DEFAULT_STARS
from ratingflow.sides import BUSINESS, ENTITY_TYPES, USER, EntityType
from ratingflow.sources.folders import join_path
from ratingflow.sources.outputs import Quarantine
from ratingflow.sources.scratch import materialize

# Features in model input order, each with its default for a user or business not seen in training.
FEATURE_DEFAULTS = {
    USER.count_feature: DEFAULT_REVIEW_COUNT,
    USER.mean_feature: DEFAULT_STARS,
    BUSINESS.count_feature: DEFAULT_REVIEW_COUNT,
    BUSINESS.mean_feature: DEFAULT_STARS,
}
FEATURES = tuple(FEATURE_DEFAULTS)


def feature_vector() -> Column:
    """Return the four features as an array of doubles, in model input order."""
    return array(*[col(name).cast("double") for name in FEATURES])


def select_side_features(profiles: DataFrame, entity_type: EntityType) -> DataFrame:
    """Select the id and the two feature columns from deduplicated profiles."""
    count = col("review_count")
    mean = col(entity_type.mean)
    return profiles.select(
        entity_type.key,
        count.alias(entity_type.count_feature),
        mean.alias(entity_type.mean_feature),
    )


def _join_rated_profiles(
    ratings: DataFrame,
    profiles: DataFrame,
    entity_type: EntityType,
    codes: IdCodes | None = None,
) -> DataFrame:
    if codes is None:
        rating_counts = count_by_key(valid_ratings(ratings), entity_type.key, "ratings")
    else:
        rating_counts = codes.table.select("id", "rows").toDF(
            entity_type.key, "ratings"
        )
    return rating_counts.join(
        resolve_profiles(profiles, entity_type), entity_type.key, "left"
    )


def _filter_with_profile(rated_entities: DataFrame) -> DataFrame:
    return rated_entities.filter(isnotnull("line_no")).drop("ratings")


def build_trained_side_features(
    ratings: DataFrame, profiles: DataFrame, entity_type: EntityType
) -> DataFrame:
    """Compute ``FeatureLookup.trained`` for one entity type without building the other."""
    return _filter_with_profile(_join_rated_profiles(ratings, profiles, entity_type))


class FeatureSource(Protocol):
    """Interface for looking up request features, implemented by ``FeatureLookup`` and published models."""

    def scoring_features(self, requests: DataFrame) -> DataFrame:
        """Add the feature columns to every request."""


@dataclass(frozen=True)
class FeatureLookup:
    """Profile lookup tables for the ids seen in training.

    Profiles with no ratings are deliberately excluded: the model never saw those ids, so their requests get
    the default values.

    Attributes:
        rated: Per entity type, every rated id with its ``ratings`` count and profile columns (null if missing).
    """

    rated: dict[EntityType, DataFrame]

    @classmethod
    def of(
        cls,
        ratings: DataFrame,
        users: DataFrame,
        businesses: DataFrame,
        codes: Codebook | None = None,
    ) -> "FeatureLookup":
        """Build the lookup from ratings and raw profile rows. Pass the ratings' ``codes`` to reuse their counts."""
        tables = run_concurrently(
            ratings.sparkSession,
            lambda: materialize(
                _join_rated_profiles(ratings, users, USER, codes and codes.users)
            ),
            lambda: materialize(
                _join_rated_profiles(
                    ratings, businesses, BUSINESS, codes and codes.businesses
                )
            ),
        )
        return cls(dict(zip(ENTITY_TYPES, tables)))

    def save(self, path: str) -> None:
        """Write the ``user_features`` and ``business_features`` tables, which must not already exist."""
        for entity_type, table in self.rated.items():
            table.write.parquet(join_path(path, f"{entity_type.name}_features"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureLookup":
        """Load a lookup written by ``save``."""
        return cls(
            {
                entity_type: spark.read.parquet(
                    join_path(path, f"{entity_type.name}_features")
                )
                for entity_type in ENTITY_TYPES
            }
        )

    def trained(self, entity_type: EntityType) -> DataFrame:
        """Return the current profile of every id of this entity type that has both a rating and a profile."""
        return _filter_with_profile(self.rated[entity_type])

    def trained_profiles(self) -> DataFrame:
        """Return the union of ``trained`` for users and businesses."""
        users, businesses = (
            to_entity_schema(self.trained(entity_type), entity_type)
            for entity_type in ENTITY_TYPES
        )
        return users.union(businesses)

    def missing_profiles(self) -> DataFrame:
        """Return the rated ids with no valid profile, each with the number of ``ratings`` dropped from training."""
        users, businesses = (
            to_entity_schema(self.rated[entity_type], entity_type)
            for entity_type in ENTITY_TYPES
        )
        missing = users.union(businesses).filter(isnull("line_no"))
        return missing.select(
            "side", "entity_id", "ratings", lit("no valid profile").alias("reason")
        )

    def _attach(self, df: DataFrame, how: str, with_ids: bool = True) -> DataFrame:
        joined = df
        for entity_type in ENTITY_TYPES:
            features = select_side_features(self.trained(entity_type), entity_type)
            key_counts = approx_count_keys(df, entity_type.key)
            joined = balanced_lookup(
                joined, features, [entity_type.key], how, key_counts, bundled=True
            )
            joined = joined if with_ids else joined.drop(entity_type.key)
        return joined

    def training_features(
        self,
        ratings: DataFrame,
        quarantine: Quarantine = Quarantine(),
        with_ids: bool = True,
    ) -> DataFrame:
        """Return the ids, features and ``label`` of every rating that has both profiles, including duplicates."""
        quarantine.hold("missing_profiles", self.missing_profiles())
        with_profiles = self._attach(valid_ratings(ratings), "inner", with_ids)
        return with_profiles.select(
            *(PAIR_KEYS if with_ids else []), *FEATURES, col("stars").alias("label")
        )

    def scoring_features(
        self, requests: DataFrame, flag: str | None = None
    ) -> DataFrame:
        """Add the feature columns to every request.

        User and business features fall back to their defaults independently. If ``flag`` is given, a column
        of that name marks the rows where either did.
        """
        features = [
            coalesce(name, lit(default)).alias(name)
            for name, default in FEATURE_DEFAULTS.items()
        ]
        if flag is not None:
            features.append(
                (isnull(USER.count_feature) | isnull(BUSINESS.count_feature)).alias(
                    flag
                )
            )
        return self._attach(requests, "left").select(*requests.columns, *features)
