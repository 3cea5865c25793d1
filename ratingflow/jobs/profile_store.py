"""Persistent user and business profile tables with incremental upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from ratingflow.operators.profiles import to_entity_schema, resolve_profiles
from ratingflow.sides import EntityType
from ratingflow.sources.delivery import validate_profiles_file
from ratingflow.sources.folders import join_path
from ratingflow.sources.outputs import Quarantine
from ratingflow.sources.scratch import materialize
from ratingflow.sources.stored import KeyedTable


class ProfileStore:
    """Stores the current review count and mean star rating per id for one entity type."""

    def __init__(self, spark: SparkSession, folder: str, side: EntityType) -> None:
        self.spark, self.side = spark, side
        schema = f"{side.key} string, review_count bigint, {side.mean} double"
        self.profiles = KeyedTable(
            spark, join_path(folder, f"{side.name}_profiles"), schema, [side.key]
        )

    def load(self, profiles_df: DataFrame) -> None:
        """Initialize the table with the latest valid row per id, unless the table already exists."""
        self.profiles.create(resolve_profiles(profiles_df, self.side))

    def profile_rows(self) -> DataFrame:
        """Return the stored profiles in the schema of a profile export, for use in training."""
        return self.profiles.read().withColumn("line_no", lit(0).cast("long"))

    def upsert(self, path: str, quarantine: Quarantine = Quarantine()) -> DataFrame:
        """Upsert profiles from a JSON Lines file. Rows are never deleted, and reapplying a file writes nothing.

        Returns the stored profiles, each with its ``outcome``: inserted, updated, unchanged or kept.
        """
        side = self.side
        incoming_df = resolve_profiles(
            validate_profiles_file(self.spark, path, side, quarantine).good_rows(), side
        )
        stats = struct("review_count", side.mean)
        existing_df = self.profiles.lookup(incoming_df).select(
            side.key, stats.alias("stored")
        )
        outcome = when(isnull("stored"), "inserted").when(
            stats == col("stored"), "unchanged"
        )
        compared_df = incoming_df.join(existing_df, side.key, "left").withColumn(
            "outcome", outcome.otherwise("updated")
        )
        outcomes_df = materialize(compared_df)
        changes_df = outcomes_df.filter(col("outcome") != "unchanged")
        if not changes_df.isEmpty():
            self.profiles.commit(changes_df, (self.profiles.version() or 0) + 1)
        report_df = self.profiles.read().join(
            outcomes_df.select(side.key, "outcome"), side.key, "left"
        )
        return to_entity_schema(report_df.fillna({"outcome": "kept"}), side)
