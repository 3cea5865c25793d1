"""Incremental updates to the model's profile features from streaming reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from ratingflow.operators.events import reviews
from ratingflow.operators.profiles import to_entity_schema, resolve_profiles
from ratingflow.operators.ratings import explode_by_entity
from ratingflow.sides import BUSINESS, ENTITY_KEY_COLUMNS, USER
from ratingflow.sources.folders import join_path
from ratingflow.sources.stored import KeyedTable
from ratingflow.streaming.job import ReviewDeduplicator, StreamJob

_SCHEMA = "side string, entity_id string, new_reviews bigint, review_count bigint, total_stars double"


class ProfileStatsJob(StreamJob):
    """Maintains the review count and mean rating per user and business, counting each review exactly once."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.ledger = ReviewDeduplicator(spark, join_path(folder, "reviews"))
        self.totals = KeyedTable(
            spark, join_path(folder, "figures"), _SCHEMA, ENTITY_KEY_COLUMNS
        )

    def load_profiles(self, users: DataFrame, businesses: DataFrame) -> None:
        """Initialize the totals from the given profiles, unless the job already has totals."""
        user_profiles = to_entity_schema(resolve_profiles(users, USER), USER)
        profiles = user_profiles.union(
            to_entity_schema(resolve_profiles(businesses, BUSINESS), BUSINESS)
        )
        zero = lit(0).cast("long")
        count = greatest("review_count", zero)
        initial_totals = {
            "new_reviews": zero,
            "review_count": count,
            "total_stars": count * col("mean_stars"),
        }
        self.totals.create(profiles.withColumns(initial_totals))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return reviews(stream)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        increments = {
            "new_reviews": lit(1),
            "review_count": lit(1),
            "total_stars": col("stars"),
        }
        deltas = (
            explode_by_entity(self.ledger.admit(batch_df, batch_id), "stars")
            .withColumns(increments)
            .drop("stars")
        )
        by_entity = deltas.unionByName(self.totals.lookup(deltas)).groupBy(
            *ENTITY_KEY_COLUMNS
        )
        self.totals.commit(
            by_entity.agg(*[F.sum(name).alias(name) for name in increments]),
            version=batch_id + 1,
        )

    def figures(self) -> DataFrame:
        """Return the current ``review_count`` and ``mean_stars`` of every entity with reviews in the event feed."""
        mean = (col("total_stars") / col("review_count")).alias("mean_stars")
        return (
            self.totals.read()
            .filter("new_reviews > 0")
            .select(*ENTITY_KEY_COLUMNS, "new_reviews", "review_count", mean)
        )
