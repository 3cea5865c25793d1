"""Incremental updates to ratings and similarities from incoming files and the event feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit

from ratingflow.jobs.rating_store import RatingStore
from ratingflow.operators.events import invalid_events
from ratingflow.operators.ratings import PAIR_KEYS
from ratingflow.settings import Neighbourhood
from ratingflow.sources.delivery import RATING_SCHEMA, is_header, parse_csv
from ratingflow.sources.folders import join_path
from ratingflow.sources.stored import BatchTable, KeyedTable
from ratingflow.sources.tables import SCHEMAS
from ratingflow.streaming.job import StreamJob


class RatingIngest(StreamJob):
    """Aggregates CSV lines from ``stream_lines`` into the maximum stars and row count per user-business pair."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "user_id string, business_id string, stars double, rating_rows bigint"
        self.matrix = KeyedTable(spark, join_path(folder, "matrix"), schema, PAIR_KEYS)
        self.quarantine = BatchTable(
            spark,
            join_path(folder, "quarantine"),
            "file string, reason string, line string",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_csv(stream.filter(~is_header(col("line"), None)), RATING_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.write(batch_df.filter(isnotnull("reason")), batch_id)
        new_ratings = batch_df.filter(isnull("reason")).select(
            *PAIR_KEYS, "stars", lit(1).alias("rating_rows")
        )
        by_pair = new_ratings.unionByName(self.matrix.lookup(new_ratings)).groupBy(
            *PAIR_KEYS
        )
        merged = by_pair.agg(
            F.max("stars").alias("stars"), F.sum("rating_rows").alias("rating_rows")
        )
        self.matrix.commit(merged, version=batch_id)


class LatestRatings(StreamJob):
    """Maintains the latest rating per user-business pair from the event feed, regardless of arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Neighbourhood = Neighbourhood(),
    ) -> None:
        super().__init__(spark, folder)
        self.store = RatingStore(spark, folder, settings)
        quarantine_schema = f"{SCHEMAS['rating_events']}, reason string"
        self.quarantine = BatchTable(
            spark, join_path(folder, "quarantine"), quarantine_schema
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.write(invalid_events(batch_df), batch_id)
        self.store.merge_events(batch_df)

    def latest(self) -> DataFrame:
        """Return the latest event for each pair that has one, including withdrawals."""
        from_events = self.store.matrix.read().filter(isnotnull("event_id"))
        return from_events.select(
            *PAIR_KEYS,
            "event_id",
            "rated_at",
            isnull("stars").alias("withdrawn"),
            "stars",
        )


class LiveSimilarities(LatestRatings):
    """Also refreshes ``store.similarities`` after each batch. Load the initial ratings into ``store`` first."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(batch_df, batch_id)
        self.store.refresh_similarities()
