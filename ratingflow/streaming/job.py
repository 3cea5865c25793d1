"""Shared components for streaming jobs that apply micro-batches to persistent tables exactly once."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from ratingflow.sources.folders import join_path
from ratingflow.sources.scratch import materialize, scratch_scope
from ratingflow.sources.stored import BatchTable

REVIEW_SCHEMA = "event_id bigint, user_id string, business_id string, stars double, rated_at timestamp, received_at timestamp"


class StreamJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoint in ``folder``.

    After a restart, Spark replays the uncommitted micro-batch with the same batch ID. ``apply`` must therefore
    be idempotent, completing any missing writes without repeating committed ones.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream before its micro-batches are passed to ``apply``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. Trigger at the interval ``every``, or else process available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.foreachBatch(self._run_batch)
            .trigger(**trigger)
        )
        return writer.option(
            "checkpointLocation", join_path(self.folder, "progress")
        ).start()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Read the batch back through the job's own session, so it is computed once and uses adaptive query execution.
        with scratch_scope(self.spark):
            self.apply(materialize(batch_df, self.spark), batch_id)


def within_time_range(
    df: DataFrame, time_col: str, timestamp: Column, before: int = 0, after: int = 0
) -> Column:
    """Return whether ``timestamp`` is within the range of ``time_col`` in ``df``.

    The range is extended by ``before`` and ``after`` microseconds. The bounds are literals, so a scan can use
    Parquet statistics to skip stored batches outside the range.
    """
    min_micros, max_micros = df.agg(
        unix_micros(F.min(time_col)), unix_micros(F.max(time_col))
    ).first()
    if min_micros is None:
        return lit(False)
    return timestamp.between(
        timestamp_micros(lit(min_micros - before)),
        timestamp_micros(lit(max_micros + after)),
    )


class ReviewDeduplicator(BatchTable):
    """Store each review once, in the batch where it first appeared, no matter how late a duplicate arrives."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, REVIEW_SCHEMA)

    def admit(self, reviews_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate the batch's reviews, including against earlier batches, then store and return the new ones."""
        if not self.has(batch_id):
            # Duplicates keep their original received_at, so only that time range of the table needs to be scanned.
            seen_df = self.read().filter(
                within_time_range(reviews_df, "received_at", col("received_at"))
            )
            self.write(
                reviews_df.distinct().join(seen_df, "event_id", "left_anti"), batch_id
            )
        return self.read([batch_id])
