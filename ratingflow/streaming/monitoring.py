"""Streaming jobs that compare collaborative filtering predictions with observed ratings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    isnotnull,
    lit,
    sqrt,
    unix_micros,
)

from ratingflow.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    utc_day,
)
from ratingflow.operators.events import is_late, reviews
from ratingflow.operators.item_cf import Predictor
from ratingflow.operators.joins import fan_out, approx_semi_join
from ratingflow.operators.ratings import PAIR_KEYS
from ratingflow.sources.folders import join_path
from ratingflow.sources.scratch import materialize
from ratingflow.sources.stored import BatchTable, KeyedTable
from ratingflow.streaming.job import (
    REVIEW_SCHEMA,
    ReviewDeduplicator,
    StreamJob,
    within_time_range,
)


class ErrorMonitor(StreamJob):
    """Maintains RMSE and bias per rating date in ``daily``; reviews received over a day late go to ``late``.

    Each review is counted exactly once, even with out-of-order or duplicate delivery.
    """

    def __init__(self, spark: SparkSession, folder: str, model: Predictor) -> None:
        super().__init__(spark, folder)
        self.model = model
        self.reviews = ReviewDeduplicator(spark, join_path(folder, "reviews"))
        schema = "rated_day date, scored bigint, rmse double, bias double"
        self.daily = KeyedTable(
            spark, join_path(folder, "daily"), schema, ["rated_day"]
        )
        self.late = BatchTable(spark, join_path(folder, "late"), REVIEW_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return reviews(stream)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self.reviews.admit(batch_df, batch_id)
        if batch_df.isEmpty():
            return
        self.late.write(batch_df.filter(is_late()), batch_id)
        error = col("prediction") - col("stars")
        scored = col("scored")
        predictions = self.model.predict(batch_df.filter(~is_late()))
        row_metrics = predictions.select(
            utc_day("rated_at"), lit(1), F.abs(error), error
        ).toDF(*self.daily.columns)
        stored_metrics = self.daily.lookup(
            batch_df.filter(~is_late()).select(utc_day("rated_at").alias("rated_day"))
        )
        daily_metrics = (
            row_metrics.union(stored_metrics)
            .groupBy("rated_day")
            .agg(
                F.sum(scored).alias("scored"),
                sqrt(F.sum(scored * col("rmse") ** 2) / F.sum(scored)).alias("rmse"),
                (F.sum(scored * col("bias")) / F.sum(scored)).alias("bias"),
            )
        )
        self.daily.commit(daily_metrics, version=batch_id)


class RequestFeedback(StreamJob):
    """Joins each request to the on-time reviews of its user-business pair within ``hours``, appending to ``feedback``.

    Start it with the request stream and the event stream. Both sides are persisted in tables rather than in
    watermarked state, so no match is lost however far one stream lags behind the other.
    """

    def __init__(
        self, spark: SparkSession, folder: str, model: Predictor, hours: int = 168
    ) -> None:
        super().__init__(spark, folder)
        self.model = model
        self.window = hours * MICROS_PER_HOUR
        self.reviews = ReviewDeduplicator(spark, join_path(folder, "reviews"))
        self.requests = BatchTable(
            spark,
            join_path(folder, "requests"),
            "request_id bigint, user_id string, business_id string, requested_at timestamp",
        )
        self.feedback = BatchTable(
            spark,
            join_path(folder, "feedback"),
            "request_id bigint, event_id bigint, prediction double, stars double, delay_seconds bigint",
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        requests, events = streams
        valid_requests = requests.select(*self.requests.columns).dropna()
        return valid_requests.unionByName(
            reviews(events).filter(~is_late()), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.feedback.has(batch_id):
            return
        self.requests.write(batch_df.filter(isnotnull("request_id")), batch_id)
        new_requests = self.requests.read([batch_id])
        new_reviews = self.reviews.admit(
            batch_df.filter(isnotnull("event_id")), batch_id
        )
        old_requests = self.requests.read(
            [stored_id for stored_id in self.requests.batches() if stored_id < batch_id]
        )

        review_in_range = within_time_range(
            new_requests, "requested_at", col("rated_at"), after=self.window
        )
        request_in_range = within_time_range(
            new_reviews, "rated_at", col("requested_at"), before=self.window
        )
        matches = self._match(
            new_requests, self.reviews.read().filter(review_in_range)
        ).union(self._match(old_requests.filter(request_in_range), new_reviews))
        self.feedback.write(self.model.predict(materialize(matches)), batch_id)

    def _match(self, requests_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
        """Range join requests to reviews using an equi-join on time buckets.

        Buckets are one window wide, so a matching review falls in the request's bucket or the next one.
        """

        def time_bucket(time_col: str) -> Column:
            return floor(unix_micros(time_col) / self.window)

        candidate_requests = approx_semi_join(requests_df, reviews_df, *PAIR_KEYS)
        bucketed_requests = candidate_requests.withColumn(
            "period",
            explode(
                array(time_bucket("requested_at"), time_bucket("requested_at") + 1)
            ),
        )
        bucketed_reviews = approx_semi_join(
            reviews_df, requests_df, *PAIR_KEYS
        ).withColumn("period", time_bucket("rated_at"))
        joined = fan_out(bucketed_requests, bucketed_reviews, [*PAIR_KEYS, "period"])
        delay = micros_between("requested_at", "rated_at")
        delay_seconds = floor(delay / MICROS_PER_SECOND).alias("delay_seconds")
        return joined.filter(delay.between(0, self.window)).select(
            "request_id", "event_id", *PAIR_KEYS, "stars", delay_seconds
        )
