"""Streaming jobs that score incoming requests.

Use these jobs with a ``PublishedModel``, so that each micro-batch reads only the part of the model it needs and a
restart does not require refitting.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratingflow.operators.boosting import BoostedTrees
from ratingflow.operators.features import FeatureSource
from ratingflow.operators.hybrid import with_blend
from ratingflow.operators.item_cf import Predictor
from ratingflow.operators.ratings import PAIR_KEYS
from ratingflow.settings import MODEL_BLEND_WEIGHT
from ratingflow.sources.folders import join_path
from ratingflow.sources.stored import BatchTable
from ratingflow.streaming.job import StreamJob


class CollaborativeScoring(StreamJob):
    """Appends the collaborative filtering prediction for each request to ``predictions``."""

    score_columns = "prediction double"

    def __init__(self, spark: SparkSession, folder: str, model: Predictor) -> None:
        super().__init__(spark, folder)
        self.model = model
        schema = f"request_id bigint, user_id string, business_id string, {self.score_columns}"
        self.predictions = BatchTable(spark, join_path(folder, "predictions"), schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("request_id", *PAIR_KEYS)

    def score(self, requests: DataFrame) -> DataFrame:
        """Add the score columns to a micro-batch of requests."""
        return self.model.predict(requests)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.predictions.has(batch_id):
            self.predictions.write(self.score(batch_df), batch_id)


class HybridScoring(CollaborativeScoring):
    """Appends the boosted tree score, the collaborative filtering score and their weighted blend.

    The tree model is reloaded from ``trees_path`` on every start.
    """

    score_columns = "model_score double, cf_score double, prediction double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Predictor,
        feature_source: FeatureSource,
        trees_path: str,
        alpha: float = MODEL_BLEND_WEIGHT,
    ) -> None:
        super().__init__(spark, folder, model)
        self.lookup = feature_source
        self.trees_path = trees_path
        self.alpha = alpha
        self.trees: BoostedTrees | None = None

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        self.trees = BoostedTrees.load(self.trees_path)
        return super().start(*streams, every=every)

    def score(self, requests: DataFrame) -> DataFrame:
        with_features = self.lookup.scoring_features(
            self.model.predict(requests, "cf_score")
        )
        return with_blend(self.trees.score(with_features, "model_score"), self.alpha)
