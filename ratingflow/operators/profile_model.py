"""Predict ratings from user and business profiles, and explain the predictions with Shapley values."""

from dataclasses import dataclass
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, getbit, inline, lit, struct, when

from ratingflow.operators.boosting import BoostedTrees, LabelledCells
from ratingflow.operators.features import (
    FEATURE_DEFAULTS,
    FEATURES,
    FeatureLookup,
    feature_vector,
)
from ratingflow.operators.fingerprints import hash_join_keys
from ratingflow.operators.joins import spread
from ratingflow.operators.matrix import Codebook
from ratingflow.operators.ratings import valid_ratings
from ratingflow.settings import Boosting
from ratingflow.sources.outputs import BadInputError, Quarantine
from ratingflow.sources.scratch import materialize

# A coalition is a subset of the features, encoded as a bitmask.
_COALITIONS = range(2 ** len(FEATURES))


def training_rows(
    lookup: FeatureLookup, ratings: DataFrame, quarantine: Quarantine = Quarantine()
) -> DataFrame:
    """Join features to labels, materializing the result for reuse by the binning and row aggregation passes.

    The lookup must have been built from these ratings or a superset of them.
    """
    quarantine.hold("missing_profiles", lookup.missing_profiles())
    valid_df = valid_ratings(ratings)
    feature_tables = {}
    for entity_type, table in lookup.rated.items():
        valid_df, feature_tables[entity_type] = hash_join_keys(
            valid_df, entity_type.key, table, entity_type.key
        )
    training_df = materialize(
        FeatureLookup(feature_tables).training_features(valid_df, with_ids=False)
    )
    if quarantine.strict and training_df.isEmpty():
        raise BadInputError(
            "there are no training rows: no rating has both a user and a business profile"
        )
    return training_df


@dataclass(frozen=True)
class ProfileModel:
    """Boosted trees together with the profiles that supply their features."""

    lookup: FeatureLookup
    trees: BoostedTrees

    @classmethod
    def of(
        cls,
        ratings: DataFrame,
        users: DataFrame,
        businesses: DataFrame,
        trees: Boosting | BoostedTrees = Boosting(),
        quarantine: Quarantine = Quarantine(),
        codes: Codebook | None = None,
    ) -> "ProfileModel":
        """Build the model. ``trees`` is either the settings for a new fit, or already fitted trees to reuse."""
        lookup = FeatureLookup.of(ratings, users, businesses, codes)
        if isinstance(trees, Boosting):
            training_data = LabelledCells.of(
                training_rows(lookup, ratings, quarantine), FEATURES, trees.bins
            )
            trees = BoostedTrees.fit(training_data, trees)
        return cls(lookup, trees)

    def predict(self, requests: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the unclamped score to every row of ``requests``, which must have ``user_id`` and ``business_id``."""
        return self.trees.score(
            self.lookup.scoring_features(requests), output_col
        ).drop(*FEATURES)

    def explain(self, requests: DataFrame) -> DataFrame:
        """Compute each feature's exact Shapley ``contribution`` to the prediction for each ``request_id``.

        A request is scored once per feature coalition, with the other features set to their defaults. The
        contributions sum to the prediction minus ``base_score``, the score with every feature at its default.
        """
        features_df = self.lookup.scoring_features(requests).select(
            "request_id", feature_vector().alias("values")
        )
        masked_features = {
            name: when(
                getbit("coalition", lit(bit)) == 1, col("values")[bit]
            ).otherwise(default)
            for bit, (name, default) in enumerate(FEATURE_DEFAULTS.items())
        }
        coalitions = spread(features_df, "request_id").withColumn(
            "coalition", explode(lit(list(_COALITIONS)))
        )
        coalition_scores = [
            F.max(when(col("coalition") == c, col("score"))).alias(f"worth_{c}")
            for c in _COALITIONS
        ]
        scored = self.trees.score(coalitions.withColumns(masked_features), "score")
        contributions = [
            struct(
                lit(name).alias("feature"),
                col("values")[bit].alias("feature_value"),
                _shapley_value(bit).alias("contribution"),
            )
            for bit, name in enumerate(FEATURES)
        ]
        base_score = _coalition_value(_COALITIONS[0]).alias("base_score")
        prediction = _coalition_value(_COALITIONS[-1]).alias("prediction")
        per_request = scored.groupBy("request_id", "values").agg(*coalition_scores)
        return per_request.select(
            "request_id", inline(array(*contributions)), base_score, prediction
        )


def _coalition_value(coalition: int) -> Column:
    return col(f"worth_{coalition}")


def _shapley_value(feature_index: int) -> Column:
    """Return a feature's marginal contribution, averaged over all feature orderings."""
    num_features = len(FEATURES)
    feature_mask = 1 << feature_index
    return sum(
        (_coalition_value(coalition | feature_mask) - _coalition_value(coalition))
        * (
            factorial(coalition.bit_count())
            * factorial(num_features - coalition.bit_count() - 1)
            / factorial(num_features)
        )
        for coalition in _COALITIONS
        if not coalition & feature_mask
    )
