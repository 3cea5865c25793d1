"""Train and persist models: tuned boosted trees, latent factors and the versioned production tree model."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lit

from ratingflow.functions.scores import rmse
from ratingflow.operators.boosting import BoostedTrees, LabelledCells, tune_trees
from ratingflow.operators.evaluation import labelled
from ratingflow.operators.factors import FactorModel
from ratingflow.operators.features import FEATURES, FeatureLookup
from ratingflow.operators.profile_model import ProfileModel, training_rows
from ratingflow.operators.ratings import PAIR_KEYS, valid_ratings
from ratingflow.session import run_concurrently
from ratingflow.settings import Boosting, Factorisation
from ratingflow.sources.folders import join_path
from ratingflow.sources.outputs import Quarantine, require_new_model_path
from ratingflow.sources.scratch import materialize, scratch_scope
from ratingflow.sources.stored import BatchTable
from ratingflow.sources.tables import create_small_df

_DECISION_SCHEMA = (
    "version string, training_rows bigint, mean_label double, held_out_rows bigint, defaulted_rows bigint, "
    "baseline_rmse double, rmse double, in_service boolean, name string"
)


def tune_model_job(
    ratings: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    requests: DataFrame,
    output: str,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Grid-search the tree model on the labelled requests, save the best one and return every candidate's error.

    The grid combines depths 3, 5 and 7 with a quarter, half and all of ``settings.trees``. ``output`` must be a
    new path.
    """
    require_new_model_path(ratings.sparkSession, output)
    lookup = FeatureLookup.of(ratings, users, businesses)
    held_out = lookup.scoring_features(labelled(requests)).select(
        *FEATURES, col("stars").alias("label")
    )
    tree_counts = sorted({max(1, settings.trees // divisor) for divisor in (4, 2, 1)})
    best_model, report = tune_trees(
        training_rows(lookup, ratings),
        held_out,
        FEATURES,
        tree_counts=tree_counts,
        settings=settings,
    )
    best_model.save(output)
    return report


def fit_factors_job(
    ratings: DataFrame, output: str, settings: Factorisation = Factorisation()
) -> FactorModel:
    """Fit latent factors, save them to the new path ``output``, and return the saved model."""
    spark = ratings.sparkSession
    require_new_model_path(spark, output)
    with scratch_scope(spark):
        FactorModel.fit(ratings, settings).save(output)
    return FactorModel.load(spark, output)


@dataclass(frozen=True)
class _ModelVersion:
    """A saved tree model with its training pairs, training row count and mean label."""

    name: str
    model: ProfileModel
    rated_pairs: DataFrame
    training_rows: int
    mean_label: float | None

    def figures(self, held_out: DataFrame) -> tuple:
        """Evaluate on ``held_out`` and return the decision columns from ``training_rows`` through ``rmse``."""
        scored = self.model.trees.score(
            self.model.lookup.scoring_features(held_out, flag="defaulted")
        )
        rmse_exprs = [
            rmse(score - col("stars"))
            for score in (lit(self.mean_label), col("prediction"))
        ]
        num_rows, num_defaulted, *rmse_values = scored.agg(
            count("*"), count_if("defaulted"), *rmse_exprs
        ).first()
        return (
            self.training_rows,
            self.mean_label,
            num_rows,
            num_defaulted,
            *(rmse_values if self.training_rows else [None, None]),
        )


class ModelStore:
    """A directory-based registry of tree model versions that tracks which one is in production.

    A version is fully saved before the promotion decision that references it is written. An interrupted run
    therefore leaves the current version in production, and a rerun completes the change.

    Attributes:
        decisions: One batch per run, with both versions' metrics, ``in_service`` flag and directory ``name``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.decisions = BatchTable(
            spark, join_path(folder, "decisions"), _DECISION_SCHEMA
        )

    def in_service(self) -> ProfileModel:
        """Load the current production model."""
        current = self._current()
        if current is None:
            raise FileNotFoundError(f"no model is in service in {self.folder}")
        return current.model

    def retrain(
        self,
        ratings: DataFrame,
        users: DataFrame,
        businesses: DataFrame,
        requests: DataFrame,
        settings: Boosting | None = None,
        quarantine: Quarantine = Quarantine(),
    ) -> DataFrame:
        """Fit and save a candidate, and promote it if it is the first version or has a lower RMSE than the current one.

        Both are evaluated on the labelled ``requests``, excluding pairs in either training set. The current version
        is not refitted. ``settings`` defaults to the current version's settings. Returns the promotion decision.
        """
        batch_id = self.decisions.next_batch()
        with scratch_scope(self.spark):
            current = self._current()
            settings = settings or (
                current.model.trees.settings if current else Boosting()
            )
            versions = {"current": current} if current else {}
            versions["candidate"] = self._fit(
                ratings, users, businesses, settings, quarantine
            )

            held_out = labelled(requests).select(*PAIR_KEYS, "stars")
            for version in versions.values():
                held_out = held_out.join(version.rated_pairs, PAIR_KEYS, "left_anti")
            held_out = materialize(held_out)
            metrics = {
                role: version.figures(held_out) for role, version in versions.items()
            }
            rmse_by_role = {role: row[-1] for role, row in metrics.items()}
            should_promote = current is None or (
                None not in rmse_by_role.values()
                and rmse_by_role["candidate"] < rmse_by_role["current"]
            )
            selected_role = "candidate" if should_promote else "current"
            rows = [
                (role, *metrics[role], role == selected_role, version.name)
                for role, version in versions.items()
            ]
            self.decisions.write(
                create_small_df(self.spark, rows, _DECISION_SCHEMA), batch_id
            )
        return self.decisions.read([batch_id]).drop("name")

    def _current(self) -> _ModelVersion | None:
        active_row = (
            self.decisions.read(self.decisions.batches()[-1:])
            .filter("in_service")
            .first()
        )
        return (
            None
            if active_row is None
            else self._load(
                active_row.name, active_row.training_rows, active_row.mean_label
            )
        )

    def _load(
        self, name: str, num_training_rows: int, mean_label: float | None
    ) -> _ModelVersion:
        folder = join_path(self.folder, "versions", name)
        model = ProfileModel(
            FeatureLookup.load(self.spark, folder),
            BoostedTrees.load(join_path(folder, "trees")),
        )
        return _ModelVersion(
            name,
            model,
            self.spark.read.parquet(join_path(folder, "rated_pairs")),
            num_training_rows,
            mean_label,
        )

    def _fit(
        self,
        ratings: DataFrame,
        users: DataFrame,
        businesses: DataFrame,
        settings: Boosting,
        quarantine: Quarantine,
    ) -> _ModelVersion:
        name = uuid.uuid4().hex
        folder = join_path(self.folder, "versions", name)
        lookup = FeatureLookup.of(ratings, users, businesses)
        training_df = training_rows(lookup, ratings, quarantine)
        trees = BoostedTrees.fit(
            LabelledCells.of(training_df, FEATURES, settings.bins), settings
        )
        run_concurrently(
            self.spark,
            lambda: trees.save(join_path(folder, "trees")),
            lambda: lookup.save(folder),
            lambda: valid_ratings(ratings)
            .select(*PAIR_KEYS)
            .distinct()
            .write.parquet(join_path(folder, "rated_pairs")),
        )
        return self._load(name, *training_df.agg(count("*"), avg("label")).first())
