"""Squared-error gradient-boosted trees, fitted by Spark ML on pre-aggregated rows.

Spark ML scans its input once per tree level: 500 times for the default model. However, trees only split
between feature bins, and under squared error all rows in the same bins can be replaced by one row with
their mean label and their count as its weight. The training rows are therefore aggregated into such cells
first, so each pass scans at most ``bins ** features`` cells, regardless of the number of ratings.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    col,
    count,
    floor,
    lit,
    posexplode,
    stddev_pop,
    var_pop,
    zeroifnull,
)

from ratingflow.session import run_concurrently, get_shuffle_partitions
from ratingflow.settings import DEFAULT_STARS, Boosting
from ratingflow.sources.scratch import checkpointed, materialize
from ratingflow.sources.tables import create_small_df

_CELLS_PER_TASK = 20_000

# Values are counted on a logarithmic grid with this many steps per factor of e. The full range of a
# double spans fewer than a million steps, which bounds the data collected to the driver.
_QUANTILE_GRID_STEPS = 512


def _fit_bucketizer(
    df: DataFrame, feature_cols: Sequence[str], bins: int
) -> Bucketizer:
    """Fit roughly equal-frequency bins. Unlike quantile sketches, they do not depend on the partitioning."""
    value = col("value")
    histogram = (
        df.select(
            posexplode(array(*feature_cols).cast("array<double>")).alias(
                "feature", "value"
            )
        )
        .groupBy("feature", floor(asinh(value) * _QUANTILE_GRID_STEPS))
        .agg(F.min(value).alias("lowest"), count("*").alias("rows"))
        .collect()
    )
    splits = []
    for feature_index in range(len(feature_cols)):
        steps = sorted(
            (step.lowest, step.rows)
            for step in histogram
            if step.feature == feature_index
        )
        edges, counts = np.array(steps or [(0.0, 0)]).T
        if len(edges) > bins:
            bin_ids = (np.cumsum(counts) - counts / 2) * bins // counts.sum()
            edges = edges[np.unique(bin_ids, return_index=True)[1]]
        splits.append(
            [-math.inf, *(edges[1:] if len(edges) > 1 else edges).tolist(), math.inf]
        )
    return Bucketizer(
        splitsArray=splits,
        inputCols=list(feature_cols),
        outputCols=[f"{f}_bin" for f in feature_cols],
    )


def _bin_columns(bucketizer: Bucketizer) -> list[Column]:
    # The cast drops the column metadata that would make the trees treat bins as unordered categories.
    return [col(name).cast("int").alias(name) for name in bucketizer.getOutputCols()]


def _build_assembler(bucketizer: Bucketizer) -> VectorAssembler:
    return VectorAssembler(inputCols=bucketizer.getOutputCols(), outputCol="bins")


@dataclass(frozen=True)
class LabelledCells:
    """Labelled rows aggregated by feature bins.

    Attributes:
        cells: One row per combination of bins, with its mean ``label`` and its row count in ``rows``.
        size: The number of cells.
        rows: The number of input rows.
        spread: The pooled within-cell label variance, which no tree can reduce.
        is_folded: False if the rows were not aggregated, so each row is its own cell.
    """

    binner: Bucketizer
    cells: DataFrame
    size: int
    rows: int
    spread: float | None
    is_folded: bool = True

    @classmethod
    def of(
        cls, df: DataFrame, feature_cols: Sequence[str], bins: int
    ) -> "LabelledCells":
        """Fit feature bins on a DataFrame with a ``label`` column and aggregate its rows by bin."""
        return cls.with_bins(df, _fit_bucketizer(df, feature_cols, bins))

    @classmethod
    def with_bins(cls, df: DataFrame, bucketizer: Bucketizer) -> "LabelledCells":
        """Aggregate rows using the bins of an existing bucketizer."""
        agg_exprs = (
            avg("label").alias("label"),
            count("*").alias("rows"),
            var_pop("label").alias("spread"),
        )
        cells_df = materialize(
            bucketizer.transform(df).groupBy(*_bin_columns(bucketizer)).agg(*agg_exprs)
        )
        variance = F.sum(col("spread") * col("rows")) / F.sum("rows")
        return cls(
            bucketizer,
            cells_df,
            *cells_df.agg(count("*"), zeroifnull(F.sum("rows")), variance).first(),
        )

    @classmethod
    def unfolded(
        cls, df: DataFrame, feature_cols: Sequence[str], bins: int
    ) -> "LabelledCells":
        """Bin the features without aggregating, for high-dimensional data where few rows would share a cell."""
        bucketizer = _fit_bucketizer(df, feature_cols, bins)
        row_count = df.count()
        cells_df = bucketizer.transform(df).select(
            *_bin_columns(bucketizer), "label", lit(1).alias("rows")
        )
        return cls(bucketizer, cells_df, row_count, row_count, 0.0, is_folded=False)

    def vectors(self) -> DataFrame:
        """Return the cells as Spark ML input. Aggregated cells are sorted so that fits are reproducible."""
        bin_cols = self.binner.getOutputCols()
        cells_df = self.cells
        spark = self.cells.sparkSession
        if not self.rows:
            defaults = {
                **dict.fromkeys(bin_cols, lit(0)),
                "label": lit(DEFAULT_STARS),
                "rows": lit(1),
            }
            cells_df = spark.range(1, numPartitions=1).withColumns(defaults)
        elif self.is_folded:
            num_partitions = min(
                get_shuffle_partitions(spark), 1 + self.size // _CELLS_PER_TASK
            )
            cells_df = cells_df.repartition(
                num_partitions, *bin_cols
            ).sortWithinPartitions(*bin_cols)
        return (
            _build_assembler(self.binner)
            .transform(cells_df)
            .select("bins", "label", "rows")
        )


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted pipeline of bucketizer, vector assembler and tree ensemble."""

    stages: PipelineModel

    @classmethod
    def fit(
        cls, train_cells: LabelledCells, settings: Boosting = Boosting()
    ) -> "BoostedTrees":
        """Fit the ensemble. If the training data is empty, the model predicts the default rating."""
        regressor = GBTRegressor(
            featuresCol="bins",
            weightCol="rows",
            predictionCol="tree_score",
            lossType="squared",
            maxIter=settings.trees,
            maxDepth=settings.depth,
            stepSize=settings.step,
            maxBins=settings.bins,
            seed=settings.seed,
            checkpointInterval=5,
        )
        # Checkpoint to truncate the input's lineage, which is serialized with each of the fit's many tasks.
        with checkpointed(train_cells.vectors()) as vectors_df:
            ensemble = regressor.fit(vectors_df)
        return cls(
            PipelineModel(
                [train_cells.binner, _build_assembler(train_cells.binner), ensemble]
            )
        )

    @classmethod
    def load(cls, path: str) -> "BoostedTrees":
        """Load a saved model. Its scores are identical to those of the original."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model with its feature order and settings. The path must not already exist."""
        self.stages.save(path)

    @property
    def ensemble(self) -> GBTRegressionModel:
        """The underlying tree ensemble."""
        return self.stages.stages[-1]

    @property
    def features(self) -> list[str]:
        """The feature columns, in model order."""
        return self.stages.stages[0].getInputCols()

    @property
    def settings(self) -> Boosting:
        """The settings that the model was fitted with."""
        param_names = "maxIter", "maxDepth", "stepSize", "maxBins", "seed"
        return Boosting(*[self.ensemble.getOrDefault(name) for name in param_names])

    def first(self, num_trees: int) -> "BoostedTrees":
        """Return the model truncated to its first ``num_trees`` trees, equivalent to fitting that many."""
        full_model = self.ensemble._java_obj
        gateway = SparkSession.active().sparkContext._gateway
        ml = gateway.jvm.org.apache.spark.ml
        trees = gateway.new_array(ml.regression.DecisionTreeRegressionModel, num_trees)
        weights = gateway.new_array(gateway.jvm.double, num_trees)
        for i, tree, weight in zip(
            range(num_trees), full_model.trees(), full_model.treeWeights()
        ):
            trees[i], weights[i] = tree, weight
        truncated = ml.regression.GBTRegressionModel(
            full_model.uid(), trees, weights, full_model.numFeatures()
        )
        full_model.copyValues(truncated, ml.param.ParamMap()).set(
            truncated.maxIter().w(num_trees)
        )
        ensemble = GBTRegressionModel(truncated)
        ensemble._transfer_params_from_java()
        return BoostedTrees(PipelineModel([*self.stages.stages[:-1], ensemble]))

    def score(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the unclamped score to a DataFrame that has the model's feature columns."""
        return self.stages.transform(df).select(
            *df.columns, col("tree_score").alias(output_col)
        )

    def rmse_by_trees(self, cells: LabelledCells) -> list[float | None]:
        """Return the exact RMSE after each boosting iteration, measured on the cells' original rows."""
        if not cells.rows:
            return [None] * self.settings.trees
        mse_by_iteration = self.ensemble.evaluateEachIteration(
            cells.vectors(), "squared"
        )
        return [math.sqrt(mse + cells.spread) for mse in mse_by_iteration]


def fit_with_learning_curve(
    train_df: DataFrame, feature_cols: Sequence[str], settings: Boosting = Boosting()
) -> tuple[BoostedTrees, DataFrame]:
    """Fit a model and report its training RMSE after each tree, along with the label standard deviation."""
    cells = LabelledCells.of(train_df, feature_cols, settings.bins)
    model, label_sd = run_concurrently(
        train_df.sparkSession,
        lambda: BoostedTrees.fit(cells, settings),
        lambda: train_df.agg(stddev_pop("label")).first()[0],
    )
    curve = [
        (trees, cells.rows, label_sd, rmse)
        for trees, rmse in enumerate(model.rmse_by_trees(cells), start=1)
    ]
    schema = "trees int, training_rows bigint, label_sd double, train_rmse double"
    return model, create_small_df(train_df.sparkSession, curve, schema)


def tune_trees(
    train_df: DataFrame,
    held_out_df: DataFrame,
    feature_cols: Sequence[str],
    depths: Sequence[int] = (3, 5, 7),
    tree_counts: Sequence[int] = (25, 50, 100),
    settings: Boosting = Boosting(),
) -> tuple[BoostedTrees, DataFrame]:
    """Grid-search depth and tree count. Return the model with the lowest held-out RMSE and the grid's metrics.

    A smaller ensemble is a prefix of a larger one, so one fit per depth covers all tree counts. Ties are
    broken by lower depth, then by fewer trees.
    """
    spark = train_df.sparkSession
    train = LabelledCells.of(train_df, feature_cols, settings.bins)
    test = LabelledCells.with_bins(held_out_df, train.binner)

    def fit(depth: int) -> BoostedTrees:
        return BoostedTrees.fit(
            train, replace(settings, depth=depth, trees=max(tree_counts))
        )

    models = dict(
        zip(
            depths,
            run_concurrently(
                spark, *[lambda depth=depth: fit(depth) for depth in depths]
            ),
        )
    )
    train_rmse, held_out_rmse = {}, {}
    for depth, model in sorted(models.items()):
        for rmse_by_params, cells in ((train_rmse, train), (held_out_rmse, test)):
            curve = model.rmse_by_trees(cells)
            rmse_by_params.update(
                {(depth, trees): curve[trees - 1] for trees in sorted(tree_counts)}
            )

    best = best_depth, best_trees = min(
        held_out_rmse, key=lambda params: (held_out_rmse[params] or 0.0, params)
    )
    report = [
        (
            *params,
            train.rows,
            test.rows,
            train_rmse[params],
            held_out_rmse[params],
            params == best,
        )
        for params in train_rmse
    ]
    schema = (
        "max_depth int, trees int, training_rows bigint, held_out_rows bigint, "
        "train_rmse double, held_out_rmse double, is_best boolean"
    )
    return models[best_depth].first(best_trees), create_small_df(spark, report, schema)
