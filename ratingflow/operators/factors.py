"""Matrix factorisation: fit biases, then run alternating least squares (Zhou et al., 2008) on the residuals.

The normal equations of an id are sums over its ratings, so a regular aggregation can build them even when a hot key's
ratings span many tasks. Spark ML's ALS would collect all ratings of an id in a single task.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    lit,
    xxhash64,
)

from ratingflow.operators.baselines import Biases
from ratingflow.operators.joins import (
    skew_aware_lookups,
    hint_hash_join,
    salted_lookup,
    get_max_tile_rows,
)
from ratingflow.operators.matrix import CODE_COLUMNS, IdCodes, RatingMatrix
from ratingflow.session import run_concurrently, get_partitions_for_size
from ratingflow.settings import DEFAULT_STARS, Factorisation
from ratingflow.sources.folders import join_path
from ratingflow.sources.scratch import (
    IterationCheckpoint,
    materialize,
    transient_shuffles,
)
from ratingflow.sources.tables import create_small_df

_USER_FACTORS_SCHEMA = "user_id string, user_bias double, user_factors array<float>"
_BUSINESS_FACTORS_SCHEMA = (
    "business_id string, level double, business_factors array<float>"
)
_RATINGS_PER_TASK = 400_000


def dot(left_col: str, right_col: str, size: int) -> Column:
    """Return the dot product of two array columns, unrolled so that it takes part in whole-stage codegen."""
    return sum(col(left_col)[i].cast("double") * col(right_col)[i] for i in range(size))


@dataclass(frozen=True)
class FactorModel:
    """Latent factor model that scores a pair as user bias + business level + the dot product of their factors.

    Attributes:
        users: ``user_id``, ``user_bias`` and ``user_factors``.
        businesses: ``business_id``, ``level`` (the global mean plus the business bias) and ``business_factors``.
        rank: The number of latent factors.
    """

    users: DataFrame
    businesses: DataFrame
    rank: int

    @classmethod
    def fit(
        cls, ratings: DataFrame, settings: Factorisation = Factorisation()
    ) -> "FactorModel":
        """Fit the model to the deduplicated ratings. Up to rounding, it depends only on those and the settings."""
        spark = ratings.sparkSession
        matrix = RatingMatrix.of(ratings)
        if not matrix.users.most_rows:
            return cls(
                create_small_df(spark, [], _USER_FACTORS_SCHEMA),
                create_small_df(spark, [], _BUSINESS_FACTORS_SCHEMA),
                settings.rank,
            )
        biases = Biases.fit(matrix, settings.bias_sweeps, settings.bias_damping)
        cells = salted_lookup(matrix.cells, biases.users, "user", salt_by="item")
        cells = salted_lookup(cells, biases.businesses, "item", salt_by="user")
        residual = col("stars") - biases.mean - col("user_bias") - col("item_bias")
        residuals = materialize(cells.select(*CODE_COLUMNS, residual.alias("residual")))

        user_checkpoint = IterationCheckpoint()
        item_checkpoint = IterationCheckpoint()
        users = _init_factors(matrix.users, settings)
        with transient_shuffles(spark):
            for _ in range(settings.iterations):
                items = item_checkpoint.advance(
                    _solve_least_squares(
                        residuals, users, "item", matrix.businesses, settings
                    )
                )
                users = user_checkpoint.advance(
                    _solve_least_squares(
                        residuals, items, "user", matrix.users, settings
                    )
                )

        factors = col("factors").cast("array<float>")
        user_factors = biases.users.join(users, "user").select(
            "user", "user_bias", factors.alias("user_factors")
        )
        item_factors = biases.businesses.join(items, "item").select(
            "item",
            (biases.mean + col("item_bias")).alias("level"),
            factors.alias("business_factors"),
        )
        tables = run_concurrently(
            spark,
            lambda: materialize(matrix.users.decode(user_factors, user="user_id")),
            lambda: materialize(
                matrix.businesses.decode(item_factors, item="business_id")
            ),
        )
        return cls(*tables, settings.rank)

    def save(self, path: str) -> None:
        """Write the ``user_factors`` and ``business_factors`` tables, which must not already exist."""
        self.users.write.parquet(join_path(path, "user_factors"))
        self.businesses.write.parquet(join_path(path, "business_factors"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """Load a model written by ``save``."""
        users = spark.read.schema(_USER_FACTORS_SCHEMA).parquet(
            join_path(path, "user_factors")
        )
        businesses = spark.read.schema(_BUSINESS_FACTORS_SCHEMA).parquet(
            join_path(path, "business_factors")
        )
        first_user = users.first()
        return cls(users, businesses, len(first_user.user_factors) if first_user else 0)

    def score(self) -> Column:
        """Return the score expression for rows joined with both factor tables."""
        return (
            col("user_bias")
            + col("level")
            + dot("user_factors", "business_factors", self.rank)
        )

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add ``is_cold`` and ``prediction``. Requests with an unknown id are cold starts and get the default."""
        joined = skew_aware_lookups(
            requests, "left", user_id=self.users, business_id=self.businesses
        )
        score = self.score()
        prediction = coalesce(score, lit(DEFAULT_STARS))
        return joined.select(
            *requests.columns,
            score.isNull().alias("is_cold"),
            prediction.alias("prediction"),
        )


def _init_factors(users: IdCodes, settings: Factorisation) -> DataFrame:
    """Initialise factors of roughly unit norm by hashing the raw ids, since codes vary with the partitioning."""
    scale = math.sqrt(3 / settings.rank) / 2.0**63
    initial_values = [
        xxhash64("id", lit(settings.seed), lit(i)) * scale for i in range(settings.rank)
    ]
    return users.table.select("code", "rows", array(*initial_values)).toDF(
        "user", "user_rows", "factors"
    )


def _solve_least_squares(
    residuals: DataFrame,
    fixed_factors: DataFrame,
    side: str,
    id_codes: IdCodes,
    settings: Factorisation,
) -> DataFrame:
    """Run one ALS half-step: solve for the ``factors`` of one side, given the ``fixed_factors`` of the other.

    The partial sums of an id are several times larger than the factors of one rating, so ratings are repartitioned by
    id before aggregating. Only hot keys are pre-aggregated map-side.
    """
    rank = settings.rank
    reg_param = settings.penalty
    other_side = "user" if side == "item" else "item"
    triu_rows, triu_cols = np.triu_indices(rank)

    @arrow_udf("array<double>")
    def solve(sums: pa.Array, degrees: pa.Array) -> pa.Array:
        sums = sums.flatten().to_numpy().reshape(len(degrees), len(triu_rows) + rank)
        gram = np.empty((len(sums), rank, rank))
        gram[:, triu_rows, triu_cols] = gram[:, triu_cols, triu_rows] = sums[
            :, : len(triu_rows)
        ]
        gram += reg_param * degrees.to_numpy()[:, None, None] * np.eye(rank)
        solutions = np.linalg.solve(gram, sums[:, len(triu_rows) :, None]).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(solutions) + 1, rank, dtype=np.int32), solutions
        )

    products = [
        f"factors[{row}] * factors[{column}]"
        for row, column in zip(triu_rows, triu_cols)
    ]
    products += [f"factors[{row}] * residual" for row in range(rank)]
    sums_expr = expr(
        f"array({', '.join(f'sum({product})' for product in products)})"
    ).alias("sums")

    def build_normal_equations(ratings: DataFrame) -> DataFrame:
        return ratings.groupBy(side, f"{side}_rows").agg(
            sums_expr, count("*").alias("degree")
        )

    joined = salted_lookup(
        residuals, hint_hash_join(fixed_factors), other_side, salt_by=side
    )
    hot_key_threshold = get_max_tile_rows(residuals)
    is_hot = col(f"{side}_rows") > hot_key_threshold
    num_partitions = get_partitions_for_size(
        residuals.sparkSession, id_codes.all_rows, _RATINGS_PER_TASK
    )
    equations = build_normal_equations(
        joined.filter(~is_hot).repartition(num_partitions, side)
    )
    if id_codes.most_rows > hot_key_threshold:
        equations = equations.union(build_normal_equations(joined.filter(is_hot)))
    return equations.select(
        side, f"{side}_rows", solve("sums", "degree").alias("factors")
    )
