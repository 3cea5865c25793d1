"""Publish fitted models in a layout optimized for scoring small batches.

A fitted model is stored in scratch tables that every batch must scan in full. A published model persists beyond the
Spark application, with user histories and business weights prepared for neighbour search and hash-bucketed by id.
Each batch then reads only the buckets containing its users and businesses.
"""

import json
import uuid
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, isnull, lit

from ratingflow.operators.features import FeatureLookup
from ratingflow.operators.item_cf import ItemCF, fallback_weight, predict_coded
from ratingflow.operators.joins import approx_semi_join, semi_join
from ratingflow.operators.matrix import Codebook, IdCodes
from ratingflow.operators.neighbours import Histories, Partners
from ratingflow.operators.profile_model import ProfileModel
from ratingflow.session import run_concurrently
from ratingflow.settings import Neighbourhood
from ratingflow.sides import ENTITY_TYPES
from ratingflow.sources.folders import join_path
from ratingflow.sources.scratch import materialize, transient_shuffles
from ratingflow.sources.stored import BatchTable, KeyedTable
from ratingflow.sources.tables import create_small_df


def publish_model(
    folder: str, cf_model: ItemCF, profile_model: ProfileModel | None = None
) -> "PublishedModel":
    """Write the models as the next release in ``folder``, and return it.

    A release becomes visible only once fully written. Earlier releases are left unchanged for existing readers.
    """
    spark = cf_model.matrix.cells.sparkSession
    attempt_dir = f"attempt-{uuid.uuid4().hex}"
    table_dfs, write_tasks = _build_collaborative_tables(cf_model), []
    row_counts = {
        "users": cf_model.matrix.users.size,
        "businesses": cf_model.matrix.businesses.size,
    }
    if profile_model is not None:
        table_dfs |= {
            f"{side.name}_features": profile_model.lookup.rated[side]
            for side in ENTITY_TYPES
        }
        row_counts |= {
            f"{side.name}_features": profile_model.lookup.rated[side].count()
            for side in ENTITY_TYPES
        }
        write_tasks.append(
            partial(profile_model.trees.save, join_path(folder, attempt_dir, "trees"))
        )
    schemas = {
        name: ", ".join(map(" ".join, df.dtypes)) for name, df in table_dfs.items()
    }
    tables = _open_tables(spark, join_path(folder, attempt_dir), schemas)
    write_tasks += [
        partial(tables[name].create, df, most_rows=row_counts.get(name))
        for name, df in table_dfs.items()
    ]
    with transient_shuffles(spark):
        run_concurrently(spark, *write_tasks)

    settings = asdict(cf_model.settings)
    max_packed_rows = cf_model.histories.limit
    manifest = json.dumps(
        {
            "attempt": attempt_dir,
            "schemas": schemas,
            "settings": settings,
            "packed_rows": max_packed_rows,
        }
    )
    releases = _open_releases_table(spark, folder)
    releases.write(
        create_small_df(spark, [(manifest,)], releases.schema), releases.next_batch()
    )
    return PublishedModel(spark, folder)


class PublishedModel:
    """A ``release`` written by ``publish_model``, the latest by default. Scores are identical to the fitted models'.

    Attributes:
        settings: The settings used to fit the collaborative filtering model.
        trees_path: Path to the saved boosted trees, or None if the release has no tree model.
    """

    def __init__(
        self, spark: SparkSession, folder: str, release: int | None = None
    ) -> None:
        releases = _open_releases_table(spark, folder)
        self.spark = spark
        self.release = releases.next_batch() - 1 if release is None else release
        if not releases.has(self.release):
            raise FileNotFoundError(f"{folder} holds no such published model")
        manifest = json.loads(releases.read([self.release]).first().manifest)
        self.settings = Neighbourhood(**manifest["settings"])
        self._packed_rows = manifest["packed_rows"]
        self._tables = _open_tables(
            spark, join_path(folder, manifest["attempt"]), manifest["schemas"]
        )
        self.trees_path = (
            join_path(folder, manifest["attempt"], "trees")
            if "user_features" in self._tables
            else None
        )

    def predict(self, requests: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a collaborative filtering prediction to each request. Requires ``user_id`` and ``business_id`` columns."""
        (user_codes, histories), (business_codes, neighbour_weights) = run_concurrently(
            self.spark,
            partial(self._histories_for, requests),
            partial(self._partners_for, requests),
        )
        encoded_df = materialize(Codebook(user_codes, business_codes).encode(requests))
        return predict_coded(
            encoded_df, histories, neighbour_weights, self.settings, output_col
        )

    def scoring_features(self, requests: DataFrame) -> DataFrame:
        """Return the requests with the tree model's feature columns added."""
        if self.trees_path is None:
            raise ValueError("this release was published without a tree model")
        feature_dfs = run_concurrently(
            self.spark,
            *[
                partial(self._fetch, f"{side.name}_features", requests)
                for side in ENTITY_TYPES
            ],
        )
        return FeatureLookup(dict(zip(ENTITY_TYPES, feature_dfs))).scoring_features(
            requests
        )

    def _fetch(self, table_name: str, requests: DataFrame) -> DataFrame:
        """Read the rows matching the requests. False positives are harmless, and allowing them avoids a shuffle."""
        table = self._tables[table_name]
        return materialize(
            approx_semi_join(table.read_around(requests), requests, *table.keys)
        )

    def _rows_of(self, table_name: str, keys_df: DataFrame) -> DataFrame:
        return semi_join(
            self._tables[table_name].read_around(keys_df),
            keys_df,
            *self._tables[table_name].keys,
        )

    def _histories_for(self, requests: DataFrame) -> tuple[IdCodes, Histories]:
        users = self._fetch("users", requests)
        long_histories = None
        codes = IdCodes.measured(
            users.select("user_id", "user", "rows").toDF("id", "code", "rows")
        )
        if codes.most_rows > self._packed_rows:
            long_histories = self._rows_of(
                "long_histories", users.filter(isnull("history"))
            ).drop("user_id")
        return codes, Histories(
            ["user"], self._packed_rows, users.select("user", "history"), long_histories
        )

    def _partners_for(self, requests: DataFrame) -> tuple[IdCodes, Partners]:
        businesses = self._fetch("businesses", requests)
        oversized_items = None
        codes = IdCodes.measured(
            businesses.select("business_id", "item", "rows").toDF("id", "code", "rows")
        )
        weights_df = businesses.select(
            "item", explode("weights").alias("neighbour", "weight")
        )
        if (
            "crowded_weights" in self._tables
            and not (oversized_df := businesses.filter("is_crowded")).isEmpty()
        ):
            weights_df = weights_df.union(
                self._rows_of("crowded_weights", oversized_df).drop("business_id")
            )
            oversized_items = oversized_df.select("item")
        packed_df = businesses.select("item", "weights", "stronger", "weaker")
        return codes, Partners(
            ["item"],
            fallback_weight(self.settings),
            weights_df,
            oversized_items,
            packed_df,
        )


def _open_releases_table(spark: SparkSession, folder: str) -> BatchTable:
    return BatchTable(spark, join_path(folder, "releases"), "manifest string")


def _open_tables(
    spark: SparkSession, folder: str, schemas: dict[str, str]
) -> dict[str, KeyedTable]:
    """Open each table, bucketed by its first column (an id). The tables are immutable, so ids need not be unique."""
    return {
        name: KeyedTable(spark, join_path(folder, name), ddl, ddl.split()[:1])
        for name, ddl in schemas.items()
    }


def _build_collaborative_tables(model: ItemCF) -> dict[str, DataFrame]:
    """Build tables with one packed row per user and per business, plus overflow tables for lists too long to pack."""
    matrix = model.matrix
    histories = model.histories
    neighbour_weights = model.partners
    users = matrix.users.table.select("id", "code", "rows").toDF(
        "user_id", "user", "rows"
    )
    businesses = matrix.businesses.table.select("id", "code", "rows").toDF(
        "business_id", "item", "rows"
    )
    tables = {
        "users": users.join(histories.packed, "user", "left"),
        "businesses": businesses.join(neighbour_weights.packed, "item", "left"),
    }
    if histories.long is not None:
        tables["long_histories"] = matrix.users.look_up(
            histories.long, users.drop("rows"), "user"
        )
    if neighbour_weights.crowded is not None:
        oversized_flags = neighbour_weights.crowded.withColumn("is_crowded", lit(True))
        oversized_ids = materialize(
            businesses.drop("rows").join(neighbour_weights.crowded, "item", "left_semi")
        )
        weights_df = neighbour_weights.rows.select("item", "neighbour", "weight")
        tables["businesses"] = tables["businesses"].join(
            oversized_flags, "item", "left"
        )
        tables["crowded_weights"] = matrix.businesses.look_up(
            weights_df, oversized_ids, "item"
        )
    return {
        name: df.select(
            *sorted(df.columns, key=lambda column: not column.endswith("_id"))
        )
        for name, df in tables.items()
    }
