"""Schemas and readers for the Parquet tables in a data folder."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratingflow.sources.folders import join_path

_LINES_SCHEMA = "line_no bigint, line string"

SCHEMAS = {
    "ratings": "user_id string, business_id string, stars double",
    "requests": "request_id bigint, user_id string, business_id string, stars double, requested_at timestamp",
    "user_profiles": (
        "line_no bigint, user_id string, review_count bigint, average_stars double, "
        "user_name string, fans bigint, joined_at timestamp"
    ),
    "business_profiles": (
        "line_no bigint, business_id string, review_count bigint, stars double, "
        "business_name string, city string, categories array<string>, is_open boolean"
    ),
    "rating_events": (
        "event_id bigint, user_id string, business_id string, stars double, kind string, "
        "rated_at timestamp, received_at timestamp"
    ),
    "rating_lines": _LINES_SCHEMA,
    "request_lines": _LINES_SCHEMA,
    "user_lines": _LINES_SCHEMA,
    "business_lines": _LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a folder of them."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from the same data folder."""
    return [read_table(spark, data_dir, name) for name in names]


def read_unlabelled_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the requests without their held-out ``stars``, so that labels cannot leak to a predictor."""
    return read_table(spark, data_dir, "requests").select(
        "request_id", "user_id", "business_id"
    )


def read_ratings_and_requests(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the ratings and the unlabelled requests."""
    return [
        read_table(spark, data_dir, "ratings"),
        read_unlabelled_requests(spark, data_dir),
    ]


def read_training_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the ratings, user profiles and business profiles."""
    return read_tables(spark, data_dir, "ratings", "user_profiles", "business_profiles")


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that reading it starts no Python workers."""
    col_names = StructType.fromDDL(schema).names
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(col_names)
    }
    return spark.createDataFrame(pa.table(columns), schema)
