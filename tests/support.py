"""Test helpers for building small DataFrames and comparing results."""

from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratingflow.sources.tables import SCHEMAS, table_path

USER_PROFILE_SCHEMA = (
    "line_no bigint, user_id string, review_count bigint, average_stars double"
)
BUSINESS_PROFILE_SCHEMA = (
    "line_no bigint, business_id string, review_count bigint, stars double"
)


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples; ``schema`` is a DDL string or the name of a standard table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def create_requests_df(spark: SparkSession, pairs: Iterable[tuple]) -> DataFrame:
    rows = [(request_id, *pair) for request_id, pair in enumerate(pairs)]
    return create_df(
        spark, rows, "request_id bigint, user_id string, business_id string"
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_in_request_order(df: DataFrame, column: str = "prediction") -> list:
    return [value for _, value in collect_sorted(df, "request_id", column)]


def timestamp_at_hour(hours: float) -> datetime:
    """Return the timestamp ``hours`` after 00:00 UTC on Monday, 2025-03-03."""
    return datetime(2025, 3, 3, tzinfo=timezone.utc) + timedelta(hours=hours)


def write_lines(path: Path, lines: Iterable[str], end: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())
    return str(path)


def read_output_lines(output_dir: Path) -> list[str]:
    """Return the lines of a directory's part files, concatenated in file name order."""
    return (
        b"".join(part.read_bytes() for part in sorted(output_dir.glob("part-*")))
        .decode()
        .split("\n")[:-1]
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        return pa.table(conn.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        assert actual_col.is_null().equals(expected_col.is_null()), field.name
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        elif pa.types.is_timestamp(field.type):
            assert actual_col.cast("int64").equals(
                expected_col.cast("int64")
            ), field.name
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name
