"""Read text files as numbered lines.

Spark's CSV and JSON readers skip blank lines and do not expose line numbers, so input files are read
as text and parsed with column expressions. A path is either a single file or a folder whose files are
concatenated in natural sort order by name. Both LF and CRLF line endings are supported.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, left, length, when

from ratingflow.operators.ordering import add_row_numbers_by_run


def _line_text() -> Column:
    """Return the text source's ``value`` as ``line``, stripping the carriage return of a CRLF line ending."""
    value = col("value")
    return (
        when(value.endswith("\r"), left(value, length(value) - 1))
        .otherwise(value)
        .alias("line")
    )


def read_lines(
    spark: SparkSession,
    path: str,
    parse: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read every ``line`` with a one-based ``line_no`` that is independent of how the input is partitioned.

    ``parse`` runs in the same scan and may replace the text with other columns, but must preserve every row.
    """
    split_id = concat_ws(" ", "_metadata.file_path", "_metadata.file_block_start")
    lines_df = spark.read.text(path, lineSep="\n").select(
        _line_text(), split_id.alias("run")
    )
    return add_row_numbers_by_run(
        parse(lines_df), "line_no", start=1, run_order=_natural_sort_key
    )


def stream_lines(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream each ``line`` and its source ``file`` from the text files that arrive in a folder."""
    text_df = spark.readStream.options(**options).text(folder, lineSep="\n")
    return text_df.select(col("_metadata.file_path").alias("file"), _line_text())


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first line of the input, or None if the input is empty."""
    text_df = spark.read.text(path, lineSep="\n")
    for file_path in sorted(text_df.inputFiles(), key=_natural_sort_key):
        in_file = col("_metadata.file_name") == file_path.rsplit("/", 1)[-1]
        row = (
            text_df.filter(in_file & (col("_metadata.file_block_start") == 0))
            .select(_line_text())
            .first()
        )
        if row is not None:
            return row.line
    return None


def _natural_sort_key(name: str) -> list[str | int]:
    """Return a sort key that orders ``part-9`` before ``part-10``."""
    return [
        int(part) if index % 2 else part
        for index, part in enumerate(re.split(r"([0-9]+)", name))
    ]
