"""Writers for job results and rejected rows."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ratingflow.functions.parsing import format_prediction
from ratingflow.sources.folders import join_path, list_entry_names, exists, qualify_path

PREDICTION_HEADER = "user_id,business_id,prediction"

_SPARK_OUTPUT_FILE_PATTERN = re.compile(
    r"\.?(part-[0-9]{5,}(-.*)?|_SUCCESS|_temporary)(\.crc)?"
)


class BadInputError(ValueError):
    """Raised in strict mode for a row that would otherwise be quarantined."""


def require_safe_output(
    spark: SparkSession, path: str, inputs: Sequence[str] = ()
) -> None:
    """Raise if ``path`` overlaps an input or contains anything other than Spark part files and markers."""
    target = qualify_path(spark, path) + "/"
    for source in (qualify_path(spark, input_path) + "/" for input_path in inputs):
        if source.startswith(target) or target.startswith(source):
            raise ValueError(f"the output {path} overlaps the input {source}")
    unexpected = [
        name
        for name in list_entry_names(spark, path)
        if not _SPARK_OUTPUT_FILE_PATTERN.fullmatch(name)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} is not an earlier output and will not be replaced: found {unexpected[0]}"
        )


def require_new_model_path(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` already exists, so that a job can fail fast before fitting a model."""
    if exists(spark, path):
        raise FileExistsError(
            f"{path} exists already, and a saved model is never replaced"
        )


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    require_safe_output(rows.sparkSession, path)
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_predictions(
    predictions_df: DataFrame, path: str, order: str, single_file: bool = False
) -> None:
    """Write ``user_id,business_id,prediction`` as unquoted CSV sorted by ``order``, replacing earlier output.

    The part files, joined in name order, are the one CSV file with its one header; ``read_predictions`` reads
    them back. ``single_file`` writes just one part, from one task, and so only suits results of modest size.
    """
    line = format_prediction(col("user_id"), col("business_id"), col("prediction"))
    write_lines(predictions_df, line, path, PREDICTION_HEADER, [order], single_file)


def write_lines(
    rows: DataFrame,
    line: Column,
    path: str,
    header: str | None = None,
    order: Sequence[str] = (),
    single_file: bool = False,
) -> None:
    """Write an optional ``header`` and one ``line`` per row as text part files, overwriting previous output."""
    spark = rows.sparkSession
    require_safe_output(spark, path)
    lines_df = rows.select(lit(True).alias("is_data"), *order, line.alias("line"))
    if header is not None:
        header_df = spark.range(1, numPartitions=1).select(
            lit(False).alias("is_data"), lit(header).alias("line")
        )
        lines_df = header_df.unionByName(lines_df, allowMissingColumns=True)
    if single_file:
        lines_df = lines_df.repartition(1).sortWithinPartitions("is_data", *order)
    elif order:
        # The header row has null sort keys, so it sorts first.
        lines_df = lines_df.orderBy(*order)
    lines_df.select("line").write.mode("overwrite").text(path)


@dataclass(frozen=True)
class Quarantine:
    """Policy for handling the rows that a job rejects.

    Attributes:
        folder: Output folder, with one Parquet table per type of rejected row. If None, rejected rows are dropped.
        strict: Raise ``BadInputError`` on the first rejected row instead.
    """

    folder: str | None = None
    strict: bool = False

    def hold(self, name: str, rejected_df: DataFrame) -> None:
        """Quarantine rejected rows, each with a ``reason``, or raise in strict mode if there are any."""
        if self.strict:
            first_rejected = rejected_df.orderBy(*rejected_df.columns).first()
            if first_rejected is not None:
                raise BadInputError(f"{name}: {first_rejected.asDict()}")
        if self.folder is not None:
            replace_table(rejected_df, join_path(self.folder, name))
