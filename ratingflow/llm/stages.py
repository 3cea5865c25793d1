"""Run a pipeline of checkpointed corpus stages, so an interrupted run loses only the stage in progress."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    count,
    format_string,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)

from ratingflow.sources.folders import join_path, glob_paths
from ratingflow.sources.scratch import scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def get_or_write_table(
    spark: SparkSession, table_dir: str, write_fn: Callable[[str], None]
) -> DataFrame:
    """Read the committed table in ``table_dir``. If there is none, call ``write_fn`` with an output path first.

    Each attempt writes to a unique directory, so partial output from an interrupted run is never read, and nothing is
    deleted or overwritten.
    """
    if success_markers := glob_paths(spark, table_dir, "attempt-*/_SUCCESS"):
        return spark.read.parquet(success_markers[0].removesuffix("/_SUCCESS"))
    attempt_path = join_path(table_dir, f"attempt-{uuid.uuid4().hex}")
    with scratch_scope(spark):
        write_fn(attempt_path)
    return spark.read.parquet(attempt_path)


def run_stages(
    stages: Sequence[tuple[str, Stage]], docs: DataFrame, data_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Run the stages as a chain and return their outputs by name, reusing any already committed in ``output_dir``."""
    spark, tables = docs.sparkSession, {}
    for name, stage in stages:
        docs = tables[name] = get_or_write_table(
            spark,
            join_path(output_dir, name),
            partial(_write_stage, stage, docs, data_dir),
        )
    return tables


def _write_stage(stage: Stage, docs: DataFrame, data_dir: str, path: str) -> None:
    stage(docs.sparkSession, docs, data_dir).write.parquet(path)


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of the files at ``path`` to 16 hex digits. No file is opened."""
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    digest = zeroifnull(bit_xor(xxhash64("path", "length", "modificationTime")))
    return files.agg(format_string("%016x", digest)).first()[0]


def summarize_funnel(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``rows`` and ``text_bytes`` (null without a text column) left after each ``step`` and ``stage``."""

    def summarize_stage(step: int, name: str) -> DataFrame:
        has_text = "text" in tables[name].columns
        total_bytes = (
            zeroifnull(F.sum(octet_length("text")))
            if has_text
            else lit(None).cast("long")
        )
        stats_df = tables[name].agg(
            count("*").alias("rows"), total_bytes.alias("text_bytes")
        )
        return stats_df.select(lit(step).alias("step"), lit(name).alias("stage"), "*")

    return reduce(
        DataFrame.union,
        (summarize_stage(step, name) for step, name in enumerate(tables)),
    ).orderBy("step")
