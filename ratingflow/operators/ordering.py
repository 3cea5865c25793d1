"""Ranks, running totals and row numbers computed without sorting a whole group in one task."""

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from ratingflow.session import get_shuffle_partitions
from ratingflow.sources.scratch import materialize
from ratingflow.sources.tables import create_small_df


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, ranked from 1. ``order_by`` must define a total order.

    Spark also applies a window group limit on the map side, so a hot group shuffles at most ``limit`` rows per
    input partition. It only does so for small limits; larger ones get a salted first pass instead.
    """

    def take_top_rows(source: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return source.withColumn(rank, row_number).filter(col(rank) <= limit)

    spark = rows.sparkSession
    if limit >= int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        rows = take_top_rows(
            rows,
            *keys,
            pmod(xxhash64(*rows.columns), lit(get_shuffle_partitions(spark))),
        )
    return take_top_rows(rows, *keys)


def add_running_totals(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **amounts: Column
) -> DataFrame:
    """Add the cumulative sum of each named amount within its group, including the current row.

    The rows are range-partitioned by ``keys`` and ``order_by``, so a hot group spans many partitions.
    Each partition is summed independently and then offset by the group's total in earlier partitions. Keys and
    amounts must not be null.
    """
    range_partitioned = rows.repartitionByRange(*keys, *order_by)
    sliced = materialize(
        range_partitioned.withColumns({**amounts, "slice": spark_partition_id()})
    )
    slice_keys = [*keys, "slice"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = (
        sliced.groupBy(*slice_keys)
        .agg(*[F.sum(name).alias(name) for name in amounts])
        .select(
            *slice_keys,
            *[
                F.sum(name).over(preceding_window).alias(f"carried_{name}")
                for name in amounts
            ],
        )
        .dropna()
    )
    totals = {
        name: F.sum(name).over(running_window) + coalesce(f"carried_{name}", lit(0))
        for name in amounts
    }
    # Only a partition's first group can start in an earlier partition, so at most one offset row each is broadcast.
    with_totals = sliced.join(broadcast(offsets), slice_keys, "left").withColumns(
        totals
    )
    return with_totals.drop("slice", *[f"carried_{name}" for name in amounts])


def assign_chunks(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], chunk_size: int
) -> DataFrame:
    """Split each group into consecutive chunks of ``chunk_size`` rows and add the 0-based chunk index as ``piece``."""
    ranked = add_running_totals(rows, keys, order_by, position=lit(1))
    return ranked.withColumn("piece", floor((col("position") - 1) / chunk_size)).drop(
        "position"
    )


def add_row_numbers(
    rows: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive global row numbers in ``order_by`` order, counting from ``start``."""
    return add_row_numbers_by_run(
        rows.orderBy(*order_by).withColumn("run", spark_partition_id()),
        output_col,
        start,
    )


def add_row_numbers_by_run(
    rows: DataFrame,
    output_col: str,
    start: int,
    run_order: Callable[[Any], Any] = lambda run: run,
) -> DataFrame:
    """Add row numbers without shuffling the rows, given a ``run`` column that identifies already sorted runs.

    A run is a partition or a file split. Only one count per run is collected, so both the collected list and
    the broadcast offsets are no larger than Spark's own task list.
    """
    with_ids = materialize(rows.withColumn("stamp", monotonically_increasing_id()))
    run_stats = with_ids.groupBy("run").agg(
        F.min("stamp").alias("first_stamp"), count("*").alias("size")
    )
    runs = sorted(run_stats.collect(), key=lambda row: run_order(row.run))
    run_starts = accumulate((row.size for row in runs), initial=start)
    offsets = [
        (row.run, run_start - row.first_stamp)
        for row, run_start in zip(runs, run_starts)
    ]
    offsets_df = create_small_df(
        rows.sparkSession, offsets, f"run {dict(rows.dtypes)['run']}, shift bigint"
    )
    numbered = with_ids.join(broadcast(offsets_df), "run").withColumn(
        output_col, col("stamp") + col("shift")
    )
    return numbered.drop("run", "stamp", "shift")
