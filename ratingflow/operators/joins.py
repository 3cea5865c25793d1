"""Skew-resistant joins.

Adaptive query execution (AQE) splits a skewed join partition based on its input size, and only if the next step does
not reuse the partitioning. That misses a lookup followed by an aggregation, and any many-to-many join: a key with ten
thousand rows on each side has a small input but a huge output.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from ratingflow.operators.bundles import bundled_join, should_bundle_join
from ratingflow.operators.sieve import split_by_bloom_filter
from ratingflow.session import get_shuffle_partitions
from ratingflow.sources.scratch import materialize

TILE_ROWS_SETTING = "spark.ratingflow.tileRows"
_DEFAULT_TILE_ROWS = 1_000_000
_MAX_BLOCKS = 4_096
_MAX_HOT_KEYS = 10_000
_SAMPLES_PER_TILE = 1_000
# Maximum on-disk size of the build side of a hash join, per task.
_MAX_HASH_JOIN_BYTES = 16 * 2**20


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count, so AQE does not coalesce small partitions."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def repartition_by_task(
    rows: DataFrame, partition_expr: Column, num_partitions: int
) -> DataFrame:
    """Add ``task`` (``partition_expr`` modulo ``num_partitions``) and use it as each row's partition id.

    Joins and aggregations on the result need no further shuffle, as long as their keys include ``task``.
    """
    return rows.withColumn(
        "task", pmod(partition_expr, lit(num_partitions)).cast("int")
    ).repartitionById(num_partitions, "task")


def repartitioned_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner equi-join at full parallelism. Both sides are repartitioned, since Spark may broadcast either."""
    return spread(left, *keys).join(spread(right, *keys), keys)


def fan_out(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner equi-join that distributes the output of each skewed key across tasks.

    Both sides are counted by key first, so both should be cheap to read. If a key would produce more than
    ``spark.ratingflow.tileRows`` rows, its rows are hashed into blocks on each side, and every tile
    (a combination of a left and a right block) becomes a separate join key.
    """
    keys = list(keys)
    skewed_keys = _find_skewed_keys(left, right, keys)
    if skewed_keys.isEmpty():
        return repartitioned_join(left, right, keys)
    skewed_keys = materialize(skewed_keys)
    tile_keys = [*keys, "left_block", "right_block"]
    left_tiles = _replicate_to_tiles(left, skewed_keys, keys, own="left", other="right")
    right_tiles = _replicate_to_tiles(
        right, skewed_keys, keys, own="right", other="left"
    )
    return repartitioned_join(left_tiles, right_tiles, tile_keys).drop(
        "left_block", "right_block"
    )


def get_max_tile_rows(rows: DataFrame) -> int:
    """Return the maximum number of rows a single key may contribute to one task."""
    return int(rows.sparkSession.conf.get(TILE_ROWS_SETTING, str(_DEFAULT_TILE_ROWS)))


def fits_one_tile(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether both sides and their inner join fit within ``spark.ratingflow.tileRows``, ruling out hot keys."""
    joined_row_count = zeroifnull(F.sum(col("left").cast("double") * col("right")))
    return _count_sides_by_key(left, right, keys).agg(joined_row_count).first()[
        0
    ] <= get_max_tile_rows(left)


def _count_sides_by_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Count at least one row per side, so a hot key is detected even if it is missing from the other side.
    is_left, min_count = col("is_left"), lit(1)
    return (
        left.select(*keys, lit(True).alias("is_left"))
        .union(right.select(*keys, lit(False)))
        .groupBy(*keys)
        .agg(
            greatest(count_if(is_left), min_count).alias("left"),
            greatest(count_if(~is_left), min_count).alias("right"),
        )
    )


def _find_skewed_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys that need more than one tile, with the number of blocks for each side."""
    max_tile_rows = get_max_tile_rows(left)
    key_counts = _count_sides_by_key(left, right, keys)
    block_counts = [
        least(ceil(col(side) / math.sqrt(max_tile_rows)), lit(_MAX_BLOCKS)).alias(
            f"{side}_blocks"
        )
        for side in ("left", "right")
    ]
    return key_counts.filter(
        col("left").cast("double") * col("right") > max_tile_rows
    ).select(*keys, *block_counts)


def _replicate_to_tiles(
    rows: DataFrame, skewed_keys: DataFrame, keys: list[str], own: str, other: str
) -> DataFrame:
    """Hash each row into one block of its own side and replicate it for every block of the other side."""
    own_blocks, other_blocks = (
        coalesce(f"{side}_blocks", lit(1)) for side in (own, other)
    )
    return rows.join(skewed_keys, keys, "left").select(
        *rows.columns,
        pmod(xxhash64(*rows.columns), own_blocks).alias(f"{own}_block"),
        explode(sequence(lit(0), other_blocks - 1)).alias(f"{other}_block"),
    )


def add_salt(rows: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Add a ``salt`` column that splits hot keys by ``salt_by``. Each key's row count is read from ``<key>_rows``."""
    return rows.withColumn("salt", pmod(xxhash64(key, salt_by), _num_salts(rows, key)))


def replicate_for_salts(table: DataFrame, key: str) -> DataFrame:
    """Replicate each key's row for every ``salt`` that ``add_salt`` can assign to it, and drop ``<key>_rows``."""
    return table.withColumn(
        "salt", explode(sequence(lit(0), _num_salts(table, key) - 1))
    ).drop(f"{key}_rows")


def _num_salts(rows: DataFrame, key: str) -> Column:
    return least(ceil(col(f"{key}_rows") / get_max_tile_rows(rows)), lit(_MAX_BLOCKS))


def salted_lookup(
    rows: DataFrame, table: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a table with one row per ``key``, salting hot keys on both sides.

    Unlike AQE skew handling, this also works when the table is a freshly computed aggregate, as in every step
    of an iterative job, and it lets Spark reuse the shuffle of ``rows`` across iterations.
    """
    return (
        add_salt(rows, key, salt_by)
        .join(replicate_for_salts(table, key), [key, "salt"], how)
        .drop("salt")
    )


def count_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the row count of each key in a ``rows`` column."""
    return rows.groupBy(*keys).agg(count("*").alias("rows"))


def approx_count_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Estimate ``count_keys`` from a sample, to within a few percent for hot keys. Use only to plan a lookup."""
    fraction = min(1.0, _SAMPLES_PER_TILE / get_max_tile_rows(rows))
    return count_keys(rows.select(*keys).sample(fraction, seed=0), *keys).withColumn(
        "rows", col("rows") / fraction
    )


def hint_hash_join(
    table: DataFrame, size_reference: DataFrame | None = None
) -> DataFrame:
    """Hint a shuffle hash join if a materialized table's partitions fit in memory, to avoid sorting the other side."""
    reference = table if size_reference is None else size_reference
    max_bytes = (
        int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _MAX_HASH_JOIN_BYTES
    )
    return (
        table
        if fits_broadcast(reference) or estimated_bytes(reference) > max_bytes
        else table.hint("shuffle_hash")
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    bundled: bool,
    size_reference: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, which has no hot keys, to a materialized table. If ``bundled``, shuffle large sides in bundles."""
    if (
        bundled
        and not fits_broadcast(table if size_reference is None else size_reference)
        and should_bundle_join(rows, table, keys)
    ):
        return bundled_join(rows, table, keys, how)
    return rows.join(hint_hash_join(table, size_reference), keys, how)


def balanced_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
    bundled: bool = False,
) -> DataFrame:
    """Join ``rows`` to a materialized table with one row per key, avoiding skew from hot or null keys.

    A table below Spark's broadcast threshold needs no shuffle. Otherwise, the ten thousand most frequent keys get one
    salt per ``spark.ratingflow.tileRows`` rows. Salts derive from the partition id, so duplicate rows are split too.

    Args:
        how: ``inner``, ``left`` or ``left_semi``.
        counts: The ``count_keys`` result for ``rows``, or an estimate, if that is cheaper than reading ``rows`` twice.
        bundled: Shuffle large sides of an inner or left join in bundles. Downstream steps then cannot reuse the
            partitioning, and columns that they drop are still shuffled.
    """
    keys = list(keys)
    if fits_broadcast(table):
        return rows.join(table, keys, how)
    counts = approx_count_keys(rows, *keys) if counts is None else counts
    max_tile_rows = get_max_tile_rows(rows)
    hot_key_counts = (
        counts.filter(col("rows") > max_tile_rows)
        .orderBy(desc("rows"))
        .limit(_MAX_HOT_KEYS)
    )
    required_salts = least(ceil(col("rows") / max_tile_rows), lit(_MAX_BLOCKS)).cast(
        "int"
    )
    hot_keys = hot_key_counts.select(
        *keys, required_salts.alias("lookup_salts")
    ).toArrow()
    if not hot_keys.num_rows:
        return lookup_join(rows, table, keys, how, bundled)
    hot_keys_df = broadcast(rows.sparkSession.createDataFrame(hot_keys))

    num_salts = coalesce("lookup_salts", lit(1))
    partition_id = spark_partition_id()
    has_null_key = array_contains(array(*map(isnull, keys)), True)
    row_salt = when(has_null_key, partition_id).otherwise(partition_id % num_salts)
    salted_rows, salted_table = (
        side.join(hot_keys_df, keys, "left")
        .withColumn("lookup_salt", salt)
        .drop("lookup_salts")
        for side, salt in (
            (rows, row_salt),
            (table, explode(sequence(lit(0), num_salts - 1))),
        )
    )
    return lookup_join(
        salted_rows, salted_table, [*keys, "lookup_salt"], how, bundled, table
    ).drop("lookup_salt")


def skew_aware_lookups(
    rows: DataFrame, how: str, **table_by_key: DataFrame
) -> DataFrame:
    """Apply ``balanced_lookup`` for each named key column. Hot keys are counted on the input, before any join."""
    joined = rows
    for key, table in table_by_key.items():
        joined = balanced_lookup(
            joined, table, [key], how, approx_count_keys(rows, key)
        )
    return joined


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within Spark's broadcast threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(table) <= threshold


def estimated_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate. For a materialized table, this is the size of its files."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def attach_predictions(
    requests: DataFrame,
    scores: DataFrame,
    keys: Sequence[str],
    default: float,
    output_col: str = "prediction",
    bundled: bool = False,
) -> DataFrame:
    """Add the matching ``score`` to every request as ``output_col``, using ``default`` where there is none."""
    table = materialize(scores.select(*keys, col("score").alias(output_col)))
    scored = balanced_lookup(requests, table, keys, "left", bundled=bundled)
    return scored.select(
        *requests.columns, coalesce(output_col, lit(float(default))).alias(output_col)
    )


def build_semi_join_keys(right: DataFrame, *keys: str) -> DataFrame:
    """Build the right side of a semi-join. Deduplicating is only worth a shuffle if the keys are not broadcast."""
    right = right.select(*keys)
    return right if fits_broadcast(right) else right.distinct()


def semi_join(rows: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose keys occur in ``right``. If it has few keys, ``rows`` is scanned but not shuffled."""
    right = right.select(*keys)
    # Materializing the keys gives Spark an accurate size for deciding whether to broadcast them.
    right_keys = right if fits_broadcast(right) else materialize(right.distinct())
    candidates = prefilter_for_join(rows, right_keys, *keys)
    return balanced_lookup(
        candidates, right_keys, keys, "left_semi", approx_count_keys(rows, *keys)
    ).select(*rows.columns)


def prefilter_for_join(rows: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Drop most unmatched rows with a Bloom filter if joining ``rows`` to ``right`` would need a shuffle."""
    return (
        rows
        if fits_broadcast(right.select(*keys))
        else split_by_bloom_filter(rows, right, keys)[0]
    )


def approx_semi_join(rows: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Semi-join to ``right`` without shuffling ``rows``. May also keep all rows of some false-positive keys."""
    if fits_broadcast(right := right.select(*keys)):
        return rows.join(right, list(keys), "left_semi").select(*rows.columns)
    return split_by_bloom_filter(rows, right, keys)[0]


def anti_join(rows: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose keys are not in the materialized table ``right``. Only possible matches are shuffled."""
    right = right.select(*keys)
    if fits_broadcast(right):
        return rows.join(right, list(keys), "left_anti").select(*rows.columns)
    candidates, unmatched = split_by_bloom_filter(rows, right, keys)
    return unmatched.unionByName(
        candidates.join(hint_hash_join(right), list(keys), "left_anti")
    )
