"""Helpers for packing each short list into a single row.

Shuffling a history as one array is much cheaper than shuffling one row per entry, so the collaborative filtering
operators keep lists packed and explode them after their last shuffle. Only lists of at most
``spark.ratingflow.packedRows`` entries are packed; longer ones use a slower code path with the same results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    lit,
    map_from_entries,
    sort_array,
    stack,
    struct,
    try_element_at,
)

PACKED_ROWS_SETTING = "spark.ratingflow.packedRows"
_DEFAULT_PACKED_ROWS = 1_000


def get_max_packed_entries(spark: SparkSession) -> int:
    """Return the maximum number of entries in one packed row."""
    return int(spark.conf.get(PACKED_ROWS_SETTING, str(_DEFAULT_PACKED_ROWS)))


def collect_sorted_map(
    rows: DataFrame,
    keys: Sequence[str],
    map_key: str,
    map_value: Column | str,
    output_col: str,
) -> DataFrame:
    """Collect each group into a map from ``map_key`` (ascending) to ``map_value``. Group sizes must be bounded."""
    entries = sort_array(collect_list(struct(map_key, map_value)))
    return rows.groupBy(*keys).agg(map_from_entries(entries).alias(output_col))


def look_up(rows: DataFrame, map_key: str, **map_cols: str) -> DataFrame:
    """Look up ``map_key`` in each map column and add the value under the given name, or null if it is missing.

    A map lookup is a linear scan. The values are emitted through a single-row generator because the optimizer
    would otherwise repeat that scan for every reference to them in a downstream filter.
    """
    values = [try_element_at(map_col, map_key) for map_col in map_cols.values()]
    return rows.select("*", stack(lit(1), *values).alias(*map_cols))
