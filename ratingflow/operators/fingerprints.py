"""Replace join keys with 64-bit hashes, since raw ids are several times larger and compress poorly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from ratingflow.operators.joins import fits_broadcast


def hash_join_keys(
    rows: DataFrame, key: str, table: DataFrame, table_key: str
) -> tuple[DataFrame, DataFrame]:
    """Hash ``key`` in ``rows`` and ``table_key`` in ``table``, for a lookup join whose output does not need the id.

    ``table`` must be materialized and have one row for every id in ``rows``, and those ids must be non-null. If its
    ids have a hash collision, or it is small enough to broadcast, both inputs are returned unchanged. The join
    therefore matches the same rows either way.
    """
    if (
        fits_broadcast(table)
        or not table.groupBy(_fingerprint(table_key))
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return rows, table
    return rows.withColumn(key, _fingerprint(key)), table.withColumn(
        table_key, _fingerprint(table_key)
    )


def _fingerprint(column: str) -> Column:
    return xxhash64(column)
