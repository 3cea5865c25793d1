"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from ratingflow.sources.scratch import materialize

MAX_ID = 2**63 - 1
_HOT_KEYS = 1_000


def sanitize_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def text_bytes(name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(name).cast("string"), lit("")).cast("binary")


def id_nulls_last(name: str = "doc_id") -> Column:
    """Return an id column with nulls replaced by ``MAX_ID`` so that they sort last."""
    return coalesce(col(name).cast("long"), lit(MAX_ID))


def packed(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions with the working columns."""
    return rows.select(
        struct("*").alias("row"),
        *[column.alias(name) for name, column in working_cols.items()],
    )


def with_row_key(rows: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Pack the rows and add their ``id`` and a unique ``key`` that is stable across recomputation.

    Joins on ``key`` are free of skew, even with heavily duplicated rows. If the ids are unique, they are used as keys.
    Otherwise, surrogate keys are generated and materialized to keep them stable.
    """
    packed_df = packed(rows, id=id_nulls_last(id_col))
    if (
        rows.groupBy(id_nulls_last(id_col).alias("id"))
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return packed_df.withColumn("key", col("id"))
    return materialize(packed_df.withColumn("key", monotonically_increasing_id()))


def unpack_rows(
    rows: DataFrame, *copied_cols: str, **computed_cols: Column
) -> DataFrame:
    """Expand the ``row`` struct and append the result columns, replacing any same-named column in place."""
    result_cols = {name: col(name) for name in copied_cols} | computed_cols
    field_names = rows.schema["row"].dataType.names
    row_cols = [
        result_cols.pop(name.lower(), col("row").getField(name)).alias(name)
        for name in field_names
    ]
    return rows.select(
        *row_cols, *[column.alias(name) for name, column in result_cols.items()]
    )


def lookup(rows: DataFrame, table: DataFrame, key: str, weight: str) -> DataFrame:
    """Left-join narrow ``rows`` to a materialized ``table`` that is unique on ``key`` (long or string), handling skew.

    The ``weight`` column holds the number of rows that reference each key. The 1,000 hottest keys are resolved by a
    broadcast join and their rows are salted, so no key in the shuffle join accounts for more than 0.1% of the rows.
    """
    value_struct = struct(*[name for name in table.columns if name != key])
    hot_keys_df = (
        table.orderBy(desc(weight), key)
        .limit(_HOT_KEYS)
        .select(key, value_struct.alias("hot"))
    )
    salted_key = xxhash64(*rows.columns).cast(table.schema[key].dataType)
    return (
        rows.join(broadcast(hot_keys_df), key, "left")
        .withColumn("route", when(col("hot").isNull(), col(key)).otherwise(salted_key))
        .join(
            table.select(col(key).alias("route"), value_struct.alias("cold")),
            "route",
            "left",
        )
        .withColumn("answer", coalesce("hot", "cold"))
        .select(*rows.columns, "answer.*")
    )


def compute_num_groups(rows: DataFrame, total_size: int, group_size: int) -> int:
    """Return ``ceil(total_size / group_size)``, but at least the default parallelism so that all cores are used."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism, -(-total_size // group_size)
    )
