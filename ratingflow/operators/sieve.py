"""A blocked Bloom filter stored as a broadcast table, used to avoid shuffling rows that cannot match a join.

Each key sets three bits in one of a fixed number of 64-bit words (Putze et al., WEA 2007), so the broadcast size is
bounded regardless of the key count. The false positive rate rises as the words fill up; there are no false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, bitwise_not, broadcast, col, expr, xxhash64

_WORDS = 2**20
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(sieve_hash, {shift}) & 63))"
    for shift in (32, 38, 44)
)


def split_by_bloom_filter(
    rows: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose keys may occur in ``build_df`` and the rest. Rows with equal keys stay together.

    Each output re-evaluates both inputs, so they should be cheap to read and must be deterministic.
    """
    key_hash = xxhash64(
        *[col(key).try_cast(rows.schema[key].dataType) for key in keys]
    ).alias("sieve_hash")
    word_index = col("sieve_hash").bitwiseAND(_WORDS - 1)
    bit_mask = expr(_BLOOM_MASK_SQL)
    bloom_filter = (
        build_df.select(key_hash)
        .groupBy(word_index.alias("sieve_word"))
        .agg(bit_or(bit_mask).alias("sieve_bits"))
    )
    might_contain = (word_index == col("sieve_word")) & (
        bit_mask.bitwiseAND(bitwise_not("sieve_bits")) == 0
    )
    candidate_df, unmatched_df = (
        rows.select("*", key_hash)
        .join(broadcast(bloom_filter), might_contain, how)
        .drop("sieve_hash")
        for how in ("left_semi", "left_anti")
    )
    return candidate_df, unmatched_df
