"""Item blocks: businesses that share raters are colocated in one task, so a list is shuffled once per block.

Much of collaborative filtering needs two lists per pair, such as a user's history and a business's neighbours. A
pairwise join shuffles one of them once for every pair. Here the business's list (the build side) stays in its block,
and the other list (the probe side) is sent to each block once, along with all of its pairs in that block. The block
ID is stored in the ``district`` column. Block assignment affects shuffle volume but never the results.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ratingflow.operators.bundles import totals
from ratingflow.operators.joins import (
    balanced_lookup,
    estimated_bytes,
    hint_hash_join,
    repartition_by_task,
)
from ratingflow.operators.packing import get_max_packed_entries
from ratingflow.session import get_partitions_for_size
from ratingflow.sources.scratch import materialize, transient_shuffles
from ratingflow.sources.tables import create_small_df

_BLOCK_ID_BITS = 31

# Cost is measured in list entries. Each pair adds a fixed overhead equivalent to a few dozen entries.
_COST_PER_PAIR = 32
_COST_PER_BLOCK = 4_000_000
_COST_PER_TASK = 20_000_000
_BYTES_PER_TASK = 2 * 2**20


def assign_item_blocks(ratings_df: DataFrame) -> DataFrame:
    """Return a scratch table of every ``item`` with its ``item_rows`` and its block ID (``district``).

    Businesses are grouped by their anchor user: the most active of their raters whose history fits in a packed list.
    A block is therefore no larger than such a history. Expensive blocks are split. A hot business, with more raters
    than fit in a packed list, gets its own block; these have the highest IDs, increasing with the rater count.
    """
    max_entries = get_max_packed_entries(ratings_df.sparkSession)
    history_length = col("user_rows")
    is_hot = col("item_rows") > max_entries
    raters_df = ratings_df.withColumns(
        {
            "founder": when(history_length <= max_entries, _size_sort_key("user")),
            "work": least(history_length, lit(max_entries)),
        }
    )
    items_df = totals(raters_df, ["item", "item_rows"], founder="max", work="sum")
    anchor = coalesce(when(~is_hot, col("founder")), -1 - col("item"))
    num_splits = ceil(F.sum("work").over(Window.partitionBy(anchor)) / _COST_PER_BLOCK)
    block_id = when(is_hot, _size_sort_key("item")).otherwise(
        _name(anchor, pmod(xxhash64("item"), num_splits))
    )
    return materialize(items_df.select("item", "item_rows", block_id.alias("district")))


def assign_item_blocks_from_links(links_df: DataFrame) -> DataFrame:
    """Return a scratch table of each item's block ID, given a materialized table of ``item``-``neighbour`` links.

    Businesses are grouped by their most-linked neighbour whose links fit in a packed list, which bounds the block
    size. This yields far fewer blocks than ``assign_item_blocks``, which runs before any similarities are known.
    """
    counts_df = links_df.groupBy("neighbour").agg(count("*").alias("neighbour_rows"))
    anchors_df = materialize(
        counts_df.filter(
            col("neighbour_rows") <= get_max_packed_entries(links_df.sparkSession)
        )
    )
    joined_df = balanced_lookup(
        links_df.select("item", "neighbour"), anchors_df, ["neighbour"], "left"
    )
    anchor = coalesce(F.max(_size_sort_key("neighbour")), -1 - col("item"))
    return materialize(joined_df.groupBy("item").agg(_name(anchor).alias("district")))


def hot_rows(block_id: Column) -> Column:
    """Extract ``item_rows`` from the block ID of a hot business. Other blocks yield 0."""
    return shiftright(block_id, _BLOCK_ID_BITS)


def _name(*cols: Column) -> Column:
    return pmod(xxhash64(*cols), lit(2**_BLOCK_ID_BITS))


def _size_sort_key(id_col: str) -> Column:
    return shiftleft(f"{id_col}_rows", _BLOCK_ID_BITS) + _name(col(id_col))


@dataclass(frozen=True)
class Visits:
    """Pairs grouped by probe-side key and target item block.

    Attributes:
        table: ``district``, the probe-side key columns (``guest``), and an array per other pair column (``listed``).
        districts: The result of ``assign_item_blocks`` or ``assign_item_blocks_from_links``.
        work: The cost of each block that needs several tasks, with the total for all other blocks under None.
    """

    table: DataFrame
    guest: list[str]
    listed: list[str]
    districts: DataFrame
    work: dict[int | None, int]

    @classmethod
    def of(
        cls,
        pairs_df: DataFrame,
        probe_keys: Sequence[str],
        length: Column,
        blocks_df: DataFrame,
    ) -> "Visits":
        """Group and materialize distinct pairs that have a ``district`` column.

        ``length`` is the length of the probe-side list, if that list is shuffled.
        """
        value_cols = [
            name for name in pairs_df.columns if name not in ("district", *probe_keys)
        ]
        grouped_df = pairs_df.groupBy(*probe_keys, "district").agg(
            collect_list(struct(*value_cols)).alias("pairs")
        )
        array_cols = [col("pairs")[name].alias(name) for name in value_cols]
        with transient_shuffles(pairs_df.sparkSession):
            table = materialize(grouped_df.select("district", *probe_keys, *array_cols))
        cost = zeroifnull(F.sum(size(value_cols[0]) * (length + _COST_PER_PAIR))).alias(
            "work"
        )
        skewed_block_id = when(col("work") > _COST_PER_BLOCK, col("district"))
        costs_df = (
            table.groupBy("district").agg(cost).groupBy(skewed_block_id).sum("work")
        )
        return cls(
            table, list(probe_keys), value_cols, blocks_df, dict(costs_df.collect())
        )

    def pairs(self) -> DataFrame:
        """Return one row per pair."""
        return self._unpacked(self.table.drop("district"))

    def meet(
        self, probe_df: DataFrame, build_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Co-partition the exploded probe pairs and the build side to join on ``task`` without a shuffle or sort.

        Args:
            probe_df: Rows of ``table`` with their lists.
            build_df: The materialized lists that stay in the block of their ``item``. For a skewed block, the probe
                rows are salted across several tasks and these lists are replicated to each one.
        """
        spark = probe_df.sparkSession
        num_partitions = max(
            get_partitions_for_size(spark, sum(self.work.values()), _COST_PER_TASK),
            estimated_bytes(build_df) // _BYTES_PER_TASK,
        )
        salt_counts = [
            (block_id, min(num_partitions, cost // _COST_PER_BLOCK + 1))
            for block_id, cost in self.work.items()
        ]
        skewed_df = broadcast(
            create_small_df(spark, salt_counts, "district long, tasks int")
        )
        num_salts = coalesce("tasks", lit(1))

        def repartition_with_salt(df: DataFrame, salt: Column) -> DataFrame:
            salted_df = df.join(skewed_df, "district", "left").withColumn("copy", salt)
            return repartition_by_task(
                salted_df, col("district") + col("copy"), num_partitions
            ).drop("district", "tasks", "copy")

        build_with_blocks_df = build_df.join(
            hint_hash_join(self.districts.drop("item_rows")), "item"
        )
        return (
            self._unpacked(
                repartition_with_salt(probe_df, pmod(xxhash64(*self.guest), num_salts))
            ),
            repartition_with_salt(
                build_with_blocks_df, explode(sequence(lit(0), num_salts - 1))
            ).hint("shuffle_hash"),
        )

    def _unpacked(self, grouped_df: DataFrame) -> DataFrame:
        shared_cols = [name for name in grouped_df.columns if name not in self.listed]
        return grouped_df.select(*shared_cols, inline(arrays_zip(*self.listed)))
