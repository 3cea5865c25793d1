"""Find the common raters of business pairs.

A pair of business codes is stored as ``a`` and ``b``, with ``a <= b``. ``compute_supported_pairs`` finds all pairs
with enough common raters, and ``co_ratings`` looks up the raters of given pairs. Both are skew-aware: neither
self-joins all the ratings of a hot user, nor sends all raters of a hot business to one task.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    element_at,
    explode,
    floor,
    get,
    greatest,
    inline_outer,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ratingflow.functions.correlation import MOMENTS, moment_sums, moment_terms
from ratingflow.functions.stripes import sum_stripes
from ratingflow.operators.bundles import (
    collect_sorted_lists,
    should_bundle,
    apply_per_partition,
    totals,
)
from ratingflow.operators.districts import Visits, hot_rows
from ratingflow.operators.joins import (
    balanced_lookup,
    fan_out,
    hint_hash_join,
    salted_lookup,
    repartitioned_join,
    get_max_tile_rows,
)
from ratingflow.operators.matrix import RatingMatrix
from ratingflow.operators.ordering import assign_chunks, top_per_group
from ratingflow.operators.packing import collect_sorted_map, get_max_packed_entries
from ratingflow.session import run_concurrently, get_partitions_for_size
from ratingflow.sources.scratch import materialize, transient_shuffles

# Per-business counts of deferred raters (``aside``) and of raters with a long history (``long``).
_DEFERRED_COUNT_COLUMNS = ["aside", "long"]

# Sentinel block id (``district``) for businesses whose pairs with each other were not requested. It sorts last.
_EXCLUDED_BLOCK = 2**63 - 1

_PAIRINGS_PER_TASK = 8_000_000

# Maximum number of packed chunks of one rater list that a single task holds.
_MAX_CHUNKS = 32


def compute_supported_pairs(
    matrix: RatingMatrix, min_co_raters: int, touching: DataFrame | None = None
) -> DataFrame:
    """Compute the exact moments of every pair ``a <= b`` with at least ``min_co_raters`` common raters.

    Histories too long to pack go through a prefix filter (Chaudhuri et al., ICDE 2006). Each business defers
    its most active such raters, fewer than ``min_co_raters``. A supported pair must still get the rest of its
    support from the other raters, so deferred raters are looked up only for candidate pairs that could reach the
    threshold. Users who rated everything are deferred by every business and generate no pairs, until there are
    so many that every pair is supported.

    Args:
        touching: A table of ``distinct_items``. If given, only pairs that include one of them are computed.
    """
    cells = matrix.cells.filter(col("item_rows") >= min_co_raters)
    max_entries = get_max_packed_entries(cells.sparkSession)
    num_partitions = get_partitions_for_size(
        cells.sparkSession, matrix.users.pairings, _PAIRINGS_PER_TASK
    )
    target_items = matrix.districts.filter(col("item_rows") >= min_co_raters)
    if touching is not None:
        target_items = target_items.join(touching, "item", "left_semi")
    if matrix.users.most_rows <= max_entries:
        with_blocks = _with_item_blocks(
            cells.drop("user_rows"), target_items, matrix.districts
        )
        return _aggregate_tiles(
            _build_user_tiles(with_blocks), min_co_raters, num_partitions
        )

    is_long = col("user_rows") > max_entries
    deferred = materialize(_select_deferred_raters(cells, is_long, min_co_raters))
    deferred_counts = deferred.select(
        "item", "item_rows", size("busiest").alias("aside"), "long", "least_busy"
    )
    with_counts = salted_lookup(
        cells, deferred_counts, "item", salt_by="user", how="left"
    ).fillna(0, _DEFERRED_COUNT_COLUMNS)
    prefix_cells = with_counts.filter(
        ~is_long | (_activity_sort_key() < col("least_busy"))
    ).drop("least_busy")
    prefix_cells = materialize(
        _with_item_blocks(prefix_cells, target_items, matrix.districts)
    )
    tiles = _build_user_tiles(prefix_cells.filter(~is_long))
    if not prefix_cells.filter(is_long).isEmpty():
        tiles = tiles.union(
            _build_chunk_tiles(prefix_cells.filter(is_long), max_entries)
        )
    candidates = _aggregate_tiles(tiles, min_co_raters, num_partitions)
    deferred_lists = deferred.select("item", "busiest", "least_busy")
    moments = _add_deferred_raters(
        matrix.with_cells(cells.filter(is_long)), candidates, deferred_lists
    )
    return moments.filter(col("co_raters") >= min_co_raters)


def _with_item_blocks(
    cells: DataFrame, target_items: DataFrame, item_blocks: DataFrame
) -> DataFrame:
    if should_bundle(cells):
        key_counts = item_blocks.select("item", col("item_rows").alias("rows"))
        block_lookup = materialize(target_items.drop("item_rows"))
        joined = balanced_lookup(
            cells.drop("item_rows"),
            block_lookup,
            ["item"],
            "left",
            key_counts,
            bundled=True,
        )
    else:
        joined = salted_lookup(
            cells, hint_hash_join(target_items), "item", salt_by="user", how="left"
        )
    return joined.withColumn("district", coalesce("district", lit(_EXCLUDED_BLOCK)))


def _entry_fields(cells: DataFrame) -> list[str]:
    return [
        "district",
        "item",
        "stars",
        *[name for name in _DEFERRED_COUNT_COLUMNS if name in cells.columns],
    ]


def _collect_entries(cells: DataFrame) -> Column:
    """Collect ratings into an array sorted by block, which puts hot and then excluded businesses last."""
    return sort_array(collect_list(struct(*_entry_fields(cells)))).alias("entries")


def _build_user_tiles(cells: DataFrame) -> DataFrame:
    """Build one tile per user. A tile pairs its ``anchors`` with its ``others``; here both are the full history."""
    if should_bundle(cells):
        histories = collect_sorted_lists(
            cells.select("user", *_entry_fields(cells)), ["user"], "entries"
        )
    else:
        histories = (
            cells.repartition("user").groupBy("user").agg(_collect_entries(cells))
        )
    return histories.select("user", "entries", "entries", lit(True)).toDF(
        "user", "anchors", "others", "same"
    )


def _build_chunk_tiles(cells: DataFrame, chunk_size: int) -> DataFrame:
    """Split long histories into chunks, and build a tile pairing each chunk with itself and with each later one."""
    last_chunk_ids = materialize(
        cells.groupBy("user").agg(floor((count("*") - 1) / chunk_size).alias("last"))
    )
    chunked = assign_chunks(
        cells.join(last_chunk_ids, "user"), ["user"], ["district", "item"], chunk_size
    )
    chunks = chunked.groupBy("user", "last", "piece").agg(_collect_entries(cells))
    chunk_id = col("piece")
    tile_keys = ["user", "first", "second"]
    later_chunk_id = explode(sequence(chunk_id, "last"))
    anchors = chunks.select("user", chunk_id, later_chunk_id, "entries").toDF(
        *tile_keys, "anchors"
    )
    others = chunks.select(
        "user", explode(sequence(lit(0), chunk_id)), chunk_id, "entries"
    ).toDF(*tile_keys, "others")
    joined = repartitioned_join(anchors, others, tile_keys)
    return joined.select("user", "anchors", "others", col("first") == col("second"))


def _build_stripes(tiles: DataFrame) -> DataFrame:
    """Build one stripe per tile and target block: its ``run`` of anchors, followed by all entries they pair with.

    Each entry field becomes an array column ``all_<field>``.
    """
    fields = [
        name
        for name in tiles.schema["others"].dataType.elementType.names
        if name != "district"
    ]
    arrays = {
        f"{side}_{name}": col(side)[name]
        for side in ("anchors", "others")
        for name in fields
    }
    arrays |= {
        "districts": col("anchors.district"),
        "backwards": reverse("anchors.district"),
    }
    block_id = col("district")
    position = col("position")
    runs = (
        tiles.withColumns(arrays)
        .select("*", posexplode("districts").alias("position", "district"))
        .filter(
            (block_id != _EXCLUDED_BLOCK)
            & ~block_id.eqNullSafe(get("districts", position - 1))
        )
        .withColumn(
            "run",
            (
                size("backwards") + 1 - array_position("backwards", block_id) - position
            ).cast("int"),
        )
    )

    def build_stripe_column(name: str) -> Column:
        suffix, run = (
            F.slice(f"anchors_{name}", position + 1, length)
            for length in (size("backwards"), "run")
        )
        return (
            when(col("same"), suffix)
            .otherwise(concat(run, f"others_{name}"))
            .alias(f"all_{name}")
        )

    num_salts = ceil(hot_rows(block_id) / get_max_packed_entries(tiles.sparkSession))
    salt = (
        when(num_salts > 1, 1 + pmod(xxhash64("user"), num_salts))
        .otherwise(0)
        .alias("salt")
    )
    return runs.select(
        "district", salt, "run", "same", *map(build_stripe_column, fields)
    )


def _aggregate_tiles(
    tiles: DataFrame, min_co_raters: int, num_partitions: int
) -> DataFrame:
    """Sum the moments of the pairs that could reach ``min_co_raters`` once deferred raters are added.

    A user's ratings in a block are shuffled to that block with the rest of the history as one stripe (after Lin and
    Dyer, 2010), so pairs are generated only in the task that sums them, and the many below the threshold are never
    shuffled. The stripes of a hot business are salted, and its partial sums are merged afterwards.
    """
    stripes = _build_stripes(tiles)
    is_candidate = col("co_raters") + col("missing") >= min_co_raters
    partial_sums = _aggregate_with_group_by(stripes, is_candidate, num_partitions)
    if should_bundle(stripes):
        sum_partition = partial(sum_stripes, min_co_raters=min_co_raters)
        partial_sums = apply_per_partition(
            stripes,
            ["district", "salt"],
            sum_partition,
            partial_sums.schema,
            "district",
            width=num_partitions,
        )
    return (
        totals(partial_sums, ["a", "b", "missing"], **dict.fromkeys(MOMENTS, "sum"))
        .filter(is_candidate)
        .drop("missing")
    )


def _aggregate_with_group_by(
    stripes: DataFrame, is_candidate: Column, num_partitions: int
) -> DataFrame:
    """Compute the same sums as ``sum_stripes`` with ``groupBy``, for stripes whose pairs all fit in memory."""
    max_missing = lit(0).cast("long")

    def get_pair_values(name: str) -> list[Column]:
        return [get(f"all_{name}", col(position)) for position in ("first", "second")]

    if "all_aside" in stripes.columns:
        max_missing = least(
            greatest(*get_pair_values("aside")), *get_pair_values("long")
        )
    start = choose_column(col("same"), "first", "run")
    return (
        stripes.repartition(num_partitions, "district", "salt")
        .select("*", posexplode(F.slice("all_item", 1, "run")).alias("first", "item"))
        .select(
            "*",
            posexplode(F.slice("all_item", start + 1, size("all_item"))).alias(
                "step", "other"
            ),
        )
        .withColumn("second", start + col("step"))
        .withColumns(
            dict(
                zip(("stars", "other_stars"), get_pair_values("stars")),
                missing=max_missing,
            )
        )
        .groupBy("district", "salt", "item", "other", "missing")
        .agg(*moment_sums(*order_pair_columns(col("item") < col("other"), "stars")))
        .filter(is_candidate | (col("salt") > 0))
        .select(
            least("item", "other").alias("a"),
            greatest("item", "other").alias("b"),
            "missing",
            *MOMENTS,
        )
    )


def _activity_sort_key() -> Column:
    """Return a sort key that totally orders users from least to most active."""
    return struct("user_rows", "user")


def _select_deferred_raters(
    cells: DataFrame, is_long: Column, min_co_raters: int
) -> DataFrame:
    """Select each business's deferred raters (``busiest``), and the cutoff (``least_busy``) if long histories remain.

    Every deferred rater admits more candidate pairs. So beyond two thirds of ``min_co_raters``, a rater is only
    deferred if their history is at least as long as those of all the business's ordinary raters combined.
    """
    item_keys = "item", "item_rows"
    item_totals = cells.groupBy(*item_keys).agg(
        F.sum("user_rows").alias("work"), count_if(is_long).alias("long")
    )
    top_raters = top_per_group(
        cells.filter(is_long),
        ["item"],
        [desc("user_rows"), desc("user")],
        min_co_raters - 1,
    )
    ranked = sort_array(
        collect_list(struct(_activity_sort_key().alias("activity"), "stars")), asc=False
    )
    candidates = top_raters.groupBy(*item_keys).agg(
        ranked.alias("ranked"), F.sum("user_rows").alias("top_work")
    )

    def should_defer(rater: Column, rank: Column) -> Column:
        return (rank < 2 * min_co_raters // 3) | (
            rater.activity.user_rows >= col("work") - col("top_work")
        )

    selected = candidates.join(item_totals, list(item_keys)).withColumn(
        "chosen", F.filter("ranked", should_defer)
    )
    deferred_raters = transform(
        "chosen",
        lambda x: struct(x.activity.user.alias("user"), x.stars.alias("stars")),
    )
    cutoff = when(size("chosen") < col("long"), element_at("chosen", -1).activity)
    return selected.select(
        *item_keys, "long", deferred_raters.alias("busiest"), cutoff.alias("least_busy")
    )


def _add_deferred_raters(
    long_histories: RatingMatrix, pairs: DataFrame, deferred: DataFrame
) -> DataFrame:
    """Add the common raters that either business deferred to each pair's moments.

    Only the list of the business with the lower activity cutoff is probed, as it covers the common raters of both.
    """
    for side in "ab":
        deferred_lists = deferred.toDF(side, f"busiest_{side}", f"least_busy_{side}")
        pairs = long_histories.businesses.look_up(pairs, deferred_lists, side, "left")
    use_a = isnull("least_busy_a") | (col("least_busy_a") <= col("least_busy_b"))
    deferred_ratings = inline_outer(choose_column(use_a, "busiest_a", "busiest_b"))
    probes = pairs.select(
        "a",
        "b",
        *MOMENTS,
        choose_column(use_a, "b", "a").alias("other"),
        deferred_ratings,
    )
    joined = probes.join(
        _rename_for_self_join(long_histories.cells, "stars"), ["user", "other"], "left"
    )
    terms = moment_terms(*order_pair_columns(col("other") == col("b"), "stars"))
    agg_exprs = [
        (F.max(name) + F.sum(when(isnotnull("other_stars"), term).otherwise(0))).alias(
            name
        )
        for name, term in terms.items()
    ]
    return joined.groupBy("a", "b").agg(*agg_exprs)


def co_ratings(
    matrix: RatingMatrix, pairs: DataFrame, value: str = "stars"
) -> DataFrame:
    """Return one row per given pair and common rater: the pair's columns, ``user``, ``<value>_a`` and ``<value>_b``.

    The shorter rater list is shuffled to the block of the longer one, once for all its pairs in that block, and
    probes it. So the cost of a pair with a hot business is bounded by the other business's rater count.
    """
    spark = pairs.sparkSession
    max_entries = get_max_packed_entries(spark)
    max_packed_rows = max(
        max_entries, min(_MAX_CHUNKS * max_entries, get_max_tile_rows(pairs))
    )
    is_packed = col("item_rows") <= max_packed_rows
    chunk_id = pmod(xxhash64("user"), ceil(col("item_rows") / max_entries))
    chunks = collect_sorted_map(
        matrix.cells.filter(is_packed).withColumn("piece", chunk_id),
        ["item", "piece"],
        "user",
        value,
        "raters",
    )
    with transient_shuffles(spark):
        routing, rater_maps = run_concurrently(
            spark,
            lambda: _key_pairs_by_smaller_item(matrix, pairs, max_packed_rows),
            lambda: materialize(chunks.drop("piece")),
        )
    probe_side, lookup_side = routing.meet(
        routing.table.filter("packed").join(hint_hash_join(rater_maps), "item"),
        rater_maps,
    )
    other_item = choose_column(col("item") == col("a"), "b", "a").alias("other")
    join_keys = ["user", "other"]
    probes = probe_side.select(
        "task",
        *pairs.columns,
        "item",
        other_item,
        explode("raters").alias("user", value),
    )
    other_ratings = lookup_side.select(
        "task",
        col("item").alias("other"),
        explode("raters").alias("user", f"other_{value}"),
    )
    matches = probes.join(other_ratings, ["task", *join_keys]).drop("task")
    if matrix.businesses.most_rows > max_packed_rows:
        hot_pairs = (
            routing.pairs()
            .filter("NOT packed")
            .select(*pairs.columns, "item", other_item)
        )
        hot_probes = fan_out(
            hot_pairs, matrix.cells.select("item", "user", value), ["item"]
        )
        matches = matches.unionByName(
            hot_probes.join(
                hint_hash_join(
                    _rename_for_self_join(matrix.cells.filter(~is_packed), value)
                ),
                join_keys,
            )
        )
    value_a, value_b = order_pair_columns(col("item") == col("a"), value)
    return matches.select(
        *pairs.columns, "user", value_a.alias(f"{value}_a"), value_b.alias(f"{value}_b")
    )


def _key_pairs_by_smaller_item(
    matrix: RatingMatrix, pairs: DataFrame, max_packed_rows: int
) -> Visits:
    """Key each pair by the ``item`` with fewer raters, and flag whether both rater lists are ``packed``."""
    with_counts = pairs
    a_is_shorter = col("a_rows") <= col("b_rows")
    for side in "ab":
        with_counts = matrix.businesses.look_up(
            with_counts,
            matrix.districts.toDF(side, f"{side}_rows", f"{side}_district"),
            side,
        )
    probe_columns = {
        "item": choose_column(a_is_shorter, "a", "b"),
        "item_rows": least("a_rows", "b_rows"),
        "packed": greatest("a_rows", "b_rows") <= max_packed_rows,
    }
    block_id = choose_column(a_is_shorter, "b_district", "a_district").alias("district")
    keyed_pairs = with_counts.withColumns(probe_columns).select(
        *pairs.columns, *probe_columns, block_id
    )
    return Visits.of(
        keyed_pairs,
        list(probe_columns),
        when(col("packed"), col("item_rows")),
        matrix.districts,
    )


def choose_column(condition: Column, if_true: str, if_false: str) -> Column:
    """Return the column named ``if_true`` where ``condition`` holds, and ``if_false`` otherwise."""
    return when(condition, col(if_true)).otherwise(col(if_false))


def _rename_for_self_join(cells: DataFrame, value: str) -> DataFrame:
    """Rename the columns for the right side of a self-join on ``user``."""
    return cells.select(
        "user", col("item").alias("other"), col(value).alias(f"other_{value}")
    )


def order_pair_columns(item_is_a: Column, value: str) -> tuple[Column, Column]:
    """Return the columns ``<value>`` and ``other_<value>`` in ``(a, b)`` order."""
    other_value = f"other_{value}"
    return choose_column(item_is_a, value, other_value), choose_column(
        item_is_a, other_value, value
    )
