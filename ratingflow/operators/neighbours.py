"""Finding a request's neighbours: the businesses its user rated that weigh most for the requested one.

A business's partners are the others that it has a measured weight to; all the rest share a fallback
weight, so every business in the user's history is a candidate and a top-k list per business would not do.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    isnull,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    map_keys,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from ratingflow.functions.scores import desc_rounded, ranking_key, weighted_mean
from ratingflow.operators.bundles import collect_sorted_lists, should_bundle
from ratingflow.operators.districts import Visits
from ratingflow.operators.joins import (
    balanced_lookup,
    fan_out,
    approx_count_keys,
    repartition_by_task,
)
from ratingflow.operators.matrix import RatingMatrix
from ratingflow.operators.ordering import add_running_totals, top_per_group
from ratingflow.operators.packing import (
    look_up,
    collect_sorted_map,
    get_max_packed_entries,
)
from ratingflow.operators.similarity import symmetrize_pairs
from ratingflow.settings import WEIGHT_DECIMALS
from ratingflow.sources.scratch import materialize

_HISTORY_PAGE_SIZE = 64


def _history_rows(cells: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return cells.select(*scope, "user", col("item").alias("neighbour"), "stars")


def neighbour_candidates(coded_requests: DataFrame, matrix: RatingMatrix) -> DataFrame:
    """One row per request and business its user rated, with that ``neighbour`` and the user's ``stars``."""
    return fan_out(coded_requests, _history_rows(matrix.cells), ["user"])


def select_top_neighbours(
    weighted: DataFrame, keys: Sequence[str], k: int
) -> DataFrame:
    """Each pair's ``k`` greatest signed weights, with ``neighbour_rank``; lower ids win ties."""
    order = [desc_rounded("weight", WEIGHT_DECIMALS), "neighbour"]
    return top_per_group(weighted, keys, order, k, rank="neighbour_rank")


def weighted_rating(neighbours: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each pair's ``score``: the weighted mean of its neighbours' stars, unclamped."""
    return neighbours.groupBy(*keys).agg(
        weighted_mean(col("stars"), col("weight")).alias("score")
    )


@dataclass(frozen=True)
class Histories:
    """What each user rated, laid out for the search.

    Attributes:
        keys: ``user``, and any further columns, such as a fold, that a history depends on.
        limit: The most ``user_rows`` of a short history.
        packed: Per short history, the map ``history`` from business to stars.
        long: The other histories as rows with their ``position`` by id, or None if there are none.
    """

    keys: list[str]
    limit: int
    packed: DataFrame
    long: DataFrame | None

    @classmethod
    def of(cls, matrix: RatingMatrix, scope: Sequence[str] = ()) -> "Histories":
        """Lay out the cells of a matrix, kept apart by the ``scope`` columns."""
        keys = [*scope, "user"]
        limit = get_max_packed_entries(matrix.cells.sparkSession)
        is_short = col("user_rows") <= limit
        packed = materialize(
            _pack_histories(
                matrix.cells.filter(is_short).select(*keys, "item", "stars"), keys
            )
        )
        if matrix.users.most_rows <= limit:
            return cls(keys, limit, packed, None)
        rows = _history_rows(matrix.cells.filter(~is_short), scope)
        return cls(
            keys,
            limit,
            packed,
            materialize(add_running_totals(rows, keys, ["neighbour"], position=lit(1))),
        )

    def attach(self, pairs: DataFrame, bundled: bool = False) -> DataFrame:
        """The pairs of users with a short history, each with that ``history``.

        As an outer join this can only broadcast the stored table, never the pairs that carry the work.
        """
        is_short = col("user_rows").between(1, self.limit)
        return balanced_lookup(
            pairs.filter(is_short), self.packed, self.keys, "left", bundled=bundled
        )

    def narrowed_to(self, users: DataFrame) -> "Histories":
        """Just the histories of these ``user`` codes."""
        long = None if self.long is None else self.long.join(users, "user", "left_semi")
        return replace(
            self, packed=self.packed.join(users, "user", "left_semi"), long=long
        )


def _pack_histories(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    if should_bundle(cells):
        return collect_sorted_lists(cells, keys, "history").withColumn(
            "history", map_from_entries("history")
        )
    return collect_sorted_map(cells, keys, "item", "stars", "history")


@dataclass(frozen=True)
class Partners:
    """The measured weights of each business, laid out for the search.

    Attributes:
        keys: ``item``, and any further columns, such as a fold, that the weights depend on.
        fallback: The weight of every business that is not a partner; it may depend on the keys.
        rows: The keys, ``neighbour`` and ``weight``, and whatever else they were given with.
        crowded: The keys with too many partners to pack, or None if there are none.
        packed: For the other keys, the map ``weights`` and the partners that are ``stronger`` and ``weaker``
            than the fallback, each in the order in which they become neighbours.
    """

    keys: list[str]
    fallback: Column
    rows: DataFrame
    crowded: DataFrame | None
    packed: DataFrame

    @classmethod
    def of(
        cls, weights: DataFrame, fallback: Column, scope: Sequence[str] = ()
    ) -> "Partners":
        """Compute and lay out rows of ``item``, ``neighbour`` and ``weight``, kept apart by ``scope``."""
        keys = [*scope, "item"]
        rows = materialize(weights)
        too_many = (
            rows.groupBy(*keys)
            .count()
            .filter(col("count") > get_max_packed_entries(rows.sparkSession))
        )
        crowded = materialize(too_many.drop("count"))
        packed = _pack_similar_items(
            rows.join(crowded, keys, "left_anti"), keys, fallback, should_bundle(rows)
        )
        return cls(
            keys,
            fallback,
            rows,
            None if crowded.isEmpty() else crowded,
            materialize(packed),
        )

    def narrowed_to(self, items: DataFrame) -> "Partners":
        """Just the partners of these ``item`` codes."""
        rows, packed = (
            table.join(items, "item", "left_semi") for table in (self.rows, self.packed)
        )
        return replace(self, rows=rows, packed=packed)

    def weigh(self, candidates: DataFrame) -> DataFrame:
        """Add ``weight``, and whether it was ``measured``, to rows with the keys and a ``neighbour``."""
        link = [*self.keys, "neighbour"]
        return self.with_fallback(
            candidates.join(self.rows.select(*link, "weight"), link, "left")
        )

    def with_fallback(self, candidates: DataFrame) -> DataFrame:
        """Note in ``measured`` which rows have a ``weight``, and give the others the fallback."""
        weight = col("weight")
        return candidates.withColumns(
            {"weight": coalesce(weight, self.fallback), "measured": weight.isNotNull()}
        )


def _pack_similar_items(
    rows: DataFrame, keys: Sequence[str], fallback: Column, bundled: bool = False
) -> DataFrame:
    def with_gap(partner: Column) -> Column:
        own, others = (
            ranking_key(weight, WEIGHT_DECIMALS)
            for weight in (partner["weight"], fallback)
        )
        return struct(
            (others - own).alias("gap"),
            *[partner[name].alias(name) for name in ("neighbour", "weight")],
        )

    # The gap follows from the weight, so it is worked out after the shuffle.
    if bundled:
        lists = collect_sorted_lists(
            rows.select(*keys, "neighbour", "weight"), keys, "partners"
        )
    else:
        lists = rows.groupBy(*keys).agg(
            collect_list(struct("neighbour", "weight")).alias("partners")
        )
    return lists.withColumn("list", sort_array(transform("partners", with_gap))).select(
        *keys,
        map_from_arrays("list.neighbour", "list.weight").alias("weights"),
        F.filter("list", lambda partner: partner["gap"] < 0)["neighbour"].alias(
            "stronger"
        ),
        F.filter("list", lambda partner: partner["gap"] > 0)["neighbour"].alias(
            "weaker"
        ),
    )


def find_neighbours(
    pairs: DataFrame,
    histories: Histories,
    partners: Partners,
    k: int,
    ranked: bool = False,
    own: bool = True,
) -> DataFrame:
    """The up to ``k`` neighbours of distinct coded pairs (``user``, ``item``, ``user_rows``).

    Adds ``neighbour``, ``stars``, ``weight`` and ``measured`` to the pairs' columns. An unknown user gives
    no row; a known one who is left without candidates gives one row with a null ``neighbour`` and null ``stars``.

    A pair whose history and partners are both packed is settled within its row. Only pairs with a hot user or
    a crowded business are expanded into candidate rows and ranked by a window.

    Args:
        ranked: Also add ``neighbour_rank``, which takes ordering even the histories that fit whole.
        own: Whether the requested business may be its own neighbour.
    """
    return reduce(
        DataFrame.union,
        _find_neighbours_by_strategy(pairs, histories, partners, k, ranked, own),
    ).drop("task")


def score_pairs_by_block(
    visits: Visits, histories: Histories, partners: Partners, k: int
) -> DataFrame:
    """The ``score`` of each pair with a neighbour, where users have many: a history travels once per district."""
    routes = _find_neighbours_by_strategy(
        visits.pairs(), histories, partners, k, ranked=False, own=True, visits=visits
    )
    keys = [*histories.keys, "item", "task"]
    return reduce(
        DataFrame.union, [weighted_rating(rows, keys) for rows in routes]
    ).drop("task")


def find_leave_one_out_neighbours(
    weights: DataFrame, histories: Histories, fallback: Column, k: int, width: int
) -> DataFrame:
    """For each rating in a short history (``user``, ``item``, ``label``), its neighbours among the user's others.

    A history and its weights move once, to one of ``width`` tasks; grouping by ``task`` too keeps the result there.

    Args:
        weights: The ``weight`` that a pair ``a < b`` has for one ``user`` alone. Every such user has a short history.
    """
    packed, pairs = (
        repartition_by_task(rows, xxhash64("user"), width)
        for rows in (histories.packed, weights)
    )
    keys = ["item", "user", "task"]
    links = symmetrize_pairs(pairs, "user", "task", "weight")
    partners = Partners(
        keys, fallback, links, None, _pack_similar_items(links, keys, fallback)
    )
    rated = packed.select("*", explode("history").alias("item", "label"))
    listed = rated.join(partners.packed.hint("shuffle_hash"), keys, "left")
    return _select_top_k_in_row(
        listed, partners, _rated_items(own=False), k, ranked=False
    )


def _find_neighbours_by_strategy(
    pairs: DataFrame,
    histories: Histories,
    partners: Partners,
    k: int,
    ranked: bool,
    own: bool,
    visits: Visits | None = None,
) -> list[DataFrame]:
    """The neighbours that each route finds. Grouping by ``task`` too keeps those of ``visits`` where they are."""
    candidates, routes = _rated_items(own), []
    if partners.crowded is not None:
        routes.append(
            select_top_neighbours(
                _expand_high_degree_items(pairs, histories, partners, candidates),
                pairs.columns,
                k,
            )
        )
    if histories.long is not None:
        rows = _prune_long_histories(pairs, histories, partners, k + 1)
        # A sort is fastest when its first key varies, which here the user hardly does.
        item_first = sorted(pairs.columns, key=lambda name: name != "item")
        routes.append(
            select_top_neighbours(
                rows if own else rows.filter("neighbour != item"), item_first, k
            )
        )
    listed = (
        _join_lists(pairs, histories, partners)
        if visits is None
        else _join_lists_by_block(visits, histories, partners)
    )
    routes.append(_select_top_k_in_row(listed, partners, candidates, k, ranked))

    columns = [
        *pairs.columns,
        *(["neighbour_rank"] if ranked else []),
        "neighbour",
        "stars",
        "weight",
        "measured",
    ]
    return [
        rows.select(
            *columns, "task" if "task" in rows.columns else lit(0).alias("task")
        )
        for rows in routes
    ]


def _rated_items(own: bool) -> Column:
    rated = map_keys("history")
    return rated if own else array_remove(rated, col("item"))


def _join_lists(
    pairs: DataFrame, histories: Histories, partners: Partners
) -> DataFrame:
    """The pairs whose history and partners are both packed, with both."""
    if partners.crowded is not None:
        pairs = pairs.join(partners.crowded, partners.keys, "left_anti")
    asked_for = approx_count_keys(pairs, *partners.keys)
    with_history = histories.attach(pairs, bundled=True)
    return balanced_lookup(
        with_history, partners.packed, partners.keys, "left", asked_for, bundled=True
    )


def _join_lists_by_block(
    visits: Visits, histories: Histories, partners: Partners
) -> DataFrame:
    """Like ``_join_lists``, district by district."""
    lists = partners.packed.withColumn("is_crowded", lit(None).cast("boolean"))
    if partners.crowded is not None:
        lists = lists.unionByName(
            partners.crowded.withColumn("is_crowded", lit(True)),
            allowMissingColumns=True,
        )
    guests, hosts = visits.meet(histories.attach(visits.table), lists)
    return guests.join(hosts, ["task", *partners.keys], "left").filter(
        isnull("is_crowded")
    )


def _select_top_k_in_row(
    listed: DataFrame, partners: Partners, candidates: Column, k: int, ranked: bool
) -> DataFrame:
    """Take the partners that beat the fallback, then all that tie with it by id, then the weaker partners."""
    stronger, weaker = (
        array_intersect(name, candidates) for name in ("stronger", "weaker")
    )
    in_order = concat(
        stronger, array_except(candidates, concat(stronger, weaker)), weaker
    )
    chosen = coalesce(
        in_order if ranked else when(size("history") > k, in_order), candidates
    )
    rows = listed.select(
        "*", posexplode_outer(F.slice(chosen, 1, k)).alias("position", "neighbour")
    )
    rows = rows.withColumn("neighbour_rank", col("position") + 1)
    return partners.with_fallback(
        look_up(rows, "neighbour", stars="history", weight="weights")
    )


def _expand_high_degree_items(
    pairs: DataFrame, histories: Histories, partners: Partners, candidates: Column
) -> DataFrame:
    """All weighted candidates of the pairs of a short history and a crowded business."""
    crowded_pairs, weights = (
        table.join(partners.crowded, partners.keys, "left_semi")
        for table in (pairs, partners.rows)
    )
    rows = histories.attach(crowded_pairs, bundled=True).withColumn(
        "neighbour", explode_outer(candidates)
    )
    return replace(partners, rows=weights).weigh(
        look_up(rows, "neighbour", stars="history").drop("history")
    )


def _prune_long_histories(
    pairs: DataFrame, histories: Histories, partners: Partners, k: int
) -> DataFrame:
    """The partners in each long history, and as much of its start as the fallback can use.

    Unmeasured businesses tie, so the lowest ids among them win. If the requested business has ``p``
    partners, the first ``k + p`` businesses of a history include its ``k`` lowest unmeasured ones. Beyond
    that reach only partners matter, and they are looked up from the business's side.
    """
    long_pairs = pairs.filter(col("user_rows") > histories.limit)
    counts = materialize(partners.rows.groupBy(*partners.keys).count())
    reach = least(zeroifnull("count") + k, col("user_rows")).alias("reach")
    reaching = materialize(
        long_pairs.join(counts, partners.keys, "left").select(*pairs.columns, reach)
    )
    within_reach = col("position") <= col("reach")

    pages = explode(sequence(lit(1), ceil(col("reach") / _HISTORY_PAGE_SIZE)))
    paged = histories.long.withColumn(
        "page", ceil(col("position") / _HISTORY_PAGE_SIZE)
    )
    start = fan_out(
        reaching.withColumn("page", pages), paged, [*histories.keys, "page"]
    ).filter(within_reach)

    weights = partners.rows.select(*partners.keys, "neighbour", "weight")
    rest = fan_out(
        reaching.filter(col("reach") < col("user_rows")), weights, partners.keys
    )
    rest = rest.join(histories.long, [*histories.keys, "neighbour"]).filter(
        ~within_reach
    )
    return partners.weigh(start.drop("page")).unionByName(partners.with_fallback(rest))
