"""The rating matrix, with ids encoded as integers.

Similarity and neighbour search shuffle many times more rows than there are ratings, so ids are encoded
as 64-bit codes once, up front. The encoding preserves order, so breaking ties by lowest code is the same as
by lowest id. Throughout the package ``user`` and ``item`` are codes, ``user_id`` and ``business_id`` are ids.
"""

from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    least,
    lit,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from ratingflow.operators.bundles import count_by_key, should_bundle, totals
from ratingflow.operators.districts import assign_item_blocks
from ratingflow.operators.fingerprints import hash_join_keys
from ratingflow.operators.joins import (
    balanced_lookup,
    lookup_join,
    semi_join,
    approx_count_keys,
    get_max_tile_rows,
)
from ratingflow.operators.packing import get_max_packed_entries
from ratingflow.operators.ratings import PAIR_KEYS, valid_ratings
from ratingflow.session import run_concurrently
from ratingflow.sources.scratch import materialize, transient_shuffles

# Sentinel code for ids that are null or have no rating.
UNKNOWN_CODE = -1

CODE_COLUMNS = ("user", "user_rows", "item", "item_rows")


@dataclass(frozen=True)
class IdCodes:
    """An order-preserving mapping from user or business ids to integer codes.

    Attributes:
        table: Each ``id`` with its ``code`` and its input row count, ``rows``.
        size: Upper bound on the number of ids.
        most_rows: Upper bound on the row count of any single id.
        all_rows: Upper bound on the total row count.
        pairings: Upper bound on the number of ordered row pairs that share an id, counting long lists per chunk.
    """

    table: DataFrame
    size: int
    most_rows: int
    all_rows: int
    pairings: int

    @classmethod
    def of(cls, rows: DataFrame, id_col: str) -> "IdCodes":
        """Assign codes to the values of ``id_col``."""
        id_counts = count_by_key(rows.select(col(id_col).alias("id")), "id", "rows")
        return cls.stored(
            id_counts.orderBy("id").withColumn("code", monotonically_increasing_id())
        )

    @classmethod
    def stored(cls, codes: DataFrame) -> "IdCodes":
        """Materialize a code table and compute its statistics."""
        return cls.measured(materialize(codes))

    @classmethod
    def measured(cls, table: DataFrame) -> "IdCodes":
        """Compute the statistics of an already materialized code table."""
        row_count = col("rows")
        max_entries = lit(get_max_packed_entries(table.sparkSession))
        aggregates = (
            F.max(row_count),
            F.sum(row_count),
            F.sum(row_count * least(row_count, max_entries)),
        )
        return cls(table, *table.agg(count("*"), *map(zeroifnull, aggregates)).first())

    def narrowed_to(self, rows: DataFrame, id_col: str) -> "IdCodes":
        """Return a copy restricted to the ids in ``id_col``."""
        return replace(
            self,
            table=materialize(
                semi_join(self.table, rows.select(col(id_col).alias("id")), "id")
            ),
        )

    def encode(
        self,
        rows: DataFrame,
        id_col: str,
        code_col: str,
        keep_unknown: bool = False,
        counts: DataFrame | None = None,
        bundled: bool = False,
    ) -> DataFrame:
        """Encode ``id_col`` as ``code_col`` and add its row count as ``<code_col>_rows``.

        Ids that are hot in the ratings are assumed to be hot in ``rows``, unless ``counts`` (from ``count_keys``)
        is given or unknown ids are kept. See ``balanced_lookup`` for ``bundled``.
        """
        count_col = f"{code_col}_rows"
        lookup = self.table.withColumnsRenamed(
            {"id": id_col, "code": code_col, "rows": count_col}
        )
        if keep_unknown:
            return balanced_lookup(
                rows, lookup, [id_col], "left", counts, bundled
            ).fillna({code_col: UNKNOWN_CODE, count_col: 0})
        if counts is None:
            return self._join(rows, lookup, id_col, "id", "inner", bundled)
        return balanced_lookup(rows, lookup, [id_col], counts=counts, bundled=bundled)

    def decode(self, rows: DataFrame, **id_col_by_code_col: str) -> DataFrame:
        """Replace each named code column with an id column of the given name, preserving column order."""
        columns = [id_col_by_code_col.get(column, column) for column in rows.columns]
        for code_col, id_col in id_col_by_code_col.items():
            ids = self.table.select(
                col("code").alias(code_col), col("id").alias(id_col)
            )
            rows = self.look_up(rows, ids, code_col)
        return rows.select(*columns)

    def with_sizes(self, rows: DataFrame, *codes: str) -> DataFrame:
        """Add the row count ``<code_col>_rows`` for each code column."""
        for code_col in codes:
            row_counts = self.table.select(
                col("code").alias(code_col), col("rows").alias(f"{code_col}_rows")
            )
            rows = self.look_up(rows, row_counts, code_col)
        return rows

    def look_up(
        self, rows: DataFrame, table: DataFrame, code_col: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to a materialized table with one row per code, salting ids that are hot in the ratings."""
        return self._join(rows, table, code_col, "code", how)

    def _join(
        self,
        rows: DataFrame,
        table: DataFrame,
        join_key: str,
        source_col: str,
        how: str,
        bundled: bool = False,
    ) -> DataFrame:
        if self.most_rows <= get_max_tile_rows(rows):
            return lookup_join(rows, table, [join_key], how, bundled)
        return balanced_lookup(
            rows,
            table,
            [join_key],
            how,
            self.table.select(col(source_col).alias(join_key), "rows"),
            bundled,
        )


@dataclass(frozen=True)
class Codebook:
    """The codes of all users and businesses that have a valid rating."""

    users: IdCodes
    businesses: IdCodes

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add the codes and row counts of ``user_id`` and ``business_id``, keeping every row."""
        user_counts, business_counts = (
            approx_count_keys(rows, key) for key in PAIR_KEYS
        )
        with_user = self.users.encode(
            rows, "user_id", "user", keep_unknown=True, counts=user_counts, bundled=True
        )
        encoded = self.businesses.encode(
            with_user,
            "business_id",
            "item",
            keep_unknown=True,
            counts=business_counts,
            bundled=True,
        )
        return encoded.select(*rows.columns, *CODE_COLUMNS)

    def decode(self, rows: DataFrame) -> DataFrame:
        """Replace ``user`` and ``item`` with ``user_id`` and ``business_id``."""
        return self.businesses.decode(
            self.users.decode(rows, user="user_id"), item="business_id"
        )


def assign_codes(ratings: DataFrame) -> Codebook:
    """Assign codes to the user and business ids of the valid ratings."""
    valid = valid_ratings(ratings)
    return Codebook(
        *run_concurrently(
            ratings.sparkSession,
            *[partial(IdCodes.of, valid, key) for key in PAIR_KEYS],
        )
    )


@dataclass(frozen=True)
class RatingMatrix(Codebook):
    """Ratings keyed by codes and deduplicated to the highest rating per user and business.

    Attributes:
        cells: ``user``, ``item`` and ``stars``, with ``user_rows`` and ``item_rows``. Both counts include
            duplicate ratings, so they are upper bounds on the length of a history or rater list.
        origin: The matrix that these cells were derived from, if any.
    """

    cells: DataFrame
    origin: "RatingMatrix | None" = None

    @classmethod
    def of(
        cls, ratings: DataFrame, *extra_keys: str, codes: Codebook | None = None
    ) -> "RatingMatrix":
        """Build the matrix from the valid ratings. Any ``extra_keys`` columns become part of a cell's key.

        If provided, ``codes`` must cover every id in these ratings.
        """
        codes = codes or assign_codes(ratings)
        valid, users = hash_join_keys(
            valid_ratings(ratings, *extra_keys), "user_id", codes.users.table, "id"
        )
        valid, businesses = hash_join_keys(
            valid, "business_id", codes.businesses.table, "id"
        )
        with_item = replace(codes.businesses, table=businesses).encode(
            valid, "business_id", "item", bundled=True
        )
        encoded = replace(codes.users, table=users).encode(
            with_item.drop("business_id"), "user_id", "user", bundled=True
        )
        with transient_shuffles(ratings.sparkSession):
            return cls(
                codes.users,
                codes.businesses,
                materialize(_deduplicate_by_max_stars(encoded, extra_keys)),
            )

    def with_cells(self, cells: DataFrame) -> "RatingMatrix":
        """Return a matrix with the same codes but different cells, such as a sample or a training split."""
        return replace(self, cells=cells, origin=self)

    @cached_property
    def districts(self) -> DataFrame:
        """Every ``item`` with its ``item_rows`` and its item block (``district``), computed on first access."""
        return (
            assign_item_blocks(self.cells)
            if self.origin is None
            else self.origin.districts
        )

    def with_district(self, rows: DataFrame, code_col: str = "item") -> DataFrame:
        """Add the item block (``district``) of the rated business in ``code_col``."""
        return self.businesses.look_up(
            rows,
            self.districts.select(col("item").alias(code_col), "district"),
            code_col,
        )

    def recounted(self) -> "RatingMatrix":
        """Return a copy with row counts recomputed from the current cells, so a sample's lists are treated as short."""

        def recount(codes: IdCodes, code_col: str) -> IdCodes:
            counts = self.cells.groupBy(col(code_col).alias("code")).agg(
                count("*").alias("rows")
            )
            return IdCodes.stored(codes.table.drop("rows").join(counts, "code"))

        users, businesses = run_concurrently(
            self.cells.sparkSession,
            lambda: recount(self.users, "user"),
            lambda: recount(self.businesses, "item"),
        )
        cells = businesses.with_sizes(
            users.with_sizes(self.cells.drop("user_rows", "item_rows"), "user"), "item"
        )
        return RatingMatrix(users, businesses, cells)

    def transposed(self) -> "RatingMatrix":
        """Return the matrix with users and businesses swapped, for user-user comparisons."""
        swapped = self.cells.select("item", "item_rows", "user", "user_rows", "stars")
        return RatingMatrix(
            self.businesses, self.users, swapped.toDF(*CODE_COLUMNS, "stars")
        )

    def degrees(self, code_col: str) -> DataFrame:
        """Return the exact ``degree`` (number of ratings) and ``mean_stars`` of every ``user`` or ``item``."""
        aggregates = count("*").alias("degree"), avg("stars").alias("mean_stars")
        return materialize(self.cells.groupBy(code_col).agg(*aggregates))


def _deduplicate_by_max_stars(
    encoded: DataFrame, extra_keys: tuple[str, ...]
) -> DataFrame:
    """Keep the highest rating per cell, leaving each short history in a single partition."""
    if should_bundle(encoded):
        salt = when(
            col("user_rows") > get_max_packed_entries(encoded.sparkSession), col("item")
        )
        return totals(
            encoded, [*CODE_COLUMNS, *extra_keys], by=["user", salt], stars="max"
        )
    # Including the previous join key in the grouping keys avoids another shuffle.
    return (
        encoded.groupBy("user_id", *CODE_COLUMNS, *extra_keys)
        .agg(F.max("stars").alias("stars"))
        .drop("user_id")
    )


def distinct_items(encoded: DataFrame) -> DataFrame:
    """Materialize the distinct ``item`` and ``item_rows`` of encoded rows, excluding unknown businesses."""
    return materialize(
        encoded.filter(col("item") != UNKNOWN_CODE)
        .select("item", "item_rows")
        .distinct()
    )
