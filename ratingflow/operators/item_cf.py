"""Item-based collaborative filtering (Sarwar et al., WWW 2001) with case amplification.

A user's rating of a business is predicted from their ratings of other businesses, each weighted by how
similarly other users rate the two.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from ratingflow.functions.correlation import amplify
from ratingflow.functions.scores import weighted_mean
from ratingflow.operators.districts import Visits
from ratingflow.operators.joins import (
    attach_predictions,
    balanced_lookup,
    fan_out,
    fits_broadcast,
    fits_one_tile,
    count_keys,
    approx_semi_join,
    salted_lookup,
    spread,
    repartitioned_join,
)
from ratingflow.operators.matrix import (
    CODE_COLUMNS,
    Codebook,
    RatingMatrix,
    assign_codes,
    distinct_items,
)
from ratingflow.operators.neighbours import (
    Histories,
    Partners,
    find_neighbours,
    neighbour_candidates,
    score_pairs_by_block,
    select_top_neighbours,
    weighted_rating,
)
from ratingflow.operators.ratings import project_pairs, valid_ratings
from ratingflow.operators.similarity import (
    symmetrize_pairs,
    filter_correlated_pairs,
    compute_pair_correlations,
    compute_pair_moments,
    with_correlation,
    with_pair_codes,
    with_pair_ids,
    with_weights,
)
from ratingflow.session import run_concurrently
from ratingflow.settings import DEFAULT_STARS, Neighbourhood
from ratingflow.sources.scratch import materialize, transient_shuffles
from ratingflow.sources.similarities import as_links

LOWEST_STARS, HIGHEST_STARS = 1.0, 5.0

# A batch counts as small if the model has at least this many users per request.
_SMALL_BATCH_RATIO = 50


def fallback_weight(settings: Neighbourhood) -> Column:
    """Return the weight for a pair of businesses with no computed similarity."""
    return amplify(lit(settings.fallback_similarity), settings.rho)


class Predictor(Protocol):
    """Interface for batch scoring, implemented by a fitted or published ``ItemCF`` and by rating stores."""

    def predict(self, requests: DataFrame, name: str = "prediction") -> DataFrame:
        """Add a prediction column to requests, which must have ``user_id`` and ``business_id`` columns."""


def _distinct_pairs(encoded_requests: DataFrame, key: Sequence[str]) -> DataFrame:
    return _prepare_search_pairs(
        encoded_requests.select(*key, "user_rows").distinct(), key
    )


def _prepare_search_pairs(pairs: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition the pairs if they are small enough to broadcast, otherwise materialize them.

    The neighbour search rereads them for each join strategy and each hot-key count.
    """
    return spread(pairs, *key) if fits_broadcast(pairs) else materialize(pairs)


def predict_coded(
    encoded_requests: DataFrame,
    histories: Histories,
    partners: Partners,
    settings: Neighbourhood,
    name: str,
) -> DataFrame:
    """Score materialized, encoded requests from ``histories`` and ``partners``, and drop the code columns."""
    key = [*histories.keys, "item"]
    neighbours = find_neighbours(
        _distinct_pairs(encoded_requests, key), histories, partners, settings.k
    )
    scores = weighted_rating(neighbours, key)
    return attach_predictions(
        encoded_requests, scores, key, settings.cold_start_stars, name
    ).drop(*CODE_COLUMNS)


@dataclass(frozen=True)
class ItemCF:
    """A fitted model holding a rating matrix and its item similarities, reusable across request batches."""

    matrix: RatingMatrix
    histories: Histories
    partners: Partners
    settings: Neighbourhood

    @classmethod
    def fit(
        cls, ratings: DataFrame, settings: Neighbourhood = Neighbourhood()
    ) -> "ItemCF":
        """Fit the model by computing similarities for all businesses."""
        matrix = RatingMatrix.of(ratings)
        return cls.from_moments(
            matrix, compute_pair_correlations(matrix, settings.min_co_raters), settings
        )

    @classmethod
    def from_similarities(
        cls,
        matrix: RatingMatrix,
        similarities: DataFrame,
        settings: Neighbourhood = Neighbourhood(),
    ) -> "ItemCF":
        """Build the model from a precomputed similarity table."""
        supported_pairs = similarities.filter(
            col("co_raters") >= settings.min_co_raters
        )
        return cls.from_links(
            matrix,
            symmetrize_pairs(with_pair_codes(matrix, supported_pairs), "similarity"),
            settings,
        )

    @classmethod
    def from_moments(
        cls,
        matrix: RatingMatrix,
        moments: DataFrame,
        settings: Neighbourhood,
        scope: Sequence[str] = (),
    ) -> "ItemCF":
        """Build the model from the similarities derived from pair moments."""
        links = symmetrize_pairs(
            filter_correlated_pairs(moments, settings.min_co_raters),
            *scope,
            "similarity",
        )
        return cls.from_links(matrix, links, settings, scope)

    @classmethod
    def from_links(
        cls,
        matrix: RatingMatrix,
        links: DataFrame,
        settings: Neighbourhood,
        scope: Sequence[str] = (),
    ) -> "ItemCF":
        """Build the model from an edge list of ``item``, ``neighbour`` and ``similarity``.

        ``scope`` lists additional key columns shared by the cells, links and requests, such as a fold, so that
        several independent matrices can be processed in one pass.
        """
        weights = links.withColumn("weight", amplify(col("similarity"), settings.rho))
        with transient_shuffles(links.sparkSession):
            histories, partners = run_concurrently(
                links.sparkSession,
                lambda: Histories.of(matrix, scope),
                lambda: Partners.of(weights, fallback_weight(settings), scope),
            )
        return cls(matrix, histories, partners, settings)

    @property
    def pair_key(self) -> list[str]:
        """The key columns that identify a scored pair."""
        return [*self.histories.keys, "item"]

    def distinct_pairs(self, encoded_requests: DataFrame) -> DataFrame:
        """Deduplicate requests to one row per user-item pair."""
        return _distinct_pairs(encoded_requests, self.pair_key)

    def neighbours(self, pairs: DataFrame, ranked: bool = False) -> DataFrame:
        """Return the neighbours of distinct encoded pairs, with their ``stars`` and ``weight``."""
        return find_neighbours(
            pairs, self.histories, self.partners, self.settings.k, ranked
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Compute the ``score`` of each distinct encoded pair that has at least one neighbour."""
        return weighted_rating(self.neighbours(pairs), self.pair_key)

    def score_by_district(
        self, pairs: DataFrame, districts: DataFrame | None = None
    ) -> DataFrame:
        """Like ``score``, but optimised for many pairs per user. Each pair needs its item block in ``district``.

        Args:
            districts: The block assignment table that the ``district`` values came from. Defaults to the matrix's.
        """
        districts = self.matrix.districts if districts is None else districts
        user_cols = [*self.histories.keys, "user_rows"]
        user_rows = col("user_rows")
        history_length = when(user_rows <= self.histories.limit, user_rows)
        pairs_by_block = Visits.of(
            pairs.select(*user_cols, "item", "district"),
            user_cols,
            history_length,
            districts,
        )
        return score_pairs_by_block(
            pairs_by_block, self.histories, self.partners, self.settings.k
        )

    def predict_coded(
        self, encoded_requests: DataFrame, name: str = "prediction"
    ) -> DataFrame:
        """Add a prediction column to encoded requests and drop the code columns."""
        return predict_coded(
            encoded_requests, self.histories, self.partners, self.settings, name
        )

    def predict(self, requests: DataFrame, name: str = "prediction") -> DataFrame:
        """Add a prediction column to requests, which must have ``user_id`` and ``business_id`` columns."""
        is_small_batch = requests.count() * _SMALL_BATCH_RATIO <= self.matrix.users.size
        model = self._narrowed_to(requests) if is_small_batch else self
        return model.predict_coded(materialize(model.matrix.encode(requests)), name)

    def _narrowed_to(self, requests: DataFrame) -> "ItemCF":
        """Prune the model to the ids in a small batch, so that the outer joins do not shuffle the full model."""
        users = self.matrix.users.narrowed_to(requests, "user_id")
        businesses = self.matrix.businesses.narrowed_to(requests, "business_id")
        return ItemCF(
            replace(self.matrix, users=users, businesses=businesses),
            self.histories.narrowed_to(users.table.select(col("code").alias("user"))),
            self.partners.narrowed_to(
                businesses.table.select(col("code").alias("item"))
            ),
            self.settings,
        )


def _encode_requests(
    codes: Codebook, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the encoded requests and the distinct businesses they refer to."""
    encoded = materialize(codes.encode(requests))
    return encoded, distinct_items(encoded)


def compute_request_moments(
    ratings: DataFrame,
    requests: DataFrame,
    min_co_raters: int,
    codes: Codebook | None = None,
) -> tuple[RatingMatrix, DataFrame, DataFrame]:
    """Return the rating matrix, the moments of pairs involving a requested business, and the encoded requests."""
    codes = codes or assign_codes(ratings)
    matrix, (encoded, requested_items) = run_concurrently(
        ratings.sparkSession,
        lambda: RatingMatrix.of(ratings, codes=codes),
        lambda: _encode_requests(codes, requests),
    )
    return (
        matrix,
        compute_pair_correlations(matrix, min_co_raters, touching=requested_items),
        encoded,
    )


def fit_for_requests(
    ratings: DataFrame,
    requests: DataFrame,
    settings: Neighbourhood = Neighbourhood(),
    codes: Codebook | None = None,
) -> tuple[ItemCF, DataFrame]:
    """Compute similarities for the requested businesses only, and return the model and the encoded requests."""
    matrix, moments, encoded = compute_request_moments(
        ratings, requests, settings.min_co_raters, codes
    )
    return ItemCF.from_moments(matrix, moments, settings), encoded


def predict_item_cf(
    ratings: DataFrame,
    requests: DataFrame,
    settings: Neighbourhood = Neighbourhood(),
    name: str = "prediction",
    codes: Codebook | None = None,
) -> DataFrame:
    """Add the item-based CF prediction to every request. Negative weights can push it below one star.

    Pass ``codes`` to reuse an existing id encoding of these ratings.
    """
    model, encoded = fit_for_requests(ratings, requests, settings, codes)
    return model.predict_coded(encoded, name)


def predict_from_similarities(
    ratings: DataFrame,
    similarities: DataFrame,
    requests: DataFrame,
    settings: Neighbourhood = Neighbourhood(),
    name: str = "prediction",
) -> DataFrame:
    """Like ``predict_item_cf``, but using only a precomputed similarity table and the requesting users' ratings."""
    supported_pairs = similarities.filter(col("co_raters") >= settings.min_co_raters)
    return predict_from_links(
        ratings, as_links(supported_pairs), requests, settings, name
    )


def predict_from_links(
    ratings: DataFrame,
    links: DataFrame,
    requests: DataFrame,
    settings: Neighbourhood,
    name: str,
) -> DataFrame:
    """Score requests from an edge list of ``business_id``, ``neighbour_id`` and ``similarity``.

    Only the requesting users' ratings and the requested businesses' outgoing edges are required. If the candidates
    fit in one join tile, the batch is scored with plain joins on the raw ids, which gives the same result. Encoding
    and packing such a batch would take about a dozen steps, each slower than the scoring itself.
    """
    user_ratings = materialize(
        approx_semi_join(valid_ratings(ratings), requests, "user_id")
    )
    requested_links = approx_semi_join(links, requests, "business_id")
    weights = requested_links.select(
        "business_id",
        "neighbour_id",
        amplify(col("similarity"), settings.rho).alias("weight"),
    )
    predict_fn = (
        _predict_by_ids
        if fits_one_tile(requests, user_ratings, ["user_id"])
        else _predict_by_codes
    )
    return predict_fn(user_ratings, weights, requests, settings, name)


def _predict_by_ids(
    ratings: DataFrame,
    weights: DataFrame,
    requests: DataFrame,
    settings: Neighbourhood,
    name: str,
) -> DataFrame:
    # Wrap business_id in a struct to make the join key null-safe.
    item = struct("business_id").alias("item")
    key = ["user_id", "item"]
    keyed_requests = requests.select("*", item)
    histories = ratings.groupBy("user_id", col("business_id").alias("neighbour")).agg(
        F.max("stars").alias("stars")
    )
    candidates = (
        repartitioned_join(
            keyed_requests.select(*key).distinct(), histories, ["user_id"]
        )
        .join(
            weights.select(item, col("neighbour_id").alias("neighbour"), "weight"),
            ["item", "neighbour"],
            "left",
        )
        .withColumn("weight", coalesce("weight", fallback_weight(settings)))
    )
    scores = weighted_rating(select_top_neighbours(candidates, key, settings.k), key)
    return attach_predictions(
        keyed_requests, scores, key, settings.cold_start_stars, name
    ).drop("item")


def _predict_by_codes(
    ratings: DataFrame,
    weights: DataFrame,
    requests: DataFrame,
    settings: Neighbourhood,
    name: str,
) -> DataFrame:
    # A requested business needs a code even if none of these users rated it.
    codes = assign_codes(
        ratings.union(project_pairs(requests).withColumn("stars", lit(DEFAULT_STARS)))
    )

    def build_partners() -> Partners:
        encoded = codes.businesses.encode(weights, "business_id", "item")
        encoded = codes.businesses.encode(encoded, "neighbour_id", "neighbour")
        return Partners.of(
            encoded.select("item", "neighbour", "weight"), fallback_weight(settings)
        )

    scoring_inputs = run_concurrently(
        requests.sparkSession,
        lambda: materialize(codes.encode(requests)),
        lambda: Histories.of(RatingMatrix.of(ratings, codes=codes)),
        build_partners,
    )
    return predict_coded(*scoring_inputs, settings, name)


def explain_item_cf(
    ratings: DataFrame, requests: DataFrame, settings: Neighbourhood = Neighbourhood()
) -> DataFrame:
    """Return the ranked neighbours, stars and weights used in the prediction for each ``request_id``."""
    model, encoded = fit_for_requests(ratings, requests, settings)
    key = model.pair_key
    detail_cols = ("neighbour_rank", "neighbour", "stars", "weight")
    # Carry request_id through the search, so only pairs with duplicate requests need a join back to the requests.
    request_aggs = F.min("request_id").alias("request_id"), (count("*") > 1).alias(
        "is_repeated"
    )
    ranked = model.neighbours(
        _prepare_search_pairs(
            encoded.groupBy(*key, "user_rows").agg(*request_aggs), key
        ),
        ranked=True,
    )
    pair_neighbours = materialize(
        ranked.select(*key, "request_id", "is_repeated", *detail_cols)
    )
    duplicate_rows = fan_out(
        pair_neighbours.filter("is_repeated").select(*key, *detail_cols),
        encoded.select("request_id", *key),
        key,
    )
    unique_rows = pair_neighbours.filter("NOT is_repeated").select(
        "request_id", *detail_cols
    )
    explanations = unique_rows.union(duplicate_rows.select(*unique_rows.columns))
    return model.matrix.businesses.decode(explanations, neighbour="neighbour_id")


def predict_centred_cf(
    ratings: DataFrame, requests: DataFrame, settings: Neighbourhood = Neighbourhood()
) -> DataFrame:
    """Predict with mean-centring: the business's mean plus the user's weighted deviation from the neighbours' means.

    A negative weight then negates a deviation rather than a rating. The result is clamped to the rating scale.
    """
    model, encoded = fit_for_requests(ratings, requests, settings)
    means = model.matrix.degrees("item").select("item", "mean_stars")
    offset = weighted_mean(col("stars") - col("mean_stars"), col("weight"))
    neighbours = model.neighbours(model.distinct_pairs(encoded))
    with_means = model.matrix.businesses.look_up(
        neighbours, means.withColumnRenamed("item", "neighbour"), "neighbour"
    )
    offsets = with_means.groupBy(*model.pair_key).agg(offset.alias("score"))
    unclamped = coalesce("mean_stars", lit(DEFAULT_STARS)) + col("offset")
    prediction = greatest(lit(LOWEST_STARS), least(lit(HIGHEST_STARS), unclamped))
    with_offsets = attach_predictions(encoded, offsets, model.pair_key, 0, "offset")
    with_offsets = balanced_lookup(
        with_offsets, means, ["item"], "left", count_keys(encoded, "item")
    )
    return with_offsets.select(*requests.columns, prediction.alias("prediction"))


def predict_sampled_cf(
    ratings: DataFrame,
    requests: DataFrame,
    settings: Neighbourhood = Neighbourhood(),
    history_sample: int = 100,
    rater_sample: int = 500,
) -> DataFrame:
    """Approximate ``predict_item_cf`` by downsampling high-degree users and businesses to compute similarities.

    Each user's history is downsampled to about ``history_sample`` ratings, then each business's remaining raters
    to about ``rater_sample`` (the interaction cut of Schelter et al., RecSys 2012). Raters are sampled by a hash
    of the user id, so two popular businesses keep the same users. Predictions still use the user's full
    history, and the sample depends only on the ids.
    """
    codes = assign_codes(ratings)
    hashes = {
        "pair_draw": xxhash64("user_id", "business_id"),
        "user_draw": xxhash64("user_id"),
    }
    uniform_cols = {
        name: (hash_col / 2.0**64 + 0.5).cast("float")
        for name, hash_col in hashes.items()
    }

    def build_full_and_sampled_matrices() -> tuple[RatingMatrix, RatingMatrix]:
        full_matrix = RatingMatrix.of(
            ratings.withColumns(uniform_cols), *uniform_cols, codes=codes
        )
        sample = _downsample(
            full_matrix.cells, "user", "item", "pair_draw", history_sample
        )
        sample = _downsample(
            materialize(sample), "item", "user", "user_draw", rater_sample
        )
        return full_matrix, full_matrix.with_cells(materialize(sample)).recounted()

    (matrix, sample), (encoded, requested_items) = run_concurrently(
        ratings.sparkSession,
        build_full_and_sampled_matrices,
        lambda: _encode_requests(codes, requests),
    )
    requested_items = materialize(
        sample.businesses.with_sizes(requested_items.select("item"), "item")
    )
    moments = compute_pair_correlations(
        sample, settings.min_co_raters, touching=requested_items
    )
    return ItemCF.from_moments(matrix, moments, settings).predict_coded(encoded)


def _downsample(
    cells: DataFrame, side: str, other: str, random_col: str, size: int
) -> DataFrame:
    """Downsample ids with more than ``size`` cells to about that many. Duplicate ratings count as one cell."""
    degrees = (
        cells.filter(col(f"{side}_rows") > size).groupBy(side, f"{side}_rows").count()
    )
    with_counts = salted_lookup(
        cells, materialize(degrees), side, salt_by=other, how="left"
    )
    return with_counts.filter(
        isnull("count") | (col(random_col) * col("count") <= size)
    ).drop("count")


def compute_request_weights(
    ratings: DataFrame, requests: DataFrame, settings: Neighbourhood = Neighbourhood()
) -> DataFrame:
    """Compute the similarity and weight between each requested business and every business its user has rated."""
    matrix = RatingMatrix.of(ratings)
    encoded = materialize(matrix.encode(project_pairs(requests).distinct()))
    is_rated = col("item_rows") > 0

    candidates = neighbour_candidates(
        encoded.filter(is_rated).select("user", "item"), matrix
    )
    item_pairs = (
        candidates.select(*_ordered_pair("item", "neighbour")).toDF("a", "b").distinct()
    )
    correlations = with_correlation(
        matrix, compute_pair_moments(matrix, item_pairs), settings.min_co_raters
    )
    with transient_shuffles(ratings.sparkSession):
        correlations = materialize(
            correlations.select("a", "b", "co_raters", "correlation")
        )
    rated_pairs = with_pair_ids(matrix, correlations)

    # A business with no ratings has no unique code and no co-raters with any other business.
    candidates = neighbour_candidates(
        encoded.filter(~is_rated).select("user", "business_id"), matrix
    )
    decoded = matrix.businesses.decode(candidates, neighbour="neighbour_id")
    unrated_pairs = (
        decoded.select(*_ordered_pair("business_id", "neighbour_id"))
        .toDF("item_a", "item_b")
        .distinct()
    )

    moments = rated_pairs.unionByName(
        unrated_pairs.withColumn("co_raters", lit(0)), allowMissingColumns=True
    )
    return with_weights(moments, settings).select(
        "item_a", "item_b", "co_raters", "similarity", "weight"
    )


def _ordered_pair(first: str, second: str) -> list[Column]:
    return [least(first, second), greatest(first, second)]
