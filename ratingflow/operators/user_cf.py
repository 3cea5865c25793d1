"""User-based collaborative filtering: predict a business's rating from the ratings of similar users."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, zeroifnull

from ratingflow.functions.correlation import amplify
from ratingflow.functions.scores import weighted_mean
from ratingflow.operators.joins import (
    balanced_lookup,
    fan_out,
    hint_hash_join,
    count_keys,
    approx_semi_join,
)
from ratingflow.operators.matrix import RatingMatrix, distinct_items
from ratingflow.operators.neighbours import select_top_neighbours
from ratingflow.operators.similarity import positive_links
from ratingflow.settings import Neighbourhood
from ratingflow.sources.scratch import materialize

_PAIR_KEYS = ["user", "item"]


def predict_user_cf(
    ratings: DataFrame, requests: DataFrame, settings: Neighbourhood = Neighbourhood()
) -> DataFrame:
    """Add a ``prediction`` and the number of ``neighbours`` used to compute it to every request.

    Peers are users who correlate positively over at least ``min_co_raters`` common businesses; there is no
    fallback weight. If no peer has rated the business, the prediction falls back to the business's mean rating.
    """
    matrix = RatingMatrix.of(ratings)
    encoded = materialize(matrix.encode(requests))
    neighbours = select_top_neighbours(
        _find_peer_ratings(matrix, encoded, settings), _PAIR_KEYS, settings.k
    )
    scores = neighbours.groupBy(*_PAIR_KEYS).agg(
        weighted_mean(col("stars"), col("weight")).alias("score"),
        count("*").alias("neighbours"),
    )
    scored = balanced_lookup(encoded, materialize(scores), _PAIR_KEYS, "left")
    scored = balanced_lookup(
        scored, matrix.degrees("item"), ["item"], "left", count_keys(encoded, "item")
    )
    return scored.select(
        *requests.columns,
        coalesce("score", "mean_stars", lit(settings.cold_start_stars)).alias(
            "prediction"
        ),
        zeroifnull("neighbours").cast("int").alias("neighbours"),
    )


def _find_peer_ratings(
    matrix: RatingMatrix, encoded_requests: DataFrame, settings: Neighbourhood
) -> DataFrame:
    """Intersect each user's peers with the requested business's raters, driving the join from the shorter list."""
    request_users = distinct_items(
        encoded_requests.select("user", "user_rows").toDF("item", "item_rows")
    )
    similarities = positive_links(
        matrix.transposed(), settings.min_co_raters, touching=request_users
    )
    weight = amplify(col("similarity"), settings.rho).alias("weight")
    peers = materialize(
        similarities.select(col("item").alias("user"), "neighbour", weight)
    )
    raters = matrix.cells.select("item", col("user").alias("neighbour"), "stars")

    pairs = encoded_requests.select(*_PAIR_KEYS, "item_rows").distinct()
    peer_counts = materialize(peers.groupBy("user").count())
    with_counts = balanced_lookup(
        pairs, peer_counts, ["user"], counts=count_keys(encoded_requests, "user")
    )
    flagged = materialize(
        with_counts.select(
            *_PAIR_KEYS, (col("count") <= col("item_rows")).alias("few_peers")
        )
    )
    lookups = {"user": peers, "item": raters}

    def intersect(
        request_pairs: DataFrame, expand_key: str, probe_key: str
    ) -> DataFrame:
        shorter, longer = (
            approx_semi_join(lookups[key], request_pairs, key)
            for key in (expand_key, probe_key)
        )
        return fan_out(request_pairs, shorter, [expand_key]).join(
            hint_hash_join(longer, lookups[probe_key]), [probe_key, "neighbour"]
        )

    via_peers = intersect(flagged.filter("few_peers"), "user", "item")
    return via_peers.unionByName(
        intersect(flagged.filter("NOT few_peers"), "item", "user")
    )
