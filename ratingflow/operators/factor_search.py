"""Exact top-N search for each user's unrated businesses under a factor model, without scoring every pair.

Users are clustered by their latent factors (after Abuzaid et al., ICDE 2019). Excluding user bias, a business's
score for a user differs from its score for the cluster centroid by at most the user's distance from that
centroid times the norm of the business's factors. The cluster's top businesses give each user a score
threshold, and only businesses whose upper bound reaches it are scored. Clustering affects how much is pruned
but never the result.
"""

import json
import math
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    desc,
    explode,
    from_json,
    get,
    inline,
    lit,
    posexplode,
    rint,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from ratingflow.functions.scores import desc_rounded
from ratingflow.operators.factors import FactorModel, dot
from ratingflow.operators.joins import fan_out, approx_semi_join, spread, anti_join
from ratingflow.operators.ordering import top_per_group
from ratingflow.operators.ratings import PAIR_KEYS, valid_ratings
from ratingflow.settings import DEFAULT_TOP_N, SCORE_DECIMALS
from ratingflow.sources.scratch import materialize, transient_shuffles
from ratingflow.sources.tables import create_small_df

_RECOMMENDATION_SCHEMA = (
    "user_id string, list_rank int, business_id string, score double"
)
_MAX_CLUSTERS = 128
_CANDIDATES_PER_SLOT = 3
_EXPANSION_FACTOR = 16

# Users in a cluster share a search if their distances and thresholds match when quantized to this step, in stars.
_QUANTIZATION_STEP = 0.05
_SEARCH_KEYS = ["cluster", "distance", "least_appeal"]
_ROUNDING_TOLERANCE = 1e-6


def recommend_by_factors(
    model: FactorModel, ratings: DataFrame, count: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each user's top ``count`` unrated businesses, breaking ties by lower business ID.

    The output columns are ``user_id``, ``list_rank``, ``business_id`` and ``score``.
    """
    spark = ratings.sparkSession
    if model.users.isEmpty():
        return create_small_df(spark, [], _RECOMMENDATION_SCHEMA)
    (users_df, centroids), rated_df = _cluster_users(model), valid_ratings(
        ratings
    ).select(*PAIR_KEYS)
    centroid_scores_df = materialize(
        spread(model.businesses, "business_id")
        .withColumn(
            "length", sqrt(dot("business_factors", "business_factors", model.rank))
        )
        .select("*", posexplode(centroids).alias("cluster", "centre"))
        .withColumn(
            "appeal", col("level") + dot("centre", "business_factors", model.rank)
        )
        .drop("centre")
    )
    with transient_shuffles(spark):
        thresholds_df = _compute_score_thresholds(
            model, users_df, centroid_scores_df, rated_df, count
        )
    threshold = coalesce("score", lit(-math.inf)) - _ROUNDING_TOLERANCE
    quantized_threshold = (
        rint((threshold - col("user_bias")) / _QUANTIZATION_STEP - 0.5)
        * _QUANTIZATION_STEP
    )
    queries_df = materialize(
        users_df.join(thresholds_df, "user_id", "left").withColumns(
            {"to_beat": threshold, "least_appeal": quantized_threshold}
        )
    )

    # Use a string join key, as joining on doubles would shuffle both sides again. Adding zero normalizes -0.0 to 0.0.
    search_key = concat_ws(" ", *[col(name) + 0 for name in _SEARCH_KEYS]).alias(
        "search"
    )
    with transient_shuffles(spark):
        pruned_df = materialize(
            _prune_candidates(centroid_scores_df, queries_df).select(
                search_key, *model.businesses.columns
            )
        )
        candidates_df = fan_out(
            queries_df.select(search_key, "to_beat", *model.users.columns),
            pruned_df,
            ["search"],
        )
        scored_df = materialize(
            _score_candidates(
                model, candidates_df.filter(model.score() >= col("to_beat"))
            )
        )
    return _select_top_unrated(scored_df, scored_df, rated_df, count).select(
        "user_id", "list_rank", "business_id", "score"
    )


def _score_candidates(model: FactorModel, candidates_df: DataFrame) -> DataFrame:
    return candidates_df.select(*PAIR_KEYS, model.score().alias("score"))


def _select_top_unrated(
    scored_df: DataFrame, businesses_df: DataFrame, rated_df: DataFrame, count: int
) -> DataFrame:
    """Return each user's top ``count`` unrated candidates.

    Ratings are prefiltered to ``businesses_df``, and the anti join only shuffles candidates that may match one.
    """
    seen_df = materialize(
        approx_semi_join(rated_df, businesses_df, "business_id").distinct()
    )
    unrated_df = anti_join(scored_df, seen_df, *PAIR_KEYS)
    order_by = [desc_rounded("score", SCORE_DECIMALS), "business_id"]
    return top_per_group(unrated_df, ["user_id"], order_by, count, "list_rank")


def _compute_score_thresholds(
    model: FactorModel,
    users_df: DataFrame,
    centroid_scores_df: DataFrame,
    rated_df: DataFrame,
    count: int,
) -> DataFrame:
    """Return each user's ``score`` at rank ``count`` among the top businesses of their cluster that they have not rated.

    Users who have rated too many of those are retried with a larger candidate pool. Only users with fewer than
    ``count`` unrated businesses in the whole catalogue get no threshold.
    """
    threshold_dfs = []
    pool_size = _CANDIDATES_PER_SLOT * count
    catalogue_size = model.businesses.count()
    while True:
        pool_df = top_per_group(
            centroid_scores_df, ["cluster"], [desc("appeal"), "business_id"], pool_size
        )
        pool_df = materialize(pool_df.select("cluster", *model.businesses.columns))
        scored_df = _score_candidates(model, fan_out(users_df, pool_df, ["cluster"]))
        cutoff_df = _select_top_unrated(scored_df, pool_df, rated_df, count).filter(
            col("list_rank") == count
        )
        threshold_dfs.append(materialize(cutoff_df.select("user_id", "score")))
        users_df = materialize(users_df.join(threshold_dfs[-1], "user_id", "left_anti"))
        if pool_size >= catalogue_size or users_df.isEmpty():
            return reduce(lambda acc, df: acc.union(df), threshold_dfs)
        pool_size *= _EXPANSION_FACTOR


def _prune_candidates(
    centroid_scores_df: DataFrame, queries_df: DataFrame
) -> DataFrame:
    """Return one row per business and search where the business's upper bound reaches the search threshold.

    The lowest threshold for each distance is checked first, which eliminates most rows before the final explode.
    """
    thresholds_df = queries_df.groupBy("cluster", "distance").agg(
        sort_array(collect_set("least_appeal")).alias("bars")
    )
    per_cluster_df = thresholds_df.groupBy("cluster").agg(
        collect_list(struct("distance", "bars")).alias("distances")
    )
    upper_bound = col("appeal") + col("distance") * col("length")
    return (
        centroid_scores_df.join(materialize(per_cluster_df), "cluster")
        .select("*", inline("distances"))
        .filter(upper_bound >= col("bars")[0])
        .withColumn("least_appeal", explode("bars"))
        .filter(upper_bound >= col("least_appeal"))
    )


def _cluster_users(model: FactorModel) -> tuple[DataFrame, Column]:
    """Return the users with their ``cluster`` and rounded-up ``distance`` to its centroid, and the centroids."""
    vectors_df = model.users.withColumn(
        "features", array_to_vector(col("user_factors"))
    )
    num_clusters = min(_MAX_CLUSTERS, 2 + math.isqrt(model.users.count()) // 4)
    kmeans_model = KMeans(
        k=num_clusters, maxIter=5, initMode="random", seed=0, predictionCol="cluster"
    ).fit(vectors_df)
    centroids_json = json.dumps(
        [centroid.tolist() for centroid in kmeans_model.clusterCenters()]
    )
    centroids = from_json(lit(centroids_json), "array<array<double>>")
    offset = zip_with(
        "user_factors",
        get(centroids, "cluster"),
        lambda factor, centroid: factor - centroid,
    )
    distance = (
        ceil(sqrt(dot("offset", "offset", model.rank)) / _QUANTIZATION_STEP)
        * _QUANTIZATION_STEP
    )
    clustered_df = kmeans_model.transform(vectors_df).withColumn("offset", offset)
    return (
        materialize(
            clustered_df.select(
                *model.users.columns, "cluster", distance.alias("distance")
            )
        ),
        centroids,
    )
