"""Iterative graph algorithms on the rating graph and the similarity graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, min_by, when, xxhash64

from ratingflow.functions.correlation import amplify
from ratingflow.operators.joins import balanced_lookup, count_keys, salted_lookup
from ratingflow.operators.matrix import RatingMatrix
from ratingflow.operators.similarity import positive_links
from ratingflow.settings import WEIGHT_DECIMALS, Neighbourhood
from ratingflow.sources.scratch import IterationCheckpoint, materialize

_CHECKPOINT_INTERVAL = 4


def compute_k_core(matrix: RatingMatrix, min_degree: int = 10) -> DataFrame:
    """Return the largest subset of ratings in which every user and business has at least ``min_degree`` ratings.

    The result includes both degrees. Low-degree ids are pruned until convergence, with no iteration limit.
    Each iteration's checkpoint replaces the previous one.
    """
    cells = matrix.cells.filter(least("user_rows", "item_rows") >= min_degree)
    previous_count = None
    checkpoint = IterationCheckpoint()
    while True:
        for side, other_side in (("user", "item"), ("item", "user")):
            low_degree_ids = (
                cells.groupBy(side, f"{side}_rows")
                .count()
                .filter(col("count") < min_degree)
            )
            cells = salted_lookup(
                cells, low_degree_ids, side, salt_by=other_side, how="left_anti"
            )
        cells = checkpoint.advance(cells)
        current_count = cells.count()
        if current_count == previous_count:
            break
        previous_count = current_count

    core, result = matrix.with_cells(cells), cells
    for side, degree_col in (("user", "user_degree"), ("item", "business_degree")):
        degrees = core.degrees(side).select(side, "degree")
        result = balanced_lookup(
            result,
            degrees.toDF(side, degree_col),
            [side],
            counts=degrees.toDF(side, "rows"),
        )
    return matrix.decode(
        result.select("user", "item", "stars", "user_degree", "business_degree")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``item`` with its ``component``. Edges (``item``, ``neighbour``) must be given in both directions.

    Uses randomised contraction (Boegeholz et al., ICDE 2020): each node is merged into the node with the lowest
    hash among itself and its neighbours. The graph shrinks by a constant factor per iteration, even if it is one
    long path, and a high-degree node costs only a map-side minimum.
    """
    mappings = []
    for iteration in count():
        item_hash, neighbour_hash = (
            xxhash64(lit(iteration), name) for name in ("item", "neighbour")
        )
        min_neighbours = edges.groupBy("item").agg(
            min_by("neighbour", neighbour_hash).alias("neighbour")
        )
        representative = when(neighbour_hash < item_hash, col("neighbour")).otherwise(
            col("item")
        )
        mapping = materialize(
            min_neighbours.select("item", representative.alias("component"))
        )
        mappings.append(mapping)
        relabelled = edges
        for endpoint, label in (("item", "near"), ("neighbour", "far")):
            relabelled = balanced_lookup(
                relabelled,
                mapping.toDF(endpoint, label),
                [endpoint],
                counts=count_keys(edges, endpoint),
            )
        edges = materialize(
            relabelled.filter("near != far")
            .select("near", "far")
            .distinct()
            .toDF("item", "neighbour")
        )
        if edges.isEmpty():
            break

    labels = mappings.pop()
    checkpoint = IterationCheckpoint()
    for mapping in reversed(mappings):
        joined = balanced_lookup(
            mapping, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = checkpoint.advance(
            joined.select("item", coalesce("final", "component").alias("component"))
        )
    return labels


def similarity_clusters(
    matrix: RatingMatrix,
    settings: Neighbourhood = Neighbourhood(),
    min_similarity: float = 0.8,
) -> DataFrame:
    """Cluster businesses by connected component of the thresholded similarity graph.

    The ``cluster_id`` is the lowest business id in the cluster.
    """
    meets_threshold = F.round("similarity", WEIGHT_DECIMALS) >= min_similarity
    edges = materialize(
        positive_links(matrix, settings.min_co_raters)
        .filter(meets_threshold)
        .select("item", "neighbour")
    )
    businesses = matrix.businesses
    labelled = businesses.table.select(col("code").alias("item")).join(
        connected_components(edges), "item", "left"
    )
    members = materialize(
        labelled.withColumn("component", coalesce("component", "item"))
    )
    clusters = members.groupBy("component").agg(
        F.min("item").alias("lowest"), F.count("*").alias("cluster_size")
    )
    assignments = balanced_lookup(members, materialize(clusters), ["component"]).select(
        "item", "lowest", "cluster_size"
    )
    return businesses.decode(assignments, item="business_id", lowest="cluster_id")


def compute_pagerank(
    matrix: RatingMatrix,
    settings: Neighbourhood = Neighbourhood(),
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute the weighted PageRank and degree of each business in the graph of positive similarities."""
    weight = amplify(col("similarity"), settings.rho).alias("weight")
    weighted_edges = materialize(
        positive_links(matrix, settings.min_co_raters).select(
            "item", "neighbour", weight
        )
    )
    nodes = materialize(
        weighted_edges.groupBy("item").agg(
            F.count("*").alias("item_rows"), F.sum("weight").alias("total")
        )
    )
    transition_prob = (col("weight") / col("total")).alias("share")
    edges = materialize(
        balanced_lookup(weighted_edges, nodes, ["item"]).select(
            "item", "item_rows", "neighbour", transition_prob
        )
    )

    uniform_rank = 1 / max(nodes.count(), 1)
    ranks = nodes.select("item", "item_rows", lit(uniform_rank).alias("centrality"))
    updated_rank = (1 - damping) * uniform_rank + damping * F.sum(
        col("centrality") * col("share")
    )
    for iteration in range(1, iterations + 1):
        contributions = salted_lookup(
            edges, ranks, "item", salt_by="neighbour"
        ).groupBy(col("neighbour").alias("item"))
        ranks = contributions.agg(
            F.count("*").alias("item_rows"), updated_rank.alias("centrality")
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            ranks = materialize(ranks)
    return matrix.businesses.decode(
        ranks.withColumnRenamed("item_rows", "links"), item="business_id"
    )
