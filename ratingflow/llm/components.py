"""Connected components of a graph with 64-bit node ids, using alternating star contraction (Kiveris et al., 2014)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, pmod, xxhash64

from ratingflow.llm.frames import lookup
from ratingflow.sources.scratch import IterationCheckpoint

LINK_SCHEMA = "node long, parent long"


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair of indices in place. ``roots`` maps each index to the smallest index in its set."""
    while len(left):
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def build_star_links(nodes: np.ndarray, roots: np.ndarray) -> pa.Table:
    """Link each non-root node to its root. ``nodes`` must be ascending, so each parent is smaller than its node."""
    non_root_indices = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {"node": nodes[non_root_indices], "parent": nodes[roots[non_root_indices]]}
    )


def find_component_roots(links: DataFrame, task_links: int = 1_000_000) -> DataFrame:
    """Rewrite links from ``node`` to a smaller ``parent`` until each node points to the smallest in its component.

    Each iteration contracts groups of about ``task_links`` links into stars, then repoints every link to its parent's
    smallest parent. Links are grouped by their larger endpoint, so a hub's links are never collected in one task.
    """
    link_checkpoint = IterationCheckpoint()
    star_checkpoint = IterationCheckpoint()
    node_checkpoint = IterationCheckpoint()
    links = link_checkpoint.advance(links)
    while True:
        num_groups = max(1, -(-links.count() // task_links))
        grouped = links.withColumn(
            "group", pmod(xxhash64("node"), lit(num_groups))
        ).groupBy("group")
        stars = star_checkpoint.advance(
            grouped.applyInArrow(_contract_links, LINK_SCHEMA)
        )
        endpoints = stars.union(stars.select("parent", lit(None)))
        child_count = count_if(col("parent").isNull()).alias("children")
        node_stats = endpoints.groupBy("node").agg(
            F.min("parent").alias("up"), count("parent").alias("parents"), child_count
        )
        internal_nodes = node_checkpoint.advance(
            node_stats.filter("parents > 1 or children > 0")
        )
        if internal_nodes.filter("parents > 0").count() == 0:
            return stars
        with_grandparents = lookup(
            stars,
            internal_nodes.withColumnRenamed("node", "parent"),
            "parent",
            "children",
        )
        links = link_checkpoint.advance(
            with_grandparents.select("node", coalesce("up", "parent").alias("parent"))
        )


def _contract_links(links: pa.Table) -> pa.Table:
    nodes, endpoint_indices = np.unique(
        [links["node"].to_numpy(), links["parent"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    union_sets(roots, *endpoint_indices.reshape(2, -1))
    return build_star_links(nodes, roots)
