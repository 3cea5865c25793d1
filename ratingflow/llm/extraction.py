"""Extract the main text of web pages using gradient-boosted trees over DOM nodes and tree-constrained decoding.

The model predicts the log odds that each node is or contains main text. If nodes were classified independently, a
long reader comment could be kept even though its enclosing thread is rejected. Decoding therefore selects the
highest-scoring set of nodes, subject to the constraint that every selected node's parent is also selected.

The model is trained on a bounded sample of labelled pages. Scoring needs all of a page's nodes together, so the
model is shipped to the tasks that parse the pages, which avoids shuffling nodes.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, arrow_udf, col, lit, pmod, xxhash64

from ratingflow.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    to_list_array,
    split_by_byte_size,
)
from ratingflow.llm.boosted_trees import BoostedTrees
from ratingflow.llm.dom import Forest, parse_pages
from ratingflow.llm.frames import packed, unpack_rows, sanitize_text
from ratingflow.llm.layouts import generate_page
from ratingflow.llm.node_features import node_features
from ratingflow.sources.scratch import materialize

_BATCH_BYTES = 1 << 20
_KEEP_ALL_MODEL = BoostedTrees(features=[[]], thresholds=[[]], leaves=[[1.0]])


def generate_synthetic_pages(
    pages_df: DataFrame, num_pages: int = 1_600, max_source_pages: int = 64
) -> DataFrame:
    """Generate ``num_pages`` training pages (``html`` and main ``text``) for a corpus without labelled pages.

    Each page renders the words of one source page in a random layout. The sources are the ``max_source_pages``
    distinct pages with the lowest hashes. A source without words falls back to filler text, and empty input produces
    no pages.
    """
    hashed_df = pages_df.select(sanitize_text("html").alias("html")).withColumn(
        "draw", xxhash64("html")
    )
    hashes = [
        h
        for h, in hashed_df.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(max_source_pages)
        .collect()
    ]
    sources_df = (
        hashed_df.filter(col("draw").isin(hashes))
        .groupBy("draw")
        .agg(F.min("html").alias("html"))
    )

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for source in (row for batch in batches for row in batch.to_pylist()):
            words = [
                word[:20]
                for word in " ".join(parse_pages([source["html"]]).texts).split()
            ]
            if pages := [
                generate_page(words, seed)
                for seed in range(hashes.index(source["draw"]), num_pages, len(hashes))
            ]:
                yield pa.record_batch(list(zip(*pages)), names=["html", "text"])

    return sources_df.mapInArrow(generate_batches, "html string, text string")


def fit_content_model(
    labelled_df: DataFrame,
    sample_pages: int = 1_600,
    sample_nodes: int = 250_000,
    num_trees: int = 40,
    max_depth: int = 6,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Train the content model on a hash-based sample of up to ``sample_pages`` pages (``html`` and main ``text``).

    Nodes are downsampled to roughly ``sample_nodes`` at most. A text run is labelled positive if it matches the next
    part of ``text``, and an element is positive if it contains such a run. A null ``text`` means the page has no main
    text. Empty input returns a model that keeps all visible text.
    """
    spark = labelled_df.sparkSession
    pages_df = labelled_df.select(
        sanitize_text("html").alias("html"), sanitize_text().alias("text")
    )
    sample_df = materialize(
        pages_df.orderBy(xxhash64("html", "text")).limit(sample_pages)
    )

    def featurize_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = iter(batch["text"].to_pylist())
            for html in split_by_byte_size(batch["html"], _BATCH_BYTES):
                forest = parse_pages(html.to_pylist())
                features = _build_feature_matrix(forest)
                vectors = to_list_array(
                    features.ravel(), np.arange(len(features) + 1) * features.shape[1]
                )
                yield pa.record_batch(
                    [vectors, label_nodes(forest, texts)], names=["values", "label"]
                )

    def fit_trees(nodes: pa.Table) -> pa.Table:
        features = flatten_lists(nodes["values"])[0].reshape(len(nodes), -1)
        return pa.table(
            {
                "model": [
                    BoostedTrees.fit(
                        features,
                        nodes["label"].to_numpy(),
                        num_trees,
                        max_depth,
                        learning_rate,
                    ).to_json()
                ]
            }
        )

    nodes_df = materialize(
        sample_df.mapInArrow(featurize_nodes, "values array<float>, label boolean")
    )
    downsampled_df = nodes_df.filter(
        pmod(xxhash64("values"), lit(max(nodes_df.count(), 1))) < sample_nodes
    )
    model_rows = (
        downsampled_df.groupBy().applyInArrow(fit_trees, "model string").collect()
    )
    return (
        BoostedTrees.from_json(model_rows[0].model) if model_rows else _KEEP_ALL_MODEL
    )


def extract_main_text(pages_df: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add ``blocks`` (the main text runs of ``html``, in document order) and ``text`` (the blocks joined by spaces).

    Character references are decoded and whitespace is collapsed within each block. Scripts, styles, comments and
    hidden elements are always excluded. Malformed markup is handled roughly as in a browser, at any nesting depth.
    Pages are parsed in full, so a very long page needs about 2 KB of memory per element.

    Null or empty pages, and pages without main text, get no blocks and an empty string. A subtree with a total score
    of exactly zero is dropped. Rows are processed independently, so duplicates get identical results and empty input
    produces empty output. Existing ``blocks`` and ``text`` columns are overwritten; other columns pass through.
    """

    @arrow_udf("array<string>")
    def extract_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for html in split_by_byte_size(batch, _BATCH_BYTES):
                yield pa.array(
                    main_blocks(html.to_pylist(), model), pa.list_(pa.string())
                )

    extracted_df = packed(pages_df, blocks=extract_blocks(sanitize_text("html")))
    return unpack_rows(extracted_df, "blocks", text=array_join("blocks", " "))


def main_blocks(pages: list[str], model: BoostedTrees) -> list[list[str]]:
    """Return the text runs classified as main text for each page."""
    forest = parse_pages(pages)
    keep_mask = decode(
        [node.parent for node in forest.nodes],
        model.log_odds(_build_feature_matrix(forest)).tolist(),
    )
    texts = [text if is_kept else "" for text, is_kept in zip(forest.texts, keep_mask)]
    return [
        list(filter(None, texts[root : forest.ends[root]])) for root in forest.roots
    ]


def decode(parents: list[int], scores: list[float]) -> list[bool]:
    """Return a mask of the highest-scoring node set that includes all roots and every kept node's parent.

    Parents must precede their children. A bottom-up pass adds each positive subtree score to its parent. A top-down
    pass then keeps a node if its parent is kept and its own subtree score is positive.
    """
    subtree_scores = list(scores)
    for node in reversed(range(len(parents))):
        if subtree_scores[node] > 0 and parents[node] != node:
            subtree_scores[parents[node]] += subtree_scores[node]
    keep_mask: list[bool] = []
    for node, parent in enumerate(parents):
        keep_mask.append(
            parent == node or (keep_mask[parent] and subtree_scores[node] > 0)
        )
    return keep_mask


def label_nodes(forest: Forest, main_texts: Iterator[str]) -> np.ndarray:
    """Return a mask of the nodes that are or contain main text, consuming one item of ``main_texts`` per page."""
    is_main = np.zeros(len(forest.nodes), bool)
    for (root, end), main_text in zip(
        pairwise([*forest.roots, len(forest.nodes)]), main_texts
    ):
        target_text = " ".join(main_text.split()) + " "
        position = 0
        for node in range(root, end):
            if (text := forest.texts[node]) and target_text.startswith(
                text + " ", position
            ):
                is_main[node], position = True, position + len(text) + 1
    prefix_sums = lengths_to_offsets(is_main)
    return prefix_sums[forest.ends] > prefix_sums[:-1]


def _build_feature_matrix(forest: Forest) -> np.ndarray:
    return np.stack(list(node_features(forest).values()), axis=1)
