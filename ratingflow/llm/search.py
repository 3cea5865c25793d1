"""Exact top-k inner-product search using MaxScore (Turtle and Flood, 1995).

Each vector dimension is treated as a term. Each shard holds one posting array per term and scans it in windows of
ascending ids. A query's lowest-impact terms, whose combined upper bounds cannot exceed its current k-th score, are
non-essential: only essential postings are traversed, and non-essential ones are probed for a candidate only while it
can still enter the top k.

Vectors with norms large enough that their bounds could overflow 64 bits use the same algorithm with Python integers.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    format_string,
    lit,
    pmod,
    raise_error,
    sequence,
    transform,
    when,
    xxhash64,
)

from ratingflow.functions.validity import is_finite
from ratingflow.llm.arrays import flatten_lists
from ratingflow.llm.frames import compute_num_groups
from ratingflow.operators.joins import spread
from ratingflow.operators.ordering import top_per_group
from ratingflow.sources.scratch import materialize

# Below this squared norm, neither an inner product nor an inner product plus a bound can overflow 64 bits.
_MAX_SAFE_SQUARED_NORM = 2**61
_SAFE_SCORE_BOUND = 2 * _MAX_SAFE_SQUARED_NORM
_BIGINT_SCORE_BOUND = 2**2_100
_INT64_INFO = np.iinfo(np.int64)
_INITIAL_WINDOW_SIZE = 64
_MAX_WINDOW_SIZE = 1_024
_QUERY_BATCH_SIZE = 128


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component as a double, or null if any component is null or non-finite."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        # At or above this magnitude a double has no fractional part and may overflow the long that ``floor`` returns.
        floored = when(F.abs(scaled) < 2.0**52, floor(scaled).cast("double")).when(
            is_finite(scaled), scaled
        )
        return floored.otherwise(
            raise_error(f"a component is too large to be multiplied by {scale}")
        )

    return when(forall(vector, is_finite), transform(vector, quantize_component))


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    shard_rows: int = 32_768,
    query_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer-valued ``vector``, stored as integers or doubles; other columns are
    ignored. Every block of ``query_rows`` queries is cogrouped with every shard of ``shard_rows`` vectors, so neither
    side is broadcast and memory per task is bounded.

    Ties are broken by the smaller ``vec_id``, and a query with fewer than ``k`` candidates returns all of them. Rows
    with a null id, a null vector, or a null or non-finite component are dropped. Missing trailing components are
    treated as 0. Rows are deduplicated by id, keeping the greatest vector. If either input is empty, so is the result.
    Components may have any magnitude; the job fails only if a score in the result overflows 64 bits.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _prepare_vectors(queries)
    vectors = _prepare_vectors(vectors)
    num_blocks = max(1, -(-queries.count() // query_rows))
    num_shards = compute_num_groups(vectors, vectors.count(), shard_rows)

    def group_by_tile(
        df: DataFrame,
        hash_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> GroupedData:
        bucket = pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int").alias(hash_col)
        replicated = df.select(
            "*",
            bucket,
            explode(sequence(lit(0), lit(num_replicas - 1))).alias(replica_col),
        )
        return spread(replicated, "block", "shard").groupBy("block", "shard")

    shard_top_k = (
        group_by_tile(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(group_by_tile(vectors, "shard", num_shards, "block", num_blocks))
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k, skip_own_id),
            "query_id long, vec_id long, score long, overflow tinyint",
        )
    )
    merged = top_per_group(
        shard_top_k, ["query_id"], [desc("overflow"), desc("score"), "vec_id"], k
    )
    error_message = format_string(
        "the score of query %d and vector %d does not fit in 64 bits",
        "query_id",
        "vec_id",
    )
    score = when(col("overflow") == 0, col("score")).otherwise(
        raise_error(error_message)
    )
    return merged.select("query_id", "rank", "vec_id", score.alias("score"))


def score_above_thresholds(
    weights: np.ndarray, postings: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, vector index and score of each pair in a window that exceeds the query's threshold.

    ``weights`` has shape (queries, terms) and ``postings`` has shape (terms, vectors). The comparison is strict
    because the threshold was set by a smaller id, which wins ties.
    """
    upper_bounds = np.maximum(
        weights * postings.max(axis=1), weights * postings.min(axis=1)
    ).clip(min=0)
    term_order = np.argsort(upper_bounds, axis=1)
    sorted_bounds = np.insert(
        np.take_along_axis(upper_bounds, term_order, axis=1), 0, 0, axis=1
    )
    # cum_bounds[q, n] is the maximum score contribution of the n lowest-impact terms of query q.
    cum_bounds = sorted_bounds.cumsum(axis=1)
    if cum_bounds.dtype != object:
        is_safe = sorted_bounds.cumsum(axis=1, dtype=float) < _SAFE_SCORE_BOUND
        cum_bounds = np.where(is_safe, cum_bounds, _SAFE_SCORE_BOUND).clip(
            max=_SAFE_SCORE_BOUND
        )
    num_non_essential = (cum_bounds[:, 1:] <= thresholds[:, None]).sum(axis=1)
    is_essential = np.argsort(term_order, axis=1) >= num_non_essential[:, None]

    partial_scores = np.zeros((len(weights), postings.shape[1]), weights.dtype)
    for term, posting in enumerate(postings):
        active_queries = np.flatnonzero(is_essential[:, term] & (weights[:, term] != 0))
        partial_scores[active_queries] += np.outer(
            weights[active_queries, term], posting
        )

    cutoffs = thresholds[:, None] - cum_bounds
    query_idx, vec_idx = np.nonzero(
        partial_scores > np.take_along_axis(cutoffs, num_non_essential[:, None], axis=1)
    )
    scores = partial_scores[query_idx, vec_idx]
    terms_left = num_non_essential[query_idx]
    while terms_left.any():
        is_probed = terms_left > 0
        terms_left = terms_left - is_probed
        term = term_order[query_idx, terms_left]
        scores = scores + is_probed * weights[query_idx, term] * postings[term, vec_idx]
        keep = np.flatnonzero(scores > cutoffs[query_idx, terms_left])
        query_idx = query_idx[keep]
        vec_idx = vec_idx[keep]
        scores = scores[keep]
        terms_left = terms_left[keep]
    return query_idx, vec_idx, scores


def _prepare_vectors(df: DataFrame) -> DataFrame:
    element_type = (
        "double"
        if df.select("vector").dtypes[0][1] in ("array<float>", "array<double>")
        else "long"
    )
    typed_df = df.select(
        col("vec_id").cast("long"), col("vector").cast(f"array<{element_type}>")
    )
    valid_df = typed_df.filter(
        col("vec_id").isNotNull()
        & forall("vector", lambda x: is_finite(x.cast("double")))
    )
    return materialize(valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector")))


def _to_term_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a zero-padded weight matrix of shape (terms, vectors)."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    is_present = np.arange(lengths.max(initial=0)) < lengths[:, None]
    weights = np.zeros(is_present.shape, values.dtype)
    weights[is_present] = values
    return weights.T


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    weights, postings = _to_term_matrix(block["vector"]), _to_term_matrix(
        shard["vector"]
    )
    num_terms = min(len(weights), len(postings))
    weights, postings = weights[:num_terms].T, postings[:num_terms]

    is_large_query = _may_overflow(weights.T)
    is_large_vec = _may_overflow(postings)

    def search(
        query_mask: np.ndarray,
        vec_mask: np.ndarray,
        cast: Callable[[np.ndarray], np.ndarray],
    ) -> pa.Table:
        queries = query_ids[query_mask], cast(weights[query_mask])
        return _search_top_k(
            *queries, vec_ids[vec_mask], cast(postings[:, vec_mask]), k, skip_own_id
        )

    bigint_masks = (~is_large_query, is_large_vec), (
        is_large_query,
        np.ones(len(vec_ids), bool),
    )
    bigint_results = [
        search(query_mask, vec_mask, _to_python_ints)
        for query_mask, vec_mask in bigint_masks
        if query_mask.any() and vec_mask.any()
    ]
    return pa.concat_tables(
        [
            search(
                ~is_large_query, ~is_large_vec, lambda numbers: numbers.astype(np.int64)
            ),
            *bigint_results,
        ]
    )


def _may_overflow(term_matrix: np.ndarray) -> np.ndarray:
    return (
        np.square(term_matrix.clip(-(2**31), 2**31), dtype=float).sum(axis=0)
        >= _MAX_SAFE_SQUARED_NORM
    )


def _to_python_ints(numbers: np.ndarray) -> np.ndarray:
    return np.frompyfunc(int, 1, 1)(numbers)


def _search_top_k(
    query_ids: np.ndarray,
    weights: np.ndarray,
    vec_ids: np.ndarray,
    postings: np.ndarray,
    k: int,
    skip_own_id: bool,
) -> pa.Table:
    """Return each query's top ``k``. Scores outside the int64 range are clipped, with the sign in ``overflow``."""
    sentinel = -_BIGINT_SCORE_BOUND if weights.dtype == object else -_SAFE_SCORE_BOUND
    top_scores = np.full(
        (len(query_ids), min(k, len(vec_ids))), sentinel, weights.dtype
    )
    top_ids = np.zeros(top_scores.shape, np.int64)
    window_start = 0
    window_size = _INITIAL_WINDOW_SIZE
    while window_start < len(vec_ids):
        window = np.ascontiguousarray(
            postings[:, window_start : window_start + window_size]
        )
        for batch_start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
            query_idx, vec_idx, scores = score_above_thresholds(
                weights[batch], window, top_scores[batch, -1]
            )
            query_idx = query_idx + batch_start
            candidate_ids = vec_ids[vec_idx + window_start]
            is_allowed = (candidate_ids != query_ids[query_idx]) | (not skip_own_id)
            _merge_candidates(
                top_scores,
                top_ids,
                query_idx[is_allowed],
                candidate_ids[is_allowed],
                scores[is_allowed],
            )
        window_start = window_start + window_size
        window_size = min(2 * window_size, _MAX_WINDOW_SIZE)

    query_idx, rank = np.nonzero(top_scores != sentinel)
    clipped = top_scores[query_idx, rank].clip(_INT64_INFO.min, _INT64_INFO.max)
    overflow = np.sign(top_scores[query_idx, rank] - clipped).astype(np.int8)
    columns = [
        query_ids[query_idx],
        top_ids[query_idx, rank],
        clipped.astype(np.int64),
        overflow,
    ]
    return pa.table(columns, names=["query_id", "vec_id", "score", "overflow"])


def _merge_candidates(
    top_scores: np.ndarray,
    top_ids: np.ndarray,
    query_idx: np.ndarray,
    candidate_ids: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Merge new candidates into each query's sorted top-k list, in place."""
    updated_queries = np.unique(query_idx)
    k = top_scores.shape[1]
    query_idx = np.concatenate([np.repeat(updated_queries, k), query_idx])
    candidate_ids = np.concatenate([top_ids[updated_queries].ravel(), candidate_ids])
    scores = np.concatenate([top_scores[updated_queries].ravel(), scores])
    order = np.lexsort((candidate_ids, -scores, query_idx))
    top_idx = order[
        np.searchsorted(query_idx[order], updated_queries)[:, None] + np.arange(k)
    ]
    top_scores[updated_queries], top_ids[updated_queries] = (
        scores[top_idx],
        candidate_ids[top_idx],
    )
