"""Test MaxScore top-k search against brute-force scoring of every query-vector pair."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col

from ratingflow.llm.search import score_above_thresholds, quantize, top_k
from tests.llm.corpus import documents
from tests.support import create_df, collect_sorted

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(queries: dict, vectors: dict, k: int, skip_own_id: bool) -> list[tuple]:
    result = []
    for query_id, query in sorted(queries.items()):
        candidates = {
            vec_id: vector
            for vec_id, vector in vectors.items()
            if vec_id != query_id or not skip_own_id
        }
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
        )
        result += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return result


def small_int_arrays(*shape: int):
    return arrays(np.int64, shape, elements=st.integers(-4, 4))


@settings(deadline=None)
@given(small_int_arrays(5, 6), small_int_arrays(6, 20), small_int_arrays(5))
def test_pruning_keeps_exactly_the_scores_above_the_threshold(
    weights, postings, thresholds
):
    scores = weights @ postings
    expected = [
        (query, vec_idx, scores[query, vec_idx])
        for query, vec_idx in np.argwhere(scores > 6 * thresholds[:, None])
    ]
    assert (
        list(zip(*score_above_thresholds(weights, postings, 6 * thresholds)))
        == expected
    )


@pytest.mark.parametrize(
    ("skip_own_id", "limits"),
    [(True, {}), (False, {"shard_rows": 150, "query_rows": 9})],
)
def test_top_k_matches_brute_force_with_ties_duplicates_and_invalid_rows(
    spark, skip_own_id, limits
):
    rng = random.Random(7)
    vectors = {
        vec_id: [rng.randint(-3, 3) * 2**term for term in range(6)]
        for vec_id in range(2_000)
    }
    vectors |= {vec_id: vectors[0] for vec_id in range(0, 2_000, 3)}
    vectors |= {
        -100: [],
        -200: [0] * 6,
        -300: [5],
        -400: [1] * 9,
        -500: [10**9, -(10**9)],
        -600: [-(10**9), 10**9],
    }
    vectors |= {
        5_200: [0, 0, 2**31],
        5_201: [0, 0, 0, 2**50],
        5_202: [0, 0, 0, -(2**50), 2**50],
    }
    invalid_rows = [(None, [9] * 6), (5_000, None), (5_100, [1, None])]
    df = documents(
        spark,
        [*vectors.items(), *invalid_rows, (100, vectors[100]), (200, [-9])],
        SCHEMA,
    )
    queries = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 100 == 0
    }
    result = top_k(df.filter("vec_id % 100 = 0"), df, 10, skip_own_id, **limits)
    assert collect_sorted(result) == brute_force(queries, vectors, 10, skip_own_id)


def test_top_k_returns_all_candidates_when_fewer_than_k(spark):
    df = create_df(spark, [(1, [1]), (2, [-2]), (3, [3])], SCHEMA)
    assert collect_sorted(top_k(df.filter("vec_id = 1"), df)) == [
        (1, 1, 3, 3),
        (1, 2, 2, -2),
    ]


def test_large_components_score_exactly_and_overflow_raises_only_for_returned_scores(
    spark,
):
    vectors = {
        1: [2.0**200, 2.0**200, 1.0],
        2: [3.0, -3.0, 7.0],
        3: [0.0, 0.0, 2.0**62],
        4: [-1.0],
        5: [float("nan")],
    }
    df = create_df(spark, vectors.items(), "vec_id bigint, vector array<double>")
    assert collect_sorted(top_k(df.filter("vec_id = 1"), df, k=2)) == [
        (1, 1, 3, 2**62),
        (1, 2, 2, 7),
    ]
    with pytest.raises(Exception, match="query 1 and vector 4 does not fit in 64 bits"):
        top_k(df.filter("vec_id = 1"), df, k=3).collect()


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [
        [0.5, -0.0001, 0.0],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        [2.0**127],
    ]
    df = create_df(spark, enumerate(vectors), "n int, embedding array<float>")
    result = df.orderBy("n").select(quantize(col("embedding"), 1_024)).collect()
    assert [vector for vector, in result] == [
        [512, -1, 0],
        [],
        None,
        None,
        None,
        None,
        [2**137],
    ]
