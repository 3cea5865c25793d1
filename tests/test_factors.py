"""Tests for the latent factor model and its exact top-k search."""

import math
import random

import numpy as np
import pytest

from ratingflow.operators.factor_search import recommend_by_factors
from ratingflow.operators.factors import FactorModel
from ratingflow.settings import Factorisation
from tests.support import (
    create_df,
    collect_in_request_order,
    create_requests_df,
    collect_sorted,
)


def test_factors_learn_user_item_interactions_regardless_of_salting(
    spark, cramped, tmp_path
):
    def true_rating(user, business):
        return 5.0 if user % 2 == business % 2 else 1.0

    cells = [(user, business) for user in range(120) for business in range(30)]
    held_out = random.Random(2).sample(cells, 150)
    rows = [
        (f"u{u}", f"b{b}", true_rating(u, b))
        for u, b in cells
        if (u, b) not in held_out
    ]
    ratings = create_df(
        spark,
        [*rows, *rows[:9], (None, "b1", 1.0), ("unusable", "b1", math.inf)],
        "ratings",
    )
    cold_start_pairs = [("unusable", "b1"), ("u1", "unrated"), (None, None)]
    requests = create_requests_df(
        spark, cold_start_pairs + [(f"u{u}", f"b{b}") for u, b in held_out]
    )

    model = FactorModel.fit(ratings)
    scores = collect_in_request_order(model.predict(requests))
    assert scores[:3] == [2.5] * 3
    assert (
        collect_in_request_order(model.predict(requests), "is_cold")
        == [True] * 3 + [False] * 150
    )
    assert (
        math.dist(scores[3:], [true_rating(*cell) for cell in held_out])
        / math.sqrt(150)
        < 0.6
    )

    model.save(str(tmp_path))
    assert (
        collect_in_request_order(
            FactorModel.load(spark, str(tmp_path)).predict(requests)
        )
        == scores
    )

    salted_model = FactorModel.fit(
        create_df(cramped, rows * 3, "ratings").repartition(7)
    )
    salted_predictions = salted_model.predict(
        create_requests_df(cramped, [(f"u{u}", f"b{b}") for u, b in held_out])
    )
    assert collect_in_request_order(salted_predictions) == pytest.approx(
        scores[3:], abs=1e-6, rel=0
    )

    businesses = {row.business_id: row for row in model.businesses.collect()}
    for user in model.users.take(5):
        user_ratings = [
            (businesses[business], stars)
            for user_id, business, stars in rows
            if user_id == user.user_id
        ]
        business_factors = np.array(
            [business.business_factors for business, _ in user_ratings]
        )
        residuals = [
            stars - business.level - user.user_bias for business, stars in user_ratings
        ]
        normal_matrix = (
            business_factors.T @ business_factors
            + Factorisation().penalty * len(user_ratings) * np.eye(model.rank)
        )
        assert user.user_factors == pytest.approx(
            np.linalg.solve(normal_matrix, business_factors.T @ residuals), abs=1e-5
        )


def test_every_request_is_cold_start_without_ratings(spark):
    ratings = create_df(spark, [], "ratings")
    model = FactorModel.fit(ratings)
    assert collect_sorted(model.predict(create_requests_df(spark, [("u", "b")]))) == [
        (0, "u", "b", True, 2.5)
    ]
    assert recommend_by_factors(model, ratings).isEmpty()


def test_pruned_search_matches_brute_force(cramped):
    rng = np.random.default_rng(4)
    user_factors = rng.normal(0, 0.5, (150, 3)).astype("float32")
    business_factors = rng.normal(0, 0.5, (200, 3)).astype("float32")
    user_biases = rng.normal(0, 0.3, 150)
    business_baselines = rng.normal(3.5, 0.4, 200)
    user_factors[5], business_factors[1], business_baselines[:2] = (
        0,
        business_factors[0],
        6,
    )
    is_rated = rng.random((150, 200)) < 0.1
    is_rated[0], is_rated[1], is_rated[2] = (
        True,
        np.arange(200) > 3,
        business_baselines > 3.4,
    )

    users = [(f"u{u:03}", user_biases[u], user_factors[u].tolist()) for u in range(150)]
    businesses = [
        (f"b{b:03}", business_baselines[b], business_factors[b].tolist())
        for b in range(200)
    ]
    model = FactorModel(
        create_df(
            cramped,
            users,
            "user_id string, user_bias double, user_factors array<float>",
        ),
        create_df(
            cramped,
            businesses,
            "business_id string, level double, business_factors array<float>",
        ),
        rank=3,
    )
    ratings = [(f"u{u:03}", f"b{b:03}", 3.0) for u, b in np.argwhere(is_rated)] + [
        ("u009", "b000", None)
    ]
    recommendations = collect_sorted(
        recommend_by_factors(model, create_df(cramped, ratings, "ratings"))
    )

    scores = (
        user_biases[:, None]
        + business_baselines
        + user_factors.astype(float) @ business_factors.astype(float).T
    )
    expected = [
        (f"u{u:03}", rank, f"b{b:03}", pytest.approx(scores[u, b]))
        for u in range(150)
        for rank, b in enumerate(
            sorted(np.flatnonzero(~is_rated[u]), key=lambda b: -round(scores[u, b], 9))[
                :10
            ],
            1,
        )
    ]
    assert recommendations == expected
