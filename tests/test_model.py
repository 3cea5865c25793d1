"""Tests for features, gradient-boosted trees, prediction explanations and the hybrid model."""

import math
import random
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import col

from ratingflow.functions.scores import rmse
from ratingflow.operators.boosting import (
    BoostedTrees,
    LabelledCells,
    fit_with_learning_curve,
    tune_trees,
)
from ratingflow.operators.features import (
    FEATURE_DEFAULTS,
    FEATURES,
    FeatureLookup,
    feature_vector,
)
from ratingflow.operators.profile_model import ProfileModel, training_rows
from ratingflow.operators.rich_model import predict_rich_model
from ratingflow.plans.collaborative_sql import ITEM_CF_PREDICTIONS
from ratingflow.settings import Boosting
from ratingflow.sources.outputs import BadInputError, Quarantine
from ratingflow.sources.tables import (
    read_table,
    read_training_tables,
    read_unlabelled_requests,
)
from tests.support import (
    BUSINESS_PROFILE_SCHEMA,
    USER_PROFILE_SCHEMA,
    create_df,
    timestamp_at_hour,
    collect_in_request_order,
    create_requests_df,
    collect_sorted,
)

SCORES_SCHEMA = "stars double, model_score double, cf_score double"


@pytest.fixture(scope="module")
def medium(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def fitted(spark, medium):
    """Return the default model, its training rows and its learning curve."""
    tables = read_training_tables(spark, medium)
    lookup = FeatureLookup.of(*tables)
    train_df = training_rows(lookup, tables[0])
    trees, curve = fit_with_learning_curve(train_df, FEATURES)
    return ProfileModel(lookup, trees), train_df, curve.orderBy("trees").toPandas()


def compute_model_rmse(trees, df):
    return trees.score(df).agg(rmse(col("prediction") - col("label"))).first()[0]


def test_features_default_per_entity_and_missing_profiles_are_reported(spark, tmp_path):
    ratings = create_df(
        spark,
        [("u1", "A", 2.0), ("u1", "A", 2.0), ("u1", "A", 5.0), ("ghost", "A", 1.0)],
        "ratings",
    )
    users = create_df(
        spark,
        [
            (1, "u1", 1, 1.0),
            (2, "u1", 10, 3.5),
            (3, "u1", 5, math.nan),
            (4, "u2", 7, 4.9),
        ],
        USER_PROFILE_SCHEMA,
    )
    lookup = FeatureLookup.of(
        ratings,
        users,
        create_df(
            spark, [(1, "A", 20, 4.0), (2, "B", 3, 1.5)], BUSINESS_PROFILE_SCHEMA
        ),
    )

    requests = create_requests_df(
        spark, [("u1", "A"), ("u2", "A"), ("u1", "B"), ("ghost", None)]
    )
    vectors = collect_in_request_order(
        lookup.scoring_features(requests).withColumn("vector", feature_vector()),
        "vector",
    )
    assert vectors == [
        [10, 3.5, 20, 4.0],
        [0, 2.5, 20, 4.0],
        [10, 3.5, 0, 2.5],
        [0, 2.5, 0, 2.5],
    ]

    assert collect_sorted(
        lookup.training_features(ratings, Quarantine(str(tmp_path))), "label"
    ) == [(2.0,), (2.0,), (5.0,)]
    assert collect_sorted(spark.read.parquet(str(tmp_path / "missing_profiles"))) == [
        ("user", "ghost", 1, "no valid profile")
    ]
    with pytest.raises(BadInputError, match="ghost"):
        lookup.training_features(ratings, Quarantine(strict=True))


def test_default_model_has_100_trees_with_max_depth_5(fitted):
    trees = fitted[0].trees.ensemble.trees
    assert len(trees) == 100
    assert max(tree.depth for tree in trees) == 5


def test_learning_curve_decreases_and_matches_training_rmse(fitted):
    model, train_df, curve = fitted
    assert list(curve.trees) == list(range(1, 101))
    assert set(curve.training_rows) == {train_df.count()}
    assert curve.train_rmse.diff().max() <= 1e-12
    assert curve.train_rmse.iloc[-1] < 0.9 * curve.label_sd.iloc[-1]
    assert curve.train_rmse.iloc[-1] == pytest.approx(
        compute_model_rmse(model.trees, train_df), rel=1e-9
    )


def test_save_and_load_preserve_features_settings_and_scores(fitted, tmp_path):
    model, train_df, _ = fitted
    model.trees.save(str(tmp_path / "model"))
    loaded = BoostedTrees.load(str(tmp_path / "model"))
    assert (loaded.features, loaded.settings) == (list(FEATURES), Boosting())
    assert collect_sorted(loaded.score(train_df)) == collect_sorted(
        model.trees.score(train_df)
    )


def test_binning_is_independent_of_row_duplication_and_partitioning(fitted):
    train_df = fitted[1]
    original = LabelledCells.of(train_df, FEATURES, bins=8)
    tripled = LabelledCells.of(
        train_df.union(train_df).union(train_df).repartition(5), FEATURES, bins=8
    )
    assert original.binner.getSplitsArray() == tripled.binner.getSplitsArray()
    assert original.size == tripled.size <= 8**4
    assert tripled.rows == 3 * original.rows


def test_empty_training_set_predicts_default_or_raises_in_strict_mode(spark):
    tables = (
        create_df(spark, [], "ratings"),
        create_df(spark, [(1, "u", 3, 4.0)], USER_PROFILE_SCHEMA),
        create_df(spark, [], BUSINESS_PROFILE_SCHEMA),
    )
    model = ProfileModel.of(*tables, Boosting(trees=3))
    assert collect_in_request_order(
        model.predict(create_requests_df(spark, [("u", "b"), (None, None)]))
    ) == [2.5, 2.5]
    with pytest.raises(BadInputError, match="no training rows"):
        ProfileModel.of(*tables, quarantine=Quarantine(strict=True))


def test_feature_contributions_match_exact_shapley_values(spark, medium, fitted):
    model = fitted[0]
    pairs = collect_sorted(
        read_unlabelled_requests(spark, medium), "user_id", "business_id"
    )[::500]
    requests = create_requests_df(spark, [*pairs, (None, None)])
    explanations = {
        (row.request_id, row.feature): row for row in model.explain(requests).collect()
    }
    assert len(explanations) == 4 * (len(pairs) + 1)

    def build_vector(request_id, coalition):
        values = {
            **FEATURE_DEFAULTS,
            **{
                name: explanations[request_id, name].feature_value for name in coalition
            },
        }
        return tuple(float(value) for value in values.values())

    orders = list(permutations(FEATURES))
    vectors = {
        build_vector(request_id, order[:size])
        for request_id, _ in explanations
        for order in orders
        for size in range(5)
    }
    scored_df = model.trees.score(
        create_df(spark, vectors, ", ".join(f"{name} double" for name in FEATURES))
    )
    scores = {row[:4]: row[4] for row in collect_sorted(scored_df)}
    for (request_id, feature), row in explanations.items():
        coalitions = [order[: order.index(feature)] for order in orders]
        marginal_gains = [
            scores[build_vector(request_id, [*coalition, feature])]
            - scores[build_vector(request_id, coalition)]
            for coalition in coalitions
        ]
        assert row.contribution == pytest.approx(np.mean(marginal_gains), abs=1e-12)
        assert (row.base_score, row.prediction) == (
            scores[build_vector(request_id, [])],
            scores[build_vector(request_id, FEATURES)],
        )


def test_tuning_reports_correct_rmse_and_returns_best_model(spark):
    rng = random.Random(5)

    def create_noisy_df(num_rows):
        points = [
            (rng.uniform(-3, 3), rng.choice([0.0, 1e300])) for _ in range(num_rows)
        ]
        rows = [(x, huge, 7.0, x * x + rng.gauss(0, 2)) for x, huge in points]
        return create_df(
            spark, rows, "x double, huge double, constant double, label double"
        )

    train_df = create_noisy_df(300)
    held_out_df = create_noisy_df(200)
    best_model, report = tune_trees(
        train_df,
        held_out_df,
        ["x", "huge", "constant"],
        depths=(1, 4),
        tree_counts=(1, 8),
    )
    rows = report.collect()
    [best_row] = [row for row in rows if row.is_best]
    assert {(row.training_rows, row.held_out_rows) for row in rows} == {(300, 200)}
    assert best_row.held_out_rmse == min(row.held_out_rmse for row in rows)
    assert (best_model.settings.depth, best_model.settings.trees) == (
        best_row.max_depth,
        best_row.trees,
    )
    assert compute_model_rmse(best_model, train_df) == pytest.approx(
        best_row.train_rmse
    )
    assert compute_model_rmse(best_model, held_out_df) == pytest.approx(
        best_row.held_out_rmse
    )


def test_rich_model_learns_from_additional_profile_fields(spark):
    def true_rating(user, business):
        return 1.0 + 2 * (user % 2) + business % 2 + (business % 4 > 1)

    users = [
        (
            n,
            f"u{n}",
            5,
            3.0,
            None,
            [None, 90][n % 2],
            timestamp_at_hour(-n) if n % 5 else None,
        )
        for n in range(20)
    ]
    cities = [" ulm", "Graz", "ULM ", "graz"]
    categories = [["Deli", None], ["deli"], ["Bar", ""], ["bar", "BAR"]]
    businesses = [
        (n, f"b{n}", 5, 3.0, None, cities[n % 4], categories[n % 4], None)
        for n in range(40)
    ]
    pairs = [(user, business) for user in range(20) for business in range(40)]
    held_out = pairs[::7]
    ratings = [
        (f"u{u}", f"b{b}", true_rating(u, b))
        for u, b in pairs
        if (u, b) not in held_out
    ]
    predictions = predict_rich_model(
        create_df(spark, [*ratings, ("u0", "bare", 3.0)], "ratings"),
        create_df(spark, users, "user_profiles"),
        create_df(
            spark,
            [*businesses, (99, "bare", 5, 3.0, None, None, None, True)],
            "business_profiles",
        ),
        create_requests_df(
            spark,
            [
                *[(f"u{u}", f"b{b}") for u, b in held_out],
                ("u1", "bare"),
                (None, "unrated"),
            ],
        ),
        Boosting(trees=3),
    )
    *held_out_scores, null_fields_score, cold_start_score = collect_in_request_order(
        predictions
    )
    assert (
        math.dist(held_out_scores, [true_rating(*pair) for pair in held_out])
        / math.sqrt(len(held_out_scores))
        < 0.1
    )
    assert math.isfinite(null_fields_score) and math.isfinite(cold_start_score)
