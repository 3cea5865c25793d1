"""Tests for similarities and collaborative filtering against hand-computed and brute-force results."""

import math
import random
from itertools import combinations_with_replacement

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    floor,
    format_string,
    lit,
    md5,
    sequence,
    when,
)

from ratingflow.functions.correlation import moment_sums, moment_terms, pearson
from ratingflow.operators.item_cf import (
    ItemCF,
    explain_item_cf,
    predict_from_similarities,
    predict_item_cf,
    predict_sampled_cf,
)
from ratingflow.operators.matrix import IdCodes, RatingMatrix
from ratingflow.operators.similarity import item_similarity
from ratingflow.settings import Neighbourhood
from tests.brute_force import BruteForce
from tests.support import (
    create_df,
    collect_in_request_order,
    create_requests_df,
    collect_sorted,
)

RATING_GRID = """
         A B C D E F G
    u01  1 1 5 3 5 1 2
    u02  2 2 4 3 2 2 1
    u03  3 3 3 3 1 3 4
    u04  4 4 2 3 2 4 3
    u05  5 5 1 3 5 5 5
    u06  1 1 5 3 5 1 2
    u07  2 2 4 3 2 2 1
    u08  3 3 3 3 1 3 4
    u09  4 4 2 3 2 4 3
    u10  5 5 1 3 5 - 5
    u11  - 5 2 4 - - 3
    u12  - - 4 - - - -
    u13  - - - - 2 5 -
"""
PAIRS = [
    ("u11", "A"),
    ("u12", "A"),
    ("u13", "A"),
    ("u11", "Z"),
    ("u01", "A"),
    ("u99", "A"),
    (None, "A"),
    ("u12", None),
]
EXPECTED_PREDICTIONS = [5.036 / 2.637, -4, 3.5, 3.5, -0.851 / 3.887, 2.5, 2.5, 4]


@pytest.fixture(scope="module")
def grid(spark):
    businesses, *user_rows = (line.split() for line in RATING_GRID.strip().splitlines())
    cells = [
        (user, *cell) for user, *stars in user_rows for cell in zip(businesses, stars)
    ]
    return create_df(
        spark,
        [
            (user, business, float(stars))
            for user, business, stars in cells
            if stars != "-"
        ],
        "ratings",
    )


def test_similarities_match_hand_computed_values_and_are_reusable(spark, grid):
    similarities = item_similarity(RatingMatrix.of(grid))
    weights = dict(
        collect_sorted(similarities.filter("item_a = 'A'"), "item_b", "weight")
    )
    # D is constant and E has zero covariance with A, so both use the fallback; F is one co-rater below the minimum.
    assert weights == pytest.approx(
        {"A": 1, "B": 1, "C": -1, "D": 0.125, "E": 0.125, "G": 0.512}
    )
    # None of these users rated A.
    predictions = predict_from_similarities(
        grid, similarities, create_requests_df(spark, PAIRS[:4])
    )
    assert collect_in_request_order(predictions) == pytest.approx(
        EXPECTED_PREDICTIONS[:4]
    )
    refit_predictions = ItemCF.from_similarities(
        RatingMatrix.of(grid), similarities
    ).predict(create_requests_df(spark, PAIRS[:4]))
    assert collect_in_request_order(refit_predictions) == pytest.approx(
        EXPECTED_PREDICTIONS[:4]
    )


def test_id_codes_preserve_id_order_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    codes = IdCodes.of(
        session.range(900).select(md5((col("id") % 300).cast("string")).alias("key")),
        "key",
    )
    codes_in_id_order = [code for _, code in collect_sorted(codes.table, "id", "code")]
    assert len(codes.table.inputFiles()) > 1
    assert codes_in_id_order == sorted(set(codes_in_id_order))
    assert (codes.size, codes.most_rows) == (300, 3)


def test_predictions_match_hand_computed_values_and_keep_duplicate_requests(
    spark, grid
):
    assert collect_in_request_order(
        predict_item_cf(grid, create_requests_df(spark, PAIRS * 2))
    ) == pytest.approx(EXPECTED_PREDICTIONS * 2)


def test_neighbours_are_ranked_by_signed_weight_then_id(spark, grid):
    neighbours = explain_item_cf(
        grid,
        create_requests_df(spark, [("u11", "A"), ("u11", "Z")]),
        Neighbourhood(k=3),
    )
    assert [row[2] for row in collect_sorted(neighbours)] == [
        "B",
        "G",
        "D",
        "B",
        "C",
        "D",
    ]


def random_ratings(seed):
    """Generate many long user histories to cover the paths that exclude, keep and split heavy raters."""
    rng = random.Random(seed)
    businesses = [f"b{i:02}" for i in range(45)]
    history_lengths = [
        45,
        *[rng.randint(17, 40) for _ in range(13)],
        *[rng.randint(1, 14) for _ in range(25)],
    ]
    return [
        (
            f"u{user:02}",
            business,
            3.7 if business == "b07" else rng.choice([1.0, 2.1, 3.3, 4.0, 4.5]),
        )
        for user, length in enumerate(history_lengths)
        for business in rng.sample(businesses, length)
    ]


@pytest.mark.parametrize(
    "neighbourhood",
    [
        Neighbourhood(k=5),
        Neighbourhood(2, -0.2, 1.5, 9, 0.0),
        Neighbourhood(14, 0.9, 2, 30),
    ],
    ids=["usual threshold", "low threshold", "high threshold"],
)
def test_hot_key_handling_matches_brute_force(cramped, neighbourhood):
    rows = random_ratings(neighbourhood.k)
    reference = BruteForce(rows, neighbourhood)
    ratings = create_df(cramped, rows, "ratings")

    similarities = collect_sorted(
        item_similarity(RatingMatrix.of(ratings), neighbourhood)
    )
    co_rater_counts = {
        pair: len(reference.common(*pair))
        for pair in combinations_with_replacement(sorted(reference.raters), 2)
    }
    supported_pairs = [
        (*pair, count)
        for pair, count in co_rater_counts.items()
        if count >= neighbourhood.min_co_raters
    ]
    assert [row[:3] for row in similarities] == supported_pairs
    assert [row[5] for row in similarities] == pytest.approx(
        [reference.similarity(a, b) for a, b, _ in supported_pairs]
    )

    pairs = [
        (f"u{user:02}", f"b{business:02}")
        for user in range(41)
        for business in range(0, 48, 3)
    ]
    predictions = collect_in_request_order(
        predict_item_cf(ratings, create_requests_df(cramped, pairs), neighbourhood)
    )
    assert predictions == pytest.approx([reference.predict(*pair) for pair in pairs])


def test_small_batch_against_large_model_matches_brute_force(cramped):
    rows = random_ratings(1) + [(f"extra{i}", "b00", 1.0 + i % 5) for i in range(300)]
    pairs = [
        ("u00", "b00"),
        ("u30", "b03"),
        ("u02", "unrated"),
        ("stranger", "b03"),
        (None, None),
    ]
    predictions = ItemCF.fit(create_df(cramped, rows, "ratings")).predict(
        create_requests_df(cramped, pairs)
    )
    assert collect_in_request_order(predictions) == pytest.approx(
        [BruteForce(rows).predict(*pair) for pair in pairs]
    )


def test_user_who_rated_every_item_does_not_cause_pair_explosion(spark):
    """Self-joining this user's 60,000 ratings, or exploding them per request, would produce billions of rows."""
    num_businesses = 60_000
    business = col("id") % num_businesses
    rater = floor(col("id") / num_businesses)
    pair_rater_id = concat_ws("-", floor(business / 2), rater)
    ratings = spark.range(10 * num_businesses).select(
        when(rater == 0, "everywhere").otherwise(pair_rater_id).alias("user_id"),
        format_string("b%05d", business).alias("business_id"),
        when((rater == 0) & (business < 100), 1.0)
        .otherwise(5.0 - rater % 3)
        .alias("stars"),
    )
    requests = ratings.filter("user_id = 'everywhere' AND stars = 5").drop("stars")
    counts = (
        predict_item_cf(ratings, requests).groupBy(F.round("prediction", 9)).count()
    )
    # The requested business and the one sharing its raters have weight 1; the 98 lowest ids, rated 1, have 0.125.
    assert collect_sorted(counts) == [
        (pytest.approx((2 * 5 + 98 * 0.125) / (2 + 98 * 0.125)), num_businesses - 100)
    ]


@pytest.mark.parametrize("everywhere", [7, 9])
def test_up_to_nine_users_who_rated_every_item_do_not_cause_pair_explosion(
    spark, everywhere
):
    """Businesses come in pairs that reach ten co-raters through users who rated only that pair."""
    num_businesses = 60_000
    business = col("id") % num_businesses
    rater = floor(col("id") / num_businesses)
    ratings = spark.range(10 * num_businesses).select(
        concat_ws("-", rater, when(rater >= everywhere, floor(business / 2))).alias(
            "user_id"
        ),
        format_string("%05d", business).alias("business_id"),
        when(business % 2 == 0, rater * 0.5).otherwise(5 - rater * 0.5).alias("stars"),
    )
    id_distance = col("item_b").cast("int") - col("item_a").cast("int")
    counts = (
        item_similarity(RatingMatrix.of(ratings))
        .groupBy(id_distance, "co_raters", "similarity")
        .count()
    )
    assert collect_sorted(counts) == [
        (0, 10, 1.0, num_businesses),
        (1, 10, -1.0, num_businesses // 2),
    ]


DECIMAL_RATINGS = st.integers(-10, 60).map(lambda tenths: tenths / 10)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(
    st.lists(
        st.lists(st.tuples(DECIMAL_RATINGS, DECIMAL_RATINGS), min_size=2, max_size=12),
        min_size=10,
        max_size=20,
    )
)
def test_pearson_matches_exact_arithmetic(spark, samples):
    constant_samples = [[(3.7, y) for _, y in sample] for sample in samples]
    uncorrelated_samples = [
        [(x, y) for x, _ in sample for _, y in sample] for sample in samples
    ]
    groups = samples + constant_samples + uncorrelated_samples
    points = [(group, x, y) for group, sample in enumerate(groups) for x, y in sample]
    moments = (
        create_df(spark, points, "id int, x double, y double")
        .groupBy("id")
        .agg(*moment_sums(col("x"), col("y")))
    )
    for group, actual in collect_sorted(moments.select("id", pearson(2))):
        rows = [
            (user, item, stars)
            for user, point in enumerate(groups[group])
            for item, stars in zip("xy", point)
        ]
        expected = BruteForce(rows, Neighbourhood(2, math.inf)).similarity("x", "y")
        assert actual == (None if expected == math.inf else pytest.approx(expected))


def test_tiny_covariance_of_integer_ratings_is_not_treated_as_zero(spark):
    counts_by_case = {
        "many": {(5, 5): 499_999, (4, 4): 500_001, (4, 5): 500_000, (5, 4): 500_000},
        "none": dict.fromkeys([(5, 5), (4.5, 4), (4.5, 5), (5, 4)], 3**20),
        "vast": {(10**7, 10**7 + 1): 5, (10**7 + 1, 10**7): 5},
    }
    points = [
        (name, float(x), float(y), n)
        for name, counts in counts_by_case.items()
        for (x, y), n in counts.items()
    ]
    weighted_sums = [
        F.sum(term * col("n")).alias(name)
        for name, term in moment_terms(col("x"), col("y")).items()
    ]
    moments = (
        create_df(spark, points, "name string, x double, y double, n long")
        .groupBy("name")
        .agg(*weighted_sums)
    )
    expected = [
        ("many", pytest.approx(-1e-12, rel=1e-6, abs=0)),
        ("none", None),
        ("vast", -1),
    ]
    assert collect_sorted(moments.select("name", pearson(10))) == expected


def test_scoring_stays_in_the_jvm_and_uses_only_equi_joins(spark, grid, capsys):
    model = ItemCF.fit(grid)
    model.score(
        model.distinct_pairs(model.matrix.encode(create_requests_df(spark, PAIRS)))
    ).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan
    assert not any(
        operator in plan
        for operator in ("Python", "CartesianProduct", "NestedLoop", "SinglePartition")
    )


def test_sampled_cf_is_exact_when_lists_fit_in_sample(spark, grid):
    duplicated_df = grid.withColumn("copy", explode(sequence(lit(1), lit(100)))).drop(
        "copy"
    )
    for ratings in (grid, duplicated_df):
        assert collect_in_request_order(
            predict_sampled_cf(ratings, create_requests_df(spark, PAIRS))
        ) == pytest.approx(EXPECTED_PREDICTIONS)


def test_sampled_cf_error_is_close_to_exact_cf_error(spark):
    rng = random.Random(3)

    def true_rating(user, business):
        return 3 + (user >> business % 2 & 1) * 1.5

    cells = [(user, business) for user in range(400) for business in range(30)]
    held_out = set(rng.sample(cells, 300))
    rows = [
        (f"u{u}", f"b{b}", true_rating(u, b) + rng.choice([-0.5, 0, 0.5]))
        for u, b in cells
        if (u, b) not in held_out
    ]
    ratings = create_df(
        spark, [*rows, (None, "b1", 1.0), ("u1", "b1", math.nan)], "ratings"
    )
    requests = create_requests_df(spark, [(f"u{u}", f"b{b}") for u, b in held_out])
    exact = collect_in_request_order(predict_item_cf(ratings, requests))
    sampled = collect_in_request_order(
        predict_sampled_cf(ratings, requests, history_sample=20, rater_sample=150)
    )
    errors = [
        math.dist(scores, [true_rating(*cell) for cell in held_out])
        for scores in (exact, sampled)
    ]
    assert sampled != pytest.approx(exact)
    assert errors[1] < 1.1 * errors[0]


@pytest.mark.parametrize("wrong", [{"min_co_raters": 1}, {"k": 0}, {"rho": 0}])
def test_rejects_invalid_neighbourhood_settings(wrong):
    with pytest.raises(ValueError):
        Neighbourhood(**wrong)
