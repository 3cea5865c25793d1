"""Tests that similarities are correct for any finite ratings, whether computed in full or incrementally."""

import random
from itertools import combinations_with_replacement

import pyarrow as pa
import pytest
from ratingflow.operators.matrix import RatingMatrix
from ratingflow.operators.similarity import item_similarity
from ratingflow.plans import steps
from tests.awkward_tables import write_tables
from tests.brute_force import BruteForce
from tests.spelled_out import ReferenceQueries
from tests.support import assert_same_table, create_df, collect_sorted
from tests.test_updates import events

USERS = [f"u{i:02}" for i in range(12)]


def generate_rating_grid(
    businesses: str, seed: int = 0
) -> dict[tuple[str, str], float]:
    rng = random.Random(seed)
    return {
        (user, business): float(rng.randint(1, 5))
        for user in USERS
        for business in businesses
    }


def to_rating_rows(ratings: dict) -> list[tuple]:
    return [(*cell, stars) for cell, stars in ratings.items()]


def compute_expected_pairs(ratings: dict) -> list[tuple]:
    reference = BruteForce(to_rating_rows(ratings))
    pairs = combinations_with_replacement(
        sorted(
            business for business, raters in reference.raters.items() if len(raters) > 9
        ),
        2,
    )
    pair_stats = (
        (*pair, len(reference.common(*pair)), reference.similarity(*pair))
        for pair in pairs
    )
    return [
        (a, b, count, pytest.approx(similarity, abs=1e-10))
        for a, b, count, similarity in pair_stats
        if count > 9
    ]


def collect_stored_pairs(similarities) -> list[tuple]:
    return collect_sorted(similarities, "item_a", "item_b", "co_raters", "similarity")


def test_full_computation_handles_huge_tiny_and_fractional_ratings(cramped):
    transforms = {
        "a": lambda stars, user: stars,
        "b": lambda stars, user: 1e9 + stars,
        "c": lambda stars, user: stars * 1e300,
        "d": lambda stars, user: stars * 5e-324,
        "e": lambda stars, user: 3.7,
        "f": lambda stars, user: round(stars + 0.1, 1),
        "g": lambda stars, user: -1e200 if user == "u00" else stars,
        "h": lambda stars, user: [3.7, 3.8, 3.9][int(user[1:]) % 3],
        "i": lambda stars, user: [1.0, 5.0, 1.0][int(user[1:]) % 3],
    }
    ratings = {
        (user, business): transforms[business](stars, user)
        for (user, business), stars in generate_rating_grid("".join(transforms)).items()
    }
    actual = collect_stored_pairs(
        item_similarity(
            RatingMatrix.of(create_df(cramped, to_rating_rows(ratings), "ratings"))
        )
    )
    assert actual == compute_expected_pairs(ratings)
    assert ("h", "i", 12, 0.5) in actual


def assert_matches_reference(query, spark, data_dir: str) -> None:
    actual = query(spark, data_dir).toArrow()
    expected = [
        dict(zip(actual.column_names, row))
        for row in getattr(ReferenceQueries(data_dir), query.__name__)()
    ]
    assert expected
    assert_same_table(actual, pa.Table.from_pylist(expected, actual.schema))


def test_individual_steps_match_end_to_end_similarities(spark, tmp_path):
    ratings = {
        cell: stars + (1e9 if cell[1] == "a" else 0)
        for cell, stars in generate_rating_grid("abc").items()
    }
    data_dir = write_tables(tmp_path, {"ratings": to_rating_rows(ratings)})
    expected = [
        (a, b, similarity) for a, b, _, similarity in compute_expected_pairs(ratings)
    ]
    for step in (steps.similarity_fallback, steps.amplify):
        assert (
            collect_sorted(step(spark, data_dir), "item_a", "item_b", "similarity")
            == expected
        )
