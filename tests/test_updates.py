"""Test that update jobs are idempotent and recover from interruptions. The malformed line is synthetic test data."""

import random

import pytest
from ratingflow.jobs.load import write_matrix
from ratingflow.jobs.profile_store import ProfileStore
from ratingflow.operators.similarity import with_pair_ids, with_weights
from ratingflow.sides import USER
from ratingflow.sources.outputs import Quarantine
from tests.stops import stopped_while_writing
from tests.support import (
    USER_PROFILE_SCHEMA,
    create_df,
    timestamp_at_hour,
    collect_sorted,
    write_lines,
)


def events(spark, *rows):
    """Build a rating events DataFrame from (event_id, user, business, stars or None to withdraw, rating hour) tuples."""
    event_rows = [
        (
            *row,
            "withdraw" if row[3] is None else "rate",
            timestamp_at_hour(hour),
            timestamp_at_hour(99),
        )
        for *row, hour in rows
    ]
    return create_df(spark, event_rows, "rating_events")


def test_write_matrix_quarantines_invalid_rows(spark, tmp_path):
    rows = [
        ("u", "b", 2.0),
        ("u", "b", 2.0),
        ("u", "b", 5.0),
        (None, "b", 1.0),
        ("u", "c", None),
    ]
    matrix_df = write_matrix(
        create_df(spark, rows, "ratings"),
        str(tmp_path / "matrix"),
        Quarantine(str(tmp_path)),
    )
    assert collect_sorted(matrix_df) == [("u", "b", 5.0, 3, 2)]
    reasons = collect_sorted(spark.read.parquet(str(tmp_path / "ratings")), "reason")
    assert reasons == [("missing user_id",), ("stars is not a finite number",)]


def test_profile_upsert_is_idempotent(spark, tmp_path):
    store = ProfileStore(spark, str(tmp_path), USER)
    store.load(
        create_df(
            spark,
            [(1, "old", 1, 1.0), (2, "same", 2, 2.0), (3, "other", 3, 3.0)],
            USER_PROFILE_SCHEMA,
        )
    )
    lines = [
        f'{{"user_id":"{user_id}","review_count":2,"average_stars":2}}'
        for user_id in ("same", "other", "new")
    ]
    path = write_lines(tmp_path / "user.json", [*lines, '{"user_id":"old"'])

    with stopped_while_writing("changes", 1):
        store.upsert(path)
    assert store.profiles.read().count() == 3

    outcomes = dict(
        collect_sorted(
            store.upsert(path, Quarantine(str(tmp_path / "bad"))),
            "entity_id",
            "outcome",
        )
    )
    assert outcomes == {
        "old": "kept",
        "same": "unchanged",
        "other": "updated",
        "new": "inserted",
    }
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "bad" / "user_lines")), "line_no"
    ) == [(4,)]
    assert {
        outcome for (outcome,) in collect_sorted(store.upsert(path), "outcome")
    } == {"kept", "unchanged"}
    assert store.profiles.version() == 1
