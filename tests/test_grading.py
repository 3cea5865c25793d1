"""Tests for reading and evaluating prediction output. The malformed lines are synthetic."""

import math

import pytest

from ratingflow.jobs.grade import grade_predictions_job
from ratingflow.plans.steps import restore_order
from ratingflow.sources.delivery import read_predictions
from ratingflow.sources.outputs import (
    PREDICTION_HEADER,
    BadInputError,
    Quarantine,
    write_predictions,
)
from tests.awkward_tables import write_tables
from tests.support import create_df, collect_sorted, write_lines


def test_multi_part_output_round_trips_in_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(i, f'"u{i % 7}', "b", i / 3e6) for i in range(1_000)]
    schema = "request_id bigint, user_id string, business_id string, prediction double"
    write_predictions(create_df(session, rows, schema), str(tmp_path), "request_id")
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert (
        collect_sorted(read_predictions(spark, str(tmp_path)).drop("line_no")) == rows
    )


def test_predictions_are_returned_in_request_order(spark, tmp_path):
    requests = [(i * 37 % 101, f"u{i % 5}", "b", None, None) for i in range(101)]
    data_dir = write_tables(
        tmp_path, {"ratings": [("u1", "a", 4.0)], "requests": requests}
    )
    assert [row.request_id for row in restore_order(spark, data_dir).collect()] == list(
        range(101)
    )


def test_grading_counts_mismatches_and_computes_metrics_on_matched_rows(
    spark, tmp_path
):
    request_lines = [
        "user_id,business_id",
        "u,a,4",
        "bad",
        "u,b,five",
        "u,c, 1.0",
        "u,d,2",
        "u,e,2",
        "u,f,2",
        "u,g,5",
        "u,h,1",
    ]
    requests_path = write_lines(tmp_path / "requests.csv", request_lines)
    write_lines(
        tmp_path / "out" / "part-9",
        [PREDICTION_HEADER, "u,a,3.0000000000001", "u,b,2", "u,c,-4"],
    )
    write_lines(
        tmp_path / "out" / "part-10",
        [PREDICTION_HEADER, '"u",d,2', "u,e,NaN", "u", "u,g,4.5"],
    )
    report = grade_predictions_job(
        spark, str(tmp_path / "out"), requests_path, Quarantine(str(tmp_path / "held"))
    )
    assert collect_sorted(report) == [
        pytest.approx((8, 7, 4, 3, math.sqrt(26.25 / 3), 6.5 / 3, 1, 1, 0, 0, 1))
    ]
    expected_mismatches = [
        (3, "ids differ"),
        (4, "prediction is not a finite number"),
        (5, "ids differ"),
        (7, "no prediction"),
    ]
    assert (
        collect_sorted(
            spark.read.parquet(str(tmp_path / "held" / "mismatches")),
            "request_id",
            "reason",
        )
        == expected_mismatches
    )

    truncated_requests_path = write_lines(tmp_path / "shorter.csv", request_lines[:2])
    with pytest.raises(BadInputError, match="no request"):
        grade_predictions_job(
            spark,
            str(tmp_path / "out"),
            truncated_requests_path,
            Quarantine(strict=True),
        )
