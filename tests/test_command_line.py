"""End-to-end tests that run the jobs through the CLI. The malformed input line is synthetic."""

import json

import pytest

from ratingflow.cli import main
from ratingflow.jobs.models import ModelStore
from ratingflow.operators.boosting import BoostedTrees
from ratingflow.operators.factors import FactorModel
from ratingflow.settings import Boosting
from ratingflow.sources.scratch import scratch_scope
from tests.awkward_tables import write_tables
from tests.support import (
    create_requests_df,
    collect_sorted,
    write_lines,
    read_output_lines,
)

HEADER = "user_id,business_id,prediction"


@pytest.fixture
def delivery(spark, tmp_path):
    """Write an input directory and a request file. The trees learn 5 for user "kind" and 1 for user "harsh"."""
    data_dir = tmp_path / "data"
    ratings = [
        "kind,a,5",
        "kind,b,5",
        "harsh,a,1",
        "harsh,b,1",
        "kind,no profile,2",
        "kind,a",
    ]
    write_lines(data_dir / "site_train.csv", ["user_id,business_id,stars", *ratings])
    users = [
        {"user_id": user, "review_count": 9, "average_stars": mean}
        for user, mean in (("kind", 5), ("harsh", 1))
    ]
    write_lines(data_dir / "user.json", map(json.dumps, users))
    businesses = [
        {"business_id": business, "review_count": 2, "stars": 3} for business in "ab"
    ]
    write_lines(data_dir / "business.json", map(json.dumps, businesses))
    requests_path = write_lines(
        tmp_path / "requests.csv",
        ["user_id,business_id", "kind,b,1", "harsh,new", "kind,b"],
    )
    return data_dir, requests_path


def run(*args):
    main([str(arg) for arg in args])


@pytest.mark.parametrize("command", ["item-cf", "user-mean"])
def test_collaborative_jobs(spark, delivery, tmp_path, command):
    data_dir, requests_path = delivery
    run(command, data_dir / "site_train.csv", requests_path, tmp_path / "out")
    assert read_output_lines(tmp_path / "out") == [
        HEADER,
        "kind,b,4.0",
        "harsh,new,1.0",
        "kind,b,4.0",
    ]
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "out.quarantine" / "rating_lines")), "line_no"
    ) == [(7,)]


def test_model_job_reports_missing_profiles(spark, delivery, tmp_path):
    run("model", *delivery, tmp_path / "out", "--trees", 2)
    assert read_output_lines(tmp_path / "out") == [
        HEADER,
        "kind,b,5.0",
        "harsh,new,1.0",
        "kind,b,5.0",
    ]
    missing_profiles = spark.read.parquet(
        str(tmp_path / "out.quarantine" / "missing_profiles")
    )
    assert collect_sorted(missing_profiles, "side", "entity_id") == [
        ("business", "no profile")
    ]


def test_hybrid_job_scores_with_saved_model(delivery, tmp_path):
    run("fit", delivery[0], tmp_path / "trees", "--trees", 2)
    run(
        "hybrid",
        *delivery,
        tmp_path / "out",
        "--saved-model",
        tmp_path / "trees",
        "--single-file",
    )
    assert read_output_lines(tmp_path / "out") == [
        HEADER,
        "kind,b,4.9",
        "harsh,new,1.0",
        "kind,b,4.9",
    ]


def test_strict_mode_fails_before_overwriting_existing_output(
    delivery, tmp_path, capsys
):
    write_lines(tmp_path / "out" / "part-00000", ["earlier"])
    with pytest.raises(SystemExit) as exc_info:
        run("hybrid", *delivery, tmp_path / "out", "--strict")
    assert exc_info.value.code == 1
    assert "'line_no': 7" in capsys.readouterr().err
    assert read_output_lines(tmp_path / "out") == ["earlier"]


def test_load_is_idempotent_and_writes_four_typed_tables(spark, delivery, tmp_path):
    for _ in range(2):
        run("load", *delivery, tmp_path / "tables")
    tables = {
        path.name: spark.read.parquet(str(path))
        for path in (tmp_path / "tables").iterdir()
    }
    row_counts = {name: df.count() for name, df in tables.items()}
    assert row_counts == {"ratings": 5, "requests": 3, "users": 2, "businesses": 2}
    assert dict(tables["ratings"].dtypes)["stars"] == "double"


def test_fitted_models_are_persisted_to_output_path(spark, tmp_path):
    tables = {
        "ratings": [("u", "a", 4.0)],
        "requests": [(0, "u", "b", 3.0, None)],
        "user_profiles": [(1, "u", 1, 4.0, None, None, None)],
        "business_profiles": [(1, "a", 1, 4.0, None, None, None, None)],
    }
    data_dir = write_tables(tmp_path / "data", tables)
    with scratch_scope(spark):
        run("tune", data_dir, tmp_path / "trees", "--trees", 2)
        run("factors", data_dir, tmp_path / "factors", "--iterations", 1)
        run("retrain", data_dir, tmp_path / "models", "--trees", 2)
    assert BoostedTrees.load(str(tmp_path / "trees")).settings == Boosting(
        trees=1, depth=3
    )
    serving_model = ModelStore(spark, str(tmp_path / "models")).in_service()
    for model in (FactorModel.load(spark, str(tmp_path / "factors")), serving_model):
        assert collect_sorted(
            model.predict(create_requests_df(spark, [("u", "a")])), "prediction"
        ) == [(4.0,)]
    with pytest.raises(SystemExit):
        run("factors", data_dir, tmp_path / "factors")

    run(
        "publish", data_dir, tmp_path / "published", "--saved-model", tmp_path / "trees"
    )
    spark.read.parquet(f"{data_dir}/requests.parquet").write.parquet(
        str(tmp_path / "inbox")
    )
    for _ in range(2):
        run("serve", tmp_path / "published", tmp_path / "inbox", tmp_path / "served")
    predictions = spark.read.parquet(str(tmp_path / "served" / "predictions"))
    assert collect_sorted(predictions, "request_id", "model_score", "cf_score") == [
        (0, 4.0, 4.0)
    ]
    run(
        "split",
        data_dir,
        tmp_path / "delivery",
        tmp_path / "held_out.csv",
        "--single-file",
    )
    assert read_output_lines(tmp_path / "delivery" / "train.csv") == [
        "user_id,business_id,stars",
        "u,a,4.0",
    ]
