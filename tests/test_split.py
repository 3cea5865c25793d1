"""The dataset split writes files in the format the predictors read. The edge-case ids are synthetic."""

import json

import pytest

from ratingflow import BadInputError, FileOptions, load_dataset, split_dataset_job
from ratingflow.sources.delivery import RATING_HEADER
from tests.support import (
    BUSINESS_PROFILE_SCHEMA,
    USER_PROFILE_SCHEMA,
    create_df,
    collect_sorted,
    read_output_lines,
)

EDGE_CASE_IDS = [" padded ", 'q"uote', "back\\slash", "é🙂", "#", "user_id"]
VALID_ROWS = [
    (user, f"b{n}", stars)
    for user in EDGE_CASE_IDS
    for n, stars in enumerate([1.0, 3.7, 1e-9, -1e30, 5.0] * 2)
]
UNWRITABLE_ROWS = [
    ("", "b0", 1.0),
    ("a,b", "b0", 1.0),
    ("#", "b\n", 1.0),
    (None, "b0", 1.0),
    ("#", "b0", float("inf")),
]


def split(spark, output_dir, ratings, options=FileOptions()):
    users = create_df(
        spark,
        [
            (n, user_id, 2**40, 3.5)
            for n, user_id in enumerate([*EDGE_CASE_IDS, "", "a,\nb", "\ufeffx", "#"])
        ],
        USER_PROFILE_SCHEMA,
    )
    businesses = create_df(
        spark, [(n, f"b{n}", 1, 4.0) for n in range(10)], BUSINESS_PROFILE_SCHEMA
    )
    paths = str(output_dir / "data"), str(output_dir / "held_out.csv")
    return split_dataset_job(
        create_df(spark, ratings, "ratings"), users, businesses, *paths, options
    )


def test_rerun_overwrites_incomplete_output_and_files_load_without_bad_lines(
    spark, tmp_path
):
    bom_rows = [("\ufeffx", f"b{n}", 2.0) for n in range(10)]
    assert [
        row[:3] for row in collect_sorted(split(spark, tmp_path, bom_rows))
    ] == bom_rows
    (tmp_path / "held_out.csv" / "_SUCCESS").unlink()

    assignments = collect_sorted(
        split(
            spark,
            tmp_path,
            [*VALID_ROWS, *UNWRITABLE_ROWS, ("#", "b0", 0.5), ("#", "unknown", 2.0)],
        )
    )
    assert [row[:3] for row in assignments] == sorted(
        [*VALID_ROWS, ("#", "unknown", 2.0)]
    )
    held_out = [row for row in assignments if row[3] == "held_out"]
    header, *lines = read_output_lines(tmp_path / "held_out.csv")
    assert (
        header == RATING_HEADER == read_output_lines(tmp_path / "data" / "train.csv")[0]
    )
    assert (
        [(*line.split(",")[:2], n) for n, line in enumerate(lines)]
        == [(*row[:2], row[4]) for row in held_out]
        != []
    )
    written_user_ids = sorted(
        json.loads(line)["user_id"]
        for line in read_output_lines(tmp_path / "data" / "user.json")
    )
    assert written_user_ids == sorted([*EDGE_CASE_IDS, "a,\nb", "\ufeffx"])

    report = load_dataset(
        spark,
        str(tmp_path / "data"),
        str(tmp_path / "held_out.csv"),
        str(tmp_path / "tables"),
    )
    assert set(collect_sorted(report, "bad_lines", "lines_without_profile")) == {(0, 0)}
    rejected_df, missing_profiles_df = (
        spark.read.parquet(str(tmp_path / "data.quarantine" / name))
        for name in ("ratings", "missing_profiles")
    )
    assert len(set(collect_sorted(rejected_df, "reason"))) == len(UNWRITABLE_ROWS)
    assert collect_sorted(missing_profiles_df, "side", "entity_id", "ratings") == [
        ("business", "unknown", 1)
    ]


@pytest.mark.parametrize(
    ("row", "named"), [(("a,b", "b0", 1.0), "comma"), (("nobody", "b0", 1.0), "nobody")]
)
def test_strict_split_raises_before_writing_output(spark, tmp_path, row, named):
    with pytest.raises(BadInputError, match=named):
        split(spark, tmp_path, [*VALID_ROWS, row], FileOptions(strict=True))
    assert not (tmp_path / "data").exists()
