"""Tests for reading and writing text files. The malformed lines are synthetic."""

import gzip

import pytest

from ratingflow.sources.delivery import (
    FileNames,
    read_ratings,
    read_requests,
    read_users,
)
from ratingflow.sources.lines import read_first_line, read_lines
from ratingflow.sources.outputs import (
    BadInputError,
    Quarantine,
    replace_table,
    require_safe_output,
    write_predictions,
)
from tests.support import create_df, collect_sorted, write_lines, read_output_lines

PREDICTIONS_SCHEMA = (
    "request_id bigint, user_id string, business_id string, prediction double"
)


@pytest.fixture(scope="module")
def splitting(spark):
    """Return a session that splits even small inputs and outputs into many partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_line_numbers_are_preserved_across_splits(splitting, tmp_path, end):
    lines = [
        "" if number % 7 == 3 else f"línea {number} " + "x" * (number % 40)
        for number in range(400)
    ]
    path = write_lines(tmp_path / "one file.txt", lines, end)
    assert splitting.read.text(path).rdd.getNumPartitions() > 10
    assert collect_sorted(read_lines(splitting, path), "line_no", "line") == list(
        enumerate(lines, start=1)
    )
    assert read_first_line(splitting, path) == lines[0]


def test_directory_is_read_in_natural_sort_order(splitting, tmp_path):
    write_lines(tmp_path / "part-1", [])
    write_lines(tmp_path / "part-2", ["a"])
    (tmp_path / "part-9.gz").write_bytes(gzip.compress(b"b\nc"))
    write_lines(tmp_path / "part-10", ["d" * 900, "e"])
    numbered_lines = collect_sorted(
        read_lines(splitting, str(tmp_path)), "line_no", "line"
    )
    assert numbered_lines == list(enumerate(["a", "b", "c", "d" * 900, "e"], start=1))
    assert read_first_line(splitting, str(tmp_path)) == "a"


def test_request_ids_skip_headers_and_malformed_lines(spark, tmp_path):
    lines = [
        "who,where",
        "u,b",
        "oops",
        "who,where",
        "user_id,business_id,stars",
        "u,b,4",
        "v,c",
    ]
    path = write_lines(tmp_path / "requests.csv", lines)
    quarantine_dir = tmp_path / "quarantine"
    requests = read_requests(spark, path, Quarantine(str(quarantine_dir)))
    assert collect_sorted(requests) == [
        (0, 2, "u", "b"),
        (1, 6, "u", "b"),
        (2, 7, "v", "c"),
    ]
    assert collect_sorted(
        spark.read.parquet(str(quarantine_dir / "request_lines"))
    ) == [(3, "missing business_id", "oops")]


def test_headerless_file_keeps_first_line(spark, tmp_path):
    path = write_lines(tmp_path / "train.csv", ["u,b,4", "v,b,2"])
    assert collect_sorted(read_ratings(spark, path, header=False)) == [
        (1, "u", "b", 4.0),
        (2, "v", "b", 2.0),
    ]


def test_strict_mode_reports_first_malformed_line(spark, tmp_path):
    path = write_lines(
        tmp_path / "train.csv", ["user_id,business_id,stars", "u,b,4", "u,b,five", ""]
    )
    with pytest.raises(BadInputError, match="'line_no': 3.*not a finite number"):
        read_ratings(spark, path, Quarantine(strict=True))


def test_profile_deduplication_keeps_last_valid_line(spark, tmp_path):
    lines = [
        f'{{"user_id":"u","review_count":{count},"average_stars":3.5}}'
        for count in (9, 2, "null")
    ]
    assert collect_sorted(
        read_users(spark, write_lines(tmp_path / "user.json", lines))
    ) == [("u", 2, 3.5, 2)]


def test_missing_or_ambiguous_files_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        read_ratings(spark, str(tmp_path / "absent.csv"))
    write_lines(tmp_path / "site_train.csv", [])
    with pytest.raises(FileNotFoundError, match="one user.json"):
        FileNames().locate(spark, str(tmp_path))
    write_lines(tmp_path / "old_train.csv", [])
    with pytest.raises(FileNotFoundError, match="found 2"):
        FileNames().locate(spark, str(tmp_path))


@pytest.mark.parametrize("single_file", [False, True])
def test_predictions_are_written_verbatim_and_in_order(
    splitting, tmp_path, single_file
):
    user_ids = ['"quoted"', " padded ", "#hash", "back\\slash", "森", "tab\t"]
    rows = [(i, user_ids[i % 6], f"b{i}", 1 + i / 3) for i in range(-5, 200)]
    write_predictions(
        create_df(splitting, rows[::-1], PREDICTIONS_SCHEMA),
        str(tmp_path / "out"),
        "request_id",
        single_file,
    )
    expected = [f"{user},{business},{score!r}" for _, user, business, score in rows]
    assert read_output_lines(tmp_path / "out") == [
        "user_id,business_id,prediction",
        *expected,
    ]
    assert (len(list((tmp_path / "out").glob("part-*"))) == 1) == single_file


def test_rerun_overwrites_complete_and_partial_output(spark, tmp_path):
    write_lines(tmp_path / "out" / "_temporary" / "0" / "part-00007", ["stale,row,1.0"])
    for user in ("first", "second"):
        write_predictions(
            create_df(spark, [(0, user, "b", 2.5)], PREDICTIONS_SCHEMA),
            str(tmp_path / "out"),
            "request_id",
        )
        assert read_output_lines(tmp_path / "out")[1:] == [f"{user},b,2.5"]


@pytest.mark.parametrize("name", ["notes.txt", "__init__.py", "part-list.txt"])
def test_output_never_overwrites_unrelated_files_or_inputs(spark, tmp_path, name):
    unrelated_file = write_lines(tmp_path / "work" / name, ["keep me"])
    for path in (unrelated_file, str(tmp_path / "work")):
        with pytest.raises(FileExistsError):
            replace_table(spark.range(1), path)
    assert (tmp_path / "work" / name).read_text() == "keep me\n"

    input_file = write_lines(tmp_path / "input" / "part-00000", ["u,b,4"])
    with pytest.raises(ValueError, match="overlaps"):
        require_safe_output(spark, str(tmp_path / "input"), inputs=[input_file])
