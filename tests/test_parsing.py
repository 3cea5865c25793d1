"""Tests for parsing and validating individual input lines. The malformed lines are synthetic."""

from ratingflow.sides import USER
from ratingflow.sources.delivery import (
    RATING_SCHEMA,
    REQUEST_SCHEMA,
    parse_csv,
    parse_profiles,
)
from tests.support import create_df


def collect_parse_results(spark, lines, parser):
    """Map each line to its parsed fields if valid, or to its rejection reason otherwise."""
    parsed_df = parser(create_df(spark, [(line,) for line in lines], "line string"))
    return {row.line: row.reason or tuple(row[1:-1]) for row in parsed_df.collect()}


def test_parses_and_validates_rating_lines(spark):
    invalid_numbers = [
        "",
        " ",
        "4 0",
        "\t4",
        *"five nan Infinity 1e999 4d 4f 0x4p0 1_0 ٤ . 1e".split(),
    ]
    expected = {
        "u,b,4": ("u", "b", 4.0),
        "u,b, +4.5e+00 ": ("u", "b", 4.5),
        "u,b,.5": ("u", "b", 0.5),
        "u,b,-70.": ("u", "b", -70.0),
        "u,b,3,5,more": ("u", "b", 3.0),
        ' u ,"b",1': (" u ", '"b"', 1.0),
        '"u,b,2': ('"u', "b", 2.0),
        "": "missing user_id",
        ",b,4": "missing user_id",
        "u;b;4": "missing business_id",
        "u,,4": "missing business_id",
        "u,b": "stars is not a finite number",
        **{f"u,b,{text}": "stars is not a finite number" for text in invalid_numbers},
    }
    assert (
        collect_parse_results(
            spark, expected, lambda lines: parse_csv(lines, RATING_SCHEMA)
        )
        == expected
    )


def test_request_parsing_ignores_extra_fields(spark):
    expected = {
        "u,b": ("u", "b"),
        "u,b,five,,": ("u", "b"),
        " , ": (" ", " "),
        "u,": "missing business_id",
    }
    assert (
        collect_parse_results(
            spark, expected, lambda lines: parse_csv(lines, REQUEST_SCHEMA)
        )
        == expected
    )


def test_parses_and_validates_profile_lines(spark):
    def make_line(user='"u"', count="3", mean="4.5", extra=""):
        return (
            f'{{"user_id":{user},"review_count":{count},"average_stars":{mean}{extra}}}'
        )

    valid = make_line()
    not_single_objects = [
        "",
        "null",
        "7",
        f"[{valid}]",
        valid[:-1],
        valid + " x",
        valid + "]",
        valid + valid,
        f"{valid},{valid}",
    ]
    not_single_objects += [
        valid + suffix for suffix in (",{}] junk", ",null]", ',{"line_hash":0}]', ",{}")
    ]
    nonstandard_json = [
        valid.replace('"', "'"),
        make_line(extra=","),
        make_line(count="03"),
        make_line(mean="NaN"),
    ]
    invalid_means = ['"4"', '"NaN"', "1e999", "null", "[4]"]
    expected = {
        valid: ("u", 3, 4.5),
        f" {valid}\t": ("u", 3, 4.5),
        '{"average_stars": 4, "review_count": -3, "user_id": " \\u00e9\\n"}': (
            " é\n",
            -3,
            4.0,
        ),
        make_line(extra=',"best":{"user_id":"v","review_count":9,"x":1,"x":2}'): (
            "u",
            3,
            4.5,
        ),
        make_line(count=str(2**63 - 1), mean="1e0"): ("u", 2**63 - 1, 1.0),
        valid.replace("user_id", "User_Id"): "missing user_id",
        **dict.fromkeys(not_single_objects + nonstandard_json, "not one JSON object"),
        **{
            make_line(user=text): "missing user_id"
            for text in ('""', "null", "12", "true", '["u"]', '{"a":1,"a":2}')
        },
        **{
            make_line(count=text): "review_count is not an integer"
            for text in ('"3"', "3.0", "3e0", "null", str(2**63))
        },
        **{
            make_line(mean=text): "average_stars is not a finite number"
            for text in invalid_means
        },
    }
    assert (
        collect_parse_results(
            spark, expected, lambda lines: parse_profiles(lines, USER)
        )
        == expected
    )
