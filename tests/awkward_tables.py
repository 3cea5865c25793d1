"""A small dataset of edge cases. All rows, including the malformed lines, are synthetic."""

import json
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from ratingflow.sources.tables import SCHEMAS, table_path
from tests.support import create_arrow_table, timestamp_at_hour

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_IDS = [
    "",
    " padded",
    "a_b",
    'q"uote',
    "Case",
    "case",
    "é",
    "～",
    "\U0001f600",
]
USERS = ["hot", *EDGE_CASE_IDS, *[f"u{index:02}" for index in range(70)]]
BUSINESSES = ["hot", *EDGE_CASE_IDS, *[f"b{index:03}" for index in range(130)]]
POPULAR_BUSINESSES = BUSINESSES[:14] + BUSINESSES[-12:]


def _generate_ratings(rng: random.Random) -> list[tuple]:
    rows = []
    for index, user in enumerate(USERS):
        rated = (
            BUSINESSES
            if index < 2
            else [
                "hot",
                *rng.sample(POPULAR_BUSINESSES, rng.choice([2, 6, 11, 14, 22])),
            ]
        )
        user_factor = rng.choice([-1, 1])
        for business in rated:
            item_factor = BUSINESSES.index(business) % 3 - 1
            stars = (
                5
                if business == "Case"
                else 3 + 1.5 * user_factor * item_factor + rng.choice([-0.5, 0, 0.5])
            )
            rows.append((user, business, float(stars)))
    conflicts = [(user, business, 1.0) for user, business, _ in rng.sample(rows, 30)]
    edge_case_ratings = [
        ("u01", "b050", stars)
        for stars in (None, math.nan, math.inf, -math.inf, -1.0, 0.0)
    ]
    return [
        *rows,
        *conflicts,
        *edge_case_ratings,
        *[("u02", "hot", 4.0)] * 300,
        (None, "hot", 3.0),
        ("hot", None, 3.0),
    ]


def _generate_pair(rng: random.Random) -> tuple:
    user = rng.choice(
        ["hot", rng.choice(USERS), rng.choice([*USERS, None, None, "stranger"])]
    )
    return user, rng.choice(
        [
            "hot",
            rng.choice(POPULAR_BUSINESSES),
            rng.choice([*BUSINESSES[::5], None, "unrated"]),
        ]
    )


def _generate_events(rng: random.Random) -> list[tuple]:
    events = []
    for event_id in range(400):
        event_type = rng.choices(["rate", "withdraw", "RATE", None], [30, 9, 1, 1])[0]
        stars = rng.choice([1.0, 2.0, 2.5, 3.0, 4.0, 5.0, 5.0, None, math.nan])
        event_hour = rng.randrange(0, 24 * 21, 12)
        rated_at = timestamp_at_hour(event_hour) if rng.random() > 0.03 else None
        received_at = timestamp_at_hour(
            event_hour + rng.choice([0, 0, 1, 24, 24.01, 300, -5])
        )
        events.append(
            (event_id, *_generate_pair(rng), stars, event_type, rated_at, received_at)
        )
    return events + rng.sample(events, 60)


def _generate_profile_stats(rng: random.Random) -> tuple:
    return rng.choice([None, -2, 0, 3, 20, 40, 90]), rng.choice(
        [None, math.nan, 1.5, 3.0, 3.25, 4.0, 4.5]
    )


def _generate_json_lines(
    rng: random.Random, ids: list[str], id_field: str, mean_field: str
) -> list[str]:
    records = [
        dict(
            zip(
                (id_field, "review_count", mean_field),
                (entity, *_generate_profile_stats(rng)),
            )
        )
        for entity in ids + ids[:20]
    ]
    mistyped = [
        {id_field: 7, "review_count": 1, mean_field: 1},
        {id_field: "new", "review_count": "1", mean_field: 1},
    ]
    lines = [json.dumps(record) for record in records + mistyped]
    return [*lines, "", "null", lines[0][:-1], f"[{lines[0]}]"]


def _number_and_shuffle_rows(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Prefix the rows with non-consecutive positions that cross the 32-bit boundary, then shuffle them."""
    numbered = [
        (2**32 - 50 + 3 * position + rng.randrange(3), *row)
        for position, row in enumerate(rows)
    ]
    return rng.sample(numbered, len(numbered))


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(7)
    ratings = _generate_ratings(rng)
    timestamps = [None, *[timestamp_at_hour(hours) for hours in range(0, 24 * 21, 12)]]
    labels = [None, math.nan, 1.0, 3.0, 4.0, 4.5, 5.0]
    requests = [
        (*_generate_pair(rng), rng.choice(labels), rng.choice(timestamps))
        for _ in range(400)
    ]
    malformed = [
        "",
        "  ",
        "u01",
        "u01,b001",
        "u01;b001;3",
        "u01,b002,five",
        "u01,b003, +4.0e0 ,x",
        '"u01","b001",3',
    ]
    edge_case_lines = [
        "first,line,4",
        *malformed,
        "user_id,business_id,stars",
        "user_id,business_id",
        "first,line,4",
    ]
    cities = [None, "", "Ulm", " ulm ", "Århus"]
    categories = [None, [], ["Bar", "bar ", None], ["Deli", "Bar"]]
    lines_by_table = {
        "rating_lines": edge_case_lines + [",".join(map(str, row)) for row in ratings],
        "request_lines": edge_case_lines
        + [",".join(map(str, row[:3])) for row in requests],
        "user_lines": _generate_json_lines(rng, USERS[:50], "user_id", "average_stars"),
        "business_lines": _generate_json_lines(
            rng, BUSINESSES[:90], "business_id", "stars"
        ),
    }
    users = [
        (user, *_generate_profile_stats(rng), "name", None, None)
        for user in [None, "stranger", *USERS[:-5], *USERS[:40]]
    ]
    businesses = [
        (
            business,
            *_generate_profile_stats(rng),
            "name",
            rng.choice(cities),
            rng.choice(categories),
            None,
        )
        for business in [None, "unrated", *BUSINESSES[:-3], *POPULAR_BUSINESSES[:-3]]
    ]
    tables = {
        "ratings": ratings,
        "requests": _number_and_shuffle_rows(rng, requests),
        "rating_events": _generate_events(rng),
        "user_profiles": _number_and_shuffle_rows(rng, users),
        "business_profiles": _number_and_shuffle_rows(rng, businesses),
        **{
            name: _number_and_shuffle_rows(rng, [(line,) for line in lines])
            for name, lines in lines_by_table.items()
        },
    }
    return write_tables(folder, tables)


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``folder`` as Parquet. Tables missing from ``tables`` are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(tables.get(name, []), name),
            table_path(str(folder), name),
        )
    return str(folder)
