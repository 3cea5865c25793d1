"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Names that the operators use for intermediate or output columns, plus two that need quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "id",
    "block",
    "group",
    "lines",
    "copy",
    "score",
    "kept",
    "ids",
    "shard",
    "a.b",
    "a b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "one two three",
    "12 345 6.78",
    "Ärger ÜBER İstanbul und  mehr　 \u0085日本語 🙂🙂 é",
    "it's we'll  they'd 'tis   spaced \n\n  out \n",
    "nul\x00byte\x1f\x1c and <|endoftext|> inside",
    "a" * 300,
    "ab " * 100,
]


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple]:
    """Return ``(doc_id, text)`` rows for ``texts`` plus edge cases.

    Adds the edge-case texts, a very long text, a duplicate row, an id shared by two texts, and null ids.
    """
    texts = list(texts)
    rows = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS[:2],
                random_text(random.Random(99), 70_000),
            ],
            start=-3,
        )
    )
    return [
        *rows,
        rows[0],
        (rows[1][0], texts[2]),
        (None, texts[0]),
        (None, "a text without an id"),
        (None, None),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame, adding each of ``CONFLICTING_COLUMNS`` with its own name as the value."""
    return (
        create_df(spark, rows, schema)
        .repartition(3)
        .select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])
    )


def assert_passed_through(rows: list, *overwritten: str) -> None:
    assert all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in overwritten
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
