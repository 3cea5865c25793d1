"""Test phrase mining against a brute-force count of every n-gram in every text segment. All texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from ratingflow.llm import collocations
from ratingflow.llm.collocations import PhraseRules
from tests.llm.corpus import documents, sort_rows, with_edge_case_rows
from tests.support import create_df

SCHEMA = "doc_id bigint, text string, lang string"


def brute_force(rows, rules=PhraseRules()):
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            totals[lang] += len(words)
            for size in range(1, rules.max_words + 1):
                counts.update(
                    (lang, phrase)
                    for phrase in zip(*(words[offset:] for offset in range(size)))
                )
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= rules.min_count
    }
    nested = {
        (lang, subphrase)
        for (lang, words), count in candidates.items()
        for size in range(2, len(words))
        for subphrase in zip(*(words[offset:] for offset in range(size)))
        if 100 * count >= rules.nested_percent * counts[lang, subphrase]
    }
    phrases = []
    for (lang, words), count in candidates.items():
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            split_counts, key=lambda split: 2_000_000 * count // sum(split)
        )
        score = 2_000_000 * count // (left + right)
        phrases.append(
            (
                lang,
                " ".join(words),
                count,
                left,
                right,
                totals[lang],
                score,
                (lang, words) in nested,
            )
        )
    return sort_rows(phrases)


def rank_phrases(phrases, limit):
    non_nested = sorted(
        (row for row in phrases if not row[-1]),
        key=lambda row: (-row[6], -row[2], row[1].encode()),
    )
    by_lang = {
        lang: [row for row in non_nested if row[0] == lang][:limit]
        for lang in {row[0] for row in non_nested}
    }
    return sort_rows(
        (lang, rank, *row[1:-1])
        for lang, rows in by_lang.items()
        for rank, row in enumerate(rows, 1)
    )


def generate_corpus(rng):
    fragments = [
        "a",
        "B",
        "é",
        "É",
        "🙂",
        "\uffff",
        "of the",
        "New York City Hall",
        "rock and roll",
        "x x x",
        "so\tfar",
    ]
    separators = [" "] * 12 + ["  ", "\t", ".", ", ", "\n", "\r\n", "\x0b", "!?", " "]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice(separators)
            for _ in range(rng.randint(1, 60))
        )
        for _ in range(120)
    ]
    rows = with_edge_case_rows([*texts, *["the hot text"] * 60])
    return [
        (doc_id, text, rng.choice(["en", "en", "de", None, "und", ""]))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize(
    ("rules", "sizes"),
    [
        (PhraseRules(min_count=4), {}),
        (
            PhraseRules(min_count=3, max_words=3, nested_percent=30),
            {"block_bytes": 60_000, "fan_out": 3},
        ),
        (PhraseRules(min_count=2, max_words=2), {}),
    ],
)
def test_phrases_and_ranking_match_brute_force(cramped, rules, sizes):
    rows = generate_corpus(random.Random(rules.min_count))
    phrases = collocations.mine_phrases(
        documents(cramped, rows, SCHEMA), rules, **sizes
    )
    expected = brute_force(rows, rules)
    assert sort_rows(phrases.collect()) == expected
    assert rules.max_words == 2 or {row[-1] for row in expected} == {True, False}
    assert sort_rows(
        collocations.top_collocations(phrases, 25).collect()
    ) == rank_phrases(expected, 25)


def test_phrases_match_hand_computed_example(spark):
    rows = [
        (1, "Ice cream van. ice cream van! ice cream, ice", "en"),
        (2, "ha ha ha", "de"),
        (3, "cream", "en"),
    ]
    phrases = collocations.mine_phrases(
        documents(spark, rows, SCHEMA), PhraseRules(min_count=2)
    )
    assert sort_rows(phrases.collect()) == [
        ("de", "ha ha", 2, 3, 3, 3, 666_666, False),
        ("en", "cream van", 2, 4, 2, 10, 666_666, True),
        ("en", "ice cream", 3, 4, 4, 10, 750_000, False),
        ("en", "ice cream van", 2, 4, 2, 10, 666_666, False),
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    count = 4 * 10**18 + 1
    left = 9 * 10**18
    right = 7 * 10**18 + 4
    schema = (
        "phrase bigint, prefix bigint, suffix bigint, count bigint, lang binary, n bigint, text binary, "
        "heads array<bigint>, tails array<bigint>"
    )
    bigrams = create_df(
        spark,
        [(0, 0, 0, count, b"en", left, b"a b", [left, count], [count, right])],
        schema,
    )
    trigrams = create_df(
        spark,
        [
            (
                0,
                0,
                1,
                count * 4 // 5,
                b"en",
                left,
                b"a b c",
                [left, count, 1],
                [1, count, right],
            )
        ],
        schema,
    )
    [row] = collocations._score_phrases(bigrams, trigrams, 80).collect()
    assert (row.score, row.is_nested) == (500_000, False)


def test_rejects_max_words_below_two():
    with pytest.raises(ValueError, match="two words"):
        PhraseRules(max_words=1)
