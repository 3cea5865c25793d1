"""Test quality metrics against a reference implementation, and ablations against re-evaluating each policy."""

import random
import re
from collections import Counter

import pytest

from ratingflow.llm import quality
from tests.llm.corpus import documents, sort_rows, random_text, with_edge_case_rows
from tests.support import collect_sorted

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_quality_metrics(text: str | None) -> tuple:
    words = re.findall(r"\S+", text or "", re.ASCII)
    lines = [
        line for line in (text or "").split("\n") if re.search(r"\S", line, re.ASCII)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(14)
    parts = [
        "a ",
        "a ",
        "b ",
        "a\x01 ",
        "1 ",
        "é#",
        "<🙂>",
        "\n",
        "\n",
        "\r\n",
        "\t",
        " ",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300)]
    rows = with_edge_case_rows([*texts, "a a a", "a a a a", "same line\n" * 30_000])
    expected = sort_rows(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )
    assert (
        collect_sorted(
            quality.build_quality_metrics(documents(spark, rows)), *BASE_COLUMNS
        )
        == expected
    )


@pytest.fixture(scope="module")
def cases():
    """Return (text, failed rules) pairs built from deliberately degraded texts."""
    words = random_text(random.Random(15), 60).split()
    return [
        (" ".join(words[:50]), []),
        (" ".join(words[:49]), ["few_words"]),
        (None, ["few_words"]),
        (" ".join(words + words[:20]), []),
        (" ".join(words + words[:21]), ["repeated_words"]),
        (random_text(random.Random(16), 100_001), ["many_words"]),
        (" ".join(word[:2] for word in words), ["short_words"]),
        (" ".join(word * 4 for word in words), ["long_words"]),
        ("## ".join(words), ["symbols"]),
        (" ".join(words) + "\nagain" * 4, ["duplicate_lines"]),
        (" ".join(words + [str(n) for n in range(100, 120)]), ["few_letter_words"]),
        (" ".join(words).upper(), ["capitals"]),
        (" ".join(words[:9]).upper(), ["few_words", "capitals"]),
        ("".join(f" •{word}\n" for word in words), ["bullet_lines"]),
        ("".join(f"{word}…\r\n" for word in words), ["ellipsis_lines"]),
    ]


@pytest.fixture(scope="module")
def ledger(spark, cases, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("quality") / "ledger")
    quality.build_quality_metrics(
        documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]),
        path,
    )
    return spark.read.parquet(path)


@pytest.mark.parametrize("policy", quality.POLICIES, ids=lambda policy: policy.version)
def test_each_policy_applies_to_same_persisted_metrics(cases, ledger, policy):
    reasons_per_doc = [
        [rule for rule in failed_rules if rule in policy.rules]
        for _, failed_rules in cases
    ]
    expected = [
        (doc_id, policy.version, not reasons, reasons)
        for doc_id, reasons in enumerate(reasons_per_doc)
    ]
    assert (
        collect_sorted(
            quality.apply_policy(ledger, policy), "doc_id", "policy", "kept", "reasons"
        )
        == expected
    )


def test_ablations_match_effect_of_toggling_each_rule(cases, ledger):
    def count_passing(rules: set[str]) -> int:
        return sum(not rules & set(failed_rules) for _, failed_rules in cases)

    report = {
        (row.policy, row.rule): row
        for row in quality.compute_rule_ablations(ledger).collect()
    }
    for policy in quality.POLICIES:
        for rule in quality.RULES:
            row, rules = report[policy.version, rule], set(policy.rules)
            assert (row.enforced, row.kept_documents) == (
                rule in rules,
                count_passing(rules),
            )
            assert row.failing == sum(rule in failed_rules for _, failed_rules in cases)
            assert row.decided_documents == abs(
                count_passing(rules ^ {rule}) - count_passing(rules)
            )
