"""Test line templates against hand-written cases and a dict-based reference implementation. All lines are synthetic."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from ratingflow.llm.line_templates import (
    TemplateRules,
    drop_template_lines,
    find_recurring_templates,
)
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    sort_rows,
    random_text,
    with_edge_case_rows,
)
from tests.support import collect_sorted


def get_line_templates(line: str, rules: TemplateRules) -> set[tuple]:
    tokens = re.findall(r"\S+", line, re.ASCII)
    masked = ["<*>" if re.search("[0-9]", token) else token for token in tokens]
    tokens = masked if any(map(str.isalpha, "".join(masked))) else tokens
    head = tokens[: rules.leading_tokens]
    rest = tokens[rules.leading_tokens :]
    bounds = [len(rest) * field // rules.fields for field in range(rules.fields + 1)]
    templates = set()
    for variable in (
        combinations(range(rules.fields), rules.variable_fields) if tokens else []
    ):
        fixed = head + [
            t
            for f in range(rules.fields)
            if f not in variable
            for t in rest[bounds[f] : bounds[f + 1]]
        ]
        num_fixed_words, num_words = (
            sum(any(map(str.isalpha, token)) for token in seq)
            for seq in (fixed, tokens)
        )
        has_enough_words = num_fixed_words >= max(
            rules.min_fixed_words, rules.min_word_share * num_words
        )
        can_generalise = len(fixed) >= rules.min_fixed_tokens and has_enough_words
        templates.add(
            (len(tokens), variable, *fixed) if can_generalise else tuple(tokens)
        )
    return templates


def brute_force(
    rows: list[tuple], rules: TemplateRules, keep_first: bool
) -> list[tuple]:
    ranks_by_template, result = defaultdict(set), []
    parsed = [
        (
            doc_id,
            float("inf") if doc_id is None else doc_id,
            text,
            (text or "").split("\n"),
        )
        for doc_id, text in rows
    ]
    for _, rank, _, lines in parsed:
        for template in set().union(
            *[get_line_templates(line, rules) for line in lines]
        ):
            ranks_by_template[template].add(rank)
    min_ranks = {
        template: min(ranks)
        for template, ranks in ranks_by_template.items()
        if len(ranks) >= rules.min_documents
    }
    for doc_id, rank, text, lines in parsed:
        dropped = [
            line_number
            for line_number, line in enumerate(lines)
            if any(
                min_ranks[t] < rank or not keep_first
                for t in get_line_templates(line, rules)
                if t in min_ranks
            )
        ]
        dropped_set = set(dropped)
        result.append(
            (
                doc_id,
                text
                and "\n".join(
                    line for n, line in enumerate(lines) if n not in dropped_set
                ),
                dropped,
            )
        )
    return sort_rows(result)


@pytest.mark.parametrize(
    ("rules", "keep_first"),
    [(TemplateRules(), True), (TemplateRules(2, 1, 3, 1, 3), False)],
)
def test_dropped_lines_match_brute_force(spark, rules, keep_first):
    rng = random.Random(10)
    line_factories = [
        lambda: "All rights  reserved.\r",
        lambda: f"Page {rng.randrange(99)} of {rng.randrange(99)}",
        lambda: f"Signed in as {random_text(rng, 1)} from {random_text(rng, 1)} today",
        lambda: " ".join(rng.choices(["of", "the", "a"], k=rng.randint(1, 7))),
        lambda: f"{rng.randrange(3)} | {rng.randrange(9)}",
        lambda: " ".join(rng.choices(["on", "7", "|"], k=rng.randint(5, 9))),
        lambda: random_text(rng, 12),
        lambda: " " * rng.randrange(2),
    ]
    texts = [
        "\n".join(rng.choice(line_factories)() for _ in range(rng.randint(1, 12)))
        for _ in range(150)
    ]
    rows = with_edge_case_rows([*texts, "All rights reserved.\nmine\n" * 10_000])
    result = drop_template_lines(documents(spark, rows), rules, keep_first).collect()
    assert sort_rows(
        (row.doc_id, row.text, row.dropped_lines) for row in result
    ) == brute_force(rows, rules, keep_first)
    assert_passed_through(result)


def test_masks_variable_fields_and_ignores_repeats_within_one_document(spark):
    names = ["ann", "bob", "cy", "dee", "eve"]
    rows = [
        (n, f"Posted by {name} at 1{n}:30 under {name[::-1]}\n{name} says hello")
        for n, name in enumerate(names)
    ]
    docs = documents(spark, [*rows, (9, "only here again and again\n" * 9)])
    assert collect_sorted(find_recurring_templates(docs)) == [
        ("Posted by <*> at <*> <*> <*>", 5, 5, 0)
    ]
    cleaned_texts = [
        text for _, text in collect_sorted(drop_template_lines(docs), "doc_id", "text")
    ]
    assert cleaned_texts == [
        rows[0][1],
        *[f"{name} says hello" for name in names[1:]],
        "only here again and again\n" * 9,
    ]


def test_drops_boilerplate_but_keeps_lines_sharing_only_numbers_or_punctuation(spark):
    messages = [
        "disk failed",
        "invoice paid",
        "river flooded",
        "cat found",
        "train late",
        "prices rose",
    ]
    unique_lines = [
        [
            f"2025 0{n} 1{n} 4{n}7 {words}",
            f"| {n} | {n} | {words} |",
            f"INFO main {n} {n} {n} {n} {words}",
        ]
        for n, words in enumerate(messages)
    ]
    boilerplate = [
        [f"Page {n} of 9", f"Posted by {words.split()[0]} at 1{n}:30"]
        for n, words in enumerate(messages)
    ]
    docs = documents(
        spark,
        [
            (n, "\n".join(unique_lines[n] + boilerplate[n]))
            for n in range(len(messages))
        ],
    )
    cleaned_lines = [
        text.split("\n")
        for _, text in collect_sorted(drop_template_lines(docs), "doc_id", "text")
    ]
    assert cleaned_lines == [unique_lines[0] + boilerplate[0], *unique_lines[1:]]


def test_downstream_filter_does_not_resplit_long_text_per_line(spark):
    body = "\n" * 400_000 + "end"
    docs = documents(
        spark, [*[(doc_id, "Home") for doc_id in range(5)], (5, "Home\n" + body)]
    )
    assert collect_sorted(
        drop_template_lines(docs).filter("length(text) > 4"), "doc_id", "text"
    ) == [(5, body)]
