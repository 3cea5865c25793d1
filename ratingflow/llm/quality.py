"""Heuristic quality rules (based on Rae et al., 2021), with failures stored as a bitmask per document.

Texts are scanned once: ``build_quality_metrics`` stores every metric and one bit per failed rule. A policy is just a
mask over those bits, so evaluating another policy or measuring a rule's impact never rereads the text. Everything is
implemented with Spark SQL functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    bit_and,
    col,
    concat,
    concat_ws,
    count,
    flatten,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from ratingflow.llm.frames import sanitize_text
from ratingflow.sources.scratch import materialize

# Failure condition for each rule. A rule's position is its bit index in stored metrics tables, so append new rules.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_words": "n_words > 100000",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 10 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "few_letter_words": "5 * n_letterless_words > n_words",
    "capitals": "2 * n_capitals > word_chars",
    "bullet_lines": "10 * n_bullet_lines > 9 * n_lines",
    "ellipsis_lines": "10 * n_ellipsis_lines > 3 * n_lines",
}

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NON_ALPHA_WORD_PATTERN = r" [^ \p{L}]++(?![^ ])"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLETS = ("-", "*", "•", "‣", "◦")
_WHITESPACE_CHARS = " \t\v\f\r"
_NGRAM_SIZE = 3


def rule_mask(*names: str) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(name) for name in set(names))


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - RULES.keys():
            raise ValueError(f"unknown rules: {sorted(unknown)}")

    def failures(self) -> Column:
        """Return the ``failed`` bitmask restricted to the rules this policy enforces."""
        return col("failed").bitwiseAND(lit(rule_mask(*self.rules)))


MINIMAL = Policy("v1", ("few_words", "repeated_words"))
STANDARD = Policy(
    "v2",
    (
        *MINIMAL.rules,
        "symbols",
        "few_letter_words",
        "capitals",
        "bullet_lines",
        "ellipsis_lines",
    ),
)
STRICT = Policy(
    "v3",
    (*STANDARD.rules, "many_words", "short_words", "long_words", "duplicate_lines"),
)
POLICIES = (MINIMAL, STANDARD, STRICT)


def build_quality_metrics(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Compute quality metrics over each full ``text`` and store them with ``doc_id`` and the ``failed`` bitmask.

    The result is written to a new Parquet table at ``path``, or to a scratch table by default. Words are split on
    ASCII whitespace, and blank lines are not counted. ``n_dup_lines`` counts lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by a trigram that occurs more than once.

    Null or empty text scores zero on every metric and fails only ``few_words``. Each input row produces one output
    row regardless of its ID, and empty input produces an empty table. A metric exactly at its threshold passes. Each
    text is processed within a single row, so its words and n-grams must fit in the heap. Other columns are ignored.
    """
    text, words, lines, joined_words = (
        col(name) for name in ("text", "words", "lines", "spaced")
    )
    tokenized_df = docs.select("doc_id", sanitize_text().alias("text")).select(
        "doc_id",
        regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: _trim_whitespace(line) != "").alias(
            "lines"
        ),
    )
    prepared_df = tokenized_df.withColumns(
        {"spaced": array_join(words, " "), "windows": _sorted_ngrams(words)}
    )
    metric_exprs = {
        "n_words": size(words),
        "word_chars": length(joined_words) - greatest(size(words) - 1, lit(0)),
        "n_symbols": regexp_count(joined_words, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "n_lines": size(lines),
        "n_letterless_words": regexp_count(
            concat(lit(" "), joined_words), lit(_NON_ALPHA_WORD_PATTERN)
        ),
        "n_capitals": regexp_count(joined_words, lit(r"\p{Lu}")),
        "n_bullet_lines": size(
            F.filter(
                lines, lambda line: _trim_whitespace(line).substr(1, 1).isin(*_BULLETS)
            )
        ),
        "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
    }
    measured_df = prepared_df.select(
        "doc_id",
        *[expr.cast("long").alias(name) for name, expr in metric_exprs.items()],
    )
    bits = [
        when(F.expr(condition), rule_mask(name)).otherwise(0).cast("long")
        for name, condition in RULES.items()
    ]
    metrics_df = measured_df.withColumn(
        "failed", reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    )
    if path is None:
        return materialize(metrics_df)
    metrics_df.write.parquet(path)
    return docs.sparkSession.read.schema(metrics_df.schema).parquet(path)


def apply_policy(metrics_df: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the columns ``policy`` (its version), ``kept`` and ``reasons`` (the names of its failed rules)."""
    failures = policy.failures()
    reasons = [when(failures.bitwiseAND(rule_mask(name)) != 0, name) for name in RULES]
    columns = {
        "policy": lit(policy.version),
        "kept": failures == 0,
        "reasons": array_compact(array(*reasons)),
    }
    return metrics_df.withColumns(columns)


def compute_rule_ablations(
    metrics_df: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute the impact of each rule under each policy from the counts of distinct ``failed`` bitmasks.

    Returns one row per ``policy`` and ``rule``, with whether the rule is ``enforced``, the number of documents
    ``failing`` it and the policy's ``kept_documents``. ``decided_documents`` and ``decided_words`` count the documents,
    and their words, that fail this rule but pass all other rules of the policy: the gain from disabling an enforced
    rule, or the loss from enabling a new one. ``implied_bits`` is the mask of other rules that every failing document
    also fails (null if no document fails). Empty input returns no rows.
    """
    counts_df = metrics_df.groupBy("failed").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    masks = [
        struct(lit(policy.version), lit(rule_mask(*policy.rules)).cast("long"))
        for policy in policies
    ]
    rules = [struct(lit(name), lit(rule_mask(name)).cast("long")) for name in RULES]
    exploded_df = counts_df.select("*", inline(array(*masks)).alias("policy", "mask"))
    exploded_df = exploded_df.select("*", inline(array(*rules)).alias("rule", "bit"))

    def sum_if(column: str, condition: str) -> Column:
        return F.sum(when(F.expr(condition), col(column)).otherwise(0))

    is_only_failure = "(failed & (mask | bit)) = bit"
    return exploded_df.groupBy(
        "policy", "rule", "bit", F.expr("(mask & bit) != 0").alias("enforced")
    ).agg(
        sum_if("documents", "(failed & bit) != 0").alias("failing"),
        sum_if("documents", "(failed & mask) = 0").alias("kept_documents"),
        sum_if("documents", is_only_failure).alias("decided_documents"),
        sum_if("words", is_only_failure).alias("decided_words"),
        bit_and(F.expr("if((failed & bit) != 0, failed ^ bit, null)")).alias(
            "implied_bits"
        ),
    )


def _trim_whitespace(line: Column) -> Column:
    return trim(line, lit(_WHITESPACE_CHARS))


def _ends_in_ellipsis(line: Column) -> Column:
    return _trim_whitespace(line).endswith("...") | _trim_whitespace(line).endswith("…")


def _sorted_ngrams(words: Column) -> Column:
    """Return sorted ``word word word position`` strings. Words contain no spaces, so equal n-grams are adjacent."""

    def format_ngram(start: Column) -> Column:
        return concat_ws(
            " ",
            *[words[start + offset] for offset in range(_NGRAM_SIZE)],
            start.cast("string"),
        )

    starts = sequence(lit(0), size(words) - _NGRAM_SIZE)
    return when(size(words) > _NGRAM_SIZE, sort_array(transform(starts, format_ngram)))


def _count_repeated_words(ngrams: Column) -> Column:
    def equals_previous(index: Column) -> Column:
        current, previous = (
            substring_index(ngrams[i], " ", _NGRAM_SIZE) for i in (index, index - 1)
        )
        return current == previous

    def get_positions(index: Column) -> Column:
        starts = [
            substring_index(ngrams[i], " ", -1).cast("int") for i in (index, index - 1)
        ]
        return array(
            *[start + offset for start in starts for offset in range(_NGRAM_SIZE)]
        )

    matches = F.filter(sequence(lit(1), size(ngrams) - 1), equals_previous)
    return when(ngrams.isNull(), 0).otherwise(
        size(array_distinct(flatten(transform(matches, get_positions))))
    )
