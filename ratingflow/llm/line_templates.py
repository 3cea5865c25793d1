"""Remove boilerplate such as ``Posted by <*> on <*>`` using a fixed-depth log-template tree (He et al., 2017).

Lines are tokenized on whitespace, and tokens containing a digit are masked with the wildcard. The first tree level is
the token count and the following levels are the leading tokens. At a leaf, the remaining tokens are split into a few
evenly sized fields. Lines that differ in only some of those fields share a template, with the differing fields as its
variable part. The fixed part must contain enough of the line's words, because wildcards and punctuation alone do not
identify a line's source.

Single-machine log parsers compare each line with the templates already seen at its leaf. Here each line emits all of
its candidate templates and Spark counts them. The result is therefore independent of line order and leaf size, and no
leaf has to be collected into a single task. Nodes and templates are identified by their hashes.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    explode,
    floor,
    greatest,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from ratingflow.llm.frames import with_row_key, lookup, unpack_rows
from ratingflow.sources.scratch import materialize

WILDCARD = "<*>"
_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
_TOKEN_WITHOUT_LETTER = r"(?<!\S)[^\s\p{L}]++(?!\S)"


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for grouping lines into templates and classifying templates as boilerplate.

    Attributes:
        min_documents: Minimum number of distinct documents in which a template must occur.
        leading_tokens: Number of tree levels below the token count.
        fields: Number of fields that the remaining tokens are split into.
        variable_fields: Number of fields that may vary within a template.
        min_fixed_tokens: Minimum number of tokens outside the variable fields; otherwise the whole line must match.
        min_fixed_words: Minimum number of fixed tokens that are words, i.e. contain a letter and no digit.
        min_word_share: Minimum fraction of the line's words that must be fixed.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    fields: int = 4
    variable_fields: int = 2
    min_fixed_tokens: int = 4
    min_fixed_words: int = 3
    min_word_share: float = 0.4

    def __post_init__(self) -> None:
        if (
            self.min_documents < 2
            or self.leading_tokens < 0
            or not 0 <= self.variable_fields < self.fields
        ):
            raise ValueError(
                "a template needs at least two documents and one fixed field"
            )


def drop_template_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules(), keep_first: bool = True
) -> DataFrame:
    """Remove lines matching recurring templates from ``text`` and add their zero-based indices as ``dropped_lines``.

    With ``keep_first``, a template's lines are kept in the document with the smallest ``doc_id``, so one copy of a
    heavily duplicated text is retained. Lines are delimited by ``\\n``, and blank lines are always kept. A line with
    no letters outside its numeric tokens, such as a row of figures, is compared without masking.

    Every row is returned: null text stays null, and text with all its lines removed becomes empty. Rows that share an
    id, including duplicates, count as one document, and a null id sorts last. Empty input gives empty output. Each
    text is split in one piece, so the tokens of a very long text must fit in the heap. Other columns pass through;
    an existing ``dropped_lines`` column is overwritten.
    """
    keyed_df = with_row_key(docs)
    matches_df = _match_lines_to_templates(keyed_df, rules)
    joined_df = lookup(
        matches_df.drop("fields"),
        materialize(_aggregate_recurring_templates(matches_df, rules)),
        "template",
        "lines",
    )
    is_dropped = (
        col("id") > col("first_id") if keep_first else col("first_id").isNotNull()
    )
    drops_df = (
        joined_df.filter(is_dropped)
        .groupBy("key")
        .agg(sort_array(collect_set("line_no")).alias("dropped"))
    )

    # drops_df grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting the texts.
    annotated_df = keyed_df.join(drops_df.hint("shuffle_hash"), "key", "left")
    text = col("row.text")
    dropped = col("dropped")
    cleaned_text = when(dropped.isNull(), text).otherwise(_remove_lines(text, dropped))
    return unpack_rows(
        annotated_df,
        text=cleaned_text,
        dropped_lines=coalesce(dropped, array().cast("array<int>")),
    )


def find_recurring_templates(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return each boilerplate ``template`` in a corpus as text, with its ``documents``, ``lines`` and ``first_id``.

    Input is handled as in ``drop_template_lines``: null and blank texts contribute no lines, and rows that share an id
    count as one document. Other columns are ignored. The result is empty if no template recurs.
    """
    field_hashes = [col("fields")[field] for field in range(rules.fields)]
    varies = array(
        *[F.min(field_hash) != F.max(field_hash) for field_hash in field_hashes]
    ).alias("varies")
    example = F.min(struct("key", "line_no")).alias("example")
    keyed_df = with_row_key(docs.select("doc_id", "text"))
    templates_df = _aggregate_recurring_templates(
        _match_lines_to_templates(keyed_df, rules), rules, varies, example
    ).select("*", "example.*")

    parts = [F.slice("tokens", 1, rules.leading_tokens)]
    for field in range(rules.fields):
        tokens = _field_tokens(field, rules)
        parts.append(
            when(
                col("varies")[field], array_repeat(lit(WILDCARD), size(tokens))
            ).otherwise(tokens)
        )
    examples_df = _tokenize_lines(keyed_df).join(
        materialize(templates_df), ["key", "line_no"]
    )
    return examples_df.select(
        concat_ws(" ", *parts).alias("template"), "documents", "lines", "first_id"
    ).distinct()


def _remove_lines(text: Column, dropped_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), dropped_indices
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Bind the split to a lambda variable. As a separate column, a later filter could inline it and re-run it per line.
    return transform(array(split(text, "\n")), join_remaining_lines)[0]


def _tokenize_lines(keyed_df: DataFrame) -> DataFrame:
    texts_df = keyed_df.select(
        "id", "key", col("row.text").cast("string").alias("text")
    )
    lines_df = texts_df.select(
        "id", "key", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    line = col("line")
    masked = regexp_replace(line, _TOKEN_WITH_DIGIT, WILDCARD)
    normalized = (
        when(~line.rlike("[0-9]"), line)
        .when(masked.rlike(r"\p{L}"), masked)
        .otherwise(line)
    )
    tokens = regexp_extract_all(normalized, lit(r"\S+"), 0).alias("tokens")
    only_words = (~line.rlike(f"[0-9]|{_TOKEN_WITHOUT_LETTER}")).alias("only_words")
    return lines_df.filter(line.rlike(r"\S")).select(
        "id", "key", "line_no", tokens, only_words
    )


def _field_start(field: int, token_count: Column, rules: TemplateRules) -> Column:
    remaining_count = greatest(token_count - rules.leading_tokens, lit(0)).cast("long")
    return (
        floor(remaining_count * field / rules.fields).cast("int") + rules.leading_tokens
    )


def _field_size(field: int, token_count: Column, rules: TemplateRules) -> Column:
    return _field_start(field + 1, token_count, rules) - _field_start(
        field, token_count, rules
    )


def _field_tokens(field: int, rules: TemplateRules) -> Column:
    token_count = size("tokens")
    return F.slice(
        "tokens",
        _field_start(field, token_count, rules) + 1,
        _field_size(field, token_count, rules),
    )


def _count_non_word_tokens(rules: TemplateRules) -> Column:
    """Count the non-word tokens in each field, then in the leading tokens. Null if the line contains only words."""
    leading_tokens = F.slice("tokens", 1, rules.leading_tokens)
    parts = [
        *(_field_tokens(field, rules) for field in range(rules.fields)),
        leading_tokens,
    ]
    counts = [
        regexp_count(array_join(part, " "), lit(_TOKEN_WITHOUT_LETTER))
        for part in parts
    ]
    return when(~col("only_words"), array(*counts))


def _can_wildcard_fields(
    variable_fields: tuple[int, ...], rules: TemplateRules
) -> Column:
    """Check whether enough tokens and words remain outside ``variable_fields`` to identify the line's template."""
    token_count = col("count")
    non_word_counts = [zeroifnull(col("others")[i]) for i in range(rules.fields + 1)]
    fixed_tokens = token_count - sum(
        _field_size(field, token_count, rules) for field in variable_fields
    )
    fixed_words = fixed_tokens - sum(
        count for i, count in enumerate(non_word_counts) if i not in variable_fields
    )
    min_words = greatest(
        lit(rules.min_fixed_words),
        (token_count - sum(non_word_counts)) * rules.min_word_share,
    )
    return (fixed_tokens >= rules.min_fixed_tokens) & (fixed_words >= min_words)


def _match_lines_to_templates(keyed_df: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return one row per line and candidate ``template``, pruning leaves with too few lines for a template to recur."""
    leaf = xxhash64(size("tokens"), F.slice("tokens", 1, rules.leading_tokens)).alias(
        "leaf"
    )
    field_hashes = array(
        *[F.hash(_field_tokens(field, rules)) for field in range(rules.fields)]
    ).alias("fields")
    token_count = size("tokens").alias("count")
    non_word_counts = _count_non_word_tokens(rules).alias("others")
    lines_df = materialize(
        _tokenize_lines(keyed_df).select(
            "id", "key", "line_no", token_count, non_word_counts, leaf, field_hashes
        )
    )
    leaf_counts_df = lines_df.groupBy("leaf").agg(F.count("*").alias("leaf_lines"))
    frequent_leaves_df = materialize(
        leaf_counts_df.filter(col("leaf_lines") >= rules.min_documents)
    )

    template_hashes = []
    for variant, variable_fields in enumerate(
        combinations(range(rules.fields), rules.variable_fields)
    ):
        fixed_hashes = [
            col("fields")[field]
            for field in range(rules.fields)
            if field not in variable_fields
        ]
        wildcard_hash = xxhash64("leaf", lit(variant), *fixed_hashes)
        exact_hash = xxhash64("leaf", lit(-1), "fields")
        template_hashes.append(
            when(_can_wildcard_fields(variable_fields, rules), wildcard_hash).otherwise(
                exact_hash
            )
        )
    template = explode(array_distinct(array(*template_hashes))).alias("template")
    candidates_df = materialize(
        lookup(lines_df, frequent_leaves_df, "leaf", "leaf_lines").filter(
            col("leaf_lines").isNotNull()
        )
    )
    return candidates_df.select("id", "key", "line_no", "fields", template)


def _aggregate_recurring_templates(
    matches_df: DataFrame, rules: TemplateRules, *extra_aggs: Column
) -> DataFrame:
    aggs = [
        count_distinct("id").alias("documents"),
        F.count("*").alias("lines"),
        F.min("id").alias("first_id"),
    ]
    return (
        matches_df.groupBy("template")
        .agg(*aggs, *extra_aggs)
        .filter(col("documents") >= rules.min_documents)
    )
