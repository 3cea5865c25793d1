"""Test tokenizer alignment against a reference that runs both libraries on whole texts and enumerates token pairs."""

import os
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ratingflow.llm import alignment, token_bytes
from tests.llm.corpus import documents, sort_rows, random_text, with_edge_case_rows

BYTE_LEVEL, PIECES = (
    os.path.join(os.environ["TOKENIZER_DIR"], name)
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
)

# Synthetic texts targeting cases where the tokenizers could disagree on token boundaries.
EDGE_CASE_TEXTS = [
    " ",
    "  leading and trailing  ",
    "tabs\t and \tspaces \n mixed \r\n x",
    "a sign ▁ that stands for a space",
    "special <s> </s> <unk> <0x41> <|endoftext|> tokens",
    "wide   spaces \u3000 here   and \ufeff marks",
    " " * 40 + "x" + " " * 17 + "y",
    "ends with a space ",
    "z",
]


@cache
def tokenizers():
    tokenizer_a = Tokenizer.from_file(BYTE_LEVEL)
    tokenizer_b = SentencePieceProcessor(model_file=PIECES)
    tokenizer_a.encode_special_tokens = True
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {
        chr(0x100 + index): byte
        for index, byte in enumerate(sorted(set(range(256)) - set(printable)))
    }
    a_bytes = {
        token_id: bytes(char_to_byte[char] for char in token)
        for token, token_id in tokenizer_a.get_vocab().items()
    }
    b_bytes = [
        (
            bytes([int(piece[3:5], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in enumerate(
            tokenizer_b.id_to_piece(list(range(len(tokenizer_b))))
        )
    ]
    return tokenizer_a, tokenizer_b, a_bytes, b_bytes


@cache
def align_one(text):
    """Return both token counts, the alignment groups and the token links for one text."""
    tokenizer_a, tokenizer_b, a_bytes, b_bytes = tokenizers()
    a_ids, b_ids = (
        (
            tokenizer_a.encode(" " + text, add_special_tokens=False).ids,
            tokenizer_b.encode(text),
        )
        if text
        else ([], [])
    )
    tokenizations = [a_bytes[token_id] for token_id in a_ids], [
        b_bytes[token_id] for token_id in b_ids
    ]
    if not text or any(
        b"".join(tokens) != f" {text}".encode() for tokens in tokenizations
    ):
        return 0, 0, [], []
    a_ends, b_ends = (list(accumulate(map(len, tokens))) for tokens in tokenizations)

    def format_span_ids(ids, ends, low, high):
        return ",".join(
            map(str, ids[bisect_right(ends, low) : bisect_right(ends, high)])
        )

    spans = pairwise([0, *sorted(set(a_ends) & set(b_ends))])
    groups = [
        f"{format_span_ids(a_ids, a_ends, *span)}|{format_span_ids(b_ids, b_ends, *span)}"
        for span in spans
    ]
    links = [
        (a_id, b_id)
        for a_id, (start, end) in zip(a_ids, pairwise([0, *a_ends]))
        for b_id in b_ids[bisect_right(b_ends, start) : bisect_left(b_ends, end) + 1]
    ]
    return len(a_ids), len(b_ids), groups, links


def brute_force(rows):
    """Return the expected per-document metrics and token pair counts."""
    counts = Counter(link for _, text in rows for link in align_one(text)[3])
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)

    @cache
    def compute_metrics(text):
        n_a, n_b, groups, links = align_one(text)
        n_best = sum(counts[link] == max_counts[link[1]] for link in links)
        return (
            n_a,
            n_b,
            len(groups),
            len(links),
            n_best,
            sum(counts[link] for link in links),
            ";".join(groups),
        )

    pairs = [
        (*pair, count, count == max_counts[pair[1]]) for pair, count in counts.items()
    ]
    return sort_rows(
        (doc_id, *compute_metrics(text)) for doc_id, text in rows
    ), sort_rows(pairs)


@pytest.mark.parametrize("block_bytes", [200, 2 << 20])
def test_metrics_groups_and_pairs_match_brute_force(cramped, block_bytes):
    rng = random.Random(block_bytes)
    fragments = [
        "a",
        "The",
        "é",
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        ".",
        "'s",
        "7",
        "<",
        "日",
        "🙂",
        " ",
        "—",
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(150)
    ]
    rows = with_edge_case_rows(
        [
            *(random_text(rng, 40) for _ in range(20)),
            *EDGE_CASE_TEXTS,
            *fuzz_texts,
            *["the hot text"] * 120,
        ]
    )
    result = alignment.align_tokenizers(
        documents(cramped, rows), BYTE_LEVEL, PIECES, block_bytes=block_bytes
    )

    expected_documents, expected_pairs = brute_force(rows)
    assert sort_rows(result.documents.collect()) == expected_documents
    assert sort_rows(result.pairs.collect()) == expected_pairs
    expected_map = {}
    for a_id, b_id, _, is_best in expected_pairs:
        if is_best:
            expected_map.setdefault(b_id, a_id)
    assert {
        row.b_id: row.a_id for row in result.vocabulary_map().collect()
    } == expected_map


def test_pair_counts_include_duplicate_texts(spark):
    rows = [(1, "hello"), (2, "hello"), (3, "hello hello")]
    result = alignment.align_tokenizers(documents(spark, rows), BYTE_LEVEL, PIECES)
    assert {row["count"] for row in result.pairs.collect()} == {4}
    assert all(row.count_sum == 4 * row.n_links for row in result.documents.collect())


def test_texts_without_tokens_have_zero_metrics(spark):
    invalid_utf8 = spark.range(1).select(
        lit(4).cast("long").alias("doc_id"), lit(b"a\xff").cast("string").alias("text")
    )
    docs = (
        documents(spark, [(1, None), (2, ""), (3, "▁")])
        .select("doc_id", "text")
        .union(invalid_utf8)
    )
    for block_bytes in (1, 100):
        result = alignment.align_tokenizers(
            docs, BYTE_LEVEL, PIECES, block_bytes=block_bytes
        )
        assert sort_rows(result.documents.collect()) == [
            (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in (1, 2, 3, 4)
        ]
        assert result.pairs.isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8"
    ) as file:
        with pytest.raises(ValueError, match="byte-level"):
            token_bytes.load_byte_level_tokenizer(file.read())
