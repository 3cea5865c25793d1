"""Test language identification against a byte-level reference PPM model with escapes and exclusion."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from ratingflow.llm import language
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    random_text,
    with_edge_case_rows,
)
from tests.support import create_df

SCHEMA = "doc_id bigint, text string, lang string"
ALPHABETS = {"aa": "aeioulmnrs", "bb": "aeiouktpzä", "cc": "aeybdgfhvé"}
NGRAM_ORDER = 3


def scored_bytes(text: str) -> bytes:
    lowercased = "".join(char.lower()[0] for char in text)
    return bytes(NGRAM_ORDER) + re.sub(rb"[^a-z\x80-\xff]+", b" ", lowercased.encode())


def count_contexts(texts: set[str]) -> dict[bytes, Counter]:
    counts = defaultdict(Counter)
    for data in map(scored_bytes, texts):
        for pos in range(NGRAM_ORDER, len(data)):
            for length in range(NGRAM_ORDER + 1):
                counts[data[pos - length : pos]][data[pos]] += 1
    return counts


def gram_bits(counts: dict[bytes, Counter], ngram: bytes) -> float:
    bits, excluded = 0.0, set()
    for start in range(NGRAM_ORDER + 1):
        byte_counts = counts.get(ngram[start:-1])
        if byte_counts:
            total = sum(
                count for byte, count in byte_counts.items() if byte not in excluded
            ) + len(byte_counts)
            if ngram[-1] in byte_counts:
                return bits + math.log2(total / byte_counts[ngram[-1]])
            bits += math.log2(total / len(byte_counts))
            excluded |= byte_counts.keys()
    return bits + math.log2(256 - len(excluded))


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(1)
    return [
        (n, random_text(rng, 60, letters), lang)
        for n in range(20)
        for lang, letters in ALPHABETS.items()
    ]


@pytest.fixture(scope="module")
def model(spark, labelled):
    invalid_rows = [(1, None, "dd"), (2, "123", "dd"), (None, "unlabelled words", None)]
    return language.fit_language_model(
        documents(spark, labelled + [labelled[0]] * 30 + invalid_rows, SCHEMA),
        NGRAM_ORDER,
    )


def test_code_lengths_match_reference_across_block_boundaries(
    spark, labelled, model, monkeypatch
):
    monkeypatch.setattr(language, "_BLOCK_BYTES", 4_001)
    rng = random.Random(2)
    rows = with_edge_case_rows(
        random_text(rng, 8, letters).title() for letters in ALPHABETS.values()
    )
    counts = {
        lang: count_contexts({text for _, text, label in labelled if label == lang})
        for lang in ALPHABETS
    }
    result = language.identify_languages(documents(spark, rows), model).collect()
    assert len(result) == len(rows)
    assert_passed_through(result, "score")
    for row in result:
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score, row.bits_per_byte) == ("und", 0, None)
            continue
        data = scored_bytes(row.text)
        ngrams = Counter(
            data[pos : pos + NGRAM_ORDER + 1] for pos in range(len(data) - NGRAM_ORDER)
        )
        bits = {
            lang: sum(n * gram_bits(counts[lang], ngram) for ngram, n in ngrams.items())
            for lang in ALPHABETS
        }
        min_bits = min(bits.values())
        assert bits[row.lang_pred] == pytest.approx(min_bits)
        assert row.bits_per_byte == pytest.approx(min_bits / ngrams.total())
        assert row.score == pytest.approx(
            1 / sum(2 ** (min_bits - lang_bits) for lang_bits in bits.values()),
            abs=1e-5,
        )


def test_identifies_unseen_texts_and_rejects_unidentifiable_ones(spark, model):
    rng = random.Random(3)
    valid_rows = [
        (n, random_text(rng, 10, letters), lang)
        for n in range(30)
        for lang, letters in ALPHABETS.items()
    ]
    invalid_rows = [
        (-1, None, "aa"),
        (-2, "42 !", "aa"),
        (-3, "совсем другой алфавит", "aa"),
    ]
    filtered_df = language.filter_identified_languages(
        documents(spark, valid_rows + invalid_rows, SCHEMA), model
    )
    result = language.identify_languages(filtered_df, model).collect()
    assert sorted((row.doc_id, row.text, row.lang_pred) for row in result) == sorted(
        valid_rows
    )


def test_filter_drops_unknown_languages_and_keeps_held_out_texts(spark, data_root):
    unknown_lang_texts = [
        "Il porto ha riaperto lunedì, tre settimane dopo che la tempesta aveva strappato due dei suoi moli.",
        "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt ut labore.",
    ]
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet")).select(
        "doc_id", "text", "lang"
    )
    unknown_lang_df = create_df(
        spark, [(-1, text, "es") for text in unknown_lang_texts], SCHEMA
    )
    held_out_df = docs.filter("doc_id % 2 = 0")
    fitted_model = language.fit_language_model(docs.filter("doc_id % 2 = 1"))
    kept_ids = [
        row.doc_id
        for row in language.filter_identified_languages(
            held_out_df.union(unknown_lang_df), fitted_model
        ).collect()
    ]
    assert -1 not in kept_ids and len(kept_ids) >= 0.99 * held_out_df.count()


def test_fit_raises_when_labels_exceed_max_languages(spark, labelled):
    with pytest.raises(ValueError, match="max_languages"):
        language.fit_language_model(documents(spark, labelled, SCHEMA), max_languages=2)


def test_sample_size_is_bounded_and_ties_break_alphabetically(spark, labelled):
    tied_df = documents(
        spark,
        [(n, text, lang) for n, text, _ in labelled for lang in ("yy", "xx")],
        SCHEMA,
    )
    small_model = language.fit_language_model(tied_df, sample_bytes=2)
    assert len(small_model.trees["xx"][-1].grams) <= max(
        len(text.encode()) for _, text, _ in labelled
    )
    assert {
        (row.lang_pred, row.score)
        for row in language.identify_languages(tied_df, small_model).collect()
    } == {("xx", 0.5)}


def test_untrained_model_rejects_only_texts_without_letters(spark):
    docs = documents(spark, [(1, "words", None), (2, "1 2", None)], SCHEMA)
    untrained_model = language.fit_language_model(docs)
    assert [
        row.lang_pred
        for row in language.identify_languages(docs, untrained_model).collect()
    ] == ["und", "und"]
    assert [
        row.doc_id
        for row in language.filter_identified_languages(docs, untrained_model).collect()
    ] == [1]
