"""Test BPE encoding against the tiktoken library."""

import random
from functools import partial

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from ratingflow.llm import bpe, words
from ratingflow.llm.queries import RANK_FILE, get_tokenizer_path
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    random_text,
    with_edge_case_rows,
)
from tests.support import create_df, collect_sorted

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0  　.,!'’-1éя日🙂",
    " ",
    "  ",
    "a",
    "aaa",
    "'s",
    "'ll",
    "the",
    "00",
]
FRAGMENTS += ["<|endoftext|>", "<"]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=20,
)
BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


def build_reference_encoder(vocabulary: bpe.Vocabulary):
    ranks = {
        token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist()) if token
    }
    encoding = tiktoken.Encoding(
        "own", pat_str=words.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(get_tokenizer_path(RANK_FILE))


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return build_reference_encoder(vocabulary)


def test_ids_match_tiktoken_and_round_trip(spark, vocabulary, expected_ids):
    rng = random.Random(6)
    rows = with_edge_case_rows(
        [random_text(rng, 50) for _ in range(20)] + ["=" * 20_001, "ha" * 5_000]
    )
    result = bpe.encode(documents(spark, rows), vocabulary, round_trip=True).collect()
    assert len(result) == len(rows)
    assert all(
        row.ids == expected_ids(row.text or "")
        and row.decoded == (row.text or "").encode()
        for row in result
    )
    assert_passed_through(result, "ids")


@settings(deadline=None, max_examples=150)
@given(texts=edge_case_texts)
def test_word_splitting_and_cache_eviction_preserve_ids(
    vocabulary, expected_ids, texts
):
    cache = words.WordCache(
        partial(bpe.encode_words, vocabulary=vocabulary),
        batch_bytes=60,
        remembered_bytes=60,
    )
    assert pa.concat_arrays(list(cache.encode(pa.array(texts)))).to_pylist() == list(
        map(expected_ids, texts)
    )


@settings(deadline=None, max_examples=150)
@given(texts=edge_case_texts)
@example(texts=["a  ", "b"])
def test_word_splitting_never_splits_a_regex_match(texts):
    """The vocabulary can merge any two bytes in these texts, so an incorrect split changes the token ids."""
    distinct_bytes = sorted({bytes([byte]) for byte in "".join(texts).encode()})
    pairs = [left + right for left in distinct_bytes for right in distinct_bytes]
    all_pairs_vocab = bpe.build_vocabulary(
        BYTE_VOCABULARY | {pair: rank for rank, pair in enumerate(pairs, start=256)}
    )
    cache = words.WordCache(
        partial(bpe.encode_words, vocabulary=all_pairs_vocab), batch_bytes=1 << 20
    )
    assert next(cache.encode(pa.array(texts))).to_pylist() == list(
        map(build_reference_encoder(all_pairs_vocab), texts)
    )


def test_pretokenization_matches_tiktoken_for_every_character():
    """The only merges join an exclamation mark to the next byte, revealing whether both are in one regex match."""
    probe_vocab = bpe.build_vocabulary(
        BYTE_VOCABULARY
        | {b"!" + byte: 256 + rank for byte, rank in BYTE_VOCABULARY.items()}
    )
    text = "".join(
        f"x!{chr(code_point)}"
        for code_point in [*range(0xD800), *range(0xE000, 0x34000)]
    )
    cache = words.WordCache(
        partial(bpe.encode_words, vocabulary=probe_vocab), batch_bytes=1 << 20
    )
    assert next(cache.encode(pa.array([text])))[0].as_py() == build_reference_encoder(
        probe_vocab
    )(text)


def test_merges_lowest_rank_first_then_leftmost():
    small_vocab = bpe.build_vocabulary(
        BYTE_VOCABULARY | {b"bc": 256, b"aa": 257, b"ab": 258, b"aaaa": 259}
    )
    merged = bpe.apply_merges(
        pa.array(["abc", "aaa", "aaaaaaa", "a", "ab"]), small_vocab
    ).to_pylist()
    assert merged == [[97, 256], [257, 97], [259, 257, 97], [97], [258]]


@pytest.mark.parametrize("ranks", [{b"a": 0}, BYTE_VOCABULARY | {b"abc": 256}])
def test_rejects_ranks_with_missing_bytes_or_unreachable_tokens(ranks):
    with pytest.raises(ValueError):
        bpe.build_vocabulary(ranks)


def test_decode_skips_invalid_ids(spark):
    df = create_df(
        spark,
        [(1, [104, None, -1, 999, 105]), (2, None), (3, []), (4, [195])],
        "n int, ids array<int>",
    )
    decoded = bpe.decode(df, bpe.build_vocabulary(BYTE_VOCABULARY))
    assert collect_sorted(decoded, "n", "decoded") == [
        (1, b"hi"),
        (2, b""),
        (3, b""),
        (4, b"\xc3"),
    ]
