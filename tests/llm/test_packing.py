"""Test document chunking against the tokenizers library, and bin completion against exhaustive search."""

import random
from collections import defaultdict
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratingflow.llm import packing
from ratingflow.llm.bin_completion import best_fit_decreasing, pack_by_bin_completion
from ratingflow.llm.queries import TOKENIZER_FILE, get_tokenizer_path
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    sort_rows,
    random_text,
    with_edge_case_rows,
)
from tests.llm.test_bpe import edge_case_texts


def fewest_bins(sizes: list[int], capacity: int) -> int:
    """Return the optimal bin count by computing the minimum (bin count, last bin load) for every subset of items."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(sizes)):
        candidates = [
            (best[subset ^ 1 << item], size)
            for item, size in enumerate(sizes)
            if subset >> item & 1
        ]
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for (n, load), size in candidates
            )
        )
    return best[-1][0]


def expected_pieces(
    rows: list[tuple], tokenizer_path: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            chunks.append(
                (doc_id, chunk_index, start, end - start, ids[start:end].tobytes())
            )
    return sort_rows(chunks)


def validate_and_count_sequences(packed_rows: list, capacity: int) -> int:
    """Assert that every sequence is contiguous and within capacity, and return the number of sequences."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        *offsets, total = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and total <= capacity
    return len(sequences)


def assert_valid_packing(
    bins: list[list[int]], sizes: list[int], capacity: int
) -> None:
    assert sorted(chain.from_iterable(bins)) == sorted(sizes)
    assert all(0 < sum(bin_items) <= capacity for bin_items in bins)


def test_complete_search_is_optimal_and_often_beats_best_fit():
    rng, num_improved = random.Random(8), 0
    for _ in range(500):
        capacity = rng.choice([10, 21, 100])
        sizes = [
            rng.randint(capacity // 5, rng.choice([capacity // 2] * 4 + [capacity]))
            for _ in range(9)
        ]
        bins = pack_by_bin_completion(sizes, capacity, steps=10**9)
        assert_valid_packing(bins, sizes, capacity)
        assert len(bins) == fewest_bins(sizes, capacity)
        num_improved += len(bins) < len(best_fit_decreasing(sizes, capacity))
    assert num_improved >= 10


@settings(deadline=None)
@given(st.lists(st.integers(10, 45), max_size=80), st.integers(0, 400))
def test_step_limited_search_is_valid_and_no_worse_than_best_fit(sizes, steps):
    bins = pack_by_bin_completion(sizes, 100, steps)
    assert_valid_packing(bins, sizes, 100)
    assert len(bins) <= len(best_fit_decreasing(sizes, 100))


@pytest.fixture(scope="module")
def encoders():
    path = get_tokenizer_path(TOKENIZER_FILE)
    return packing._build_encoder(
        Path(path).read_text(encoding="utf-8"), by_words=True
    ), Tokenizer.from_file(path)


@settings(deadline=None, max_examples=150)
@given(texts=edge_case_texts)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encode_by_word, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        pa.concat_arrays(list(encode_by_word(pa.array(texts)))).to_pylist() == expected
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_splits_only_long_documents_with_remainder_in_first_chunk(spark, name):
    rng = random.Random(9)
    rows = with_edge_case_rows(
        [random_text(rng, num_words) for num_words in range(1, 40)]
        + [" a" * n for n in (62, 63, 64, 127, 128)]
    )
    chunks_df = packing.tokenize_and_chunk(
        documents(spark, rows), get_tokenizer_path(name), capacity=64
    )
    assert sort_rows(chunks_df.collect()) == expected_pieces(
        rows, get_tokenizer_path(name), 64
    )


def test_grouped_packing_beats_best_fit_and_leaves_invalid_lengths_unassigned(spark):
    lengths = [4, 4, 3, 3, 3, 3] * 20 + [10] * 8
    rows = [(i % 7 or None, length) for i, length in enumerate([*lengths, None, 0, 11])]
    chunks_df = documents(spark, rows, "doc_id bigint, length int")
    result = packing.pack_pieces(chunks_df, capacity=10, group_pieces=40).collect()
    assert sort_rows(row[:2] for row in result) == sort_rows(rows)
    assert {row.length for row in result if row.sequence_id is None} == {None, 0, 11}
    assert (
        validate_and_count_sequences(
            [row for row in result if row.offset is not None], 10
        )
        == 48
        < len(best_fit_decreasing(lengths, 10))
    )
    assert_passed_through(result)
    assert sort_rows(
        packing.pack_pieces(chunks_df.repartition(5), 10, 40).collect()
    ) == sort_rows(result)


def test_assemble_sequences_concatenates_chunks_in_offset_order(spark):
    rows = [
        (7, 0, 1, 2, b"bbbbcccc"),
        (8, 0, 0, 1, b"aaaa"),
        (9, 1, 0, 1, b"dddd"),
        (6, None, None, 9, b""),
    ]
    packed_df = documents(
        spark,
        rows,
        "doc_id long, sequence_id long, offset long, length long, tokens binary",
    )
    sequences = packing.assemble_sequences(
        packed_df.withColumn("ids", packed_df.tokens)
    ).collect()
    assert sort_rows(sequences) == [
        (0, b"aaaabbbbcccc", [8, 7], [1, 2]),
        (1, b"dddd", [9], [1]),
    ]
