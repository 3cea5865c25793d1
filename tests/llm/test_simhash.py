"""Test SimHash connected components against an all-pairs fingerprint comparison."""

import random
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from ratingflow.llm import frames, simhash
from ratingflow.llm.components import LINK_SCHEMA, find_component_roots, union_sets
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    sort_rows,
    random_text,
    with_edge_case_rows,
)
from tests.support import create_df, collect_sorted


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_connected_components(nodes, links) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_links := [(a, b) for a, b in links if labels[a] != labels[b]]:
        for a, b in unmerged_links:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_near_duplicate_pairs(fingerprints, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force(rows: list[tuple]) -> list[tuple]:
    """Return each row's document ID, its unsigned fingerprint and the smallest ID in its component."""
    hashed_rows = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in hashed_rows}
    roots = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )
    component_ids = {}
    for doc_id, fingerprint in sorted(row for row in hashed_rows if row[0] is not None):
        component_ids.setdefault(roots[fingerprint], doc_id)
    return sort_rows(
        (doc_id, fingerprint, component_ids.get(roots[fingerprint]))
        for doc_id, fingerprint in hashed_rows
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    texts = [random_text(rng, 40) for _ in range(20)]
    mutated_words = random_text(rng, 400).split()
    for _ in range(40):
        mutated_words[rng.randrange(400)] = random_text(rng, 1)
        texts.append(" ".join(mutated_words))
    return with_edge_case_rows(
        [*texts, *[texts[3]] * 30, texts[4].replace("a", "A").replace(" ", " \t")]
    )


def test_components_match_brute_force(spark, rows):
    result = simhash.find_near_duplicates(documents(spark, rows)).collect()
    expected = brute_force(rows)
    assert (
        sort_rows(
            (doc_id, fingerprint % 2**64, component_id)
            for doc_id, fingerprint, component_id in result
        )
        == expected
    )
    assert len({row[2] for row in expected}) + 10 < len({row[1] for row in expected})


def test_drop_near_duplicates_keeps_one_row_per_component(spark, rows):
    result = simhash.drop_near_duplicates(documents(spark, rows)).collect()
    expected = brute_force(rows)
    fingerprints = {fingerprint for _, fingerprint, _ in expected}
    roots = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )
    representatives = {
        (roots[fingerprint], component_id) for _, fingerprint, component_id in expected
    }
    assert sort_rows(
        (roots[reference_simhash(row.text)], row.doc_id) for row in result
    ) == sort_rows(representatives)
    assert all(row[:2] in rows for row in result)
    assert_passed_through(result)


@settings(deadline=None, max_examples=300)
@given(st.sets(st.integers(0, 63), max_size=6), st.integers(0, 2), st.integers(1, 3))
def test_every_near_duplicate_pair_shares_a_key_with_a_chain_within_budget(
    bits, slack, key_segments
):
    diff_mask = sum(1 << bit for bit in bits)
    tables = simhash.build_ring_tables(len(bits) + slack, key_segments)
    chains = [
        chain
        for key, chains in tables.items()
        if not key & diff_mask
        for chain in chains
    ]
    assert any(
        all((diff_mask & mask).bit_count() <= budget for mask, budget in chain)
        for chain in chains
    )


@pytest.mark.parametrize(
    ("distance", "tile_rows", "key_segments"),
    [(4, 16, None), (4, 4_096, 2), (3, 40, 3)],
)
def test_tiling_and_longer_keys_preserve_components(
    spark, distance, tile_rows, key_segments
):
    rng = random.Random(12)
    centres = [rng.getrandbits(64) for _ in range(3)]
    noisy_values = (
        rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(range(0, 64, 2), 4))
        for _ in range(150)
    )
    values = {value - 2**63 for value in noisy_values}
    fingerprints_df = create_df(
        spark, [(value,) for value in values], "fingerprint long"
    )
    links = simhash.find_near_duplicate_links(
        fingerprints_df, distance, tile_rows, key_segments
    ).collect()
    assert reference_connected_components(
        values, links
    ) == reference_connected_components(
        values, find_near_duplicate_pairs(values, distance)
    )


def cluster(size: int, flipped: int, bits=range(64)) -> np.ndarray:
    """Generate distinct fingerprints that each differ from a fixed centre in ``flipped`` of the given bits."""
    rng, members = random.Random(flipped), set()
    while len(members) < size:
        members.add(
            0x9E3779B97F4A7C15 ^ sum(1 << bit for bit in rng.sample(bits, flipped))
        )
    return np.sort(np.array(list(members), np.uint64).view(np.int64))


def verify_links_and_count_comparisons(
    spark, values: np.ndarray, tile_rows: int
) -> int:
    """Assert that the links yield the same components as brute force and return the number of pairs compared."""
    counter, (actual, expected) = spark.sparkContext.accumulator(0), np.tile(
        np.arange(len(values)), (2, 1)
    )
    fingerprints_df = create_df(spark, zip(values.tolist()), "fingerprint long")
    links = simhash.find_near_duplicate_links(
        fingerprints_df, 4, tile_rows, comparisons=counter
    ).toArrow()
    union_sets(
        actual,
        *(np.searchsorted(values, column.to_numpy()) for column in links.columns),
    )
    for start in range(0, len(values), 500):
        left, right = np.nonzero(
            np.bitwise_count(
                (values[start : start + 500, None] ^ values).view(np.uint64)
            )
            <= 4
        )
        union_sets(expected, left + start, right)
    assert actual.tolist() == expected.tolist()
    return counter.value


def with_sparse_halo(size: int) -> np.ndarray:
    core_size = size // 5
    return np.sort(
        np.concatenate(
            [
                cluster(core_size, 3),
                cluster(2 * core_size, 6),
                cluster(2 * core_size, 8, range(20, 64)),
            ]
        )
    )


@pytest.mark.parametrize(
    "members",
    [partial(cluster, flipped=4), with_sparse_halo],
    ids=["dense", "with a halo"],
)
def test_doubling_cluster_size_at_most_triples_comparisons_and_preserves_components(
    spark, members
):
    with ThreadPoolExecutor(2) as pool:
        small_count, large_count = pool.map(
            lambda size: verify_links_and_count_comparisons(spark, members(size), 512),
            (15_000, 30_000),
        )
    assert large_count <= 3 * small_count


def test_oversized_bucket_of_near_duplicates_forms_one_component(spark):
    verify_links_and_count_comparisons(spark, np.arange(16), 2)


def test_finds_roots_of_path_and_star_graphs_across_multiple_tasks(spark):
    nodes = random.Random(13).sample(range(-500, 500), 120)
    links = [
        *zip(nodes[:30], nodes[1:30]),
        *[(nodes[30], node) for node in nodes[31:110]],
        (nodes[111], nodes[112]),
    ]
    roots = find_component_roots(
        create_df(spark, [(max(link), min(link)) for link in links], LINK_SCHEMA),
        task_links=30,
    )
    assert collect_sorted(roots) == sorted(
        pair
        for pair in reference_connected_components(nodes, links).items()
        if pair[0] != pair[1]
    )


def test_lookup_joins_hot_and_cold_keys_without_partition_skew(spark, monkeypatch):
    monkeypatch.setattr(frames, "_HOT_KEYS", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = create_df(
        session, [(n, n if n < 4 else 9) for n in range(800)], "n long, key long"
    )
    lookup_df = create_df(session, [(9, 796), (1, 1), (2, 1)], "key long, weight long")
    result = (
        frames.lookup(skewed_df, lookup_df, "key", "weight")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert [row.weight for row in sorted(result)] == [None, 1, 1, None] + [796] * 796
    assert np.bincount([row.task for row in result]).max() < 200


def test_component_id_prefers_max_bigint_over_null_id(spark):
    max_id = 2**63 - 1
    rows = [
        (None, "one two"),
        (max_id, "One two"),
        (None, "ONE TWO"),
        (None, "something else"),
    ]
    components_df = simhash.find_near_duplicates(documents(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert sort_rows(components_df.collect()) == [
        (None, None),
        (None, max_id),
        (None, max_id),
        (max_id, max_id),
    ]
    deduplicated_df = simhash.drop_near_duplicates(documents(spark, rows)).select(
        "doc_id", "text"
    )
    assert sort_rows(deduplicated_df.collect()) == [rows[3], rows[1]]
