"""Near-duplicate document detection using SimHash (Charikar, 2002) with pigeonring filtering (Qin and Xiao, 2018).

Each fingerprint is split into a ring of m segments. If two fingerprints differ in at most d bits, the ring has a
starting point from which every chain of n consecutive segments differs in at most n * d / m bits. Such a chain begins
with equal segments, which serve as the shuffle key. Within a bucket, a pair is pruned as soon as a longer chain
exceeds its distance threshold, and the full Hamming distance is computed only for the remaining pairs.

Pages generated from one template skew a bucket with many similar fingerprints. Since only connected components are
needed, fingerprints already known to be connected are never compared. An oversized bucket is first linked within
tiles, and the links from all tiles are contracted. If only a few fingerprints remain outside its largest component,
just those are replicated to all of its tiles. Otherwise, the bucket is split again using the pigeonhole principle, on
the bits in which its members differ.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    arrow_udf,
    bit_and,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from ratingflow.llm.arrays import offsets_to_segment_ids, find_run_offsets
from ratingflow.llm.components import (
    LINK_SCHEMA,
    find_component_roots,
    build_star_links,
    union_sets,
)
from ratingflow.llm.frames import (
    compute_num_groups,
    id_nulls_last,
    with_row_key,
    lookup,
    packed,
    text_bytes,
    unpack_rows,
)
from ratingflow.session import get_shuffle_partitions
from ratingflow.sources.scratch import materialize

_FINGERPRINT_BITS = 64
_BIT_MASKS = (np.int64(1) << np.arange(_FINGERPRINT_BITS)).tolist()
_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1
# Shuffling a row costs about as much as this many comparisons.
_COMPARISONS_PER_ROW = 64
_MAX_KEY_SEGMENTS = 5
_ROWS_PER_TASK = 1 << 17
_LINK_BATCH_SIZE = 1 << 20
# Limit the neighbors compared per row in early passes, since the links found can eliminate most later comparisons.
_INITIAL_NEIGHBOR_COUNTS = (16, 64, 256)
# Trial tiles of an oversized bucket stop after those passes, or once a pass leaves over this fraction of components.
_SHRINK_RATIO_THRESHOLD = 0.9


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a binary text column as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the XXH64 hash
    of more than half of the shingles, counting duplicates. A text with fewer than ``shingle_words`` words forms a
    single shingle, and a text with no words hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64()
        )

    return simhash(text)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 1_024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the document's connected component.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. Fingerprints are deduplicated
    before the search, and buckets larger than ``tile_rows`` are treated as oversized; neither step loses any links.
    Very long texts are hashed in full, using about 12 times their size in memory.

    Texts that are null or contain no words share the fingerprint zero. Every row is returned, including duplicates,
    and is linked by its text alone. Rows with a null id are linked as usual but never supply the ``component_id``, so
    it is null for a component containing only such rows. Empty input gives an empty result. Other columns are ignored.
    """
    keyed_df = packed(
        docs.select("doc_id", "text"),
        id=id_nulls_last(),
        key=monotonically_increasing_id(),
    )
    fingerprints = _compute_fingerprints(keyed_df, shingle_words)
    labeled_df = lookup(
        fingerprints,
        _fingerprint_components(fingerprints, max_distance, tile_rows),
        "fingerprint",
        "copies",
    )
    return labeled_df.select(
        "doc_id",
        "fingerprint",
        expr("if(first.lacks_id, null, first.id)").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 1_024,
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` component, breaking ties by text hash.

    Texts that are null or contain no words therefore collapse to a single row, as do duplicate rows. Null ids sort
    last. Empty input gives an empty result, and all columns pass through unchanged.
    """
    keyed_df = with_row_key(docs)
    representatives = _fingerprint_components(
        _compute_fingerprints(keyed_df, shingle_words), max_distance, tile_rows
    ).filter("is_first")
    # The keys grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    return unpack_rows(
        keyed_df.join(
            representatives.select("first.key").hint("shuffle_hash"), "key", "left_semi"
        )
    )


def find_near_duplicate_links(
    fingerprints: DataFrame,
    max_distance: int,
    tile_rows: int = 1_024,
    key_segments: int | None = None,
    comparisons: Accumulator | None = None,
) -> DataFrame:
    """Return links (``node``, ``parent``) between distinct fingerprints, with the same components as all near pairs.

    A higher ``key_segments`` gives more keys per fingerprint but smaller buckets. The default minimizes the estimated
    cost for the row count; the value does not affect the components. ``comparisons`` counts the pairs compared.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS // 2:
        raise ValueError(
            f"max_distance must be between 0 and {_FINGERPRINT_BITS // 2 - 1}"
        )
    num_fingerprints = fingerprints.count()
    tables = build_ring_tables(
        max_distance,
        key_segments or _choose_key_segments(num_fingerprints, max_distance),
    )
    masks = np.array(list(tables), np.uint64).view(np.int64).tolist()
    keys = array(*[col("fingerprint").bitwiseAND(lit(mask)) for mask in masks])
    entries = fingerprints.select(
        "fingerprint", posexplode(keys).alias("table", "bits")
    ).select(
        "fingerprint",
        "table",
        xxhash64("table", "bits").alias("bucket"),
        col("fingerprint").alias("root"),
    )
    return _NearDuplicateSearch(
        list(tables.values()), max_distance, tile_rows, comparisons
    ).links(entries, num_fingerprints)


@dataclass(frozen=True)
class _NearDuplicateSearch:
    """Links hash table entries, each with a ``fingerprint``, ``table``, ``bucket`` and already connected ``root``."""

    chains: list[list[list[tuple[int, int]]]]
    max_distance: int
    tile_rows: int
    comparisons: Accumulator | None

    def links(self, entries: DataFrame, table_rows: int) -> DataFrame:
        """Return links connecting all near pairs that share a bucket. ``table_rows`` bounds the entries per table."""
        known_links: list[DataFrame] = []
        num_tiles = ceil(col("size") / self.tile_rows)
        assigned_tile = pmod(xxhash64("fingerprint", "bucket"), num_tiles)
        while True:
            oversized_buckets = materialize(
                entries.groupBy("bucket")
                .agg(count("*").alias("size"))
                .filter(num_tiles > 1)
            )
            if oversized_buckets.isEmpty():
                return reduce(
                    DataFrame.union,
                    known_links,
                    self._link_tiles(entries, lit(0), table_rows),
                )
            sized_entries = materialize(
                lookup(entries, oversized_buckets, "bucket", "size")
            )
            trial_links = self._link_tiles(
                sized_entries,
                assigned_tile,
                table_rows,
                is_trial=col("size").isNotNull(),
            )
            roots = find_component_roots(
                reduce(DataFrame.union, known_links, trial_links)
            )
            members = self._still_apart(
                sized_entries.filter(num_tiles > 1).drop("size"), roots
            )

            all_within_distance = bit_count("varying") <= self.max_distance
            has_few_outliers = 4 * col("outsiders") <= self.tile_rows
            should_replicate = ~all_within_distance & has_few_outliers
            should_split = ~all_within_distance & ~has_few_outliers
            replication_rows, table_rows = members.agg(
                count_if(should_replicate), count_if(should_split)
            ).first()
            is_outlier = col("root") != col("main")
            link_to_main = greatest("root", "main"), least("root", "main")
            known_links = [
                roots,
                members.filter(all_within_distance & is_outlier).select(*link_to_main),
            ]
            if replication_rows:
                target_tiles = when(
                    is_outlier, sequence(lit(0), num_tiles - 1)
                ).otherwise(array(assigned_tile))
                known_links.append(
                    self._link_tiles(
                        members.filter(should_replicate),
                        explode(target_tiles),
                        replication_rows,
                    )
                )
            if not table_rows:
                return reduce(DataFrame.union, known_links)
            entries = self._cut_again(members.filter(should_split))

    def _link_tiles(
        self,
        entries: DataFrame,
        tile: Column,
        table_rows: int,
        is_trial: Column | bool = False,
    ) -> DataFrame:
        num_groups = compute_num_groups(entries, table_rows, _ROWS_PER_TASK)
        cells = entries.withColumn("tile", tile).withColumn(
            "cell", xxhash64("bucket", "tile")
        )
        extra_cols = lit(is_trial).alias("is_trial"), pmod(
            "cell", lit(num_groups)
        ).alias("group")
        cells = cells.select("fingerprint", "root", "table", "cell", *extra_cols)
        partitioned_df = cells.repartition(
            max(num_groups, get_shuffle_partitions(entries.sparkSession)),
            "table",
            "group",
        )
        chains = self.chains
        max_distance = self.max_distance
        comparisons = self.comparisons
        return partitioned_df.groupBy("table", "group").applyInArrow(
            lambda group: _link_group(
                group, chains[group["table"][0].as_py()], max_distance, comparisons
            ),
            LINK_SCHEMA,
        )

    def _still_apart(self, entries: DataFrame, roots: DataFrame) -> DataFrame:
        """Return the entries of buckets that still contain multiple components, joined with bucket statistics.

        These are the bucket's ``size``, the root of its largest component (``main``), the number of entries outside
        that component (``outsiders``), the bits that differ (``varying``), and those bits split into ``masks``.
        """
        relabeled_df = entries.drop("root").join(
            roots.toDF("fingerprint", "root"), "fingerprint", "left"
        )
        members = materialize(
            relabeled_df.withColumn("root", coalesce("root", "fingerprint"))
        )
        component_stats = members.groupBy("bucket", "root").agg(
            count("*").alias("rows"),
            bit_or("fingerprint").alias("any"),
            bit_and("fingerprint").alias("all"),
        )
        bucket_stats = component_stats.groupBy("bucket").agg(
            F.sum("rows").alias("size"),
            max_by("root", struct("rows", "root")).alias("main"),
            (F.sum("rows") - F.max("rows")).alias("outsiders"),
            bit_or("any").bitwiseXOR(bit_and("all")).alias("varying"),
        )
        unresolved_buckets = materialize(
            bucket_stats.filter("outsiders > 0").withColumn(
                "masks", self._dealt(col("varying"))
            )
        )
        return materialize(
            lookup(members, unresolved_buckets, "bucket", "size").filter(
                col("size").isNotNull()
            )
        )

    def _dealt(self, bits: Column) -> Column:
        """Distribute the set bits round-robin over ``max_distance + 1`` masks, so any near pair matches on one."""
        num_masks = self.max_distance + 1
        set_bits = array_remove(
            array(*[bits.bitwiseAND(lit(bit)) for bit in _BIT_MASKS]), 0
        )

        def build_mask(mask_idx: Column) -> Column:
            mask_bits = F.filter(set_bits, lambda _, i: i % num_masks == mask_idx)
            return aggregate(
                mask_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
            )

        return transform(lit(list(range(num_masks))), build_mask)

    def _cut_again(self, members: DataFrame) -> DataFrame:
        exploded_df = members.withColumn("mask", explode("masks"))
        bucket = xxhash64("bucket", "mask", col("fingerprint").bitwiseAND(col("mask")))
        return exploded_df.select(
            "fingerprint", "table", bucket.alias("bucket"), "root"
        )


def build_ring_tables(
    max_distance: int, key_segments: int
) -> dict[int, list[list[tuple[int, int]]]]:
    """Map each key mask to the chains whose first equal segments can be the segments of that mask.

    A chain is a list of (mask, distance threshold) pairs, one per prefix, from two segments up to all but one.
    """
    num_segments = max_distance + key_segments
    segment_masks = [
        high - low
        for low, high in pairwise(
            1 << _FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1)
        )
    ]
    thresholds = [
        length * max_distance // num_segments for length in range(1, num_segments + 1)
    ]
    tables = defaultdict(list)
    for start in range(num_segments):
        ring = segment_masks[start:] + segment_masks[:start]
        for key_positions in combinations(range(num_segments), key_segments):
            min_distances = accumulate(
                position not in key_positions for position in range(key_positions[-1])
            )
            if all(
                distance <= threshold
                for distance, threshold in zip(min_distances, thresholds)
            ):
                tables[sum(ring[position] for position in key_positions)].append(
                    list(zip(accumulate(ring), thresholds))[1:-1]
                )
    return dict(tables)


def _choose_key_segments(num_fingerprints: int, max_distance: int) -> int:
    def estimate_cost(key_segments: int) -> float:
        expected_bucket_size = num_fingerprints / 2 ** (
            _FINGERPRINT_BITS * key_segments / (max_distance + key_segments)
        )
        return math.comb(max_distance + key_segments, key_segments) * (
            _COMPARISONS_PER_ROW + expected_bucket_size
        )

    return min(range(1, _MAX_KEY_SEGMENTS + 1), key=estimate_cost)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for batch_start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[batch_start : batch_start + _SHINGLE_BATCH_SIZE].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _compute_fingerprints(df: DataFrame, shingle_words: int) -> DataFrame:
    text = text_bytes("row.text")
    is_id_null = isnull("row.doc_id").alias("lacks_id")
    identity = struct("id", is_id_null, xxhash64(text).alias("text_hash"), "key").alias(
        "identity"
    )
    texts = df.select("row.doc_id", identity, text.alias("text"))
    return materialize(
        texts.withColumn("fingerprint", fingerprint(col("text"), shingle_words)).drop(
            "text"
        )
    )


def _fingerprint_components(
    df: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return each distinct fingerprint's ``copies``, its component's ``first`` row, and whether it owns that row."""
    aggs = [count("*").alias("copies"), F.min("identity").alias("own_first")]
    distinct_df = materialize(df.groupBy("fingerprint").agg(*aggs))
    roots = find_component_roots(
        find_near_duplicate_links(distinct_df, max_distance, tile_rows)
    ).toDF("fingerprint", "root")
    members = materialize(
        distinct_df.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    components = members.groupBy("root").agg(
        count("*").alias("size"), F.min("own_first").alias("first")
    )
    labeled_df = lookup(
        members, materialize(components.filter("size > 1")), "root", "size"
    )
    first_row = coalesce("first", "own_first")
    is_first = (first_row == col("own_first")).alias("is_first")
    return materialize(
        labeled_df.select("fingerprint", "copies", first_row.alias("first"), is_first)
    )


def _candidates(
    cell_ids: np.ndarray, roots: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs in the same cell with different roots, one diagonal at a time. The rows must be sorted."""
    cell_offsets = find_run_offsets(cell_ids)
    component_offsets = find_run_offsets(cell_ids, roots)
    left = np.arange(len(cell_ids))
    right = component_offsets[1:][offsets_to_segment_ids(component_offsets)]
    ends = cell_offsets[1:][offsets_to_segment_ids(cell_offsets)]
    while (has_neighbor := right < ends).any():
        left = left[has_neighbor]
        right = right[has_neighbor]
        ends = ends[has_neighbor]
        yield left, right
        right = right + 1


def _filter_within_distance(
    diff_bits: np.ndarray, chain: list[tuple[int, int]], max_distance: int
) -> np.ndarray:
    candidate_idx = np.arange(len(diff_bits))
    for mask, threshold in chain:
        candidate_idx = candidate_idx[
            np.bitwise_count(diff_bits[candidate_idx] & np.uint64(mask)) <= threshold
        ]
    return candidate_idx[np.bitwise_count(diff_bits[candidate_idx]) <= max_distance]


def _link_group(
    group: pa.Table,
    chains: list[list[tuple[int, int]]],
    max_distance: int,
    comparisons: Accumulator | None,
) -> pa.Table:
    nodes, inverse_idx = np.unique(
        [group["fingerprint"].to_numpy(), group["root"].to_numpy()], return_inverse=True
    )
    node_idx, known_root_idx = inverse_idx.reshape(2, -1)
    roots = np.arange(len(nodes))
    cell_ids = group["cell"].to_numpy()
    is_trial = group["is_trial"].to_numpy()
    union_sets(roots, node_idx, known_root_idx)
    for max_neighbors in (*_INITIAL_NEIGHBOR_COUNTS, len(group)):
        order = np.lexsort((node_idx, roots[node_idx], cell_ids))
        node_idx = node_idx[order]
        cell_ids = cell_ids[order]
        is_trial = is_trial[order]
        bits = nodes[node_idx].view(np.uint64)
        cell_offsets = find_run_offsets(cell_ids)
        component_counts = _distinct_counts(roots[node_idx], cell_offsets)
        pending_links = [np.empty((2, 0), np.int64)]
        num_pending = 0
        for left, right in islice(
            _candidates(cell_ids, roots[node_idx]), max_neighbors
        ):
            if comparisons is not None:
                comparisons.add(len(left))
            diff_bits = bits[left] ^ bits[right]
            for chain in chains:
                matches = _filter_within_distance(diff_bits, chain, max_distance)
                pending_links.append(
                    node_idx[np.stack([left[matches], right[matches]])]
                )
                num_pending += len(matches)
            if num_pending > _LINK_BATCH_SIZE:
                union_sets(roots, *np.hstack(pending_links))
                pending_links, num_pending = pending_links[:1], 0
        union_sets(roots, *np.hstack(pending_links))
        has_shrunk = (
            _distinct_counts(roots[node_idx], cell_offsets)
            <= _SHRINK_RATIO_THRESHOLD * component_counts
        )
        continue_trial = has_shrunk[offsets_to_segment_ids(cell_offsets)] & (
            max_neighbors < _INITIAL_NEIGHBOR_COUNTS[-1]
        )
        is_active = (np.diff(cell_offsets) > max_neighbors + 1)[
            offsets_to_segment_ids(cell_offsets)
        ] & (continue_trial | ~is_trial)
        node_idx = node_idx[is_active]
        cell_ids = cell_ids[is_active]
        is_trial = is_trial[is_active]
    return build_star_links(nodes, roots)


def _distinct_counts(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(
        offsets_to_segment_ids(offsets).astype(np.int64) << 32 | values
    )
    return np.diff(np.searchsorted(find_run_offsets(sorted_keys), offsets))
