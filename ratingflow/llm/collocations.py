"""Phrase collocation extraction by set-oriented mining (SETM; Houtsma and Swami, 1995).

Occurrences of the frequent phrases of a given length are stored as a relation sorted by piece (a delimited text
segment) and position. A self merge join on the same piece and adjacent position generates candidates one word longer.
These are grouped and counted, and a semi-join with the frequent groups produces the next relation.

A relation has one row per word in the corpus, so it is stored in blocks covering a few megabytes of text, with phrases
encoded as integer ids. A piece never spans blocks, which keeps the merge join local. Each block pre-aggregates its
candidate counts before shuffling them to their hash buckets, so even the most frequent phrase adds only one row per
block to its bucket. Buckets respond to each block with the frequent subset of that block's candidates, so no
vocabulary is broadcast.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    array_prepend,
    call_function,
    coalesce,
    col,
    concat,
    element_at,
    inline,
    lit,
    size,
    stack,
    struct,
    transform,
)

from ratingflow.llm.anchors import hash_uint64
from ratingflow.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    offsets_to_segment_ids,
    split_by_byte_size,
)
from ratingflow.llm.frames import compute_num_groups, text_bytes
from ratingflow.llm.parcels import (
    PAYLOAD_SCHEMA,
    ShuffleRouter,
    ddl_to_arrow_schema,
    make_block_id,
    serialize_table,
    union_with_schema,
    thaw,
    deserialize_tables,
)
from ratingflow.operators.joins import balanced_lookup, skew_aware_lookups
from ratingflow.operators.ordering import add_running_totals
from ratingflow.sources.scratch import IterationCheckpoint, materialize

UNDETERMINED_LANG = "und"
# Phrases never span these delimiters.
PIECE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"
# Scores are Dice coefficients scaled to integer millionths.
SCORE_SCALE = 1_000_000

_IS_PIECE_DELIMITER = np.isin(np.arange(256), list(PIECE_DELIMITERS))
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(PIECE_DELIMITERS + WORD_DELIMITERS))
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_BYTES_PER_WORD = 8
_BLOCK_BUCKET_MODULUS = 1_000_000_007
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_RELATION_SCHEMA = "block long, size long, occurrences binary"
_WORDS = f"{_RELATION_SCHEMA}, candidates binary, totals array<struct<lang: binary, n: long>>"
# Each row is a frequent phrase or a response payload. Single words set `word`; longer phrases set `prefix` and `suffix`.
_COUNTS_SCHEMA = f"{PAYLOAD_SCHEMA}, phrase long, count long, lang binary, word binary, prefix long, suffix long"


@dataclass(frozen=True)
class PhraseRules:
    """Thresholds that determine which phrases qualify as collocations.

    Attributes:
        min_count: Minimum number of occurrences of a phrase within its language.
        max_words: Maximum phrase length in words.
        nested_percent: A phrase is nested if one longer phrase accounts for at least this percent of its occurrences.
    """

    min_count: int = 30
    max_words: int = 4
    nested_percent: int = 80

    def __post_init__(self) -> None:
        if self.min_count < 1 or self.max_words < 2:
            raise ValueError("a phrase needs at least two words and one occurrence")


def mine_phrases(
    docs: DataFrame,
    rules: PhraseRules = PhraseRules(),
    block_bytes: int = 8 << 20,
    fan_out: int = 256,
) -> DataFrame:
    """Find all frequent phrases of two or more words per ``lang``, counted over the full ``text`` of every row.

    ASCII letters are lowercased, and text is split into pieces on ``PIECE_DELIMITERS``, then into words on
    ``WORD_DELIMITERS``. Returns ``lang``, ``phrase`` (space-separated), its occurrence count ``a`` (overlaps included),
    the language's word count ``n``, ``is_nested``, and for the phrase's lowest-scoring split the counts ``l`` and ``r``
    of both parts with the exact ``score``, ``floor(2000000 * a / (l + r))``. Ties go to the first split.

    ``block_bytes`` and ``fan_out`` control task size and do not affect the result. A text longer than ``block_bytes``
    gets its own block and needs about 20 times its size in memory. Null text is treated as empty and a null language
    as ``und``. Rows are not deduplicated, and empty input gives empty output. Other columns, ids included, are ignored.
    """
    checkpoint = IterationCheckpoint()
    rows_per_bucket = max(1, block_bytes // _BYTES_PER_WORD)
    lang = coalesce(col("lang").cast("string"), lit(UNDETERMINED_LANG)).cast("binary")
    texts = docs.select(lang.alias("lang"), text_bytes().alias("text"))
    relation = checkpoint.advance(
        texts.mapInArrow(
            lambda batches: _build_word_blocks(batches, block_bytes), _WORDS
        )
    )
    lang_totals = materialize(
        relation.select(inline("totals")).groupBy("lang").agg(F.sum("n").alias("n"))
    )

    levels: list[DataFrame] = []
    for num_words in range(1, rules.max_words + 1):
        num_buckets = compute_num_groups(
            docs, relation.agg(F.sum("size")).first()[0] or 0, rows_per_bucket
        )
        router = ShuffleRouter(num_buckets, fan_out, rising=("block", "code", "prefix"))
        with _eager_shuffle_cleanup(docs.sparkSession):
            counts = materialize(_count_candidates(relation, router, rules.min_count))
            if num_words < rules.max_words:
                relation = checkpoint.advance(
                    _filter_frequent(
                        relation, counts.filter(col("phrase").isNull()), router
                    )
                )
        frequent = counts.filter(col("phrase").isNotNull())
        levels.append(
            materialize(
                _decode_phrases(frequent, levels[-1])
                if levels
                else _decode_words(frequent, lang_totals)
            )
        )

    next_levels = [*levels[2:], levels[-1].limit(0)]
    return reduce(
        DataFrame.union,
        [
            _score_phrases(*pair, rules.nested_percent)
            for pair in zip(levels[1:], next_levels)
        ],
    )


def top_collocations(phrases: DataFrame, limit: int = 2_000) -> DataFrame:
    """Return the top ``limit`` non-nested phrases per language, with a 1-based ``rank``.

    Phrases are ordered by descending score, then descending occurrence count, then ascending UTF-8 bytes.
    """
    non_nested = phrases.filter(~col("is_nested")).withColumns(
        {"weaker": -col("score"), "rarer": -col("a")}
    )
    ranked = add_running_totals(
        non_nested, ["lang"], ["weaker", "rarer", "phrase"], rank=lit(1)
    )
    return ranked.filter(col("rank") <= limit).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete a write's shuffle files on completion instead of at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _count_candidates(
    relation: DataFrame, router: ShuffleRouter, min_count: int
) -> DataFrame:
    """Count candidates and return the frequent ones with new phrase ids, plus response payloads for their blocks."""

    def route_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_struct_array():
                if "candidates" in batch.column_names:
                    candidates = thaw(block["candidates"])
                else:
                    candidates = _merge_join(thaw(block["occurrences"]))[1]
                routing_columns = {
                    "bucket": (
                        _hash_keys(candidates.drop_columns("count")) % router.buckets
                    ).astype(np.int64),
                    "block": pa.repeat(block["block"], len(candidates)),
                    "code": np.arange(len(candidates), dtype=np.int32),
                }
                bucketed = pa.table(
                    {
                        **dict(zip(candidates.column_names, candidates.columns)),
                        **routing_columns,
                    }
                )
                yield from router.send(bucketed, block["address"].as_py()).to_batches()

    def count_bucket(payloads: pa.Table) -> pa.Table:
        bucket = payloads["address"][0].as_py()
        candidates = deserialize_tables(payloads["parcel"])
        keys = candidates.column_names[:2]
        totals = candidates.group_by(keys, use_threads=False).aggregate(
            [("count", "sum")]
        )
        frequent = totals.filter(
            pc.greater_equal(totals["count_sum"], min_count)
        ).rename_columns({"count_sum": "count"})
        frequent = frequent.append_column(
            "phrase", pa.array(np.arange(len(frequent)) * router.buckets + bucket)
        )
        matched = candidates.select([*keys, "block", "code"]).join(
            frequent, keys, join_type="inner", use_threads=False
        )
        responses = matched.select(["block", "code", "phrase"])
        responses = responses.append_column(
            "bucket",
            pa.array(_bucket_for_block(responses["block"].to_numpy(), router.buckets)),
        )
        return union_with_schema(schema, frequent, router.send(responses, bucket))

    schema = ddl_to_arrow_schema(_COUNTS_SCHEMA)
    source_col = "candidates" if "candidates" in relation.columns else "occurrences"
    payloads = (
        _with_address(relation, router)
        .select("block", "address", source_col)
        .mapInArrow(route_candidates, PAYLOAD_SCHEMA)
    )
    return router.deliver(payloads).applyInArrow(count_bucket, _COUNTS_SCHEMA)


def _filter_frequent(
    relation: DataFrame, responses: DataFrame, router: ShuffleRouter
) -> DataFrame:
    """Semi-join candidate occurrences with the frequent candidates, replacing block-local codes with phrase ids."""

    def filter_blocks(blocks: pa.Table, payloads: pa.Table) -> pa.Table:
        if len(payloads) == 0:
            return schema.empty_table()
        frequent = deserialize_tables(payloads["parcel"])
        filtered_blocks = []
        for block_id, serialized in zip(blocks["block"], blocks["occurrences"]):
            occurrences = (
                thaw(serialized) if is_word_level else _merge_join(thaw(serialized))[0]
            )
            block_phrases = frequent.filter(pc.equal(frequent["block"], block_id))
            phrase_ids = block_phrases["phrase"].take(
                pc.index_in(occurrences["code"], block_phrases["code"])
            )
            rows = (
                occurrences.drop_columns("code")
                .append_column("phrase", phrase_ids)
                .drop_null()
            )
            if len(rows):
                filtered_blocks.append(
                    {
                        "block": block_id,
                        "size": len(rows),
                        "occurrences": serialize_table(rows, "piece", "position"),
                    }
                )
        return pa.Table.from_pylist(filtered_blocks, schema)

    schema = ddl_to_arrow_schema(_RELATION_SCHEMA)
    is_word_level = "candidates" in relation.columns
    grouped_blocks = router.meet(
        _with_address(relation, router).select("block", "address", "occurrences")
    )
    return grouped_blocks.cogroup(
        router.deliver(responses.select("origin", "address", "parcel"))
    ).applyInArrow(filter_blocks, _RELATION_SCHEMA)


def _bucket_for_block(
    block_id: Column | np.ndarray, num_buckets: int
) -> Column | np.ndarray:
    """Return the bucket that receives a block's responses. Blocks from the same task are assigned round-robin."""
    return block_id % _BLOCK_BUCKET_MODULUS % num_buckets


def _with_address(relation: DataFrame, router: ShuffleRouter) -> DataFrame:
    return relation.withColumn(
        "address", _bucket_for_block(col("block"), router.buckets)
    )


def _build_word_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    block_counter = count()
    for batch in batches:
        row_offset = 0
        for texts in split_by_byte_size(batch["text"], block_bytes):
            occurrences, candidates = _split_into_words(
                texts, batch["lang"].slice(row_offset, len(texts))
            )
            row_offset += len(texts)
            if len(occurrences):
                lang_totals = candidates.group_by("lang", use_threads=False).aggregate(
                    [("count", "sum")]
                )
                block = {
                    "block": make_block_id(next(block_counter)),
                    "size": len(occurrences),
                    "occurrences": serialize_table(occurrences, "piece", "position"),
                    "candidates": serialize_table(candidates),
                    "totals": lang_totals.rename_columns(
                        {"count_sum": "n"}
                    ).to_pylist(),
                }
                yield pa.RecordBatch.from_pylist([block])


def _split_into_words(texts: pa.Array, langs: pa.Array) -> tuple[pa.Table, pa.Table]:
    """Return word occurrences (``piece``, ``position``, ``code``) and the distinct word counts indexed by ``code``."""
    data, offsets = flatten_bytes(texts)
    data = np.insert(data, offsets, PIECE_DELIMITERS[0])
    is_in_word = _IS_WORD_BYTE[data]
    starts, ends = (np.flatnonzero(np.diff(is_in_word)) + 1).reshape(-1, 2).T
    words = to_binary_array(
        _LOWERCASE_TABLE[data[is_in_word]], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    langs = langs.dictionary_encode()
    text_indices = offsets_to_segment_ids(
        np.searchsorted(starts, offsets + np.arange(len(offsets)))
    )
    lang_indices, word_indices, codes, counts = _count_pairs(
        langs.indices.to_numpy()[text_indices], words.indices.to_numpy()
    )
    piece_ids = np.searchsorted(
        np.flatnonzero(_IS_PIECE_DELIMITER[data]), starts
    ).astype(np.int32)
    return (
        pa.table(
            {
                "piece": piece_ids,
                "position": np.arange(len(starts), dtype=np.int32),
                "code": codes,
            }
        ),
        pa.table(
            {
                "lang": langs.dictionary.take(lang_indices),
                "word": words.dictionary.take(word_indices),
                "count": counts,
            }
        ),
    )


def _merge_join(relation: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return occurrences of the phrases one word longer and the distinct phrase counts indexed by their ``code``.

    This is a self-join on a sorted relation, so each row can only match the next row.
    """
    piece_ids, positions, phrase_ids = (
        column.to_numpy() for column in relation.columns
    )
    left_rows = np.flatnonzero(
        (piece_ids[1:] == piece_ids[:-1]) & (positions[1:] == positions[:-1] + 1)
    )
    unique_ids, inverse = np.unique(phrase_ids, return_inverse=True)
    prefix_indices, suffix_indices, codes, counts = _count_pairs(
        inverse[left_rows], inverse[left_rows + 1]
    )
    return (
        pa.table(
            {
                "piece": piece_ids[left_rows],
                "position": positions[left_rows],
                "code": codes,
            }
        ),
        pa.table(
            {
                "prefix": unique_ids[prefix_indices],
                "suffix": unique_ids[suffix_indices],
                "count": counts,
            }
        ),
    )


def _count_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return both elements of the sorted distinct pairs, each input pair's index among them, and their counts."""
    pairs, inverse, counts = np.unique(
        first.astype(np.int64) << 32 | second, return_inverse=True, return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, inverse.astype(np.int32), counts


def _hash_keys(keys: pa.Table) -> np.ndarray:
    hashes = np.zeros(len(keys), np.uint64)
    for column in keys.columns:
        values = column.to_numpy()
        if values.dtype == object:
            values = np.fromiter(
                map(xxhash.xxh64_intdigest, values), np.uint64, len(values)
            )
        hashes = hash_uint64(hashes ^ values.astype(np.uint64))
    return hashes


def _decode_words(frequent: DataFrame, lang_totals: DataFrame) -> DataFrame:
    """Build the first level. Levels hold each phrase's text, prefix counts (``heads``) and suffix counts (``tails``)."""
    words = balanced_lookup(frequent, lang_totals, ["lang"])
    decoded = words.select(
        "phrase", "lang", "n", "word", "word", array("count"), array("count")
    )
    return decoded.toDF("phrase", "lang", "n", "text", "last_word", "heads", "tails")


def _decode_phrases(frequent: DataFrame, previous_level: DataFrame) -> DataFrame:
    phrases = skew_aware_lookups(
        frequent.select("phrase", "count", "prefix", "suffix"),
        "inner",
        prefix=previous_level.select(
            col("phrase").alias("prefix"), "lang", "n", "text", "heads"
        ),
        suffix=previous_level.select(
            col("phrase").alias("suffix"), "last_word", "tails"
        ),
    )
    return phrases.withColumns(
        {
            "text": concat("text", lit(b" "), "last_word"),
            "heads": array_append("heads", col("count")),
            "tails": array_prepend("tails", col("count")),
        }
    )


def _score_phrases(
    level: DataFrame, next_level: DataFrame, nested_percent: int
) -> DataFrame:
    """Score each phrase by its lowest-scoring split and flag nested phrases.

    Checking only the next level is enough: a phrase inside a much longer phrase occurs at least as often inside one
    that is a single word longer.
    """

    def to_decimal(value: Column) -> Column:
        return value.cast("decimal(20, 0)")

    def score_split(left_count: Column, split_idx: Column) -> Column:
        right_count = col("tails")[split_idx + 1]
        score = call_function(
            "div",
            to_decimal(col("count")) * (2 * SCORE_SCALE),
            to_decimal(left_count) + right_count,
        )
        return struct(
            score.alias("score"),
            split_idx.alias("place"),
            left_count.alias("l"),
            right_count.alias("r"),
        )

    subphrases = stack(
        lit(2), "prefix", element_at("heads", -2), "suffix", element_at("tails", 2)
    )
    is_nested = (
        to_decimal(col("count")) * 100 >= to_decimal(col("part_count")) * nested_percent
    )
    nested = (
        next_level.select("count", subphrases.alias("phrase", "part_count"))
        .filter(is_nested)
        .select("phrase")
        .distinct()
    )
    min_score_split = array_min(
        transform(F.slice("heads", 1, size("heads") - 1), score_split)
    )
    flagged = level.join(
        nested.withColumn("is_nested", lit(True)), "phrase", "left"
    ).fillna({"is_nested": False})
    return flagged.withColumn("cut", min_score_split).select(
        col("lang").cast("string"),
        col("text").cast("string").alias("phrase"),
        col("count").alias("a"),
        "cut.l",
        "cut.r",
        "n",
        "cut.score",
        "is_nested",
    )
