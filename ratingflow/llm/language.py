"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; Teahan, 2000).

Each language has a byte-level context tree. A text is assigned to the language whose tree encodes it in the fewest
bits, using escape method C and exclusions. Statistics are not updated during scoring.

A text in an unknown language still has a best-matching tree, but needs more bits than texts in that tree's language.
The code length threshold used to reject such texts is estimated by cross-validation on the training data.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    floor,
    log2,
    octet_length,
    shiftrightunsigned,
    when,
    xxhash64,
)

from ratingflow.llm.arrays import (
    sliding_uint64,
    flatten_bytes,
    offsets_to_segment_ids,
    split_by_byte_size,
)
from ratingflow.llm.frames import packed, unpack_rows, sanitize_text
from ratingflow.sources.scratch import materialize

UNDETERMINED_LANG = "und"

_BANDS_PER_DOUBLING = 64
_BLOCK_BYTES = 1 << 21
# Code lengths are summed in fixed point with this resolution, so results do not depend on batching.
_BIT_UNIT = 2.0**-24
_NUM_FOLDS = 4
_USUAL_SHARE, _KEPT_SHARE = 0.9, 0.995
_NUM_STD_DEVS = 4
_SPACE_BYTE = ord(" ")
_LETTERS_ONLY_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE_BYTE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class ContextLevel:
    """Statistics for all contexts of one length. Each n-gram packs a context and its next byte into one integer.

    ``escape_bits`` is the cost of escaping from a context, minus the bits saved by excluding its bytes from the
    next shorter context.
    """

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class CodeLengthThreshold(NamedTuple):
    """Maximum code length accepted for an ``n``-byte text in a language: ``rate * n + allowance * sqrt(n)`` bits."""

    rate: float
    allowance: float


@dataclass(frozen=True)
class LanguageModel:
    """Per-language context trees (one level per context length from 0 to ``order``) and code length thresholds."""

    order: int
    trees: dict[str, list[ContextLevel]]
    limits: dict[str, CodeLengthThreshold]


def fit_language_model(
    labelled: DataFrame,
    order: int = 3,
    sample_bytes: int = 16 << 20,
    margin: float = 0.35,
    max_languages: int = 1_000,
) -> LanguageModel:
    """Fit a context tree and a ``CodeLengthThreshold`` on ``text`` for each value of ``lang``.

    The threshold's rate is ``1 + margin`` times the 90th percentile of held-out bits per byte. Its allowance, which
    matters for short texts, covers random variation and 99.5% of held-out texts. A language with only one text
    defaults to 8 bits per byte.

    Training uses a hash-based sample of deduplicated, untruncated texts. The ``sample_bytes`` budget is split evenly
    across languages, and each may exceed its share by one text or about 1%. This also bounds the model size.
    Rows with no label or no letters are ignored, and empty input returns a model with no languages. Exceeding
    ``max_languages`` labels raises ``ValueError``, because the model is shipped to every task and each additional
    language reduces the per-language sample.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be between 0 and 6")
    sample_by_lang = _sample_training_texts(
        labelled, sample_bytes, max_languages
    ).groupBy("lang")
    schema = "lang string, grams array<long>, counts array<long>, rate double, allowance double"
    lang_stats = (
        sample_by_lang.applyInArrow(lambda texts: _learn(texts, order, margin), schema)
        .toArrow()
        .sort_by("lang")
    )
    trees, thresholds = {}, {}
    for language, ngrams, counts, rate, allowance in zip(*lang_stats.columns):
        trees[language.as_py()] = _build_context_tree(
            ngrams.values.to_numpy(), counts.values.to_numpy(), order
        )
        thresholds[language.as_py()] = CodeLengthThreshold(
            rate.as_py(), allowance.as_py()
        )
    return LanguageModel(order, trees, thresholds)


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its posterior probability) and ``bits_per_byte``, based only on ``text``.

    The full text is scored after lowercasing and collapsing each run of ASCII non-letters to one space. If the text
    is null or has no letters, or the model has no languages, the result is ``und`` with score 0 and null
    ``bits_per_byte``. Ties go to the language that sorts first. Rows are scored independently, so duplicates get
    identical results and empty input produces empty output. A very long text needs about 20 times its size in memory.
    The three output columns are overwritten if present; other columns pass through.
    """
    predictions_df = packed(docs_df, verdict=_predict_language(model)).select(
        "row", "verdict.*"
    )
    return unpack_rows(predictions_df, "lang_pred", "score", "bits_per_byte")


def filter_identified_languages(
    docs_df: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Return the rows, unchanged, whose text is confidently identified as one of the model's languages.

    A text is rejected if it has no letters, if no language reaches ``min_score``, or if it exceeds the best language's
    code length threshold, as is typical of unknown languages. If the model has no languages, only the first rule
    applies.
    """
    if not model.trees:
        return docs_df.filter(_has_letter())
    prediction = _predict_language(model)
    return docs_df.filter(
        (prediction["score"] >= min_score) & prediction["is_familiar"]
    )


def _has_letter() -> Column:
    return col("text").cast("string").rlike(r"\p{L}")


def _sample_training_texts(
    labelled: DataFrame, sample_bytes: int, max_languages: int
) -> DataFrame:
    """Sample each language's lowest-hash texts, using log-scale hash bands to find the cutoff at any corpus size."""
    text_hash = shiftrightunsigned(xxhash64("text"), 1)
    valid_df = labelled.filter(col("lang").isNotNull() & _has_letter()).select(
        col("lang").cast("string"),
        "text",
        floor(log2(text_hash + 1.0) * _BANDS_PER_DOUBLING).alias("band"),
    )
    deduped_df = valid_df.select(
        "lang", "band", text_hash, octet_length("text").alias("size")
    ).distinct()
    band_sizes_df = materialize(
        deduped_df.groupBy("lang", "band").agg(F.sum("size").alias("size"))
    )
    num_languages = band_sizes_df.select("lang").distinct().count()
    if num_languages > max_languages:
        raise ValueError(
            f"lang has {num_languages} different values; raise max_languages to learn over {max_languages}"
        )
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("lang").orderBy("band")
    ) - col("size")
    cutoffs_df = (
        band_sizes_df.withColumn("earlier_bytes", preceding_bytes)
        .filter(col("earlier_bytes") * num_languages < sample_bytes)
        .groupBy("lang")
        .agg(F.max("band").alias("last_band"))
    )
    sample_df = valid_df.join(broadcast(cutoffs_df), "lang").filter("band <= last_band")
    return sample_df.select("lang", sanitize_text().alias("text")).distinct()


def _low_bytes_mask(count: int) -> int:
    return (1 << 8 * count) - 1


def _iter_ngram_blocks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded-size blocks of n-grams, one n-gram per normalized byte, with each text's offsets in the block."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    data = _LETTERS_ONLY_TABLE[data]
    is_repeated_space = np.zeros(len(data) + 1, bool)
    is_repeated_space[1:-1] = (data[1:] == _SPACE_BYTE) & (data[:-1] == _SPACE_BYTE)
    is_repeated_space[offsets] = False
    offsets = offsets - np.searchsorted(np.flatnonzero(is_repeated_space), offsets)
    padded = np.concatenate([np.zeros(7, np.uint8), data[~is_repeated_space[:-1]]])
    for start in range(0, offsets[-1], _BLOCK_BYTES):
        end = min(start + _BLOCK_BYTES, offsets[-1])
        ngrams = sliding_uint64(padded[start : end + 7])[: end - start].astype(
            np.int64
        ) & _low_bytes_mask(order + 1)
        # Zero out the bytes before each text's start so that contexts never cross text boundaries.
        for depth in range(order):
            positions = offsets[:-1] + depth
            ngrams[
                positions[(positions >= start) & (positions < end)] - start
            ] &= _low_bytes_mask(depth + 1)
        yield ngrams, np.clip(offsets, start, end) - start


def _learn(sample: pa.Table, order: int, margin: float) -> pa.Table:
    """Compute the n-gram counts and cross-validated code length threshold for one language."""
    texts = sample["text"].combine_chunks().sort()
    folds = [texts[fold::_NUM_FOLDS] for fold in range(min(_NUM_FOLDS, len(texts)))]
    fold_counts = [_count_ngrams(fold, order) for fold in folds]
    threshold = CodeLengthThreshold(8.0, 0.0)
    if len(folds) > 1:
        train_counts = (
            np.hstack(fold_counts[:fold] + fold_counts[fold + 1 :])
            for fold in range(len(folds))
        )
        held_out_stats = [
            _compute_code_length_stats(fold, _build_context_tree(*counts, order), order)
            for fold, counts in zip(folds, train_counts)
        ]
        threshold = _fit_threshold(*np.hstack(held_out_stats), margin)
    ngrams, counts = np.hstack(fold_counts)
    ngrams, ngram_ids = np.unique(ngrams, return_inverse=True)
    columns = [
        sample["lang"][:1],
        [ngrams],
        [np.bincount(ngram_ids, counts).astype(np.int64)],
        *zip(threshold),
    ]
    return pa.table(
        columns, names=["lang", "grams", "counts", *CodeLengthThreshold._fields]
    )


def _count_ngrams(texts: pa.Array, order: int) -> np.ndarray:
    return np.hstack(
        [
            np.unique(ngrams, return_counts=True)
            for ngrams, _ in _iter_ngram_blocks(texts, order)
        ]
    )


def _compute_code_length_stats(
    texts: pa.Array, tree: list[ContextLevel], order: int
) -> np.ndarray:
    """Return the count, sum and sum of squares of each text's per-byte code lengths, as a ``(3, len(texts))`` array."""
    stats = np.zeros((3, len(texts)))
    for ngrams, offsets in _iter_ngram_blocks(texts, order):
        encoded = pa.array(ngrams).dictionary_encode()
        bits = _code_lengths(tree, encoded.dictionary.to_numpy())[
            encoded.indices.to_numpy()
        ]
        stats += [
            np.bincount(offsets_to_segment_ids(offsets), bits**power, len(texts))
            for power in range(3)
        ]
    return stats


def _fit_threshold(
    lengths: np.ndarray, bits: np.ndarray, sum_squares: np.ndarray, margin: float
) -> CodeLengthThreshold:
    rate = (1 + margin) * np.quantile(bits / lengths, _USUAL_SHARE, method="lower")
    per_byte_std = np.sqrt(
        max(sum_squares.sum() / lengths.sum() - (bits.sum() / lengths.sum()) ** 2, 0)
    )
    # Round the quantile down so that a single mislabelled text cannot determine the threshold.
    excess = np.quantile(
        (bits - rate * lengths) / np.sqrt(lengths), _KEPT_SHARE, method="lower"
    )
    return CodeLengthThreshold(
        float(rate), float(max(excess, _NUM_STD_DEVS * per_byte_std))
    )


def _build_context_tree(
    max_order_ngrams: np.ndarray, max_order_counts: np.ndarray, order: int
) -> list[ContextLevel]:
    levels: list[ContextLevel] = []
    for length in range(order + 1):
        ngrams, ngram_ids = np.unique(
            max_order_ngrams & _low_bytes_mask(length + 1), return_inverse=True
        )
        counts = np.bincount(ngram_ids, max_order_counts)
        contexts, context_ids, escape_counts = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        context_totals = np.bincount(context_ids, counts) + escape_counts
        # Any byte seen after a context is also seen after its parent, so exclusion just renormalizes the other bytes.
        excluded_prob = np.bincount(
            context_ids, np.exp2(-_code_lengths(levels, ngrams))
        )
        escape_bits = np.log2(context_totals / escape_counts) + np.log2(
            1 - excluded_prob
        )
        levels.append(
            ContextLevel(
                ngrams,
                np.log2(context_totals[context_ids] / counts),
                contexts,
                escape_bits,
            )
        )
    return levels


def _lookup_sorted(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == query_keys


def _code_lengths(tree: list[ContextLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte, backing off to shorter contexts until it is found."""
    bits = np.zeros(len(ngrams))
    unresolved = np.arange(len(ngrams))
    for length, level in reversed(list(enumerate(tree))):
        suffixes = ngrams[unresolved] & _low_bytes_mask(length + 1)
        indices, found = _lookup_sorted(level.grams, suffixes)
        bits[unresolved[found]] += level.gram_bits[indices[found]]
        unresolved = unresolved[~found]
        indices, found = _lookup_sorted(level.contexts, suffixes[~found] >> 8)
        bits[unresolved[found]] += level.escape_bits[indices[found]]
    bits[unresolved] += 8
    return bits


def _classify(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    fixed_point_bits = np.zeros((len(texts), max(len(model.trees), 1)), np.int64)
    lengths = np.zeros(len(texts), np.int64)
    for ngrams, offsets in _iter_ngram_blocks(texts, model.order):
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        ngram_ids = encoded.indices.to_numpy().astype(np.intp)
        text_indices = np.flatnonzero(np.diff(offsets))
        lengths += np.diff(offsets)
        for lang_index, tree in enumerate(model.trees.values()):
            costs = np.rint(_code_lengths(tree, unique_ngrams) / _BIT_UNIT).astype(
                np.int64
            )
            fixed_point_bits[text_indices, lang_index] += np.add.reduceat(
                costs[ngram_ids], offsets[text_indices]
            )

    bits = fixed_point_bits * _BIT_UNIT
    min_bits = bits.min(axis=1)
    is_undetermined = (lengths == 0) | (not model.trees)
    labels = pa.array([*model.trees, UNDETERMINED_LANG]).take(
        np.where(is_undetermined, len(model.trees), bits.argmin(axis=1))
    )
    scores = np.where(
        is_undetermined, 0.0, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
    )
    bits_per_byte = pa.array(min_bits / np.maximum(lengths, 1), mask=is_undetermined)
    rate, allowance = np.array(list(model.limits.values()) or [(0, 0)])[
        bits.argmin(axis=1)
    ].T
    columns = [
        labels,
        scores,
        bits_per_byte,
        ~is_undetermined & (min_bits <= rate * lengths + allowance * np.sqrt(lengths)),
    ]
    return pa.StructArray.from_arrays(
        columns, ["lang_pred", "score", "bits_per_byte", "is_familiar"]
    )


def _predict_language(model: LanguageModel) -> Column:
    @arrow_udf(
        "lang_pred string, score double, bits_per_byte double, is_familiar boolean"
    )
    def classify_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                _classify(texts, model)
                for texts in split_by_byte_size(batch, _BLOCK_BYTES)
            )

    return classify_batches(when(_has_letter(), sanitize_text()).otherwise(""))
