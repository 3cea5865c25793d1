"""Joins and aggregations that shuffle large tables as compressed bundles of rows.

A rating takes several times more bytes as an individual row than in sorted, compressed columns. Rows with the same
target partition are therefore shuffled together as a bundle: one binary value in Parquet format. Tables smaller than
``spark.ratingflow.bulkyBytes`` do not justify the Python worker overhead, and use native joins and aggregations that
return the same rows.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ratingflow.session import get_partitions_for_size

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUNDLE_THRESHOLD_SETTING = "spark.ratingflow.bulkyBytes"
_DEFAULT_BUNDLE_THRESHOLD_BYTES = 4 * 2**20
_SOURCE_BYTES_PER_TASK = 8 * 2**20
_BUFFERED_BYTES = 48 * 2**20
_SAMPLE_ROWS = 8_192
_UNKNOWN_SIZE_BYTES = 2**63 - 1
_BATCH_ROWS, _BATCH_ROWS_WITH_LISTS = 65_536, 512

_BUNDLE_SUPPORTED_TYPES = (
    BooleanType(),
    IntegerType(),
    LongType(),
    FloatType(),
    DoubleType(),
    StringType(),
    TimestampType(),
)

_DICTIONARY_ENCODING = "RLE_DICTIONARY"
_CANDIDATE_ENCODINGS = (
    {},
    dict.fromkeys(
        ["INT32", "INT64", "FLOAT", "DOUBLE", "BYTE_ARRAY"], _DICTIONARY_ENCODING
    ),
    dict.fromkeys(["INT32", "INT64", "FLOAT", "DOUBLE"], "BYTE_STREAM_SPLIT")
    | {"BYTE_ARRAY": "DELTA_BYTE_ARRAY"},
    {"INT64": "DELTA_BINARY_PACKED", "BYTE_ARRAY": "DELTA_LENGTH_BYTE_ARRAY"},
)

Batches = Iterator[pa.RecordBatch]
# The decoded bundles of one partition, tagged with and ordered by the index of their source table.
TaggedTables = Iterator[tuple[int, pa.Table]]


def _estimate_source_bytes(*dfs: DataFrame) -> int:
    """Sum the sizes of the distinct leaf relations, since Spark estimates a join as the product of its sides."""
    leaf_seqs = [df._jdf.queryExecution().optimizedPlan().collectLeaves() for df in dfs]
    leaves = [
        leaf_seq.apply(i) for leaf_seq in leaf_seqs for i in range(leaf_seq.size())
    ]
    sizes = {
        leaf.semanticHash(): int(str(leaf.stats().sizeInBytes())) for leaf in leaves
    }
    return sum(size for size in sizes.values() if size < _UNKNOWN_SIZE_BYTES)


def _is_supported_type(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return len(set(kind.names)) == len(kind) and all(
            _is_supported_type(field.dataType) for field in kind
        )
    if isinstance(kind, MapType):
        return _is_supported_type(kind.keyType) and _is_supported_type(kind.valueType)
    return (
        _is_supported_type(kind.elementType)
        if isinstance(kind, ArrayType)
        else kind in _BUNDLE_SUPPORTED_TYPES
    )


def should_bundle(*dfs: DataFrame) -> bool:
    """Return whether the DataFrames support bundling and their combined source size reaches the threshold."""
    if any(df.isStreaming or not _is_supported_type(df.schema) for df in dfs):
        return False
    threshold = dfs[0].sparkSession.conf.get(
        BUNDLE_THRESHOLD_SETTING, str(_DEFAULT_BUNDLE_THRESHOLD_BYTES)
    )
    return _estimate_source_bytes(*dfs) >= int(threshold)


def should_bundle_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether the sides are worth bundling and share only the join keys, with equal string or integer types."""
    shared_cols = set(rows.columns) & set(table.columns)
    joinable_cols = {
        name
        for name, dtype in set(rows.dtypes) & set(table.dtypes)
        if dtype in ("int", "bigint", "string")
    }
    return shared_cols == joinable_cols == set(keys) and should_bundle(rows, table)


def _coalesce_batches(chunks: Iterable[pa.Table]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += chunk.get_total_buffer_size()
        if buffered_bytes >= _BUFFERED_BYTES:
            combined = pa.concat_tables(buffer).combine_chunks()
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_tables(buffer).combine_chunks()


def _find_run_offsets(rows: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the row count."""
    is_start = np.zeros(rows.num_rows + 1, bool)
    is_start[0] = True
    for key in keys:
        is_start[pc.run_end_encode(rows[key].combine_chunks()).run_ends.to_numpy()] = (
            True
        )
    return np.flatnonzero(is_start)


def _ascending_sort_keys(names: Iterable[str]) -> list[tuple[str, str]]:
    return [(name, "ascending") for name in names]


def _sort_by_task(rows: pa.Table, key: str) -> pa.Table:
    """Sort rows by task, then by ``key`` to improve compression. Strings are sorted by their first eight bytes only."""
    values = rows[key].combine_chunks()
    if pa.types.is_string(values.type) or pa.types.is_large_string(values.type):
        prefixes = pc.binary_slice(
            pc.ascii_rpad(values.fill_null(""), 8).cast(pa.binary()), 0, 8
        ).cast(pa.binary(8))
        indices = np.argsort(prefixes.view(pa.uint64()).to_numpy().byteswap())
    else:
        indices = np.argsort(values.to_numpy(zero_copy_only=False), stable=True)
    task_ids = rows["bundle_task"].to_numpy()[indices]
    return rows.take(
        indices[
            np.argsort(task_ids.astype(np.min_scalar_type(task_ids.max())), stable=True)
        ]
    )


def _serialize_bundle(rows: pa.Table, encodings: dict[str, str]) -> bytes:
    sink = pa.BufferOutputStream()
    non_dictionary = {
        path: name for path, name in encodings.items() if name != _DICTIONARY_ENCODING
    }
    options = {
        "use_dictionary": list(encodings.keys() - non_dictionary.keys()),
        "column_encoding": non_dictionary,
    }
    pq.write_table(
        rows,
        sink,
        compression="zstd",
        write_statistics=False,
        store_schema=False,
        **options,
    )
    return sink.getvalue().to_pybytes()


def _open_bundle(bundle: bytes | pa.Buffer) -> pq.ParquetFile:
    return pq.ParquetFile(pa.BufferReader(bundle))


def _choose_encodings(sample: pa.Table) -> dict[str, str]:
    """Pick the smallest encoding per column. Hashes, codes and counts are all longs, but compress differently."""
    physical_types = {
        column.path: column.physical_type
        for column in _open_bundle(_serialize_bundle(sample[:0], {})).schema
    }
    sizes = []
    for encoding_by_type in _CANDIDATE_ENCODINGS:
        encodings = {
            path: encoding_by_type.get(dtype, "PLAIN")
            for path, dtype in physical_types.items()
        }
        row_group = _open_bundle(
            _serialize_bundle(sample, encodings)
        ).metadata.row_group(0)
        sizes.append(
            [
                (row_group.column(i).total_compressed_size, name)
                for i, name in enumerate(encodings.values())
            ]
        )
    return {
        path: min(candidates)[1]
        for path, candidates in zip(physical_types, zip(*sizes))
    }


def _shuffle_and_apply(
    dfs: Sequence[DataFrame],
    by: Sequence[Column | str],
    order: str,
    work: Callable[[TaggedTables], Iterator[pa.Table]],
    schema: StructType,
    width: int | None = None,
    combine: Callable[[pa.Table], pa.Table] = lambda rows: rows,
) -> DataFrame:
    """Hash-partition the inputs on ``by`` and apply ``work`` to each partition. Bundles are sorted by ``order``."""
    width = width or get_partitions_for_size(
        dfs[0].sparkSession, _estimate_source_bytes(*dfs), _SOURCE_BYTES_PER_TASK
    )

    def encode_bundles(batches: Batches) -> Batches:
        for chunk in map(
            combine,
            _coalesce_batches(pa.table(batch) for batch in batches if batch.num_rows),
        ):
            chunk = _sort_by_task(chunk, order)
            offsets, payload = _find_run_offsets(
                chunk, ["bundle_task"]
            ), chunk.drop_columns("bundle_task")
            encodings = _choose_encodings(payload[: min(offsets[1], _SAMPLE_ROWS)])
            bundles = [
                _serialize_bundle(payload[start:end], encodings)
                for start, end in zip(offsets, offsets[1:])
            ]
            yield from pa.table(
                {"task": chunk["bundle_task"].take(offsets[:-1]), "bundle": bundles}
            ).to_batches()

    def decode_and_apply(batches: Batches) -> Batches:
        bundles = (
            pair
            for batch in batches
            for pair in zip(batch["side"].to_pylist(), batch["bundle"])
        )
        for result in work(
            (side, _open_bundle(bundle.as_buffer()).read(use_threads=False))
            for side, bundle in bundles
        ):
            yield from result.select(schema.names).to_batches(_BATCH_ROWS)

    task_id = pmod(xxhash64(*by), lit(width)).cast("int")
    bundled_dfs = [
        df.withColumn("bundle_task", task_id)
        .mapInArrow(encode_bundles, "task int, bundle binary")
        .withColumn("side", lit(i))
        for i, df in enumerate(dfs)
    ]
    shuffled_df = reduce(DataFrame.union, bundled_dfs).repartitionById(width, "task")
    return (
        shuffled_df.sortWithinPartitions("side") if bundled_dfs[1:] else shuffled_df
    ).mapInArrow(decode_and_apply, schema.toNullable())


def apply_per_partition(
    rows: DataFrame,
    by: Sequence[Column | str],
    work: Callable[[pa.Table], Iterable[pa.Table]],
    schema: StructType,
    order: str,
    **options,
) -> DataFrame:
    """Hash-partition the rows on ``by`` and apply ``work`` to each non-empty partition as a single Arrow table."""

    def concat_and_apply(tagged_tables: TaggedTables) -> Iterable[pa.Table]:
        chunks = [chunk for _, chunk in tagged_tables]
        return work(pa.concat_tables(chunks).combine_chunks()) if chunks else []

    return _shuffle_and_apply([rows], by, order, concat_and_apply, schema, **options)


def bundled_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run an ``inner`` or ``left`` join on inputs that satisfy ``should_bundle_join``.

    Each task holds its partition of ``table`` (the build side) in memory and streams ``rows`` (the probe side).
    """
    keys = list(keys)
    left_fields, right_fields = (
        [field for field in df.schema if field.name not in keys] for df in (rows, table)
    )
    has_nested_types = any(
        field.dataType not in _BUNDLE_SUPPORTED_TYPES for field in right_fields
    )
    batch_size = _BATCH_ROWS_WITH_LISTS if has_nested_types else _BATCH_ROWS
    empty_build = table.limit(0).toArrow()
    join_type = {"inner": "inner", "left": "left outer"}[how]

    def index_keys(side: pa.Table, name: str) -> pa.Table:
        return side.select(keys).append_column(name, pa.array(np.arange(side.num_rows)))

    def join_partition(tagged_tables: TaggedTables) -> Iterator[pa.Table]:
        build = empty_build
        for side, bundles in groupby(tagged_tables, key=lambda tagged: tagged[0]):
            chunks = (chunk for _, chunk in bundles)
            if side == 0:
                build = pa.concat_tables(chunks).combine_chunks()
                continue
            build_values = build.drop_columns(keys)
            for probe in _coalesce_batches(chunks):
                matches = index_keys(probe, "asking").join(
                    index_keys(build, "known"), keys, None, join_type, use_threads=False
                )
                for batch in matches.sort_by("known").to_batches(batch_size):
                    left = probe.take(batch["asking"])
                    right = build_values.take(batch["known"])
                    yield pa.table(
                        left.columns + right.columns,
                        names=left.column_names + right.column_names,
                    )

    schema = StructType(
        [*(rows.schema[key] for key in keys), *left_fields, *right_fields]
    )
    return _shuffle_and_apply([table, rows], keys, keys[0], join_partition, schema)


def totals(
    rows: DataFrame,
    keys: Sequence[str],
    /,
    by: Sequence[Column | str] = (),
    **aggregates: str,
) -> DataFrame:
    """Group by ``keys`` and compute the ``sum`` or ``max`` of each named long or double column.

    Args:
        by: Partitioning expressions derived from the keys. When bundling, results with equal values are colocated
            and sorted by the keys.
    """
    keys, sort_keys = list(keys), _ascending_sort_keys(keys if by else [])
    native_df = rows.groupBy(*keys).agg(
        *[getattr(F, func)(name).alias(name) for name, func in aggregates.items()]
    )
    if not should_bundle(rows := rows.select(*keys, *aggregates)):
        return native_df

    def aggregate(chunk: pa.Table) -> pa.Table:
        groups = chunk.group_by(
            [name for name in chunk.column_names if name not in aggregates],
            use_threads=False,
        )
        aggregated = groups.aggregate(list(aggregates.items()))
        return aggregated.rename_columns(
            {f"{name}_{func}": name for name, func in aggregates.items()}
        ).combine_chunks()

    def finalize(partition: pa.Table) -> Iterator[pa.Table]:
        yield (
            aggregate(partition).sort_by(sort_keys)
            if sort_keys
            else aggregate(partition)
        )

    return apply_per_partition(
        rows, by or keys, finalize, native_df.schema, keys[0], combine=aggregate
    )


def count_by_key(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Count the rows for each value of ``key``."""
    return totals(rows.withColumn(name, lit(1).cast("long")), [key], **{name: "sum"})


def collect_sorted_lists(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Group by ``keys`` and collect the other columns into a sorted array of structs. Group sizes must be bounded."""
    keys = list(keys)
    entry_type = StructType([field for field in rows.schema if field.name not in keys])

    def collect_partition(partition: pa.Table) -> Iterator[pa.Table]:
        indices = pc.sort_indices(
            partition,
            _ascending_sort_keys([*keys, *entry_type.names]),
            null_placement="at_start",
        )
        offsets = _find_run_offsets(partition.select(keys).take(indices), keys)
        for first_group in range(0, len(offsets) - 1, _BATCH_ROWS_WITH_LISTS):
            bounds = offsets[first_group : first_group + _BATCH_ROWS_WITH_LISTS + 1]
            entries = (
                partition.select(entry_type.names)
                .take(indices[bounds[0] : bounds[-1]])
                .to_struct_array()
                .combine_chunks()
            )
            lists = pa.ListArray.from_arrays(
                pa.array(bounds - bounds[0], pa.int32()), entries
            )
            yield partition.select(keys).take(indices.take(bounds[:-1])).append_column(
                name, lists
            )

    schema = StructType(
        [*(rows.schema[key] for key in keys), StructField(name, ArrayType(entry_type))]
    )
    return apply_per_partition(rows, keys, collect_partition, schema, keys[-1])
