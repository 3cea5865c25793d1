"""Write pages to WARC archives, make whole-file gzip archives seekable, and read records by index.

An archive compressed as a single gzip stream is not splittable: one task must read it from the start.
``normalise_archives`` decompresses it once and rewrites each record as a separate gzip member, with a sidecar index
of offsets. Any number of tasks can then read the file in parallel, and fetching a record costs one seek.

Tasks access files through Arrow file systems (shared disk, HDFS, S3, GCS). A file is renamed to its final name only
once complete, and that name is derived from its content or source, so task retries are idempotent.
Each step writes and returns a manifest of its files, which is the source of truth for the next step.
"""

import gzip
import hashlib
import io
import json
import zlib
from collections.abc import Callable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    make_valid_utf8,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ratingflow.llm.frames import compute_num_groups, with_row_key, lookup, text_bytes
from ratingflow.llm.warc_format import (
    BUFFER_BYTES,
    RECORD_END,
    CorruptArchiveError,
    parse_record,
    format_record,
    locate,
    new_file,
    read_block,
    read_record_header,
)
from ratingflow.sources.folders import join_path, list_entry_names, qualify_path
from ratingflow.sources.scratch import materialize

INDEX_SUFFIX = ".index.jsonl"
_MANIFEST = "manifest"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"
_MAX_BATCH_ROWS = 512
_MAX_BATCH_BYTES = 8 << 20

_WRITE_MANIFEST_SCHEMA = pa.schema({"path": pa.string(), "records": pa.int64()})
_NORMALISE_MANIFEST_SCHEMA = pa.schema(
    [
        *_WRITE_MANIFEST_SCHEMA,
        ("bytes", pa.int64()),
        ("source", pa.string()),
        ("error", pa.string()),
    ]
)
_INDEX_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
    compression_level: int = 1,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to whole-file gzip archives in a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a
    response and its duplicates as revisits. Output rolls over to a new archive after ``archive_bytes`` of
    uncompressed records. Returns a manifest with ``path`` and ``records``.

    Null html becomes an empty payload, a null or empty url becomes ``about:blank``, and characters not allowed in a
    URI are percent-encoded. Null ids sort last. Rows that tie for the smallest id, including duplicate rows, are all
    responses. A very large page is still one record, and a task holds a few copies of it in memory. Empty input
    produces no archives. Other columns are ignored.
    """
    folder = _prepare_output_folder(pages.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        records = (format_record(page, date) for page in _rows(batches))
        for archive_number, first_record in enumerate(records):
            stem = f"pages-{TaskContext.get().partitionId():05}-{archive_number:03}"
            yield _write_archive(
                chain([first_record], records),
                folder,
                stem,
                archive_bytes,
                compression_level,
            )

    return _write_manifest(
        _map_batches(
            _deduplicate_payloads(pages, min_revisit_bytes),
            write_partition,
            _WRITE_MANIFEST_SCHEMA,
        ),
        folder,
    )


def find_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``path`` of every file in a folder or matching a glob pattern."""
    return spark.read.format("binaryFile").load(pattern).select("path")


def normalise_archives(
    archives: DataFrame, folder: str, compression_level: int = 3
) -> DataFrame:
    """Rewrite each archive listed in ``path`` to a new folder, with one gzip member per record and a sidecar index.

    Sources may be single-member gzip, multi-member gzip or uncompressed. They are streamed once in bounded chunks
    and never modified. Headers and blocks are preserved byte for byte. Returns a manifest with ``path``, ``records``,
    ``bytes``, ``source`` and ``error``. For a corrupt source, the records before the corruption are kept and ``error``
    describes the failure. Null and duplicate paths are skipped, and other columns are ignored.
    """
    folder = _prepare_output_folder(archives.sparkSession, folder)
    sources = materialize(archives.select("path").dropna().distinct())

    def normalise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (
            _normalise_archive(source["path"], folder, compression_level)
            for source in _rows(batches)
        )

    partitioned_by_path = sources.repartitionByRange(max(1, sources.count()), "path")
    return _write_manifest(
        _map_batches(
            partitioned_by_path, normalise_partition, _NORMALISE_MANIFEST_SCHEMA
        ),
        folder,
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest that ``write_archives`` or ``normalise_archives`` wrote to this folder."""
    return spark.read.parquet(join_path(folder, _MANIFEST))


def read_index(manifest: DataFrame) -> DataFrame:
    """Read the sidecar indexes of normalised archives, one row per record.

    Returns ``path``, ``offset``, ``length``, ``record_type``, ``record_id`` and ``url``. An empty archive or manifest
    produces no rows, and an archive listed twice produces duplicate rows. Columns other than ``path`` are ignored.
    """

    def read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for archive in _rows(batches):
            filesystem, fs_path = locate(archive["path"] + INDEX_SUFFIX)
            with io.BufferedReader(
                filesystem.open_input_stream(fs_path), BUFFER_BYTES
            ) as lines:
                yield from (json.loads(line) | archive for line in lines)

    return _map_batches(manifest.select("path"), read_entries, _INDEX_SCHEMA)


def read_records(index: DataFrame, split_bytes: int = 32 << 20) -> DataFrame:
    """Read the records in an index, or any subset of it, in tasks of about ``split_bytes`` compressed bytes.

    Returns ``page_id``, ``url``, ``record_id``, ``record_type``, ``payload`` (null for a revisit), ``payload_bytes``
    and ``payload_digest`` (size and SHA-256 of the full payload), and ``refers_to`` (a revisit's original page id).
    """
    byte_ranges = materialize(index.select("path", "offset", "length").dropna())
    num_partitions = compute_num_groups(
        byte_ranges, byte_ranges.agg(F.sum("length")).first()[0] or 0, split_bytes
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for path, entries in groupby(_rows(batches), itemgetter("path")):
            filesystem, fs_path = locate(path)
            with io.BufferedReader(
                filesystem.open_input_file(fs_path), BUFFER_BYTES
            ) as archive:
                for entry in entries:
                    archive.seek(entry["offset"])
                    record = io.BytesIO(
                        zlib.decompress(archive.read(entry["length"]), _GZIP_WBITS)
                    )
                    _, fields = read_record_header(record)
                    yield parse_record(fields, b"".join(read_block(record, fields)))

    sorted_ranges = byte_ranges.repartitionByRange(
        num_partitions, "path", "offset"
    ).sortWithinPartitions("path", "offset")
    return _map_batches(sorted_ranges, read_partition, _RECORD_SCHEMA)


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's payload digest and size, and replace duplicate payloads with a reference to the ``original``.

    Duplicates are identified on narrow rows and joined back by row key, so even a payload shared by a third of the
    pages does not create a hot key when the payloads are shuffled.
    """
    keyed_pages = with_row_key(pages.select("page_id", "url", "html"), "page_id")
    hashed_pages = keyed_pages.select(
        "id",
        "key",
        col("row.page_id").cast("long").alias("page_id"),
        make_valid_utf8(col("row.url").cast("string")).alias("url"),
        text_bytes("row.html").alias("payload"),
    ).withColumns({"digest": sha2("payload", 256), "payload_bytes": length("payload")})
    meets_min_size = col("payload_bytes") >= min_revisit_bytes
    candidates = materialize(
        hashed_pages.where(meets_min_size).select("digest", "id", "key", "url")
    )
    original = F.min(struct(col("id").alias("page_id"), "url")).alias("original")
    duplicate_digests = materialize(
        candidates.groupBy("digest")
        .agg(original, count("*").alias("copies"))
        .where("copies > 1")
    )
    revisits = lookup(
        candidates.drop("url"), duplicate_digests, "digest", "copies"
    ).where("id > original.page_id")
    joined = hashed_pages.join(
        materialize(revisits.select("key", "original")), "key", "left"
    )
    return joined.withColumn(
        "payload", when(col("original").isNull(), col("payload"))
    ).drop("id", "key")


def _prepare_output_folder(spark: SparkSession, folder: str) -> str:
    if list_entry_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return qualify_path(spark, folder)


def _write_manifest(manifest: DataFrame, folder: str) -> DataFrame:
    manifest.write.parquet(join_path(folder, _MANIFEST))
    return manifest.sparkSession.read.schema(manifest.schema).parquet(
        join_path(folder, _MANIFEST)
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _MAX_BATCH_ROWS):
            yield from batch[start : start + _MAX_BATCH_ROWS].to_pylist()


def _map_batches(
    df: DataFrame, partition_func: Callable[..., Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    """Apply ``partition_func`` to each partition's Arrow batches and emit the dicts it yields in bounded batches."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in partition_func(batches):
            buffer.append(row)
            buffered_bytes += len(row.get("payload") or b"")
            if len(buffer) == _MAX_BATCH_ROWS or buffered_bytes > _MAX_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def _write_archive(
    records: Iterator[bytes],
    folder: str,
    stem: str,
    archive_bytes: int,
    compression_level: int,
) -> dict:
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    header_hash = hashlib.sha256()
    num_records = 0
    total_bytes = 0
    with new_file(folder) as staged_file:
        for record in records:
            staged_file.stream.write(compressor.compress(record))
            header_hash.update(record[: record.index(RECORD_END)])
            num_records, total_bytes = num_records + 1, total_bytes + len(record)
            if total_bytes >= archive_bytes:
                break
        staged_file.stream.write(compressor.flush())
        staged_file.name = f"{stem}-{header_hash.hexdigest()[:16]}.warc.gz"
    return {"path": f"{folder}/{staged_file.name}", "records": num_records}


def _iter_gzip_members(
    source_path: str, compression_level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and the record compressed as a gzip member."""
    filesystem, fs_path = locate(source_path)
    with io.BufferedReader(
        filesystem.open_input_stream(fs_path, compression=None), BUFFER_BYTES
    ) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw) if raw.peek(2).startswith(_GZIP_MAGIC) else raw
        )
        while header := read_record_header(stream):
            raw_header, fields = header
            compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
            compressed_chunks = [
                compressor.compress(chunk)
                for chunk in chain(
                    [raw_header], read_block(stream, fields), [RECORD_END]
                )
            ]
            yield fields, b"".join([*compressed_chunks, compressor.flush()])


def _normalise_archive(source_path: str, folder: str, compression_level: int) -> dict:
    stem = source_path.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
    name = f"{stem}-{hashlib.sha256(source_path.encode()).hexdigest()[:16]}.warc.gz"
    num_records, offset, error = 0, 0, None
    with new_file(folder, name + INDEX_SUFFIX) as index, new_file(
        folder, name
    ) as archive:
        try:
            for fields, member in _iter_gzip_members(source_path, compression_level):
                entry = {
                    "offset": offset,
                    "length": len(member),
                    "record_type": fields.get("warc-type"),
                    "record_id": fields.get("warc-record-id"),
                    "url": fields.get("warc-target-uri"),
                }
                archive.stream.write(member)
                index.stream.write(json.dumps(entry).encode() + b"\n")
                num_records, offset = num_records + 1, offset + len(member)
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            error = str(exc)
    return {
        "path": f"{folder}/{name}",
        "records": num_records,
        "bytes": offset,
        "source": source_path,
        "error": error,
    }
