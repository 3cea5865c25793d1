"""Parquet tables with atomic writes, for state that jobs persist between runs.

Every write goes to a new folder and is committed only once Spark writes its ``_SUCCESS`` marker. Folders are
never modified or deleted, so concurrent readers are unaffected and partial output from an interrupted write is
never read. Each table supports only one writer at a time.
"""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, pmod, xxhash64
from pyspark.sql.types import StructType

from ratingflow.operators.joins import (
    build_semi_join_keys,
    prefilter_for_join,
    anti_join,
)
from ratingflow.sources.folders import join_path, glob_paths, size_in_bytes
from ratingflow.sources.scratch import materialize, scratch_scope

BUCKET_ROWS_SETTING = "spark.ratingflow.bucketRows"
_DEFAULT_BUCKET_ROWS = 2_000_000
_MAX_PENDING_RATIO = 1 / 8
# Committed folders are immutable, so the file listings of recent reads can be cached.
_READ_CACHE_SIZE = 4
_SNAPSHOT_PARTITION_COLUMNS = ("table_rows", "buckets", "bucket")
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class BatchTable:
    """An append-only table of numbered batches, each written exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.split_by = partition_by
        self.columns = StructType.fromDDL(schema).names
        self._open = lru_cache(_READ_CACHE_SIZE)(self._open)

    def finished(self, batch_id: int | str = "*") -> dict[int, str]:
        """Map each committed batch ID to the folder of its successful write attempt."""
        markers = glob_paths(
            self.spark, self.path, f"batch={batch_id}/attempt=*/_SUCCESS"
        )
        folders = [marker.removesuffix("/_SUCCESS") for marker in markers]
        return {
            int(folder.split("/")[-2].removeprefix("batch=")): folder
            for folder in folders
        }

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(self.finished())

    def next_batch(self) -> int:
        """Return the ID that follows the last committed batch."""
        return max(self.batches(), default=-1) + 1

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return bool(self.finished(batch_id))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed."""
        if not self.has(batch_id):
            folder = join_path(
                self.path, f"batch={batch_id}", f"attempt={uuid.uuid4().hex}"
            )
            writer = df.select(*self.columns, *self.split_by).write.options(
                **_SUCCESS_MARKER_OPTIONS
            )
            writer.parquet(folder, partitionBy=list(self.split_by))

    def read(
        self, batch_ids: Sequence[int] | None = None, numbered: bool = False
    ) -> DataFrame:
        """Read the given batches, or all committed ones by default. ``numbered`` includes the ``batch`` column."""
        committed = self.finished()
        df = self._open(
            *[
                committed[batch_id]
                for batch_id in (committed if batch_ids is None else batch_ids)
            ]
        )
        return df if numbered else df.drop("batch")

    def _open(self, *folders: str) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, batch bigint, attempt string")
        df = (
            reader.option("basePath", self.path).parquet(*folders)
            if folders
            else reader.parquet()
        )
        return df.select(*self.columns, "batch")


@dataclass
class _BucketLayout:
    """The row count, bucket count and latest snapshot folder of each bucket, as of a given version."""

    rows: int = 0
    buckets: int = 1
    folders: dict[int, str] = field(default_factory=dict)


class KeyedTable:
    """A versioned merge-on-read table with one row per key that supports inserts, updates and deletes.

    Each version is a snapshot or a change set relative to the previous version, so an upsert writes only the changed
    rows. Snapshots are hash-partitioned on ``bucket_by`` (the keys by default) into buckets of about
    ``spark.ratingflow.bucketRows`` rows, and a lookup reads only the buckets for its keys. Because every lookup reads
    all pending change sets, they are compacted into the affected buckets once there are ``compact_every`` of them, or
    once they exceed both one bucket and an eighth of the table. The whole table is rewritten only when it has doubled
    in size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 32,
        bucket_by: Sequence[str] | None = None,
    ) -> None:
        self.spark = spark
        self.keys = list(keys)
        self.compact_every = compact_every
        self._bucket_by = [
            StructType.fromDDL(schema)[name] for name in bucket_by or keys
        ]
        self._snapshots = BatchTable(
            spark,
            join_path(path, "snapshots"),
            f"{schema}, removed boolean",
            _SNAPSHOT_PARTITION_COLUMNS,
        )
        self._changes = BatchTable(
            spark, join_path(path, "changes"), f"{schema}, removed boolean"
        )
        self.columns = self._changes.columns[:-1]
        self._listed_buckets: dict[str, list[str]] = {}

    def version(self) -> int | None:
        """Return the latest version, or None if nothing has been written yet."""
        return max(self._snapshots.batches() + self._changes.batches(), default=None)

    def create(
        self, df: DataFrame, version: int = 0, most_rows: int | None = None
    ) -> None:
        """Write the initial snapshot unless the table exists.

        Pass ``most_rows``, an upper bound on the row count, to avoid an extra pass to count the rows.
        """
        if self.version() is None:
            self._write_whole(df, version, most_rows)

    def commit(self, changes_df: DataFrame, version: int) -> None:
        """Upsert one row per key as ``version``, unless that version already exists.

        Rows whose optional ``removed`` column is true delete their key instead.
        """
        if "removed" not in changes_df.columns:
            changes_df = changes_df.withColumn("removed", lit(False))
        self._changes.write(changes_df, version)
        pending_versions = self._pending(version)
        if len(pending_versions) >= self.compact_every or self._is_bulky(
            pending_versions
        ):
            self._compact(version)

    def most_rows(self) -> int:
        """Return an upper bound on the row count: the snapshot's recorded count plus the number of pending changes."""
        return self._layout(None).rows + self._changes.read(self._pending(None)).count()

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        return self._read(self._layout(version).folders.values(), version)

    def read_around(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Read a superset of the rows that match ``keys_df`` on the ``bucket_by`` columns, using bucket pruning."""
        return self._read(self._folders_of(keys_df, self._layout(version)), version)

    def lookup(
        self,
        keys_df: DataFrame,
        version: int | None = None,
        on: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the rows that match ``keys_df`` on the table keys, or on ``on``, which must include ``bucket_by``."""
        on = list(on or self.keys)
        df = self.read_around(keys_df, version)
        return (
            prefilter_for_join(df, keys_df, *on)
            .join(build_semi_join_keys(keys_df, *on), on, "left_semi")
            .select(*self.columns)
        )

    def obsolete_folders(self, min_version: int) -> list[str]:
        """Return the folders not needed to read ``min_version`` or later, which a retention job may delete."""
        snapshot_versions = [v for v in self._snapshots.batches() if v <= min_version]
        in_use = set(self._layout(min_version).folders.values())
        superseded = [
            folder
            for folder in self._bucket_folders(min_version)
            if folder not in in_use
        ]
        compacted = [
            folder
            for v, folder in self._changes.finished().items()
            if v <= max(snapshot_versions, default=-1)
        ]
        return superseded + compacted

    def changes_since(self, version: int) -> DataFrame:
        """Return the latest change, including its ``removed`` flag, for each key changed after ``version``."""
        return self._net_changes([v for v in self._changes.batches() if v > version])

    def _net_changes(self, versions: list[int]) -> DataFrame:
        if len(versions) <= 1:
            return self._changes.read(versions)
        latest_values = [
            max_by(name, "batch").alias(name)
            for name in self._changes.columns
            if name not in self.keys
        ]
        return (
            self._changes.read(versions, numbered=True)
            .groupBy(*self.keys)
            .agg(*latest_values)
        )

    def _pending(self, version: int | None) -> list[int]:
        """Return the versions of the change sets not yet compacted into a snapshot as of ``version``."""
        max_version = float("inf") if version is None else version
        snapshot_version = max(
            (v for v in self._snapshots.batches() if v <= max_version), default=-1
        )
        return [
            v for v in self._changes.batches() if snapshot_version < v <= max_version
        ]

    def _is_bulky(self, pending_versions: list[int]) -> bool:
        # Each row with a unique key takes at least one byte, so a size check lets small change sets skip the count.
        folders = self._changes.finished()
        if (
            self._buckets_for(
                sum(size_in_bytes(self.spark, folders[v]) for v in pending_versions)
            )
            == 1
        ):
            return False
        row_count = self._changes.read(pending_versions).count()
        return (
            self._buckets_for(row_count) > 1
            and row_count > _MAX_PENDING_RATIO * self._layout(None).rows
        )

    def _bucket_folders(self, version: int | None) -> list[str]:
        """Return the bucket folders of all snapshots up to ``version``, oldest first."""
        pattern = "/".join(f"{col_name}=*" for col_name in _SNAPSHOT_PARTITION_COLUMNS)
        snapshots = sorted(self._snapshots.finished().items())
        snapshot_folders = [
            folder for v, folder in snapshots if version is None or v <= version
        ]
        # Committed snapshots are immutable, so each is listed only once.
        for folder in set(snapshot_folders) - self._listed_buckets.keys():
            if glob_paths(self.spark, folder, "part-*"):
                raise ValueError(
                    f"{folder} was written without buckets; load the table anew into another folder"
                )
            self._listed_buckets[folder] = glob_paths(self.spark, folder, pattern)
        return [
            bucket_folder
            for folder in snapshot_folders
            for bucket_folder in self._listed_buckets[folder]
        ]

    def _layout(self, version: int | None) -> _BucketLayout:
        layout = _BucketLayout()
        for folder in self._bucket_folders(version):
            row_count, num_buckets, bucket_id = (
                int(segment.partition("=")[2]) for segment in folder.split("/")[-3:]
            )
            if num_buckets != layout.buckets:
                layout = _BucketLayout(buckets=num_buckets)
            layout.rows, layout.folders[bucket_id] = row_count, folder
        return layout

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(
            xxhash64(*[col(key.name).cast(key.dataType) for key in self._bucket_by]),
            lit(num_buckets),
        )

    def _buckets_for(self, row_count: int) -> int:
        return max(
            1,
            -(
                -row_count
                // int(
                    self.spark.conf.get(BUCKET_ROWS_SETTING, str(_DEFAULT_BUCKET_ROWS))
                )
            ),
        )

    def _folders_of(self, df: DataFrame, layout: _BucketLayout) -> Collection[str]:
        """Return the folders of the buckets that ``df`` hashes to. Only distinct bucket IDs are collected."""
        if layout.buckets == 1:
            return layout.folders.values()
        bucket_rows = df.select(self._bucket(layout.buckets)).distinct().collect()
        return [
            layout.folders[bucket_id]
            for bucket_id, in bucket_rows
            if bucket_id in layout.folders
        ]

    def _stored(self, folders: Collection[str]) -> DataFrame:
        snapshot_df = self.spark.read.schema(self._snapshots.schema).parquet(*folders)
        return snapshot_df.filter(~col("removed")).select(*self.columns)

    def _read(self, folders: Collection[str], version: int | None) -> DataFrame:
        snapshot_df = self._stored(folders)
        pending_versions = self._pending(version)
        if not pending_versions:
            return snapshot_df
        unchanged_df = anti_join(
            snapshot_df, self._changes.read(pending_versions), *self.keys
        )
        upserts_df = self._net_changes(pending_versions).filter(~col("removed"))
        return unchanged_df.union(upserts_df.select(*self.columns))

    def _write_whole(self, df: DataFrame, version: int, most_rows: int | None) -> None:
        with scratch_scope(self.spark):
            df = df.select(*self.columns, lit(False).alias("removed"))
            if most_rows is None:
                df = materialize(df)
                most_rows = df.count()
            self._write_buckets(df, most_rows, self._buckets_for(most_rows), version)

    def _write_buckets(
        self, df: DataFrame, table_rows: int, num_buckets: int, version: int
    ) -> None:
        # Derive the constant partition columns from the bucket ID. As literals they would be optimized out of the
        # sort below, and the writer would replace that sort with its own.
        bucket_id = self._bucket(num_buckets)
        partition_cols = dict(
            zip(
                _SNAPSHOT_PARTITION_COLUMNS,
                (bucket_id * 0 + table_rows, bucket_id * 0 + num_buckets, bucket_id),
            )
        )
        df = df.withColumns(partition_cols)
        if num_buckets > 1:
            # A full bucket has too many IDs for Parquet dictionary encoding, so they only compress well when sorted.
            sort_cols = [
                *_SNAPSHOT_PARTITION_COLUMNS,
                *[key.name for key in self._bucket_by],
            ]
            df = df.hint("rebalance", "bucket").sortWithinPartitions(*sort_cols)
        self._snapshots.write(df, version)

    def _compact(self, version: int) -> None:
        layout = self._layout(version)
        changes_df = self._net_changes(self._pending(version))
        affected_folders = self._folders_of(changes_df, layout)
        merged_df = self._read(affected_folders, version)
        table_rows = (
            layout.rows - self._stored(affected_folders).count() + merged_df.count()
        )
        if self._buckets_for(table_rows) > 2 * layout.buckets:
            self._write_whole(self.read(version), version, table_rows)
        else:
            # Write tombstones for deleted keys, so that an emptied bucket still supersedes its previous folder.
            compacted_df = merged_df.withColumn("removed", lit(False)).unionByName(
                changes_df.filter("removed")
            )
            self._write_buckets(compacted_df, table_rows, layout.buckets, version)
