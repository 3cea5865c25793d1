"""Intermediate tables in the cluster's shared checkpoint folder.

Results that are read more than once are materialized as Parquet rather than cached. This makes them
resilient to executor loss, truncates their lineage, and gives Spark accurate sizes for broadcast join
decisions. Adaptive query execution can also split skewed partitions in a join with such a table, which it
cannot do in a join with an unmaterialized aggregate.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ratingflow.sources.folders import join_path, get_fs_and_path

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_previous_cleanup_settings: WeakKeyDictionary[SparkSession, list[str | None]] = (
    WeakKeyDictionary()
)
_cleanup_lock = Lock()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratingflow-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the enclosing ``scratch_scope`` or the application exits."""
    scope_folder = _scope_folder.get()
    folder = join_path(
        scope_folder or _get_scratch_root(spark), f"ratingflow-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    if scope_folder is None:
        fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit, to limit storage use in long-running jobs.

    DataFrames built inside the block must be written or collected before it exits.
    """
    scope_folder = create_scratch_folder(spark)
    token = _scope_folder.set(scope_folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        _delete_scratch_folder(spark, scope_folder)


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, clean up shuffle files as soon as each action ends instead of at garbage collection.

    The setting is session-wide. Blocks may overlap in any order, and the last one to exit restores the original value.
    """
    with _cleanup_lock:
        _previous_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(SHUFFLE_CLEANUP_SETTING, None)
        )
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            if (previous_value := _previous_cleanup_settings[spark].pop()) is None:
                spark.conf.unset(SHUFFLE_CLEANUP_SETTING)
            else:
                spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def _delete_scratch_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, folder)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)


def _write_and_read(rows: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    table_path = join_path(folder, "rows")
    rows.write.parquet(table_path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(table_path)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using the ``spark`` session if given."""
    spark = spark or rows.sparkSession
    return _write_and_read(rows, spark, create_scratch_folder(spark))


class IterationCheckpoint:
    """A rolling checkpoint for an iterative algorithm. At most two versions of its scratch table exist at a time."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then delete the table returned by the previous call."""
        spark = rows.sparkSession
        previous_folder = self._folder
        self._folder = create_scratch_folder(spark)
        materialized_df = _write_and_read(rows, spark, self._folder)
        if previous_folder is not None:
            _delete_scratch_folder(spark, previous_folder)
        return materialized_df


@contextmanager
def checkpointed(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a reliable checkpoint of ``rows`` and delete it on exit.

    Unlike a scratch table, a checkpoint preserves partitions and their order.
    """
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_get_scratch_root(spark))
    checkpoint_df = rows.checkpoint()
    try:
        yield checkpoint_df
    finally:
        _delete_scratch_folder(
            spark,
            checkpoint_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get(),
        )
