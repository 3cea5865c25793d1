"""Tests for scratch storage and stored tables."""

import shutil
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest

from ratingflow.session import run_concurrently
from ratingflow.sources.scratch import (
    checkpointed,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from ratingflow.sources.stored import BatchTable, KeyedTable
from tests.stops import stopped_while_writing
from tests.support import create_df, collect_sorted

SCHEMA = "key string, value int"
CHANGES_SCHEMA = f"{SCHEMA}, removed boolean"


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_folders(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    unscoped_df = materialize(session.range(3))
    paths_before = set(tmp_path.iterdir())
    assert len(paths_before) == 1
    with scratch_scope(session):
        [scoped_dir] = run_concurrently(
            session, lambda: Path(create_scratch_folder(session))
        )
        assert scoped_dir.is_dir() and scoped_dir.is_relative_to(tmp_path)
    assert set(tmp_path.iterdir()) == paths_before
    assert unscoped_df.count() == 3


def test_concurrent_steps_inherit_isolated_copies_of_local_properties(spark):
    sc, barrier = spark.sparkContext, Barrier(2)

    def append_label(name):
        sc.setLocalProperty("label", f"{sc.getLocalProperty('label')}/{name}")
        barrier.wait(timeout=60)
        return sc.getLocalProperty("label")

    sc.setLocalProperty("label", "caller")
    assert run_concurrently(
        spark, lambda: append_label("a"), lambda: append_label("b")
    ) == ["caller/a", "caller/b"]


def test_cluster_requires_shared_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=sc))


def test_batch_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    assert collect_sorted(table.read()) == []
    table.write(create_df(spark, [("a", 1)], SCHEMA), 0)
    table.write(create_df(spark, [("again", 1)], SCHEMA), 0)
    with stopped_while_writing(tmp_path.name, 1):
        table.write(create_df(spark, [("half", 2)], SCHEMA), 1)
    assert (table.next_batch(), collect_sorted(table.read())) == (1, [("a", 1)])
    table.write(create_df(spark, [("b", 2)], SCHEMA), 1)
    assert collect_sorted(table.read()) == [("a", 1), ("b", 2)]


def test_keyed_table_retains_all_versions_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every=3)
    table.create(create_df(spark, [("a", 0), ("b", 0)], SCHEMA))
    table.create(create_df(spark, [("ignored", 0)], SCHEMA))
    change_sets = [
        [("a", 1, False), ("c", 1, False)],
        [("a", 9, True)],
        [("c", None, False)],
        [("a", 4, False)],
        [],
    ]
    expected_states = [{"a": 0, "b": 0}]
    for version, changes in enumerate(change_sets, start=1):
        table.commit(create_df(spark, changes, CHANGES_SCHEMA), version)
        state = expected_states[-1] | {key: value for key, value, _ in changes}
        expected_states.append(
            {
                key: state[key]
                for key in state.keys()
                - {key for key, _, removed in changes if removed}
            }
        )
    assert (tmp_path / "snapshots" / "batch=3").is_dir()
    assert [
        dict(collect_sorted(table.read(version)))
        for version in range(table.version() + 1)
    ] == expected_states
    assert collect_sorted(table.changes_since(1)) == [
        ("a", 4, False),
        ("c", None, False),
    ]
    assert collect_sorted(
        table.lookup(create_df(spark, [("b",), ("b",), ("z",)], "key string"))
    ) == [("b", 0)]


def test_lookup_and_compaction_prune_buckets_and_obsolete_folders_are_safe_to_delete(
    cramped, tmp_path
):
    def get_input_buckets(df):
        return {Path(file).parent for file in df.inputFiles() if "bucket=" in file}

    table = KeyedTable(cramped, str(tmp_path), SCHEMA, ["key"], compact_every=1)
    state = {str(n): n for n in range(8_000)}
    table.create(create_df(cramped, state.items(), SCHEMA))
    lookup_rows = [(str(n), n) for n in range(10)]
    matched_df = table.lookup(create_df(cramped, lookup_rows, SCHEMA))
    assert collect_sorted(matched_df) == lookup_rows
    assert (
        len(get_input_buckets(matched_df)) <= 10
        and len(get_input_buckets(table.read())) == 40
    )

    [bucket_dir] = tmp_path.glob("snapshots/batch=0/*/*/*/bucket=7")
    deleted_keys = [
        key for key, in collect_sorted(cramped.read.parquet(str(bucket_dir)), "key")
    ]
    table.commit(
        create_df(
            cramped,
            [*[(key, None, True) for key in deleted_keys], ("new", -1, False)],
            CHANGES_SCHEMA,
        ),
        1,
    )
    state = {key: value for key, value in state.items() if key not in deleted_keys} | {
        "new": -1
    }
    assert len(list(tmp_path.glob("snapshots/batch=1/*/*/*/bucket=*"))) == 2
    assert table.obsolete_folders(0) == [] and len(table.obsolete_folders(1)) == 3
    for folder in table.obsolete_folders(1):
        shutil.rmtree(
            tmp_path / Path(folder.removeprefix("file:")).relative_to(tmp_path)
        )
    assert dict(collect_sorted(table.read())) == state and table.most_rows() == len(
        state
    )


def test_table_is_rebucketed_when_it_outgrows_its_buckets(cramped, tmp_path):
    table = KeyedTable(cramped, str(tmp_path), SCHEMA, ["key"], compact_every=1)
    table.create(create_df(cramped, [("0", -1)], SCHEMA))
    rows = [(str(n), n) for n in range(900)]
    table.commit(create_df(cramped, rows, SCHEMA), 1)
    assert len(list(tmp_path.glob("snapshots/batch=1/*/*/*/bucket=*"))) == 5
    assert (
        collect_sorted(table.lookup(create_df(cramped, rows[:3], SCHEMA))) == rows[:3]
    )
    assert (collect_sorted(table.read()), collect_sorted(table.read(0))) == (
        sorted(rows),
        [("0", -1)],
    )


def test_checkpoint_is_deleted_on_context_exit(spark):
    with checkpointed(spark.range(3)) as df:
        checkpoint_dir = Path(
            spark.sparkContext.getCheckpointDir().removeprefix("file:")
        )
        active_checkpoints = set(checkpoint_dir.glob("rdd-*"))
        assert df.count() == 3
    assert len(active_checkpoints - set(checkpoint_dir.glob("rdd-*"))) == 1
