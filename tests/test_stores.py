"""Tests for logs, keyed stores and the workspace."""

from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from moodmill.session import run_in_parallel
from moodmill.stores.keyed import StoreSpec
from tests.builders import make_df
from tests.compare import assert_rows_equal

NOTES_LAYOUT = StoreSpec(
    "notes",
    "project STRING, id BIGINT, note STRING",
    key=("project", "id"),
    version="BIGINT",
    per_project=True,
)


@pytest.fixture
def notes(spark):
    return lambda *rows: make_df(spark, f"{NOTES_LAYOUT.columns}, version BIGINT", rows)


def test_new_store_is_empty(workspace):
    df = workspace.store(NOTES_LAYOUT).read()
    assert df.columns == ["project", "id", "note"] and df.isEmpty()


@pytest.mark.parametrize(("keep", "winner"), [("last", None), ("first", "early")])
def test_deduplicates_by_version_regardless_of_write_order(
    workspace, notes, keep, winner
):
    store = workspace.store(replace(NOTES_LAYOUT, keep=keep))
    for row in [("a", 1, "middle", 2), ("a", 1, None, 3), ("a", 1, "early", 1)] * 2:
        store.write(notes(row))
    assert_rows_equal(store.read(), [("a", 1, winner)])


def test_store_is_partitioned_by_project_name(workspace, notes):
    store = workspace.store(NOTES_LAYOUT)
    store.write(notes(("a", 1, "x", 1), ("007", 1, "y", 1), ("", 1, "z", 1)))
    partition_dirs = {path.name for path in Path(store.path).glob("*/*/store=*")}
    assert partition_dirs == {"store=notes_a", "store=notes_007", "store=notes_"}
    assert_rows_equal(store.read(projects=["007", ""]), [("007", 1, "y"), ("", 1, "z")])


def test_concurrent_writes_preserve_all_rows(spark, workspace, notes):
    store = workspace.store(NOTES_LAYOUT)
    run_in_parallel(
        spark, [partial(store.write, notes(("a", n, "x", 1))) for n in range(6)]
    )
    assert_rows_equal(store.read("id"), zip(range(6)))


def test_failed_write_or_rewrite_leaves_store_unchanged(workspace, notes):
    store = workspace.store(NOTES_LAYOUT)
    store.write(notes(("a", 1, "x", 1)))
    failing_df = notes(("a", 2, "y", 1), ("b", 3, "z", 1)).repartition(2)
    failing_df = failing_df.withColumn(
        "note", F.expr("if(id = 3, raise_error('lost'), note)")
    )
    with pytest.raises(PySparkException):
        store.write(failing_df)
    with pytest.raises(PySparkException):
        store.rewrite(lambda versions_df: failing_df)
    assert_rows_equal(store.read(), [("a", 1, "x")])


def test_rewrite_aborts_on_concurrent_write(workspace, notes):
    store = workspace.store(NOTES_LAYOUT)
    store.write(notes(("a", 1, "x", 1)))

    def write_during_rewrite(versions_df):
        store.write(notes(("a", 2, "y", 1)))
        return versions_df

    with pytest.raises(RuntimeError, match="stop its writers"):
        store.rewrite(write_during_rewrite)
    assert_rows_equal(store.read("id"), [(1,), (2,)])


def test_compaction_retains_latest_versions_and_tombstones(workspace, notes):
    store = workspace.store(replace(NOTES_LAYOUT, removed="note IS NULL"))
    store.write(
        notes(
            ("a", 1, "old", 1), ("a", 1, "new", 2), ("a", 2, "x", 1), ("a", 2, None, 2)
        )
    )
    store.compact()
    assert store.versions().count() == 2
    store.write(notes(("a", 1, "old", 1), ("a", 2, "x", 1)))
    assert_rows_equal(store.read(), [("a", 1, "new")])


def test_named_append_is_idempotent(spark, workspace):
    log = workspace.log("numbers", "id BIGINT")
    for name in ("first", "first", "second"):
        log.append(spark.range(2), name)
    assert log.read().count() == 4


def test_outputs_are_versioned(workspace):
    with pytest.raises(FileNotFoundError):
        workspace.output("figures")
    for records in ([], [(1, "a")], [(2, None)]):
        workspace.save_records("figures", records, "n BIGINT, note STRING")
    assert_rows_equal(workspace.output("figures"), [(2, None)])
    assert len(list(Path(workspace.path("outputs", "figures")).iterdir())) == 3


def test_read_after_compaction_avoids_shuffle(workspace, notes, capsys):
    store = workspace.store(NOTES_LAYOUT)
    store.write(notes(("a", 1, "old", 1), ("a", 1, "new", 2)))
    store.compact()
    store.read().explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_rows_equal(store.read(), [("a", 1, "new")])
