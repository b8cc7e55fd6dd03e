"""Tests for publishing tables and for store state after failed or rejected writes."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from chartledger.jobs.writes import (
    ConstraintError,
    compact_table,
    insert_rows,
    replace_table,
)
from chartledger.model import LONG, STRING, Table
from chartledger.sources.folders import Folder, ScratchFolder
from chartledger.sources.store import ConcurrentWriteError, Store
from chartledger.sources.tables import materialized, create_small_df
from tests.support import collect_sorted_tuples

WARDS = Table(
    "wards",
    {"id": LONG, "wing": STRING},
    "id",
    {"wing_known": "wing IN ('east', 'west')"},
)


@pytest.fixture
def wards(spark):
    return lambda *rows: create_small_df(spark, rows, WARDS.schema)


@pytest.fixture
def published(spark, store, wards):
    """Seed the table with one ward and return a function that reads it through a new Store."""
    replace_table(store, WARDS, wards((1, "east")))
    return lambda: collect_sorted_tuples(Store(spark, store.root).read(WARDS))


def test_missing_table_reads_as_empty(store):
    assert (store.read(WARDS).columns, store.count(WARDS)) == (["id", "wing"], 0)


def test_staged_rows_are_visible_only_after_publish(store, wards, published):
    pre_publish_df = store.read(WARDS)
    part = store.stage(WARDS, wards((2, "west")))
    assert published() == [(1, "east")]
    store.publish(replace={WARDS: part}, progress={"job": 7})
    assert published() == [(2, "west")]
    assert collect_sorted_tuples(pre_publish_df) == [(1, "east")]
    assert Store(store.spark, store.root).progress("job") == 7


def test_failed_write_leaves_table_unchanged(spark, store, published):
    failing_df = spark.range(100).withColumn(
        "wing", F.expr("if(id = 99, raise_error('lost'), 'east')")
    )
    with pytest.raises(Exception, match="lost"):
        replace_table(store, WARDS, failing_df)
    assert published() == [(1, "east")]


@pytest.mark.parametrize("write", [replace_table, insert_rows])
@pytest.mark.parametrize(
    ("rows", "violations"),
    [
        ([(2, "east"), (2, "west"), (None, "east")], {"primary_key": 2}),
        ([(2, "north"), (3, None)], {"wing_known": 1}),
    ],
)
def test_constraint_violation_leaves_table_unchanged(
    store, wards, published, write, rows, violations
):
    with pytest.raises(ConstraintError) as exc_info:
        write(store, WARDS, wards(*rows))
    assert exc_info.value.violations == violations
    assert published() == [(1, "east")]


def test_insert_rejects_existing_primary_key(store, wards, published):
    insert_rows(store, WARDS, wards((2, None)))
    with pytest.raises(ConstraintError):
        insert_rows(store, WARDS, wards((1, "west")))
    assert published() == [(1, "east"), (2, None)]


def test_stage_rejects_schema_mismatch(spark, store):
    with pytest.raises(TypeError, match="wards is declared as"):
        store.stage(WARDS, spark.range(1).withColumn("wing", F.lit(5)))


def test_concurrent_write_to_same_table_raises(spark, store, wards, published):
    concurrent_store = Store(spark, store.root)
    replace_table(store, WARDS, wards((2, "west")))
    with pytest.raises(ConcurrentWriteError):
        replace_table(concurrent_store, WARDS, wards((3, "west")))
    assert published() == [(2, "west")]


def test_concurrent_writes_to_different_tables_do_not_conflict(
    spark, store, wards, published
):
    annex_table = WARDS.extended("annex")
    concurrent_store = Store(spark, store.root)
    replace_table(store, WARDS, wards((2, "west")))
    replace_table(concurrent_store, annex_table, wards((3, "west")))
    assert published() == [(2, "west")]
    assert collect_sorted_tuples(Store(spark, store.root).read(annex_table)) == [
        (3, "west")
    ]


def test_compaction_preserves_rows_and_leaves_old_parts_unreferenced(
    store, wards, published
):
    insert_rows(store, WARDS, wards((2, "west")))
    old_part_paths = sorted(f"{store.root}/{part.path}" for part in store.parts(WARDS))
    assert store.unused_folders() == []
    compact_table(store, store.table("wards"))
    assert published() == [(1, "east"), (2, "west")]
    assert store.unused_folders() == old_part_paths


def test_store_is_readable_after_move(spark, published, tmp_path):
    new_root = (tmp_path / "store").rename(tmp_path / "else where")
    assert collect_sorted_tuples(Store(spark, str(new_root)).read(WARDS)) == [
        (1, "east")
    ]


def test_materialized_writes_to_checkpoint_dir_and_cleans_up(spark):
    with materialized(spark.range(3)) as df:
        data_file = Path(urlparse(df.inputFiles()[0]).path)
        checkpoint_dir = spark.conf.get(
            "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
        )
        assert data_file.exists() and data_file.is_relative_to(
            urlparse(checkpoint_dir).path
        )
    assert not data_file.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ScratchFolder(mock_spark, "step")


def test_rename_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    assert folder.create("a", "first") and folder.create("b", "second")
    folder.rename("a", "c")
    with pytest.raises(OSError):
        folder.rename("b", "c")
    assert {name: folder.read(name) for name in folder.names("*")} == {
        "b": "second",
        "c": "first",
    }
