"""Tests for the table store and scratch directories."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from airlag.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from airlag.sources.store import KEYS_PER_RANGE, NotStoredError, TableStore


def rows(spark, start, end, value, step=1):
    return spark.range(start, end, step).selectExpr("id", f"'{value}' AS value")


def make_keyed_store(store_dir, df):
    store = TableStore(df.sparkSession, str(store_dir))
    store.overwrite("t", df, key="id")
    store.commit()
    return store


def read_stored_rows(spark, store_dir, table="t"):
    return sorted(map(tuple, TableStore(spark, str(store_dir)).read(table).collect()))


def test_changes_become_visible_atomically_on_commit(spark, tmp_path):
    store_dir = tmp_path / "odd [name] *"
    store = make_keyed_store(store_dir, rows(spark, 0, 2, "old"))
    store.replace("t", spark.range(1, 3), rows(spark, 1, 3, "new"))
    store.append("other", rows(spark, 0, 1, "new"))
    assert read_stored_rows(spark, store_dir) == [(0, "old"), (1, "old")]
    with pytest.raises(NotStoredError):
        read_stored_rows(spark, store_dir, "other")

    store.commit(step=2)
    assert read_stored_rows(spark, store_dir) == [(0, "old"), (1, "new"), (2, "new")]
    assert read_stored_rows(spark, store_dir, "other") == [(0, "new")]
    assert TableStore(spark, str(store_dir)).notes == {"step": 2}


def test_untouched_partitions_are_neither_read_nor_rewritten(spark, tmp_path):
    step = KEYS_PER_RANGE // 2
    store = make_keyed_store(tmp_path, rows(spark, 0, 8 * step, "old", step))
    snapshot_df = store.read("t")
    (untouched_file,) = tmp_path.glob("_versions/t/*/part=1/part-*")
    original_bytes = untouched_file.read_bytes()
    untouched_file.write_bytes(b"unreadable on purpose")

    keys_df = spark.sql(
        f"SELECT explode(array(0L, 0L, {6 * step}, {7 * step}, {99 * step})) AS id"
    )
    assert store.matching("t", keys_df).count() == 3
    store.replace("t", keys_df, rows(spark, 0, 1, "new"))
    store.replace("t", spark.range(0), rows(spark, 0, 0, "new"))
    store.commit()

    untouched_file.write_bytes(original_bytes)
    assert read_stored_rows(spark, tmp_path) == [
        (0, "new"),
        *((n * step, "old") for n in range(1, 6)),
    ]
    assert len(list(tmp_path.glob("_versions/t/*/part=*"))) == 4 + 1
    assert "parquet" not in (tmp_path / "_commits" / "0000000002.json").read_text()
    assert snapshot_df.count() == 8


def test_replace_can_delete_all_rows(spark, tmp_path):
    store = make_keyed_store(tmp_path, rows(spark, -2, 3, "old"))
    store.replace("t", spark.range(-2, 3), rows(spark, 0, 0, "new"))
    store.commit()
    assert read_stored_rows(spark, tmp_path) == []


@pytest.mark.parametrize("path", ["", "t", "t/*"])
def test_direct_parquet_read_cannot_return_stale_rows(spark, tmp_path, path):
    for value in ("old", "new"):
        make_keyed_store(tmp_path, rows(spark, 0, 2, value))
    with pytest.raises(AnalysisException):
        spark.read.parquet(str(tmp_path / path), recursiveFileLookup=True)


def test_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_append_rejects_schema_mismatch(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.overwrite("t", rows(spark, 0, 1, "old"))
    with pytest.raises(ValueError, match="has the columns"):
        store.append("t", spark.range(1))


def test_scratch_dir_is_under_checkpoint_dir_and_deleted_on_scope_exit(spark):
    unscoped_dir = Path(create_scratch_folder(spark).removeprefix("file:"))
    with scratch_scope():
        scoped_dir = Path(create_scratch_folder(spark).removeprefix("file:"))
        assert materialize(spark.range(3)).count() == 3
        assert scoped_dir.exists()
    assert (
        scoped_dir.parent
        == unscoped_dir.parent
        == Path(spark.conf.get("spark.checkpoint.dir"))
    )
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_materialize_uses_checkpoint_dir_set_after_session_creation(spark, tmp_path):
    session = spark.newSession()
    # This is what `getOrCreate` does with the builder's options when a session already exists.
    session._jsparkSession.sessionState().conf().setConfString(
        CHECKPOINT_SETTING, str(tmp_path)
    )
    assert materialize(session.range(3), release_shuffles=True).count() == 3
    assert any(tmp_path.iterdir())


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))
