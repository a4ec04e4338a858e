"""Tests for table storage and the shared working directory."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, list_data_files, stop_before_commit
from wattloom.operators.resample import add_up
from wattloom.schemas import LONG, TEXT, struct
from wattloom.storage import files
from wattloom.storage.commit_log import CommitLog
from wattloom.storage.layered_table import LayeredTable
from wattloom.storage.partitioned_table import PartitionedTable
from wattloom.storage.workspace import get_shared_folder

SCHEMA = struct(key=TEXT, amount=LONG)


def make_amounts_df(spark, *pairs):
    return spark.createDataFrame(list(pairs), SCHEMA).coalesce(1)


def summed(rows):
    return add_up(rows, ["key"])


def test_merge_is_append_only_and_idempotent(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, F.col("key"), summed)
    table.merge("first", make_amounts_df(spark, ("a", 1), ("b", 1), (None, 1)))
    files_before = list_data_files(tmp_path)
    for _ in range(2):
        table.merge("week 2/3", make_amounts_df(spark, ("b", 2), ("c", 2)))
    assert_rows_equal(table.read(), [(None, 1), ("a", 1), ("b", 3), ("c", 2)])
    assert_rows_equal(
        spark.read.parquet(*map(str, list_data_files(tmp_path) - files_before)),
        [("b", 2), ("c", 2)],
    )
    assert (table.log.batches(), table.changed_by("week 2/3")) == (
        ["first", "week 2/3"],
        ["b", "c"],
    )


def test_uncommitted_merge_is_invisible_and_fragmented_partitions_are_compacted(
    spark, tmp_path
):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, F.col("key"), summed)
    table.max_parts = 1
    table.merge("first", make_amounts_df(spark, ("a", 1)))
    with stop_before_commit():
        table.merge("second", make_amounts_df(spark, ("a", 2)))
    assert_rows_equal(table.read(), [("a", 1)])
    table.merge("second", make_amounts_df(spark, ("a", 2)))
    assert_rows_equal(table.read(), [("a", 3)])
    active_dirs = {
        Path(urlparse(path).path).parent for path in table.read().inputFiles()
    }
    assert len(active_dirs) == 1
    assert (
        set(map(Path, table.unused_folders()))
        == {path.parent for path in list_data_files(tmp_path)} - active_dirs
    )


def test_commit_log_retains_all_batches_with_constant_commit_size(spark, tmp_path):
    batch_ids = [f"batch/{number:02d}" for number in range(30)]
    for batch_id in batch_ids:
        CommitLog(spark, str(tmp_path)).commit(batch_id, {"after": batch_id})
    log = CommitLog(spark, str(tmp_path))
    assert [log.state_after(batch_id) for batch_id in batch_ids] == [
        {"after": batch_id} for batch_id in batch_ids
    ]
    assert "batch/30" not in log
    assert len({path.stat().st_size for path in tmp_path.glob("commits/*.json")}) == 1


def test_latest_layer_replaces_all_rows_for_its_keys(spark, tmp_path):
    table = LayeredTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert table.read().isEmpty()
    table.put(make_amounts_df(spark, ("a", 1), ("a", 1), ("b", 1), ("b", 2)))
    table.put(make_amounts_df(spark, ("b", 3), ("c", 3)), "late")
    table.put(make_amounts_df(spark, ("c", 4)))
    table.put(make_amounts_df(spark, ("c", 3)), "late")
    expected = [("a", 1), ("a", 1), ("b", 3), ("c", 4)]
    assert_rows_equal(table.read(), expected)

    table.max_layers = 3
    table.put(make_amounts_df(spark, ("d", 5)))
    assert_rows_equal(table.read(), [*expected, ("d", 5)])
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 2
    assert len(table.unused_folders()) == 3


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    path = f"{tmp_path}/note.json"
    files.write_text_atomically(spark, path, "황사")
    with pytest.raises(FileExistsError):
        files.write_text_atomically(spark, path, "other")
    assert (files.read_text(spark, path), files.list_names(spark, str(tmp_path))) == (
        "황사",
        ["note.json"],
    )


def mock_cluster_session(conf: dict[str, str]) -> mock.Mock:
    return mock.Mock(
        conf=conf, sparkContext=mock.Mock(master="yarn", getCheckpointDir=lambda: None)
    )


def test_cluster_uses_shared_folder_without_local_fallback():
    assert (
        get_shared_folder(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session({}))
