"""Tests for file pruning, column pruning and parallelism in tree reads. The corrupt files are synthetic."""

from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    append_parquet_file,
    add_meter_file,
    make_timestamp,
    frame,
    make_observation,
    sample,
)
from tests.support import assert_rows_equal, configured, task_sizes
from wattloom.plans import archive
from wattloom.plans.features import FullRebuild, build_features
from wattloom.plans.ingest import list_tree
from wattloom.plans.staging import StagingArea
from wattloom.queries.meters import filter_appliance
from wattloom.sources import file_tree, meter_tree
from wattloom.sources.meter_tree import read_meter_tree
from wattloom.sources.row_groups import RECORDS_PER_BATCH, StorageError, open_parquet
from wattloom.sources.tables import DataFolder


def overwrite(path: Path, offset: int, length: int) -> None:
    content = bytearray(path.read_bytes())
    content[offset : offset + length] = b"\xff" * length
    path.write_bytes(content)


def test_appliance_filter_opens_only_matching_files(spark, tmp_path):
    paths = [
        add_meter_file(tmp_path / "meter_tree", sample(make_timestamp(), 7, channel))
        for channel in ("01_TV", "00_total")
    ]
    tv_df, total_df = (
        filter_appliance(spark, str(tmp_path), name) for name in ("TV", "total")
    )
    # After listing, replace the "total" file with a directory so that any attempt to open it fails.
    paths[1].unlink()
    paths[1].mkdir()
    assert_rows_equal(tv_df.select("appliance", "active_power"), [("TV", 7.0)])
    with pytest.raises(Exception, match="is a directory"):
        total_df.collect()


def test_decodes_only_selected_power_columns_and_tolerates_corruption(spark, tmp_path):
    corrupt_page_file, corrupt_footer_file = (
        add_meter_file(tmp_path, sample(make_timestamp(), 7, channel))
        for channel in ("00_total", "01_TV")
    )
    overwrite(
        corrupt_page_file,
        pq.read_metadata(corrupt_page_file).row_group(0).column(2).data_page_offset,
        20,
    )
    overwrite(
        corrupt_footer_file,
        -8 - pq.read_metadata(corrupt_footer_file).serialized_size,
        20,
    )
    assert_rows_equal(
        list_tree(spark, str(tmp_path)).select("file_no", "status"),
        [(1, "usable"), (2, "unreadable")],
    )
    active_only_df, all_powers_df = (
        read_meter_tree(spark, str(tmp_path), **options)
        for options in ({"powers": ["active_power"]}, {})
    )
    assert_rows_equal(active_only_df.select("active_power"), [(7.0,)])
    assert_rows_equal(
        all_powers_df.select("file_name", "timestamp_ms"),
        [(corrupt_page_file.name, None)],
    )


def test_storage_failure_is_not_treated_as_corruption():
    stream = mock.MagicMock(
        **{"seek.return_value": 1000, "read.side_effect": OSError("connection reset")}
    )
    with pytest.raises(StorageError, match="connection reset"):
        open_parquet(
            mock.Mock(open_input_file=lambda _: stream), "root", "file"
        ).__enter__()


def test_large_day_is_split_across_tasks_and_small_day_uses_one_task(spark, tmp_path):
    row_count = 6 * RECORDS_PER_BATCH + 5
    records = pa.table(
        {
            "timestamp": np.arange(row_count),
            "active_power": np.random.default_rng(0).random(row_count),
        }
    )
    pq.write_table(
        records,
        add_meter_file(tmp_path, sample(make_timestamp())),
        row_group_size=RECORDS_PER_BATCH + 1000,
    )
    for number in range(7):
        add_meter_file(tmp_path, sample(make_timestamp(1), channel=f"0{number}_x"))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        samples_df = read_meter_tree(spark, str(tmp_path))
    large_day_df = samples_df.filter("date_key = '20240311'")
    assert len(task_sizes(large_day_df)) >= 5
    assert task_sizes(samples_df.filter("date_key = '20240312'")) == [7]
    assert large_day_df.select(
        F.count("*"), F.count_distinct("timestamp_ms")
    ).first() == (row_count, row_count)


def test_deep_subtree_listing_is_distributed_across_tasks(spark, tmp_path):
    paths = [f"00/day/a/b/c/{number}/_x/.{number}" for number in range(40)]
    for path in (tmp_path / "tree" / name for name in (*paths, "top")):
        path.parent.mkdir(parents=True, exist_ok=True)
        path.touch()
    files_df = file_tree.list_files(spark, f"{tmp_path}/tree")
    assert_rows_equal(
        files_df.select("file_path"), [(path,) for path in (*paths, "top")]
    )
    assert files_df.select(F.count_distinct("_metadata.file_path")).first()[0] > 5


JOBS = {
    "staged": lambda data, output: build_features(data, output),
    "unstaged": lambda data, output: build_features(data, output, stage=False),
    "rebuild": lambda data, output: FullRebuild(data, output)
    .run()
    .filter("house = '00'"),
    "archive": lambda data, output: archive.extend_archive(
        data.table("hourly_archive"), data, output
    ),
}


@pytest.mark.parametrize("job", JOBS)
def test_feature_jobs_decode_each_file_once(spark, tmp_path, job):
    null_ts_sample = sample(make_timestamp(), timestamp_ms=None)
    add_meter_file(
        tmp_path / "meter_tree",
        sample(make_timestamp(), 10),
        null_ts_sample,
        null_ts_sample,
    )
    add_meter_file(
        tmp_path / "meter_tree", sample(make_timestamp(minutes=1), 30, date_key="_next")
    )
    append_parquet_file(
        tmp_path, "weather_raw", [make_observation(make_timestamp(), 0)]
    )
    for name in ("houses", "weather_pages", "hourly_archive"):
        append_parquet_file(tmp_path, name, [])
    StagingArea(spark, f"{tmp_path}/out").stage(
        frame(spark, "meter_samples", [sample(make_timestamp(), house="earlier")])
    )
    decode_count = spark.sparkContext.accumulator(0)
    original_slice_records = meter_tree.slice_records
    counting_udf = F.udf(lambda path: decode_count.add(1) or path)

    def slice_records_spy(address, fields, path, *slice_args):
        return original_slice_records(address, fields, counting_udf(path), *slice_args)

    with mock.patch.object(meter_tree, "slice_records", slice_records_spy):
        hourly_df = JOBS[job](DataFolder(spark, str(tmp_path)), f"{tmp_path}/out")
        assert_rows_equal(
            hourly_df.select("house", "ts", "ap_total"),
            [("00", make_timestamp(), 20.0)],
        )
    assert decode_count.value == 2
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected_samples.parquet")
    assert_rows_equal(
        rejected_df.select("active_power", "reason"), [(100.0, "no valid time")] * 2
    )
