"""Small partitions are written, listed and read inside tasks, and the table stays readable by Spark's own reader."""

import re
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.builders import (
    append_parquet_file,
    add_meter_file,
    make_timestamp,
    frame,
    sample,
)
from tests.support import assert_rows_equal, list_data_files
from wattloom.plans.features import FullRebuild, build_features
from wattloom.plans.staging import StagingArea
from wattloom.schemas import STAGED_SAMPLES
from wattloom.sources import file_tree
from wattloom.sources.tables import DataFolder
from wattloom.sources.tree_journal import TreeStream
from wattloom.storage import reading_store, unit_files
from wattloom.streaming.staging import StreamingStage


def get_file_writers(root: Path) -> list[str]:
    """Return the writer ("arrow" or "spark") of each staged file, sorted by path."""
    created_by = (
        pq.read_metadata(path).created_by
        for path in sorted(list_data_files(root / "staged"))
    )
    return ["arrow" if "arrow" in name else "spark" for name in created_by]


def get_decoded_columns(df, capsys) -> list[str]:
    """Return the output columns of the small-partition Arrow reader, parsed from the physical plan."""
    df.explain()
    return re.findall(
        r"(\w+)#", re.search(r"MapInArrow .*?, \[(.*?)\]", capsys.readouterr().out)[1]
    )


def make_two_day_folder(spark, folder: Path) -> DataFolder:
    append_parquet_file(
        folder, "meter_samples", [sample(make_timestamp(day)) for day in range(2)]
    )
    for name in ("weather_raw", "weather_pages", "houses"):
        append_parquet_file(folder, name, [])
    return DataFolder(spark, str(folder))


def test_full_rebuild_does_not_list_partitions_on_driver(spark, tmp_path):
    assert (
        FullRebuild(make_two_day_folder(spark, tmp_path / "in"), str(tmp_path))
        .run()
        .count()
        == 25
    )
    assert get_file_writers(tmp_path) == ["arrow"] * 2
    assert not [
        name
        for name in StagingArea(spark, str(tmp_path)).samples().inputFiles()
        if "/staged/" in name
    ]


def test_late_data_overwrites_only_affected_partition_file(spark, tmp_path):
    samples = frame(
        spark,
        "meter_samples",
        [
            sample(make_timestamp()),
            sample(make_timestamp(1)),
            sample(make_timestamp(1, 5), arrived_at=make_timestamp(9)),
        ],
    )
    staging = StagingArea(spark, str(tmp_path))
    staging.stage_arrivals(samples, until=make_timestamp(5))
    unchanged_file, rewritten_file = sorted(list_data_files(tmp_path / "staged"))
    original_mtime = unchanged_file.stat().st_mtime_ns
    staging.stage_arrivals(samples)
    assert list_data_files(tmp_path / "staged") == {unchanged_file, rewritten_file}
    assert (
        unchanged_file.stat().st_mtime_ns == original_mtime
        and pq.read_metadata(rewritten_file).num_rows == 2
    )


def test_overwrite_leaves_no_stale_rows_when_partition_grows_and_shrinks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(reading_store, "_ROWS_PER_TASK", 2)
    staging = StagingArea(spark, str(tmp_path))
    for copies, writer in ((1, "arrow"), (3, "spark"), (2, "spark")):
        staging.stage(
            frame(
                spark,
                "meter_samples",
                [sample(make_timestamp(), copies)] * copies
                + [sample(make_timestamp(1), 0)],
            )
        )
        assert get_file_writers(tmp_path) == [writer, "arrow"]
        assert_rows_equal(
            staging.readings().select("active_power"), [(0,), *[(copies,)] * copies]
        )


def test_spark_reads_same_rows_for_special_partition_values_and_multi_batch_partitions(
    spark, tmp_path
):
    partition_values = ["00", "0", "", "a/b=%41 [*]", "_x", "집"]
    records = [
        sample(make_timestamp(ms=7), house=value, date_key=value)
        for value in partition_values
    ] + [sample(make_timestamp(), timestamp_ms=None)]
    staging = StagingArea(spark, str(tmp_path))
    staging.stage(
        frame(
            spark,
            "meter_samples",
            records + [sample(make_timestamp(1), house="dense")] * 70_000,
        )
    )
    # Simulate a partial file left behind by a killed task.
    (tmp_path / "staged/house=00/date_key=00/.draft-0").write_bytes(b"half")
    assert get_file_writers(tmp_path) == ["arrow"] * 8
    native_df = (
        spark.read.schema(STAGED_SAMPLES)
        .parquet(f"{tmp_path}/staged")
        .fillna("", ["house", "date_key"])
    )
    assert_rows_equal(
        *(
            df.groupBy(*STAGED_SAMPLES.names).count()
            for df in (staging.samples(), native_df)
        )
    )
    assert_rows_equal(
        staging.house("00").select("date_key", "ts"), [("00", make_timestamp(ms=7))]
    )
    assert staging.house("dense").count() == 70_000


def test_build_features_writes_small_partitions_with_arrow(spark, tmp_path):
    assert (
        build_features(
            make_two_day_folder(spark, tmp_path / "in"), str(tmp_path)
        ).count()
        == 25
    )
    assert get_file_writers(tmp_path) == ["arrow"] * 2


def test_append_adds_one_file_per_batch_and_stage_overwrites_partition(spark, tmp_path):
    staging = StagingArea(spark, str(tmp_path))
    for batch_id in range(2):
        staging.append(
            frame(
                spark, "meter_samples", [sample(make_timestamp(), batch_id)] * 2
            ).repartition(2),
            batch_id,
        )
    assert get_file_writers(tmp_path) == ["arrow"] * 2
    assert_rows_equal(
        staging.readings().select("active_power"), [(0,), (0,), (1,), (1,)]
    )
    staging.stage(frame(spark, "meter_samples", [sample(make_timestamp(), 5)]))
    assert_rows_equal(staging.house("00").select("active_power"), [(5,)])


def test_tree_stream_stages_small_folders_with_arrow_and_large_with_spark(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(reading_store, "_ROWS_PER_TASK", 2)
    add_meter_file(tmp_path / "tree", sample(make_timestamp(), 1))
    add_meter_file(tmp_path / "tree", *[sample(make_timestamp(1), 2)] * 3)
    summary = StreamingStage(spark, str(tmp_path)).run(TreeStream(f"{tmp_path}/tree"))
    assert get_file_writers(tmp_path) == ["arrow", "spark"]
    assert_rows_equal(summary.select("readings", "power_sum"), [(1, 1.0), (3, 6.0)])


def test_expand_folders_combines_listings_into_one_batch(tmp_path):
    folders = [
        add_meter_file(tmp_path, sample(make_timestamp(day))).parent.relative_to(
            tmp_path
        )
        for day in range(20)
    ]
    nulls = pa.nulls(len(folders), pa.int64())
    input_batch = pa.record_batch(
        [list(map(str, folders)), nulls, nulls], file_tree.LISTING_SCHEMA.names
    )
    assert [
        len(batch)
        for batch in file_tree._expand_folders([input_batch], tmp_path.as_uri())
        if len(batch)
    ] == [20]


def test_summary_prunes_unused_columns(spark, tmp_path, capsys):
    staging = StagingArea(spark, str(tmp_path))
    staging.stage(
        frame(
            spark,
            "meter_samples",
            [
                sample(make_timestamp()),
                sample(make_timestamp(0, 1)),
                sample(make_timestamp(), timestamp_ms=None),
            ],
        )
    )
    summary = staging.summary()
    assert get_decoded_columns(summary, capsys) == [
        "house",
        "date_key",
        "appliance",
        "ts",
        "reason",
    ]
    assert_rows_equal(
        summary, [("00", "20240311", 2, 1, 1, make_timestamp(), make_timestamp(0, 1))]
    )


def test_initial_load_skips_name_comparison_and_folder_listing(spark, tmp_path):
    staging = StagingArea(spark, str(tmp_path))
    with mock.patch.object(
        unit_files, "write_files", wraps=unit_files.write_files
    ) as write_spy:
        for power in (1, 2):
            staging.stage(
                frame(
                    spark,
                    "meter_samples",
                    [
                        sample(make_timestamp(), power, house=house)
                        for house in ("00", "0")
                    ],
                )
            )
            assert_rows_equal(staging.house("00").select("active_power"), [(power,)])
    assert [call.args[4] for call in write_spy.call_args_list] == [False, True]
    assert all(call.kwargs["numbers_differ"] for call in write_spy.call_args_list)


def test_partition_id_collision_preserves_all_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        unit_files, "unit_number", lambda: F.length("house").cast("long")
    )
    monkeypatch.setattr(unit_files, "tasks_for_files", lambda *_: 1)
    records = [
        sample(make_timestamp(), power, house=house)
        for power in range(3)
        for house in ("00", "01")
    ]
    staging = StagingArea(spark, str(tmp_path))
    staging.stage(frame(spark, "meter_samples", records))
    assert_rows_equal(
        staging.samples("house", "active_power"),
        [(row["house"], row["active_power"]) for row in records],
    )


def test_streaming_summary_prunes_unused_columns(spark, tmp_path, capsys):
    append_parquet_file(
        tmp_path,
        "meter_samples",
        [
            sample(make_timestamp(), 1),
            sample(make_timestamp(0, 1), 2),
            sample(make_timestamp(), 4, timestamp_ms=None),
        ],
    )
    summary = StreamingStage(spark, f"{tmp_path}/job").run(
        DataFolder(spark, str(tmp_path)).stream("meter_samples")
    )
    assert get_decoded_columns(summary, capsys) == [
        "house",
        "date_key",
        "appliance",
        "ts",
        "active_power",
        "reason",
    ]
    assert_rows_equal(
        summary,
        [("00", "20240311", "total", 2, make_timestamp(), make_timestamp(0, 1), 3.0)],
    )
