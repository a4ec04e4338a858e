"""Tests for batch job outputs, idempotency and recovery from interrupted runs."""

import csv
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    append_parquet_file,
    add_meter_file,
    make_timestamp,
    backdate,
    frame,
    make_observation,
    page,
    sample,
    make_html_table,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    list_data_files,
    stop_before_commit,
)
from wattloom.channels import TOTAL, Channel
from wattloom.plans import archive, weather
from wattloom.plans.features import (
    FeatureSettings,
    FullRebuild,
    build_features,
    refresh_features,
)
from wattloom.plans.incremental import FeatureStore, HourlyPowerStore
from wattloom.plans.staging import StagingArea
from wattloom.queries import features_sql, meters_sql
from wattloom.schemas import SchemaError
from wattloom.sources.tables import DataFolder
from wattloom.storage.commit_log import CommitLog


def test_restaging_overwrites_only_input_partitions(spark, tmp_path):
    def make_partition_rows(house, power):
        return [
            sample(make_timestamp(), power, house=house),
            sample(make_timestamp(), power, house=house, timestamp_ms=None),
        ]

    staging = StagingArea(spark, str(tmp_path))
    staging.stage(
        frame(
            spark,
            "meter_samples",
            make_partition_rows("00", 1) + make_partition_rows("0", 1),
        )
    )
    for _ in range(2):
        staging.stage(frame(spark, "meter_samples", make_partition_rows("0", 2)))
    for stored_df in (staging.readings(), staging.rejected()):
        assert_rows_equal(
            stored_df.select("house", "active_power"), [("00", 1.0), ("0", 2.0)]
        )

    staging.stage(frame(spark, "meter_samples", make_partition_rows("0", 3)[:1]))
    assert_rows_equal(
        staging.summary().select("house", "readings", "rejected"),
        [("00", 1, 1), ("0", 1, 0)],
    )
    staging.stage(frame(spark, "meter_samples", make_partition_rows("0", 4)[1:]))
    assert_rows_equal(
        staging.summary().select("house", "readings", "rejected"),
        [("00", 1, 1), ("0", 0, 1)],
    )


def test_failed_staging_run_preserves_existing_partitions(spark, tmp_path):
    samples_df = frame(
        spark, "meter_samples", [sample(make_timestamp(day), day) for day in range(3)]
    )
    staging = StagingArea(spark, str(tmp_path))
    staging.stage(samples_df.filter("active_power < 2"))
    failing_expr = F.when(
        F.col("active_power") == 2, F.raise_error("lost executor")
    ).otherwise(-1.0)
    with pytest.raises(Exception, match="lost executor"):
        staging.stage(
            samples_df.repartition(3).withColumn("active_power", failing_expr)
        )
    assert_rows_equal(staging.readings().select("active_power"), [(0.0,), (1.0,)])
    staging.stage(samples_df)
    assert_rows_equal(
        staging.readings().select("active_power"), [(0.0,), (1.0,), (2.0,)]
    )


def test_loading_house_reads_only_its_partition(spark, tmp_path):
    names = ["00", "0", "", "a/b=%41 [*]", "집"]
    staging = StagingArea(spark, str(tmp_path))
    staging.stage(
        frame(
            spark,
            "meter_samples",
            [sample(make_timestamp(), house=name) for name in names],
        )
    )
    for name in names:
        assert_rows_equal(
            staging.house(name).select("house", "date_key"), [(name, "20240311")]
        )
        assert len(staging.house(name).inputFiles()) == 1
    assert staging.house("000").isEmpty()


def test_staging_late_arrivals_skips_unaffected_partitions_and_resumes_after_interruption(
    spark, tmp_path
):
    records = [
        sample(make_timestamp()),
        sample(make_timestamp(1)),
        sample(make_timestamp(1, 5), arrived_at=make_timestamp(9)),
        sample(make_timestamp(2), arrived_at=make_timestamp(5)),
    ]
    samples_df = frame(spark, "meter_samples", records)
    staging = StagingArea(spark, str(tmp_path))
    staging.stage_arrivals(samples_df, until=make_timestamp())
    assert staging.readings().isEmpty()

    staging.stage_arrivals(samples_df, until=make_timestamp(5))
    unaffected_files = list_data_files(tmp_path / "staged/house=00/date_key=20240311")
    with stop_before_commit(2):
        staging.stage_arrivals(samples_df)
    assert staging.loaded_until() == make_timestamp(5)

    staging.stage_arrivals(samples_df)
    files_before_rerun = list_data_files(tmp_path)
    staging.stage_arrivals(samples_df)
    assert (
        unaffected_files
        and unaffected_files < files_before_rerun == list_data_files(tmp_path)
    )
    expected_changes = [
        ("20240311", 1, 1, "kept"),
        ("20240312", 1, 2, "rewritten"),
        ("20240313", 0, 1, "added"),
    ]
    assert_rows_equal(
        staging.changes_since(make_timestamp(5)).drop("house"), expected_changes
    )


def test_stages_new_file_older_than_arrival_watermark(spark, tmp_path):
    first_sample = sample(make_timestamp(), 1, arrived_at=make_timestamp(5))
    late_sample = sample(make_timestamp(), 2, "01_TV", arrived_at=make_timestamp(2))
    staging = StagingArea(spark, str(tmp_path))
    staging.stage_arrivals(frame(spark, "meter_samples", [first_sample]))
    staging.stage_arrivals(
        frame(spark, "meter_samples", [first_sample, late_sample]),
        until=make_timestamp(3),
    )
    assert_rows_equal(staging.readings().select("active_power"), [(1.0,), (2.0,)])


def test_backdated_file_in_source_tree_restages_only_its_partition(spark, tmp_path):
    source_dir = tmp_path / "tree"
    staging = StagingArea(spark, f"{tmp_path}/out")
    for day in range(2):
        add_meter_file(source_dir, sample(make_timestamp(day), day))
    staging.stage_tree_arrivals(str(source_dir))
    unaffected_files = list_data_files(
        tmp_path / "out/staged/house=00/date_key=20240311"
    )
    backdate(add_meter_file(source_dir, sample(make_timestamp(1), 2, "01_TV")), days=60)
    staging.stage_tree_arrivals(str(source_dir))
    assert unaffected_files and unaffected_files < list_data_files(tmp_path)
    assert_rows_equal(
        staging.readings().select("active_power"), [(0.0,), (1.0,), (2.0,)]
    )


def test_rejects_new_readings_for_already_merged_week(spark, tmp_path):
    records = [
        sample(make_timestamp()),
        sample(make_timestamp(7)),
        sample(make_timestamp(8)),
    ]
    store = HourlyPowerStore(spark, str(tmp_path))
    store.merge_weeks(
        frame(spark, "meter_samples", records[:2]), until=make_timestamp(8).date()
    )
    store.merge_weeks(frame(spark, "meter_samples", records))
    assert store.read().count() == 3
    with pytest.raises(ValueError, match="merged with 2 readings and now has 3"):
        store.merge_weeks(
            frame(spark, "meter_samples", [*records, sample(make_timestamp(9))])
        )


def test_weekly_merges_resume_after_interruption(spark, awkward, tmp_path):
    store = HourlyPowerStore(spark, str(tmp_path))
    with stop_before_commit(3):
        store.merge_weeks(awkward.samples())
    assert store.batches() == ["week-2024-03-04", "week-2024-03-11"]
    store.merge_weeks(awkward.samples())
    assert_matches_sql(
        store.read().toArrow(), meters_sql.UPSERT_HOURLY_POWER, awkward.root
    )


def test_build_features_writes_in_time_order_and_stages_or_quarantines_every_row(
    spark, awkward, tmp_path
):
    timestamps = (
        build_features(awkward, str(tmp_path))
        .filter("house = '00'")
        .toArrow()["ts"]
        .to_pylist()
    )
    assert timestamps == sorted(timestamps)
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_samples.parquet")
    staging = StagingArea(spark, str(tmp_path))
    assert staging.readings().count() + rejected_df.count() == awkward.samples().count()
    assert_rows_equal(staging.house("07").select("house").distinct(), [("07",)])
    reason_counts_df = (
        spark.read.parquet(f"{tmp_path}/rejected_observations.parquet")
        .groupBy("reason")
        .count()
    )
    assert_rows_equal(reason_counts_df, [("invalid clock", 10), ("invalid date", 4)])


def test_build_features_for_one_house_preserves_other_staged_houses(spark, tmp_path):
    for name, records in (
        ("meter_samples", [sample(make_timestamp(), 2)]),
        ("weather_raw", []),
        ("houses", []),
    ):
        append_parquet_file(tmp_path, name, records)
    staging = StagingArea(spark, f"{tmp_path}/out")
    staging.stage(
        frame(
            spark,
            "meter_samples",
            [sample(make_timestamp(), 1), sample(make_timestamp(), 1, house="01")],
        )
    )
    build_features(
        DataFolder(spark, str(tmp_path)),
        f"{tmp_path}/out",
        FeatureSettings(houses=["00"]),
    )
    assert_rows_equal(
        staging.readings().select("house", "active_power"), [("00", 2.0), ("01", 1.0)]
    )


@pytest.mark.parametrize(
    "channels",
    [
        [Channel.named("TV")],
        *(
            [TOTAL, Channel("TV", "w", "var", name)]
            for name in ("W", "AP_total", "hour", "_day")
        ),
    ],
)
def test_channel_map_requires_total_and_non_conflicting_column_names(channels):
    with pytest.raises(SchemaError, match="channel map"):
        FeatureSettings(channels=channels)


def test_extend_archive_upserts_new_values_idempotently(spark, tmp_path):
    samples = [sample(make_timestamp(), 5), sample(make_timestamp(hours=1), 6)]
    for name, records in (
        ("meter_samples", samples),
        ("weather_raw", []),
        ("houses", []),
    ):
        append_parquet_file(tmp_path, name, records)
    archived_rows = [
        {"house": "00", "ts": ts, "ap_total": 1.0, "ap_tv": 2.0}
        for ts in (make_timestamp(-3), make_timestamp(), make_timestamp())
    ]
    source = DataFolder(spark, str(tmp_path))
    target = DataFolder(spark, f"{tmp_path}/a", strict=True)
    merged_df = archive.extend_archive(
        frame(spark, "hourly_archive", archived_rows), source, target.root
    )
    expected = [(1.0, 2.0, "archived"), (5.0, 2.0, "both"), (6.0, None, "new")]
    assert_rows_equal(merged_df.select("ap_total", "ap_tv", "origin"), expected)

    history_df = target.table("hourly_archive")
    assert_rows_equal(
        archive.extend_archive(history_df, source, f"{tmp_path}/b").drop("origin"),
        history_df,
    )
    with pytest.raises(ValueError, match="overwritten"):
        archive.extend_archive(history_df, source, target.root)


def test_rebuild_skips_completed_stages_after_repeated_interruptions(
    spark, awkward, tmp_path
):
    stage_outputs = {
        "observations": "weather_raw.csv",
        "weather": "weather_gaps.csv",
        "readings": "staged",
    }
    committed_files = set()
    commit_log = CommitLog(spark, f"{tmp_path}/progress")
    for commit_number in (1, 2, 1, 2, 1):
        with stop_before_commit(min(commit_number, 4 - len(commit_log))):
            FullRebuild(awkward, str(tmp_path)).run()
        committed_files = committed_files.union(
            *(
                list_data_files(tmp_path / stage_outputs[stage])
                for stage in commit_log.batches()
            )
        )
        if (tmp_path / "features.csv").exists():
            break
    (tmp_path / "features.csv/part-half-written.csv").write_text("house,ts\n00,2024-")

    features_df = FullRebuild(awkward, str(tmp_path)).run()
    assert_matches_sql(features_df.toArrow(), features_sql.FULL_REBUILD, awkward.root)
    assert len(committed_files) >= 3 and committed_files < list_data_files(tmp_path)
    with pytest.raises(ValueError, match="other settings"):
        FullRebuild(awkward, str(tmp_path), FeatureSettings(threshold=5)).run()


def test_rebuild_rejects_input_schema_mismatch(spark, awkward_dir, tmp_path):
    shutil.copytree(
        awkward_dir, tmp_path / "data", ignore=shutil.ignore_patterns("weather_pages*")
    )
    pq.write_table(pa.table({"page_id": [1]}), tmp_path / "data/weather_pages.parquet")
    with pytest.raises(SchemaError, match="html should be string"):
        FullRebuild(DataFolder(spark, f"{tmp_path}/data"), f"{tmp_path}/out").run()


def test_late_sample_updates_filled_values_only_for_affected_house(spark, tmp_path):
    def apply_batch(batch_id, samples):
        empty_dfs = frame(spark, "weather_raw", []), frame(spark, "houses", [])
        store.update(batch_id, frame(spark, "meter_samples", samples), *empty_dfs)

    def read_house_features():
        return (
            store.read()
            .filter("house = '00'")
            .select(F.hour("ts"), "ap_total", "action")
        )

    store = FeatureStore(spark, str(tmp_path))
    apply_batch(
        "first",
        [
            sample(make_timestamp(), 10),
            sample(make_timestamp(hours=2), 30),
            sample(make_timestamp(), house="01"),
        ],
    )
    initial_files = list_data_files(tmp_path / "features")
    late_samples = [sample(make_timestamp(), 20), sample(make_timestamp(hours=3), 40)]
    with stop_before_commit(2):
        apply_batch("late", late_samples)
    assert_rows_equal(
        read_house_features().drop("action"), [(0, 10.0), (1, 10.0), (2, 30.0)]
    )

    # Corrupt the files in the other house's bucket so that any attempt to read them fails.
    houses_by_file = {
        path: pq.read_table(path)["house"].to_pylist()
        for path in list_data_files(tmp_path)
    }
    other_bucket_backup = {
        path: path.read_bytes()
        for path, houses in houses_by_file.items()
        if "01" in houses
    }
    for path in other_bucket_backup:
        path.write_bytes(b"garbage")
    for _ in range(2):
        apply_batch("late", late_samples)
    assert (
        sum(
            path.write_bytes(content) > 0
            for path, content in other_bucket_backup.items()
        )
        == 2
    )
    assert_rows_equal(
        read_house_features(),
        [
            (0, 15.0, "updated"),
            (1, 15.0, "updated"),
            (2, 30.0, "unchanged"),
            (3, 40.0, "inserted"),
        ],
    )
    written_df = spark.read.parquet(
        *map(str, list_data_files(tmp_path / "features") - initial_files)
    )
    assert written_df.filter("house = '01'").isEmpty()


def test_refresh_fills_arbitrary_numeric_columns(spark):
    saved_df = spark.createDataFrame(
        [
            ("00", make_timestamp(), 20.0, 3, "Fair", 0),
            ("00", make_timestamp(hours=1), float("nan"), None, None, None),
        ],
        "house string, ts timestamp_ntz, ap_tv double, `guests-home` long, condition_cat string, i_tv int",
    )
    refreshed_df = refresh_features(saved_df).select(
        "hour", "ap_tv", "guests-home", "condition_cat", "i_tv"
    )
    assert_rows_equal(refreshed_df, [(0, 20.0, 3, "Fair", 1), (1, 20.0, 3, None, 1)])


def test_merge_pages_overwrites_whole_day_and_ignores_stale_pages(spark, tmp_path):
    def make_page_df(page_id, temperature):
        return frame(
            spark,
            "weather_pages",
            [page(page_id, make_html_table([["1:00 AM", temperature]]))],
        )

    store = weather.ObservationStore(spark, str(tmp_path))
    store.seed(
        frame(
            spark,
            "weather_raw",
            [
                make_observation(make_timestamp(), 0),
                make_observation(make_timestamp(0, 1), 1),
                make_observation(make_timestamp(1), 0),
            ],
        )
    )
    with stop_before_commit():
        store.merge_pages(make_page_df(5, "new"))
    assert_rows_equal(store.read().groupBy("action").count(), [("kept", 3)])

    for page_df in (
        make_page_df(5, "new"),
        make_page_df(5, "new"),
        make_page_df(4, "older"),
        make_page_df(6, "N/A"),
    ):
        store.merge_pages(page_df)
    stored_df = store.read().select("temperature", "page_id", "action")
    assert_rows_equal(stored_df, [("new", 5, "replaced"), ("41 F", None, "kept")])


def test_malformed_lines_are_quarantined_with_reason(spark, awkward, tmp_path):
    assert (
        weather.load_weather_lines(awkward.table("weather_csv"), str(tmp_path)).count()
        == 6
    )
    reason_counts = dict(
        spark.read.parquet(f"{tmp_path}/rejected_lines.parquet")
        .groupBy("reason")
        .count()
        .collect()
    )
    invalid_field_counts = {
        f"invalid {name}": 2
        for name in ("wind_speed_int", "temp_int", "wind_gust_int", "pressure_float")
    }
    assert reason_counts == {
        "wrong number of fields": 6,
        "invalid ts": 6,
        **invalid_field_counts,
    }


def test_unmatched_patches_are_quarantined(spark, tmp_path):
    patch = {
        "house": "00",
        "ts": make_timestamp(),
        "column_name": "ap_tv",
        "new_value": 5.0,
        "issued_at": make_timestamp(9),
    }
    records = [
        patch,
        patch | {"column_name": "AP_TV"},
        patch | {"ts": make_timestamp(1)},
    ]
    patches_df = frame(
        spark,
        "hourly_patches",
        [row | {"patch_id": patch_id} for patch_id, row in enumerate(records)],
    )
    hourly_df = frame(
        spark, "hourly_archive", [{"house": "00", "ts": make_timestamp()}]
    )
    assert_rows_equal(
        archive.write_patched_history(hourly_df, patches_df, str(tmp_path)).select(
            "ap_tv", "patched"
        ),
        [(5.0, 1)],
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_patches.parquet").select(
        "patch_id", "reason"
    )
    assert_rows_equal(
        rejected_df, [(1, "unknown column"), (2, "no such house and hour")]
    )


def test_export_overwrites_previous_output_with_one_sorted_file_per_house(
    awkward, tmp_path
):
    archive.export_houses(awkward.hours(), str(tmp_path))
    archive.export_houses(awkward.hours().filter("house IN ('00', '0')"), str(tmp_path))
    houses = []
    for path in list_data_files(tmp_path):
        with path.open(encoding="utf-8", newline="") as file:
            records = list(csv.DictReader(file))
        assert [int(record["row_no"]) for record in records] == list(
            range(len(records))
        )
        assert [record["ts"] for record in records] == sorted(
            record["ts"] for record in records
        )
        houses += {record["house"] for record in records}
    assert sorted(houses) == ["0", "00"]
