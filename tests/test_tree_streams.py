"""Streams of a changing tree equal a batch read of it. The stray and broken files are made up for the tests."""

import os
import shutil
import time
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.builders import (
    append_parquet_file,
    add_meter_file,
    make_timestamp,
    frame,
    make_observation,
    sample,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    list_data_files,
    stop_before_commit,
)
from wattloom.concurrency import run_concurrently
from wattloom.plans.staging import StagingArea
from wattloom.queries import streams_sql
from wattloom.sources import tree_journal
from wattloom.sources.meter_tree import read_meter_tree
from wattloom.sources.tables import DataFolder
from wattloom.sources.tree_journal import TreeJournal, TreeStream
from wattloom.storage.workspace import get_shared_folder
from wattloom.streaming import meters
from wattloom.streaming.power_with_weather import PowerWithWeather
from wattloom.streaming.staging import StreamingStage

SQL_BY_STREAM = {
    meters.HourlyPower: streams_sql.STREAM_HOURLY_POWER,
    meters.ClosedHours: streams_sql.STREAM_LATE_SAMPLES,
    meters.LatestSamples: streams_sql.STREAM_LATEST_SAMPLES,
    meters.RollingDemand: streams_sql.STREAM_ROLLING_DEMAND,
    meters.ApplianceSwitches: streams_sql.STREAM_APPLIANCE_SWITCHES,
    meters.MeterSessions: streams_sql.STREAM_METER_SESSIONS,
}


@pytest.fixture
def tree(tmp_path) -> Path:
    return tmp_path / "data" / "meter_tree"


def truncate_file(path: Path) -> None:
    path.write_bytes(path.read_bytes()[:-9])


def corrupt_footer(path: Path) -> None:
    content = path.read_bytes()
    length = int.from_bytes(content[-8:-4], "little")
    path.write_bytes(content[: -8 - length] + b"\xff" * length + content[-8:])


def load_unread_files_report(spark, output):
    return spark.read.parquet(f"{output}/unread_files.parquet").select(
        "file_path", "reason"
    )


def test_staging_follows_files_that_break_mend_change_and_go(spark, tree, tmp_path):
    steady = sample(make_timestamp(), 1)
    hidden = sample(
        make_timestamp(), 2, date_key="_20240311", file_name="_TV.parquet.gzip"
    )
    add_meter_file(tree, steady)
    add_meter_file(tree, hidden)
    truncate_file(add_meter_file(tree, sample(make_timestamp(1), 3)))
    breaking = add_meter_file(tree, sample(make_timestamp(2), 4))
    renamed = add_meter_file(tree, sample(make_timestamp(3), 5, "00_total.tmp"))
    add_meter_file(tree, sample(make_timestamp(4), 6))
    job = StreamingStage(spark, f"{tmp_path}/job")
    stream = TreeStream(str(tree))
    job.run(stream)
    assert_rows_equal(
        StagingArea(spark, job.root).house("00").select("active_power"),
        [(1,), (2,), (4,), (5,), (6,)],
    )
    assert_rows_equal(
        load_unread_files_report(spark, job.root),
        [("00/20240312/00_total.parquet.gzip", "unreadable")],
    )

    untouched = list_data_files(tmp_path / "job/staged/house=00/date_key=20240311")
    add_meter_file(tree, hidden | {"active_power": 20}, hidden | {"timestamp_ms": None})
    add_meter_file(tree, sample(make_timestamp(1), 3))
    corrupt_footer(breaking)
    renamed.rename(renamed.with_name("00_total.parquet.gzip"))
    shutil.rmtree(tree / "00/20240315")
    job.run(stream)
    assert_rows_equal(
        StagingArea(spark, job.root).house("00").select("active_power"),
        [(1,), (20,), (3,), (5,)],
    )
    assert_rows_equal(
        job.area.rejected().select("file_name", "reason"),
        [("_TV.parquet.gzip", "no valid time")],
    )
    assert_rows_equal(
        load_unread_files_report(spark, job.root),
        [("00/20240313/00_total.parquet.gzip", "unreadable")],
    )
    assert_rows_equal(
        job.read_by_file(stream).select("status", "readings"),
        [("unreadable", 0), *[("usable", 1)] * 4],
    )

    written = list_data_files(tmp_path / "job/staged")
    job.run(stream)
    assert untouched and untouched < written == list_data_files(tmp_path / "job/staged")
    assert len(list((tmp_path / "job/journal").iterdir())) == 2
    assert not list(Path(urlparse(get_shared_folder(spark)).path).glob("poll-*"))


def test_polls_read_summaries_in_place_of_the_history_also_after_a_stop(
    spark, tree, tmp_path, monkeypatch
):
    monkeypatch.setattr(tree_journal, "_PARTS_PER_SUMMARY", 2)

    def journal():
        return TreeJournal(spark, TreeStream(str(tree)), f"{tmp_path}/job")

    def assert_polled(tables, records):
        journal().poll()
        seen = journal().files()
        assert_rows_equal(
            seen.select("file_path", "records"),
            [(str(path.relative_to(tree)), n) for path, n in records],
        )
        assert len({Path(name).parent for name in seen.inputFiles()}) == tables

    steady = add_meter_file(tree, sample(make_timestamp(), 1))
    removed = add_meter_file(tree, sample(make_timestamp(1), 2))
    journal().poll()
    growing = add_meter_file(tree, sample(make_timestamp(2), 3))
    with stop_before_commit(1):
        journal().poll()
    add_meter_file(tree, *[sample(make_timestamp(2), 3)] * 2)
    assert_polled(3, [(steady, 1), (removed, 1), (growing, 2)])
    add_meter_file(tree, *[sample(make_timestamp(2), 3)] * 3)
    assert_polled(1, [(steady, 1), (removed, 1), (growing, 3)])
    shutil.rmtree(removed.parent)
    assert_polled(2, [(steady, 1), (growing, 3)])
    for records, tables in ((4, 2), (5, 3), (6, 1)):
        add_meter_file(tree, *[sample(make_timestamp(2), 3)] * records)
        assert_polled(tables, [(steady, 1), (growing, records)])
    assert len(list((tmp_path / "job/journal").iterdir())) == 8


def test_every_table_forgets_what_rewritten_files_held(spark, tree, tmp_path):
    journal = TreeJournal(spark, TreeStream(str(tree)), str(tmp_path))
    tables = [table(spark, f"{tmp_path}/{table.__name__}") for table in SQL_BY_STREAM]

    def take(number):
        journal.poll()
        folders = journal.read(
            spark.read.parquet(f"{tmp_path}/journal/*").filter(f"poll = {number}")
        )
        run_concurrently(
            spark,
            *(
                lambda table=table: table.take_folders(folders, number)
                for table in tables
            ),
        )

    for channel in ("00_total", "01_TV"):
        add_meter_file(
            tree,
            sample(make_timestamp(), 10, channel),
            sample(make_timestamp(1), 90, channel),
            sample(make_timestamp(9), 0, channel),
        )
        add_meter_file(
            tree,
            sample(make_timestamp(1, minutes=5), 5, channel),
            sample(make_timestamp(hours=23), 70, channel),
        )
    lost = add_meter_file(tree, sample(make_timestamp(), house="07"))
    take(1)
    for channel in ("00_total", "01_TV"):
        add_meter_file(
            tree,
            sample(make_timestamp(), 30, channel),
            sample(make_timestamp(hours=23.5), 1, channel),
        )
    truncate_file(lost)
    take(2)

    read_meter_tree(spark, str(tree)).write.parquet(f"{tmp_path}/meter_samples.parquet")
    for table, statement in zip(tables, SQL_BY_STREAM.values()):
        assert_matches_sql(table.read().toArrow(), statement, str(tmp_path))
    assert_rows_equal(
        tables[1].late_readings().select("active_power"), [(30,), (1,), (5,), (70,)]
    )


def test_joined_hours_follow_a_file_that_changes_while_the_stream_is_stopped(
    spark, tree, tmp_path
):
    def run():
        return job.run(data.stream("meter_samples"), data.stream("weather_raw"))

    append_parquet_file(
        tree.parent,
        "weather_raw",
        [
            make_observation(make_timestamp(), 0),
            make_observation(make_timestamp(2), 0, temperature="50 F"),
        ],
    )
    job = PowerWithWeather(
        spark,
        f"{tmp_path}/job",
        frame(spark, "houses", [{"house": "00", "station": "S1"}]),
    )
    data = DataFolder(spark, str(tree.parent))
    add_meter_file(tree, sample(make_timestamp(), 10), sample(make_timestamp(1), 20))
    assert_rows_equal(
        run().select("ts", "ap_total", "temp_int"),
        [(make_timestamp(), 10.0, 41), (make_timestamp(1), 20.0, None)],
    )
    add_meter_file(tree, sample(make_timestamp(), 11), sample(make_timestamp(5), 21))
    with stop_before_commit(3):
        run()
    add_meter_file(tree, sample(make_timestamp(), 12), sample(make_timestamp(2), 22))
    assert_rows_equal(
        run().select("ts", "ap_total", "temp_int"),
        [(make_timestamp(), 12.0, 41), (make_timestamp(2), 22.0, 50)],
    )


def test_a_running_stream_polls_by_itself_and_may_keep_removed_folders(
    spark, tree, tmp_path
):
    def wait_for(folder):
        deadline = time.monotonic() + 120
        while not (tmp_path / "job/staged/house=00" / folder).exists():
            assert time.monotonic() < deadline and all(
                query.isActive for query in queries
            )
            time.sleep(0.1)
        queries[0].processAllAvailable()

    add_meter_file(tree, sample(make_timestamp(), 1))
    job = StreamingStage(spark, f"{tmp_path}/job")
    queries = job.start(TreeStream(str(tree), keep_removed=True), interval="1 second")
    try:
        wait_for("date_key=20240311")
        os.rename(tree / "00/20240311", tree / "00/20240312")
        wait_for("date_key=20240312")
    finally:
        for query in queries:
            query.stop()
    assert_rows_equal(
        job.area.readings().select("date_key"), [("20240311",), ("20240312",)]
    )


def test_a_batch_load_reports_a_broken_file_and_empties_its_unit(spark, tree, tmp_path):
    area = StagingArea(spark, str(tmp_path))
    area.stage(frame(spark, "meter_samples", [sample(make_timestamp())]))
    truncate_file(add_meter_file(tree, sample(make_timestamp())))
    area.stage_tree_arrivals(str(tree))
    assert area.samples().isEmpty()
    assert_rows_equal(
        load_unread_files_report(spark, tmp_path),
        [("00/20240311/00_total.parquet.gzip", "unreadable")],
    )


def test_a_replayed_append_adds_only_what_a_killed_one_left_out(spark, tmp_path):
    area = StagingArea(spark, str(tmp_path))
    staged = tmp_path / "staged"
    area.stage(frame(spark, "meter_samples", [sample(make_timestamp(), 0)]))
    batch = frame(
        spark,
        "meter_samples",
        [sample(make_timestamp(day), day) for day in (0, 0, 1, 2)],
    )
    area.append(batch, 0)

    # As after a kill: one unit is published, one is finished but not published, and one was never written.
    finished = staged / "_temporary/0/task_202401010000_0001_m_000000/house=00"
    finished.mkdir(parents=True)
    (staged / "house=00/date_key=20240312").rename(finished / "date_key=20240312")
    shutil.rmtree(staged / "house=00/date_key=20240313")
    for _ in range(2):
        area.append(batch, 0)
    assert_rows_equal(
        area.house("00").select("active_power"), [(0,), (0,), (0,), (1,), (2,)]
    )
