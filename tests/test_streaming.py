"""Tests that streaming results match batch results regardless of batch boundaries, arrival order and restarts."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.awkward_data import generate_edge_case_tables
from tests.builders import (
    append_parquet_file,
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
from wattloom.queries import streams_sql
from wattloom.sources.tables import DataFolder
from wattloom.streaming import meters, weather
from wattloom.streaming.forecast_errors import ForecastErrors
from wattloom.streaming.power_with_weather import PowerWithWeather
from wattloom.streaming.staging import StreamingStage

TABLES = generate_edge_case_tables()

STREAMS = [
    (meters.HourlyPower, "meter_samples", streams_sql.STREAM_HOURLY_POWER),
    (meters.ClosedHours, "meter_samples", streams_sql.STREAM_LATE_SAMPLES),
    (meters.LatestSamples, "meter_samples", streams_sql.STREAM_LATEST_SAMPLES),
    (meters.RollingDemand, "meter_samples", streams_sql.STREAM_ROLLING_DEMAND),
    (meters.ApplianceSwitches, "meter_samples", streams_sql.STREAM_APPLIANCE_SWITCHES),
    (meters.MeterSessions, "meter_samples", streams_sql.STREAM_METER_SESSIONS),
    (weather.WeatherFromPages, "weather_pages", streams_sql.STREAM_CLEAN_WEATHER),
    (weather.WeatherCoverage, "weather_raw", streams_sql.STREAM_WEATHER_COVERAGE),
]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to an input table as a new file and returns the table's stream."""

    def append_and_stream(table_name, records):
        append_parquet_file(tmp_path / "input", table_name, records)
        return DataFolder(spark, str(tmp_path / "input")).stream(
            table_name, max_files_per_batch=1
        )

    return append_and_stream


@pytest.mark.parametrize(
    ("table", "source", "statement"),
    STREAMS,
    ids=[stream[0].__name__ for stream in STREAMS],
)
def test_out_of_order_batches_match_sql_after_restart(
    spark, awkward_dir, tmp_path, deliver, table, source, statement
):
    deliver(source, TABLES[source][::2])
    stream = deliver(source, TABLES[source][1::2])
    with stop_before_commit(2):
        table(spark, f"{tmp_path}/job").run(stream)
    assert_matches_sql(
        table(spark, f"{tmp_path}/job").run(stream).toArrow(), statement, awkward_dir
    )


def test_replaying_committed_batch_is_idempotent(spark, awkward, tmp_path):
    table = meters.ClosedHours(spark, str(tmp_path))
    for _ in range(2):
        table.take(table.prepare(awkward.samples()), 0)
    result = table.read().toArrow()
    assert_matches_sql(result, streams_sql.STREAM_LATE_SAMPLES, awkward.root)
    assert (
        spark.read.parquet(f"{tmp_path}/late").count()
        == sum(result["late"].to_pylist())
        > 0
    )


def test_staging_recovers_from_mid_batch_failure_without_loss_or_duplicates(
    spark, awkward_dir, tmp_path, deliver
):
    samples = TABLES["meter_samples"]
    job = StreamingStage(spark, f"{tmp_path}/job")
    committed_summary = job.run(deliver("meter_samples", samples[::2])).toArrow()
    failing_expr = F.when(
        F.col("house") == "07", F.raise_error("lost executor")
    ).otherwise(F.col("active_power"))
    with pytest.raises(Exception, match="lost executor"):
        job.run(
            deliver("meter_samples", samples[1::2]).withColumn(
                "active_power", failing_expr
            )
        )
    assert_rows_equal(job.read(), committed_summary)
    for _ in range(2):
        summary = job.run(deliver("meter_samples", [])).toArrow()
    assert_matches_sql(summary, streams_sql.STREAM_STAGE_READINGS, awkward_dir)
    assert job.area.rejected().count() == len(samples) - sum(
        summary["readings"].to_pylist()
    )


def test_power_weather_join_is_independent_of_arrival_order(
    spark, awkward, tmp_path, deliver
):
    samples = TABLES["meter_samples"]
    observations = TABLES["weather_raw"]
    job = PowerWithWeather(spark, f"{tmp_path}/job", awkward.table("houses"))
    job.run(deliver("meter_samples", []), deliver("weather_raw", observations[::2]))
    streams = deliver("meter_samples", samples), deliver("weather_raw", [])
    with stop_before_commit(3):
        job.run(*streams)
    result_df = job.run(streams[0], deliver("weather_raw", observations[1::2]))
    assert_matches_sql(
        result_df.toArrow(), streams_sql.STREAM_POWER_WITH_WEATHER, awkward.root
    )


def test_redelivered_hours_are_scored_once_against_first_forecast(
    spark, awkward, tmp_path, deliver
):
    records = TABLES["hourly_archive"]
    history_df = awkward.hours("ap_total")
    for batch, training_df in (
        (records[::2], history_df),
        (records, history_df.limit(0)),
    ):
        job = ForecastErrors(spark, f"{tmp_path}/job", date(2024, 3, 4))
        job.fix_forecast(training_df)
        result_df = job.run(deliver("hourly_archive", batch))
    assert_matches_sql(
        result_df.toArrow(), streams_sql.STREAM_FORECAST_ERRORS, awkward.root
    )


def test_late_reading_retracts_reported_switch(spark, tmp_path, deliver):
    job = meters.ApplianceSwitches(spark, f"{tmp_path}/job")
    initial_df = job.run(
        deliver(
            "meter_samples",
            [
                sample(make_timestamp(), 0, "01_TV"),
                sample(make_timestamp(4), 90, "01_TV"),
            ],
        )
    )
    assert_rows_equal(
        initial_df.select("ts", "previous_ts"), [(make_timestamp(4), make_timestamp())]
    )
    updated_df = job.run(
        deliver("meter_samples", [sample(make_timestamp(2), 90, "01_TV")])
    )
    assert_rows_equal(
        updated_df.select("ts", "previous_ts"), [(make_timestamp(2), make_timestamp())]
    )


def test_newer_page_without_valid_timestamps_clears_its_day(spark, tmp_path, deliver):
    table = weather.WeatherFromPages(spark, f"{tmp_path}/job")
    valid_html = make_html_table([["1:00 AM", "41 F"]])
    invalid_time_html = make_html_table([["noon", "41 F"]])
    assert (
        table.run(
            deliver("weather_pages", [page(1, valid_html), page(9, None)])
        ).count()
        == 1
    )
    assert table.run(deliver("weather_pages", [page(3, invalid_time_html)])).isEmpty()
    assert table.run(deliver("weather_pages", [page(2, valid_html)])).isEmpty()
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/job/failed_pages").select("page_id", "reason"),
        [(9, "no html")],
    )


def test_resuming_stream_with_different_time_zone_raises(spark, tmp_path, deliver):
    stream = deliver("meter_samples", [sample(make_timestamp())])
    meters.HourlyPower(spark, f"{tmp_path}/job").run(stream)
    with pytest.raises(ValueError, match="other settings"):
        meters.HourlyPower(spark, f"{tmp_path}/job", "UTC").run(stream)


def test_resumed_stream_ingests_backdated_file(spark, tmp_path, deliver):
    table = meters.HourlyPower(spark, f"{tmp_path}/job")
    table.run(
        deliver(
            "meter_samples",
            [sample(make_timestamp(), 10), sample(make_timestamp(), house="01")],
        )
    )
    files_before = list_data_files(tmp_path / "job")
    stream = deliver("meter_samples", [sample(make_timestamp(), 30)])
    backdate(tmp_path / "input/meter_samples.parquet/1.parquet", days=60)
    assert_rows_equal(
        table.run(stream).select("house", "readings", "active_power"),
        [("00", 2, 20.0), ("01", 1, 100.0)],
    )
    assert (
        spark.read.parquet(
            *map(str, list_data_files(tmp_path / "job") - files_before)
        ).count()
        == 1
    )


def test_late_sample_or_observation_writes_only_affected_joined_hours(
    spark, tmp_path, deliver
):
    def run_and_read_new_rows(samples, observations):
        files_before = list_data_files(tmp_path / "job/table")
        job.run(deliver("meter_samples", samples), deliver("weather_raw", observations))
        return spark.read.parquet(
            *map(str, list_data_files(tmp_path / "job/table") - files_before)
        ).select("house", "ts")

    houses = [
        {"house": f"{number:02d}", "station": "S1" if number < 2 else "S2"}
        for number in range(20)
    ]
    job = PowerWithWeather(spark, f"{tmp_path}/job", frame(spark, "houses", houses))
    day_samples = [
        sample(make_timestamp(hours=hour), house=house["house"])
        for house in houses
        for hour in range(24)
    ]
    assert run_and_read_new_rows(day_samples, []).count() == len(day_samples)
    updated_df = run_and_read_new_rows(
        [sample(make_timestamp(hours=3), 5, house="07")],
        [make_observation(make_timestamp(hours=9), 0)],
    )
    assert_rows_equal(
        updated_df,
        [
            ("07", make_timestamp(hours=3)),
            ("00", make_timestamp(hours=9)),
            ("01", make_timestamp(hours=9)),
        ],
    )
