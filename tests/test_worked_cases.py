"""Check reports on small synthetic inputs against hand-calculated results."""

from datetime import date

import pytest

from tests.builders import (
    append_parquet_file,
    make_timestamp,
    make_observation,
    page,
    sample,
    make_html_table,
)
from tests.support import assert_rows_equal
from wattloom.queries import coverage, forecasts, gaps, meters, usage

NAN = float("nan")
DAY = date(2024, 3, 11)
STATIONS = [{"house": "a", "station": "S1"}, {"house": "b", "station": "S1"}]


def hour(ts, ap_total, house="a", **extra_columns):
    return {"house": house, "ts": ts, "ap_total": ap_total, **extra_columns}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_fn, **tables):
        for name, records in tables.items():
            append_parquet_file(tmp_path, name, records)
        return query_fn(spark, str(tmp_path))

    return run_query


def test_daily_energy_sums_hourly_means(run):
    powers = [(0, 10), (0.5, 20), (1, 1000), (2, NAN), (23.9, -15)]
    actual = run(
        usage.daily_energy,
        meter_samples=[sample(make_timestamp(hours=h), w, "01_TV") for h, w in powers]
        + [sample(make_timestamp())],
    )
    assert_rows_equal(
        actual,
        [
            ("00", "TV", DAY, 3, 1.0, 1000.0, 1),
            ("00", "total", DAY, 1, 0.1, 100.0, None),
        ],
    )


def test_peak_demand_ranks_15_minute_intervals_and_breaks_ties_by_earliest(run):
    powers = [(0, 100), (14, 300), (15, 500), (30, 200), (45, 200)]
    actual = run(
        usage.peak_demand,
        meter_samples=[sample(make_timestamp(minutes=m), w) for m, w in powers],
    ).drop("house", "month")
    assert_rows_equal(
        actual,
        [
            (1, make_timestamp(minutes=15), 500.0, 1),
            (2, make_timestamp(), 200.0, 2),
            (3, make_timestamp(minutes=30), 200.0, 1),
        ],
    )


def test_power_factor_is_ratio_of_sums_not_mean_of_ratios(run):
    powers = [(30, 40), (120, -50), (15, 1), (90, None)]
    actual = run(
        usage.power_factor,
        meter_samples=[
            sample(make_timestamp(), w, reactive_power=var) for w, var in powers
        ],
    )
    assert_rows_equal(actual, [("00", "total", DAY, 2, 150 / (50 + 130), 0.5)])


def test_energy_rollup_distinguishes_null_station_from_subtotals(run):
    hourly_rows = [
        hour(make_timestamp(), 1000),
        hour(make_timestamp(), 1000),
        hour(make_timestamp(21), 2000),
        hour(make_timestamp(), 4000, "c"),
        hour(make_timestamp(), NAN, "b"),
    ]
    expected = [
        ("house", "S1", "a", "2024-03", 1, 1, 1.0),
        ("house", "S1", "a", "2024-04", 1, 1, 2.0),
        ("house", None, "c", "2024-03", 1, 1, 4.0),
        ("station", "S1", None, "2024-03", 1, 1, 1.0),
        ("station", "S1", None, "2024-04", 1, 1, 2.0),
        ("station", None, None, "2024-03", 1, 1, 4.0),
        ("month", None, None, "2024-03", 2, 2, 5.0),
        ("month", None, None, "2024-04", 1, 1, 2.0),
        ("all", None, None, None, 2, 3, 7.0),
    ]
    assert_rows_equal(
        run(usage.energy_rollup, hourly_archive=hourly_rows, houses=STATIONS), expected
    )


def test_station_peak_load_compares_coincident_peak_with_individual_peaks(run):
    hourly_rows = [
        hour(make_timestamp(), 300),
        hour(make_timestamp(), 100, "b"),
        hour(make_timestamp(hours=1), 400, "b"),
        hour(make_timestamp(), 900, "unlisted"),
    ]
    actual = run(usage.station_peak_load, hourly_archive=hourly_rows, houses=STATIONS)
    assert_rows_equal(actual, [("S1", DAY, make_timestamp(), 400.0, 2, 700.0, 4 / 7)])


def test_load_profiles_interpolate_quantiles(run):
    actual = run(
        usage.load_profiles,
        hourly_archive=[
            hour(make_timestamp(d), w) for d, w in [(0, 10), (1, 20), (4, 60), (5, 7)]
        ],
    )
    assert_rows_equal(
        actual,
        [
            ("a", "weekday", 0, 3, 30.0, 12.0, 20.0, 52.0),
            ("a", "weekend", 0, 1, 7.0, 7.0, 7.0, 7.0),
        ],
    )


def test_load_anomalies_require_absolute_score_above_six(run):
    hourly_rows = [
        hour(make_timestamp(day), watts)
        for day, watts in enumerate([40, 90, 95, 100, 105, 110, 170])
    ]
    assert_rows_equal(
        run(usage.load_anomalies, hourly_archive=hourly_rows),
        [("a", make_timestamp(6), 170.0, 100.0, 10.0, 7.0)],
    )


def test_appliance_shares_report_remainder_as_unmetered(run):
    hourly_rows = [
        hour(make_timestamp(), 600, ap_tv=15),
        hour(make_timestamp(1), 400, ap_tv=85),
        hour(make_timestamp(2), None, ap_tv=999),
    ]
    actual = run(usage.appliance_shares, hourly_archive=hourly_rows)
    assert_rows_equal(
        actual, [("a", "tv", 2, 0.1, 0.015, 0.1), ("a", "unmetered", 2, 0.9, None, 0.9)]
    )


def test_appliance_co_usage_counts_only_hours_where_both_are_non_null(run):
    powers = [(50, 50), (50, 15), (0, 0), (0, 0), (50, None)]
    hourly_rows = [
        hour(make_timestamp(day), 1, ap_tv=tv, ap_microwave=microwave)
        for day, (tv, microwave) in enumerate(powers)
    ]
    assert_rows_equal(
        run(usage.appliance_co_usage, hourly_archive=hourly_rows),
        [("a", "microwave", "tv", 4, 1, 2, 1, 2.0)],
    )


def test_weather_correlation_is_null_for_a_constant_measure(run):
    hourly_rows = [
        hour(make_timestamp(t), watts, temp_int=t, humidity_int=50)
        for t, watts in [(1, 10), (2, 30), (3, 20), (4, None)]
    ]
    actual = run(usage.weather_correlation, hourly_archive=hourly_rows)
    assert_rows_equal(
        actual,
        [
            ("a", "ap_total", "temp_int", 3, 0.5),
            ("a", "ap_total", "humidity_int", 3, None),
        ],
    )


def test_temperature_response_uses_heating_degrees_below_65f(run):
    hourly_rows = [
        hour(make_timestamp(t), watts, temp_int=t)
        for t, watts in [(80, 100), (55, 300), (45, 200)]
    ]
    assert_rows_equal(
        run(usage.temperature_response, hourly_archive=hourly_rows),
        [("a", 3, 150.0, 5.0, 0.25)],
    )


def test_learn_on_thresholds_iterates_until_convergence(run):
    actual = run(
        usage.learn_on_thresholds,
        meter_samples=[sample(make_timestamp(), w, "01_TV") for w in (0, 20, 100, 120)],
    )
    assert_rows_equal(actual, [("00", "TV", 4, (10 + 110) / 2, 2, 110.0, 10.0)])


def test_frozen_meter_runs_last_at_least_two_hours_and_can_span_midnight(run):
    powers = [(23, 5), (24, 1), (24, 5), (25, 5), (26.5, 5), (27.5, 5), (28.4, 5)]
    actual = run(
        meters.frozen_meters,
        meter_samples=[sample(make_timestamp(hours=h), w) for h, w in powers],
    )
    assert_rows_equal(
        actual, [("00", make_timestamp(hours=23), make_timestamp(hours=25), 5.0, 3)]
    )


def test_outages_exceed_one_hour_and_can_have_zero_empty_hours(run):
    timestamps = [
        make_timestamp(),
        make_timestamp(hours=1),
        make_timestamp(hours=2, ms=1),
        make_timestamp(hours=5),
    ]
    actual = run(
        meters.meter_outages, meter_samples=[sample(ts, None) for ts in timestamps]
    ).drop("house", "appliance")
    assert_rows_equal(
        actual,
        [
            (timestamps[1], timestamps[2], 3_600_001, 0),
            (timestamps[2], timestamps[3], 10_799_999, 2),
        ],
    )


def test_grid_starts_at_first_observation_of_day(run):
    observations = [
        make_observation(make_timestamp(minutes=30), 0),
        make_observation(make_timestamp(minutes=30), 1),
        make_observation(make_timestamp(hours=1), 2),
    ]
    missing = [
        (make_timestamp(hours=h, minutes=30), "left_only", 0) for h in range(1, 24)
    ]
    actual = run(coverage.reconcile_grid, weather_raw=observations).drop("station")
    assert_rows_equal(
        actual,
        [
            (make_timestamp(minutes=30), "both", 2),
            (make_timestamp(hours=1), "right_only", 1),
            *missing,
        ],
    )


def test_backfill_prefers_nearest_observation_in_hour_then_latest_page(run):
    older_page = page(
        9, make_html_table([["1:20 AM", "older"], ["2:31 AM", "nearest"]])
    )
    newer_page = page(
        1,
        make_html_table([["1:40 AM", "newer"], ["2:00 AM", "farther"]]),
        fetched_at=make_timestamp(2),
    )
    actual = run(
        coverage.backfill_weather_gaps,
        weather_raw=[make_observation(make_timestamp(0, 0.5), 0)],
        weather_pages=[older_page, newer_page],
    )
    backfilled = [
        (make_timestamp(hours=1.5), "newer"),
        (make_timestamp(hours=2.5), "nearest"),
    ]
    assert_rows_equal(
        actual.select("ts", "temperature"),
        backfilled + [(make_timestamp(hours=h + 0.5), None) for h in range(3, 24)],
    )


def test_fill_provenance_reports_imputation_stage_of_each_value(run):
    first_day = [hour(make_timestamp(), 7), hour(make_timestamp(hours=1), None)]
    empty_days = [
        hour(make_timestamp(day, h), None) for day in (1, 5) for h in range(24)
    ]
    expected = [
        (make_timestamp(hours=1), 7.0, 1),
        (make_timestamp(1), 7.0, 2),
        *((make_timestamp(1, h), 7.0, 3) for h in range(1, 24)),
    ]
    actual = run(gaps.fill_provenance, hourly_archive=first_day + empty_days).select(
        "ts", "filled_value", "stage"
    )
    assert_rows_equal(
        actual, expected + [(make_timestamp(5, h), None, None) for h in range(24)]
    )


def test_forecast_inputs_use_time_based_windows(run):
    hourly_rows = [
        hour(make_timestamp(7, -lag_hours), watts)
        for lag_hours, watts in [(169, 999), (168, 80), (24, 30), (2, 10), (0, 500)]
    ]
    actual = run(forecasts.forecast_inputs, hourly_archive=hourly_rows).filter(
        "ap_total = 500"
    )
    assert_rows_equal(
        actual,
        [
            (
                "a",
                make_timestamp(7),
                500.0,
                None,
                30.0,
                80.0,
                2,
                20.0,
                30.0,
                40.0,
                0,
                1,
                3,
            )
        ],
    )
