"""Tests for operators and reports on small, hand-written datasets."""

from datetime import timedelta

from pyspark.sql import functions as F

from tests.builders import (
    make_timestamp,
    frame,
    make_observation,
    page,
    sample,
    make_html_table,
)
from tests.support import assert_rows_equal
from wattloom.analytics import appliances, energy, meter_health
from wattloom.channels import TOTAL, Channel
from wattloom.operators import coverage, pages, resample, weather
from wattloom.operators.encoding import fit_categories, one_hot_encode
from wattloom.operators.features import with_on_flags
from wattloom.operators.grids import replicate_rows
from wattloom.operators.readings import rejected_samples, to_readings
from wattloom.operators.weather_joins import join_latest_weather, join_weather


def readings(spark, samples):
    return to_readings(frame(spark, "meter_samples", samples))


def make_raw_weather_df(spark, timestamps):
    return frame(
        spark,
        "weather_raw",
        [make_observation(ts, seq) for seq, ts in enumerate(timestamps)],
    )


def houses(spark, *names):
    return frame(spark, "houses", [{"house": name, "station": "S1"} for name in names])


def test_every_sample_is_accepted_or_rejected_with_reason(spark):
    invalid_samples = [
        sample(make_timestamp(), timestamp_ms=None),
        sample(make_timestamp(), timestamp_ms=2**62),
        sample(make_timestamp(), channel="recovered"),
    ]
    samples_df = frame(
        spark, "meter_samples", [sample(make_timestamp()), *invalid_samples]
    )
    assert to_readings(samples_df).count() == 1
    expected_reasons = [
        ("no valid time",),
        ("no valid time",),
        ("no appliance in file name",),
    ]
    assert_rows_equal(rejected_samples(samples_df).select("reason"), expected_reasons)


def test_resample_uses_half_open_intervals_and_keeps_empty_hours(spark):
    readings_df = readings(
        spark,
        [
            sample(make_timestamp(), 10),
            sample(make_timestamp(hours=1, ms=-1), 20),
            sample(make_timestamp(hours=2), 40),
        ],
    )
    hourly_df = resample.resample_hourly(readings_df).select(
        "ts", "readings", "active_power"
    )
    assert_rows_equal(
        hourly_df,
        [
            (make_timestamp(), 2, 15.0),
            (make_timestamp(hours=1), 0, None),
            (make_timestamp(hours=2), 1, 40.0),
        ],
    )


def test_aligns_arbitrary_channels_to_anchor_time_range(spark):
    samples = [
        sample(make_timestamp(hours=hour), hour, "03_x") for hour in range(4)
    ] + [sample(make_timestamp(hours=1)), sample(make_timestamp(hours=2))]
    aligned_df = resample.align_channels(
        readings(spark, samples), [Channel.named("fridge_1"), TOTAL]
    )
    assert_rows_equal(
        aligned_df.select("ts", "ap_fridge_1"),
        [(make_timestamp(hours=1), 1.0), (make_timestamp(hours=2), 2.0)],
    )


def test_replicated_row_indices_are_contiguous_across_blocks(spark):
    steps_df = replicate_rows(spark.range(1), F.lit(25_001), "step")
    assert_rows_equal(
        steps_df.agg(F.count("*"), F.count_distinct("step"), F.max("step")),
        [(25_001, 25_001, 25_000)],
    )


def test_on_flags_require_power_strictly_above_threshold(spark):
    hourly_df = frame(
        spark,
        "hourly_archive",
        [{"ap_tv": power} for power in (14.9, 15, 15.1, None, float("nan"))],
    )
    assert [row.i_tv for row in with_on_flags(hourly_df).collect()] == [0, 0, 1, 0, 0]
    assert [row.i_tv for row in with_on_flags(hourly_df, threshold=10).collect()] == [
        1,
        1,
        1,
        0,
        0,
    ]


def test_unknown_and_null_categories_encode_as_zeros(spark):
    def make_conditions_df(*names):
        return frame(
            spark, "hourly_archive", [{"condition_cat": name} for name in names]
        ).select("condition_cat")

    categories = fit_categories(
        make_conditions_df("Fair", "Cloudy", "Rain", None), ["condition_cat"]
    )
    encoded_df = one_hot_encode(
        make_conditions_df("Fair", "Snow", None),
        categories,
        {"condition_cat": "vector"},
    )
    assert_rows_equal(
        encoded_df, [("Fair", [0, 1, 0]), ("Snow", [0, 0, 0]), (None, [0, 0, 0])]
    )


def test_deduplicates_by_page_order_only_on_days_with_excess_observations(spark):
    oversampled_day = [make_timestamp(hours=1, minutes=30)] + [
        make_timestamp(hours=1)
    ] * 60
    cleaned_df = weather.clean_weather(
        make_raw_weather_df(spark, oversampled_day + [make_timestamp(1)] * 24)
    )
    assert_rows_equal(
        cleaned_df.groupBy("ts").count(),
        [(make_timestamp(hours=1, minutes=30), 1), (make_timestamp(1), 24)],
    )


def test_reports_missing_hour_on_day_with_excess_observations(spark):
    timestamps = [make_timestamp(hours=hour) for hour in range(24) if hour != 17] + [
        make_timestamp(minutes=20),
        make_timestamp(minutes=40),
    ]
    gaps_df = coverage.gap_report(
        weather.to_observations(make_raw_weather_df(spark, timestamps))
    )
    assert_rows_equal(
        gaps_df.select("ts", "day_class"), [(make_timestamp(hours=17), "over")]
    )


def test_gap_report_starts_at_first_observation_and_calendar_gaps_at_midnight(spark):
    observations_df = weather.to_observations(
        make_raw_weather_df(
            spark, [make_timestamp(hours=hour) for hour in range(1, 24)]
        )
    )
    assert_rows_equal(
        coverage.gap_report(observations_df).select("ts"), [(make_timestamp(1),)]
    )
    assert_rows_equal(
        coverage.find_calendar_gaps(observations_df).select("ts"), [(make_timestamp(),)]
    )


def test_off_hour_weather_matches_only_in_asof_join(spark):
    observed_at = make_timestamp(minutes=30)
    timestamps = [
        make_timestamp(),
        make_timestamp(hours=1),
        make_timestamp(hours=3, minutes=30),
        make_timestamp(hours=3, minutes=30, ms=1),
    ]
    readings_df = readings(spark, map(sample, timestamps)).select("house", "ts")
    weather_df = weather.clean_weather_corrected(
        make_raw_weather_df(spark, [observed_at])
    )
    assert (
        join_weather(readings_df, houses(spark, "00"), weather_df)
        .dropna(subset="temp_int")
        .isEmpty()
    )
    joined_df = join_latest_weather(
        readings_df, houses(spark, "00"), weather_df
    ).select("ts", "observed_at")
    assert_rows_equal(
        joined_df, zip(timestamps, [None, observed_at, observed_at, None])
    )


def test_parser_ignores_table_matches_in_comments_scripts_and_other_attributes(spark):
    # The misleading markup is synthetic.
    decoy = make_html_table([["1:00 AM", "decoy"]])
    target = make_html_table(
        [[], ["2:00 AM", '<b title="a>b">4</b>1&#160;\n F<!-- </table> -->']]
    )
    html = f"<!--{decoy}--><script>'{decoy}'</script>{decoy.replace('class=', 'data-class=')}{target}{decoy}"
    observations_df = pages.extract_page_observations(
        pages.parse_pages(frame(spark, "weather_pages", [page(1, html)]))
    )
    assert_rows_equal(
        observations_df.select("seq", "clock", "temperature", "wind"),
        [(1, "2:00 AM", "41 F", None)],
    )


def test_pages_without_rows_report_failure_reason(spark):
    html_by_reason = {
        "no html": None,
        "no table": "<p>Loading</p>",
        "unclosed table": make_html_table([["1:00 AM", "41 F"]]).removesuffix(
            "</table>"
        ),
        "empty table": make_html_table([]),
        "no complete row": make_html_table([["1:00 AM", "N/A"], ["2:00 AM"]]),
    }
    pages_df = frame(
        spark,
        "weather_pages",
        [page(page_id, html) for page_id, html in enumerate(html_by_reason.values())],
    )
    assert_rows_equal(
        pages.failed_pages(pages.parse_pages(pages_df)).select("page_id", "reason"),
        enumerate(html_by_reason),
    )


def test_appliance_run_spans_multiple_days_but_ends_at_off_reading(spark):
    long_run = [
        sample(make_timestamp(hours=23, minutes=30 * step), 50, "01_TV")
        for step in range(100)
    ]
    interrupted_run = [
        sample(make_timestamp(5, minutes=step), power, "01_TV")
        for step, power in enumerate([60, 0, 70])
    ]
    runs_df = appliances.appliance_runs(
        readings(spark, long_run + interrupted_run)
    ).select("start_ts", "instants", "peak_w")
    assert_rows_equal(
        runs_df,
        [
            (make_timestamp(hours=23), 100, 50.0),
            (make_timestamp(5), 1, 60.0),
            (make_timestamp(5, minutes=2), 1, 70.0),
        ],
    )


def test_time_weighted_energy_splits_at_midnight_and_stops_at_max_hold(spark):
    readings_df = readings(
        spark,
        [sample(make_timestamp(minutes=-10), 600), sample(make_timestamp(3), 9999)],
    )
    hourly_df = energy.time_weighted_energy(
        readings_df, max_hold=timedelta(minutes=90)
    ).select("ts", "watt_hours")
    assert_rows_equal(
        hourly_df,
        [
            (make_timestamp(hours=-1), 100.0),
            (make_timestamp(), 600.0),
            (make_timestamp(hours=1), 200.0),
        ],
    )


def test_merges_adjacent_shared_outages(spark):
    outages = {
        "a": (make_timestamp(), make_timestamp(4)),
        "b": (make_timestamp(0, 6), make_timestamp(2)),
        "c": (make_timestamp(2), make_timestamp(3, 6)),
        "d": (make_timestamp(3), make_timestamp(3, 2)),
    }
    samples = [
        sample(ts, house=house) for house, bounds in outages.items() for ts in bounds
    ]
    periods_df = meter_health.find_shared_outages(
        readings(spark, samples), houses(spark, *outages)
    )
    assert_rows_equal(
        periods_df, [("S1", make_timestamp(0, 6), make_timestamp(3, 6), 3)]
    )


def test_resample_with_outlier_timestamp_generates_all_hours_without_skew(spark):
    hourly_df = resample.resample_hourly(
        readings(
            spark, [sample(make_timestamp(), timestamp_ms=0), sample(make_timestamp())]
        )
    )
    rows_per_task = (
        hourly_df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .toArrow()["count"]
        .to_pylist()
    )
    assert (
        sum(rows_per_task) == sample(make_timestamp())["timestamp_ms"] // 3_600_000 + 1
    )
    assert max(rows_per_task) < sum(rows_per_task) / 3
