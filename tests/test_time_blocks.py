"""Tests that lags and forecasts are independent of time block size and that no task holds a house's full history."""

from datetime import timedelta
from random import Random
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.builders import append_parquet_file, make_timestamp, sample
from tests.support import assert_rows_equal
from wattloom.forecasting.baselines import score_baselines
from wattloom.forecasting.load_model import (
    BIDIRECTIONAL_FEATURES,
    DAY_AHEAD_FEATURES,
    NEXT_HOUR_FEATURES,
    LoadModel,
)
from wattloom.operators import time_blocks
from wattloom.operators.features import lag_features, same_hour_lookup
from wattloom.plans.forecasts import forecast_from_raw
from wattloom.sources.tables import DataFolder

SPLIT_DATE = make_timestamp(15).date()

REPORTS = {
    "lags": lag_features,
    "lookup": lambda hourly_df: same_hour_lookup(hourly_df, ["ap_total", "ap_tv"]),
    "baselines": lambda hourly_df: score_baselines(hourly_df, SPLIT_DATE),
}


@pytest.fixture(scope="module")
def hours(spark):
    """Generate synthetic hourly data with missing days, missing hours and nulls. Only one row has a TV reading."""
    rng, records = Random(0), []
    for house in map(str, range(4)):
        for day in (day for day in range(25) if day == 0 or rng.random() < 0.85):
            for hour in (hour for hour in range(24) if hour == 0 or rng.random() < 0.9):
                total_power = rng.uniform(100, 200) if rng.random() < 0.9 else None
                tv_power = 30.0 if (house, day, hour) == ("0", 0, 0) else None
                records.append(
                    (
                        house,
                        make_timestamp(day, hour),
                        total_power,
                        tv_power,
                        rng.randrange(20, 70),
                    )
                )
    schema = (
        "house string, ts timestamp_ntz, ap_total double, ap_tv double, temp_int int"
    )
    return spark.createDataFrame(records, schema).cache()


def run_with_block_days(days: int, func, *args):
    with mock.patch.object(time_blocks, "BLOCK_DAYS", days):
        return func(*args)


@pytest.mark.parametrize("days", [1, 10])
@pytest.mark.parametrize("name", REPORTS)
def test_reports_are_independent_of_block_size(hours, name, days):
    assert_rows_equal(
        run_with_block_days(days, REPORTS[name], hours),
        run_with_block_days(10**6, REPORTS[name], hours),
    )


def test_features_and_predictions_are_independent_of_block_size(hours, tmp_path):
    features = DAY_AHEAD_FEATURES | NEXT_HOUR_FEATURES | BIDIRECTIONAL_FEATURES
    columns = ["house", "ts", *features, "predicted"]
    single_block_model, multi_block_model = (
        run_with_block_days(days, LoadModel.fit, hours, features, f"{tmp_path}/{days}")
        for days in (10**6, 2)
    )
    expected_df = run_with_block_days(
        10**6, single_block_model.transform, hours
    ).select(*columns)
    assert_rows_equal(
        run_with_block_days(2, multi_block_model.transform, hours).select(*columns),
        expected_df,
    )
    assert_rows_equal(
        multi_block_model.predict(hours, SPLIT_DATE).select(*columns),
        expected_df.filter(f"ts >= '{SPLIT_DATE}'"),
    )


def test_window_feature_not_partitioned_by_block_raises(hours, tmp_path):
    with pytest.raises(ValueError, match="Partition it by block"):
        LoadModel.fit(
            hours,
            {"so_far": "sum(deviation) OVER (PARTITION BY house ORDER BY ts)"},
            str(tmp_path),
        )


def test_far_future_timestamp_does_not_skew_forecast_tasks(spark, tmp_path):
    future_ts = make_timestamp(40 * 365)
    append_parquet_file(
        tmp_path,
        "meter_samples",
        [
            *(sample(make_timestamp(14, hour), 100 + hour) for hour in range(30)),
            sample(future_ts),
        ],
    )
    for name in ("weather_raw", "houses"):
        append_parquet_file(tmp_path, name, [])
    predictions_df = forecast_from_raw(
        DataFolder(spark, str(tmp_path)), f"{tmp_path}/out", SPLIT_DATE
    )
    counts_by_file_df = predictions_df.groupBy("_metadata.file_path").agg(
        F.count("predicted")
    )
    sizes = [size for _, size in counts_by_file_df.collect()]
    forecast_hours = (future_ts - make_timestamp(15)) // timedelta(hours=1) + 1
    assert sum(sizes) == forecast_hours and max(sizes) < forecast_hours / 4
