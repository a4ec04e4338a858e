"""Gap filling gives identical results whether or not a series is partitioned into time blocks."""

from datetime import datetime
from random import Random
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.builders import make_timestamp, frame, sample
from tests.support import assert_rows_equal, configured, task_sizes
from wattloom.channels import TOTAL
from wattloom.operators import fill, series_formulas
from wattloom.operators.feature_table import (
    CLASSIC,
    finalize_features,
    join_power_and_weather,
)
from wattloom.operators.readings import to_readings

RULES = [
    *fill.FILL_RULES.values(),
    fill.backward_fill,
    fill.fill_partial_days,
    fill.fill_empty_days,
    fill.fill_provenance,
    fill.widening_search,
]


@pytest.fixture(scope="module")
def hours(spark):
    """Hourly data per house with complete, partly null and all-null days, plus missing days and missing hours."""
    rng, records = Random(0), []
    for house in (None, *map(str, range(40))):
        day_profiles = rng.sample(
            [(1, 1), (1, 0.7), (1, 0.03), (1, 0), (1, 0), (0, 0), (0.1, 0), (0.2, 0.3)],
            3,
        )
        for day in range(rng.choice([2, 14, 20])):
            row_prob, non_null_prob = rng.choice(day_profiles)
            for hour in (hour for hour in range(24) if rng.random() < row_prob):
                values = (
                    100 * day + hour if rng.random() < non_null_prob else None
                    for _ in range(2)
                )
                records.append((house, make_timestamp(day, hour), *values, "text"))
    return spark.createDataFrame(
        records, "house string, ts timestamp_ntz, `a-b.c` int, d long, e string"
    ).cache()


@pytest.mark.parametrize("rule", RULES, ids=lambda rule: rule.__name__)
def test_three_day_blocks_do_not_change_fill_results(hours, rule):
    expected_df = rule(hours, ["a-b.c", "d"])
    with mock.patch.object(series_formulas, "BLOCK_DAYS", 3):
        actual_df = rule(hours, ["a-b.c", "d"])
    assert actual_df.dtypes == expected_df.dtypes
    assert_rows_equal(actual_df, expected_df)


def test_epoch_zero_timestamp_does_not_cause_partition_skew(spark):
    epoch = datetime(1970, 1, 1, 9)
    records = [sample(make_timestamp(), 5, house="01")]
    records += [
        sample(make_timestamp(), 10, timestamp_ms=0),
        sample(make_timestamp(hours=1), 20),
    ]
    readings_df = frame(spark, "meter_samples", records).transform(to_readings)
    weather_df = CLASSIC.clean_weather(frame(spark, "weather_raw", []))
    span_hours = int((make_timestamp(hours=1) - epoch).total_seconds()) // 3600 + 1
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(spark, spark_conf):
        unfilled_df = join_power_and_weather(
            readings_df, weather_df, frame(spark, "houses", []), CLASSIC, [TOTAL]
        )
        features_df = finalize_features(
            unfilled_df.select("house", "ts", "ap_total"), channels=[TOTAL]
        ).cache()
        for sizes in map(task_sizes, (unfilled_df, features_df)):
            assert sum(sizes) == span_hours + 1 and max(sizes) < span_hours / 4
    counts_df = features_df.groupBy("house", "ap_total").agg(F.count("*"))
    assert_rows_equal(
        counts_df, [("00", 10.0, 15), ("00", 20.0, span_hours - 15), ("01", 5.0, 1)]
    )
    features_df.unpersist()
