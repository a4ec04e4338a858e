"""Tests that sort-heavy stages scale their task count with row count, regardless of compressed size."""

import re

import pytest

from tests.builders import append_parquet_file, make_timestamp, frame, sample
from tests.support import assert_rows_equal, task_sizes
from wattloom.channels import TOTAL
from wattloom.operators import sequences, series_formulas
from wattloom.operators.feature_table import CORRECTED, build_feature_table
from wattloom.operators.readings import to_readings
from wattloom.queries.catalog import QUERIES
from wattloom.sources.tables import DataFolder

HOUSES = [f"{number:02d}" for number in range(64)]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Create identical houses, each with six hours on the 20th of a month and null power in one archived hour."""
    folder = tmp_path_factory.mktemp("houses")
    house_hours = [
        (house, make_timestamp(9, hour)) for house in HOUSES for hour in range(6)
    ]
    records = [
        {"house": house, "ts": ts, "ap_total": None if ts.hour == 3 else 5.0}
        for house, ts in house_hours
    ]
    append_parquet_file(folder, "hourly_archive", records)
    append_parquet_file(
        folder, "meter_samples", [sample(ts, house=house) for house, ts in house_hours]
    )
    return str(folder)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(series_formulas, "_CELLS_PER_TASK", 4000)


def assert_balanced_partitions(df, expected_row_count):
    sizes = task_sizes(df)
    assert sum(sizes) == expected_row_count and max(sizes) < expected_row_count / 3


@pytest.mark.parametrize(
    ("name", "rows_per_house"),
    [
        ("fill_nearest_day", 6),
        ("fill_provenance", 1),
        ("refresh_features", 6),
        ("fill_missing_columns", 6),
        ("fill_partial_days", 6),
        ("fill_past_only", 6),
        ("fill_empty_days", 6),
    ],
)
def test_fill_task_count_scales_with_cell_count(spark, data_dir, name, rows_per_house):
    assert_balanced_partitions(
        QUERIES[name](spark, data_dir), rows_per_house * len(HOUSES)
    )


def test_run_detection_task_count_scales_with_timestamp_count(
    spark, data_dir, monkeypatch, capsys
):
    monkeypatch.setattr(sequences, "_INSTANTS_PER_TASK", 10)
    frozen_df = QUERIES["frozen_meters"](spark, data_dir)
    frozen_df.explain()
    assert (
        int(
            re.search(
                r"_date#\d+, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out
            )[1]
        )
        > 6 * len(HOUSES) / 10
    )
    assert_rows_equal(
        frozen_df,
        [
            (house, make_timestamp(9), make_timestamp(9, 5), 100.0, 6)
            for house in HOUSES
        ],
    )


def test_corrected_feature_table_has_balanced_partitions(spark, data_dir):
    readings_df = to_readings(DataFolder(spark, data_dir).samples())
    weather_df = CORRECTED.clean_weather(frame(spark, "weather_raw", []))
    houses_df = frame(spark, "houses", [])
    assert_balanced_partitions(
        build_feature_table(
            readings_df, weather_df, houses_df, CORRECTED, channels=[TOTAL]
        ),
        6 * len(HOUSES),
    )


def test_backtest_partition_sizing_treats_narrow_rows_as_wider(spark, data_dir, capsys):
    QUERIES["fill_backtest"](spark, data_dir).explain()
    partition_counts = re.findall(
        r"house#\d+, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out
    )
    assert (
        len(partition_counts) == 1
        and int(partition_counts[0]) > len(HOUSES) * 24 * 16 / 4000
    )
