"""Tests that no task buffers an entire input split when shuffling into hundreds of partitions."""

import math
import re

import pytest
from pyspark.sql import functions as F

from tests.builders import append_parquet_file, make_timestamp
from tests.support import assert_rows_equal, task_sizes
from wattloom.operators import tables
from wattloom.queries.catalog import QUERIES
from wattloom.sources.tables import DataFolder

# By default, Spark writes shuffle rows directly, without buffering, for up to this many output partitions.
DIRECT_TARGETS = 200

HOURS = 96
GAPS = {3: math.nan, 30: None, **dict.fromkeys(range(48, 72))}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Create an archive for one house with two partial days and one empty day. Every hour is duplicated."""
    folder = tmp_path_factory.mktemp("relays")
    for gaps in (GAPS, dict.fromkeys(GAPS)):
        records = [
            {
                "house": "00",
                "ts": make_timestamp(hours=hour),
                "ap_total": gaps.get(hour, hour),
            }
            for hour in range(HOURS)
        ]
        append_parquet_file(folder, "hourly_archive", records)
    return str(folder)


@pytest.fixture
def targets_of(capsys):
    """Return a function that lists the partition count of each repartition in a plan, starting from the scan."""

    def get_partition_counts(df):
        df.explain("formatted")
        return [
            int(count)
            for count in re.findall(
                r"hashpartitioning\(.*, (\d+)\), REPART", capsys.readouterr().out
            )
        ]

    return get_partition_counts


@pytest.mark.parametrize(
    "name",
    [
        "refresh_features",
        "fill_missing_columns",
        "fill_partial_days",
        "fill_past_only",
        "fill_empty_days",
    ],
)
def test_large_history_scan_is_pre_shuffled(
    spark, data_dir, monkeypatch, targets_of, name
):
    expected = QUERIES[name](spark, data_dir).toArrow()
    monkeypatch.setattr(tables, "_DISTINCT_CELLS_PER_TASK", 25)
    result_df = QUERIES[name](spark, data_dir)
    partition_counts = targets_of(result_df)
    assert partition_counts[0] <= DIRECT_TARGETS < partition_counts[1]
    assert expected.num_rows == HOURS
    assert_rows_equal(result_df, expected)


def test_history_without_floating_point_columns_is_pre_shuffled(
    spark, data_dir, monkeypatch, targets_of
):
    monkeypatch.setattr(tables, "_DISTINCT_CELLS_PER_TASK", 10)
    partition_counts = targets_of(DataFolder(spark, data_dir).hours("temp_int"))
    assert partition_counts[0] <= DIRECT_TARGETS < partition_counts[1]


def test_pre_shuffle_preserves_rows_and_produces_small_partitions(spark):
    scan_df = spark.range(4000, numPartitions=2).select(
        "id", F.nullif(F.col("id") % 2000, F.lit(0)).alias("key")
    )
    shuffled_df = tables.pre_shuffle(scan_df, DIRECT_TARGETS + 1, "key")
    assert max(task_sizes(shuffled_df)) < 100
    assert_rows_equal(shuffled_df, scan_df)


@pytest.mark.parametrize(
    ("rows", "splits", "targets"),
    [(4000, 2, DIRECT_TARGETS), (4000, 125, 500), (0, 2, 500)],
)
def test_pre_shuffle_is_skipped_when_benefit_is_small(spark, rows, splits, targets):
    scan_df = spark.range(rows, numPartitions=splits)
    assert tables.pre_shuffle(scan_df, targets, "id") is scan_df
