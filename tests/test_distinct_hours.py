"""Test that each task deduplicates a bounded partition of the hourly table, never an entire input split."""

import math
import re

import pytest

from tests.builders import append_parquet_file, make_timestamp
from tests.support import assert_rows_equal, task_sizes
from wattloom.operators import tables
from wattloom.queries.catalog import QUERIES
from wattloom.sources.tables import DataFolder

HOURS = 120
GAPS = {3: None, 50: math.nan}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write every hourly row twice for one house. One gap is NaN in one copy and null in the other."""
    directory = tmp_path_factory.mktemp("repeats")
    for gaps in (GAPS, dict.fromkeys(GAPS)):
        hourly_rows = [
            {
                "house": "00",
                "ts": make_timestamp(hours=hour),
                "ap_total": gaps.get(hour, hour),
            }
            for hour in range(HOURS)
        ]
        append_parquet_file(directory, "hourly_archive", hourly_rows)
    return str(directory)


def test_single_house_is_distributed_across_partitions(spark, data_dir, monkeypatch):
    monkeypatch.setattr(tables, "_DISTINCT_CELLS_PER_TASK", 500)
    partition_sizes = task_sizes(DataFolder(spark, data_dir).hours())
    assert sum(partition_sizes) == HOURS and max(partition_sizes) < HOURS / 4


@pytest.mark.parametrize(
    ("name", "count"),
    [
        ("fill_provenance", len(GAPS)),
        ("refresh_features", HOURS),
        ("fill_missing_columns", HOURS),
        ("fill_partial_days", HOURS),
        ("fill_past_only", HOURS),
        ("fill_empty_days", HOURS),
    ],
)
def test_large_table_is_repartitioned_before_aggregation_or_sort(
    spark, data_dir, monkeypatch, capsys, name, count
):
    expected = QUERIES[name](spark, data_dir).toArrow()
    monkeypatch.setattr(tables, "_DISTINCT_CELLS_PER_TASK", 500)
    result_df = QUERIES[name](spark, data_dir)
    result_df.explain("formatted")
    plan_nodes = re.findall(
        r"^\(\d+\) (Exchange|HashAggregate|Sort)\b",
        capsys.readouterr().out,
        re.MULTILINE,
    )
    assert plan_nodes[:4] == ["Exchange", "HashAggregate", "HashAggregate", "Exchange"]
    assert expected.num_rows == count
    assert_rows_equal(result_df, expected)
