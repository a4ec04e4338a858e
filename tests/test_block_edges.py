"""Test that blocks of a long series exchange only boundary values, never per-row intermediate results."""

import re
from unittest import mock

import pytest

from tests.builders import append_parquet_file, make_timestamp
from tests.support import assert_rows_equal, configured
from wattloom.operators import series_formulas
from wattloom.queries.catalog import QUERIES

HOURS = 240
GAPS = {0, 30, *range(60, 170), 239}

# Helper columns added to each row when a series is partitioned into blocks.
BLOCK_POSITION_COLUMNS = ("_series", "_day", "_hour", "_block", "_is_copy")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write ten days of data for one house. The longest gap spans an entire two-day block."""
    directory = tmp_path_factory.mktemp("edges")
    hourly_rows = [
        {
            "house": "00",
            "ts": make_timestamp(hours=hour),
            "ap_total": None if hour in GAPS else hour,
        }
        for hour in range(HOURS)
    ]
    append_parquet_file(directory, "hourly_archive", hourly_rows)
    return str(directory)


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("fill_missing_columns", 2),
        ("fill_partial_days", 1),
        ("fill_past_only", 2),
        ("fill_empty_days", 0),
    ],
)
def test_no_intermediate_results_are_shuffled(
    spark, data_dir, monkeypatch, capsys, name, scans
):
    expected = QUERIES[name](spark, data_dir).toArrow()
    materialize_spy = mock.Mock(wraps=series_formulas.materialize)
    monkeypatch.setattr(series_formulas, "BLOCK_DAYS", 2)
    monkeypatch.setattr(series_formulas, "materialize", materialize_spy)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_df = QUERIES[name](spark, data_dir)
        result_df.explain("formatted")
        assert_rows_equal(result_df, expected)
    shuffle_column_counts = re.findall(
        r"^\(\d+\) Exchange\s+Input \[(\d+)\]", capsys.readouterr().out, re.MULTILINE
    )
    assert expected.num_rows == HOURS
    assert max(map(int, shuffle_column_counts)) <= len(result_df.columns) + len(
        BLOCK_POSITION_COLUMNS
    )
    assert [call.args[1] for call in materialize_spy.call_args_list] == [
        "long-series",
        *["series-edges"] * scans,
    ]
