"""Compare every query that has an exact result with its independently written reference SQL."""

import importlib
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.builders import append_parquet_file
from tests.support import assert_matches_sql
from wattloom.queries.catalog import QUERIES
from wattloom.schemas import INPUT_TABLES

SQL_BY_QUERY = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}

MAIN_JOBS = [
    "stage_readings",
    "fetch_manifest",
    "pages_to_observations",
    "clean_weather",
    "weather_gap_report",
    "hourly_features",
    "hourly_features_corrected",
    "refresh_features",
]


@pytest.fixture(scope="module")
def edge_results(request, spark, awkward_dir) -> dict[str, Future]:
    """Return a future for each selected query. They run concurrently because queries on tiny tables are latency-bound."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "edge_results" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, awkward_dir).toArrow(), QUERIES[name]
            )
            for name in names
        }


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_matches_sql_on_edge_cases(edge_results, awkward_dir, name):
    result = edge_results[name].result()
    assert result.num_rows > 0
    assert_matches_sql(result, SQL_BY_QUERY[name], awkward_dir)


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_matches_sql_on_generated_tables(spark, sample_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_dir).toArrow(), SQL_BY_QUERY[name], sample_dir
    )


@pytest.mark.parametrize(
    "name", [*MAIN_JOBS, "full_rebuild", "stream_hourly_power", "forecast_day_ahead"]
)
def test_returns_no_rows_on_empty_tables(spark, tmp_path, name):
    for table in INPUT_TABLES:
        append_parquet_file(tmp_path, table, [])
    assert QUERIES[name](spark, str(tmp_path)).isEmpty()
