"""Queries that plan weather page fetches and extract, clean and load their observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.numbers import (
    joined_digits,
    signed_decimal,
    signed_integer,
    unsigned_decimal,
)
from wattloom.functions.times import format_date_key, parse_iso_time
from wattloom.operators import listing, pages, tables, weather
from wattloom.operators.feature_table import CLASSIC, CORRECTED
from wattloom.operators.weather_lines import parse_valid_records, split_record_fields
from wattloom.plans import weather as jobs
from wattloom.schemas import CLEAN_WEATHER, RAW_CELLS
from wattloom.sources.tables import DataFolder
from wattloom.storage.workspace import make_unique_path

_RAW_ROW = ("station", "date_key", "seq")
_INTEGER_CELLS = ["temperature", "dew_point", "humidity", "wind_speed", "wind_gust"]


def fetch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the manifest of weather pages to fetch, one per station and day with meter data."""
    data = DataFolder(spark, data_dir)
    return jobs.write_fetch_manifest(
        data.table("meter_files"),
        data.table("houses"),
        make_unique_path(spark, "manifest"),
    )


def pending_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return manifest entries with no usable fetch yet, so an interrupted scrape can resume."""
    data = DataFolder(spark, data_dir)
    manifest_df = listing.fetch_manifest(
        data.table("meter_files"), data.table("houses")
    )
    return listing.pending_fetches(
        manifest_df, pages.parse_pages(data.table("weather_pages"))
    )


def date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each day folder's date as an integer key and an ISO string for external systems."""
    date_col = F.col("date")
    folders_df = listing.list_day_folders(
        DataFolder(spark, data_dir).table("meter_files")
    )
    return folders_df.withColumns(
        {
            "date_number": format_date_key(date_col).cast("int"),
            "iso_date": date_col.cast("string"),
        }
    )


def extract_html_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each page's observation table into one row per cell, with its column header."""
    return pages.explode_page_cells(
        pages.parse_pages(DataFolder(spark, data_dir).table("weather_pages"))
    )


def pages_to_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the complete rows of all stored pages as raw observations."""
    pages_df = DataFolder(spark, data_dir).table("weather_pages")
    return jobs.write_observations(pages_df, make_unique_path(spark, "observations"))


def merge_refetched_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw observations from the latest usable page per station and day, replacing whole days."""
    data = DataFolder(spark, data_dir)
    store = jobs.ObservationStore(spark, make_unique_path(spark, "observations"))
    store.seed(data.table("weather_raw"))
    store.merge_pages(data.table("weather_pages"))
    return store.read()


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw observations where any cell is null, empty or a missing-value marker such as ``N/A``."""
    return tables.drop_incomplete_rows(_load_raw_weather(spark, data_dir), RAW_CELLS)


def observation_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's date key and 12-hour time into a timestamp, or null if invalid."""
    return weather.with_observation_time(_load_raw_weather(spark, data_dir)).select(
        *_RAW_ROW, "clock", "ts"
    )


def clock_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each observation's hour and minute to identify stations that do not report on the hour."""
    return weather.to_observations(_load_raw_weather(spark, data_dir)).select(
        "station", "seq", "ts", "hour", "minute"
    )


def first_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw observations by station and hour, keeping the first in page order."""
    deduplicated_df = weather.first_per_hour(
        weather.to_observations(_load_raw_weather(spark, data_dir))
    )
    return deduplicated_df.select("station", "date", "hour", "seq", "ts", *RAW_CELLS)


def integer_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each integer measure with both the classic (``digits``) and corrected rules."""
    unpivoted_df = _load_raw_weather(spark, data_dir).unpivot(
        list(_RAW_ROW), _INTEGER_CELLS, "measure", "cell"
    )
    return unpivoted_df.withColumns(
        {
            "digits": joined_digits(F.col("cell")),
            "corrected": signed_integer(F.col("cell")),
        }
    )


def decimal_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each pressure value with both the classic (``first_number``) and corrected rules."""
    pressure_col = F.col("pressure")
    parsed_cols = unsigned_decimal(pressure_col).alias("first_number"), signed_decimal(
        pressure_col
    ).alias("corrected")
    return _load_raw_weather(spark, data_dir).select(
        *_RAW_ROW, pressure_col, *parsed_cols
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all observations onto the clean weather schema, parsing numbers with the corrected rules."""
    return weather.with_measures(
        weather.to_observations(_load_raw_weather(spark, data_dir))
    ).select(*CLEAN_WEATHER.names)


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed weather table using the classic rules, which drop signs and copy temperature to dew point."""
    return jobs.write_clean_weather(
        _load_raw_weather(spark, data_dir), make_unique_path(spark, "weather"), CLASSIC
    )


def clean_weather_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed weather table with signed values, the actual dew point and one row per station and hour."""
    return jobs.write_clean_weather(
        _load_raw_weather(spark, data_dir),
        make_unique_path(spark, "weather"),
        CORRECTED,
    )


def load_weather_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved clean-weather files as a typed table, with their malformed lines set aside."""
    lines_df = DataFolder(spark, data_dir).table("weather_csv")
    return jobs.load_weather_lines(lines_df, make_unique_path(spark, "saved-weather"))


def iso_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved weather record's raw time string and parsed timestamp (null if invalid)."""
    raw_ts_col = F.col("fields.ts")
    records_df = split_record_fields(DataFolder(spark, data_dir).table("weather_csv"))
    return records_df.select(
        "station",
        "line_no",
        raw_ts_col.alias("time_text"),
        parse_iso_time(raw_ts_col).alias("ts"),
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the saved and newly cleaned weather records by column name."""
    saved_df = parse_valid_records(
        DataFolder(spark, data_dir).table("weather_csv")
    ).withColumn("origin", F.lit("saved"))
    new_df = weather.clean_weather(_load_raw_weather(spark, data_dir)).withColumn(
        "origin", F.lit("new")
    )
    return tables.union_by_name(saved_df, new_df).select(
        "origin", "station", "line_no", *CLEAN_WEATHER.names[1:]
    )


def _load_raw_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).table("weather_raw")
