"""Queries that audit the daily and hourly completeness of each station's raw weather data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.operators import coverage, pages
from wattloom.operators.coverage import OVER, SHORT
from wattloom.operators.weather import to_observations
from wattloom.sources.tables import DataFolder


def distinct_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct observation dates for each station."""
    return _load_observations(spark, data_dir).select("station", "date").distinct()


def first_time_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest timestamp per station and day, where the day's expected slots start."""
    return count_per_day(spark, data_dir).select("station", "date", "first_ts")


def count_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per station and day, and classify each day as ``short``, ``exact`` or ``over``."""
    return coverage.count_per_day(_load_observations(spark, data_dir))


def count_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per hour on ``over`` days, and identify the one that cleaning retains."""
    return coverage.count_per_hour(_load_observations(spark, data_dir))


def filter_days_by_count(
    spark: SparkSession, data_dir: str, classes: tuple[str, ...] = (SHORT, OVER)
) -> DataFrame:
    """Filter observations by day class, defaulting to days without exactly 24 observations."""
    filtered = coverage.filter_by_day_class(
        _load_observations(spark, data_dir), *classes
    )
    return filtered.select("station", "date", "seq", "ts", "day_class")


def expected_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24 expected hourly timestamps for each observed day."""
    return coverage.expected_slots(_load_observations(spark, data_dir))


def reconcile_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile expected slots with observed timestamps to find missing, extra and matched ones."""
    return coverage.reconcile_grid(_load_observations(spark, data_dir))


def weather_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weather hours to refetch, based on the audit of ``short`` and ``over`` days."""
    return coverage.gap_report(_load_observations(spark, data_dir))


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slots on ``over`` days with no observation in the same clock hour."""
    return (
        weather_gap_report(spark, data_dir)
        .filter(F.col("day_class") == OVER)
        .drop("day_class")
    )


def missing_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slots on ``short`` days with no observation at the exact timestamp."""
    return (
        weather_gap_report(spark, data_dir)
        .filter(F.col("day_class") == SHORT)
        .drop("day_class")
    )


def weather_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every clock hour without an observation, including on missing days and days that appear complete."""
    return coverage.find_calendar_gaps(_load_observations(spark, data_dir))


def backfill_weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill reported gaps with observations from the stored pages, leaving unmatched gaps unfilled."""
    parsed = pages.parse_pages(DataFolder(spark, data_dir).table("weather_pages"))
    page_observations = to_observations(pages.extract_page_observations(parsed))
    return coverage.backfill_gaps(
        weather_gap_report(spark, data_dir), page_observations
    )


def weather_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw cells that are missing or that the classic rules would misparse, per station and measure."""
    return coverage.audit_cells(DataFolder(spark, data_dir).table("weather_raw"))


def _load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_observations(DataFolder(spark, data_dir).table("weather_raw"))
