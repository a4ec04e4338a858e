"""Queries that run a streaming job until all available input is processed, then return its output table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattloom.queries.forecasts import SPLIT
from wattloom.sources.tables import DataFolder
from wattloom.storage.workspace import make_unique_path
from wattloom.streaming import meters, weather
from wattloom.streaming.forecast_errors import ForecastErrors
from wattloom.streaming.power_with_weather import PowerWithWeather
from wattloom.streaming.staging import StreamingStage


def stream_stage_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each incoming sample exactly once and summarise the staged data."""
    return StreamingStage(spark, make_unique_path(spark, "stream")).run(
        _read_sample_stream(spark, data_dir)
    )


def stream_hourly_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly mean power and on/off state of each channel."""
    return meters.HourlyPower(spark, make_unique_path(spark, "stream")).run(
        _read_sample_stream(spark, data_dir)
    )


def stream_late_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly consumption, diverting late samples that arrive more than 48 hours after the hour ends."""
    return meters.ClosedHours(spark, make_unique_path(spark, "stream")).run(
        _read_sample_stream(spark, data_dir)
    )


def stream_latest_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated and corrected samples, keeping the latest value per channel and timestamp."""
    return meters.LatestSamples(spark, make_unique_path(spark, "stream")).run(
        _read_sample_stream(spark, data_dir)
    )


def stream_rolling_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each house's demand over a one-hour window that slides every 15 minutes."""
    return meters.RollingDemand(spark, make_unique_path(spark, "stream")).run(
        _read_sample_stream(spark, data_dir)
    )


def stream_appliance_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect on/off state transitions for each appliance."""
    return meters.ApplianceSwitches(spark, make_unique_path(spark, "stream")).run(
        _read_sample_stream(spark, data_dir)
    )


def stream_meter_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each house's samples into sessions of continuous reporting."""
    return meters.MeterSessions(spark, make_unique_path(spark, "stream")).run(
        _read_sample_stream(spark, data_dir)
    )


def stream_clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build corrected weather observations from a stream of pages, with newer fetches replacing older ones."""
    pages_df = DataFolder(spark, data_dir).stream("weather_pages")
    return weather.WeatherFromPages(spark, make_unique_path(spark, "stream")).run(
        pages_df
    )


def stream_weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily coverage of each weather station."""
    raw_weather_df = DataFolder(spark, data_dir).stream("weather_raw")
    return weather.WeatherCoverage(spark, make_unique_path(spark, "stream")).run(
        raw_weather_df
    )


def stream_power_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the consumption and weather streams on station and hour."""
    data = DataFolder(spark, data_dir)
    job = PowerWithWeather(
        spark, make_unique_path(spark, "stream"), data.table("houses")
    )
    return job.run(data.stream("meter_samples"), data.stream("weather_raw"))


def stream_forecast_errors(
    spark: SparkSession, data_dir: str, split: date = SPLIT
) -> DataFrame:
    """Compute daily per-house errors for a forecast saved before the stream starts."""
    data = DataFolder(spark, data_dir)
    job = ForecastErrors(spark, make_unique_path(spark, "stream"), split)
    job.fix_forecast(data.hours("ap_total"))
    return job.run(data.stream("hourly_archive"))


def _read_sample_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).stream("meter_samples")
