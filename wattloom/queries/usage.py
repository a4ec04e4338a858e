"""Queries that report on energy, demand and appliance usage."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.analytics import appliances, energy, load_patterns, sketches, thresholds
from wattloom.analytics.day_shapes import cluster_days
from wattloom.analytics.similar_houses import similar_houses
from wattloom.channels import APPLIANCES
from wattloom.operators.readings import to_readings
from wattloom.schemas import ACTIVE_COLUMNS, WEATHER_MEASURES
from wattloom.sources.parquet_files import save_parquet
from wattloom.sources.tables import DataFolder
from wattloom.storage.workspace import make_unique_path

_APPLIANCE_COLUMNS = tuple(channel.active for channel in APPLIANCES)


def daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily energy per channel from hourly mean power."""
    return energy.daily_energy(_readings(spark, data_dir))


def time_weighted_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly energy per channel by integrating power over time."""
    return energy.time_weighted_energy(_readings(spark, data_dir))


def peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three 15-minute intervals by demand for each house and month."""
    return energy.compute_peak_demand(_readings(spark, data_dir))


def power_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily power factor per channel."""
    return energy.power_factor(_readings(spark, data_dir))


def energy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up archived consumption by house, station and month, with a grand total."""
    return energy.compute_energy_rollup(
        _loads(spark, data_dir), DataFolder(spark, data_dir).table("houses")
    )


def station_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily peak load and coincidence factor across each station's houses."""
    return energy.compute_station_peak_load(
        _loads(spark, data_dir), DataFolder(spark, data_dir).table("houses")
    )


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each house's hourly load profile for weekdays and weekends."""
    return load_patterns.compute_load_profiles(_loads(spark, data_dir))


def load_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours when a house's load is far above or below its median for that hour of day."""
    return load_patterns.detect_load_anomalies(_loads(spark, data_dir))


def load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the daily load shapes of all houses into four clusters."""
    return cluster_days(_loads(spark, data_dir), make_unique_path(spark, "clusters"))


def approx_similar_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each house's five approximate nearest neighbors by daily load profile."""
    return similar_houses(_loads(spark, data_dir))


def weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each channel and each weather measure, per house."""
    return load_patterns.compute_weather_correlation(
        DataFolder(spark, data_dir).hours(*ACTIVE_COLUMNS, *WEATHER_MEASURES)
    )


def temperature_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each house's base load and additional power per heating degree."""
    return load_patterns.fit_temperature_response(
        DataFolder(spark, data_dir).hours("ap_total", "temp_int")
    )


def on_off_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each appliance is on by hour of day, at thresholds of 5, 15 and 50 watts."""
    return appliances.compute_on_rates_by_threshold(
        DataFolder(spark, data_dir).hours(*_APPLIANCE_COLUMNS)
    )


def appliance_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each house's energy by appliance, including standby use and the unmetered remainder."""
    return appliances.compute_appliance_shares(
        DataFolder(spark, data_dir).hours(*ACTIVE_COLUMNS)
    )


def appliance_co_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each pair of appliances in a house is on in the same hour."""
    return appliances.compute_appliance_co_usage(
        DataFolder(spark, data_dir).hours(*_APPLIANCE_COLUMNS)
    )


def appliance_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize appliance readings into runs with start time, end time and power statistics."""
    return appliances.appliance_runs(_readings(spark, data_dir))


def learn_on_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively fit an on/off threshold to the samples of each house and appliance."""
    return thresholds.learn_on_thresholds(_readings(spark, data_dir))


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate base, typical and peak power per channel using approximate quantiles."""
    return sketches.estimate_power_quantiles(_readings(spark, data_dir))


def approx_active_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct houses using each appliance per day, per week and overall, from stored daily sketches."""
    daily_sketches_df = sketches.build_daily_usage_sketches(_readings(spark, data_dir))
    return sketches.estimate_active_houses(
        save_parquet(daily_sketches_df, make_unique_path(spark, "daily-use"))
    )


def approx_power_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent operating power levels per appliance type across all houses."""
    return sketches.find_frequent_power_levels(_readings(spark, data_dir))


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_readings(DataFolder(spark, data_dir).samples())


def _loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).hours("ap_total")
