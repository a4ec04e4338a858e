"""Queries that ingest, list, resample and validate meter data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.analytics import meter_health
from wattloom.channels import DEFAULT_TIME_ZONE
from wattloom.operators import listing, resample
from wattloom.operators.readings import (
    POWER_COLUMNS,
    filter_by_appliance,
    to_readings,
    filter_whole_house,
    with_appliance,
    with_local_time,
)
from wattloom.plans.incremental import HourlyPowerStore
from wattloom.plans.staging import StagingArea
from wattloom.sources.tables import DataFolder
from wattloom.storage.workspace import make_unique_path

# Incremental queries load samples that arrived at or after this cutoff as a second, late-arriving batch.
LATE_FROM = datetime(2024, 4, 5)


def scan_meter_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings in long format with their house, appliance and local time."""
    return _readings(spark, data_dir).select(
        "house", "date_key", "channel", "appliance", "ts", *POWER_COLUMNS
    )


def channel_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the channel number and name from each listed file name."""
    files_df = listing.tree_files(DataFolder(spark, data_dir).table("meter_files"))
    return with_appliance(files_df, renamed={}).select(
        "file_path", "channel", F.col("appliance").alias("channel_name")
    )


def label_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all samples with an appliance name, even those without a timestamp, with fridge channels renamed."""
    labelled_df = with_appliance(DataFolder(spark, data_dir).samples(powers=()))
    return labelled_df.select(
        "house", "date_key", "file_name", "appliance", "timestamp_ms"
    )


def epoch_to_local_time(
    spark: SparkSession, data_dir: str, time_zone: str = DEFAULT_TIME_ZONE
) -> DataFrame:
    """Return the epoch milliseconds and local wall-clock time of each timestamped sample."""
    timestamped_df = with_local_time(
        DataFolder(spark, data_dir).samples(powers=()), time_zone
    )
    return timestamped_df.select("house", "file_name", "timestamp_ms", "ts")


def filter_appliance(
    spark: SparkSession, data_dir: str, appliance: str = "TV"
) -> DataFrame:
    """Return the readings for one appliance across all houses. Matching is case-sensitive."""
    return filter_by_appliance(_readings(spark, data_dir), appliance).select(
        "house", "appliance", "ts", *POWER_COLUMNS
    )


def list_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every house, day and file in the meter directory tree, numbered in sorted order."""
    return listing.build_catalogue(DataFolder(spark, data_dir).table("meter_files"))


def reconcile_meter_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the file listing with the samples, marking each file ``loaded``, ``no_samples`` or ``unlisted``."""
    data = DataFolder(spark, data_dir)
    return listing.reconcile_files(data.table("meter_files"), data.samples(powers=()))


def stage_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all readings by house and day, and return the stored and rejected row counts."""
    staging_area = StagingArea(spark, make_unique_path(spark, "staging"))
    staging_area.stage(DataFolder(spark, data_dir).samples())
    return staging_area.summary()


def load_house(spark: SparkSession, data_dir: str, house: str = "00") -> DataFrame:
    """Stage the readings for all houses, then read back those for ``house``."""
    staging_area = StagingArea(spark, make_unique_path(spark, "staging"))
    staging_area.stage(DataFolder(spark, data_dir).samples())
    return staging_area.house(house).select(
        "house", "date_key", "appliance", "ts", *POWER_COLUMNS
    )


def restage_late_uploads(
    spark: SparkSession, data_dir: str, late_from: datetime = LATE_FROM
) -> DataFrame:
    """Stage on-time samples, then late-arriving ones, and report which partitions the second load changed."""
    samples_df = DataFolder(spark, data_dir).samples()
    staging_area = StagingArea(spark, make_unique_path(spark, "staging"))
    staging_area.stage_arrivals(samples_df, until=late_from)
    staging_area.stage_arrivals(samples_df)
    return staging_area.changes_since(late_from)


def upsert_hourly_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert samples into the hourly power table in batches by arrival week, and return the table."""
    store = HourlyPowerStore(spark, make_unique_path(spark, "hourly-power"))
    store.merge_weeks(DataFolder(spark, data_dir).samples())
    return store.read()


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample readings to mean power on a dense hourly grid per house and channel."""
    return resample.resample_hourly(_readings(spark, data_dir))


def resample_by_zone(
    spark: SparkSession,
    data_dir: str,
    time_zones: tuple[str, ...] = ("Europe/Berlin", "Australia/Sydney"),
) -> DataFrame:
    """Resample whole-house power to local hours in each time zone, across daylight saving transitions."""
    return resample.resample_by_zone(
        filter_whole_house(_readings(spark, data_dir, ["active_power"])), time_zones
    )


def align_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the hourly means of each house's seven channels into columns, aligned to its whole-house meter's grid."""
    return resample.align_channels(_readings(spark, data_dir))


def channel_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each house's channels as used in the feature table, absent or ignored."""
    catalog_df = DataFolder(spark, data_dir).table("channel_catalog")
    return meter_health.build_channel_inventory(_readings(spark, data_dir), catalog_df)


def repeated_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate timestamps per channel and report whether their values conflict."""
    return meter_health.find_duplicate_samples(_readings(spark, data_dir))


def meter_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than an hour between consecutive readings of each channel."""
    return meter_health.meter_outages(_readings(spark, data_dir, powers=()))


def shared_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping outages among a station's houses, which suggest an area outage rather than a meter fault."""
    data = DataFolder(spark, data_dir)
    return meter_health.find_shared_outages(
        with_local_time(data.samples(powers=())), data.table("houses")
    )


def frozen_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least two hours in which a whole-house meter reported constant power."""
    return meter_health.frozen_meters(_readings(spark, data_dir, ["active_power"]))


def _readings(
    spark: SparkSession, data_dir: str, powers: Sequence[str] = POWER_COLUMNS
) -> DataFrame:
    return to_readings(DataFolder(spark, data_dir).samples(powers=powers))
