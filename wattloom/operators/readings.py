"""Convert raw meter samples to readings: samples with both a valid timestamp and an appliance."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.channels import DEFAULT_TIME_ZONE, RENAMED_CHANNELS, TOTAL
from wattloom.functions.file_names import (
    appliance_name,
    channel_number,
    has_appliance_name,
)
from wattloom.functions.times import is_valid_epoch_ms, to_local_time
from wattloom.operators.tables import nan_to_null

SERIES_KEYS = ("house", "appliance")
POWER_COLUMNS = ("active_power", "reactive_power")

_UNTIMED = "no valid time"
_UNNAMED = "no appliance in file name"


def with_local_time(
    samples: DataFrame, time_zone: str = DEFAULT_TIME_ZONE
) -> DataFrame:
    """Keep the samples with a valid timestamp, and add ``ts`` as local time in ``time_zone``."""
    # The fallback is never used. It makes ts non-nullable, so downstream joins and time
    # windows do not add a null check that would repeat the timestamp conversion.
    epoch_ms = F.coalesce("timestamp_ms", F.lit(0))
    return samples.filter(_has_time()).withColumn(
        "ts", to_local_time(epoch_ms, time_zone)
    )


def with_appliance(
    samples: DataFrame, renamed: Mapping[str, str] = RENAMED_CHANNELS
) -> DataFrame:
    """Keep the rows whose ``file_name`` contains an appliance name, and add ``channel`` and ``appliance``."""
    file_name = F.col("file_name")
    labels = {
        "channel": channel_number(file_name),
        "appliance": appliance_name(file_name, renamed),
    }
    return samples.filter(_has_appliance()).withColumns(labels)


def to_readings(
    samples: DataFrame,
    time_zone: str = DEFAULT_TIME_ZONE,
    renamed: Mapping[str, str] = RENAMED_CHANNELS,
) -> DataFrame:
    """Convert valid samples to readings, replacing NaN power values with null. Duplicates are kept."""
    return with_appliance(with_local_time(nan_to_null(samples), time_zone), renamed)


def label_samples(samples: DataFrame, time_zone: str = DEFAULT_TIME_ZONE) -> DataFrame:
    """Label all samples in one pass with ``ts`` and ``appliance`` where available, and a ``reason`` if invalid."""
    return nan_to_null(samples).withColumns(
        {
            "ts": F.when(_has_time(), to_local_time(F.col("timestamp_ms"), time_zone)),
            "appliance": F.when(_has_appliance(), appliance_name(F.col("file_name"))),
            "reason": F.when(~_has_time(), _UNTIMED).when(~_has_appliance(), _UNNAMED),
        }
    )


def rejected_samples(samples: DataFrame) -> DataFrame:
    """Return the samples that ``to_readings`` drops, each with a ``reason``.

    Each reason has its own filter, so the scan can prune files and row groups with no matching rows.
    """
    invalid_time_df = samples.filter(~_has_time()).withColumn("reason", F.lit(_UNTIMED))
    missing_appliance_df = samples.filter(_has_time() & ~_has_appliance()).withColumn(
        "reason", F.lit(_UNNAMED)
    )
    return invalid_time_df.unionByName(missing_appliance_df)


def filter_by_appliance(readings: DataFrame, appliance: str) -> DataFrame:
    """Keep the readings that exactly match ``appliance``."""
    return readings.filter(F.col("appliance") == appliance)


def filter_whole_house(readings: DataFrame) -> DataFrame:
    """Keep the readings from whole-house meters."""
    return filter_by_appliance(readings, TOTAL.appliance)


def exclude_whole_house(readings: DataFrame) -> DataFrame:
    """Drop the readings from whole-house meters."""
    return readings.filter(F.col("appliance") != TOTAL.appliance)


def drop_missing_power(readings: DataFrame) -> DataFrame:
    """Drop the readings with a null ``active_power``."""
    return readings.filter(F.col("active_power").isNotNull())


def _has_time() -> Column:
    return is_valid_epoch_ms(F.col("timestamp_ms"))


def _has_appliance() -> Column:
    return has_appliance_name(F.col("file_name"))
