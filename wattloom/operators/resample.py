"""Resample irregular readings to hourly series.

Readings are pre-aggregated by hour on the map side, so only hourly rows are shuffled, and a
house with a third of all samples causes no skew downstream.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.channels import CHANNELS, TOTAL, Channel
from wattloom.functions.columns import quoted
from wattloom.functions.times import to_local_time
from wattloom.operators.grids import densify_hours
from wattloom.operators.readings import POWER_COLUMNS, SERIES_KEYS
from wattloom.schemas import DOUBLE, LONG, TEXT, TIME, struct

HOURLY_SUMS_SCHEMA = struct(
    house=TEXT,
    appliance=TEXT,
    ts=TIME,
    readings=LONG,
    active_sum=DOUBLE,
    active_count=LONG,
    reactive_sum=DOUBLE,
    reactive_count=LONG,
    batches=LONG,
)


def period_start(duration: str = "1 hour") -> Column:
    """Return the start of each row's tumbling window (end-exclusive) as a grouping key named ``ts``."""
    return F.window("ts", duration).start.alias("ts")


def aggregate_hourly_sums(
    readings: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Aggregate counts and sums per series and hour. Unlike means, these are additive across batches."""
    return readings.groupBy(*keys, period_start()).agg(
        F.count("*").alias("readings"),
        F.sum("active_power").alias("active_sum"),
        F.count("active_power").alias("active_count"),
        F.sum("reactive_power").alias("reactive_sum"),
        F.count("reactive_power").alias("reactive_count"),
        F.lit(1).cast("long").alias("batches"),
    )


def add_up(sums: DataFrame, keys: Sequence[str] = (*SERIES_KEYS, "ts")) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    return sums.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in sums.columns if name not in keys)
    )


def sums_to_means(sums: DataFrame) -> DataFrame:
    """Convert ``aggregate_hourly_sums`` output to unweighted mean power, which is null for hours with no values."""
    return sums.select(
        *SERIES_KEYS,
        "ts",
        "readings",
        F.try_divide("active_sum", "active_count").alias("active_power"),
        F.try_divide("reactive_sum", "reactive_count").alias("reactive_power"),
        F.col("batches").cast("int"),
    )


def resample_hourly(
    readings: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    measures: Sequence[str] = POWER_COLUMNS,
) -> DataFrame:
    """Return the reading count and means for every hour from a series' first reading to its last."""
    mean_exprs = (F.avg(name).alias(name) for name in measures)
    hourly_df = readings.groupBy(*keys, period_start()).agg(
        F.count("*").alias("readings"), *mean_exprs
    )
    return densify_hours(hourly_df, keys).fillna({"readings": 0})


def resample_by_zone(readings: DataFrame, time_zones: Sequence[str]) -> DataFrame:
    """Resample each house's active power to hourly means in the local time of each time zone.

    Days always have 24 hours: an hour repeated by DST combines both occurrences, and a skipped hour is empty.
    """
    local_times = (
        F.struct(
            F.lit(zone).alias("zone_name"),
            to_local_time(F.col("timestamp_ms"), zone).alias("ts"),
        )
        for zone in time_zones
    )
    localized_df = readings.select(
        "house", "active_power", F.inline(F.array(*local_times))
    )
    return resample_hourly(localized_df, ("zone_name", "house"), ["active_power"])


def pivot_channel_means(
    readings: DataFrame,
    channels: Sequence[Channel] = CHANNELS,
    anchor: str = TOTAL.appliance,
) -> DataFrame:
    """Pivot channel means into columns for each house and hour with a reading. The input may be hourly means.

    ``_anchored`` indicates whether the ``anchor`` channel has a reading in that hour.
    """
    appliances = [channel.appliance for channel in channels]
    channel_index = F.coalesce(
        *(
            F.when(F.col("appliance") == name, index)
            for index, name in enumerate(appliances)
        )
    )
    mean_exprs = (
        F.expr(
            f"avg({measure}) FILTER (WHERE _channel = {appliances.index(channel.appliance)}) AS {quoted(name)}"
        )
        for channel in channels
        for measure, name in zip(POWER_COLUMNS, (channel.active, channel.reactive))
    )
    return (
        readings.withColumn("_channel", channel_index)
        .groupBy("house", period_start())
        .agg(
            F.bool_or(F.col("_channel") == appliances.index(anchor)).alias("_anchored"),
            *mean_exprs,
        )
    )


def align_channels(
    readings: DataFrame,
    channels: Sequence[Channel] = CHANNELS,
    anchor: str = TOTAL.appliance,
) -> DataFrame:
    """Return ``pivot_channel_means`` for every hour the ``anchor`` channel spans. Houses without it are dropped."""
    hourly_df = pivot_channel_means(readings, channels, anchor)
    house_window = Window.partitionBy("house").orderBy("ts")
    unbounded_window = house_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    anchor_ts = F.when(F.col("_anchored"), F.col("ts"))
    in_span = F.col("ts").between(
        F.min(anchor_ts).over(unbounded_window), F.max(anchor_ts).over(unbounded_window)
    )
    in_span_df = (
        hourly_df.withColumn("_in_span", in_span)
        .filter("_in_span")
        .drop("_anchored", "_in_span")
    )
    return densify_hours(in_span_df, ["house"])
