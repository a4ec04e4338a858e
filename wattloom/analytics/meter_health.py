"""Meter health checks: missing channels, duplicate samples, outages and frozen values."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.times import HOUR, hour_number, start_of_day, millis_between
from wattloom.operators.grids import replicate_rows
from wattloom.operators.readings import (
    SERIES_KEYS,
    filter_whole_house,
    drop_missing_power,
)
from wattloom.operators.sequences import find_runs, compute_hourly_spans, merge_spans
from wattloom.operators.weather_joins import inner_join_station

# Each catalogued channel maps to two feature columns, so a larger catalogue indicates an error.
# Enforcing this limit also makes the catalogue safe to broadcast.
MAX_CATALOGUED_CHANNELS = 1_000


def build_channel_inventory(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify each house's channels as ``used`` by the feature table, ``absent``, or read but ``ignored``."""
    catalog_appliances = [
        row.appliance
        for row in catalog.select("appliance").take(MAX_CATALOGUED_CHANNELS + 1)
    ]
    if len(catalog_appliances) > MAX_CATALOGUED_CHANNELS:
        raise ValueError(
            f"The channel catalogue lists more than {MAX_CATALOGUED_CHANNELS} channels."
        )
    file_stats = readings.groupBy(*SERIES_KEYS, "file_name").agg(
        F.count("*").alias("readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )

    # Explode each file name across the catalogue so absent channels get a row; count it only for its source channel.
    candidate_channels = F.array_union(
        F.array("source"), F.lit(catalog_appliances).cast("array<string>")
    )
    is_source_channel = F.col("appliance") == F.col("source")
    channel_stats = (
        file_stats.withColumnRenamed("appliance", "source")
        .withColumn("appliance", F.explode(candidate_channels))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.sum(F.when(is_source_channel, F.col("readings")).otherwise(0)).alias(
                "readings"
            ),
            F.count_if(is_source_channel).alias("file_names"),
            F.min(F.when(is_source_channel, F.col("first_ts"))).alias("first_ts"),
            F.max(F.when(is_source_channel, F.col("last_ts"))).alias("last_ts"),
        )
    )
    status = (
        F.when(F.col("ap_column").isNull(), "ignored")
        .when(F.col("readings") > 0, "used")
        .otherwise("absent")
    )
    return channel_stats.join(F.broadcast(catalog), "appliance", "left").select(
        *SERIES_KEYS,
        status.alias("status"),
        "ap_column",
        "readings",
        "file_names",
        "first_ts",
        "last_ts",
    )


def find_duplicate_samples(readings: DataFrame) -> DataFrame:
    """Find duplicate timestamps per channel, counting distinct active/reactive power pairs as ``variants``."""
    variant_counts = readings.groupBy(
        *SERIES_KEYS, "ts", "active_power", "reactive_power"
    ).count()
    timestamp_stats = variant_counts.groupBy(*SERIES_KEYS, "ts").agg(
        F.sum("count").alias("copies"),
        F.count("*").alias("variants"),
        F.min("active_power").alias("min_power"),
        F.max("active_power").alias("max_power"),
    )
    return timestamp_stats.filter("copies > 1")


def find_reporting_gaps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find consecutive timestamps (``last_seen``, ``next_seen``) more than an hour apart in each series."""
    last_seen = F.lag("end_ts").over(Window.partitionBy(*keys).orderBy("start_ts"))
    gaps = compute_hourly_spans(df, keys).select(
        *keys, last_seen.alias("last_seen"), F.col("start_ts").alias("next_seen")
    )
    return gaps.filter(F.col("next_seen") - F.col("last_seen") > F.lit(HOUR))


def meter_outages(readings: DataFrame) -> DataFrame:
    """Return each channel's outages with their duration and the number of empty hours in the hourly grid."""
    last_seen = F.col("last_seen")
    next_seen = F.col("next_seen")
    empty_hours = hour_number(next_seen) - hour_number(last_seen) - 1
    return find_reporting_gaps(readings, SERIES_KEYS).withColumns(
        {
            "gap_ms": millis_between(last_seen, next_seen),
            "empty_hours": empty_hours.cast("long"),
        }
    )


def find_shared_outages(
    timestamped_samples: DataFrame, houses: DataFrame, min_houses: int = 2
) -> DataFrame:
    """Find periods throughout which at least ``min_houses`` houses of a station had concurrent outages.

    Outages are split at midnight so that the running count of affected houses is partitioned by station and date.
    """
    outages = inner_join_station(
        find_reporting_gaps(timestamped_samples, ["house"]), houses
    )
    outage_days = replicate_rows(
        outages, F.datediff("next_seen", "last_seen") + 1, "day_no"
    )
    outage_days = outage_days.withColumn(
        "date", F.date_add(F.to_date("last_seen"), F.col("day_no"))
    )
    start_ts = F.greatest("last_seen", start_of_day(F.col("date")))
    end_ts = F.least("next_seen", start_of_day(F.date_add("date", 1)))
    deltas = (
        outage_days.select(
            "station",
            "date",
            F.stack(F.lit(2), start_ts, F.lit(1), end_ts, F.lit(-1)).alias(
                "start_ts", "change"
            ),
        )
        .groupBy("station", "date", "start_ts")
        .agg(F.sum("change").alias("change"))
    )
    day_window = Window.partitionBy("station", "date").orderBy("start_ts")
    running_counts = deltas.withColumns(
        {
            "peak_houses": F.sum("change").over(day_window),
            "end_ts": F.lead("start_ts").over(day_window),
        }
    )
    aggregations = [F.max("peak_houses").alias("peak_houses")]
    max_gap = timedelta(0)
    daily_spans = merge_spans(
        running_counts.filter(F.col("peak_houses") >= min_houses),
        ["station", "date"],
        max_gap,
        aggregations,
    )
    return merge_spans(daily_spans, ["station"], max_gap, aggregations)


def frozen_meters(
    readings: DataFrame, min_duration: timedelta = 2 * HOUR, max_gap: timedelta = HOUR
) -> DataFrame:
    """Find runs of at least ``min_duration`` in which a whole-house meter reported exactly the same power."""
    valid_readings = drop_missing_power(filter_whole_house(readings))
    deduplicated = valid_readings.groupBy("house", "ts").agg(
        F.max("active_power").alias("active_power")
    )
    meets_min_duration = F.col("end_ts") - F.col("start_ts") >= F.lit(min_duration)
    runs = find_runs(
        deduplicated,
        ["house"],
        F.col("active_power"),
        max_gap,
        wanted=meets_min_duration,
        at_most=valid_readings.count(),
    )
    return runs.select(
        "house", "start_ts", "end_ts", F.col("state").alias("active_power"), "instants"
    )
