"""Appliance usage metrics: on rates, energy shares, co-usage and runs."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.analytics.energy import kwh
from wattloom.channels import APPLIANCES, ON_THRESHOLD_W
from wattloom.operators.readings import (
    SERIES_KEYS,
    exclude_whole_house,
    drop_missing_power,
)
from wattloom.operators.sequences import find_runs

UNMETERED = "unmetered"


def unpivot_appliance_hours(hourly_df: DataFrame, *extra_id_columns: str) -> DataFrame:
    """Unpivot to one row per house, hour and ``appliance`` (the column suffix), dropping missing ``power``."""
    power_columns = [
        F.col(channel.active).alias(channel.suffix) for channel in APPLIANCES
    ]
    return hourly_df.unpivot(
        ["house", "ts", *extra_id_columns], power_columns, "appliance", "power"
    ).dropna(subset="power")


def compute_on_rates_by_threshold(
    hourly_df: DataFrame, thresholds: Sequence[int] = (5, 15, 50)
) -> DataFrame:
    """Compute how often each appliance is on, by hour of day and power threshold."""
    return (
        unpivot_appliance_hours(hourly_df.withColumn("hour", F.hour("ts")), "hour")
        .withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .groupBy(*SERIES_KEYS, "threshold", "hour")
        .agg(
            F.count("*").alias("known_hours"),
            F.count_if(F.col("power") > F.col("threshold")).alias("on_hours"),
        )
        .withColumn("on_share", F.col("on_hours") / F.col("known_hours"))
    )


def compute_appliance_shares(
    hourly_df: DataFrame, threshold: float = ON_THRESHOLD_W
) -> DataFrame:
    """Break down each house's energy into appliances and the unmetered remainder, with standby use per appliance."""
    metered_power = sum(F.zeroifnull(channel.active) for channel in APPLIANCES)
    components = [F.col(channel.active).alias(channel.suffix) for channel in APPLIANCES]
    components.append((F.col("ap_total") - metered_power).alias(UNMETERED))
    power = F.col("power")
    is_unmetered = F.col("component") == UNMETERED
    component_energy = (
        hourly_df.dropna(subset="ap_total")
        .unpivot(["house", "ap_total"], components, "component", "power")
        .dropna(subset="power")
        .groupBy("house", "component")
        .agg(
            F.count("*").alias("known_hours"),
            kwh(power).alias("kwh"),
            F.when(
                ~is_unmetered, kwh(F.when(power <= threshold, power).otherwise(0))
            ).alias("standby_kwh"),
            F.when(is_unmetered, kwh("ap_total")).alias("_whole"),
        )
    )
    house_total_kwh = F.max("_whole").over(Window.partitionBy("house"))
    return component_energy.withColumn(
        "share", F.try_divide("kwh", house_total_kwh)
    ).drop("_whole")


def compute_appliance_co_usage(
    hourly_df: DataFrame, threshold: float = ON_THRESHOLD_W
) -> DataFrame:
    """Compute co-usage lift (observed over expected hours with both on) per house for the 15 appliance pairs.

    Hours are pre-aggregated by on/off/null pattern, so only distinct patterns are exploded into pairs.
    """
    states = (
        (F.col(channel.active) > threshold).cast("int").alias(channel.suffix)
        for channel in APPLIANCES
    )
    pattern_counts = hourly_df.groupBy("house", *states).agg(
        F.count("*").alias("hours")
    )
    pairs = (
        F.expr(
            f"named_struct('appliance_a', '{a}', 'appliance_b', '{b}', 'a', {a}, 'b', {b})"
        )
        for a, b in combinations(sorted(channel.suffix for channel in APPLIANCES), 2)
    )
    return (
        pattern_counts.select("house", "hours", F.inline(F.array(*pairs)))
        .dropna(subset=["a", "b"])
        .groupBy("house", "appliance_a", "appliance_b")
        .agg(
            F.sum("hours").alias("known_hours"),
            F.expr("sum(hours * a) AS a_on"),
            F.expr("sum(hours * b) AS b_on"),
            F.expr("sum(hours * a * b) AS both_on"),
        )
        .withColumn("lift", F.expr("try_divide(both_on * known_hours, a_on * b_on)"))
    )


def appliance_runs(
    readings: DataFrame,
    threshold: float = ON_THRESHOLD_W,
    max_gap: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Find continuous appliance runs. An off reading or a gap over ``max_gap`` ends a run; runs can span midnight."""
    valid_readings = drop_missing_power(exclude_whole_house(readings))
    is_on = F.col("active_power") > threshold
    deduplicated = valid_readings.groupBy(*SERIES_KEYS, "ts").agg(
        F.max("active_power").alias("active_power")
    )
    runs = find_runs(
        deduplicated,
        SERIES_KEYS,
        is_on,
        max_gap,
        wanted=F.col("state"),
        at_most=valid_readings.count(),
    )
    mean_w = (F.col("power_sum") / F.col("instants")).alias("mean_w")
    return runs.select(*SERIES_KEYS, "start_ts", "end_ts", "instants", mean_w, "peak_w")
