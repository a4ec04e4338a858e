"""Sketches and aggregates of the raw samples, with sizes independent of the sample count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.channels import ON_THRESHOLD_W
from wattloom.functions.times import week_start
from wattloom.operators.readings import (
    SERIES_KEYS,
    exclude_whole_house,
    drop_missing_power,
)

_QUANTILES = {"p05_w": 0.05, "p50_w": 0.5, "p95_w": 0.95, "p99_w": 0.99}

# 2**14 registers give a standard error of 0.8 percent in at most 16 KB.
_SKETCH_PRECISION = 14


def estimate_power_quantiles(
    readings: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each channel's base, median and peak power, to within ``rank_error`` of the true quantile."""
    estimates = F.percentile_approx(
        "active_power", list(_QUANTILES.values()), int(1 / rank_error)
    )
    return (
        drop_missing_power(readings)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("readings"),
            *(estimates[i].alias(name) for i, name in enumerate(_QUANTILES))
        )
    )


def build_daily_usage_sketches(
    readings: DataFrame, threshold: float = ON_THRESHOLD_W
) -> DataFrame:
    """Count ``on_readings`` and build a mergeable HyperLogLog ``sketch`` of active houses per appliance and date."""
    house_counts = (
        _filter_on_readings(readings, threshold)
        .groupBy("appliance", F.to_date("ts").alias("date"), "house")
        .count()
    )
    return house_counts.groupBy("appliance", "date").agg(
        F.sum("count").alias("on_readings"),
        F.hll_sketch_agg(F.xxhash64("house"), _SKETCH_PRECISION).alias("sketch"),
    )


def estimate_active_houses(daily_sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct houses that used each appliance per day, per week and overall."""
    date = F.col("date")
    periods = [
        date.alias("day"),
        week_start(date).alias("week"),
        F.lit(None).cast("date").alias("all"),
    ]
    return (
        daily_sketches.unpivot(daily_sketches.columns, periods, "level", "period")
        .groupBy("appliance", "level", "period")
        .agg(
            F.coalesce("period", F.min(date)).alias("period_start"),
            F.sum("on_readings").alias("on_readings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("house_count"),
        )
        .drop("period")
    )


def find_frequent_power_levels(
    readings: DataFrame,
    threshold: float = ON_THRESHOLD_W,
    step_w: int = 10,
    min_percent: int = 2,
) -> DataFrame:
    """Return the power levels that account for at least ``min_percent`` of each appliance type's on-state readings.

    Binning by ``step_w`` leaves so few levels that an exact count is cheaper than any sketch.
    """
    level = F.try_multiply(F.floor(F.col("active_power") / step_w), F.lit(step_w))
    counts = (
        _filter_on_readings(readings, threshold)
        .groupBy("appliance", level.alias("level_w"))
        .count()
    )
    totals = counts.groupBy("appliance").agg(F.sum("count").alias("on_readings"))
    frequent_levels = counts.join(totals, "appliance").filter(
        F.col("count") * 100 >= F.col("on_readings") * min_percent
    )
    return frequent_levels.select(
        "appliance",
        "level_w",
        "on_readings",
        F.col("count").alias("estimated_readings"),
    )


def _filter_on_readings(readings: DataFrame, threshold: float) -> DataFrame:
    return exclude_whole_house(readings).filter(F.col("active_power") > threshold)
