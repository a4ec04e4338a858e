"""Naive baseline forecasts for benchmarking models."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.times import HOURS_PER_DAY, HOURS_PER_WEEK, timestamp_ntz_lit
from wattloom.operators.time_blocks import (
    partition_by_time_block,
    lag_by_hours,
    own_rows,
)
from wattloom.schemas import DOUBLE, INT, TEXT, struct

HOURLY_MEANS_SCHEMA = struct(house=TEXT, hour=INT, hour_mean=DOUBLE)

_LAGS = {
    "previous_hour": 1,
    "previous_day": HOURS_PER_DAY,
    "previous_week": HOURS_PER_WEEK,
}


def compute_hourly_means(hours: DataFrame, cutoff_date: date) -> DataFrame:
    """Compute the mean load per house and hour of day from non-missing values before ``cutoff_date``."""
    history = hours.filter(F.col("ts") < timestamp_ntz_lit(cutoff_date)).dropna(
        subset="ap_total"
    )
    return history.groupBy("house", F.hour("ts").alias("hour")).agg(
        F.avg("ap_total").alias("hour_mean")
    )


def score_baselines(hours: DataFrame, split_date: date) -> DataFrame:
    """Compute MAE, RMSE and bias per house and baseline, over the hours it can predict from ``split_date`` onwards."""
    error = F.col("predicted") - F.col("ap_total")
    return (
        partition_by_time_block(hours, days_back=7)
        .withColumns(
            {method: lag_by_hours("ap_total", lag) for method, lag in _LAGS.items()}
        )
        .transform(own_rows)
        .filter(F.col("ts") >= timestamp_ntz_lit(split_date))
        .withColumn("hour", F.hour("ts"))
        .join(compute_hourly_means(hours, split_date), ["house", "hour"], "left")
        .unpivot(["house", "ap_total"], [*_LAGS, "hour_mean"], "method", "predicted")
        .filter(error.isNotNull())
        .groupBy("house", "method")
        .agg(
            F.count("*").alias("scored"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(error).alias("bias"),
        )
    )
