"""Features derived from an hourly table: calendar columns, on/off flags and lagged power."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.channels import APPLIANCES, ON_THRESHOLD_W, TOTAL, Channel
from wattloom.functions.columns import quoted
from wattloom.functions.times import HOURS_PER_DAY, HOURS_PER_WEEK
from wattloom.operators.time_blocks import (
    hour_range_window,
    partition_by_time_block,
    lag_by_hours,
    own_rows,
)


def with_calendar(hours: DataFrame) -> DataFrame:
    """Add or overwrite the ``date``, ``month``, ``day`` (of the month) and ``hour`` columns."""
    return hours.withColumns(
        {
            "date": F.to_date("ts"),
            "month": F.month("ts"),
            "day": F.dayofmonth("ts"),
            "hour": F.hour("ts"),
        }
    )


def on_flag(power: Column, threshold: float = ON_THRESHOLD_W) -> Column:
    """Return 1 if power is strictly above the threshold, otherwise 0 (including for null and NaN)."""
    return F.when((power > threshold) & ~F.isnan(power), 1).otherwise(0)


def with_on_flags(
    hours: DataFrame,
    threshold: float = ON_THRESHOLD_W,
    appliances: Sequence[Channel] = APPLIANCES,
) -> DataFrame:
    """Add or overwrite the on/off flag of each appliance that defines one and has an active power column."""
    flagged_channels = (c for c in appliances if c.flag and c.active in hours.columns)
    return hours.withColumns(
        {c.flag: on_flag(F.col(quoted(c.active)), threshold) for c in flagged_channels}
    )


def same_hour_lookup(hours: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` with their 24-hour lag and lead, skipping columns that are all null for a house."""
    metered_df = hours.groupBy("house").agg(
        F.array(*(F.count(name) > 0 for name in columns)).alias("_metered")
    )
    cell_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("power"),
            lag_by_hours(name, HOURS_PER_DAY).alias("day_before"),
            lag_by_hours(name, -HOURS_PER_DAY).alias("day_after"),
            F.col("_metered")[index].alias("_is_metered"),
        )
        for index, name in enumerate(columns)
    )
    blocks_df = partition_by_time_block(
        hours, days_back=1, days_ahead=1, facts=metered_df
    ).withColumn("_cells", F.array(*cell_structs))
    return (
        own_rows(blocks_df)
        .select("house", "ts", F.inline("_cells"))
        .filter("_is_metered")
        .drop("_is_metered")
    )


def lag_features(hours: DataFrame, column: str = TOTAL.active) -> DataFrame:
    """Compute lag and rolling features for a column, excluding the current and future hours."""
    day_window = hour_range_window(-HOURS_PER_DAY, -1)
    week_window = hour_range_window(-HOURS_PER_WEEK, -1)
    features = {
        **{
            f"lag_{lag}h": lag_by_hours(column, lag)
            for lag in (1, HOURS_PER_DAY, HOURS_PER_WEEK)
        },
        "known_24h": F.count(column).over(day_window).cast("int"),
        "mean_24h": F.avg(column).over(day_window),
        "max_24h": F.max(column).over(day_window),
        "mean_168h": F.avg(column).over(week_window),
        "hour": F.hour("ts"),
        "weekday": F.weekday("ts") + 1,
        "month": F.month("ts"),
    }
    return own_rows(
        partition_by_time_block(hours, days_back=7).withColumns(features)
    ).select("house", "ts", column, *features)
