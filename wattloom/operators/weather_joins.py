"""Joins that enrich house data with cleaned weather.

All weather joins are left equi-joins on station and time, so a station serving many houses is distributed by
hour. None forces a broadcast: both houses and weather grow, so Spark chooses based on their measured size.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.columns import quoted
from wattloom.functions.times import HOUR, HOURS_PER_DAY, hour_number, hour_start
from wattloom.operators.tables import first_row_per_key
from wattloom.schemas import WEATHER_COLUMNS


def with_station(frame: DataFrame, houses: DataFrame) -> DataFrame:
    """Add each house's ``station``, or null if the house is not in ``houses``."""
    return frame.join(houses.select("house", "station"), "house", "left")


def inner_join_station(frame: DataFrame, houses: DataFrame) -> DataFrame:
    """Add each house's ``station`` and drop houses without one."""
    return with_station(frame, houses).filter(F.col("station").isNotNull())


def weather_on_the_hour(weather: DataFrame) -> DataFrame:
    """Return observations made exactly on the hour, keeping the first per station and timestamp."""
    return first_row_per_key(
        weather.filter(F.minute("ts") == 0), ["station", "ts"], ["seq"]
    )


def weather_by_hour(weather: DataFrame) -> DataFrame:
    """Truncate ``ts`` to the hour, keeping the original timestamp as ``observed_at``."""
    return weather.withColumnRenamed("ts", "observed_at").withColumn(
        "ts", hour_start(F.col("observed_at"))
    )


def join_weather(
    hours: DataFrame,
    houses: DataFrame,
    weather: DataFrame,
    columns: Sequence[str] = WEATHER_COLUMNS,
) -> DataFrame:
    """Add ``station`` and its weather at exactly ``ts``. Duplicate weather timestamps produce one row per match."""
    joined = with_station(hours, houses).join(
        weather.select("station", "ts", *columns), ["station", "ts"], "left"
    )
    return joined.select(*map(quoted, hours.columns), "station", *columns)


def join_latest_weather(
    readings: DataFrame,
    houses: DataFrame,
    weather: DataFrame,
    columns: Sequence[str] = WEATHER_COLUMNS,
    max_age: timedelta = 3 * HOUR,
) -> DataFrame:
    """Add ``station`` and its latest weather at or before ``ts``, up to ``max_age`` old (an as-of join).

    Each observation is exploded into the few hourly buckets in which it is the latest, so the readings need only
    an equi-join and are never sorted by time. The station lookup is salted with the hour of day, so that a
    high-frequency meter is not shuffled to a single task.
    """
    observed_at = F.col("observed_at")
    superseded_at = F.col("_superseded_at")
    ts = F.col("ts")
    expires_at = observed_at + F.lit(max_age)
    valid_hours = F.sequence(
        hour_number(observed_at), hour_number(F.least(superseded_at, expires_at))
    )
    exploded_weather = weather.select(
        F.col("station").alias("_station"),
        ts.alias("observed_at"),
        F.lead(ts)
        .over(Window.partitionBy("station").orderBy(ts))
        .alias("_superseded_at"),
        *columns,
    ).withColumn("_hour", F.explode(valid_hours))
    is_latest = (
        (F.col("station") == F.col("_station"))
        & (hour_number(ts) == F.col("_hour"))
        & ts.between(observed_at, expires_at)
        & (superseded_at.isNull() | (ts < superseded_at))
    )
    salts = F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))).alias("_slice")
    salted = readings.withColumn("_slice", F.hour(ts))
    readings_with_station = salted.join(
        houses.select("house", "station", salts), ["house", "_slice"], "left"
    )
    joined = readings_with_station.join(exploded_weather, is_latest, "left")
    return joined.select(*readings.columns, "station", "observed_at", *columns)
