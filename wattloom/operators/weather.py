"""Parse raw weather text into typed observations.

There are two rule sets. The classic rules reproduce existing weather tables, including their defects.
The corrected rules preserve signs and decimals, use the actual dew point and deduplicate to one row per hour.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.columns import evaluate_once
from wattloom.functions.numbers import (
    joined_digits,
    signed_decimal,
    signed_integer,
    unsigned_decimal,
)
from wattloom.functions.times import (
    HOURS_PER_DAY,
    parse_observation_time,
    parse_date_key,
)
from wattloom.operators.tables import first_row_per_key, top_n_per_key
from wattloom.schemas import CLEAN_WEATHER

STATION_HOUR_KEYS = ("station", "date", "hour")


def with_observation_time(raw: DataFrame) -> DataFrame:
    """Add ``ts``, ``date``, ``hour`` and ``minute``, all null if ``date_key`` or ``clock`` is invalid."""
    timestamped = raw.withColumn("ts", evaluate_once(_time()))
    return timestamped.withColumns(
        {"date": F.to_date("ts"), "hour": F.hour("ts"), "minute": F.minute("ts")}
    )


def to_observations(raw: DataFrame) -> DataFrame:
    """Return the raw rows that have a valid timestamp, keeping duplicates."""
    return with_observation_time(raw).filter(F.col("ts").isNotNull())


def rejected_observations(raw: DataFrame) -> DataFrame:
    """Return the rows dropped by ``to_observations``, with a rejection ``reason``."""
    reason = F.when(
        parse_date_key(F.col("date_key")).isNull(), "invalid date"
    ).otherwise("invalid clock")
    return raw.filter(_time().isNull()).withColumn("reason", reason)


def first_per_hour(observations: DataFrame) -> DataFrame:
    """Keep the first observation per station and hour, in source page order."""
    return first_row_per_key(observations, STATION_HOUR_KEYS, ["seq"])


def downsample_overfull_days(observations: DataFrame) -> DataFrame:
    """Apply ``first_per_hour`` to days with more than 24 observations, leaving other days unchanged.

    An hour with 25 rows already puts its day over the limit, so further rows can be dropped before counting.
    This caps the count window at 600 rows, no matter how often a day was appended.
    """
    ranked = top_n_per_key(
        observations, STATION_HOUR_KEYS, ["seq"], HOURS_PER_DAY + 1, "_rank"
    )
    exceeds_limit = (
        F.count("*").over(Window.partitionBy("station", "date")) > HOURS_PER_DAY
    )
    return (
        ranked.withColumn("_kept", ~exceeds_limit | (F.col("_rank") == 1))
        .filter("_kept")
        .drop("_rank", "_kept")
    )


def with_measures(
    observations: DataFrame,
    parse_integer: Callable[[Column], Column] = signed_integer,
    parse_decimal: Callable[[Column], Column] = signed_decimal,
    dew_point_from: str = "dew_point",
) -> DataFrame:
    """Add typed weather columns by applying the given parsers to the raw string columns."""
    return observations.withColumns(
        {
            "temp_int": parse_integer(F.col("temperature")),
            "dew_point_int": parse_integer(F.col(dew_point_from)),
            "humidity_int": parse_integer(F.col("humidity")),
            "condition_cat": F.col("condition_text"),
            "wind_direction_cat": F.col("wind"),
            "wind_speed_int": parse_integer(F.col("wind_speed")),
            "wind_gust_int": parse_integer(F.col("wind_gust")),
            "pressure_float": parse_decimal(F.col("pressure")),
        }
    )


def clean_weather(raw: DataFrame) -> DataFrame:
    """Apply the classic rules: concatenate digits, drop signs and use the temperature as the dew point."""
    downsampled = downsample_overfull_days(to_observations(raw))
    typed = with_measures(
        downsampled, joined_digits, unsigned_decimal, dew_point_from="temperature"
    )
    return typed.select(*CLEAN_WEATHER.names)


def clean_weather_corrected(raw: DataFrame) -> DataFrame:
    """Apply the corrected rules. Units are not converted."""
    return with_measures(first_per_hour(to_observations(raw))).select(
        *CLEAN_WEATHER.names
    )


def _time() -> Column:
    return parse_observation_time(F.col("date_key"), F.col("clock"))
