"""Build the hourly feature table: aligned, imputed power and weather with calendar columns and on/off flags."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.channels import CHANNELS, ON_THRESHOLD_W, Channel
from wattloom.functions.columns import quoted
from wattloom.operators.features import with_calendar, with_on_flags
from wattloom.operators.fill import FillRule, fill_adjacent_day, fill_nearest_day
from wattloom.operators.grids import explode_spans_to_hours
from wattloom.operators.resample import pivot_channel_means
from wattloom.operators.tables import first_row_per_key, numeric_columns
from wattloom.operators.weather import clean_weather, clean_weather_corrected
from wattloom.operators.weather_joins import (
    weather_by_hour,
    weather_on_the_hour,
    with_station,
)
from wattloom.schemas import CALENDAR, WEATHER_COLUMNS
from wattloom.storage.workspace import materialize


@dataclass(frozen=True)
class CleaningRules:
    """Strategies for cleaning weather, resampling it to one row per station and hour, and filling gaps."""

    clean_weather: Callable[[DataFrame], DataFrame]
    hourly_weather: Callable[[DataFrame], DataFrame]
    fill: FillRule

    def for_saved_weather(self) -> Self:
        """Return a copy for externally cleaned weather that keeps only the first row per station and hour."""

        def deduplicate_hourly_weather(weather: DataFrame) -> DataFrame:
            return first_row_per_key(
                self.hourly_weather(weather), ["station", "ts"], ["seq"]
            )

        return replace(self, hourly_weather=deduplicate_hourly_weather)


CLASSIC = CleaningRules(clean_weather, weather_on_the_hour, fill_adjacent_day)
CORRECTED = CleaningRules(clean_weather_corrected, weather_by_hour, fill_nearest_day)
RULES = {"classic": CLASSIC, "corrected": CORRECTED}


def join_power_and_weather(
    readings: DataFrame,
    weather: DataFrame,
    houses: DataFrame,
    rules: CleaningRules,
    channels: Sequence[Channel] = CHANNELS,
) -> DataFrame:
    """Join each house's aligned hourly power to its station's cleaned weather, without filling gaps.

    The readings are aggregated eagerly. The station lookup uses one row per house, and all other steps are keyed
    by house and hour or by station and hour, so no task holds a house's full history, however long it is.
    """
    means_df = materialize(pivot_channel_means(readings, channels), "hourly-means")
    spans_df = (
        means_df.filter("_anchored")
        .groupBy("house")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )
    grid_df = explode_spans_to_hours(with_station(spans_df, houses), ["house"])
    power_df = means_df.drop("_anchored")
    hourly_weather_df = rules.hourly_weather(weather).select(
        "station", "ts", *WEATHER_COLUMNS
    )
    joined_df = grid_df.join(hourly_weather_df, ["station", "ts"], "left").join(
        power_df, ["house", "ts"], "left"
    )
    return joined_df.select(*map(quoted, power_df.columns), *WEATHER_COLUMNS)


def finalize_features(
    hours: DataFrame,
    fill_rule: FillRule = fill_adjacent_day,
    threshold: float = ON_THRESHOLD_W,
    channels: Sequence[Channel] = CHANNELS,
) -> DataFrame:
    """Fill gaps in the numeric measurement columns, then add calendar columns and on/off flags."""
    measure_columns = numeric_columns(
        hours,
        exclude=["house", *CALENDAR.names, *(channel.flag for channel in channels)],
    )
    return with_on_flags(
        with_calendar(fill_rule(hours, measure_columns)), threshold, channels
    )


def build_feature_table(
    readings: DataFrame,
    weather: DataFrame,
    houses: DataFrame,
    rules: CleaningRules = CLASSIC,
    threshold: float = ON_THRESHOLD_W,
    channels: Sequence[Channel] = CHANNELS,
) -> DataFrame:
    """Build features from readings and cleaned weather, one row per house and hour its whole-house meter spans."""
    hourly_df = join_power_and_weather(readings, weather, houses, rules, channels)
    return finalize_features(hourly_df, rules.fill, threshold, channels)
