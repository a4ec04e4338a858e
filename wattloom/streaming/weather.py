"""Incremental tables built from streams of weather pages and raw observations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.times import parse_date_key
from wattloom.operators import pages
from wattloom.operators.coverage import daily_coverage, day_class, uncovered_hours
from wattloom.operators.pages import STATION_DAY_KEYS
from wattloom.operators.tables import first_row_per_key
from wattloom.operators.weather import (
    first_per_hour,
    to_observations,
    with_measures,
    with_observation_time,
)
from wattloom.schemas import (
    CLEAN_WEATHER,
    DATE,
    INT,
    LONG,
    TEXT,
    TIME,
    WEATHER_RECORD,
    struct,
    get_column_types,
)
from wattloom.storage.workspace import cached
from wattloom.streaming.running_table import IncrementalTable


class WeatherFromPages(IncrementalTable):
    """Cleaned and corrected weather from the latest valid page per station and day, which replaces the entire day.

    Pages with no observations go to the ``failed_pages`` side output. One of a page's rows with an invalid
    timestamp is stored but filtered out on read, so a page with no other rows still supersedes older versions.
    """

    sources = ("weather_pages",)
    schema = struct(
        station=TEXT,
        date_key=TEXT,
        fetched_at=TIME,
        page_id=LONG,
        seq=LONG,
        **get_column_types(WEATHER_RECORD)
    )
    table_class = pages.TABLE_CLASS

    def partition(self) -> Column:
        return parse_date_key(F.col("date_key"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*pages.PAGE_COLUMNS, "html")

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(pages.parse_pages(batch_df, self.table_class)) as parsed_df:
            self.set_aside(pages.failed_pages(parsed_df), "failed_pages", batch_id)
            super().take(parsed_df, batch_id)

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        observations_df = with_observation_time(
            pages.extract_page_observations(pages.get_latest_valid_pages(batch_df))
        )
        return self.combine(with_measures(observations_df).select(*self.schema.names))

    def combine(self, df: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*STATION_DAY_KEYS).orderBy(pages.page_version().desc())
        )
        latest_df = df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")
        return first_row_per_key(latest_df, [*STATION_DAY_KEYS, "hour"], ["seq"])

    def present(self, df: DataFrame) -> DataFrame:
        return df.dropna(subset="ts").drop("date_key", "fetched_at")


class WeatherCoverage(IncrementalTable):
    """Daily observation counts and missing hours per station."""

    sources = ("weather_raw",)
    schema = struct(station=TEXT, date=DATE, observations=LONG, hour_bits=INT)

    def partition(self) -> Column:
        return F.col("date")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return to_observations(stream_df).select("station", "date", "ts")

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return daily_coverage(batch_df)

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("station", "date").agg(
            F.sum("observations").alias("observations"),
            F.bit_or("hour_bits").alias("hour_bits"),
        )

    def present(self, df: DataFrame) -> DataFrame:
        classified_df = df.withColumn("day_class", day_class(F.col("observations")))
        return classified_df.withColumn(
            "missing_hours", uncovered_hours(F.col("hour_bits"))
        ).drop("hour_bits")


class HourlyWeather(IncrementalTable):
    """Cleaned and corrected hourly weather from a stream of raw observations."""

    sources = ("weather_raw",)
    schema = CLEAN_WEATHER

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_measures(to_observations(stream_df)).select(*self.schema.names)

    def combine(self, df: DataFrame) -> DataFrame:
        return first_per_hour(df.withColumn("date", F.to_date("ts")))
