"""Queries that build, update, encode and export hourly features."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.channels import APPLIANCES, ON_THRESHOLD_W, TOTAL, Channel
from wattloom.functions.times import timestamp_ntz_lit
from wattloom.operators import tables, weather_joins
from wattloom.operators.features import with_calendar, with_on_flags
from wattloom.operators.readings import to_readings, filter_whole_house
from wattloom.operators.resample import resample_hourly
from wattloom.operators.weather import clean_weather, clean_weather_corrected
from wattloom.plans import archive, training_matrix
from wattloom.plans import features as jobs
from wattloom.plans.incremental import FeatureStore
from wattloom.queries.forecasts import SPLIT
from wattloom.queries.meters import LATE_FROM
from wattloom.schemas import POWER_COLUMNS, WEATHER_CATEGORIES, WEATHER_COLUMNS
from wattloom.sources.csv_files import save_csv
from wattloom.sources.tables import DataFolder
from wattloom.storage.workspace import make_unique_path

# A custom channel mapping that includes both fridges and uses non-default column names.
OWN_CHANNELS = (
    TOTAL,
    Channel("TV", "screen_w", "screen_var", "screen_on"),
    Channel.named("fridge_1"),
    Channel.named("fridge_2"),
    Channel("air_cleaner", "ap_air", "rp_air"),
    Channel.named("heater"),
)


def hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: build and save the gap-filled hourly feature table for all houses using the classic rules."""
    return jobs.build_features(
        DataFolder(spark, data_dir), make_unique_path(spark, "features")
    )


def hourly_features_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table with corrected weather joined by hour and empty days filled from the nearest day."""
    settings = jobs.FeatureSettings(rules="corrected")
    return jobs.build_features(
        DataFolder(spark, data_dir),
        make_unique_path(spark, "features"),
        settings,
        stage=False,
    )


def features_own_channels(
    spark: SparkSession, data_dir: str, channels: Sequence[Channel] = OWN_CHANNELS
) -> DataFrame:
    """Build the feature table with custom appliances and column names."""
    settings = jobs.FeatureSettings(channels=channels)
    return jobs.build_features(
        DataFolder(spark, data_dir),
        make_unique_path(spark, "features"),
        settings,
        stage=False,
    )


def extend_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new samples and weather into the hourly history, and return the saved rows with their origin."""
    data = DataFolder(spark, data_dir)
    return archive.extend_archive(
        data.table("hourly_archive"), data, make_unique_path(spark, "history")
    )


def full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the feature table from stored pages and meter samples, saving each stage's output."""
    return jobs.FullRebuild(
        DataFolder(spark, data_dir), make_unique_path(spark, "rebuild")
    ).run()


def refresh_features(
    spark: SparkSession, data_dir: str, threshold: float = ON_THRESHOLD_W
) -> DataFrame:
    """Fill gaps in the saved hourly rows using the classic rule, and add calendar columns and on/off flags."""
    return jobs.refresh_features(
        DataFolder(spark, data_dir).as_stored("hourly_archive"), threshold=threshold
    )


def update_features(
    spark: SparkSession, data_dir: str, late_from: datetime = LATE_FROM
) -> DataFrame:
    """Merge late-arriving samples into a stored feature table, and return each row with its merge action."""
    data = DataFolder(spark, data_dir)
    samples = data.samples()
    raw_weather = data.table("weather_raw")
    houses = data.table("houses")
    is_late = F.col("arrived_at") >= timestamp_ntz_lit(late_from)
    store = FeatureStore(spark, make_unique_path(spark, "feature-store"))
    store.update("timely", samples.filter(~is_late), raw_weather, houses)
    store.update("late", samples.filter(is_late), raw_weather, houses)
    return store.read()


def join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each house's hourly consumption on exact timestamp to weather cleaned with the classic rules."""
    data = DataFolder(spark, data_dir)
    hourly_power = resample_hourly(
        filter_whole_house(to_readings(data.samples())), ["house"], ["active_power"]
    )
    return weather_joins.join_weather(
        hourly_power.selectExpr("house", "ts", "active_power AS ap_total"),
        data.table("houses"),
        clean_weather(data.table("weather_raw")),
        ["seq", *WEATHER_COLUMNS],
    )


def join_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each whole-house reading to its station's latest corrected weather within the past three hours."""
    data = DataFolder(spark, data_dir)
    return weather_joins.join_latest_weather(
        filter_whole_house(to_readings(data.samples())).select(
            "house", "ts", "active_power"
        ),
        data.table("houses"),
        clean_weather_corrected(data.table("weather_raw")),
        ["temp_int", "humidity_int", "condition_cat"],
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add date, month, day and hour columns to the archived hourly consumption."""
    return with_calendar(DataFolder(spark, data_dir).hours("ap_total"))


def on_off_flags(
    spark: SparkSession, data_dir: str, threshold: float = ON_THRESHOLD_W
) -> DataFrame:
    """Flag whether each appliance was on in each archived hour. Gaps are not filled, so they count as off."""
    power_columns = [channel.active for channel in APPLIANCES]
    return with_on_flags(
        DataFolder(spark, data_dir).hours(*power_columns), threshold
    ).drop(*power_columns)


def one_hot_encode(
    spark: SparkSession, data_dir: str, split: date = SPLIT
) -> DataFrame:
    """One-hot encode the archive's weather categories as arrays, using the categories seen before ``split``."""
    data = DataFolder(spark, data_dir)
    output = make_unique_path(spark, "encoder")
    archive.fit_weather_encoder(data.table("hourly_archive"), split, output)
    return archive.encode_weather(data.hours(*WEATHER_CATEGORIES), output).drop(
        *WEATHER_CATEGORIES
    )


def sparse_training_matrix(
    spark: SparkSession, data_dir: str, split: date = SPLIT
) -> DataFrame:
    """Save the archive as a sparse matrix with targets, using a dictionary fitted on the rows before ``split``."""
    history = DataFolder(spark, data_dir).hours("ap_total", *WEATHER_COLUMNS)
    output = make_unique_path(spark, "matrix")
    training_matrix.fit_dictionary(history, split, output)
    return training_matrix.write_matrix(history, split, output)


def patch_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply cell-level patches to the archive's power columns and save the result."""
    data = DataFolder(spark, data_dir)
    output = make_unique_path(spark, "patched")
    return archive.write_patched_history(
        data.hours(*POWER_COLUMNS), data.table("hourly_patches"), output
    )


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each house's archived consumption by timestamp and add row numbers."""
    return tables.sort_by_time(DataFolder(spark, data_dir).hours("ap_total"))


def export_house_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each house's history as one time-ordered CSV file, and read the files back."""
    return archive.export_houses(
        DataFolder(spark, data_dir).hours(), make_unique_path(spark, "export")
    )


def write_csv_table(
    spark: SparkSession, data_dir: str, table: str = "weather_raw"
) -> DataFrame:
    """Save any input table as CSV with a header, and read the files back."""
    return save_csv(
        DataFolder(spark, data_dir).table(table),
        f"{make_unique_path(spark, 'export')}/{table}.csv",
    )
