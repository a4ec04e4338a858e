"""Jobs that extend, export, patch and encode the stored hourly history."""

from datetime import date
from urllib.parse import urlsplit

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.channels import DEFAULT_TIME_ZONE
from wattloom.concurrency import run_concurrently
from wattloom.functions.times import timestamp_ntz_lit
from wattloom.operators.encoding import fit_categories, one_hot_encode
from wattloom.operators.feature_table import CORRECTED, join_power_and_weather
from wattloom.operators.patches import apply_patches, rejected_patches
from wattloom.operators.tables import deduplicate_hours, upsert, sort_by_time
from wattloom.plans.ingest import load_hourly_input
from wattloom.plans.weather import quarantine_observations
from wattloom.schemas import (
    HOURLY_ARCHIVE,
    INT,
    POWER_COLUMNS,
    TEXT,
    WEATHER_CATEGORIES,
    struct,
)
from wattloom.sources.csv_files import csv_writer, read_saved_csv
from wattloom.sources.parquet_files import read_parquet, save_parquet
from wattloom.sources.tables import DataFolder
from wattloom.storage import files
from wattloom.storage.workspace import materialize

_CATEGORIES_SCHEMA = struct(column_name=TEXT, category=TEXT, position=INT)
_VECTOR_COLUMNS = {name: name.replace("_cat", "_vec") for name in WEATHER_CATEGORIES}


def extend_archive(
    history: DataFrame,
    data: DataFolder,
    output: str,
    time_zone: str = DEFAULT_TIME_ZONE,
) -> DataFrame:
    """Upsert a data folder's samples and corrected weather into the history and save it as ``hourly_archive``.

    Non-null new values overwrite old ones; gaps are not filled. Returns the saved rows with their ``origin``:
    ``archived``, ``new`` or ``both``. The input history is never modified, so an interrupted run loses no data.
    """
    spark = data.spark
    path = f"{output}/hourly_archive.parquet"
    target = urlsplit(files.address(spark, path))
    for source in map(urlsplit, history.inputFiles()):
        if source.netloc == target.netloc and f"{source.path}/".startswith(
            f"{target.path}/"
        ):
            raise ValueError(
                f"The history would be overwritten while it is read. Choose another output than {output}."
            )
    raw_weather = data.table("weather_raw")
    readings, side_jobs = load_hourly_input(data, output, time_zone)
    updates = join_power_and_weather(
        readings, CORRECTED.clean_weather(raw_weather), data.table("houses"), CORRECTED
    )
    origin = (
        F.when(~F.col("in_new"), "archived")
        .when(~F.col("in_old"), "new")
        .otherwise("both")
    )
    rows = upsert(deduplicate_hours(history), updates, ["house", "ts"]).select(
        *HOURLY_ARCHIVE.names, origin.alias("origin")
    )
    merged, *_ = run_concurrently(
        spark,
        lambda: materialize(rows, "extended-history"),
        lambda: quarantine_observations(raw_weather, output),
        *side_jobs,
    )
    save_parquet(merged.drop("origin"), path)
    return merged


def export_houses(hours: DataFrame, output: str) -> DataFrame:
    """Overwrite the export with one time-ordered CSV file per house, and return the rows read back from it."""
    path = f"{output}/house_history.csv"
    normalized = hours.replace(
        "", None, [name for name in WEATHER_CATEGORIES if name in hours.columns]
    )
    rows = sort_by_time(
        normalized.withColumn("household", F.col("house")), ["household"]
    )
    csv_writer(rows).option("maxRecordsPerFile", 0).partitionBy("household").save(path)
    return read_saved_csv(hours.sparkSession, path, rows.drop("household").schema)


def write_patched_history(
    hours: DataFrame, patches: DataFrame, output: str
) -> DataFrame:
    """Save the history with patches applied to its power columns, and quarantine unmatched patches."""
    save_parquet(
        rejected_patches(hours, patches, POWER_COLUMNS),
        f"{output}/rejected_patches.parquet",
    )
    return save_parquet(
        apply_patches(hours, patches, POWER_COLUMNS),
        f"{output}/patched_history.parquet",
    )


def fit_weather_encoder(hours: DataFrame, cutoff: date, output: str) -> None:
    """Fit the weather categories on the rows before ``cutoff`` and save them."""
    training = hours.filter(F.col("ts") < timestamp_ntz_lit(cutoff))
    save_parquet(
        fit_categories(training, WEATHER_CATEGORIES), f"{output}/categories.parquet"
    )


def encode_weather(hours: DataFrame, output: str) -> DataFrame:
    """Add one-hot ``condition_vec`` and ``wind_direction_vec`` using the categories saved under ``output``."""
    categories = read_parquet(
        hours.sparkSession, _CATEGORIES_SCHEMA, f"{output}/categories.parquet"
    )
    return one_hot_encode(hours, categories, _VECTOR_COLUMNS)
