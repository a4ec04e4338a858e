"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.channels import (
    CHANNELS,
    DEFAULT_TIME_ZONE,
    ON_THRESHOLD_W,
    TOTAL,
    Channel,
)
from wattloom.forecasting.load_model import HORIZONS, INPUT_COLUMNS
from wattloom.forecasting.profiles import predict_hours, read_profiles
from wattloom.operators.feature_table import RULES
from wattloom.operators.listing import SKIPPED_NAME, URL_TEMPLATE
from wattloom.operators.pages import TABLE_CLASS
from wattloom.plans import archive, features, forecasts, ingest, weather
from wattloom.plans.features import FeatureSettings
from wattloom.plans.incremental import HOUSE_BUCKETS, FeatureStore, HourlyPowerStore
from wattloom.plans.staging import StagingArea
from wattloom.plans.training_matrix import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    fit_dictionary,
    write_matrix,
)
from wattloom.queries.catalog import QUERIES
from wattloom.session import get_session
from wattloom.sources.parquet_files import save_parquet
from wattloom.sources.tables import DataFolder
from wattloom.sources.tree_journal import TreeStream
from wattloom.storage import files
from wattloom.streaming.catalog import JOB_NAMES, prepare_job
from wattloom.streaming.staging import StreamingStage


def channel(entry: str) -> Channel:
    """Parse ``APPLIANCE`` (default column names) or ``APPLIANCE:ACTIVE:REACTIVE[:FLAG]`` (custom column names)."""
    appliance, *columns = entry.split(":")
    if columns:
        return Channel(appliance, *columns)
    return TOTAL if appliance == TOTAL.appliance else Channel.named(appliance)


def crossed(entry: str) -> list[str]:
    """Parse ``COLUMN`` or the feature cross ``COLUMN+COLUMN`` into a list of column names."""
    return entry.split("+")


# A command's parameters after ``data`` are its options. Those without a default here are required.
# The ``settings`` parameter expands to one option per ``FeatureSettings`` field.
_SETTINGS = [field.name for field in fields(FeatureSettings)]
_OPTIONS = {
    "output": {"help": "folder for the job's outputs"},
    "time_zone": {
        "default": DEFAULT_TIME_ZONE,
        "help": "wall clock of the meter times",
    },
    "threshold": {
        "default": ON_THRESHOLD_W,
        "type": float,
        "help": "watts above which an appliance is on",
    },
    "houses": {
        "default": None,
        "nargs": "+",
        "help": "only these houses (default: all)",
    },
    "rules": {
        "default": "classic",
        "choices": RULES,
        "help": "how weather is cleaned and gaps are filled",
    },
    "stage": {
        "default": True,
        "action": argparse.BooleanOptionalAction,
        "help": "also keep the staged readings",
    },
    "channels": {
        "default": CHANNELS,
        "nargs": "+",
        "type": channel,
        "help": "APPLIANCE[:ACTIVE:REACTIVE[:FLAG]] each",
    },
    "saved_weather": {
        "default": None,
        "help": "clean-weather CSV to use in place of cleaning weather_raw",
    },
    "house_buckets": {
        "default": HOUSE_BUCKETS,
        "type": int,
        "help": "parts of the store; a batch reads only its own",
    },
    "skip": {
        "default": SKIPPED_NAME,
        "help": "the one file or folder name to leave out",
    },
    "url_template": {
        "default": URL_TEMPLATE,
        "help": "page address with {station} and {date}",
    },
    "table_class": {"default": TABLE_CLASS, "help": "class of the observation table"},
    "until": {
        "default": None,
        "type": datetime.fromisoformat,
        "help": "load arrivals before this time",
    },
    "horizon": {
        "default": "day-ahead",
        "choices": [*HORIZONS, "week"],
        "help": "how far ahead to predict",
    },
    "interval": {
        "default": None,
        "help": "keep polling, e.g. '5 minutes' (default: stop when caught up)",
    },
    "keep_removed": {
        "default": False,
        "action": "store_true",
        "help": "keep what came from removed day folders",
    },
    "since": {
        "default": None,
        "type": date.fromisoformat,
        "help": "first date that forecast-errors scores",
    },
    "export": {
        "default": None,
        "help": "folder for a plain Parquet snapshot of the resulting table",
    },
    "numeric": {
        "default": NUMERIC_FEATURES,
        "nargs": "*",
        "help": "columns that enter the matrix as they are",
    },
    "encode": {
        "default": CATEGORICAL_FEATURES,
        "nargs": "*",
        "type": crossed,
        "help": "COLUMN[+COLUMN] each, to encode as 0/1",
    },
    "fitted": {
        "default": None,
        "help": "output of an earlier run, whose dictionary is used in place of a new one",
    },
    "weather_files": {
        "help": "what clean-weather wrote, or a folder with one STATION.csv for each station"
    },
    "stations": {"help": "the table houses, or a data folder that holds it"},
    "history": {"help": "the table hourly_archive, or a data folder that holds it"},
    "split": {
        "type": date.fromisoformat,
        "help": "learn before this date and predict from it on",
    },
    "batch": {"help": "name of this batch of samples; a name is merged only once"},
    "house": {"help": "id of the house"},
    "hour": {
        "type": datetime.fromisoformat,
        "help": "start of the hour, e.g. 2024-03-04T18:00",
    },
    "job": {"choices": JOB_NAMES, "help": "the table to keep current"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}


def scan_tree(data: DataFolder, output: str, time_zone: str) -> None:
    """Ingest the meter directory tree at the input path, saving its readings and any read failures."""
    save_parquet(
        ingest.scan_tree(data.spark, data.root, output, time_zone),
        f"{output}/readings.parquet",
    )


def list_tree(data: DataFolder, output: str, skip: str) -> None:
    """Classify every file in the meter directory tree at the input path as usable, empty, broken or misplaced."""
    save_parquet(
        ingest.list_tree(data.spark, data.root, skip), f"{output}/files.parquet"
    )


def stage_readings(data: DataFolder, output: str, time_zone: str) -> None:
    """Stage meter samples so that each house-day can be overwritten independently."""
    ingest.stage_input(data, output, time_zone)


def load_house(data: DataFolder, output: str, house: str) -> None:
    """Save one house's readings. The input is the output folder of any batch or streaming job that stages readings."""
    save_parquet(
        StagingArea(data.spark, data.root).house(house), f"{output}/readings.parquet"
    )


def stage_arrivals(
    data: DataFolder, output: str, time_zone: str, until: datetime | None
) -> None:
    """Restage only the house-days that have received files since the last incremental load."""
    staging_area = StagingArea(data.spark, output, time_zone)
    if tree := data.meter_tree():
        staging_area.stage_tree_arrivals(tree, until)
    else:
        staging_area.stage_arrivals(data.samples(), until)


def merge_hourly_power(
    data: DataFolder, output: str, batch: str, time_zone: str, export: str | None
) -> None:
    """Merge a batch of samples into the stored hourly power table."""
    store = HourlyPowerStore(data.spark, output, time_zone)
    store.merge(batch, data.samples())
    _export_snapshot(store.read(), export)


def fetch_manifest(data: DataFolder, output: str, url_template: str) -> None:
    """Write a manifest of weather pages for an external fetcher to download."""
    weather.write_fetch_manifest(
        data.table("meter_files"), data.table("houses"), output, url_template
    )


def pages_to_observations(data: DataFolder, output: str, table_class: str) -> None:
    """Parse stored weather pages into raw observations."""
    weather.write_observations(data.table("weather_pages"), output, table_class)


def merge_pages(
    data: DataFolder, output: str, table_class: str, export: str | None
) -> None:
    """Merge fetched pages into the raw observation store, which is seeded from weather_raw."""
    store = weather.ObservationStore(data.spark, output)
    store.seed(data.table("weather_raw"))
    store.merge_pages(data.table("weather_pages"), table_class)
    _export_snapshot(store.read(), export)


def clean_weather(data: DataFolder, output: str, rules: str) -> None:
    """Clean raw observations and write the typed weather table."""
    weather.write_clean_weather(data.table("weather_raw"), output, RULES[rules])


def hourly_features(
    data: DataFolder,
    output: str,
    settings: FeatureSettings,
    stage: bool,
    saved_weather: str | None,
) -> None:
    """Build the gap-filled hourly feature table from meter samples and weather."""
    weather_df = (
        weather.load_saved_weather(data.spark, saved_weather, output)
        if saved_weather
        else None
    )
    features.build_features(data, output, settings, stage, weather_df)


def features_from_files(
    data: DataFolder,
    output: str,
    weather_files: str,
    stations: str,
    settings: FeatureSettings,
) -> None:
    """Build the feature table from the meter directory tree at the input path and previously cleaned weather."""
    weather_df = weather.load_saved_weather(data.spark, weather_files, output)
    houses = DataFolder(data.spark, stations, strict=True).table("houses")
    features.features_from_files(data.root, weather_df, houses, output, settings)


def full_rebuild(data: DataFolder, output: str, settings: FeatureSettings) -> None:
    """Run or resume every stage from stored pages and meter samples to hourly features."""
    features.FullRebuild(data, output, settings).run()


def update_features(
    data: DataFolder,
    output: str,
    batch: str,
    settings: FeatureSettings,
    house_buckets: int,
    export: str | None,
) -> None:
    """Merge a batch of samples into a stored feature table."""
    store = FeatureStore(data.spark, output, settings, house_buckets)
    store.update(batch, data.samples(), data.table("weather_raw"), data.table("houses"))
    _export_snapshot(store.read(), export)


def refresh_features(
    data: DataFolder,
    output: str,
    rules: str,
    threshold: float,
    channels: Sequence[Channel],
) -> None:
    """Rerun gap filling on saved hourly rows and recompute their calendar columns and flags."""
    refreshed = features.refresh_features(
        data.as_stored("hourly_archive"), rules, threshold, channels
    )
    features.save_features(refreshed, f"{output}/refreshed_features.csv")


def extend_archive(data: DataFolder, output: str, history: str, time_zone: str) -> None:
    """Merge new meter samples and weather into a copy of the hourly history."""
    hours = DataFolder(data.spark, history, strict=True).table("hourly_archive")
    archive.extend_archive(hours, data, output, time_zone)


def patch_history(data: DataFolder, output: str) -> None:
    """Apply cell-level corrections to the hourly archive."""
    archive.write_patched_history(data.hours(), data.table("hourly_patches"), output)


def export_houses(data: DataFolder, output: str) -> None:
    """Export each house's hourly history as one CSV file."""
    archive.export_houses(data.hours(), output)


def training_matrix(
    data: DataFolder,
    output: str,
    split: date,
    numeric: list[str],
    encode: list[list[str]],
    fitted: str | None,
) -> None:
    """Save the hourly archive as a sparse matrix with targets, along with its feature dictionary."""
    if fitted is None:
        fit_dictionary(data.hours(), split, output, numeric, encode)
    write_matrix(data.hours(), split, output, fitted)


def forecast(data: DataFolder, output: str, split: date, horizon: str) -> None:
    """Fit and save a consumption model on the hourly archive, and save its predictions."""
    hours = data.hours(*INPUT_COLUMNS)
    if horizon == "week":
        predictions = forecasts.forecast_week(hours, split, output)
    else:
        predictions = forecasts.forecast(hours, HORIZONS[horizon], split, output)
    save_parquet(predictions, f"{output}/predictions.parquet")


def forecast_from_raw(
    data: DataFolder, output: str, split: date, time_zone: str
) -> None:
    """Build features from raw samples and weather, then fit a model and save it with its predictions."""
    forecasts.forecast_from_raw(data, output, split, time_zone)


def predict_hour(data: DataFolder, house: str, hour: datetime) -> None:
    """Print a house's predicted load in watts for one hour. The input is the output folder of a week forecast."""
    if files.exists(data.spark, f"{data.root}/model/correction"):
        raise SystemExit(
            "This model needs a house's latest hours. Fit one with --horizon week."
        )
    profile = read_profiles(data.spark, f"{data.root}/model").filter(
        F.col("house") == house
    )
    prediction = predict_hours(profile, hour, 1).first()
    if prediction is None:
        raise SystemExit(f"No model is saved for house {house!r}.")
    print(f"{prediction.predicted:.1f}")


def stream(
    data: DataFolder,
    output: str,
    job: str,
    interval: str | None,
    time_zone: str,
    since: date | None,
    keep_removed: bool,
    export: str | None,
) -> None:
    """Start or resume a streaming job."""
    streaming_job = prepare_job(job, data, output, time_zone, since)
    streams = (
        data.stream(name, keep_removed=keep_removed) for name in streaming_job.sources
    )
    _export_snapshot(streaming_job.run(*streams, interval=interval), export)


def stream_tree(
    data: DataFolder,
    output: str,
    interval: str | None,
    time_zone: str,
    keep_removed: bool,
) -> None:
    """Stream changes from the meter directory tree at the input path into the staged readings."""
    tree = TreeStream(data.root, time_zone, keep_removed)
    StreamingStage(data.spark, output, time_zone).run(tree, interval=interval)


def query(data: DataFolder, output: str, name: str) -> None:
    """Run any query or report with its default settings, and save the result as Parquet."""
    save_parquet(QUERIES[name](data.spark, data.root), f"{output}/{name}.parquet")


def _export_snapshot(df: DataFrame, path: str | None) -> None:
    if path:
        save_parquet(df, f"{path}/snapshot.parquet")


_COMMANDS: Sequence[Callable[..., None]] = (
    scan_tree,
    list_tree,
    stage_readings,
    stage_arrivals,
    load_house,
    merge_hourly_power,
    fetch_manifest,
    pages_to_observations,
    merge_pages,
    clean_weather,
    hourly_features,
    features_from_files,
    full_rebuild,
    update_features,
    refresh_features,
    extend_archive,
    patch_history,
    export_houses,
    training_matrix,
    forecast,
    forecast_from_raw,
    predict_hour,
    stream,
    stream_tree,
    query,
)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand for each function in ``_COMMANDS``."""
    parser = argparse.ArgumentParser(
        prog="wattloom", description="Household power and weather jobs on Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        name = command.__name__.replace("_", "-")
        subcommand = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subcommand.set_defaults(command=command)
        subcommand.add_argument(
            "--input", required=True, help="data folder, or the job's only input table"
        )
        for parameter in list(inspect.signature(command).parameters)[1:]:
            for option in _SETTINGS if parameter == "settings" else [parameter]:
                option_kwargs = _OPTIONS[option]
                subcommand.add_argument(
                    f"--{option.replace('_', '-')}",
                    required="default" not in option_kwargs,
                    **option_kwargs,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger = logging.getLogger("wattloom")
    logger.setLevel(logging.INFO)
    logger.info("Starting %s with %s", command.__name__, options)
    spark = get_session(f"wattloom {command.__name__}")
    data = DataFolder(
        spark,
        options.pop("input"),
        options.get("time_zone", DEFAULT_TIME_ZONE),
        strict=True,
    )
    if "settings" in inspect.signature(command).parameters:
        options["settings"] = FeatureSettings(
            **{name: options.pop(name) for name in _SETTINGS}
        )
    command(data, **options)
    logger.info("Finished %s", command.__name__)
