"""Jobs that build the hourly feature table."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattloom.channels import CHANNELS, DEFAULT_TIME_ZONE, ON_THRESHOLD_W, Channel
from wattloom.concurrency import run_concurrently
from wattloom.operators.coverage import gap_report
from wattloom.operators.feature_table import (
    RULES,
    CleaningRules,
    build_feature_table,
    finalize_features,
)
from wattloom.operators.tables import deduplicate_hours
from wattloom.operators.weather import to_observations
from wattloom.plans.ingest import (
    load_hourly_input,
    inspect_meter_tree,
    quarantine_samples,
    stage_input,
    aggregate_tree_hourly,
)
from wattloom.plans.staging import StagingArea
from wattloom.plans.weather import (
    quarantine_observations,
    write_clean_weather,
    write_observations,
)
from wattloom.schemas import (
    CLEAN_WEATHER,
    TEXT,
    TIME,
    WEATHER_RAW,
    feature_schema,
    require_schema,
    struct,
)
from wattloom.sources.csv_files import read_csv, read_saved_csv, save_csv
from wattloom.sources.tables import DataFolder
from wattloom.storage.commit_log import CommitLog
from wattloom.storage.settings import pin_settings

_LOGGER = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureSettings:
    """Configuration for building a feature table. ``rules`` is ``classic`` or ``corrected``.

    ``channels`` maps appliances to their columns and is validated by ``feature_schema`` on construction.
    """

    rules: str = "classic"
    time_zone: str = DEFAULT_TIME_ZONE
    threshold: float = ON_THRESHOLD_W
    houses: list[str] | None = None
    channels: Sequence[Channel] = CHANNELS

    def __post_init__(self) -> None:
        feature_schema(self.channels)

    def of_houses(self, rows: DataFrame) -> DataFrame:
        """Filter rows to the configured houses, or keep all rows if ``houses`` is None."""
        return (
            rows
            if self.houses is None
            else rows.filter(F.col("house").isin(self.houses))
        )


def build_features(
    data: DataFolder,
    output: str,
    settings: FeatureSettings = FeatureSettings(),
    stage: bool = True,
    saved_weather: DataFrame | None = None,
) -> DataFrame:
    """Run the main job: build and save gap-filled hourly features for every house from meter samples and weather.

    Raw weather is cleaned unless pre-cleaned ``saved_weather`` is provided. Invalid files, samples and observations
    are quarantined. If ``stage`` is true, the samples are concurrently staged by house and day.
    """
    rules = RULES[settings.rules]
    readings, side_jobs = load_hourly_input(
        data, output, settings.time_zone, settings.houses, stage
    )
    if saved_weather is None:
        weather = rules.clean_weather(data.table("weather_raw"))
        side_jobs.append(
            lambda: quarantine_observations(data.table("weather_raw"), output)
        )
    else:
        weather, rules = saved_weather, rules.for_saved_weather()

    def write_features() -> DataFrame:
        return _write_features(
            readings, weather, data.table("houses"), output, settings, rules
        )

    return run_concurrently(data.spark, write_features, *side_jobs)[0]


def features_from_files(
    meter_root: str,
    saved_weather: DataFrame,
    houses: DataFrame,
    output: str,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Build and save features from the meter files under ``meter_root`` and pre-cleaned weather."""
    folders = inspect_meter_tree(
        houses.sparkSession, meter_root, output, settings.time_zone, settings.houses
    )
    readings = aggregate_tree_hourly(folders, output, settings.time_zone)
    return _write_features(
        readings,
        saved_weather,
        houses,
        output,
        settings,
        RULES[settings.rules].for_saved_weather(),
    )


def _write_features(
    readings: DataFrame,
    weather: DataFrame,
    houses: DataFrame,
    output: str,
    settings: FeatureSettings,
    rules: CleaningRules,
) -> DataFrame:
    features = build_feature_table(
        readings, weather, houses, rules, settings.threshold, settings.channels
    )
    return save_features(features, f"{output}/features.csv")


def refresh_features(
    hours: DataFrame,
    rules: str = "classic",
    threshold: float = ON_THRESHOLD_W,
    channels: Sequence[Channel] = CHANNELS,
) -> DataFrame:
    """Fill gaps in all numeric columns of saved hourly rows and recompute the derived features."""
    require_schema(hours.schema, struct(house=TEXT, ts=TIME), "saved hourly rows")
    return finalize_features(
        deduplicate_hours(hours), RULES[rules].fill, threshold, channels
    )


def save_features(features: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with CSV files that have a header and are sorted by house and time.

    A house whose time span is too long for one task is split across consecutive files.
    """
    return save_csv(features.sortWithinPartitions("house", "ts"), path)


class FullRebuild:
    """Resumable pipeline that rebuilds hourly features from stored weather pages and meter samples.

    Each stage overwrites its outputs and is then recorded in a commit log. A rerun on the same output
    folder skips committed stages and restarts the interrupted one, so no stage ever reads partially
    written files.
    """

    def __init__(
        self,
        data: DataFolder,
        output: str,
        settings: FeatureSettings = FeatureSettings(),
    ):
        self._data = data
        self._spark = data.spark
        self._output = output
        self._settings = settings
        self._log = CommitLog(data.spark, f"{output}/progress")
        self._log_lock = Lock()

    def run(self) -> DataFrame:
        """Run any unfinished stages and return the saved features."""
        pin_settings(self._spark, self._output, **asdict(self._settings))
        run_concurrently(
            self._spark,
            lambda: self._finish(
                observations=self._write_observations, weather=self._write_weather
            ),
            lambda: self._finish(readings=self._write_readings),
        )
        self._finish(features=self._write_features)
        return read_saved_csv(
            self._spark,
            f"{self._output}/features.csv",
            feature_schema(self._settings.channels),
        )

    def _finish(self, **stages: Callable[[], None]) -> None:
        for name, run_stage in stages.items():
            with self._log_lock:
                is_finished = name in self._log
            _LOGGER.info(
                (
                    "Skipping the finished stage %s"
                    if is_finished
                    else "Starting the stage %s"
                ),
                name,
            )
            if not is_finished:
                run_stage()
                with self._log_lock:
                    self._log.commit(name, {})

    def _write_observations(self) -> None:
        """Stage 1: parse each day's current page into raw observations."""
        write_observations(
            self._data.checked_table("weather_pages"), self._output, current_only=True
        )

    def _write_weather(self) -> None:
        """Stage 2: clean the raw observations and report the hours to refetch."""
        raw = self._checked_csv("weather_raw", WEATHER_RAW)
        run_concurrently(
            self._spark,
            lambda: write_clean_weather(raw, self._output, RULES[self._settings.rules]),
            lambda: save_csv(
                gap_report(to_observations(raw)), f"{self._output}/weather_gaps.csv"
            ),
        )

    def _write_readings(self) -> None:
        """Stage 3: convert meter samples to staged readings. Runs concurrently with stages 1 and 2."""
        rejected = stage_input(
            self._data, self._output, self._settings.time_zone, self._settings.houses
        )
        quarantine_samples(rejected, self._output)

    def _write_features(self) -> None:
        """Stage 4: build the feature table from staged readings and cleaned weather."""
        settings = self._settings
        readings = settings.of_houses(
            StagingArea(self._spark, self._output, settings.time_zone).readings(
                checked=True
            )
        )
        weather = self._checked_csv("clean_weather", CLEAN_WEATHER)
        houses = self._data.checked_table("houses")
        _write_features(
            readings, weather, houses, self._output, settings, RULES[settings.rules]
        )

    def _checked_csv(self, name: str, schema: StructType) -> DataFrame:
        table = read_csv(self._spark, f"{self._output}/{name}.csv", schema)
        require_schema(table.schema, schema, name)
        return table
