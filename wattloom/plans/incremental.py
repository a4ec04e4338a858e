"""Incremental hourly tables that merge late-arriving samples without rescanning earlier ones."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.channels import DEFAULT_TIME_ZONE
from wattloom.functions.columns import quoted
from wattloom.functions.times import week_start
from wattloom.operators.feature_table import RULES, build_feature_table
from wattloom.operators.readings import SERIES_KEYS, to_readings
from wattloom.operators.resample import (
    HOURLY_SUMS_SCHEMA,
    add_up,
    aggregate_hourly_sums,
    sums_to_means,
)
from wattloom.operators.tables import first_row_per_key
from wattloom.plans.features import FeatureSettings
from wattloom.schemas import (
    DOUBLE,
    LONG,
    TEXT,
    feature_schema,
    struct,
    get_column_types,
)
from wattloom.sources.key_skipping import KeyFilter
from wattloom.storage.partitioned_table import PartitionedTable
from wattloom.storage.settings import pin_settings
from wattloom.storage.workspace import materialize

# Absolute tolerance for comparing floats, since a mean depends on summation order.
TOLERANCE = 1e-6
HOUSE_BUCKETS = 32

_ROW_KEY = ["house", "ts"]


class HourlyPowerStore:
    """Hourly power per channel, stored as sums and counts so each batch only appends its partial aggregates."""

    def __init__(
        self, spark: SparkSession, root: str, time_zone: str = DEFAULT_TIME_ZONE
    ):
        self._table = PartitionedTable(
            spark, root, HOURLY_SUMS_SCHEMA, F.to_date("ts"), add_up
        )
        self._root = root
        self._time_zone = time_zone

    def merge(self, batch_id: str, samples: DataFrame) -> None:
        """Upsert a batch, inserting new hours and adding to existing ones. Idempotent per ``batch_id``."""
        self._table.merge(batch_id, aggregate_hourly_sums(self._readings(samples)))

    def merge_weeks(self, samples: DataFrame, until: date | None = None) -> None:
        """Merge one batch per calendar week of arrival, oldest first, from a single scan of the samples.

        With ``until``, only the weeks that ended before that day are merged. Merged weeks are immutable, so
        replaying one with a different reading count raises ``ValueError``. Use ``merge`` to add missing readings.
        """
        readings = self._readings(samples).withColumn(
            "week", week_start(F.col("arrived_at"))
        )
        eligible = (
            readings
            if until is None
            else readings.filter(F.col("week") < week_start(F.lit(until)))
        )
        sums = materialize(
            aggregate_hourly_sums(eligible, ["week", *SERIES_KEYS]),
            "weekly-sums",
            partition_by=["week"],
        )
        for week, count in sorted(sums.groupBy("week").sum("readings").collect()):
            merged_count = (self._table.log.state_after(f"week-{week}") or {}).get(
                "readings", count
            )
            if merged_count != count:
                raise ValueError(
                    f"The week of {week} was merged with {merged_count} readings and now has {count}."
                )
            self._table.merge(
                f"week-{week}", sums.filter(F.col("week") == week), readings=count
            )

    def batches(self) -> list[str]:
        """Return the merged batch IDs, oldest first."""
        return self._table.log.batches()

    def read(self) -> DataFrame:
        """Return the reading count, mean power and contributing batches for each channel and hour with readings."""
        return sums_to_means(self._table.read())

    def _readings(self, samples: DataFrame) -> DataFrame:
        """Convert samples to readings, requiring the same time zone as earlier batches."""
        pin_settings(samples.sparkSession, self._root, time_zone=self._time_zone)
        return to_readings(samples, self._time_zone)


class FeatureStore:
    """An incrementally updated feature table, equivalent to a full rebuild over all ingested samples.

    A late sample can change imputed values on any day for its house. Each house in a batch is therefore
    recomputed from its stored hourly power, and the changed rows are written in one commit.
    Other houses are not recomputed or written, so a house only picks up newer weather with its next samples.

    Both tables are hash-partitioned by house into ``house_buckets`` buckets, each sorted by house. A batch opens
    only the affected buckets, and reads only the pages or row groups that contain its houses.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: FeatureSettings = FeatureSettings(),
        house_buckets: int = HOUSE_BUCKETS,
    ):
        bucket = F.pmod(F.xxhash64("house"), F.lit(house_buckets))
        schema = struct(
            **get_column_types(feature_schema(settings.channels)),
            action=TEXT,
            _version=LONG,
        )
        self._power = PartitionedTable(
            spark,
            f"{root}/power",
            HOURLY_SUMS_SCHEMA,
            bucket,
            add_up,
            sorted_by="house",
        )
        self._features = PartitionedTable(
            spark, f"{root}/features", schema, bucket, _newest, sorted_by="house"
        )
        self._root = root
        self._settings = settings
        self._house_buckets = house_buckets

    def update(
        self,
        batch_id: str,
        samples: DataFrame,
        raw_weather: DataFrame,
        houses: DataFrame,
    ) -> None:
        """Ingest a batch of new samples. Idempotent per ``batch_id``, even after an interrupted run."""
        settings = self._settings
        rules = RULES[self._settings.rules]
        pin_settings(
            samples.sparkSession,
            self._root,
            **asdict(settings),
            house_buckets=self._house_buckets,
        )
        if batch_id in self._features.log:
            return
        sums = materialize(
            aggregate_hourly_sums(
                to_readings(settings.of_houses(samples), settings.time_zone)
            ),
            "batch-sums",
        )
        self._power.merge(batch_id, sums)

        buckets = self._power.changed_by(batch_id)
        house_filter = KeyFilter(sums.select("house"))
        power = house_filter(sums_to_means(self._power.read(buckets)))
        stored = house_filter(self._features.read(buckets))
        houses = house_filter(houses)
        weather = rules.clean_weather(
            raw_weather.transform(KeyFilter(houses.select("station")))
        )
        rebuilt = build_feature_table(
            power, weather, houses, rules, settings.threshold, settings.channels
        )
        self._features.merge(
            batch_id,
            _get_changed_rows(rebuilt, stored).withColumn(
                "_version", F.lit(len(self._features.log))
            ),
        )

    def read(self) -> DataFrame:
        """Return the table with each row marked ``inserted``, ``updated`` or ``unchanged`` by the latest batch."""
        in_latest_batch = F.col("_version") == len(self._features.log) - 1
        action = F.when(in_latest_batch, F.col("action")).otherwise("unchanged")
        return self._features.read().withColumn("action", action).drop("_version")


def _newest(rows: DataFrame) -> DataFrame:
    return first_row_per_key(rows, _ROW_KEY, [F.desc("_version")])


def _get_changed_rows(rebuilt: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rebuilt rows that have no exact match in ``stored``, each with its ``action``."""
    value_types = {
        quoted(field.name): field.dataType
        for field in rebuilt.schema
        if field.name not in _ROW_KEY
    }
    exact_matches = [f"{name} <=> _old.{name}" for name in value_types]
    approx_matches = [
        (
            f"({exact_match} OR abs({name} - _old.{name}) <= {TOLERANCE})"
            if data_type == DOUBLE
            else exact_match
        )
        for (name, data_type), exact_match in zip(value_types.items(), exact_matches)
    ]
    action = F.when(F.col("_old").isNull(), "inserted").when(
        F.expr(" AND ".join(approx_matches)), "unchanged"
    )
    old_values = stored.select(*_ROW_KEY, F.struct(*value_types).alias("_old"))
    return (
        rebuilt.join(old_values, _ROW_KEY, "left")
        .filter(f"NOT ({' AND '.join(exact_matches)})")
        .select(*_ROW_KEY, *value_types, action.otherwise("updated").alias("action"))
    )
