"""Incremental tables built from a stream of meter samples."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattloom.channels import DEFAULT_TIME_ZONE, ON_THRESHOLD_W, TOTAL
from wattloom.functions.times import HOUR, hour_start
from wattloom.operators.features import on_flag
from wattloom.operators.readings import (
    POWER_COLUMNS,
    SERIES_KEYS,
    exclude_whole_house,
    to_readings,
    filter_whole_house,
    drop_missing_power,
    with_local_time,
)
from wattloom.operators.resample import (
    HOURLY_SUMS_SCHEMA,
    add_up,
    aggregate_hourly_sums,
    period_start,
    sums_to_means,
)
from wattloom.operators.sequences import (
    compute_hourly_spans,
    lag_across_days,
    lag_within_days,
    merge_spans,
)
from wattloom.operators.tables import first_row_per_key
from wattloom.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    LONG,
    STAGED_READINGS,
    TEXT,
    TIME,
    struct,
)
from wattloom.sources.meter_tree import DayFolders
from wattloom.sources.parquet_files import read_parquet
from wattloom.sources.tree_journal import TreeStream
from wattloom.storage import files
from wattloom.streaming.folder_rows import FolderVersionedTable, key_by_folder
from wattloom.streaming.job import Stream
from wattloom.streaming.running_table import IncrementalTable


class MeterTable(IncrementalTable):
    """Base class for incremental tables of per-house meter data, partitioned by date.

    Files in a directory tree source can be overwritten, so its samples are aggregated per folder. Each folder's
    new rows replace its previous rows before the results are merged across folders.
    """

    sources = ("meter_samples",)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        time_zone: str = DEFAULT_TIME_ZONE,
        threshold: float = ON_THRESHOLD_W,
    ):
        super().__init__(spark, root, time_zone=time_zone, threshold=threshold)
        self.time_zone = time_zone
        self.threshold = threshold
        self._folders = FolderVersionedTable(spark, f"{root}/folders", self.schema)

    def start(
        self, *streams: Stream, interval: str | None = None
    ) -> list[StreamingQuery]:
        if isinstance(streams[0], TreeStream):
            (tree,) = streams
            return self.follow(
                tree,
                lambda folders, batch_id, _: self.take_folders(folders, batch_id),
                interval,
            )
        return super().start(*streams, interval=interval)

    def take_folders(self, folders: DayFolders, batch_id: int) -> None:
        """Merge one micro-batch from a directory tree source."""
        reduced_df = self.reduce(self.prepare(key_by_folder(folders.samples)))
        self._folders.replace(batch_id, key_by_folder(folders.units), reduced_df)

    def rows(self, partitions: Collection[str] | None = None) -> DataFrame:
        if self._follows_tree():
            return self.combine(self._folders.read(partitions)).to(self.schema)
        return super().rows(partitions)

    def changed_dates(self, batch_id: int) -> list[str]:
        """Return the date partitions that a committed batch may have changed."""
        return (
            self._folders.stored if self._follows_tree() else self.stored
        ).changed_by(str(batch_id))

    def _follows_tree(self) -> bool:
        return len(self._folders.stored.log) > 0


class HourlyPower(MeterTable):
    """Hourly mean power and on/off state per channel."""

    schema = HOURLY_SUMS_SCHEMA

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return to_readings(stream_df, self.time_zone).select(
            *SERIES_KEYS, "ts", *POWER_COLUMNS
        )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return aggregate_hourly_sums(batch_df)

    def combine(self, df: DataFrame) -> DataFrame:
        return add_up(df)

    def present(self, df: DataFrame) -> DataFrame:
        is_on = F.when(
            F.col("appliance") != TOTAL.appliance,
            on_flag(F.col("active_power"), self.threshold),
        )
        return sums_to_means(df).drop("batches").withColumn("is_on", is_on)


class ClosedHours(MeterTable):
    """Hourly consumption per house, from samples that arrived no later than ``grace`` after the hour ended.

    Late readings are counted and written to a side output, exposed by ``late_readings``. Lateness is based on
    each sample's ``arrived_at`` rather than a watermark, so it is independent of processing order.
    """

    schema = struct(
        house=TEXT, ts=TIME, timely=LONG, late=LONG, power_sum=DOUBLE, power_count=LONG
    )
    grace = 48 * HOUR

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        cutoff_ts = hour_start(F.col("ts")) + F.lit(HOUR + self.grace)
        readings_df = filter_whole_house(to_readings(stream_df, self.time_zone))
        return readings_df.select(
            *STAGED_READINGS.names, (F.col("arrived_at") > cutoff_ts).alias("is_late")
        )

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        self.set_aside(batch_df.filter("is_late").drop("is_late"), "late", batch_id)
        super().take(batch_df, batch_id)

    def take_folders(self, folders: DayFolders, batch_id: int) -> None:
        late_df = self.prepare(key_by_folder(folders.samples)).filter("is_late")
        self._late_of_folders().replace(batch_id, key_by_folder(folders.units), late_df)
        super().take_folders(folders, batch_id)

    def late_readings(self) -> DataFrame:
        """Return the readings that arrived after their hour's grace period."""
        if files.exists(self.spark, f"{self.root}/late"):
            return read_parquet(self.spark, STAGED_READINGS, f"{self.root}/late").drop(
                "batch"
            )
        return self._late_of_folders().read()

    def _late_of_folders(self) -> FolderVersionedTable:
        return FolderVersionedTable(
            self.spark, f"{self.root}/late_folders", STAGED_READINGS
        )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        is_late = F.col("is_late")
        on_time_power = F.when(~is_late, F.col("active_power"))
        return batch_df.groupBy("house", period_start()).agg(
            F.count_if(~is_late).alias("timely"),
            F.count_if(is_late).alias("late"),
            F.sum(on_time_power).alias("power_sum"),
            F.count(on_time_power).alias("power_count"),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return add_up(df, ["house", "ts"])

    def present(self, df: DataFrame) -> DataFrame:
        mean_power = F.try_divide("power_sum", "power_count")
        return df.select(
            "house", "ts", "timely", "late", mean_power.alias("active_power")
        )


class RollingDemand(MeterTable):
    """Demand per house over a one-hour window that slides every 15 minutes.

    Only 15-minute aggregates are stored, so each reading is counted once rather than in four overlapping windows.
    """

    schema = struct(house=TEXT, ts=TIME, readings=LONG, power_sum=DOUBLE, peak_w=DOUBLE)
    length, step = "1 hour", "15 minutes"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        load_df = drop_missing_power(
            filter_whole_house(to_readings(stream_df, self.time_zone))
        )
        return load_df.selectExpr(
            "house",
            "ts",
            "1 AS readings",
            "active_power AS power_sum",
            "active_power AS peak_w",
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("house", period_start(self.step)).agg(
            F.sum("readings").alias("readings"),
            F.sum("power_sum").alias("power_sum"),
            F.max("peak_w").alias("peak_w"),
        )

    def present(self, df: DataFrame) -> DataFrame:
        return df.groupBy(
            "house", F.window("ts", self.length, self.step).start.alias("window_start")
        ).agg(
            F.sum("readings").alias("readings"),
            (F.sum("power_sum") / F.sum("readings")).alias("mean_w"),
            F.max("peak_w").alias("peak_w"),
        )


class MeterSessions(MeterTable):
    """Sessions of meter samples per house, split at gaps longer than one hour.

    One time span is stored per clock hour, so a late row that bridges two sessions merges them on read.
    """

    schema = struct(house=TEXT, ts=TIME, start_ts=TIME, end_ts=TIME, samples=LONG)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_local_time(stream_df, self.time_zone).select("house", "ts")

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return compute_hourly_spans(batch_df, ["house"])

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("house", "ts").agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("samples").alias("samples"),
        )

    def present(self, df: DataFrame) -> DataFrame:
        return merge_spans(df, ["house"], HOUR, [F.sum("samples").alias("samples")])


class LatestSamples(MeterTable):
    """Samples deduplicated by channel and timestamp, keeping the latest arrival with ties broken by highest power."""

    schema = struct(
        house=TEXT,
        appliance=TEXT,
        ts=TIME,
        active_power=DOUBLE,
        reactive_power=DOUBLE,
        arrived_at=TIME,
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return to_readings(stream_df, self.time_zone).select(*self.schema.names)

    def combine(self, df: DataFrame) -> DataFrame:
        return first_row_per_key(
            df,
            [*SERIES_KEYS, "ts"],
            [F.desc_nulls_last(name) for name in ("arrived_at", *POWER_COLUMNS)],
        )


class ApplianceSwitches(MeterTable):
    """On/off state transitions per appliance.

    A late reading can fall between any two timestamps, so every state is stored with its same-day predecessor.
    The lag is recomputed for days that span multiple batches, which may invalidate earlier transitions.
    """

    schema = struct(
        house=TEXT,
        appliance=TEXT,
        ts=TIME,
        is_on=INT,
        previous_ts=TIME,
        previous_value=INT,
        closes_day=BOOLEAN,
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        readings_df = drop_missing_power(
            exclude_whole_house(to_readings(stream_df, self.time_zone))
        )
        return readings_df.select(
            *SERIES_KEYS,
            "ts",
            on_flag(F.col("active_power"), self.threshold).alias("is_on"),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        states_df = df.groupBy(*SERIES_KEYS, "ts").agg(F.max("is_on").alias("is_on"))
        return lag_within_days(states_df, SERIES_KEYS, "is_on")

    def present(self, df: DataFrame) -> DataFrame:
        lagged_df = lag_across_days(df, SERIES_KEYS, "is_on")
        return lagged_df.filter("is_on <> previous_value").select(
            *SERIES_KEYS, "ts", "previous_ts", "is_on"
        )
