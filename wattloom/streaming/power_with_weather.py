"""Join the power consumption stream with the weather stream."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattloom.channels import DEFAULT_TIME_ZONE
from wattloom.operators.readings import filter_whole_house
from wattloom.operators.resample import sums_to_means
from wattloom.operators.tables import first_row_per_key, union_by_name
from wattloom.operators.weather_joins import join_weather, weather_by_hour
from wattloom.schemas import BOOLEAN, DOUBLE, INT, LONG, TEXT, TIME, struct
from wattloom.sources.meter_tree import DayFolders
from wattloom.sources.tree_journal import TreeStream
from wattloom.storage.partitioned_table import PartitionedTable
from wattloom.streaming.job import Stream, StreamingJob
from wattloom.streaming.meters import HourlyPower
from wattloom.streaming.weather import HourlyWeather

_KEY_COLUMNS = ["house", "ts"]
_WEATHER_FIELDS = {
    "observed_at": TIME,
    "temp_int": INT,
    "humidity_int": INT,
    "condition_cat": TEXT,
}
_VALUE_FIELDS = {"ap_total": DOUBLE, "station": TEXT, **_WEATHER_FIELDS}
_JOINED_SCHEMA = struct(
    house=TEXT, ts=TIME, **_VALUE_FIELDS, _batch=LONG, _is_gone=BOOLEAN
)


class _HourlyConsumption(HourlyPower):
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_whole_house(super().prepare(stream_df))


class PowerWithWeather(StreamingJob):
    """Hourly consumption per house joined with its station's weather for that hour, regardless of arrival order.

    Both streams run in a single query. Each micro-batch is merged into separate power and weather tables. The join
    is recomputed on the changed dates for houses affected by either stream, and only changed rows are appended.
    """

    sources = ("meter_samples", "weather_raw")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        houses: DataFrame,
        time_zone: str = DEFAULT_TIME_ZONE,
    ):
        super().__init__(spark, root, time_zone=time_zone)
        self._houses = houses
        self._power = _HourlyConsumption(spark, f"{root}/power", time_zone)
        self._weather = HourlyWeather(spark, f"{root}/weather")
        self._joined = PartitionedTable(
            spark,
            f"{root}/table",
            _JOINED_SCHEMA,
            F.to_date("ts"),
            _get_latest_versions,
        )

    def start(
        self, *streams: Stream, interval: str | None = None
    ) -> list[StreamingQuery]:
        sample_stream, weather_stream = streams
        weather_df = self._weather.prepare(weather_stream)
        if isinstance(sample_stream, TreeStream):
            return self.follow(
                sample_stream, self._take_folders, interval, beside=[weather_df]
            )
        union_df = union_by_name(self._power.prepare(sample_stream), weather_df)
        return [
            self.writer(union_df, "table", interval).foreachBatch(self.take).start()
        ]

    def read(self) -> DataFrame:
        return self._current()

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of meter samples (non-null ``house``) and observations (non-null ``station``)."""
        samples_df = batch_df.filter("house IS NOT NULL")
        self._power.take(samples_df, batch_id)
        self._join(samples_df.select("house"), batch_df, batch_id)

    def _take_folders(
        self, folders: DayFolders, batch_id: int, batch_df: DataFrame
    ) -> None:
        self._power.take_folders(folders, batch_id)
        self._join(folders.units.select("house"), batch_df, batch_id)

    def _join(
        self, meter_houses_df: DataFrame, batch_df: DataFrame, batch_id: int
    ) -> None:
        observations_df = batch_df.filter("station IS NOT NULL")
        self._weather.take(observations_df, batch_id)
        dates = {
            *self._power.changed_dates(batch_id),
            *self._weather.stored.changed_by(str(batch_id)),
        }
        station_houses_df = self._houses.join(
            observations_df.select("station").distinct(), "station", "left_semi"
        )
        affected_houses_df = meter_houses_df.union(
            station_houses_df.select("house")
        ).distinct()
        power_df, existing_df = (
            read(dates).join(affected_houses_df, "house", "left_semi")
            for read in (self._power.rows, self._current)
        )
        hourly_df = sums_to_means(power_df).selectExpr(
            *_KEY_COLUMNS, "active_power AS ap_total"
        )
        recomputed_df = join_weather(
            hourly_df,
            self._houses,
            weather_by_hour(self._weather.rows(dates)),
            list(_WEATHER_FIELDS),
        )
        self._joined.merge(
            str(batch_id),
            _detect_changes(recomputed_df, existing_df).withColumn(
                "_batch", F.lit(batch_id)
            ),
        )

    def _current(self, dates: Collection[str] | None = None) -> DataFrame:
        return (
            self._joined.read(dates)
            .filter("_is_gone IS NOT TRUE")
            .select(*_KEY_COLUMNS, *_VALUE_FIELDS)
        )


def _get_latest_versions(rows: DataFrame) -> DataFrame:
    return first_row_per_key(rows, _KEY_COLUMNS, [F.desc("_batch")])


def _detect_changes(recomputed_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return inserted and updated rows, plus tombstones for existing hours whose samples were deleted."""
    values = F.struct(*_VALUE_FIELDS)
    new_df = recomputed_df.select(*_KEY_COLUMNS, values.alias("new"))
    old_df = existing_df.select(*_KEY_COLUMNS, values.alias("old"))
    changed_df = new_df.join(old_df, _KEY_COLUMNS, "full").filter("NOT new <=> old")
    return changed_df.select(
        *_KEY_COLUMNS, "new.*", F.col("new").isNull().alias("_is_gone")
    )
