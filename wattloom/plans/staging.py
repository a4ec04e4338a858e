"""Stage meter samples in a table of replaceable units, one per house and day.

All batch and streaming jobs stage through ``StagingArea``, so they can share an output folder. Units are stored
under ``staged``; the other folders track which files and batches the incremental loads have processed.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.channels import DEFAULT_TIME_ZONE
from wattloom.functions.times import timestamp_ntz_lit
from wattloom.operators.listing import tree_files
from wattloom.operators.readings import label_samples
from wattloom.operators.tables import union_by_name
from wattloom.schemas import LONG, METER_SAMPLES, STAGED_SAMPLES, TEXT, TIME, struct
from wattloom.sources.meter_tree import DayFolders, read_day_folders
from wattloom.sources.tree_journal import TreeJournal, TreeStream
from wattloom.storage import reading_store
from wattloom.storage.commit_log import CommitLog
from wattloom.storage.layered_table import LayeredTable
from wattloom.storage.reading_store import NO_SAMPLES, UNIT
from wattloom.storage.settings import pin_settings
from wattloom.storage.workspace import materialize

# One row per file upload. The size is in samples or bytes, and is only used for change detection.
_UPLOADS_SCHEMA = struct(
    house=TEXT, date_key=TEXT, file_name=TEXT, arrived_at=TIME, size=LONG
)


class StagingArea:
    """Load and read the staged samples under one root folder.

    A load always rebuilds a unit from the source samples, never from staged data. Loads are therefore
    idempotent, and can be retried after an interruption at any point without losing or duplicating rows.
    """

    def __init__(
        self, spark: SparkSession, root: str, time_zone: str = DEFAULT_TIME_ZONE
    ):
        self._spark = spark
        self._root = root
        self._time_zone = time_zone
        self._path = f"{root}/staged"
        self._uploads = LayeredTable(spark, f"{root}/uploads", _UPLOADS_SCHEMA, UNIT)
        self._loads = CommitLog(spark, f"{root}/loads")

    def stage(self, samples: DataFrame) -> None:
        """Overwrite the units present in ``samples``, quarantining invalid samples."""
        reading_store.replace_units(self._labelled(samples), self._path)

    def stage_folders(self, folders: DayFolders) -> None:
        """Overwrite the units for a meter tree's day folders. A folder without samples clears its unit."""
        empty_units = folders.units.filter("is_empty").withColumn(
            "reason", F.lit(NO_SAMPLES)
        )
        labelled = union_by_name(self._labelled(folders.samples), empty_units)
        reading_store.replace_units(labelled, self._path, folders.units, grouped=True)

    def append(self, samples: DataFrame, batch_id: int) -> None:
        """Append a streaming micro-batch. Idempotent per ``batch_id``, even after an interruption at any point."""
        labelled = self._labelled(samples)
        started_batches = CommitLog(self._spark, f"{self._root}/appends")
        is_replay = str(batch_id) in started_batches
        if not is_replay:
            started_batches.commit(str(batch_id), {})
        reading_store.append_samples(labelled, self._path, batch_id, is_replay)

    def stage_arrivals(self, samples: DataFrame, until: datetime | None = None) -> None:
        """Restage units with files that no incremental load has processed, even if their arrival is backdated.

        ``samples`` must still contain the earlier samples of those units. Files that arrived at or after
        ``until`` are deferred to a later load.
        """

        def restage(units: DataFrame, is_eligible: Column) -> None:
            first_day, last_day = units.select(
                F.min("date_key"), F.max("date_key")
            ).first()
            affected = samples.filter(
                F.col("date_key").between(first_day, last_day) & is_eligible
            )
            # The initial load covers every unit, so it can skip the join.
            if not self._uploads.read().isEmpty():
                affected = affected.join(units.select(*UNIT), list(UNIT), "left_semi")
            reading_store.replace_units(
                self._labelled(affected),
                self._path,
                units.withColumnRenamed("size", "samples"),
            )

        uploads = samples.groupBy(*UNIT, "file_name", "arrived_at").agg(
            F.count("*").alias("size")
        )
        self._stage_new(uploads, restage, until)

    def stage_tree_arrivals(self, tree: str, until: datetime | None = None) -> None:
        """Stage a meter tree like ``stage_arrivals``, reading only changed folders and reporting unread files."""
        journal = TreeJournal(
            self._spark, TreeStream(tree, self._time_zone), self._root
        )
        journal.poll()
        listing = tree_files(journal.files()).withColumn(
            "arrived_at", F.col("modified_at")
        )

        def restage(units: DataFrame, is_eligible: Column) -> None:
            self.stage_folders(
                read_day_folders(
                    listing.filter(is_eligible).join(units, list(UNIT), "left_semi"),
                    tree,
                )
            )

        self._stage_new(
            listing.withColumnRenamed("size_bytes", "size").select(
                *_UPLOADS_SCHEMA.names
            ),
            restage,
            until,
        )

    def _labelled(self, samples: DataFrame) -> DataFrame:
        """Label samples for staging, requiring the same time zone as earlier loads."""
        pin_settings(self._spark, f"{self._root}/loads", time_zone=self._time_zone)
        return label_samples(samples, self._time_zone)

    def _stage_new(
        self,
        uploads: DataFrame,
        restage: Callable[[DataFrame, Column], None],
        until: datetime | None,
    ) -> None:
        watermark = self.loaded_until() or datetime.min
        is_eligible = (
            F.col("arrived_at") < timestamp_ntz_lit(max(until, watermark))
            if until
            else F.lit(True)
        )
        eligible_uploads = materialize(uploads.filter(is_eligible), "uploads")
        new_uploads = eligible_uploads.join(
            self._uploads.read(), _UPLOADS_SCHEMA.names, "left_anti"
        )
        unit_sizes = eligible_uploads.groupBy(*UNIT).agg(F.sum("size").alias("size"))
        changed_units = materialize(
            unit_sizes.join(new_uploads, list(UNIT), "left_semi"), "units"
        )
        if not changed_units.isEmpty():
            restage(changed_units, is_eligible)
            self._uploads.put(
                eligible_uploads.join(changed_units, list(UNIT), "left_semi")
            )
        latest_arrival = eligible_uploads.select(F.max("arrived_at")).first()[0]
        new_watermark = until or (
            latest_arrival and latest_arrival + timedelta.resolution
        )
        if new_watermark and new_watermark > watermark:
            self._loads.commit(
                new_watermark.isoformat(), {"loaded_until": new_watermark.isoformat()}
            )

    def loaded_until(self) -> datetime | None:
        """Return the incremental load watermark. All known arrivals before this time have been processed."""
        watermark = self._loads.state().get("loaded_until")
        return datetime.fromisoformat(watermark) if watermark else None

    def samples(self, *columns: str) -> DataFrame:
        """Return all staged samples, optionally selecting ``columns``. Valid readings have a null ``reason``."""
        return reading_store.read_units(
            self._spark, self._path, columns or STAGED_SAMPLES.names
        )

    def samples_of(self, units: DataFrame) -> DataFrame:
        """Return the staged samples for the given units, skipping the join if no other units are stored."""
        stored = self.samples()
        other_units = materialize(
            stored.select(*UNIT).subtract(units.select(*UNIT)), "other-units"
        )
        return (
            stored
            if other_units.isEmpty()
            else stored.join(other_units, list(UNIT), "left_anti")
        )

    def readings(self, checked: bool = False) -> DataFrame:
        """Return all staged readings. With ``checked``, fail fast on files with a mismatched schema."""
        if checked:
            reading_store.validate_unit_schema(self._spark, self._path)
        return reading_store.select_readings(self.samples())

    def house(self, house: str) -> DataFrame:
        """Return the staged readings for one house without scanning the others."""
        return reading_store.select_readings(
            reading_store.read_house(self._spark, self._path, house)
        )

    def rejected(self) -> DataFrame:
        """Return the quarantined samples, each with its ``reason``."""
        return (
            self.samples()
            .filter("reason IS NOT NULL")
            .select(*METER_SAMPLES.names, "reason")
        )

    def summary(self) -> DataFrame:
        """Return counts and the timestamp range for each unit, computed from the staged data."""
        is_reading = F.col("reason").isNull()
        channel_stats = (
            self.samples(*UNIT, "appliance", "ts", "reason")
            .groupBy(*UNIT, F.when(is_reading, F.col("appliance")).alias("appliance"))
            .agg(
                F.count_if(is_reading).alias("readings"),
                F.count("reason").alias("rejected"),
                F.min(F.when(is_reading, F.col("ts"))).alias("first_ts"),
                F.max(F.when(is_reading, F.col("ts"))).alias("last_ts"),
            )
        )
        return channel_stats.groupBy(*UNIT).agg(
            F.sum("readings").alias("readings"),
            F.sum("rejected").alias("rejected"),
            F.count("appliance").alias("appliances"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )

    def changes_since(self, cutoff: datetime) -> DataFrame:
        """Classify each unit as ``added``, ``rewritten`` or ``kept`` based on arrivals at or after ``cutoff``."""
        count_before = F.count_if(F.col("arrived_at") < timestamp_ntz_lit(cutoff))
        count_after = F.count("*")
        action = (
            F.when(count_before == 0, "added")
            .when(count_before < count_after, "rewritten")
            .otherwise("kept")
        )
        by_unit = self.readings().groupBy(*UNIT)
        return by_unit.agg(
            count_before.alias("readings_before"),
            count_after.alias("readings_after"),
            action.alias("action"),
        )
