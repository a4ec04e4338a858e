"""Ingest meter samples, recording every unread file and rejected record."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.channels import DEFAULT_TIME_ZONE
from wattloom.operators.grids import replicate_rows
from wattloom.operators.listing import (
    SKIPPED_NAME,
    number_files,
    unread_files,
    exclude_path_segment,
)
from wattloom.operators.readings import (
    POWER_COLUMNS,
    SERIES_KEYS,
    label_samples,
    rejected_samples,
    to_readings,
)
from wattloom.operators.resample import aggregate_hourly_sums, sums_to_means
from wattloom.plans.staging import StagingArea
from wattloom.schemas import METER_SAMPLES
from wattloom.sources.meter_tree import (
    DayFolders,
    inspect_meter_files,
    list_meter_tree,
    read_day_folders,
)
from wattloom.sources.parquet_files import save_parquet
from wattloom.sources.tables import DataFolder
from wattloom.storage.workspace import materialize


def inspect_meter_tree(
    spark: SparkSession,
    tree: str,
    output: str,
    time_zone: str = DEFAULT_TIME_ZONE,
    houses: Sequence[str] | None = None,
) -> DayFolders:
    """List a meter tree, read its file footers, and report the files that yield no samples with the reason."""
    inspected = materialize(
        inspect_meter_files(list_meter_tree(spark, tree, time_zone, houses), tree),
        "tree-files",
    )
    save_parquet(unread_files(inspected), f"{output}/unread_files.parquet")
    return read_day_folders(inspected, tree)


def scan_tree(
    spark: SparkSession,
    tree: str,
    output: str,
    time_zone: str = DEFAULT_TIME_ZONE,
    houses: Sequence[str] | None = None,
) -> DataFrame:
    """Return the valid readings in a meter tree, quarantining unread files and invalid samples."""
    samples = materialize(
        inspect_meter_tree(spark, tree, output, time_zone, houses).samples,
        "tree-samples",
    )
    quarantine_samples(rejected_samples(samples), output)
    return to_readings(samples, time_zone).select(
        "house", "date_key", "channel", "appliance", "ts", *POWER_COLUMNS
    )


def list_tree(spark: SparkSession, tree: str, skip: str = SKIPPED_NAME) -> DataFrame:
    """List the files in a meter tree and flag the usable uploads, excluding paths with a ``skip`` segment."""
    return number_files(
        inspect_meter_files(
            exclude_path_segment(list_meter_tree(spark, tree), skip), tree
        )
    )


def aggregate_tree_hourly(
    folders: DayFolders, output: str, time_zone: str, stage: bool = False
) -> DataFrame:
    """Compute hourly means per channel and quarantine invalid samples, decoding each file only once.

    With ``stage``, the samples are staged and read back. Either way, a single aggregation sums the readings and
    keeps each rejected sample in its own group.
    """
    if stage:
        staging = StagingArea(folders.units.sparkSession, output, time_zone)
        staging.stage_folders(folders)
        labelled = staging.samples_of(folders.units)
    else:
        labelled = label_samples(folders.samples, time_zone)
    rejected = F.when(
        F.col("reason").isNotNull(), F.struct(*METER_SAMPLES.names, "reason")
    )
    keyed_samples = labelled.withColumns(
        {"rejected": rejected, "ts": F.coalesce("ts", "arrived_at")}
    )
    sums = materialize(
        aggregate_hourly_sums(keyed_samples, [*SERIES_KEYS, "rejected"]), "tree-hours"
    )
    quarantine_samples(
        replicate_rows(
            sums.filter("rejected IS NOT NULL"), F.col("readings"), "copy"
        ).select("rejected.*"),
        output,
    )
    return sums_to_means(sums.filter("rejected IS NULL"))


def load_hourly_input(
    data: DataFolder,
    output: str,
    time_zone: str,
    houses: Sequence[str] | None = None,
    stage: bool = False,
) -> tuple[DataFrame, list[Callable[[], None]]]:
    """Return a data folder's readings (hourly means for a meter tree) and any deferred writes for the caller to run."""
    if tree := data.meter_tree():
        return (
            aggregate_tree_hourly(
                inspect_meter_tree(data.spark, tree, output, time_zone, houses),
                output,
                time_zone,
                stage,
            ),
            [],
        )
    samples = data.samples(houses)
    deferred_writes = [lambda: quarantine_samples(rejected_samples(samples), output)]
    if stage:
        deferred_writes.append(
            lambda: StagingArea(data.spark, output, time_zone).stage(samples)
        )
    return to_readings(samples, time_zone), deferred_writes


def stage_input(
    data: DataFolder, output: str, time_zone: str, houses: Sequence[str] | None = None
) -> DataFrame:
    """Stage a data folder's samples and return the rejected ones."""
    staging = StagingArea(data.spark, output, time_zone)
    if tree := data.meter_tree():
        staging.stage_folders(
            inspect_meter_tree(data.spark, tree, output, time_zone, houses)
        )
        return staging.rejected()
    data.checked_table("meter_samples")
    staging.stage(data.samples(houses))
    return rejected_samples(data.samples(houses))


def quarantine_samples(rejected: DataFrame, output: str) -> None:
    """Save samples that lack a timestamp or an appliance, with the rejection reason."""
    save_parquet(rejected, f"{output}/rejected_samples.parquet")
