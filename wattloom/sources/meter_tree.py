"""The raw meter tree: Parquet files at ``<root>/<house>/<yyyyMMdd>/<NN>_<name>.parquet.gzip``.

A file counts by what it holds and not by what it is called: every whole Parquet file directly in a day folder
is read. Any other gives no samples and stops nothing; ``inspect_meter_files`` tells which those are. A sample
arrived when its file was last modified.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattloom.channels import DEFAULT_TIME_ZONE
from wattloom.functions.columns import evaluate_once
from wattloom.functions.times import to_local_time
from wattloom.operators.listing import tree_files, with_file_status
from wattloom.operators.readings import POWER_COLUMNS
from wattloom.schemas import METER_FILE, struct, get_column_types
from wattloom.sources.file_tree import bytes_per_task, get_file_task_count, list_files
from wattloom.sources.row_groups import RECORDS_PER_BATCH, row_groups, slice_records
from wattloom.storage import files
from wattloom.workers import add_package_to_worker_path

_FOLDER = ("house", "date_key")
_FILES_PER_TASK = 2000


class DayFolders(NamedTuple):
    """Complete day folders: one row per folder in ``units``, and all their ``samples``.

    ``units`` has ``house``, ``date_key``, ``is_empty`` and a ``samples`` count taken from the Parquet footers.
    """

    units: DataFrame
    samples: DataFrame


def list_meter_tree(
    spark: SparkSession,
    root: str,
    time_zone: str = DEFAULT_TIME_ZONE,
    houses: Sequence[str] | None = None,
) -> DataFrame:
    """List all files in the tree, or only those of ``houses``, as a ``meter_files`` table without opening them."""
    return with_modification_time(list_files(spark, root, houses), time_zone)


def with_modification_time(entries: DataFrame, time_zone: str) -> DataFrame:
    """Replace ``modified_ns`` in a file listing with ``modified_at``, as local time in ``time_zone``."""
    modified_at = to_local_time(F.expr("modified_ns DIV 1000000"), time_zone)
    return entries.withColumn("modified_at", modified_at).drop("modified_ns")


def read_meter_tree(
    spark: SparkSession,
    root: str,
    time_zone: str = DEFAULT_TIME_ZONE,
    houses: Sequence[str] | None = None,
    powers: Sequence[str] = POWER_COLUMNS,
) -> DataFrame:
    """Read the tree as a ``meter_samples`` table; see ``read_meter_files``."""
    return read_meter_files(
        list_meter_tree(spark, root, time_zone, houses), root, powers
    )


def read_meter_files(
    listing: DataFrame, root: str, powers: Sequence[str] = POWER_COLUMNS
) -> DataFrame:
    """Read samples from the listed files, decoding only the timestamp and ``powers``. Missing fields are null.

    Downstream filters on path-derived columns, such as house, day or appliance, prune files before they are
    opened. A day folder's rows are contiguous within one partition, unless the folder exceeds the target bytes
    per task, in which case it is split across partitions by row group.
    """
    spark = listing.sparkSession
    add_package_to_worker_path(spark)
    root_uri = files.address(spark, root)
    candidate_files = tree_files(listing)
    file_count, total_bytes = candidate_files.selectExpr(
        "count(*)", "coalesce(sum(size_bytes), 0)"
    ).first()
    target_bytes = bytes_per_task(spark, total_bytes)
    num_tasks = max(
        get_file_task_count(spark),
        total_bytes // target_bytes,
        file_count // _FILES_PER_TASK,
    )

    size = F.col("size_bytes")
    path = F.col("file_path")
    bytes_before = (
        F.sum(size).over(Window.partitionBy(*_FOLDER).orderBy("file_name")) - size
    )
    row_group_metadata = (
        F.col("row_groups")
        if "row_groups" in listing.columns
        else row_groups(root_uri, path)
    )
    row_groups_df = (
        candidate_files.repartition(num_tasks, *_FOLDER)
        .withColumn("bytes_before", bytes_before)
        .select("*", F.inline(row_group_metadata))
    )
    split_index = F.floor(
        (F.col("bytes_before") + size * F.col("share_before")) / target_bytes
    )
    repartitioned = row_groups_df.repartitionById(
        num_tasks, F.pmod(F.hash(*_FOLDER) + split_index, F.lit(num_tasks)).cast("int")
    )

    slices = repartitioned.withColumn(
        "slice",
        F.explode(F.expr(f"sequence(0, (group_records - 1) DIV {RECORDS_PER_BATCH})")),
    )
    read_schema = struct(
        **{name: get_column_types(METER_FILE)[name] for name in ("timestamp", *powers)}
    )
    records = F.inline(
        slice_records(root_uri, read_schema, path, F.col("row_group"), F.col("slice"))
    )
    arrived_at = F.col("modified_at").alias("arrived_at")
    return slices.select(
        *_FOLDER, "file_name", records.alias("timestamp_ms", *powers), arrived_at
    )


def inspect_meter_files(listing: DataFrame, root: str) -> DataFrame:
    """Add each listed file's ``row_groups`` and ``records``, read from its footer, and its ``depth`` and ``status``."""
    spark = listing.sparkSession
    add_package_to_worker_path(spark)
    repartitioned = listing.repartition(get_file_task_count(spark), "file_path")
    with_row_groups = repartitioned.withColumn(
        "row_groups",
        evaluate_once(row_groups(files.address(spark, root), F.col("file_path"))),
    )
    record_count = F.expr(
        "reduce(row_groups.group_records, 0L, (total, size) -> total + size)"
    )
    return with_file_status(with_row_groups.withColumn("records", record_count))


def read_day_folders(inspected_files: DataFrame, root: str) -> DayFolders:
    """Read day folders from an inspected listing, which must include every file in those folders."""
    has_records = F.col("records") > 0
    aggregations = (F.count_if(has_records) == 0).alias("is_empty"), F.sum(
        F.zeroifnull("records")
    ).alias("samples")
    folder_stats = tree_files(inspected_files).groupBy(*_FOLDER).agg(*aggregations)
    return DayFolders(
        folder_stats, read_meter_files(inspected_files.filter(has_records), root)
    )
