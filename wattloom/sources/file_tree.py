"""Recursive file listing distributed across the executors.

Spark's built-in listing is unsuitable: it skips empty files and names starting with a dot or underscore, and it
collects the result on the driver. Arrow's file systems support local storage, HDFS and object stores.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, chain

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from wattloom.schemas import LONG, TEXT, struct
from wattloom.sources.parquet_files import read_parquet, save_parquet
from wattloom.storage import files
from wattloom.storage.workspace import make_unique_path
from wattloom.workers import add_package_to_worker_path

# A null size marks a folder that has not been listed yet.
LISTING_SCHEMA = struct(file_path=TEXT, size_bytes=LONG, modified_ns=LONG)

# Matches the depth of a meter tree, so a tree without deeper folders is listed in a single job.
_LEVELS_PER_JOB = 3
_ENTRIES_PER_BATCH = 4096
_MIN_TASKS = 8
_MIN_TASK_BYTES = 4 << 20


def list_files(
    spark: SparkSession,
    root: str,
    folders: Sequence[str] | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Recursively list the files under ``root``, optionally restricted to the given top-level ``folders``.

    Returns ``file_path`` (relative to the root), ``size_bytes`` and ``modified_ns``. Folders are repartitioned
    across tasks at every level. The listing is computed eagerly and materialized under ``workspace`` or in the
    shared folder, so all consumers see the same snapshot.
    """
    if not files.exists(spark, root):
        raise FileNotFoundError(root)
    add_package_to_worker_path(spark)
    num_tasks = get_file_task_count(spark)
    workspace = workspace or make_unique_path(spark, "listing")
    expand_folders = partial(_expand_folders, address=files.address(spark, root))
    start_folders = F.lit(
        [""] if folders is None else list(dict.fromkeys(filter(None, folders)))
    ).cast("array<string>")
    null_long = F.lit(None).cast("long")
    entries = (
        spark.range(1, numPartitions=1)
        .select(F.explode(start_folders), null_long, null_long)
        .toDF(*LISTING_SCHEMA.names)
    )
    output_paths = []
    while not output_paths or entries.count():
        for _ in range(_LEVELS_PER_JOB):
            entries = entries.repartition(num_tasks, "file_path").mapInArrow(
                expand_folders, LISTING_SCHEMA
            )
        output_paths.append(f"{workspace}/levels-{len(output_paths)}")
        entries = save_parquet(entries, output_paths[-1]).where("size_bytes IS NULL")
    return read_parquet(spark, LISTING_SCHEMA, *output_paths).where(
        "size_bytes IS NOT NULL"
    )


def get_file_task_count(spark: SparkSession) -> int:
    """Return the number of tasks for listing or opening files.

    Uses one per core (at least ``_MIN_TASKS``), since even an empty task incurs a Python worker call.
    """
    return max(spark.sparkContext.defaultParallelism, _MIN_TASKS)


def bytes_per_task(spark: SparkSession, total_bytes: int) -> int:
    """How much of some files one task should read: a core's share, up to ``spark.sql.files.maxPartitionBytes``."""
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return min(
        max_partition_bytes,
        max(_MIN_TASK_BYTES, total_bytes // spark.sparkContext.defaultParallelism),
    )


def _expand_folders(
    batches: Iterator[pa.RecordBatch], address: str
) -> Iterator[pa.RecordBatch]:
    """Pass file rows through and replace each folder row with its direct children."""
    file_system, root = FileSystem.from_uri(address)
    prefix = f"{root.rstrip('/')}/"
    arrow_schema = to_arrow_schema(LISTING_SCHEMA)
    for batch in batches:
        yield batch.filter(batch["size_bytes"].is_valid()).cast(arrow_schema)
        folders = batch["file_path"].filter(batch["size_bytes"].is_null()).to_pylist()
        selectors = (
            FileSelector(f"{prefix}{folder}".rstrip("/"), allow_not_found=True)
            for folder in folders
        )
        file_infos = chain.from_iterable(map(file_system.get_file_info, selectors))
        entries = (
            entry
            for entry in file_infos
            if entry.type in (FileType.File, FileType.Directory)
        )
        for entry_batch in batched(entries, _ENTRIES_PER_BATCH):
            paths = [entry.path.removeprefix(prefix) for entry in entry_batch]
            sizes = [entry.size if entry.is_file else None for entry in entry_batch]
            yield pa.record_batch(
                [paths, sizes, [entry.mtime_ns or 0 for entry in entry_batch]],
                schema=arrow_schema,
            )
