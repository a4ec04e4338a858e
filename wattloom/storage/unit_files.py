"""Read and write small Parquet files in ``house=/date_key=`` partitions using Arrow inside Spark tasks.

Spark's native I/O adds tens of milliseconds per file regardless of row count, and lists, commits and overwrites
all partitions in a single process. The files written here follow the standard Hive-style partition layout.
"""

import math
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem
from pyarrow.parquet import ParquetFile, ParquetWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom.sources.file_tree import get_file_task_count, list_files
from wattloom.storage import files
from wattloom.workers import add_package_to_worker_path

UNIT = ("house", "date_key")

# The characters Spark percent-encodes in partition folder names, and its placeholder for an empty value.
_ENCODED_CHARACTERS = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_EMPTY_VALUE = "__HIVE_DEFAULT_PARTITION__"
_DATA_FILE = r"^house=[^/]+/date_key=[^/]+/[^._/][^/]*\z"
_DRAFT = ".draft-"

_FILES_PER_TASK = 4000
_BATCH_ROWS = 1 << 15
_BUFFER_BYTES = 1 << 16


def folder_name(column: str, value: str) -> str:
    """Return the folder name that Spark uses for a partition value."""
    return f"{column}={_ENCODED_CHARACTERS.sub(lambda match: f'%{ord(match[0]):02X}', value) or _EMPTY_VALUE}"


def normalize_partition_keys(rows: DataFrame) -> DataFrame:
    """Replace all keys that map to the Hive default partition with an empty string."""
    return rows.fillna("", list(UNIT)).replace(_EMPTY_VALUE, "", list(UNIT))


def tasks_for_files(spark: SparkSession, count: int, at_least: int) -> int:
    """Return the task count for ``count`` small files: a multiple of the core count, if there are enough files."""
    target_tasks = max(count // _FILES_PER_TASK, at_least, 1)
    cores = get_file_task_count(spark)
    return min(math.ceil(target_tasks / cores) * cores, max(count, 1))


def unit_number() -> Column:
    """Return a hash of a unit's partition keys."""
    return F.xxhash64(*UNIT)


def write_files(
    rows: DataFrame, path: str, name: str, tasks: int, alone: bool, numbers_differ: bool
) -> DataFrame:
    """Return a DataFrame that, when evaluated, atomically writes each unit's rows to a file called ``name``.

    If ``alone`` is set, units whose folder contains other files are skipped. The result contains the skipped rows.
    Set ``numbers_differ`` only if ``unit_number`` has no hash collisions between units.
    """
    spark = rows.sparkSession
    add_package_to_worker_path(spark)
    write_fn = partial(
        _write, address=files.address(spark, path), name=name, alone=alone
    )
    # Spark sorts much faster by a number than by strings with a common prefix, and fastest by a single numeric key.
    sort_keys = ["_unit"] if numbers_differ else ["_unit", *UNIT]
    repartitioned_df = rows.repartition(tasks, *UNIT).withColumn("_unit", unit_number())
    return (
        repartitioned_df.sortWithinPartitions(*sort_keys)
        .drop("_unit")
        .mapInArrow(write_fn, rows.schema)
    )


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_path`` and ``size_bytes`` for the data files of all units, excluding hidden and temporary files."""
    return (
        list_files(spark, path)
        .where(F.col("file_path").rlike(_DATA_FILE))
        .select("file_path", "size_bytes")
    )


def read_files(
    listing_df: DataFrame, path: str, schema: StructType, tasks: int
) -> DataFrame:
    """Read the listed files and add the partition keys parsed from their paths.

    Only the columns in ``schema`` are decoded. Columns missing from a file are filled with nulls.
    """
    spark = listing_df.sparkSession
    add_package_to_worker_path(spark)
    read_fn = partial(
        _read, address=files.address(spark, path), layout=to_arrow_schema(schema)
    )
    return listing_df.repartition(tasks, "file_path").mapInArrow(read_fn, schema)


def _write(
    batches: Iterator[pa.RecordBatch], address: str, name: str, alone: bool
) -> Iterator[pa.RecordBatch]:
    (fs, root), temp_name = FileSystem.from_uri(address), f"{_DRAFT}{uuid.uuid4().hex}"
    for unit, group in groupby(_split_by_unit(batches), itemgetter(0)):
        folder, unit_batches = "/".join([root, *map(folder_name, UNIT, unit)]), map(
            itemgetter(1), group
        )
        existing_files = (
            fs.get_file_info(FileSelector(folder, allow_not_found=True))
            if alone
            else []
        )
        if any(
            entry.base_name != name and not entry.base_name.startswith(_DRAFT)
            for entry in existing_files
        ):
            yield from unit_batches
            continue
        fs.create_dir(folder)
        with fs.open_output_stream(
            f"{folder}/{temp_name}", compression=None, buffer_size=_BUFFER_BYTES
        ) as file:
            _write_parquet_batches(
                (batch.drop_columns(UNIT) for batch in unit_batches), file
            )
        fs.move(f"{folder}/{temp_name}", f"{folder}/{name}")


def _split_by_unit(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, str], pa.RecordBatch]]:
    for batch in filter(len, batches):
        houses, days = (batch[name] for name in UNIT)
        is_boundary = pc.or_(
            pc.not_equal(houses[1:], houses[:-1]), pc.not_equal(days[1:], days[:-1])
        )
        for start, end in pairwise(
            [
                0,
                *(i + 1 for i in pc.indices_nonzero(is_boundary).to_pylist()),
                len(batch),
            ]
        ):
            yield (houses[start].as_py(), days[start].as_py()), batch.slice(
                start, end - start
            )


def _write_parquet_batches(
    pieces: Iterator[pa.RecordBatch], file: pa.NativeFile
) -> None:
    buffer = [next(pieces)]
    string_columns = [
        field.name
        for field in buffer[0].schema
        if field.type in (pa.string(), pa.large_string())
    ]
    with ParquetWriter(
        file, buffer[0].schema, use_dictionary=string_columns, store_schema=False
    ) as writer:
        for batch in pieces:
            if sum(map(len, buffer)) >= _BATCH_ROWS:
                writer.write_table(pa.Table.from_batches(buffer))
                buffer = []
            buffer.append(batch)
        writer.write_table(pa.Table.from_batches(buffer))


def _read(
    batches: Iterator[pa.RecordBatch], address: str, layout: pa.Schema
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(address)
    file_schema = pa.schema([field for field in layout if field.name not in UNIT])
    paths, buffer, num_rows = [], [], 0
    for path in (path for batch in batches for path in batch["file_path"].to_pylist()):
        with fs.open_input_file(f"{root}/{path}") as file:
            for data_batch in _read_parquet_batches(file, file_schema):
                paths.append(path)
                buffer.append(data_batch)
                num_rows += len(data_batch)
                if num_rows >= _BATCH_ROWS or len(buffer) >= _FILES_PER_TASK:
                    yield _add_partition_keys(paths, buffer, layout)
                    paths, buffer, num_rows = [], [], 0
    if buffer:
        yield _add_partition_keys(paths, buffer, layout)


def _read_parquet_batches(
    file: pa.NativeFile, layout: pa.Schema
) -> Iterator[pa.RecordBatch]:
    parquet_file = ParquetFile(
        pa.BufferReader(file.read_buffer()) if file.size() <= _BUFFER_BYTES else file
    )
    batch_size = min(_BATCH_ROWS, parquet_file.metadata.num_rows + 1)
    for batch in parquet_file.iter_batches(
        batch_size, columns=layout.names, use_threads=False
    ):
        if batch.schema != layout:
            file_columns = batch.schema.names
            columns = [
                batch[name] if name in file_columns else pa.nulls(len(batch))
                for name in layout.names
            ]
            batch = pa.record_batch(columns, schema=layout)
        yield batch


def _add_partition_keys(
    paths: list[str], pieces: list[pa.RecordBatch], layout: pa.Schema
) -> pa.RecordBatch:
    rows = pa.concat_batches(pieces)
    path_indices = np.repeat(np.arange(len(pieces)), [len(batch) for batch in pieces])
    for level, column in enumerate(UNIT):
        encoded_values = (
            path.split("/")[level].removeprefix(f"{column}=") for path in paths
        )
        keys = pa.array(
            [
                "" if value == _EMPTY_VALUE else unquote(value)
                for value in encoded_values
            ],
            pa.string(),
        )
        rows = rows.append_column(column, keys.take(path_indices))
    return rows.select(layout.names)
