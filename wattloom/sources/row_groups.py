"""Column expressions that read the Parquet file referenced by each row, regardless of its name.

Because these are expressions rather than table functions, Spark pushes filters on the input rows below them,
so files that the query does not need are never opened. Corrupt files do not fail the job. Storage errors do,
since they say nothing about whether the file is valid.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from io import RawIOBase
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyarrow.parquet import ParquetFile
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

RECORDS_PER_BATCH = 1 << 16

# Exceptions that Arrow raises for corrupt data.
_CORRUPT_FILE_ERRORS = (
    OSError,
    UnicodeError,
    pa.ArrowInvalid,
    pa.ArrowIndexError,
    pa.ArrowTypeError,
    pa.ArrowNotImplementedError,
)


class StorageError(Exception):
    """Raised when the storage layer fails while reading a file."""


def row_groups(address: str, path: Column) -> Column:
    """Return metadata for a file's non-empty row groups, or null if it is not a complete Parquet file.

    ``path`` is relative to the URI ``address``. Each element holds the ``row_group`` index, its record count
    (``group_records``) and the fraction of the file's records that precede it (``share_before``).
    """

    @F.arrow_udf(
        "array<struct<row_group: int, group_records: long, share_before: double>>"
    )
    def read_footer(paths: pa.Array) -> pa.Array:
        file_system, root = FileSystem.from_uri(address)
        metadata = [
            _read_row_group_metadata(file_system, root, path)
            for path in paths.to_pylist()
        ]
        row_group_type = pa.struct(
            {
                "row_group": pa.int32(),
                "group_records": pa.int64(),
                "share_before": pa.float64(),
            }
        )
        return pa.array(metadata, pa.list_(row_group_type))

    return read_footer(path)


def slice_records(
    address: str, schema: StructType, path: Column, row_group: Column, number: Column
) -> Column:
    """Return an array of the next ``RECORDS_PER_BATCH`` records of a row group.

    A row group's input rows must be consecutive, with ``number`` indexing its slices from 0. Only the fields in
    ``schema`` are decoded. They are matched by name, and missing fields are null. If decoding fails, a single
    all-null record replaces the rest of the row group so that the data loss is visible.
    """
    arrow_schema = to_arrow_schema(schema)

    @F.arrow_udf(ArrayType(schema))
    def read_records(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        (file_system, root), empty_records = FileSystem.from_uri(address), pa.array(
            [], pa.struct(arrow_schema)
        )
        requested_slices = (
            row
            for columns in batches
            for row in zip(*(column.to_pylist() for column in columns))
        )
        for file_path, rows in groupby(requested_slices, itemgetter(0)):
            with open_parquet(file_system, root, file_path) as file:
                for _, group_index, slice_index in rows:
                    if slice_index == 0:
                        slices = _decode_row_group(file, group_index, arrow_schema)
                    records = next(slices, empty_records)
                    if len(records) < RECORDS_PER_BATCH:
                        records = pa.concat_arrays([records, *slices])
                    yield pa.ListArray.from_arrays([0, len(records)], records)

    return read_records(path, row_group, number)


@contextmanager
def open_parquet(
    file_system: FileSystem, root: str, path: str
) -> Iterator[ParquetFile | None]:
    """Open a Parquet file under ``root``. Yield None if it is invalid, or is missing while the root still exists."""
    try:
        stream = file_system.open_input_file(f"{root}/{path}")
    except FileNotFoundError:
        if file_system.get_file_info(root).type == FileType.NotFound:
            raise
        yield None
        return
    with stream:
        try:
            file = ParquetFile(_StorageFileWrapper(stream))
        except _CORRUPT_FILE_ERRORS:
            file = None
        yield file


class _StorageFileWrapper(RawIOBase):
    """Re-raises I/O failures as ``StorageError``, since Arrow also raises ``OSError`` for corrupt data."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream

    def readable(self) -> bool:
        return True

    def read(self, size: int = -1) -> bytes:
        with _as_storage_error():
            return self._stream.read(size if size >= 0 else None)

    def seek(self, offset: int, whence: int = 0) -> int:
        with _as_storage_error():
            return self._stream.seek(offset, whence)


@contextmanager
def _as_storage_error() -> Iterator[None]:
    try:
        yield
    except OSError as error:
        raise StorageError(str(error)) from error


def _read_row_group_metadata(
    file_system: FileSystem, root: str, path: str
) -> list[tuple[int, int, float]] | None:
    with open_parquet(file_system, root, path) as file:
        if file is None:
            return None
        row_counts = [
            file.metadata.row_group(index).num_rows
            for index in range(file.num_row_groups)
        ]
        *row_offsets, total_rows = accumulate(row_counts, initial=0)
        if total_rows != file.metadata.num_rows:
            return None
        return [
            (index, count, row_offsets[index] / total_rows)
            for index, count in enumerate(row_counts)
            if count > 0
        ]


def _decode_row_group(
    file: ParquetFile | None, group_index: int, layout: pa.Schema
) -> Iterator[pa.StructArray]:
    null_record = pa.array([{}], pa.struct(layout))
    if file is None:
        yield null_record
        return
    try:
        available_columns = [
            name for name in layout.names if file.schema_arrow.names.count(name) == 1
        ]
        decoded_count = 0
        for records in file.iter_batches(
            RECORDS_PER_BATCH, [group_index], available_columns, use_threads=False
        ):
            decoded_count += len(records)
            columns = [
                records[name] if name in available_columns else pa.nulls(len(records))
                for name in layout.names
            ]
            yield pa.record_batch(columns, schema=layout).to_struct_array()
        if decoded_count < file.metadata.row_group(group_index).num_rows:
            yield null_record
    except _CORRUPT_FILE_ERRORS:
        yield null_record
