"""Parallel reader for large CSV files whose quoted fields may contain line breaks.

Whether a line starts inside quotes depends on all preceding bytes, so each split is first scanned for both
initial quote states. A small window per file then propagates the state across splits to find each split's
first record boundary. The byte ranges between those boundaries are read independently.
"""

import csv
import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.workers import add_package_to_worker_path

_BLOCK_BYTES = 4 << 20
_PROBE_BYTES = 1 << 16
_QUOTE, _COMMA, _CR, _LF = b'",\r\n'

_SPLIT_SCAN_SCHEMA = "address string, size long, start long, first_line long, first_record long, toggles int, settles boolean"


def is_arrow_supported_uri(address: str) -> bool:
    """Return whether Arrow has a file system for the URI. Spark supports some schemes that Arrow does not."""
    try:
        FileSystem.from_uri(address)
    except (OSError, pa.ArrowException):
        return False
    return True


def read_records(
    listing: DataFrame, header: Sequence[str], split_bytes: int, num_tasks: int
) -> DataFrame:
    """Return ``file_name`` and raw ``record`` text from uncompressed files listed by ``address`` and ``size``.

    Skips blank lines and each file's first record, which must match ``header`` case-insensitively.
    """
    add_package_to_worker_path(listing.sparkSession)
    splits = listing.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes)))
    )
    partition_id = F.pmod(
        F.hash("address") + F.floor(F.col("start") / split_bytes), F.lit(num_tasks)
    ).cast("int")
    scanned_splits = splits.repartitionById(num_tasks, partition_id).mapInArrow(
        partial(_scan_splits, split_bytes=split_bytes), _SPLIT_SCAN_SCHEMA
    )
    aligned_splits = _pieces(scanned_splits).repartitionById(num_tasks, partition_id)
    records = aligned_splits.mapInArrow(
        partial(_read_splits, header=header), "file_name string, record binary"
    )
    return records.withColumn(
        "record", F.make_valid_utf8(F.col("record").cast("string"))
    )


def _pieces(scanned_splits: DataFrame) -> DataFrame:
    """Align splits to record boundaries.

    A split ends inside quotes if the quote state has toggled an odd number of times since it was last reset
    by a split whose final state is independent of its initial state.
    """
    file_window = Window.partitionBy("address").orderBy("start")
    with_toggle_count = scanned_splits.withColumn(
        "toggled", F.sum("toggles").over(file_window)
    )
    toggles_before_reset = F.max(
        F.when(F.col("settles"), F.col("toggled") - F.col("toggles")).otherwise(0)
    ).over(file_window)
    with_quote_state = with_toggle_count.withColumn(
        "ends_inside", (F.col("toggled") - toggles_before_reset) % 2 == 1
    )
    boundary = F.when(
        F.lag("ends_inside").over(file_window), F.col("first_record")
    ).otherwise(F.col("first_line"))
    boundaries = with_quote_state.withColumn("cut", boundary).filter("cut IS NOT NULL")
    return boundaries.select(
        "address",
        "start",
        "cut",
        F.coalesce(F.lead("cut").over(file_window), F.col("size")).alias("end"),
    )


def _scan_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the quote state transition over the lines that start in each split.

    Also reports the offset of the first record, assuming the split starts inside quotes.
    """
    for split in (row for batch in batches for row in batch.to_pylist()):
        with _open(split["address"]) as stream:
            first_line, end = (
                _find_line_start(stream, split["start"] + step)
                for step in (0, split_bytes)
            )
            state_from_unquoted, state_from_quoted, first_record = False, True, None
            for offset, block in _iter_blocks(stream, first_line, end):
                _, state_from_unquoted = _find_record_ends(block, state_from_unquoted)
                record_ends, state_from_quoted = _find_record_ends(
                    block, state_from_quoted
                )
                if first_record is None and len(record_ends):
                    first_record = offset + int(record_ends[0]) + 1
        split_columns = {name: [split[name]] for name in ("address", "size", "start")}
        boundary_columns = {
            "first_line": [first_line],
            "first_record": pa.array([first_record], pa.int64()),
        }
        quote_columns = {
            "toggles": pa.array([int(state_from_unquoted)], pa.int32()),
            "settles": [state_from_unquoted == state_from_quoted],
        }
        yield pa.record_batch(split_columns | boundary_columns | quote_columns)


def _read_splits(
    batches: Iterator[pa.RecordBatch], header: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        file_name = FileSystem.from_uri(split["address"])[1].rpartition("/")[2]
        with _open(split["address"]) as stream:
            head = stream.read_at(_PROBE_BYTES, 0)
            expects_header = (
                split["cut"] <= len(head) - len(head.lstrip(b"\r\n")) < split["end"]
            )
            non_lf_separator = re.match(
                b"\r\n?", stream.read_at(2, _find_line_start(stream, 1) - 1)
            )
            for records in _iter_records(stream, split["cut"], split["end"]):
                if expects_header and len(records):
                    _check_header(records[0].as_py(), header, split["address"])
                    expects_header, records = False, records[1:]
                if non_lf_separator:
                    # Match Spark's CSV reader, which normalizes the file's line separator to LF even inside fields.
                    records = pc.replace_substring(records, non_lf_separator[0], b"\n")
                yield pa.record_batch(
                    {"file_name": pa.repeat(file_name, len(records)), "record": records}
                )


def _check_header(record: bytes, expected: Sequence[str], address: str) -> None:
    (actual,) = csv.reader([record.decode("utf-8-sig", "replace")])
    if [name.lower() for name in actual] != [name.lower() for name in expected]:
        raise ValueError(
            f"CSV header does not conform: {address} has {actual} and not {list(expected)}."
        )


def _iter_records(stream: pa.NativeFile, start: int, end: int) -> Iterator[pa.Array]:
    partial_record = b""
    for offset, block in _iter_blocks(stream, start, end):
        data = partial_record + block + (b"\n" if offset + len(block) == end else b"")
        record_ends, _ = _find_record_ends(data, inside=False)
        value_offsets = np.append(
            0, np.column_stack([record_ends, record_ends + 1])
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(value_offsets), pa.py_buffer(data)]
        records_and_breaks = pa.Array.from_buffers(
            pa.binary(), len(value_offsets) - 1, buffers
        )
        yield records_and_breaks.take(
            2 * np.flatnonzero(record_ends > value_offsets[:-1:2])
        )
        partial_record = data[value_offsets[-1] :]
    if partial_record:
        yield pa.array([partial_record[:-1]])


def _find_record_ends(block: bytes, inside: bool) -> tuple[np.ndarray, bool]:
    """Return the offsets of unquoted line breaks in a line-aligned block, and whether it ends inside quotes.

    Only odd-length runs of quotes affect the state. After a comma or line break, such a run opens or closes
    a quoted field. Elsewhere it either closes a field or is literal text, so the following bytes are unquoted.
    """
    data = np.frombuffer(block, np.uint8)
    quote_runs = np.flatnonzero(
        np.diff(data == _QUOTE, prepend=False, append=False)
    ).reshape(-1, 2)
    odd_run_starts = quote_runs[(quote_runs[:, 1] - quote_runs[:, 0]) % 2 == 1, 0]
    is_toggle = (odd_run_starts == 0) | np.isin(
        data[odd_run_starts - 1], (_COMMA, _CR, _LF)
    )
    toggle_counts = np.cumsum(np.append(inside, is_toggle))
    in_quotes = (
        toggle_counts
        - np.maximum.accumulate(np.where(np.append(True, is_toggle), 0, toggle_counts))
    ) % 2 == 1
    line_breaks = np.flatnonzero((data == _CR) | (data == _LF))
    return line_breaks[~in_quotes[np.searchsorted(odd_run_starts, line_breaks)]], bool(
        in_quotes[-1]
    )


def _iter_blocks(
    stream: pa.NativeFile, start: int, end: int
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(offset, block)`` pairs between two line starts, each holding a few megabytes of complete lines."""
    while start < end:
        block_end = _find_line_start(stream, min(start + _BLOCK_BYTES, end))
        if block_end == start:
            raise OSError("A CSV file has shrunk while it was read.")
        yield start, stream.read_at(block_end - start, start)
        start = block_end


def _find_line_start(stream: pa.NativeFile, position: int) -> int:
    """Return the offset of the first line starting at or after ``position``, or the file size if there is none."""
    while 0 < position < stream.size():
        if line_break := re.search(
            b"[\r\n]", stream.read_at(_PROBE_BYTES, position - 1)
        ):
            return position + line_break.start()
        position += _PROBE_BYTES
    return min(position, stream.size())


def _open(address: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(address)
    return file_system.open_input_file(path)
