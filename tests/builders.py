"""Builders for test input rows. All values are synthetic."""

import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wattloom.operators.pages import TABLE_CLASS
from wattloom.schemas import INPUT_TABLES, METER_FILE

MONDAY = datetime(2024, 3, 11)

_SEOUL_EPOCH = datetime(1970, 1, 1, 9)


def make_timestamp(
    days: float = 0, hours: float = 0, minutes: float = 0, ms: int = 0
) -> datetime:
    """Return a naive timestamp at the given offset from midnight on ``MONDAY``."""
    return MONDAY + timedelta(days=days, hours=hours, minutes=minutes, milliseconds=ms)


def sample(
    ts: datetime,
    power: float | None = 100.0,
    channel: str = "00_total",
    **other: object,
) -> dict:
    """Build a meter sample at ``ts`` (Seoul time), in that date's folder and arriving one day later."""
    return {
        "house": "00",
        "date_key": f"{ts:%Y%m%d}",
        "file_name": f"{channel}.parquet.gzip",
        "timestamp_ms": (ts - _SEOUL_EPOCH) // timedelta(milliseconds=1),
        "active_power": power,
        "reactive_power": 1.0,
        "arrived_at": ts + timedelta(days=1),
    } | other


def make_observation(ts: datetime, seq: int, **other: object) -> dict:
    """Build a raw weather observation row."""
    time_str = f"{ts:%I:%M %p}".removeprefix("0")
    return {
        "station": "S1",
        "seq": seq,
        "date_key": f"{ts:%Y%m%d}",
        "clock": time_str,
        "temperature": "41 F",
    } | other


def make_html_table(
    body: Iterable[Sequence[str]],
    headers: Sequence[str] = ("Time", "Temperature"),
    table_class: str = TABLE_CLASS,
) -> str:
    """Build an HTML table from the given cell markup."""
    header_html = "".join(f'<th scope="col">{header}</th>' for header in headers)
    body_html = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>\n" for row in body
    )
    return f'<table role="grid" class="{table_class}"><thead><tr>{header_html}</tr></thead><tbody>{body_html}</tbody></table>'


def page(page_id: int, html: str | None, **other: object) -> dict:
    """Build a ``weather_pages`` row."""
    return {
        "page_id": page_id,
        "station": "S1",
        "date_key": "20240311",
        "fetched_at": make_timestamp(1),
        "html": html,
    } | other


def make_arrow_table(name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing fields are null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(INPUT_TABLES[name]))


def frame(spark: SparkSession, name: str, records: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(name, records), INPUT_TABLES[name])


def append_parquet_file(data_dir: Path, name: str, records: Iterable[Mapping]) -> None:
    """Append records to a table in ``data_dir`` as a new Parquet file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, records),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def add_meter_file(root_dir: Path, row: Mapping, *extra_rows: Mapping) -> Path:
    """Write samples to a meter file under ``root_dir``, deriving the path from the first row."""
    path = root_dir / row["house"] / row["date_key"] / row["file_name"]
    path.parent.mkdir(parents=True, exist_ok=True)
    table = make_arrow_table("meter_samples", [row, *extra_rows]).select(
        ["timestamp_ms", "active_power", "reactive_power"]
    )
    pq.write_table(table.rename_columns(METER_FILE.names), path, compression="gzip")
    return path


def backdate(path: Path, days: int) -> None:
    """Move a file's modification time back by the given number of days."""
    mtime = path.stat().st_mtime - timedelta(days=days).total_seconds()
    os.utime(path, (mtime, mtime))
