"""Readers that load a data folder's input tables with their declared schemas.

A table ``NAME`` is stored as ``NAME.parquet`` or ``NAME.csv`` (with a header row), either a single file or a
folder of files. Some tables can also be read from raw source files:

- ``meter_tree/<house>/<yyyyMMdd>/*.parquet.gzip`` for ``meter_samples`` and ``meter_files``,
- ``page_tree/<station>/<yyyyMMdd>.html`` for ``weather_pages``,
- ``saved_weather/<station>.csv`` for ``weather_csv``.

Jobs that read only one table also accept that table's path in place of the data folder.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.channels import CHANNELS, DEFAULT_TIME_ZONE
from wattloom.operators.readings import POWER_COLUMNS
from wattloom.operators.tables import deduplicate_hours
from wattloom.schemas import (
    HOURLY_FEATURES,
    INPUT_TABLES,
    PAGE_HEADERS,
    SchemaError,
    require_schema,
)
from wattloom.sources.csv_files import ROW_NUMBER, read_csv
from wattloom.sources.meter_tree import list_meter_tree, read_meter_tree
from wattloom.sources.parquet_files import UNLIMITED_FILE_AGE, read_parquet
from wattloom.sources.tree_journal import TreeStream
from wattloom.sources.weather_files import read_page_tree, read_weather_lines
from wattloom.storage import files

# Default house or station ID for a single CSV file with no ID in a column or in its name (as in df_07.csv).
SINGLE_SITE = "00"
_SITE_ID_PATTERN = r"_([0-9]+)\.csv$"

_METER_TREE = "meter_tree"
_PAGE_TREE = "page_tree"
_SAVED_WEATHER = "saved_weather"
_RAW_FOLDERS = {
    "meter_samples": _METER_TREE,
    "meter_files": _METER_TREE,
    "weather_pages": _PAGE_TREE,
    "weather_csv": _SAVED_WEATHER,
}

# Alternative CSV headers accepted for each table's columns.
_CSV_ALIASES = {
    "weather_raw": {ROW_NUMBER: "seq", "date": "date_key", **PAGE_HEADERS},
    "hourly_archive": {
        "Datetime": "ts",
        **{
            f"{prefix}_{c.appliance}": f"{prefix}_{c.suffix}"
            for c in CHANNELS
            for prefix in ("ap", "rp", "i")
        },
    },
}


class DataFolder:
    """Finds and reads the input tables under ``root``.

    Modification times of raw files are converted to ``time_zone``. If ``strict`` is set or ``root`` points to
    a single table, every table's schema is validated as in ``checked_table``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        time_zone: str = DEFAULT_TIME_ZONE,
        strict: bool = False,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._time_zone = time_zone
        self._strict = strict

    def table(self, name: str) -> DataFrame:
        """Read a table's declared columns."""
        path = self._locate(name)
        if self._strict or path == self.root or not path.endswith(".parquet"):
            return self.checked_table(name)
        return read_parquet(self.spark, INPUT_TABLES[name], path)

    def checked_table(self, name: str) -> DataFrame:
        """Like ``table``, but fail fast on a missing column, which the Parquet reader would fill with nulls."""
        source_df = self.as_stored(name, keep_others=False)
        schema = INPUT_TABLES[name]
        require_schema(source_df.schema, schema, name)
        return source_df.select(*schema.names)

    def as_stored(self, name: str, keep_others: bool = True) -> DataFrame:
        """Read a table with the columns present in its files. ``keep_others`` is passed to ``read_csv``."""
        path = self._locate(name)
        if path.endswith(_METER_TREE):
            reader = list_meter_tree if name == "meter_files" else read_meter_tree
            return reader(self.spark, path, self._time_zone)
        if path.endswith(_PAGE_TREE):
            return read_page_tree(self.spark, path, self._time_zone)
        if path.endswith(_SAVED_WEATHER):
            return read_weather_lines(self.spark, path)
        if path.endswith(".csv"):
            return self._read_csv(name, path, keep_others)
        return self.spark.read.parquet(path)

    def meter_tree(self) -> str | None:
        """Return the root of the raw meter tree, or None if the meter samples are stored as a table."""
        path = self._locate("meter_samples")
        return path if path.endswith(_METER_TREE) else None

    def samples(
        self, houses: Sequence[str] | None = None, powers: Sequence[str] = POWER_COLUMNS
    ) -> DataFrame:
        """Read meter samples, optionally filtered to ``houses``, with only the power columns in ``powers``."""
        if tree_root := self.meter_tree():
            return read_meter_tree(
                self.spark, tree_root, self._time_zone, houses, powers
            )
        samples = self.table("meter_samples").drop(
            *(name for name in POWER_COLUMNS if name not in powers)
        )
        return (
            samples
            if houses is None
            else samples.filter(F.col("house").isin(list(houses)))
        )

    def hours(self, *columns: str) -> DataFrame:
        """Read the hourly archive, deduplicated by house and hour, with the given columns (all by default)."""
        archive = self.table("hourly_archive")
        return deduplicate_hours(
            archive.select("house", "ts", *columns) if columns else archive
        )

    def stream(
        self, name: str, max_files_per_batch: int = 10_000, keep_removed: bool = False
    ) -> DataFrame | TreeStream:
        """Return a streaming source: a meter tree to poll, or a Parquet stream that processes each file once."""
        path = self._locate(name)
        options = {
            "maxFilesPerTrigger": max_files_per_batch,
            "maxFileAge": UNLIMITED_FILE_AGE,
        }
        if path.endswith(_METER_TREE):
            return TreeStream(path, self._time_zone, keep_removed)
        if not path.endswith(".parquet"):
            raise ValueError(
                f"Only Parquet tables and meter trees can be streamed, not {path}"
            )
        # Spark can stream a single file only if its path is a glob pattern.
        pattern = f"{path.removesuffix('parquet')}{{parquet}}"
        return (
            self.spark.readStream.schema(INPUT_TABLES[name])
            .options(**options)
            .parquet(pattern)
        )

    def _read_csv(self, name: str, path: str, keep_others: bool) -> DataFrame:
        schema = HOURLY_FEATURES if name == "hourly_archive" else INPUT_TABLES[name]
        df = read_csv(
            self.spark,
            path,
            schema,
            _CSV_ALIASES.get(name),
            keep_others,
            file_column="_file",
        )
        site_column = schema.names[0]
        if name not in _CSV_ALIASES or site_column in df.columns:
            return df.drop("_file")
        paths = df.inputFiles()
        if all(re.search(_SITE_ID_PATTERN, file) for file in paths):
            return df.select(
                F.regexp_extract("_file", _SITE_ID_PATTERN, 1).alias(site_column), "*"
            ).drop("_file")
        if len(paths) > 1:
            raise SchemaError(
                f"{path} has several files, but no column {site_column} and no names like df_07.csv to tell it."
            )
        return df.select(F.lit(SINGLE_SITE).alias(site_column), "*").drop("_file")

    def _locate(self, name: str) -> str:
        if self.root.endswith((".parquet", ".csv", *_RAW_FOLDERS.values())):
            return self.root
        candidates = [
            candidate
            for candidate in (f"{name}.parquet", f"{name}.csv", _RAW_FOLDERS.get(name))
            if candidate
        ]
        for candidate in candidates:
            if files.exists(self.spark, f"{self.root}/{candidate}"):
                return f"{self.root}/{candidate}"
        raise FileNotFoundError(f"{self.root} holds none of {', '.join(candidates)}")
