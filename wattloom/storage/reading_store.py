"""Storage for staged samples, with one ``house=/date_key=`` partition per unit.

A unit stores both valid readings and quarantined samples; only the latter have a ``reason``. Both are therefore
overwritten together, even if the new data contains only one kind. A unit with neither contains a single
placeholder row.

Small units use ``unit_files``. Large units, and all units on file systems that Arrow does not support, use Spark I/O.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattloom.schemas import (
    LONG,
    STAGED_READINGS,
    STAGED_SAMPLES,
    require_schema,
    struct,
    get_column_types,
)
from wattloom.sources.csv_splits import is_arrow_supported_uri
from wattloom.sources.parquet_files import read_parquet
from wattloom.storage import files, unit_files
from wattloom.storage.unit_files import UNIT
from wattloom.storage.workspace import cached

# The ``reason`` value of the placeholder row in an empty unit.
NO_SAMPLES = "folder holds no samples"

# Samples appended by a stream also record their micro-batch ID.
_APPENDED_SAMPLES = struct(**get_column_types(STAGED_SAMPLES), stream_batch=LONG)

# Small units use a fixed file name so that a single rename overwrites the unit.
_WHOLE_UNIT = "part-whole.snappy.parquet"

_ROWS_PER_TASK = 1 << 20
_BYTES_PER_TASK = 32 << 20
_LARGE_FILE_BYTES = 1 << 20

# Split at most this many of the largest units. Any unit beyond the limit is less than 0.1% of the load.
_MAX_SPLIT_UNITS = 1000


def replace_units(
    labelled_df: DataFrame,
    path: str,
    sizes_df: DataFrame | None = None,
    grouped: bool = False,
) -> None:
    """Overwrite the units present in ``labelled_df``, leaving all others unchanged.

    ``sizes_df`` optionally provides precomputed row counts per unit in its ``samples`` column. A unit too large
    for one task is split across tasks, without a shuffle if its samples are already ``grouped``.
    """
    writer = _build_writer(
        labelled_df.select(*STAGED_SAMPLES.names), path, _WHOLE_UNIT, sizes_df, grouped
    )
    if files.exists(labelled_df.sparkSession, path):
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def append_samples(
    labelled_df: DataFrame, path: str, batch: int, is_replay: bool
) -> None:
    """Append a micro-batch to its units. On replay, append only the samples that are not stored yet."""

    def append(df: DataFrame) -> None:
        tagged_df = df.withColumn("stream_batch", F.lit(batch).cast("long"))
        _build_writer(tagged_df, path, f"part-{uuid.uuid4().hex}.snappy.parquet").mode(
            "append"
        ).parquet(path)

    pending_df = labelled_df.select(*STAGED_SAMPLES.names)
    if is_replay:
        # The next write commits a killed write's completed tasks, so run an empty one before reading stored rows.
        append(pending_df.limit(0))
        stored_df = _read(labelled_df.sparkSession, path, _APPENDED_SAMPLES).filter(
            F.col("stream_batch") == batch
        )
        pending_df = pending_df.exceptAll(_fill_null_keys(stored_df))
    append(pending_df)


def read_units(
    spark: SparkSession, path: str, columns: Sequence[str] = STAGED_SAMPLES.names
) -> DataFrame:
    """Read all staged samples. The result is empty before the first load.

    Spark cannot push column pruning down to the Arrow reader for small units, so the caller specifies ``columns``.
    """
    read_schema = StructType(
        [field for field in STAGED_SAMPLES if field.name in (*UNIT, "reason", *columns)]
    )
    return _fill_null_keys(_read(spark, path, read_schema), columns)


def read_house(spark: SparkSession, path: str, house: str) -> DataFrame:
    """Read one house's staged samples without scanning or listing the partitions of other houses."""
    folder = f"{path}/{unit_files.folder_name('house', house)}"
    if not files.exists(spark, folder):
        return read_parquet(spark, STAGED_SAMPLES)
    reader = spark.read.schema(STAGED_SAMPLES).option("basePath", path)
    return _fill_null_keys(reader.parquet(files.escape_glob(folder)))


def select_readings(staged: DataFrame) -> DataFrame:
    """Return the valid readings, excluding quarantined samples."""
    return staged.filter("reason IS NULL").select(*STAGED_READINGS.names)


def validate_unit_schema(spark: SparkSession, path: str) -> None:
    """Fail fast if the stored files do not match the expected schema."""
    if folder := files.find_any_name(spark, path):
        file_schema = StructType(
            [field for field in STAGED_SAMPLES if field.name not in UNIT]
        )
        require_schema(
            spark.read.parquet(files.escape_glob(f"{path}/{folder}")).schema,
            file_schema,
            path,
        )


def _build_writer(
    samples: DataFrame,
    path: str,
    name: str,
    sizes_df: DataFrame | None = None,
    grouped: bool = False,
) -> DataFrameWriter:
    """Build a writer that writes each small unit to a file ``name`` with Arrow and delegates the rest to Spark."""

    def rebalance(df: DataFrame) -> DataFrame:
        return df if grouped else df.hint("rebalance", *UNIT)

    spark = samples.sparkSession
    if not is_arrow_supported_uri(files.address(spark, path)):
        return rebalance(samples).write.partitionBy(*UNIT)
    if sizes_df is None:
        sizes_df = samples.groupBy(*UNIT).agg(F.count("*").alias("samples"))
    unit_hash = unit_files.unit_number()
    size = F.col("samples")
    by_hash = unit_files.normalize_partition_keys(sizes_df).groupBy(
        unit_hash.alias("unit")
    )
    with cached(
        by_hash.agg(F.count("*").alias("units"), F.sum(size).alias("samples"))
    ) as stats_df:
        totals_df = stats_df.select(
            F.sum("units"), F.count("*"), F.sum(size), F.max(size)
        )
        num_units, num_hashes, total_rows, max_rows = totals_df.fillna(0).first()
        oversized_df = stats_df.filter(size > _ROWS_PER_TASK).orderBy(size.desc())
        large_units = (
            oversized_df.take(_MAX_SPLIT_UNITS) if max_rows > _ROWS_PER_TASK else []
        )
    df = unit_files.normalize_partition_keys(samples)
    is_large = unit_hash.isin([row.unit for row in large_units])
    small_row_count = total_rows - sum(row.samples for row in large_units)
    tasks = unit_files.tasks_for_files(
        spark, num_units, small_row_count // _ROWS_PER_TASK
    )
    # A new store has no existing files, so the per-partition check for them can be skipped.
    replace = name == _WHOLE_UNIT and files.exists(spark, path)
    rest_df = unit_files.write_files(
        df.filter(~is_large),
        path,
        name,
        tasks,
        replace,
        numbers_differ=num_hashes == num_units,
    )
    return (
        rest_df.unionByName(rebalance(df.filter(is_large))) if large_units else rest_df
    ).write.partitionBy(*UNIT)


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not files.exists(spark, path):
        return read_parquet(spark, schema)
    if is_arrow_supported_uri(files.address(spark, path)):
        listing_df = unit_files.list_data_files(spark, path)
        num_files, total_bytes = listing_df.selectExpr(
            "count(*)", "coalesce(sum(size_bytes), 0)"
        ).first()
        if total_bytes < num_files * _LARGE_FILE_BYTES:
            tasks = unit_files.tasks_for_files(
                spark, num_files, total_bytes // _BYTES_PER_TASK
            )
            return unit_files.read_files(listing_df, path, schema, tasks)
    return read_parquet(spark, schema, path)


def _fill_null_keys(
    stored_df: DataFrame, columns: Sequence[str] = STAGED_SAMPLES.names
) -> DataFrame:
    """Drop placeholder rows and restore empty partition values, which Spark reads as null. Unit keys are never null."""
    samples_df = stored_df.filter(~F.col("reason").eqNullSafe(NO_SAMPLES))
    return samples_df.fillna("", list(UNIT)).select(*columns)
