"""Read and write UTF-8 CSV files with headers, preserving values on a round trip.

Nulls are written as empty fields and empty strings as ``""``. Whitespace, quotes and newlines are preserved.
Because fields may span multiple lines, Spark reads each file in a single task. ``read_csv`` uses Spark's reader
for small files and ``csv_splits`` to split large files across tasks.
"""

from collections.abc import Mapping
from operator import itemgetter

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructField, StructType

from wattloom.functions.columns import quoted
from wattloom.schemas import TEXT, struct, get_column_types
from wattloom.sources.csv_splits import is_arrow_supported_uri, read_records
from wattloom.sources.file_origin import file_name
from wattloom.sources.file_tree import bytes_per_task
from wattloom.storage import files

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = _DIALECT | {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}

# An unquoted empty field always reads as null. A custom nullValue stops quoted empty strings from doing so too.
_NULL_SENTINEL = "\0"
_READ_OPTIONS = _DIALECT | {
    "multiLine": True,
    "nullValue": _NULL_SENTINEL,
    "recursiveFileLookup": True,
}

# Spark's default name for an unnamed first column, which is where row numbers are saved.
ROW_NUMBER = "_c0"


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that overwrites the entire output path and writes timestamps with second precision."""
    return (
        df.write.format("csv")
        .mode("overwrite")
        .options(partitionOverwriteMode="static", **_WRITE_OPTIONS)
    )


def save_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with one CSV file per task and read the saved rows back."""
    csv_writer(df).save(path)
    return read_saved_csv(df.sparkSession, path, df.schema)


def read_saved_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files, failing unless their headers match the column names and order of ``schema``."""
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", enforceSchema=False, **_READ_OPTIONS)
        .csv(path)
    )


def read_csv_headers(spark: SparkSession, path: str) -> list[str]:
    """Return the first file's raw header fields, replacing nulls with ``_NULL_SENTINEL``."""
    header_row = (
        spark.read.options(**_READ_OPTIONS | {"header": False}).csv(path).first()
    )
    return [_NULL_SENTINEL if header is None else header for header in header_row or ()]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    aliases: Mapping[str, str] | None = None,
    keep_extra_columns: bool = False,
    file_column: str | None = None,
) -> DataFrame:
    """Read CSV files whose shared header contains any subset of the ``schema`` columns, in any order.

    Mismatched headers and rows with the wrong field count raise an error. ``aliases`` maps alternative headers
    to column names, and an unnamed row number column is dropped. Columns are cast to their declared types, and
    a failed cast raises an error. Extra columns are dropped unless ``keep_extra_columns`` is set, in which case
    inferring their types takes an additional scan. If given, ``file_column`` holds each row's source file name.
    """
    raw_headers = read_csv_headers(spark, path)
    headers = [
        f"_c{index}" if header in ("", _NULL_SENTINEL) else header
        for index, header in enumerate(raw_headers)
    ]
    renames = {
        alias: name for alias, name in (aliases or {}).items() if name not in headers
    }
    names = [renames.get(header, header) for header in headers]
    small_files_df, raw_records_df = _split_large_files(spark, path, raw_headers)
    types = get_column_types(schema)
    if keep_extra_columns and not set(names) <= {*types, ROW_NUMBER}:
        types = (
            get_column_types(
                _read_with_inferred_schema(spark, path, small_files_df, raw_records_df)
                .toDF(*names)
                .drop(ROW_NUMBER)
                .schema
            )
            | types
        )

    untyped_df = (
        small_files_df
        if raw_records_df is None
        else small_files_df.union(_parse_records(raw_records_df, len(names)))
    )
    cast_exprs = [
        _build_cast_expr(quoted(name), types[name]) for name in names if name in types
    ]
    return untyped_df.toDF(*names, "_file").selectExpr(
        *cast_exprs, *([f"_file AS {quoted(file_column)}"] if file_column else [])
    )


def _split_large_files(
    spark: SparkSession, path: str, raw_headers: list[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return parsed rows with file names for small files, and unparsed records for large files, if any.

    A file counts as large if it is uncompressed (its name ends in ``.csv``) and exceeds twice the split size.
    """
    rows_df = read_saved_csv(
        spark, path, StructType([StructField(header, TEXT) for header in raw_headers])
    )
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    file_size = F.col("_metadata.file_size")
    is_uncompressed = F.col("_metadata.file_name").endswith(".csv")
    total_bytes, max_csv_bytes = files_df.select(
        F.sum(file_size), F.max(F.when(is_uncompressed, file_size))
    ).first()
    split_bytes = bytes_per_task(spark, total_bytes or 0)
    if (max_csv_bytes or 0) <= 2 * split_bytes or not is_arrow_supported_uri(
        files.address(spark, path)
    ):
        return rows_df.select("*", file_name()), None
    is_large = is_uncompressed & (file_size > 2 * split_bytes)
    large_files_df = files_df.filter(is_large).select(
        F.col("_metadata.file_path").alias("address"), file_size.alias("size")
    )
    expected_header = [name.replace(_NULL_SENTINEL, "") for name in raw_headers]
    num_tasks = total_bytes // split_bytes + 1
    return rows_df.filter(~is_large).select("*", file_name()), read_records(
        large_files_df, expected_header, split_bytes, num_tasks
    )


def _parse_records(raw_records_df: DataFrame, width: int) -> DataFrame:
    schema_ddl = struct(**{f"_c{index}": TEXT for index in range(width)}).simpleString()
    options = _READ_OPTIONS | {"mode": "FAILFAST"}
    return raw_records_df.select(
        F.from_csv("record", schema_ddl, options).alias("row"), "file_name"
    ).select("row.*", "file_name")


def _read_with_inferred_schema(
    spark: SparkSession,
    path: str,
    small_files_df: DataFrame,
    raw_records_df: DataFrame | None,
) -> DataFrame:
    """Read the data with a schema inferred from all rows. Spark's CSV reader accepts raw records only as an RDD."""
    reader = spark.read.options(inferSchema=True, **_READ_OPTIONS)
    if raw_records_df is None:
        return reader.csv(path)
    renamed_df = small_files_df.toDF(*map(str, range(len(small_files_df.columns))))
    serialized_df = renamed_df.select(
        F.to_csv(F.struct(*renamed_df.columns[:-1]), _DIALECT)
    )
    return reader.csv(
        raw_records_df.select("record").union(serialized_df).rdd.map(itemgetter(0)),
        header=False,
    )


def _build_cast_expr(column: str, data_type: DataType) -> str:
    if data_type == TEXT:
        return column
    normalized_expr = (
        f"regexp_replace({column}, '[.]0$', '')"
        if isinstance(data_type, IntegralType)
        else column
    )
    cast_expr = f"try_cast({normalized_expr} AS {data_type.simpleString()})"
    error_expr = (
        f"raise_error(concat('CSV field is no {data_type.simpleString()}: ', {column}))"
    )
    return f"CASE WHEN {column} <> '' THEN coalesce({cast_expr}, {error_expr}) END AS {column}"
