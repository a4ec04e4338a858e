"""Helpers for writing Parquet tables and reading them with an explicit schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# By default, a file stream ignores files over a week older than the latest one. This effectively disables that limit.
UNLIMITED_FILE_AGE = "365000d"


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read the given Parquet paths, or return an empty DataFrame if there are none."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths)


def save_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return read_parquet(df.sparkSession, df.schema, path)
