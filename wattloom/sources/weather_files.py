"""Weather kept as plain files: fetched pages and saved clean-weather tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.channels import DEFAULT_TIME_ZONE
from wattloom.sources.file_origin import file_name, modified_at, relative_file_path


def read_page_tree(
    spark: SparkSession, root: str, time_zone: str = DEFAULT_TIME_ZONE
) -> DataFrame:
    """Read ``<root>/<station>/<yyyyMMdd>[.anything].html`` files as a ``weather_pages`` table.

    ``fetched_at`` is the file's modification time, and ``page_id`` is a hash of its relative path.
    """
    path = relative_file_path(spark, root)
    return spark.read.text(
        root, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.html"
    ).select(
        F.xxhash64(path).alias("page_id"),
        F.substring_index(path, "/", 1).alias("station"),
        F.substring_index(file_name(), ".", 1).alias("date_key"),
        modified_at(time_zone).alias("fetched_at"),
        F.col("value").alias("html"),
    )


def read_weather_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read ``<root>/<station>.csv`` files as a ``weather_csv`` table.

    Each file is loaded in full to assign line numbers. A station produces only about 0.5 MB per year.
    """
    station = F.regexp_replace(file_name(), r"\.csv$", "")
    file_contents = spark.read.text(
        root, wholetext=True, pathGlobFilter="*.csv"
    ).select(station.alias("station"), "value")
    lines = file_contents.select(
        "station",
        F.posexplode(F.split("value", r"\r?\n")).alias("line_no", "line_text"),
    )
    return lines.withColumn("line_no", F.col("line_no").cast("long"))
