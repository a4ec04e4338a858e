"""Column expressions for a row's source file metadata.

Spark evaluates these for every row, so they avoid regular expressions and full-path searches.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.times import to_local_time
from wattloom.storage import files


def relative_file_path(spark: SparkSession, root: str) -> Column:
    """Return the source file's path relative to ``root``, which must contain it."""
    file_uri = F.col("_metadata.file_path")
    prefix = files.address(spark, root).rstrip("/") + "/"
    outside_root_error = F.raise_error(
        F.concat(file_uri, F.lit(f" does not lie in {prefix}"))
    )
    return _percent_decode(
        F.when(
            file_uri.startswith(prefix), F.replace(file_uri, F.lit(prefix))
        ).otherwise(outside_root_error)
    )


def file_name() -> Column:
    """Return the source file's name."""
    return _percent_decode(F.col("_metadata.file_name"))


def modified_at(time_zone: str) -> Column:
    """Return the source file's modification time as local time in ``time_zone``."""
    return to_local_time(F.unix_millis("_metadata.file_modification_time"), time_zone)


def _percent_decode(text: Column) -> Column:
    """Decode a percent-encoded path. Plus signs are preserved, as they only encode spaces in query strings."""
    return F.when(
        text.contains("%"), F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    ).otherwise(text)
