"""Window functions spanning a few days, over house histories of any length.

Each house's hourly rows are split into blocks of ``BLOCK_DAYS``, padded with copies of the rows that their windows
need from adjacent blocks. For a block's original rows, a window partitioned by ``block`` then gives the same result
as one partitioned by house, while a house that spans centuries is distributed across many tasks.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattloom.functions.times import hour_number

BLOCK_DAYS = 256


def partition_by_time_block(
    hours: DataFrame,
    days_back: int,
    days_ahead: int = 0,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Repartition by ``block``, padded by ``days_back`` and ``days_ahead``. Call ``own_rows`` to drop the padding.

    Adds ``day_number`` and ``hour_number`` as sort keys. ``facts`` must have at most one row per ``house``. It is
    inner-joined once per block, which adds its columns and drops unmatched houses.
    """
    day, index = F.col("day_number"), F.col("_number")
    numbered = hours.withColumns(
        {
            "day_number": F.unix_date(F.to_date("ts")),
            "hour_number": hour_number(F.col("ts")),
        }
    )
    target_blocks = F.sequence(
        _block_number(day - days_ahead), _block_number(day + days_back)
    )
    block_columns = {
        "block": F.struct("house", index.alias("number")),
        "_is_own": index.eqNullSafe(_block_number(day)),
    }
    padded = (
        numbered.withColumn("_number", F.explode_outer(target_blocks))
        .withColumns(block_columns)
        .drop("_number")
    )
    # Set the partition count explicitly: empty hours compress so well that Spark would coalesce them into one task.
    partitioned = padded.repartition(
        int(hours.sparkSession.conf.get("spark.sql.shuffle.partitions")), "block"
    )
    if facts is None:
        return partitioned
    # A shuffle hash join preserves the block partitioning. Without the hint, Spark might broadcast the hourly rows.
    block_facts = (
        padded.select("house", "block").distinct().join(facts, "house").drop("house")
    )
    return partitioned.join(block_facts.hint("shuffle_hash"), "block")


def own_rows(blocks: DataFrame) -> DataFrame:
    """Drop the padding rows and block columns once the window functions have been computed."""
    return blocks.filter("_is_own").drop("block", "_is_own")


def hour_range_window(first: int, last: int | None = None) -> WindowSpec:
    """Return a time-based range window over a house's rows, from ``first`` to ``last`` hours after the current row."""
    return (
        Window.partitionBy("block")
        .orderBy("hour_number")
        .rangeBetween(first, first if last is None else last)
    )


def lag_by_hours(column: str, hours: int) -> Column:
    """Return the house's value exactly ``hours`` hours earlier, or null if that hour is missing."""
    return F.max(column).over(hour_range_window(-hours))


def _block_number(day: Column) -> Column:
    return F.floor(day / BLOCK_DAYS)
