"""Distributed row numbering for groups that may be too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.storage.workspace import materialize


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a zero-based row number within each ``keys`` group. Ties in ``order_by`` are broken arbitrarily.

    Rows are range-partitioned and numbered locally. Only one count per key and partition is needed to compute
    the offsets. Spark picks range boundaries by sampling, so the partitions are materialized before counting.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    position_exprs = {
        "_range": F.struct(
            F.struct(F.lit(0), *keys).alias("group"),
            F.spark_partition_id().alias("number"),
        ),
        "_serial": F.monotonically_increasing_id(),
    }
    materialized_df = materialize(sorted_df.withColumns(position_exprs), "ranges")
    range_stats_df = materialized_df.groupBy("_range").agg(
        F.count("*").alias("rows"), F.min("_serial").alias("first")
    )
    cumulative_window = Window.partitionBy("_range.group").orderBy("_range.number")
    offsets_df = range_stats_df.select(
        "_range",
        (F.sum("rows").over(cumulative_window) - F.col("rows") - F.col("first")).alias(
            "_shift"
        ),
    )
    return (
        materialized_df.join(offsets_df, "_range")
        .withColumn(name, F.col("_serial") + F.col("_shift"))
        .drop(*position_exprs, "_shift")
    )
