"""Dense time grids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.columns import quoted
from wattloom.functions.times import add_hours, hour_number

_STEPS_PER_ARRAY = 10_000


def replicate_rows(
    df: DataFrame, count: Column, name: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Repeat each row ``count`` times (at least once), with a zero-based copy index in the column ``name``.

    Indices are generated in blocks, so an outlier timestamp centuries away never builds one huge array.
    If ``spread_by`` is given, rows are repartitioned by those columns and block before the blocks are exploded.
    """
    last_index = F.col("_last")
    block_start = F.col("_block")
    bounded_df = df.withColumn("_last", F.greatest(count - 1, F.lit(0)))
    blocks_df = bounded_df.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), last_index, F.lit(_STEPS_PER_ARRAY)))
    )
    if spread_by:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        blocks_df = blocks_df.repartition(num_partitions, *spread_by, block_start)
    indices = F.sequence(
        block_start, F.least(block_start + (_STEPS_PER_ARRAY - 1), last_index)
    )
    return blocks_df.withColumn(name, F.explode(indices)).drop("_last", "_block")


def explode_spans_to_hours(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each span in parallel into one row per hour ``ts`` from ``first_ts`` to ``last_ts``, inclusive."""
    first_ts = F.col("first_ts")
    grid_df = replicate_rows(
        spans, hour_number(F.col("last_ts")) - hour_number(first_ts) + 1, "_step", keys
    )
    return grid_df.withColumn("ts", add_hours(first_ts, F.col("_step"))).drop(
        "first_ts", "last_ts", "_step"
    )


def densify_hours(hours: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a row of nulls for every missing hour between a series' first and last timestamps.

    Each row generates the missing hours that follow it. Unlike a join against a generated grid, this
    computes its input only once. Multi-year gaps are expanded in parallel.
    """
    hour = F.col("_hour")
    hours_until_next = F.lead(hour).over(Window.partitionBy(*keys).orderBy("ts")) - hour
    numbered_df = hours.withColumn("_hour", hour_number(F.col("ts")))
    grid_df = replicate_rows(numbered_df, hours_until_next, "_step", keys)
    value_exprs = {
        name: F.expr(f"if(_step = 0, {quoted(name)}, NULL)")
        for name in hours.columns
        if name not in (*keys, "ts")
    }
    return grid_df.withColumns(
        {"ts": add_hours(F.col("ts"), F.col("_step")), **value_exprs}
    ).drop("_hour", "_step")
