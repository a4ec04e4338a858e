"""Order-dependent operations on raw samples that never process a whole series in one task.

The data is skewed: one meter may hold a third of all samples. Rows are therefore sorted within each day, and
only each day's first and last rows are compared across days. The input must have one row per series and ``ts``.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattloom.operators.resample import period_start
from wattloom.operators.tables import repartition_by_key

# Each task sorts its rows and keeps aggregation state per run, which takes many times their compressed size.
_INSTANTS_PER_TASK = 1 << 18


def lag_within_days(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add ``previous_ts`` and ``previous_value`` within each day, and flag the day's last row in ``closes_day``."""
    day_window = Window.partitionBy(*keys, "date").orderBy("ts")
    return df.withColumn("date", F.to_date("ts")).withColumns(
        {
            "previous_ts": F.lag("ts").over(day_window),
            "previous_value": F.lag(value).over(day_window),
            "closes_day": F.lead("ts").over(day_window).isNull(),
        }
    )


def lag_across_days(lagged_df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Fill in the ``lag_within_days`` columns for each day's first row. The first row of each series is dropped."""
    series_window = Window.partitionBy(*keys).orderBy("ts")
    is_first_of_day = F.col("previous_ts").isNull()
    first_rows_df = (
        lagged_df.filter(is_first_of_day | F.col("closes_day"))
        .withColumn(
            "_before",
            F.lag(F.struct("ts", F.col(value).alias("value"))).over(series_window),
        )
        .filter(is_first_of_day & F.col("_before").isNotNull())
        .withColumns(
            {
                "previous_ts": F.col("_before.ts"),
                "previous_value": F.col("_before.value"),
            }
        )
        .drop("_before")
    )
    return (
        lagged_df.filter(~is_first_of_day)
        .unionByName(first_rows_df)
        .drop("date", "closes_day")
    )


def compute_hourly_spans(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``start_ts``, ``end_ts`` and sample count for each series and clock hour ``ts``.

    A gap of an hour or more cannot fall inside a span, so these aggregates are enough to detect all such gaps.
    """
    return (
        df.withColumn("_time", F.col("ts"))
        .groupBy(*keys, period_start())
        .agg(
            F.min("_time").alias("start_ts"),
            F.max("_time").alias("end_ts"),
            F.count("*").alias("samples"),
        )
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    agg_exprs: Sequence[Column],
    merge_condition: Callable[[WindowSpec], Column] = lambda _: F.lit(True),
) -> DataFrame:
    """Merge each key's disjoint spans (``start_ts`` to ``end_ts``) that are at most ``max_gap`` apart.

    ``agg_exprs`` aggregate the merged spans. ``merge_condition`` adds a predicate on a span and its predecessor.
    """
    window = Window.partitionBy(*keys).orderBy("start_ts")
    extends_previous = (
        F.col("start_ts") - F.lag("end_ts").over(window) <= F.lit(max_gap)
    ) & merge_condition(window)
    return (
        spans.withColumn("_starts", F.when(extends_previous, 0).otherwise(1))
        .withColumn(
            "_span",
            F.sum("_starts").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*keys, "_span")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            *agg_exprs,
        )
        .drop("_span")
    )


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    state: Column,
    max_gap: timedelta,
    wanted: Column,
    at_most: int = 0,
) -> DataFrame:
    """Find maximal runs of consecutive rows that share a ``state`` and are at most ``max_gap`` apart.

    Each run has ``state``, ``start_ts``, ``end_ts``, ``instants`` (row count), and the ``power_sum`` and ``peak_w``
    of ``active_power``. Only runs matching the ``wanted`` predicate are returned. The others are dropped once
    they are known to be complete, which is before the second shuffle for all but each day's first and last run.
    ``at_most`` is an upper bound on the input row count, used to keep partition sizes stable as the input grows.
    """

    def has_same_state(window: WindowSpec) -> Column:
        return F.col("state") == F.lag("state").over(window)

    agg_exprs = [
        F.min("state").alias("state"),
        F.sum("instants").alias("instants"),
        F.sum("power_sum").alias("power_sum"),
        F.max("peak_w").alias("peak_w"),
    ]
    day_window = Window.partitionBy(*keys, "_date").orderBy("start_ts")
    boundary_flags = {
        "_opens_day": F.lag("start_ts").over(day_window).isNull(),
        "_closes_day": F.lead("start_ts").over(day_window).isNull(),
    }
    point_spans_df = df.select(
        *keys,
        F.to_date("ts").alias("_date"),
        state.alias("state"),
        F.col("ts").alias("start_ts"),
        F.col("ts").alias("end_ts"),
        F.lit(1).alias("instants"),
        F.col("active_power").alias("power_sum"),
        F.col("active_power").alias("peak_w"),
    )
    point_spans_df = repartition_by_key(
        point_spans_df, at_most // _INSTANTS_PER_TASK + 1, *keys, "_date"
    ).withColumns(boundary_flags)
    daily_agg_exprs = [
        *agg_exprs,
        *(F.bool_or(flag).alias(flag) for flag in boundary_flags),
    ]
    daily_runs_df = merge_spans(
        point_spans_df, [*keys, "_date"], max_gap, daily_agg_exprs, has_same_state
    )

    # Set _date to null for runs at day boundaries so they share one group per series. Other runs stay grouped by day.
    is_day_boundary = F.col("_opens_day") | F.col("_closes_day")
    candidate_runs_df = daily_runs_df.filter(is_day_boundary | wanted).withColumn(
        "_date", F.when(~is_day_boundary, F.col("_date"))
    )
    runs_df = merge_spans(
        candidate_runs_df,
        [*keys, "_date"],
        max_gap,
        agg_exprs,
        lambda window: F.col("_opens_day") & has_same_state(window),
    )
    return runs_df.filter(wanted).drop("_date")
