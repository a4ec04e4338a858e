"""Learn per-appliance on/off thresholds by iteratively taking the midpoint of the on and off means.

The readings are scanned once to build a histogram of distinct power levels. The levels are sorted and packed into
ranges of bounded size, so no task ever holds an entire high-cardinality series. Given the cumulative sums below and
above it, one range is enough to iterate for as long as the threshold stays inside. Another pass is needed only when
a threshold leaves its range, and that pass reads only the unfinished series.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.channels import ON_THRESHOLD_W
from wattloom.operators.readings import (
    SERIES_KEYS,
    exclude_whole_house,
    drop_missing_power,
)
from wattloom.operators.tables import union_by_name
from wattloom.storage.workspace import materialize

_SERIES_KEYS = list(SERIES_KEYS)
_RANGE_KEYS = [*SERIES_KEYS, "low"]
_STATE_SCHEMA = "struct<threshold_w: double, remaining: int, on_readings: long, on_w: double, off_w: double, done: boolean>"


def learn_on_thresholds(
    readings: DataFrame,
    initial_threshold: float = ON_THRESHOLD_W,
    max_iterations: int = 20,
    range_levels: int = 20_000,
) -> DataFrame:
    """Return each appliance's threshold after at most ``max_iterations``, with reading counts and on/off means.

    ``range_levels`` is the maximum number of power levels per row. It does not affect the result.
    """
    ranges = materialize(build_level_ranges(readings, range_levels), "power-levels")
    bounds = _add_range_context(ranges.drop("levels"))
    initial_state = F.struct(
        *map(F.lit, (initial_threshold, max_iterations, None, None, None, False))
    ).cast(_STATE_SCHEMA)
    pending = bounds.filter("is_first").select(
        *_SERIES_KEYS, initial_state.alias("state")
    )
    finished = []
    while True:
        current_ranges = pending.join(bounds, _SERIES_KEYS).filter(
            _is_in_range(F.col("state"))
        )
        next_state = F.aggregate(
            F.array_repeat(F.lit(0), max_iterations + 1), F.col("state"), _step
        ).alias("state")
        updated = current_ranges.join(
            ranges.select(*_RANGE_KEYS, "levels"), _RANGE_KEYS
        ).select(*_SERIES_KEYS, "readings", next_state)
        states = materialize(updated, "thresholds")
        finished.append(
            states.filter("state.done")
            .select(*_SERIES_KEYS, "readings", "state.*")
            .drop("remaining", "done")
        )
        pending = states.filter("NOT state.done").drop("readings")
        if pending.isEmpty():
            return union_by_name(*finished)
        ranges = materialize(
            ranges.join(
                bounds.join(pending, _SERIES_KEYS, "left_semi"),
                _RANGE_KEYS,
                "left_semi",
            ),
            "power-levels",
        )


def build_level_ranges(readings: DataFrame, range_levels: int) -> DataFrame:
    """Build each series' power histogram, packed into rows of consecutive ``levels`` with lower bound ``low``."""
    power = F.col("active_power")
    count = F.col("count")
    levels = (
        drop_missing_power(exclude_whole_house(readings))
        .groupBy(*_SERIES_KEYS, power)
        .count()
    )
    partitioned = levels.repartitionByRange(*_SERIES_KEYS, power).withColumn(
        "slice", F.spark_partition_id()
    )
    row_index = (
        F.row_number().over(Window.partitionBy(*_SERIES_KEYS, "slice").orderBy(power))
        - 1
    )
    return (
        partitioned.withColumn("part", F.floor(row_index / range_levels))
        .groupBy(*_SERIES_KEYS, "slice", "part")
        .agg(
            F.min(power).alias("low"),
            F.sum(count).alias("range_count"),
            F.sum(power * count).alias("range_sum"),
            F.collect_list(F.struct(power, count)).alias("levels"),
        )
        .drop("slice", "part")
    )


def _add_range_context(ranges: DataFrame) -> DataFrame:
    """Add each range's bounds and the cumulative reading count and power sum ``below`` and ``above`` it."""
    asc_window, desc_window = (
        Window.partitionBy(*_SERIES_KEYS).orderBy(order)
        for order in (F.asc("low"), F.desc("low"))
    )
    cumulative_sums = (
        F.coalesce(
            F.sum(f"range_{stat}").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias(f"{side}_{stat}")
        for side, window in (("below", asc_window), ("above", desc_window))
        for stat in ("count", "sum")
    )
    boundary_cols = F.lag("low").over(asc_window).isNull().alias("is_first"), F.lead(
        "low"
    ).over(asc_window).alias("next_low")
    return ranges.select("*", *cumulative_sums, *boundary_cols).selectExpr(
        "*", "below_count + range_count + above_count AS readings"
    )


def _is_in_range(state: Column) -> Column:
    threshold = state["threshold_w"]
    next_low = F.col("next_low")
    return (F.col("is_first") | (F.col("low") <= threshold)) & (
        next_low.isNull() | (threshold < next_low)
    )


def _side_count_and_mean(levels: Column, side: str) -> tuple[Column, Column]:
    """Return the reading count and mean power of ``levels`` combined with all ranges on the given ``side``."""
    count = F.aggregate(
        levels, F.col(f"{side}_count"), lambda acc, level: acc + level["count"]
    )
    total = F.aggregate(
        levels,
        F.col(f"{side}_sum"),
        lambda acc, level: acc + level["active_power"] * level["count"],
    )
    return count, F.try_divide(total, count)


def _step(state: Column, _: Column) -> Column:
    """Update the threshold to the midpoint of the on and off means, or leave it unchanged if either class is empty."""
    threshold = state["threshold_w"]
    remaining = state["remaining"]
    on_readings, on_w = _side_count_and_mean(
        F.filter("levels", lambda level: level["active_power"] > threshold), "above"
    )
    _, off_w = _side_count_and_mean(
        F.filter("levels", lambda level: level["active_power"] <= threshold), "below"
    )

    def update_state(stats: Column) -> Column:
        next_threshold = F.coalesce(
            F.when(remaining > 0, (stats["on_w"] + stats["off_w"]) / 2), threshold
        )
        fields = (
            next_threshold,
            remaining - 1,
            stats["on_readings"],
            stats["on_w"],
            stats["off_w"],
            next_threshold == threshold,
        )
        return F.struct(*fields).cast(_STATE_SCHEMA)

    class_stats = F.struct(
        on_readings.alias("on_readings"), on_w.alias("on_w"), off_w.alias("off_w")
    )
    return F.when(state["done"] | ~_is_in_range(state), state).otherwise(
        F.transform(F.array(class_stats), update_state)[0]
    )
