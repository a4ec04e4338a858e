"""Per-house load profiles: hourly baseline load for weekdays and weekends, and heating sensitivity.

All houses are fitted together using grouped aggregations. The fit uses medians to be robust to outliers.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from wattloom.analytics.load_patterns import heating_degrees
from wattloom.functions.columns import clip
from wattloom.functions.times import (
    HOURS_PER_DAY,
    add_hours,
    is_weekend,
    timestamp_ntz_lit,
)
from wattloom.schemas import DOUBLE, INT, LONG, TEXT, struct
from wattloom.sources.parquet_files import read_parquet, save_parquet

# Slots 0 to 23 are weekday hours, and 24 to 47 are weekend hours.
NUM_SLOTS = 2 * HOURS_PER_DAY

PROFILE_SCHEMA = struct(
    house=TEXT,
    known_hours=LONG,
    level_w=DOUBLE,
    slot_w=MapType(INT, DOUBLE),
    slot_cold=MapType(INT, DOUBLE),
    watts_per_degree=DOUBLE,
)

# Smoothing weight of a related slot's median, in days of observations. Stabilizes short histories.
_RELATED_SLOT_WEIGHT = 0.75

# Shrinkage term: the sum of squared heating-degree deviations at which the estimated sensitivity is halved.
_RESPONSE_DAMPING = 20_000.0


def finite_load() -> Column:
    """Return ``ap_total`` if it is finite, otherwise null."""
    return F.when(F.abs("ap_total") < float("inf"), F.col("ap_total"))


def slot(ts: Column) -> Column:
    """Return the profile slot for a timestamp."""
    return F.hour(ts) + HOURS_PER_DAY * is_weekend(ts).cast("int")


def typical_load(time_slot: Column) -> Column:
    """Look up a slot's baseline load, falling back to the house's ``level_w``. Requires the profile columns."""
    return F.coalesce(F.try_element_at("slot_w", time_slot), "level_w")


def fit_profiles(hourly_df: DataFrame) -> DataFrame:
    """Fit a profile from ``ap_total`` and ``temp_int`` for each house with load data."""
    slot_stats = _smooth_slot_medians(
        _compute_slot_statistics(hourly_df).repartition("house")
    )
    return slot_stats.groupBy("house").agg(
        F.sum("days").alias("known_hours"),
        F.avg("usual_w").alias("level_w"),
        F.map_from_entries(F.collect_list(F.struct("slot", "usual_w"))).alias("slot_w"),
        F.map_from_entries(F.collect_list(F.struct("slot", "cold"))).alias("slot_cold"),
        (F.sum("covariation") / (F.sum("variation") + _RESPONSE_DAMPING)).alias(
            "watts_per_degree"
        ),
    )


def save_profiles(hourly_df: DataFrame, path: str) -> DataFrame:
    """Fit the profiles and save them in the model directory."""
    return save_parquet(fit_profiles(hourly_df), f"{path}/profiles.parquet")


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Read the profiles from the model directory."""
    return read_parquet(spark, PROFILE_SCHEMA, f"{path}/profiles.parquet")


def predict_hours(
    profiles: DataFrame, start: date | datetime, num_hours: int
) -> DataFrame:
    """Return each house's ``predicted`` load for ``num_hours`` from ``start``, using only calendar features."""
    steps = profiles.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.lit(num_hours - 1)))
    )
    time_grid = steps.withColumn(
        "ts", add_hours(timestamp_ntz_lit(start), F.col("step"))
    )
    return time_grid.select(
        "house", "ts", typical_load(slot(F.col("ts"))).alias("predicted")
    )


def _compute_slot_statistics(hourly_df: DataFrame) -> DataFrame:
    """Compute median load and heating-degree statistics per house and slot (at most one reading per day each)."""
    median = F.col("median_w")
    residual = clip(F.col("load") - median, F.abs(median) / 2)
    return (
        hourly_df.select(
            "house",
            slot(F.col("ts")).alias("slot"),
            finite_load().alias("load"),
            heating_degrees(F.col("temp_int")).alias("cold"),
        )
        .dropna(subset="load")
        .withColumn(
            "median_w", F.median("load").over(Window.partitionBy("house", "slot"))
        )
        .groupBy("house", "slot", "median_w")
        .agg(
            F.count("*").alias("days"),
            (F.covar_pop("cold", residual) * F.count("cold")).alias("covariation"),
            (F.var_pop("cold") * F.count("cold")).alias("variation"),
            F.avg("cold").alias("cold"),
        )
    )


def _smooth_slot_medians(slot_stats: DataFrame) -> DataFrame:
    """Compute ``usual_w`` by smoothing each median with adjacent hours and the same hour of the other day type."""
    source = F.col("source")
    hour = F.col("source") % HOURS_PER_DAY
    adjacent_slots = (
        source - hour + F.pmod(hour + offset, HOURS_PER_DAY) for offset in (-1, 1)
    )
    other_day_type_slot = (source + HOURS_PER_DAY) % NUM_SLOTS
    is_source_slot = F.col("slot") == source
    weight = F.when(is_source_slot, F.col("days")).otherwise(_RELATED_SLOT_WEIGHT)
    return (
        slot_stats.withColumnRenamed("slot", "source")
        .withColumn(
            "slot", F.explode(F.array(source, *adjacent_slots, other_day_type_slot))
        )
        .groupBy("house", "slot")
        .agg(
            (F.sum(weight * F.col("median_w")) / F.sum(weight)).alias("usual_w"),
            *(
                F.max(F.when(is_source_slot, F.col(c))).alias(c)
                for c in ("days", "cold", "covariation", "variation")
            ),
        )
    )
