"""Energy and demand metrics computed from raw readings and hourly data."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.channels import ON_THRESHOLD_W, TOTAL
from wattloom.functions.times import (
    EPOCH,
    HOUR,
    MILLISECOND,
    add_hours,
    millis_between,
    month_key,
    timestamp_ntz_lit,
)
from wattloom.operators.readings import (
    SERIES_KEYS,
    filter_whole_house,
    drop_missing_power,
)
from wattloom.operators.resample import period_start
from wattloom.operators.tables import top_n_per_key
from wattloom.operators.weather_joins import inner_join_station, with_station

_HOUR_MS = HOUR // MILLISECOND


def kwh(hourly_watts: Column | str) -> Column:
    """Return an aggregate expression that sums hourly mean power in watts into kWh."""
    return F.sum(hourly_watts) / 1000


def daily_energy(readings: DataFrame, threshold: float = ON_THRESHOLD_W) -> DataFrame:
    """Compute each channel's daily energy from its hourly means, and count the hours with data."""
    hourly_means = (
        drop_missing_power(readings)
        .groupBy(*SERIES_KEYS, period_start())
        .agg(F.avg("active_power").alias("power"))
    )
    on_hours = F.count_if(F.col("power") > threshold).cast("int")
    return hourly_means.groupBy(*SERIES_KEYS, F.to_date("ts").alias("date")).agg(
        F.count("*").cast("int").alias("known_hours"),
        kwh("power").alias("kwh"),
        F.max("power").alias("peak_w"),
        F.when(F.col("appliance") != TOTAL.appliance, on_hours).alias("on_hours"),
    )


def time_weighted_energy(
    readings: DataFrame, max_hold: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Compute time-weighted hourly energy, so that sampling bursts and duplicates add no bias.

    Each reading is carried forward until the next one, for at most ``max_hold``. The last reading of a series
    has zero duration. Readings are sorted only within their clock hour; the duration of each hour's last
    reading is then computed from the hourly aggregates.
    """
    max_hold_ms = F.lit(max_hold // MILLISECOND)
    hour = F.col("hour")
    last_ms = F.col("last_ms")
    next_first_ms = F.col("next_first_ms")
    hold_end_ms = F.least(F.coalesce(next_first_ms, last_ms), last_ms + max_hold_ms)
    target_hour = F.col("reached_hour")
    overlap_ms = F.least(hold_end_ms, (target_hour + 1) * _HOUR_MS) - F.greatest(
        last_ms, target_hour * _HOUR_MS
    )

    def zero_outside_source_hour(column: str) -> Column:
        return F.zeroifnull(F.when(target_hour == hour, F.col(column)))

    return (
        _integrate_within_hours(readings, max_hold_ms)
        .withColumn(
            "next_first_ms",
            F.lead("first_ms").over(Window.partitionBy(*SERIES_KEYS).orderBy(hour)),
        )
        .withColumn(
            "reached_hour", F.explode(F.sequence(hour, F.floor(hold_end_ms / _HOUR_MS)))
        )
        .groupBy(
            *SERIES_KEYS, add_hours(timestamp_ntz_lit(EPOCH), target_hour).alias("ts")
        )
        .agg(
            F.sum(zero_outside_source_hour("held_ms") + overlap_ms).alias("covered_ms"),
            (
                F.sum(
                    zero_outside_source_hour("watt_ms")
                    + F.col("last_power") * overlap_ms
                )
                / _HOUR_MS
            ).alias("watt_hours"),
        )
        .filter("covered_ms > 0")
    )


def compute_peak_demand(readings: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` 15-minute intervals by mean demand per house and month, earliest first on ties."""
    interval_demand = (
        drop_missing_power(filter_whole_house(readings))
        .groupBy("house", period_start("15 minutes"))
        .agg(F.avg("active_power").alias("demand_w"), F.count("*").alias("readings"))
        .withColumn("month", month_key(F.col("ts")))
    )
    ranked = top_n_per_key(
        interval_demand,
        ["house", "month"],
        [F.desc("demand_w"), "ts"],
        top_n,
        "peak_rank",
    )
    return ranked.select("house", "month", "peak_rank", "ts", "demand_w", "readings")


def power_factor(readings: DataFrame, threshold: float = ON_THRESHOLD_W) -> DataFrame:
    """Compute each channel's daily ratio of active to apparent power while it is on."""
    active = F.col("active_power")
    reactive = F.col("reactive_power")
    return (
        readings.filter((active > threshold) & reactive.isNotNull())
        .groupBy(*SERIES_KEYS, F.to_date("ts").alias("date"))
        .agg(
            F.count("*").alias("readings"),
            F.try_divide(F.sum(active), F.sum(F.hypot(active, reactive))).alias(
                "power_factor"
            ),
            F.avg((reactive < 0).cast("int")).alias("leading_share"),
        )
    )


def compute_energy_rollup(hourly_df: DataFrame, houses: DataFrame) -> DataFrame:
    """Roll up monthly consumption per house into station-month subtotals, month subtotals and a grand total."""
    monthly_energy = (
        hourly_df.dropna(subset="ap_total")
        .groupBy("house", month_key(F.col("ts")).alias("month"))
        .agg(F.count("*").alias("known_hours"), F.sum("ap_total").alias("watt_hours"))
    )
    level = F.get(
        F.lit(["house", "station", "month", "all"]), F.bit_count(F.grouping_id())
    )
    return (
        with_station(monthly_energy, houses)
        .rollup("month", "station", "house")
        .agg(
            level.alias("level"),
            F.count_distinct("house").alias("house_count"),
            F.sum("known_hours").alias("known_hours"),
            kwh("watt_hours").alias("kwh"),
        )
        .select(
            "level", "station", "house", "month", "house_count", "known_hours", "kwh"
        )
    )


def compute_station_peak_load(hourly_df: DataFrame, houses: DataFrame) -> DataFrame:
    """Compute each station's daily coincident peak load and its ratio to the sum of individual house peaks."""
    group_keys = ["station", "date"]
    loads = inner_join_station(hourly_df.dropna(subset="ap_total"), houses).withColumn(
        "date", F.to_date("ts")
    )
    hour_and_house_stats = loads.groupingSets(
        [[*group_keys, "ts"], [*group_keys, "house"]], *group_keys, "ts", "house"
    ).agg(
        F.sum("ap_total").alias("peak_w"),
        F.count("*").alias("houses_at_peak"),
        F.max("ap_total").alias("own_peak"),
    )
    is_hourly_row = F.col("ts").isNotNull()
    peak_candidate = F.struct(
        (-F.col("peak_w")).alias("order"),
        F.col("ts").alias("peak_ts"),
        "peak_w",
        "houses_at_peak",
    )
    daily_stats = hour_and_house_stats.groupBy(*group_keys).agg(
        F.min(F.when(is_hourly_row, peak_candidate)).alias("peak"),
        F.sum(F.when(~is_hourly_row, F.col("own_peak"))).alias("own_peaks_w"),
    )
    peaks = daily_stats.select(*group_keys, "peak.*", "own_peaks_w").drop("order")
    return peaks.withColumn("coincidence", F.try_divide("peak_w", "own_peaks_w"))


def _integrate_within_hours(readings: DataFrame, max_hold_ms: Column) -> DataFrame:
    """Integrate power per series and hour, excluding each hour's last reading. Times are relative to the Unix epoch."""
    epoch_ms, power = F.col("ms"), F.col("power")
    next_ms = F.lead(epoch_ms).over(
        Window.partitionBy(*SERIES_KEYS, "hour").orderBy(epoch_ms)
    )
    return (
        drop_missing_power(readings)
        .groupBy(
            *SERIES_KEYS,
            millis_between(timestamp_ntz_lit(EPOCH), F.col("ts")).alias("ms")
        )
        .agg(F.avg("active_power").alias("power"))
        .withColumn("hour", F.floor(epoch_ms / _HOUR_MS))
        .withColumn(
            "held_ms", F.least(F.coalesce(next_ms, epoch_ms) - epoch_ms, max_hold_ms)
        )
        .groupBy(*SERIES_KEYS, "hour")
        .agg(
            F.sum("held_ms").alias("held_ms"),
            F.sum(power * F.col("held_ms")).alias("watt_ms"),
            F.min(epoch_ms).alias("first_ms"),
            F.max(epoch_ms).alias("last_ms"),
            F.max_by(power, epoch_ms).alias("last_power"),
        )
    )
