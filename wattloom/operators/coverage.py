"""Weather data quality checks for days and hours with missing observations, and for malformed cells.

Observations are pre-aggregated by station and minute, so later steps see at most 1,440 rows per station-day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.times import (
    HOURS_PER_DAY,
    add_hours,
    hour_start,
    start_of_day,
    millis_between,
)
from wattloom.operators.grids import replicate_rows
from wattloom.operators.pages import page_version
from wattloom.operators.tables import first_row_per_key
from wattloom.operators.weather import STATION_HOUR_KEYS
from wattloom.schemas import RAW_CELLS

SHORT, EXACT, OVER = "short", "exact", "over"

_MEASURE_COLUMNS = [
    "temperature",
    "dew_point",
    "humidity",
    "wind_speed",
    "wind_gust",
    "pressure",
]


def day_class(count: Column) -> Column:
    """Classify a day by its observation count, regardless of which hours are covered."""
    return (
        F.when(count < HOURS_PER_DAY, SHORT)
        .when(count > HOURS_PER_DAY, OVER)
        .otherwise(EXACT)
    )


def count_per_timestamp(observations: DataFrame) -> DataFrame:
    """Count ``observations`` per station and timestamp."""
    # Filter explicitly: a join would add this filter to only one side, preventing both from sharing a scan.
    return (
        observations.filter("station IS NOT NULL")
        .groupBy("station", "ts")
        .agg(F.count("*").alias("observations"))
    )


def count_per_day(observations: DataFrame) -> DataFrame:
    """Return one row per station and observed day, with its day class and coverage statistics."""
    count = F.sum("observations")
    return (
        count_per_timestamp(observations)
        .groupBy("station", F.to_date("ts").alias("date"))
        .agg(
            count.alias("observations"),
            day_class(count).alias("day_class"),
            F.bit_count(_hour_bits()).alias("hours_covered"),
            F.sum(
                F.when(F.minute("ts") != 0, F.col("observations")).otherwise(0)
            ).alias("off_hour"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def count_per_hour(observations: DataFrame) -> DataFrame:
    """Return hourly counts for ``OVER`` days, with the observation that cleaning retains for each hour."""
    hourly = observations.groupBy(*STATION_HOUR_KEYS).agg(
        F.count("*").alias("observations"),
        F.bool_or(F.col("minute") == 0).alias("on_the_hour"),
        F.min("seq").alias("kept_seq"),
        F.min_by("ts", "seq").alias("kept_ts"),
    )
    daily_count = F.sum("observations").over(Window.partitionBy("station", "date"))
    return (
        hourly.withColumn("_over", day_class(daily_count) == OVER)
        .filter("_over")
        .drop("_over")
    )


def filter_by_day_class(observations: DataFrame, *classes: str) -> DataFrame:
    """Filter observations to days in the given classes and add ``day_class``."""
    days = count_per_day(observations).filter(F.col("day_class").isin(*classes))
    return observations.join(
        days.select("station", "date", "day_class"), ["station", "date"]
    )


def expected_slots(observations: DataFrame) -> DataFrame:
    """Generate 24 hourly slots per observed day, starting at its first observation. Slots may cross midnight."""
    slots = count_per_day(observations).withColumn("_step", F.explode(_hours_of_day()))
    return slots.select(
        "station",
        "date",
        add_hours(F.col("first_ts"), F.col("_step")).alias("ts"),
        "day_class",
    )


def reconcile_grid(observations: DataFrame) -> DataFrame:
    """Label each timestamp as expected only (``left_only``), observed only (``right_only``) or ``both``."""
    slots = (
        expected_slots(observations)
        .select("station", "ts", F.lit(True).alias("_expected"))
        .distinct()
    )
    count = F.col("observations")
    side = (
        F.when(count.isNull(), "left_only")
        .when(F.col("_expected"), "both")
        .otherwise("right_only")
    )
    return slots.join(
        count_per_timestamp(observations), ["station", "ts"], "full"
    ).select(
        "station",
        "ts",
        side.alias("side"),
        F.coalesce(count, F.lit(0)).alias("observations"),
    )


def gap_report(observations: DataFrame) -> DataFrame:
    """Return expected slots of ``SHORT`` and ``OVER`` days with no matching observation on a day of the same class.

    Slots are matched by minute for ``SHORT`` days and by hour for ``OVER`` days.
    """
    join_keys = ["station", "day_class", "_slot"]
    slot = F.when(F.col("day_class") == OVER, hour_start(F.col("ts"))).otherwise(
        F.col("ts")
    )
    needs_audit = F.col("day_class") != EXACT
    daily_count = F.sum("observations").over(
        Window.partitionBy("station", F.to_date("ts"))
    )
    observed = (
        count_per_timestamp(observations)
        .withColumn("day_class", day_class(daily_count))
        .filter(needs_audit)
    )
    expected = expected_slots(observations).filter(needs_audit)
    gaps = expected.withColumn("_slot", slot).join(
        observed.withColumn("_slot", slot), join_keys, "left_anti"
    )
    return gaps.select(*expected.columns)


def daily_coverage(observations: DataFrame) -> DataFrame:
    """Return the ``observations`` count and ``hour_bits``, a bitmask of covered hours, per station and day."""
    return observations.groupBy("station", "date").agg(
        F.count("*").alias("observations"), _hour_bits().alias("hour_bits")
    )


def uncovered_hours(hour_bits: Column) -> Column:
    """Return the hours of the day whose bit is unset, in ascending order."""
    return F.filter(_hours_of_day(), lambda hour: F.bit_get(hour_bits, hour) == 0)


def find_calendar_gaps(observations: DataFrame) -> DataFrame:
    """Return every clock hour with no observation, from each station's first observed date through its last."""
    days_to_next = F.datediff(
        F.lead("date").over(Window.partitionBy("station").orderBy("date")), "date"
    )
    is_observed = F.col("_step") == 0
    gaps = replicate_rows(daily_coverage(observations), days_to_next, "_step").select(
        "station",
        start_of_day(F.date_add("date", F.col("_step"))).alias("_midnight"),
        F.when(is_observed, F.col("observations"))
        .otherwise(0)
        .alias("day_observations"),
        F.explode(
            uncovered_hours(F.when(is_observed, F.col("hour_bits")).otherwise(0))
        ).alias("_hour"),
    )
    return gaps.select(
        "station",
        add_hours(F.col("_midnight"), F.col("_hour")).alias("ts"),
        "day_observations",
    )


def backfill_gaps(gaps: DataFrame, fetched: DataFrame) -> DataFrame:
    """Fill each gap with the nearest fetched observation in the same clock hour, or nulls if there is none.

    ``fetched`` contains timestamped page observations. Ties are broken by latest page, then by earliest row.
    """
    hour = hour_start(F.col("ts")).alias("_hour")
    gap_keys = gaps.select("station", "ts", hour).distinct()
    candidates = fetched.select(
        "station",
        hour,
        "fetched_at",
        "page_id",
        "seq",
        F.col("ts").alias("observed_at"),
        *RAW_CELLS
    )
    distance = F.abs(millis_between(F.col("ts"), F.col("observed_at")))
    tiebreakers = [page_version().desc(), "seq"]
    per_minute = first_row_per_key(candidates, ["station", "observed_at"], tiebreakers)
    nearest = first_row_per_key(
        gap_keys.join(per_minute, ["station", "_hour"], "left"),
        ["station", "ts"],
        [distance, *tiebreakers],
    )
    return nearest.select("station", "ts", "page_id", "seq", "observed_at", *RAW_CELLS)


def audit_cells(raw: DataFrame) -> DataFrame:
    """Count raw cells per station and measure that are missing or would be misparsed by concatenating digits."""
    cell = F.col("cell")
    is_missing = cell.isNull() | cell.isin("", "N/A")
    return (
        raw.unpivot("station", _MEASURE_COLUMNS, "measure", "cell")
        .groupBy("station", "measure")
        .agg(
            F.count("*").alias("cells"),
            F.count_if(is_missing).alias("missing"),
            F.count_if(~is_missing & ~cell.rlike("[0-9]")).alias("no_number"),
            F.count_if(cell.rlike("^[^0-9]*-[0-9]")).alias("negative"),
            F.count_if(cell.rlike("[0-9][^0-9]+[0-9]")).alias("split_digits"),
        )
    )


def _hours_of_day() -> Column:
    return F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))


def _hour_bits() -> Column:
    """Aggregate observed hours of the day into a bitmask, allowing a distinct count without a second shuffle."""
    return F.expr("bit_or(shiftleft(1, hour(ts)))")
