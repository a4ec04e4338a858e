"""Hourly load profiles, anomalies and weather sensitivity per house.

Exact quantiles are computed per house and hour of day, so each group holds at most one value per day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.times import is_weekend
from wattloom.schemas import ACTIVE_COLUMNS, WEATHER_MEASURES

# Outdoor temperature below which a house is assumed to need heating.
HEATING_BASE_F = 65.0


def heating_degrees(temperature: Column) -> Column:
    """Return the degrees below the heating base temperature: 0 above the base, and null for null input."""
    return F.when(temperature > HEATING_BASE_F, 0.0).otherwise(
        HEATING_BASE_F - temperature
    )


def compute_load_profiles(hourly_df: DataFrame) -> DataFrame:
    """Compute each house's mean load and quantiles by hour of day, separately for weekdays and weekends."""
    day_type = F.when(is_weekend(F.col("ts")), "weekend").otherwise("weekday")
    quantiles = F.percentile("ap_total", [0.1, 0.5, 0.9])
    return (
        hourly_df.dropna(subset="ap_total")
        .groupBy("house", day_type.alias("day_type"), F.hour("ts").alias("hour"))
        .agg(
            F.count("*").alias("days"),
            F.avg("ap_total").alias("mean_w"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(["p10_w", "median_w", "p90_w"])
            ),
        )
    )


def detect_load_anomalies(
    hourly_df: DataFrame, min_score: float = 6.0, min_days: int = 7
) -> DataFrame:
    """Find loads more than ``min_score`` median absolute deviations from the house's median for that hour of day."""
    house_hour_window = Window.partitionBy("house", "hour")
    deviation = F.col("ap_total") - F.col("usual_w")
    return (
        hourly_df.dropna(subset="ap_total")
        .withColumn("hour", F.hour("ts"))
        .withColumns(
            {
                "usual_w": F.median("ap_total").over(house_hour_window),
                "days": F.count("*").over(house_hour_window),
            }
        )
        .withColumn("spread_w", F.median(F.abs(deviation)).over(house_hour_window))
        .withColumn("score", F.try_divide(deviation, "spread_w"))
        .filter((F.col("days") >= min_days) & (F.abs("score") > min_score))
        .select("house", "ts", "ap_total", "usual_w", "spread_w", "score")
    )


def compute_weather_correlation(hourly_df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each channel and weather measure per house, using hours with both values."""
    measures = [F.col(name).cast("double").alias(name) for name in WEATHER_MEASURES]
    return (
        hourly_df.unpivot(
            ["house", *WEATHER_MEASURES], list(ACTIVE_COLUMNS), "power_column", "power"
        )
        .dropna(subset="power")
        .unpivot(["house", "power_column", "power"], measures, "measure", "value")
        .dropna(subset="value")
        .groupBy("house", "power_column", "measure")
        .agg(
            F.count("*").alias("pairs"),
            _safe_corr("power", "value").alias("correlation"),
        )
    )


def fit_temperature_response(hourly_df: DataFrame) -> DataFrame:
    """Fit a least-squares linear regression of load on heating degrees for each house."""
    slope = F.when(
        _is_non_constant("cold"),
        F.try_divide(F.covar_pop("cold", "ap_total"), F.var_pop("cold")),
    )
    return (
        hourly_df.dropna(subset=["ap_total", "temp_int"])
        .withColumn("cold", heating_degrees(F.col("temp_int")))
        .groupBy("house")
        .agg(
            F.count("*").alias("known_hours"),
            (F.avg("ap_total") - slope * F.avg("cold")).alias("base_w"),
            slope.alias("watts_per_degree"),
            (_safe_corr("cold", "ap_total") ** 2).alias("r2"),
        )
    )


def _is_non_constant(column: str) -> Column:
    """Check for variation using min and max, since rounding error can give a constant column nonzero variance."""
    return F.min(column) < F.max(column)


def _safe_corr(x: str, y: str) -> Column:
    """Return the Pearson correlation clamped to [-1, 1], or null if either column is constant."""
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        _is_non_constant(x) & _is_non_constant(y),
        correlation / F.greatest(F.abs(correlation), F.lit(1.0)),
    )
