"""Queries that train and evaluate consumption models."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattloom.forecasting import appliance_states
from wattloom.forecasting.baselines import score_baselines
from wattloom.forecasting.load_model import (
    DAY_AHEAD_FEATURES,
    INPUT_COLUMNS,
    NEXT_HOUR_FEATURES,
)
from wattloom.operators.features import lag_features
from wattloom.plans import forecasts as jobs
from wattloom.queries.gaps import HIDDEN_DAYS
from wattloom.schemas import ACTIVE_COLUMNS, WEATHER_MEASURES
from wattloom.sources.tables import DataFolder
from wattloom.storage.workspace import make_unique_path

# Default train/test split dates for the archive and the raw samples. Models train on rows before these dates.
SPLIT = date(2024, 3, 4)
RAW_SPLIT = date(2024, 4, 4)
BACKTEST_ORIGINS = (date(2024, 2, 19), date(2024, 2, 26), SPLIT)


def forecast_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag and rolling consumption features available for forecasting each hour."""
    return lag_features(DataFolder(spark, data_dir).hours("ap_total"))


def forecast_baselines(
    spark: SparkSession, data_dir: str, split: date = SPLIT
) -> DataFrame:
    """Compute per-house error metrics for four naive baseline forecasts."""
    return score_baselines(DataFolder(spark, data_dir).hours("ap_total"), split)


def forecast_day_ahead(
    spark: SparkSession, data_dir: str, split: date = SPLIT
) -> DataFrame:
    """Forecast hourly consumption from previous days' history, calendar features and weather."""
    return jobs.forecast(
        _load_history(spark, data_dir),
        DAY_AHEAD_FEATURES,
        split,
        make_unique_path(spark, "forecast"),
    )


def forecast_next_hour(
    spark: SparkSession, data_dir: str, split: date = SPLIT
) -> DataFrame:
    """Forecast each hour's consumption from the preceding hours."""
    return jobs.forecast(
        _load_history(spark, data_dir),
        NEXT_HOUR_FEATURES,
        split,
        make_unique_path(spark, "forecast"),
    )


def forecast_week_per_house(
    spark: SparkSession, data_dir: str, split: date = SPLIT
) -> DataFrame:
    """Forecast hourly consumption for the next week using one model per house."""
    return jobs.forecast_week(
        _load_history(spark, data_dir), split, make_unique_path(spark, "forecast")
    )


def forecast_intervals(
    spark: SparkSession, data_dir: str, split: date = SPLIT
) -> DataFrame:
    """Return the day-ahead forecast with a prediction interval from the 10th to the 90th percentile."""
    return jobs.forecast_with_intervals(
        _load_history(spark, data_dir), split, make_unique_path(spark, "forecast")
    )


def forecast_rolling_backtest(
    spark: SparkSession, data_dir: str, origins: Sequence[date] = BACKTEST_ORIGINS
) -> DataFrame:
    """Backtest the day-ahead forecast, retraining at each weekly origin on past data only."""
    return jobs.rolling_backtest(
        _load_history(spark, data_dir), origins, make_unique_path(spark, "backtest")
    )


def forecast_from_raw(
    spark: SparkSession, data_dir: str, split: date = RAW_SPLIT
) -> DataFrame:
    """Build features from raw samples and weather, train a model and return day-ahead predictions."""
    return jobs.forecast_from_raw(
        DataFolder(spark, data_dir), make_unique_path(spark, "forecast"), split
    )


def forecast_drivers(
    spark: SparkSession, data_dir: str, split: date = SPLIT
) -> DataFrame:
    """Rank weather, calendar, appliance and history features by their importance to the forecast."""
    hourly_df = DataFolder(spark, data_dir).hours(*ACTIVE_COLUMNS, *WEATHER_MEASURES)
    return jobs.rank_forecast_features(
        hourly_df, split, make_unique_path(spark, "forecast")
    )


def predict_appliance_on(
    spark: SparkSession, data_dir: str, split: date = SPLIT
) -> DataFrame:
    """Predict the probability that each appliance is on using only the whole-house meter."""
    hourly_df = DataFolder(spark, data_dir).hours(*appliance_states.INPUT_COLUMNS)
    return jobs.detect_appliances(
        hourly_df, split, make_unique_path(spark, "appliances")
    )


def fill_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing consumption with a trained model, holding out days for evaluation."""
    return jobs.fill_with_model(
        _load_history(spark, data_dir), make_unique_path(spark, "fill"), HIDDEN_DAYS
    )


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).hours(*INPUT_COLUMNS)
