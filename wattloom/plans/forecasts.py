"""Forecasting jobs. Each trains on the rows before a split date and predicts the rows on or after it."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.channels import DEFAULT_TIME_ZONE
from wattloom.concurrency import run_concurrently
from wattloom.forecasting.appliance_states import (
    fit_appliance_model,
    predict_appliances,
)
from wattloom.forecasting.importance import CANDIDATE_FEATURES, rank_features
from wattloom.forecasting.intervals import add_prediction_intervals
from wattloom.forecasting.load_model import (
    BIDIRECTIONAL_FEATURES,
    DAY_AHEAD_FEATURES,
    INPUT_COLUMNS,
    LoadModel,
)
from wattloom.forecasting.profiles import predict_hours, save_profiles
from wattloom.functions.times import HOURS_PER_WEEK, timestamp_ntz_lit
from wattloom.operators.feature_table import CORRECTED, join_power_and_weather
from wattloom.operators.features import with_calendar
from wattloom.operators.missing import mask_days
from wattloom.operators.readings import to_readings
from wattloom.operators.tables import union_by_name
from wattloom.sources.parquet_files import save_parquet
from wattloom.sources.tables import DataFolder
from wattloom.storage.workspace import materialize

_PENALTIES = (0.01, 0.1)


def forecast(
    hours: DataFrame, features: Mapping[str, str], split_date: date, output: str
) -> DataFrame:
    """Fit and save a model with a forecast horizon's features, then reload it to predict from ``split_date`` on."""
    hours = materialize(hours, "forecast-hours")
    path = f"{output}/model"
    LoadModel.fit(_before(hours, split_date), features, path).save(path)
    return _select_with_actual(
        LoadModel.load(hours.sparkSession, path).predict(hours, split_date), "predicted"
    )


def forecast_week(hours: DataFrame, split_date: date, output: str) -> DataFrame:
    """Save one profile per house and predict all 168 hours starting at ``split_date``, observed or not."""
    predictions = predict_hours(
        save_profiles(_before(hours, split_date), f"{output}/model"),
        split_date,
        HOURS_PER_WEEK,
    )
    observed = _before(_since(hours, split_date), split_date + timedelta(weeks=1))
    return _select_with_actual(
        predictions.join(observed, ["house", "ts"], "left"), "predicted"
    )


def forecast_with_intervals(
    hours: DataFrame, split_date: date, output: str
) -> DataFrame:
    """Return the day-ahead forecast with a nominal 80% prediction interval."""
    training = _before(hours, split_date)
    model = LoadModel.fit(training, DAY_AHEAD_FEATURES, f"{output}/model")
    with_intervals = add_prediction_intervals(
        model.predict(hours, split_date), model.transform(training)
    )
    return _select_with_actual(with_intervals, "low", "predicted", "high")


def rolling_backtest(
    hours: DataFrame, origins: Sequence[date], output: str
) -> DataFrame:
    """Tune and refit the day-ahead model on the data before each origin, and predict the week starting there.

    The ``baseline`` is the load 24 hours earlier. The MAE of both methods is saved per origin.
    """
    hours = materialize(hours, "backtest-hours")

    def run_fold(origin: date) -> DataFrame:
        model = LoadModel.fit(
            _before(hours, origin),
            DAY_AHEAD_FEATURES,
            f"{output}/models/{origin}",
            _PENALTIES,
        )
        predictions = model.predict(_before(hours, origin + timedelta(weeks=1)), origin)
        return _select_with_actual(predictions, "predicted").withColumn(
            "origin", F.lit(origin)
        )

    fold_predictions = run_concurrently(
        hours.sparkSession, *(partial(run_fold, origin) for origin in origins)
    )
    baseline = hours.selectExpr(
        "house", "ts + INTERVAL 24 HOURS AS ts", "ap_total AS baseline"
    )
    rows = union_by_name(*fold_predictions).join(baseline, ["house", "ts"], "left")
    saved = save_parquet(
        rows.select("origin", "house", "ts", "actual", "baseline", "predicted"),
        f"{output}/predictions.parquet",
    )
    errors = (
        saved.dropna(subset=["actual", "baseline"])
        .groupBy("origin")
        .agg(
            F.count("*").alias("scored"),
            F.expr("avg(abs(predicted - actual)) AS model_mae"),
            F.expr("avg(abs(baseline - actual)) AS baseline_mae"),
        )
    )
    save_parquet(errors, f"{output}/errors.parquet")
    return saved


def forecast_from_raw(
    data: DataFolder, output: str, split_date: date, time_zone: str = DEFAULT_TIME_ZONE
) -> DataFrame:
    """Build and save a feature table, day-ahead model and predictions from raw samples and weather.

    Gaps are left unfilled, because filling would leak future power values into earlier hours.
    """
    weather = CORRECTED.clean_weather(data.table("weather_raw"))
    joined = join_power_and_weather(
        to_readings(data.samples(), time_zone), weather, data.table("houses"), CORRECTED
    )
    features = save_parquet(with_calendar(joined), f"{output}/features.parquet")
    hours = features.select("house", "ts", *INPUT_COLUMNS)
    return save_parquet(
        forecast(hours, DAY_AHEAD_FEATURES, split_date, output),
        f"{output}/predictions.parquet",
    )


def rank_forecast_features(
    hours: DataFrame, split_date: date, output: str
) -> DataFrame:
    """Fit the day-ahead model with all candidate features and rank them on the holdout rows."""
    model = LoadModel.fit(
        _before(hours, split_date), CANDIDATE_FEATURES, f"{output}/model"
    )
    return rank_features(model, hours, split_date)


def detect_appliances(hours: DataFrame, split_date: date, output: str) -> DataFrame:
    """Fit and save the appliance model, then apply the saved model to the holdout rows."""
    fit_appliance_model(_before(hours, split_date), f"{output}/model")
    return predict_appliances(_since(hours, split_date), f"{output}/model")


def fill_with_model(
    hours: DataFrame, output: str, holdout_days: Collection[int] = ()
) -> DataFrame:
    """Impute each missing hourly load with a model prediction, returned as ``filled_value``.

    The load on ``holdout_days`` of each month is withheld from the model and returned as ``actual``.
    """
    masked = mask_days(
        hours.withColumn("actual", F.col("ap_total")), ["ap_total"], holdout_days
    )
    filled = LoadModel.fit(
        masked.drop("actual"), BIDIRECTIONAL_FEATURES, f"{output}/model"
    ).transform(masked)
    return filled.filter("ap_total IS NULL").selectExpr(
        "house", "ts", "actual", "predicted AS filled_value"
    )


def _before(hours: DataFrame, cutoff: date) -> DataFrame:
    return hours.filter(F.col("ts") < timestamp_ntz_lit(cutoff))


def _since(hours: DataFrame, cutoff: date) -> DataFrame:
    return hours.filter(F.col("ts") >= timestamp_ntz_lit(cutoff))


def _select_with_actual(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.select("house", "ts", F.col("ap_total").alias("actual"), *columns)
