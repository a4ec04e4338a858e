"""Models are evaluated on held-out rows and must not leak data that is unavailable at prediction time."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, run_sql
from wattloom.forecasting.appliance_states import predict_appliances
from wattloom.forecasting.load_model import (
    DAY_AHEAD_FEATURES,
    INPUT_COLUMNS,
    NEXT_HOUR_FEATURES,
)
from wattloom.plans import forecasts as jobs
from wattloom.queries import forecasts, meters_sql
from wattloom.queries.common_sql import HOURS
from wattloom.queries.forecasts import BACKTEST_ORIGINS, SPLIT
from wattloom.queries.gaps import HIDDEN_DAYS
from wattloom.sources.tables import DataFolder

KEY_COLUMNS = ["house", "ts"]


@pytest.fixture(scope="module")
def archive(sample_dir) -> pd.DataFrame:
    return run_sql(f"FROM {HOURS}", sample_dir).to_pandas()


@pytest.fixture(scope="module")
def training(archive) -> pd.DataFrame:
    return archive[archive.ts < str(SPLIT)].dropna(subset="ap_total")


def local(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def compute_relative_mae(
    predictions: pd.DataFrame, column: str, baseline: pd.Series
) -> float:
    """Return the ratio of a column's MAE to the baseline's, over rows with non-null actual and baseline values."""
    assert np.isfinite(predictions[column]).all()
    mask = predictions.actual.notna() & baseline.notna()
    return (predictions[column] - predictions.actual)[mask].abs().mean() / (
        baseline - predictions.actual
    )[mask].abs().mean()


def get_lagged_load(
    predictions: pd.DataFrame, history: pd.DataFrame, lag_hours: int
) -> pd.Series:
    """Return the load `lag_hours` hours before each row."""
    return (
        predictions[KEY_COLUMNS]
        .merge(
            history.assign(ts=history.ts + pd.Timedelta(hours=lag_hours)),
            "left",
            KEY_COLUMNS,
        )
        .ap_total
    )


def overwrite_where(df: DataFrame, column: str, condition: str) -> DataFrame:
    return df.withColumn(column, F.expr(f"if({condition}, 77, {column})"))


@pytest.mark.parametrize(
    ("query", "lag"),
    [(forecasts.forecast_day_ahead, 24), (forecasts.forecast_next_hour, 1)],
)
def test_forecast_beats_persistence_baseline(
    spark, sample_dir, archive, training, query, lag
):
    predictions = local(query(spark, sample_dir))
    assert (
        len(predictions)
        == ((archive.ts >= str(SPLIT)) & archive.house.isin(training.house)).sum()
    )
    assert (
        compute_relative_mae(
            predictions, "predicted", get_lagged_load(predictions, archive, lag)
        )
        < 0.85
    )


def test_week_forecast_beats_per_house_mean(spark, sample_dir, training):
    predictions = local(forecasts.forecast_week_per_house(spark, sample_dir))
    assert predictions.groupby("house").ts.nunique().to_dict() == dict.fromkeys(
        training.house, 168
    )
    assert (
        compute_relative_mae(
            predictions,
            "predicted",
            predictions.house.map(training.groupby("house").ap_total.mean()),
        )
        < 0.7
    )


def test_prediction_intervals_are_narrow_with_about_80_percent_coverage(
    spark, sample_dir, training
):
    predictions = local(forecasts.forecast_intervals(spark, sample_dir))
    assert (
        (predictions.low <= predictions.predicted)
        & (predictions.predicted <= predictions.high)
    ).all()
    labeled = predictions.dropna(subset="actual")
    loads = training.groupby("house").ap_total
    assert 0.74 < labeled.actual.between(labeled.low, labeled.high).mean() < 0.86
    assert (labeled.high - labeled.low).mean() < 0.7 * labeled.house.map(
        loads.quantile(0.9) - loads.quantile(0.1)
    ).mean()


def test_backtest_beats_baseline_at_every_origin(spark, sample_dir, archive, tmp_path):
    hourly_df = DataFolder(spark, sample_dir).hours(*INPUT_COLUMNS)
    predictions = local(
        jobs.rolling_backtest(hourly_df, BACKTEST_ORIGINS, str(tmp_path))
    )
    assert predictions.baseline.equals(get_lagged_load(predictions, archive, 24))
    assert (
        (predictions.ts - pd.to_datetime(predictions.origin))
        .dt.days.between(0, 6)
        .all()
    )
    errors = local(spark.read.parquet(f"{tmp_path}/errors.parquet"))
    assert sorted(errors.origin) == list(BACKTEST_ORIGINS)
    assert (errors.model_mae < 0.85 * errors.baseline_mae).all()


def test_forecast_from_raw_samples_beats_previous_day_baseline(spark, large_dir):
    predictions = local(forecasts.forecast_from_raw(spark, large_dir))
    history = run_sql(meters_sql.ALIGN_CHANNELS, large_dir).to_pandas()
    assert predictions.actual.equals(get_lagged_load(predictions, history, 0))
    assert (
        compute_relative_mae(
            predictions, "predicted", get_lagged_load(predictions, history, 24)
        )
        < 0.85
    )


def test_model_imputation_beats_previous_day_baseline(spark, sample_dir, archive):
    imputed = local(forecasts.fill_learned(spark, sample_dir))
    assert (
        len(imputed)
        == (archive.ap_total.isna() | archive.ts.dt.day.isin(HIDDEN_DAYS)).sum()
    )
    assert (
        compute_relative_mae(
            imputed, "filled_value", get_lagged_load(imputed, archive, 24)
        )
        < 0.85
    )


def test_hour_of_day_has_highest_feature_importance(spark, sample_dir):
    importances = local(forecasts.forecast_drivers(spark, sample_dir)).sort_values(
        "feature_rank"
    )
    assert importances.feature.iloc[0] == "hour_of_day"
    assert importances.mae_increase_w.is_monotonic_decreasing
    assert set(importances.feature_group) == {
        "calendar",
        "weather",
        "appliance",
        "history",
    }


def test_appliance_classifier_beats_base_rates_without_target_leakage(
    spark, sample_dir, training, tmp_path
):
    hourly_df = DataFolder(spark, sample_dir).hours()
    result_df = jobs.detect_appliances(hourly_df, SPLIT, str(tmp_path))
    predictions = local(result_df)
    on_rates = {
        name: (training[f"ap_{name}"].dropna() > 15).mean()
        for name in set(predictions.appliance)
    }
    base_rate = predictions.appliance.map(on_rates)
    assert predictions.probability.between(0, 1).all()
    assert ((predictions.probability - predictions.is_on) ** 2).mean() < 0.9 * (
        (base_rate - predictions.is_on) ** 2
    ).mean()

    perturbed_df = overwrite_where(
        hourly_df.where(f"ts >= '{SPLIT}'"), "ap_tv", "ap_tv IS NOT NULL"
    )
    assert_rows_equal(
        predict_appliances(perturbed_df, f"{tmp_path}/model").drop("is_on"),
        result_df.drop("is_on"),
    )


@pytest.mark.parametrize(
    ("features", "power_from", "weather_from", "unchanged_before"),
    [
        pytest.param(
            DAY_AHEAD_FEATURES, "2024-03-06", "2024-03-07", "2024-03-07", id="day-ahead"
        ),
        pytest.param(
            NEXT_HOUR_FEATURES,
            "2024-03-06 22:00",
            "2024-03-06 22:00",
            "2024-03-06 23:00",
            id="next-hour",
        ),
    ],
)
def test_predictions_do_not_leak_future_data(
    awkward, tmp_path, features, power_from, weather_from, unchanged_before
):
    hourly_df = awkward.hours(*INPUT_COLUMNS)
    perturbed_df = overwrite_where(
        overwrite_where(hourly_df, "ap_total", f"ts >= '{power_from}'"),
        "temp_int",
        f"ts >= '{weather_from}'",
    )
    original_preds, perturbed_preds = (
        local(jobs.forecast(input_df, features, SPLIT, str(tmp_path)))
        .set_index(KEY_COLUMNS)
        .predicted.sort_index()
        for input_df in (hourly_df, perturbed_df)
    )
    before_cutoff = original_preds.index.get_level_values("ts") < unchanged_before
    assert np.isfinite(original_preds).all() and np.allclose(
        original_preds[before_cutoff], perturbed_preds[before_cutoff], rtol=1e-9
    )
    assert not np.allclose(
        original_preds[~before_cutoff], perturbed_preds[~before_cutoff]
    )


def test_model_imputation_does_not_leak_held_out_values(awkward, tmp_path):
    hourly_df = awkward.hours(*INPUT_COLUMNS)
    original_result, perturbed_result = (
        jobs.fill_with_model(input_df, str(tmp_path), [10]).drop("actual").toArrow()
        for input_df in (
            hourly_df,
            overwrite_where(hourly_df, "ap_total", "day(ts) = 10"),
        )
    )
    assert_rows_equal(original_result, perturbed_result)


@pytest.mark.parametrize(
    "load",
    [
        "0",
        "if(ts = '2024-03-03 22:00', 5, NULL)",
        "if(hour(ts) = 2, 'Infinity', ap_total)",
    ],
)
def test_prediction_intervals_are_finite_for_degenerate_histories(
    awkward, tmp_path, load
):
    hourly_df = awkward.hours(*INPUT_COLUMNS).withColumn(
        "ap_total", F.expr(f"double({load})")
    )
    predictions = local(jobs.forecast_with_intervals(hourly_df, SPLIT, str(tmp_path)))
    assert len(predictions) > 0 and np.isfinite(
        predictions[["low", "predicted", "high"]]
    ).all(axis=None)
