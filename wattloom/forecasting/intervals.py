"""Prediction intervals based on quantiles of the training residuals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.forecasting.profiles import NUM_SLOTS, finite_load
from wattloom.storage.workspace import materialize

_QUANTILES = {"low": 0.1, "predicted": 0.5, "high": 0.9}

# Number of training hours at which a house's residual quantiles and the global ones have equal weight.
_COMMON_WEIGHT_HOURS = 300


def add_prediction_intervals(
    forecast: DataFrame, train_predictions: DataFrame
) -> DataFrame:
    """Adjust ``predicted`` to the median, and add the 10th and 90th percentiles as ``low`` and ``high``.

    ``train_predictions`` holds the same model's in-sample predictions. Quantiles of houses with few training rows
    are shrunk towards the weighted average across all houses.
    """
    residual_quantiles = materialize(
        _compute_residual_quantiles(train_predictions), "error-quantiles"
    )
    num_hours = F.col("hours")
    house_quantiles = [F.col("quantiles")[i] for i in range(len(_QUANTILES))]
    global_quantiles = residual_quantiles.agg(
        *(
            F.sum(num_hours * quantile) / F.sum(num_hours)
            for quantile in house_quantiles
        )
    ).first()
    house_weight = num_hours / (num_hours + _COMMON_WEIGHT_HOURS)
    bounds = {
        name: F.col("predicted")
        + F.col("scale_w")
        * (house_weight * house_quantile + (1 - house_weight) * global_quantile)
        for name, house_quantile, global_quantile in zip(
            _QUANTILES, house_quantiles, global_quantiles
        )
    }
    return (
        forecast.join(residual_quantiles, "house")
        .withColumns(bounds)
        .drop("hours", "quantiles")
    )


def _compute_residual_quantiles(train_predictions: DataFrame) -> DataFrame:
    """Compute per-house residual quantiles, inflated because in-sample errors are optimistic, especially on few rows."""
    inflation_factor = 1 + 2 * NUM_SLOTS / (F.col("known_hours") + NUM_SLOTS)
    residual = (
        (finite_load() - F.col("predicted")) / F.col("scale_w") * inflation_factor
    )
    return train_predictions.groupBy("house").agg(
        F.count(residual).alias("hours"),
        F.percentile(residual, list(_QUANTILES.values())).alias("quantiles"),
    )
