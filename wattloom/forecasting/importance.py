"""Ablation-based importance of weather, calendar and appliance features for the day-ahead forecast."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.channels import APPLIANCES
from wattloom.forecasting.load_model import (
    DAY_AHEAD_FEATURES,
    LoadModel,
    previous_days_window_sql,
)
from wattloom.forecasting.profiles import finite_load, typical_load
from wattloom.functions.times import HOURS_PER_DAY
from wattloom.schemas import WEATHER_MEASURES

_PREVIOUS_WEEK_WINDOW = previous_days_window_sql(7)

# Candidate features by group. Each is a deviation from its typical value, so 0 represents no information.
_FEATURE_GROUPS = {
    "weather": {
        "temperature": "cold_effect",
        **{
            measure.rpartition("_")[
                0
            ]: f"{measure} - avg({measure}) OVER {_PREVIOUS_WEEK_WINDOW}"
            for measure in WEATHER_MEASURES
            if measure != "temp_int"
        },
    },
    "appliance": {
        c.suffix: f"(max({c.active}) OVER {previous_days_window_sql(1)} - avg({c.active}) OVER {_PREVIOUS_WEEK_WINDOW}) / scale_w"
        for c in APPLIANCES
    },
    "history": {
        name: DAY_AHEAD_FEATURES[name]
        for name in ("last_evening", "same_hour_day_before", "same_hour_past_week")
    },
}
CANDIDATE_FEATURES = {
    name: sql_expr
    for group in _FEATURE_GROUPS.values()
    for name, sql_expr in group.items()
}


def rank_features(model: LoadModel, hours: DataFrame, split_date: date) -> DataFrame:
    """Rank features by the increase in mean absolute error from ``split_date`` onwards when each is ablated.

    ``model`` must have been fitted with ``CANDIDATE_FEATURES`` on the rows before that date. All features are
    scored in one pass. A negative ``mae_increase_w`` marks a feature that only adds noise.
    """
    predictions = model.predict(hours, split_date).join(
        model.profiles.select("house", "slot_w"), "house"
    )

    def mae_without(contribution: Column | int) -> Column:
        return F.avg(F.abs(F.col("predicted") - contribution - finite_load()))

    ablations = (
        F.struct(
            mae_without(contribution).alias("mae_without_w"),
            F.lit(name).alias("feature"),
            F.lit(group).alias("feature_group"),
        )
        for (group, name), contribution in _get_feature_contributions(model).items()
    )
    errors = predictions.agg(
        F.sort_array(F.array(*ablations), asc=False).alias("trials"),
        mae_without(0).alias("mae_w"),
    )
    return errors.select(
        "mae_w", F.posexplode("trials").alias("position", "trial")
    ).selectExpr(
        "position + 1 AS feature_rank",
        "trial.feature",
        "trial.feature_group",
        "trial.mae_without_w - mae_w AS mae_increase_w",
        "mae_w",
    )


def _get_feature_contributions(model: LoadModel) -> dict[tuple[str, str], Column]:
    """Return each feature's contribution to a prediction in watts. Calendar effects come from the house's profile."""
    hour, weights = F.hour("ts"), model.weights
    hourly_mean = (5 * typical_load(hour) + 2 * typical_load(hour + HOURS_PER_DAY)) / 7
    return {
        ("calendar", "hour_of_day"): hourly_mean - F.col("level_w"),
        ("calendar", "weekend"): F.col("usual_w") - hourly_mean,
        **{
            (group, name): weights[name] * F.col(name) * F.col("scale_w")
            for group, features in _FEATURE_GROUPS.items()
            for name in features
        },
    }
