"""Load forecasting model: per-house baseline profiles, corrected by one regression trained on all houses.

The regression target is ``deviation``, an hour's residual relative to its baseline load. This normalization
lets large and small houses share a model. Each horizon is a set of features defined as SQL expressions; the
data they may access determines what the model can be used for. Missing inputs are treated as zero deviation,
so every house with a profile gets a prediction without filling gaps in the input.

Feature windows are partitioned by ``block``, a time range within one house, and may look back ``DAYS_BACK`` days
and ahead ``DAYS_AHEAD`` days. This bounds the partition size regardless of the length of a house's history.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.analytics.load_patterns import heating_degrees
from wattloom.forecasting.preparation import build_feature_stages
from wattloom.forecasting.profiles import (
    finite_load,
    read_profiles,
    save_profiles,
    slot,
    typical_load,
)
from wattloom.functions.columns import clip
from wattloom.functions.times import HOURS_PER_WEEK, timestamp_ntz_lit
from wattloom.operators.time_blocks import partition_by_time_block, own_rows
from wattloom.storage.workspace import materialize

INPUT_COLUMNS = ("ap_total", "temp_int")
DAYS_BACK, DAYS_AHEAD = 7, 1

# Clip deviations to this limit so that outliers do not dominate the least-squares fit.
_MAX_DEVIATION = 0.4


def _rolling_mean_sql(column: str, hours: int, after: bool = False) -> str:
    """Return SQL for a rolling mean over the preceding or following ``hours``, treating missing hours as 0."""
    frame_bounds = (
        f"1 FOLLOWING AND {hours} FOLLOWING"
        if after
        else f"{hours} PRECEDING AND 1 PRECEDING"
    )
    return f"sum({column}) OVER (PARTITION BY block ORDER BY hour_number RANGE BETWEEN {frame_bounds}) / {hours}"


def previous_days_window_sql(days: int) -> str:
    """Return an SQL window spec covering the same hour of day over the previous ``days`` days."""
    return f"(PARTITION BY block, hour(ts) ORDER BY day_number RANGE BETWEEN {days} PRECEDING AND 1 PRECEDING)"


def _as_of_midnight_sql(column: str) -> str:
    """Return SQL for a column's value in the previous day's last row, or null if that day has no rows."""
    window = "(PARTITION BY block ORDER BY day_number RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return f"if(max(day_number) OVER {window} = day_number - 1, max_by({column}, ts) OVER {window}, NULL)"


_WEATHER_FEATURES = {
    "own_cold_response": "cold_effect",
    "common_cold_response": "extra_cold",
}

# Uses load from previous days, and the target hour's observed weather as a proxy for a weather forecast.
DAY_AHEAD_FEATURES = _WEATHER_FEATURES | {
    "last_evening": f"{_as_of_midnight_sql('deviation')} * pow(0.8, hour(ts))",
    "same_hour_day_before": f"max(deviation) OVER {previous_days_window_sql(1)}",
    "same_hour_past_week": f"sum(deviation) OVER {previous_days_window_sql(7)} / 7",
}

# Uses lagged values only, including for weather.
NEXT_HOUR_FEATURES = {
    "hour_before": _rolling_mean_sql("deviation", 1),
    "three_hours_before": _rolling_mean_sql("deviation", 3),
    "twelve_hours_before": _rolling_mean_sql("deviation", 12),
    "cold_hour_before": _rolling_mean_sql("cold_effect", 1),
}

# Uses both preceding and following hours, for gap imputation.
BIDIRECTIONAL_FEATURES = _WEATHER_FEATURES | {
    "hour_before": _rolling_mean_sql("deviation", 1),
    "hour_after": _rolling_mean_sql("deviation", 1, after=True),
    "six_hours_before": _rolling_mean_sql("deviation", 6),
    "six_hours_after": _rolling_mean_sql("deviation", 6, after=True),
}

HORIZONS = {"day-ahead": DAY_AHEAD_FEATURES, "next-hour": NEXT_HOUR_FEATURES}


@dataclass(frozen=True)
class LoadModel:
    """Per-house load profiles and the feature and regression pipeline for one horizon."""

    profiles: DataFrame
    pipeline: PipelineModel

    def __post_init__(self) -> None:
        if re.search(
            r"PARTITION\s+BY\s+house\b",
            self.pipeline.stages[0].getStatement(),
            re.IGNORECASE,
        ):
            raise ValueError(
                "A window by house would see some hours twice. Partition it by block, and fit again."
            )

    @classmethod
    def fit(
        cls,
        hourly_df: DataFrame,
        features: Mapping[str, str],
        path: str,
        penalties: Sequence[float] = (0.01,),
    ) -> "LoadModel":
        """Fit the model on all of ``hourly_df`` and save the profiles under ``path``.

        If several ridge ``penalties`` are given, select the best using the last week as a validation set.
        """
        profiles = save_profiles(hourly_df, path)
        transformer, assembler = build_feature_stages(features)
        features_df = own_rows(
            transformer.transform(_add_profile_deviations(hourly_df, profiles))
        ).dropna(subset="deviation")
        examples = materialize(
            features_df.select("hour_number", "deviation", *features), "load-examples"
        )
        regression = _fit_regression(
            examples, assembler, _select_best_penalty(examples, assembler, penalties)
        )
        return cls(profiles, PipelineModel([transformer, assembler, regression]))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LoadModel":
        """Load a fitted model from ``path``."""
        return cls(read_profiles(spark, path), PipelineModel.load(f"{path}/correction"))

    def save(self, path: str) -> None:
        """Save the feature and regression pipeline alongside the profiles."""
        self.pipeline.write().overwrite().save(f"{path}/correction")

    @property
    def weights(self) -> dict[str, float]:
        """Regression coefficients keyed by feature name."""
        _, assembler, regression = self.pipeline.stages
        return dict(zip(assembler.getInputCols(), map(float, regression.coefficients)))

    def transform(self, hourly_df: DataFrame) -> DataFrame:
        """Add the features and ``predicted`` load, dropping houses without a profile."""
        scored_df = own_rows(
            self.pipeline.transform(_add_profile_deviations(hourly_df, self.profiles))
        )
        return scored_df.withColumn(
            "predicted", F.col("usual_w") + F.col("scale_w") * F.col("prediction")
        )

    def predict(self, hourly_df: DataFrame, since: date) -> DataFrame:
        """Apply ``transform`` from ``since`` onward, reading earlier rows only within the lookback window."""
        input_df = hourly_df.filter(
            F.col("ts") >= timestamp_ntz_lit(since - timedelta(days=DAYS_BACK))
        )
        return self.transform(input_df).filter(F.col("ts") >= timestamp_ntz_lit(since))


def _add_profile_deviations(hourly_df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each row's load and heating-degree deviations from its house's baseline for that time slot."""
    time_slot = slot(F.col("ts"))
    baseline = F.col("usual_w")
    scale = F.col("scale_w")
    deviations_df = (
        partition_by_time_block(hourly_df, DAYS_BACK, DAYS_AHEAD, facts=profiles)
        .withColumn("usual_w", typical_load(time_slot))
        .withColumn(
            "scale_w", F.greatest(F.abs(baseline), F.abs("level_w") / 10, F.lit(1.0))
        )
        .withColumn(
            "deviation", clip((finite_load() - baseline) / scale, _MAX_DEVIATION)
        )
        .withColumn(
            "extra_cold",
            heating_degrees(F.col("temp_int"))
            - F.try_element_at("slot_cold", time_slot),
        )
        .withColumn(
            "cold_effect",
            clip(
                F.col("watts_per_degree") * F.col("extra_cold") / scale, _MAX_DEVIATION
            ),
        )
    )
    return deviations_df.drop("slot_w", "slot_cold", "watts_per_degree")


def _fit_regression(
    examples: DataFrame, assembler: VectorAssembler, penalty: float
) -> LinearRegressionModel:
    """Fit a ridge regression, adding one all-zero row so that empty input yields a zero-correction model."""
    zero_df = examples.sparkSession.range(1, numPartitions=1).selectExpr(
        *(f"0 AS {name}" for name in examples.columns)
    )
    regression = LinearRegression(labelCol="deviation", regParam=penalty)
    return regression.fit(assembler.transform(examples.unionByName(zero_df)))


def _select_best_penalty(
    examples: DataFrame, assembler: VectorAssembler, penalties: Sequence[float]
) -> float:
    last_hour = (
        examples.agg(F.max("hour_number")).first()[0] if len(penalties) > 1 else None
    )
    if last_hour is None:
        return penalties[0]
    is_holdout = F.col("hour_number") > last_hour - HOURS_PER_WEEK
    evaluator = RegressionEvaluator(labelCol="deviation", metricName="mae")

    def compute_holdout_mae(penalty: float) -> float:
        regression = _fit_regression(examples.filter(~is_holdout), assembler, penalty)
        return evaluator.evaluate(
            regression.transform(assembler.transform(examples.filter(is_holdout)))
        )

    return min(penalties, key=compute_holdout_mae)
