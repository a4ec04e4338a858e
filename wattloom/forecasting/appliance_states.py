"""Predict appliance on/off states from the whole-house meter alone.

A logistic regression combines an appliance's historical on-rates, per house and per hour of day,
with the house's current excess load over its profile.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.analytics.appliances import unpivot_appliance_hours
from wattloom.channels import APPLIANCES, ON_THRESHOLD_W
from wattloom.forecasting.preparation import build_feature_stages
from wattloom.forecasting.profiles import (
    finite_load,
    read_profiles,
    save_profiles,
    slot,
    typical_load,
)
from wattloom.functions.columns import clip
from wattloom.operators.features import on_flag
from wattloom.schemas import ACTIVE_COLUMNS, INT, LONG, TEXT, struct
from wattloom.sources.parquet_files import read_parquet, save_parquet
from wattloom.storage.workspace import materialize

INPUT_COLUMNS = (*ACTIVE_COLUMNS, "temp_int")

_USAGE_COUNTS_SCHEMA = struct(
    appliance=TEXT, house=TEXT, hour=INT, known_hours=LONG, on_hours=LONG
)

# Ordered coarse to fine. Each level's rate is smoothed towards the previous one, with a prior weight of _PRIOR_HOURS.
_GROUP_KEYS_BY_LEVEL = {
    "common": ["appliance"],
    "house": ["appliance", "house"],
    "hour": ["appliance", "house", "hour"],
}
_PRIOR_HOURS = 8

# Clip the hourly excess load here, since larger spikes carry no extra information about any one appliance.
_MAX_EXCESS_KW = 0.4

_FEATURES = {
    **{
        f"{level}_odds": f"ln(({level}_rate + 1e-4) / (1 - {level}_rate + 1e-4))"
        for level in _GROUP_KEYS_BY_LEVEL
    },
    **{
        f"excess_{c.suffix}": f"if(appliance = '{c.suffix}', excess_kw, 0)"
        for c in APPLIANCES
    },
}


def fit_appliance_model(
    hours: DataFrame, path: str, threshold: float = ON_THRESHOLD_W
) -> None:
    """Fit on all of ``hours``, and save the profiles, usage counts and classifier pipeline under ``path``."""
    examples = _build_examples(hours, save_profiles(hours, path), threshold)
    counts = examples.groupBy(*_GROUP_KEYS_BY_LEVEL["hour"]).agg(
        F.count("*").alias("known_hours"), F.sum("is_on").alias("on_hours")
    )
    usage_counts = save_parquet(counts, f"{path}/habits.parquet")
    _fit_classifier(
        _add_smoothed_rates(examples, usage_counts, leave_out_own=True)
    ).write().overwrite().save(f"{path}/classifier")


def predict_appliances(
    hours: DataFrame, path: str, threshold: float = ON_THRESHOLD_W
) -> DataFrame:
    """Return each metered appliance's true state and ``probability`` of being on, using the model under ``path``."""
    spark = hours.sparkSession
    examples = _build_examples(hours, read_profiles(spark, path), threshold)
    with_rates = _add_smoothed_rates(
        examples,
        read_parquet(spark, _USAGE_COUNTS_SCHEMA, f"{path}/habits.parquet"),
        leave_out_own=False,
    )
    predictions = PipelineModel.load(f"{path}/classifier").transform(with_rates)
    return predictions.select(
        "house",
        "ts",
        "appliance",
        "is_on",
        vector_to_array("probability")[1].alias("probability"),
    )


def _build_examples(
    hours: DataFrame, profiles: DataFrame, threshold: float
) -> DataFrame:
    excess_kw = clip(
        (finite_load() - typical_load(slot(F.col("ts")))) / 1000, _MAX_EXCESS_KW
    )
    with_excess = (
        hours.dropna(subset="ap_total")
        .join(profiles, "house", "left")
        .withColumn("excess_kw", excess_kw)
    )
    examples = unpivot_appliance_hours(
        with_excess.withColumn("hour", F.hour("ts")), "hour", "excess_kw"
    )
    return examples.withColumn("is_on", on_flag(F.col("power"), threshold)).drop(
        "power"
    )


def _add_smoothed_rates(
    examples: DataFrame, usage_counts: DataFrame, leave_out_own: bool
) -> DataFrame:
    """Add each level's smoothed on-rate. Training examples need leave-one-out rates to avoid target leakage."""
    known_hours = F.zeroifnull("known_hours")
    on_hours = F.zeroifnull("on_hours")
    prior = F.lit(0.5)
    if leave_out_own:
        known_hours = known_hours - 1
        on_hours = on_hours - F.col("is_on")
    for level, keys in _GROUP_KEYS_BY_LEVEL.items():
        counts = usage_counts.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in ("known_hours", "on_hours"))
        )
        if level == "common":
            # Broadcast at most six rows, one per appliance. The inner join drops unseen appliances, which have no rate.
            joined = examples.join(F.broadcast(counts), keys)
        else:
            joined = examples.join(counts, keys, "left")
        rate = (on_hours + _PRIOR_HOURS * prior) / (known_hours + _PRIOR_HOURS)
        examples = joined.withColumn(f"{level}_rate", rate).drop(
            "known_hours", "on_hours"
        )
        prior = F.col(f"{level}_rate")
    return examples


def _fit_classifier(train_df: DataFrame) -> PipelineModel:
    """Fit the pipeline, adding one all-zero example per class so that single-class or empty data can be fitted."""
    transformer, assembler = build_feature_stages(_FEATURES)
    examples = materialize(
        transformer.transform(train_df).select("is_on", *_FEATURES),
        "appliance-examples",
    )
    labels = train_df.sparkSession.range(2, numPartitions=1)
    dummy_examples = labels.selectExpr(
        "id AS is_on", *(f"0 AS {name}" for name in _FEATURES)
    )
    regression = LogisticRegression(labelCol="is_on", regParam=1e-4, maxIter=25)
    return PipelineModel(
        [
            transformer,
            assembler,
            regression.fit(assembler.transform(examples.unionByName(dummy_examples))),
        ]
    )
