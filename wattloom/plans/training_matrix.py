"""Encode the hourly history as a model-agnostic sparse matrix with targets, for any category cardinality."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wattloom.channels import TOTAL
from wattloom.functions.times import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    hour_number,
    timestamp_ntz_lit,
)
from wattloom.operators.encoding import encode_matrix, fit_feature_dictionary
from wattloom.operators.features import with_calendar
from wattloom.schemas import INT, TEXT, WEATHER_MEASURES, struct
from wattloom.sources.parquet_files import read_parquet, save_parquet

NUMERIC_FEATURES = ("lag_24h", "lag_168h", *WEATHER_MEASURES)
CATEGORICAL_FEATURES = (
    ("weekday",),
    ("condition_cat",),
    ("wind_direction_cat",),
    ("house", "hour"),
)

_DICTIONARY_SCHEMA = struct(
    position=INT, feature=ArrayType(TEXT), category=ArrayType(TEXT)
)


def fit_dictionary(
    history: DataFrame,
    split: date,
    output: str,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[Sequence[str]] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Fit and save the mapping from matrix column to feature and category, using the rows before ``split``.

    Features can be any history column, the calendar columns, ``weekday`` and the two lags.
    """
    training = _add_input_features(history).filter(
        F.col("ts") < timestamp_ntz_lit(split)
    )
    return save_parquet(
        fit_feature_dictionary(training, numeric, categorical),
        f"{output}/dictionary.parquet",
    )


def write_matrix(
    history: DataFrame, split: date, output: str, dictionary_dir: str | None = None
) -> DataFrame:
    """Save one matrix row per hour with consumption as ``target``, without scaling, imputation or fitting.

    The columns are defined by the dictionary under ``dictionary_dir``, which defaults to ``output``.
    """
    dictionary = read_parquet(
        history.sparkSession,
        _DICTIONARY_SCHEMA,
        f"{dictionary_dir or output}/dictionary.parquet",
    )
    matrix = encode_matrix(_add_input_features(history), dictionary).select(
        "house",
        "ts",
        (F.col("ts") < timestamp_ntz_lit(split)).cast("int").alias("is_training"),
        F.col(TOTAL.active).alias("target"),
        "width",
        "indices",
        "entries",
    )
    return save_parquet(matrix, f"{output}/matrix.parquet")


def _add_input_features(history: DataFrame) -> DataFrame:
    """Add calendar, weekday and lag features.

    Both lags are whole days, so the window can also partition by hour of day and no partition holds a whole house.
    """
    same_hour_window = Window.partitionBy("house", "hour").orderBy("hour_number")
    lags = {
        f"lag_{lag}h": F.max(TOTAL.active).over(
            same_hour_window.rangeBetween(-lag, -lag)
        )
        for lag in (HOURS_PER_DAY, HOURS_PER_WEEK)
    }
    with_hour_number = with_calendar(history).withColumn(
        "hour_number", hour_number(F.col("ts"))
    )
    return with_hour_number.withColumns({"weekday": F.weekday("ts") + 1, **lags})
