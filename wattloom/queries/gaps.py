"""Queries that detect and fill gaps in the hourly archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.times import shift_days
from wattloom.operators import features, fill, grids, missing
from wattloom.operators.tables import numeric_columns
from wattloom.schemas import ACTIVE_COLUMNS, NUMERIC_COLUMNS
from wattloom.sources.tables import DataFolder

# Days of the month held out to evaluate imputation accuracy.
HIDDEN_DAYS = (10, 20, 30)


def select_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the archive's numeric columns by data type. These are the columns that get imputed."""
    data = DataFolder(spark, data_dir)
    return data.hours(*numeric_columns(data.table("hourly_archive")))


def densify_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive with a null row for each missing hour between a house's first and last timestamps."""
    return grids.densify_hours(DataFolder(spark, data_dir).hours(), ["house"])


def nulls_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and affected houses for each numeric column."""
    return missing.count_nulls_per_column(
        select_numeric(spark, data_dir), NUMERIC_COLUMNS
    )


def nulls_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts for the partially and fully missing days of each house and numeric column."""
    return missing.count_nulls_per_day(select_numeric(spark, data_dir), NUMERIC_COLUMNS)


def filter_days_by_nulls(
    spark: SparkSession, data_dir: str, column: str = "ap_total"
) -> DataFrame:
    """Return all hourly rows for days on which ``column`` is partially or fully missing."""
    return missing.filter_days_with_nulls(
        DataFolder(spark, data_dir).hours(column), column
    )


def shift_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add timestamps for the same wall-clock time on the previous and next day to each archived hour."""
    shifted_columns = {
        "ts_day_before": shift_days(F.col("ts"), -1),
        "ts_day_after": shift_days(F.col("ts"), 1),
    }
    return DataFolder(spark, data_dir).hours("ap_total").withColumns(shifted_columns)


def same_hour_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly active power with the values for the same hour on the previous and next day."""
    return features.same_hour_lookup(
        DataFolder(spark, data_dir).hours(*ACTIVE_COLUMNS), ACTIVE_COLUMNS
    )


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the numeric columns within each day."""
    return fill.forward_fill(select_numeric(spark, data_dir), NUMERIC_COLUMNS)


def backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill the numeric columns across day boundaries."""
    return fill.backward_fill(select_numeric(spark, data_dir), NUMERIC_COLUMNS)


def fill_partial_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill only the partially missing days of each numeric column using the classic rule."""
    return fill.fill_partial_days(select_numeric(spark, data_dir), NUMERIC_COLUMNS)


def fill_empty_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill only the fully missing days of each numeric column using the classic rule."""
    return fill.fill_empty_days(select_numeric(spark, data_dir), NUMERIC_COLUMNS)


def fill_missing(
    spark: SparkSession, data_dir: str, column: str = "ap_total"
) -> DataFrame:
    """Fill nulls in one column using all three stages of the classic rule."""
    return fill.fill_adjacent_day(DataFolder(spark, data_dir).hours(column), [column])


def fill_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in every numeric column using all three stages of the classic rule."""
    return fill.fill_adjacent_day(select_numeric(spark, data_dir), NUMERIC_COLUMNS)


def fill_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each missing cell with its imputed value and the stage of the classic rule that supplied it."""
    return fill.fill_provenance(select_numeric(spark, data_dir), NUMERIC_COLUMNS)


def fill_nearest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the numeric columns within each day, then fill fully missing days from the nearest day."""
    return fill.fill_nearest_day(select_numeric(spark, data_dir), NUMERIC_COLUMNS)


def fill_past_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the numeric columns from past values only, to avoid leaking future data into forecasts."""
    return fill.fill_past_only(select_numeric(spark, data_dir), NUMERIC_COLUMNS)


def fill_widening_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each missing active power cell with the same hour's value from the nearest day that has one."""
    return fill.widening_search(
        DataFolder(spark, data_dir).hours(*ACTIVE_COLUMNS), ACTIVE_COLUMNS
    )


def fill_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each fill rule against actual consumption on held-out days, per house."""
    return missing.backtest_fill_rules(
        DataFolder(spark, data_dir).hours("ap_total"), "ap_total", HIDDEN_DAYS
    )
