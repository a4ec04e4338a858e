"""Null profiling and fill rule backtesting for hourly tables."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.columns import quoted
from wattloom.functions.times import HOURS_PER_DAY
from wattloom.operators.fill import FILL_RULES, FillRule


def count_nulls_per_column(hours: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its null count and the number of houses with any or all values null."""
    house_counts_df = hours.groupBy("house").agg(*_null_counts(columns))
    totals_df = house_counts_df.selectExpr(
        "coalesce(sum(row_count), 0) AS row_count",
        *(
            f"""struct(coalesce(sum({name}), 0) AS null_count,
                       count_if({name} > 0) AS houses_with_nulls,
                       count_if({name} = row_count) AS houses_all_null) AS {name}"""
            for name in map(quoted, columns)
        ),
    )
    return totals_df.unpivot("row_count", None, "column_name", "counts").select(
        "column_name", "row_count", "counts.*"
    )


def count_nulls_per_day(hours: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per house, column and day with nulls, classified as ``empty`` (24 nulls) or ``partial``."""
    daily_counts_df = hours.groupBy("house", F.to_date("ts").alias("date")).agg(
        *_null_counts(columns)
    )
    null_count = F.col("null_count")
    return (
        daily_counts_df.unpivot(
            ["house", "date", "row_count"], None, "column_name", "null_count"
        )
        .filter(null_count > 0)
        .select(
            "house",
            "column_name",
            "date",
            F.col("row_count").cast("int"),
            null_count.cast("int"),
            F.when(null_count == HOURS_PER_DAY, "empty")
            .otherwise("partial")
            .alias("day_class"),
        )
    )


def filter_days_with_nulls(hours: DataFrame, column: str) -> DataFrame:
    """Keep all rows of the days on which a house has nulls in ``column``, and add ``day_class``."""
    null_days_df = count_nulls_per_day(hours, [column]).select(
        "house", "date", "day_class"
    )
    return hours.withColumn("date", F.to_date("ts")).join(
        null_days_df, ["house", "date"]
    )


def mask_days(
    hours: DataFrame, columns: Sequence[str], days_of_month: Collection[int]
) -> DataFrame:
    """Set ``columns`` to null on the given days of every month, for backtesting fill rules."""
    is_unmasked = ~F.dayofmonth("ts").isin(*days_of_month)
    return hours.withColumns(
        {name: F.when(is_unmasked, F.col(name)) for name in columns}
    )


def backtest_fill_rules(
    hours: DataFrame,
    column: str,
    days_of_month: Collection[int],
    rules: Mapping[str, FillRule] = FILL_RULES,
) -> DataFrame:
    """Mask ``column`` on the given days, fill it with each rule and return error metrics per rule and house."""
    backtest_df = hours.select(
        "house", "ts", column, *(F.col(column).alias(name) for name in rules)
    )
    backtest_df = mask_days(backtest_df, list(rules), days_of_month)
    for name, fill_rule in rules.items():
        backtest_df = fill_rule(backtest_df, [name])
    error = F.col("filled") - F.col(column)
    return (
        backtest_df.filter(
            F.dayofmonth("ts").isin(*days_of_month) & F.col(column).isNotNull()
        )
        .unpivot(["house", column], list(rules), "strategy", "filled")
        .groupBy("strategy", "house")
        .agg(
            F.count("*").alias("hidden"),
            F.count("filled").alias("restored"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
    )


def _null_counts(columns: Sequence[str]) -> list[Column]:
    """Build aggregate expressions for the row count and each column's null count, aliased to that column's name."""
    null_count_exprs = (
        F.expr(f"count_if({name} IS NULL) AS {name}") for name in map(quoted, columns)
    )
    return [F.count("*").alias("row_count"), *null_count_exprs]
