"""Score incoming hourly readings against a saved forecast."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.analytics.energy import kwh
from wattloom.forecasting.baselines import HOURLY_MEANS_SCHEMA, compute_hourly_means
from wattloom.functions.times import timestamp_ntz_lit
from wattloom.operators.tables import nan_to_null
from wattloom.schemas import DOUBLE, TEXT, TIME, struct
from wattloom.storage.layered_table import LayeredTable
from wattloom.streaming.running_table import IncrementalTable


class ForecastErrors(IncrementalTable):
    """Compute the daily forecast error per house from a stream of hourly rows.

    Stores scored hourly rows rather than aggregates, so redelivered rows can be deduplicated.
    """

    sources = ("hourly_archive",)
    schema = struct(house=TEXT, ts=TIME, actual=DOUBLE, predicted=DOUBLE)

    def __init__(self, spark: SparkSession, root: str, since: date):
        super().__init__(spark, root, since=since)
        self._since = since
        self._forecast = LayeredTable(
            spark, f"{root}/forecast", HOURLY_MEANS_SCHEMA, ["house", "hour"]
        )

    def fix_forecast(self, hourly_df: DataFrame) -> None:
        """Save each house's hour-of-day means before ``since``. They are written once and reused across restarts."""
        self._forecast.put(
            compute_hourly_means(hourly_df, self._since), batch="forecast"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        if self._forecast.is_new():
            raise RuntimeError("Call fix_forecast before the stream starts.")
        hourly_df = nan_to_null(
            stream.select("house", "ts", F.col("ap_total").alias("actual"))
        )
        return hourly_df.filter(
            (F.col("ts") >= timestamp_ntz_lit(self._since))
            & F.col("actual").isNotNull()
        )

    def reduce(self, batch: DataFrame) -> DataFrame:
        scored_df = (
            batch.distinct()
            .withColumn("hour", F.hour("ts"))
            .join(self._forecast.read(), ["house", "hour"])
        )
        return scored_df.select(
            "house", "ts", "actual", F.col("hour_mean").alias("predicted")
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.dropDuplicates(["house", "ts"])

    def present(self, df: DataFrame) -> DataFrame:
        return df.groupBy("house", F.to_date("ts").alias("date")).agg(
            F.count("*").alias("scored"),
            kwh("actual").alias("actual_kwh"),
            kwh("predicted").alias("predicted_kwh"),
            F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("mae"),
        )
