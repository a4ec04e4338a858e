"""Stage meter samples as they arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattloom.channels import DEFAULT_TIME_ZONE
from wattloom.operators.listing import exclude_path_segment
from wattloom.operators.tables import union_by_name
from wattloom.plans.staging import StagingArea
from wattloom.sources.tree_journal import TreeJournal, TreeStream
from wattloom.storage.reading_store import UNIT
from wattloom.streaming.job import Stream, StreamingJob


class StreamingStage(StreamingJob):
    """Incrementally update the staging ``area`` under the job's root, using the same layout as the batch jobs.

    Samples from a table source are appended to their staging units exactly once. For a directory tree source,
    units whose folders have changed are overwritten, so only the latest version of each file is used.
    """

    sources = ("meter_samples",)

    def __init__(
        self, spark: SparkSession, root: str, time_zone: str = DEFAULT_TIME_ZONE
    ):
        super().__init__(spark, root, time_zone=time_zone, layout="staged")
        self.area = StagingArea(spark, root, time_zone)

    def start(
        self, *streams: Stream, interval: str | None = None
    ) -> list[StreamingQuery]:
        if isinstance(streams[0], TreeStream):
            (tree,) = streams
            return self.follow(
                tree, lambda folders, *_: self.area.stage_folders(folders), interval
            )
        return [
            self.writer(union_by_name(*streams), "samples", interval)
            .foreachBatch(self.area.append)
            .start()
        ]

    def read(self) -> DataFrame:
        """Summarize the staged readings by house, day and appliance."""
        return (
            self._readings("appliance")
            .groupBy(*UNIT, "appliance")
            .agg(*_build_summary_aggregations())
        )

    def read_by_file(self, tree: TreeStream) -> DataFrame:
        """List the source tree's files recursively, each with its ``status`` and a summary of its staged readings."""
        file_path = F.concat_ws("/", *UNIT, "file_name").alias("file_path")
        summary_df = (
            self._readings("file_name")
            .groupBy(file_path)
            .agg(*_build_summary_aggregations())
        )
        files_df = exclude_path_segment(
            TreeJournal(self.spark, tree, self.root).files()
        ).select("file_path", "status")
        return files_df.join(summary_df, "file_path", "left").fillna({"readings": 0})

    def _readings(self, group_column: str) -> DataFrame:
        """Return the valid staged readings with only the columns needed to summarize by ``group_column``."""
        return self.area.samples(
            *UNIT, group_column, "ts", "active_power", "reason"
        ).filter("reason IS NULL")


def _build_summary_aggregations() -> list[Column]:
    return [
        F.count("*").alias("readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("active_power").alias("power_sum"),
    ]
