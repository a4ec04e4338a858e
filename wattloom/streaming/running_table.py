"""Streaming state backed by a persisted table.

Meter files can arrive weeks late and must not be dropped, so a watermark could never evict a key
from Spark's state store. Instead, each micro-batch is reduced to partial aggregates and appended
to a table that merges them on read. Commits are keyed by micro-batch ID,
so a batch that Spark replays after a restart is applied exactly once.
"""

from abc import abstractmethod
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wattloom.operators.tables import union_by_name
from wattloom.storage.partitioned_table import PartitionedTable
from wattloom.streaming.job import StreamingJob


class IncrementalTable(StreamingJob):
    """A table updated incrementally from a stream, with results independent of row order and batch boundaries."""

    schema: StructType

    def __init__(self, spark: SparkSession, root: str, **settings: object):
        super().__init__(spark, root, **settings)
        self.stored = PartitionedTable(
            spark, f"{root}/table", self.schema, self.partition(), self.combine
        )

    def start(
        self, *streams: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        prepared_df = self.prepare(union_by_name(*streams))
        return [
            self.writer(prepared_df, "table", interval).foreachBatch(self.take).start()
        ]

    def read(self) -> DataFrame:
        return self.present(self.rows())

    def rows(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the merged rows of the given partitions, or of all partitions by default."""
        return self.stored.read(partitions)

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch."""
        self.stored.merge(str(batch_id), self.reduce(batch_df))

    def partition(self) -> Column:
        """Return the table's partition expression."""
        return F.to_date("ts")

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Select the required rows and columns. Unlike per-batch operations, this is pushed down to the scan."""

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a single batch of prepared rows to partial aggregates in the table's schema."""
        return self.combine(batch_df)

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Merge the partial aggregates of multiple batches."""

    def present(self, df: DataFrame) -> DataFrame:
        """Convert stored rows to the user-facing output."""
        return df

    def set_aside(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Write a side output. A replayed batch overwrites its own directory, so the write is idempotent."""
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/batch={batch_id}")
