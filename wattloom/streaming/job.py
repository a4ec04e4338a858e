"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wattloom.operators.tables import union_by_name
from wattloom.sources.meter_tree import DayFolders
from wattloom.sources.tree_journal import TreeJournal, TreeStream
from wattloom.storage.settings import pin_settings

Stream = DataFrame | TreeStream


class StreamingJob(ABC):
    """A job that consumes the streams in ``sources`` and stores its output and checkpoints under ``root``.

    It can only be resumed with the same ``settings`` as its first run.
    """

    sources: tuple[str, ...]

    def __init__(self, spark: SparkSession, root: str, **settings: object):
        self.spark = spark
        self.root = root
        self._settings = settings

    @abstractmethod
    def start(
        self, *streams: Stream, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume the queries. Trigger every ``interval`` (e.g. ``5 minutes``), or else stop once caught up."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result for all input processed so far."""

    def run(self, *streams: Stream, interval: str | None = None) -> DataFrame:
        """Start the queries, await their termination, and return the result."""
        _await_all(self.start(*streams, interval=interval))
        return self.read()

    def writer(
        self, stream: DataFrame, name: str, interval: str | None
    ) -> DataStreamWriter:
        """Build a stream writer that resumes from the checkpoint of the named query."""
        pin_settings(self.spark, self.root, job=type(self).__name__, **self._settings)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return stream.writeStream.option(
            "checkpointLocation", f"{self.root}/progress/{name}"
        ).trigger(**trigger)

    def follow(
        self,
        tree: TreeStream,
        process_batch: Callable[[DayFolders, int, DataFrame], None],
        interval: str | None,
        beside: Sequence[DataFrame] = (),
    ) -> list[StreamingQuery]:
        """Stream a tree's journal, polling the tree every ``interval``, or once if no interval is given.

        ``process_batch`` receives each micro-batch's day folders, ID and rows, including rows from ``beside`` streams.
        """
        self._settings["source"] = "tree"
        journal = TreeJournal(self.spark, tree, self.root)
        journal_writer = self.writer(
            union_by_name(journal.entries(), *beside), "journal", interval
        )
        writers = [
            journal_writer.foreachBatch(
                lambda df, batch_id: process_batch(journal.read(df), batch_id, df)
            )
        ]
        if interval:
            rate_stream = (
                self.spark.readStream.format("rate-micro-batch")
                .option("rowsPerBatch", 1)
                .load()
            )
            writers.append(
                self.writer(rate_stream, "polls", interval).foreachBatch(
                    lambda *_: journal.poll()
                )
            )
        else:
            journal.poll()
        return [writer.start() for writer in writers]


def _await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. Stop them all if one fails or the wait is interrupted."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
