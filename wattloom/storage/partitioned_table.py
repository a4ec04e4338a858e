"""A partitioned Parquet table that appends upserts and merges them on read."""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattloom.sources.key_skipping import sorted_writer
from wattloom.sources.parquet_files import read_parquet
from wattloom.storage import files
from wattloom.storage.commit_log import CommitLog

_PARTITION = "partition"

Parts = Mapping[str, list[str]]


class PartitionedTable:
    """A table partitioned by a ``partition`` expression and updated in named, atomic batches.

    A batch appends one part to each partition it touches, so write cost depends only on the batch size. ``combine``
    merges multiple parts into the current rows. A partition with more than ``max_parts`` parts is compacted.

    Each commit lists every partition, so partition cardinality should not grow with the number of houses: use a date
    or a hash bucket. Partition values may contain letters, digits and hyphens. Already committed batches are skipped.
    Setting ``sorted_by`` sorts the files by that key, which enables data skipping with a ``KeyFilter``.
    """

    max_parts = 16

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition: Column,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        sorted_by: str | None = None,
    ):
        self._spark = spark
        self._schema = schema
        self._partition = F.coalesce(partition.cast("string"), F.lit("none"))
        self._combine = combine
        self._sorted_by = sorted_by
        self.log = CommitLog(spark, root)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the current snapshot, optionally limited to the given partitions."""
        parts = {
            key: names
            for key, names in self._current().items()
            if partitions is None or key in partitions
        }
        fragmented = {key: names for key, names in parts.items() if len(names) > 1}
        compacted_df = self._rows(
            {key: names for key, names in parts.items() if key not in fragmented}
        )
        return (
            compacted_df.union(self._combined(fragmented))
            if fragmented
            else compacted_df
        )

    def changed_by(self, batch: str) -> list[str]:
        """Return the partitions that a committed batch wrote to."""
        return self.log.state_after(batch)["changed"]

    def merge(self, batch: str, changes_df: DataFrame, **metadata: object) -> None:
        """Upsert ``changes_df``, which must already be combined, and store ``metadata`` in the commit."""
        if batch in self.log:
            return
        current = self._current()
        updated = {
            key: [*current.get(key, []), *names]
            for key, names in self._write(changes_df).items()
        }
        to_compact = {
            key: names for key, names in updated.items() if len(names) > self.max_parts
        }
        if to_compact:
            updated |= self._write(self._combined(to_compact))
        self._commit(batch, updated, **metadata)

    def replace(self, batch: str, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        if batch not in self.log:
            self._commit(batch, self._write(df))

    def unused_folders(self) -> list[str]:
        """List folders outside the current snapshot. A retention job may delete them while no writer is active."""
        all_folders = {
            folder
            for name in self.log.data_names()
            for folder in self._folders(self._held_by(name))
        }
        return sorted(all_folders.difference(self._folders(self._current())))

    def _current(self) -> Parts:
        return self.log.state().get("partitions", {})

    def _commit(self, batch: str, changed: Parts, **metadata: object) -> None:
        self.log.commit(
            batch,
            {
                **metadata,
                "partitions": {**self._current(), **changed},
                "changed": list(changed),
            },
        )

    def _write(self, df: DataFrame) -> Parts:
        name = self.log.new_data_name()
        output_df = (
            df.to(self._schema)
            .withColumn(_PARTITION, self._partition)
            .hint("rebalance", _PARTITION)
        )
        writer = (
            sorted_writer(output_df, self._sorted_by, [_PARTITION])
            if self._sorted_by
            else output_df.write
        )
        writer.partitionBy(_PARTITION).parquet(self.log.data_path(name))
        return self._held_by(name)

    def _held_by(self, name: str) -> Parts:
        folders = files.list_names(self._spark, self.log.data_path(name))
        return {folder.removeprefix(f"{_PARTITION}="): [name] for folder in folders}

    def _folders(self, parts: Parts) -> list[str]:
        return [
            f"{self.log.data_path(name)}/{_PARTITION}={key}"
            for key, names in parts.items()
            for name in names
        ]

    def _rows(self, parts: Parts) -> DataFrame:
        return read_parquet(self._spark, self._schema, *self._folders(parts))

    def _combined(self, parts: Parts) -> DataFrame:
        return self._combine(self._rows(parts)).to(self._schema)
