"""Materialize the intermediate tables of an operator run in the cluster's shared storage."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from wattloom.storage.workspace import make_unique_path

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maps each writing session to its number of active writes and the original config value to restore.
_active_writes: dict[SparkSession, tuple[int, str]] = {}
_active_writes_lock = Lock()


class ScratchSpace:
    """Temporary directory for an operator's intermediate tables, deleted when the ``with`` block exits.

    Each saved table truncates the lineage, so losing an executor only reruns tasks from the current step.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = make_unique_path(spark, f"{purpose}-steps")
        self._tables = 0
        self._state: str | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._remove(self._folder)

    def save(self, frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize ``frame`` and return a DataFrame that is valid until the ``with`` block exits."""
        self._tables += 1
        return _write(frame, f"{self._folder}/{self._tables}", partition_by)

    def save_state(self, frame: DataFrame) -> DataFrame:
        """Checkpoint loop state with ``save`` and delete the previous checkpoint, which can no longer be read."""
        checkpoint_df = self.save(frame)
        if self._state:
            self._remove(self._state)
        self._state = f"{self._folder}/{self._tables}"
        return checkpoint_df

    def _remove(self, scratch_dir: str) -> None:
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def keep(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``frame`` in shared storage and retain the files so that lazy results can read them later."""
    return _write(frame, make_unique_path(frame.sparkSession, purpose))


def _write(frame: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    spark = frame.sparkSession
    with _shuffle_cleanup_enabled(spark):
        frame.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as a write finishes instead of waiting for garbage collection.

    The config is session-scoped, so concurrent writes are reference-counted and the last to finish restores it.
    """
    with _active_writes_lock:
        n_writes, original_value = _active_writes.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP),
        )
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
        _active_writes[spark] = n_writes + 1, original_value
    try:
        yield
    finally:
        with _active_writes_lock:
            n_writes, original_value = _active_writes.pop(spark)
            if n_writes > 1:
                _active_writes[spark] = n_writes - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP, original_value)
