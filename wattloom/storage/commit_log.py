"""Commit log that tracks completed batches so jobs can be restarted safely."""

import hashlib
import json
import logging
import uuid

from pyspark.sql import SparkSession

from wattloom.storage import files

_LOGGER = logging.getLogger(__name__)


class CommitLog:
    """Versioned commits under ``root``, each storing a completed batch's name and resulting state.

    A job writes its data before committing. Commits are atomic, so data from an interrupted attempt is
    never read. The log supports a single writer and any number of concurrent readers.

    Batch names are retained indefinitely. Every commit except the latest has a receipt, an index file that maps
    its batch name to its version, so lookups take constant time regardless of log length.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._count = len(files.list_names(spark, f"{root}/commits"))

    def __len__(self) -> int:
        while files.exists(self._spark, self._commit_path(self._count)):
            self._count += 1
        return self._count

    def __contains__(self, batch: str) -> bool:
        return self.state_after(batch) is not None

    def batches(self) -> list[str]:
        """Return the names of committed batches, oldest first. This reads every commit."""
        return [self._read(version)["batch"] for version in range(len(self))]

    def state(self) -> dict:
        """Return the latest committed state, or an empty dict if there are no commits."""
        return self._newest()["state"]

    def state_after(self, batch: str) -> dict | None:
        """Return the state committed by ``batch``, or None if it has not been committed."""
        latest_commit = self._newest()
        receipt_path = self._receipt_path(batch)
        if latest_commit["batch"] == batch:
            return latest_commit["state"]
        if files.exists(self._spark, receipt_path):
            return self._read(int(files.read_text(self._spark, receipt_path)))["state"]
        return None

    def commit(self, batch: str, state: dict) -> None:
        """Record a completed batch and its resulting state."""
        version = len(self)
        if version and not files.exists(
            self._spark, receipt_path := self._receipt_path(self._newest()["batch"])
        ):
            files.write_text_atomically(self._spark, receipt_path, str(version - 1))
        files.write_text_atomically(
            self._spark,
            self._commit_path(version),
            json.dumps({"batch": batch, "state": state}),
        )
        _LOGGER.info("Committed %s to %s", batch, self._root)

    def new_data_name(self) -> str:
        """Generate a unique data folder name for one batch attempt."""
        return uuid.uuid4().hex

    def data_names(self) -> list[str]:
        """List the names of all data folders under this log, including uncommitted ones."""
        return files.list_names(self._spark, f"{self._root}/data")

    def data_path(self, name: str) -> str:
        """Return the path of the named data folder."""
        return f"{self._root}/data/{name}"

    def _commit_path(self, version: int) -> str:
        return f"{self._root}/commits/{version:010d}.json"

    def _receipt_path(self, batch: str) -> str:
        return f"{self._root}/receipts/{hashlib.sha256(batch.encode()).hexdigest()}"

    def _read(self, version: int) -> dict:
        return json.loads(files.read_text(self._spark, self._commit_path(version)))

    def _newest(self) -> dict:
        count = len(self)
        return self._read(count - 1) if count else {"batch": None, "state": {}}
