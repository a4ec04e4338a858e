"""Change data capture for a meter tree, exposed as a stream.

Spark's file source is unsuitable: it skips hidden file names, fails on partially written files, never reprocesses
a modified file and tracks every path on the driver. Instead, the executors list the tree and diff the listing
against a journal. Each folder with an added, modified or deleted file gets a new entry listing all its current
files. Spark streams the journal, and each entry supersedes the data previously ingested from its folder.

To avoid reading the full history on each poll, the latest entries of every 16 polls are compacted into a summary,
every 16 summaries into another, and so on. After a million polls, the current state spans fewer than 80 tables.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.channels import DEFAULT_TIME_ZONE
from wattloom.operators.listing import unread_files, with_file_status
from wattloom.operators.tables import union_by_name, filter_latest_version
from wattloom.schemas import LONG, TEXT, struct, get_column_types
from wattloom.sources.file_tree import LISTING_SCHEMA, list_files
from wattloom.sources.meter_tree import (
    DayFolders,
    inspect_meter_files,
    read_day_folders,
    with_modification_time,
)
from wattloom.sources.parquet_files import (
    UNLIMITED_FILE_AGE,
    read_parquet,
    save_parquet,
)
from wattloom.storage import files
from wattloom.storage.commit_log import CommitLog
from wattloom.storage.workspace import temporary_folder

# Each entry has one row per file plus a marker row with a null size, so a folder with no files left is still recorded.
_JOURNAL = struct(
    folder=TEXT, poll=LONG, **get_column_types(LISTING_SCHEMA), records=LONG
)
_PARTS_PER_SUMMARY = 16


@dataclass(frozen=True)
class TreeStream:
    """A meter tree used as a streaming source, with modification times converted to ``time_zone``.

    The job's output stays in sync with the tree's current contents. With ``keep_removed``, data from fully
    deleted folders is retained, which is useful when old days are purged from the tree.
    """

    root: str
    time_zone: str = DEFAULT_TIME_ZONE
    keep_removed: bool = False


class TreeJournal:
    """A tree's change log, stored under ``output``. Changes are detected by file size and modification time."""

    def __init__(self, spark: SparkSession, tree: TreeStream, output: str):
        self._spark = spark
        self._tree = tree
        self._output = output
        self._path = f"{output}/journal"
        self._summary_log = CommitLog(spark, f"{output}/journal_summaries")

    def poll(self) -> None:
        """Append changed folders to the journal and record files that yield no samples in ``unread_files``.

        Only footers in changed folders are read. Each entry is written to a single file, so an interrupted poll
        never leaves a partial entry, and the next poll picks up the remaining changes.
        """
        with temporary_folder(self._spark, "poll") as workspace:
            folder = F.regexp_replace("file_path", r"[^/]*\z", "")
            listing = list_files(
                self._spark, self._tree.root, workspace=workspace
            ).withColumn("folder", folder)
            occurrence_counts = (
                listing.union(self._current().select(*listing.columns))
                .groupBy(*listing.columns)
                .count()
            )
            changed_folders = (
                occurrence_counts.filter("count = 1").select("folder").distinct()
            )
            if self._tree.keep_removed:
                changed_folders = changed_folders.join(listing, "folder", "left_semi")
            changed_folders = save_parquet(changed_folders, f"{workspace}/changed")
            if not changed_folders.isEmpty():
                self._enter(
                    changed_folders,
                    listing.join(changed_folders, "folder", "left_semi"),
                )
        save_parquet(unread_files(self.files()), f"{self._output}/unread_files.parquet")

    def files(self) -> DataFrame:
        """Return the tree's files as of the last poll, with their ``records`` and ``status``."""
        return with_file_status(
            with_modification_time(self._current(), self._tree.time_zone)
        )

    def entries(self) -> DataFrame:
        """Return the journal as a streaming DataFrame."""
        reader = self._spark.readStream.schema(_JOURNAL).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        return reader.parquet(f"{files.escape_glob(self._path)}/*")

    def read(self, entries: DataFrame) -> DayFolders:
        """Read the day folders referenced by a micro-batch of journal entries.

        A file modified since the poll is read in its current state. The next poll records its folder again.
        """
        latest_entries = filter_latest_version(
            entries.select(*_JOURNAL.names), ["folder"], "poll"
        )
        return read_day_folders(
            with_modification_time(latest_entries, self._tree.time_zone),
            self._tree.root,
        )

    def _summaries(self) -> dict[str, int]:
        """Map each active summary's name to the last poll it covers."""
        return self._summary_log.state()

    def _entries_after(self, poll: int) -> DataFrame:
        """Read entries after ``poll``, including each folder's latest, using summaries where available."""
        summaries = self._summaries()
        names = files.list_names(self._spark, self._path)
        last_compacted_poll = max(summaries.values(), default=0)
        paths = [
            self._summary_log.data_path(name)
            for name, last_poll in summaries.items()
            if last_poll > poll
        ]
        paths += [
            f"{self._path}/{name}"
            for name in names
            if int(name.partition("-")[0]) > last_compacted_poll
        ]
        return read_parquet(self._spark, _JOURNAL, *map(files.escape_glob, paths))

    def _current(self) -> DataFrame:
        return filter_latest_version(self._entries_after(0), ["folder"], "poll").filter(
            "size_bytes IS NOT NULL"
        )

    def _enter(self, folders: DataFrame, listing: DataFrame) -> None:
        poll_number = (self._entries_after(0).select(F.max("poll")).first()[0] or 0) + 1
        marker_rows = folders.withColumn("file_path", F.col("folder"))
        entries = union_by_name(
            inspect_meter_files(listing, self._tree.root), marker_rows
        )
        repartitioned = (
            entries.withColumn("poll", F.lit(poll_number))
            .to(_JOURNAL)
            .repartition("folder")
        )
        repartitioned.write.option("maxRecordsPerFile", 0).parquet(
            f"{self._path}/{poll_number:010d}-{uuid.uuid4().hex}"
        )
        if poll_number % _PARTS_PER_SUMMARY == 0:
            self._summarise(poll_number)

    def _summarise(self, poll: int) -> None:
        """Compact recent entries into a summary. If interrupted, the inputs stay active until the next compaction."""
        poll_span = _PARTS_PER_SUMMARY
        while poll % (poll_span * _PARTS_PER_SUMMARY) == 0:
            poll_span *= _PARTS_PER_SUMMARY
        retained_summaries = {
            name: last_poll
            for name, last_poll in self._summaries().items()
            if last_poll <= poll - poll_span
        }
        entries = self._entries_after(max(retained_summaries.values(), default=0))
        name = self._summary_log.new_data_name()
        filter_latest_version(entries, ["folder"], "poll").hint(
            "rebalance"
        ).write.parquet(self._summary_log.data_path(name))
        self._summary_log.commit(f"poll-{poll}", retained_summaries | {name: poll})
