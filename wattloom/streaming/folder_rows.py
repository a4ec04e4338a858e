"""Storage for rows ingested from a tree's day folders. Reprocessing a folder replaces its rows."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattloom.functions.times import start_of_day, parse_date_key
from wattloom.operators.tables import union_by_name, filter_latest_version
from wattloom.schemas import BOOLEAN, LONG, TEXT, TIME, struct, get_column_types
from wattloom.storage.partitioned_table import PartitionedTable
from wattloom.storage.workspace import cached


def key_by_folder(rows: DataFrame) -> DataFrame:
    """Replace ``house`` with the day folder's path, so that per-house computations run per folder."""
    return rows.withColumn("house", F.concat_ws("/", "house", "date_key"))


class FolderVersionedTable:
    """A table of rows with ``house`` and ``ts`` columns that exposes only the latest batch of each source folder.

    Rows are partitioned by date, but a folder may contain timestamps from any date. Each batch therefore also writes
    a tombstone to every date its folders have ever had rows for, so that each partition can be read independently.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self._schema = schema
        stored_schema = struct(
            **get_column_types(schema), _batch=LONG, _is_mark=BOOLEAN
        )
        self.stored = PartitionedTable(
            spark,
            f"{root}/rows",
            stored_schema,
            F.to_date("ts"),
            _filter_latest_batches,
        )
        folder_date = parse_date_key(F.substring_index("house", "/", -1))
        self._dates = PartitionedTable(
            spark,
            f"{root}/dates",
            struct(house=TEXT, ts=TIME),
            folder_date,
            _deduplicate,
        )

    def replace(self, batch_id: int, folders_df: DataFrame, rows: DataFrame) -> None:
        """Replace the folders' data with ``rows``. Both inputs must use ``key_by_folder``. Idempotent on replay."""
        if str(batch_id) in self.stored.log:
            return
        # Record dates per attempt, since a replay may find different timestamps in the same files.
        attempt_id = self._dates.log.new_data_name()
        keys_df = folders_df.select("house")
        with cached(rows):
            dates_df = rows.select("house", start_of_day(F.col("ts")).alias("ts"))
            self._dates.merge(attempt_id, union_by_name(dates_df, keys_df).distinct())
            known_dates_df = self._dates.read(self._dates.changed_by(attempt_id)).join(
                keys_df, "house", "left_semi"
            )
            changes_df = union_by_name(
                rows, known_dates_df.dropna().withColumn("_is_mark", F.lit(True))
            )
            self.stored.merge(
                str(batch_id), changes_df.withColumn("_batch", F.lit(batch_id))
            )

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Return the current rows with their original ``house`` values, optionally limited to the given dates."""
        df = (
            self.stored.read(dates)
            .filter("_is_mark IS NULL")
            .select(*self._schema.names)
        )
        return df.withColumn("house", F.substring_index("house", "/", 1))


def _filter_latest_batches(rows: DataFrame) -> DataFrame:
    return filter_latest_version(
        rows.withColumn("_date", F.to_date("ts")), ["house", "_date"], "_batch"
    )


def _deduplicate(rows: DataFrame) -> DataFrame:
    return rows.distinct()
