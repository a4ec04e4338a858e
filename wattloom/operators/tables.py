"""Generic DataFrame operators."""

import math
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wattloom.functions.columns import quoted

# Strings that are treated as missing values.
MISSING_MARKERS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "NULL",
    "null",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A deduplication task holds all of its distinct rows in memory, at over twenty times their Parquet size.
_DISTINCT_CELLS_PER_TASK = 1 << 22

# Per-row memory overhead, measured in cells.
_ROW_OVERHEAD_CELLS = 8


def nan_to_null(frame: DataFrame) -> DataFrame:
    """Replace NaN with null. NaN would otherwise propagate into means and exceed every threshold."""
    columns = ((quoted(name), dtype) for name, dtype in frame.dtypes)
    return frame.selectExpr(
        *(
            f"nanvl({name}, NULL) AS {name}" if dtype in ("double", "float") else name
            for name, dtype in columns
        )
    )


def deduplicate_hours(hours: DataFrame) -> DataFrame:
    """Replace NaN with null in saved hourly rows and drop exact duplicates. Eagerly counts the rows.

    A small table is deduplicated map-side, before the shuffle. A larger one is first repartitioned by house and
    hour according to its cell count, so per-task memory does not grow with the table; a very large one also goes
    through ``pre_shuffle``. The output per house is bounded by the calendar, at 8,784 rows a year.
    """
    rows = nan_to_null(hours)
    tasks = (
        hours.count()
        * (len(hours.columns) + _ROW_OVERHEAD_CELLS)
        // _DISTINCT_CELLS_PER_TASK
        + 1
    )
    if tasks == 1:
        return rows.distinct()
    pre_shuffled = pre_shuffle(
        rows, _round_up_to_core_multiple(rows, tasks), "house", "ts"
    )
    return repartition_by_key(pre_shuffled, tasks, "house", "ts").distinct()


def numeric_columns(frame: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns that are not in ``exclude``."""
    return [
        f.name
        for f in frame.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def all_present(cells: Column) -> Column:
    """Check that a string array contains no nulls or missing-value markers."""
    return F.forall(cells, lambda cell: cell.isNotNull() & ~cell.isin(*MISSING_MARKERS))


def drop_incomplete_rows(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of the given string columns."""
    return frame.filter(all_present(F.array(*columns)))


def union_by_name(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def upsert(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge two tables that are unique on ``keys``. Non-null new values overwrite old ones.

    The ``in_old`` and ``in_new`` flags indicate which tables contain the row.
    """
    value_columns = [name for name in old.columns if name not in keys]
    old_packed, new_packed = (
        df.select(*keys, F.struct(*map(quoted, value_columns)).alias(name))
        for df, name in ((old, "old"), (new, "new"))
    )
    merged_columns = (
        F.coalesce(F.col("new")[name], F.col("old")[name]).alias(name)
        for name in value_columns
    )
    source_flags = (
        F.col(name).isNotNull().alias(f"in_{name}") for name in ("old", "new")
    )
    return old_packed.join(new_packed, list(keys), "full").select(
        *keys, *merged_columns, *source_flags
    )


def top_n_per_key(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``count`` rows per key, with a 1-based row number in ``rank_column``.

    Spark applies this limit in every task before the shuffle, so a hot key costs no more than any other.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return frame.withColumn(rank_column, row_number).filter(F.col(rank_column) <= count)


def first_row_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given order."""
    return top_n_per_key(frame, keys, order, 1, "_rank").drop("_rank")


def filter_latest_version(
    frame: DataFrame, keys: Sequence[str], version_column: str
) -> DataFrame:
    """Keep all rows with each key's highest version. Unlike a window, a join lets Spark split skewed keys."""
    latest = frame.groupBy(*keys).agg(F.max(version_column).alias(version_column))
    return frame.join(latest, [*keys, version_column], "left_semi")


def sort_by_time(hours: DataFrame, keys: Sequence[str] = ("house",)) -> DataFrame:
    """Sort each hourly series by time within a single partition and add a 0-based ``row_no``."""
    row_no = F.row_number().over(Window.partitionBy(*keys).orderBy("ts")) - 1
    return hours.select(row_no.cast("long").alias("row_no"), "*").sortWithinPartitions(
        *keys, "ts"
    )


def repartition_by_key(frame: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Repartition by key, rounding ``tasks`` up to a multiple of the core count. If it is 1, Spark picks the count."""
    return (
        frame.repartition(_round_up_to_core_multiple(frame, tasks), *keys)
        if tasks > 1
        else frame.repartition(*keys)
    )


def pre_shuffle(frame: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    """Redistribute large input splits by key ahead of a shuffle into ``num_partitions`` partitions.

    Up to ``spark.shuffle.sort.bypassMergeThreshold`` partitions, a map task writes rows directly. Above that, it
    buffers them first, and a Parquet split decompresses to gigabytes. In that case, add an intermediate shuffle at
    the threshold if it at least halves the largest task's input. Eagerly counts the rows per split to decide.
    """
    bypass_threshold = int(
        frame.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    if num_partitions <= bypass_threshold:
        return frame
    total_rows, max_rows = (
        frame.groupBy(F.spark_partition_id())
        .count()
        .select(F.sum("count"), F.max("count"))
        .first()
    )
    if not total_rows or max_rows * bypass_threshold < 2 * total_rows:
        return frame
    # Partition on a temporary column, or Spark would collapse this shuffle into the next one.
    return (
        frame.withColumn("_lane", F.hash(*keys))
        .repartition(bypass_threshold, "_lane")
        .drop("_lane")
    )


def ensure_min_parallelism(frame: DataFrame) -> DataFrame:
    """Repartition a scan that would use fewer than half the cores, ahead of expensive per-row work.

    A large table already has enough splits and is not shuffled.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    is_underpartitioned = (
        not frame.isStreaming and frame.rdd.getNumPartitions() < cores / 2
    )
    return frame.repartition(cores) if is_underpartitioned else frame


def _round_up_to_core_multiple(frame: DataFrame, tasks: int) -> int:
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return math.ceil(tasks / cores) * cores
