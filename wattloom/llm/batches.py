"""Apply NumPy and Arrow functions to a DataFrame in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom.workers import add_package_to_worker_path

# Intermediate arrays can be tens of times larger than the input text.
_SLICE_BYTES = 3 << 20
_ROWS_PER_BATCH = 1024

Columns = Mapping[str, pa.Array | np.ndarray | list]


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each batch slice: up to a few megabytes of whole rows, or a single oversized row."""
    return _map_in_arrow(
        df,
        lambda batches: (
            func(part) for batch in batches for part in _split_batch(batch)
        ),
        schema,
    )


def derive_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Columns],
    added_schema: str,
    keep_inputs: bool = False,
) -> DataFrame:
    """Add the columns declared in ``added_schema`` by applying ``func`` to the ``input_cols`` arrays.

    To filter or expand rows, ``func`` also returns ``row``: the input row index of each output row.
    """
    passthrough_fields = [
        field for field in df.schema if keep_inputs or field.name not in input_cols
    ]
    names = [field.name for field in passthrough_fields]

    def add_columns(batch: pa.RecordBatch) -> Columns:
        derived = func(*(batch[name] for name in input_cols))
        indices = derived.get("row")
        return {
            name: batch[name] if indices is None else batch[name].take(indices)
            for name in names
        } | dict(derived)

    return map_slices(
        df,
        add_columns,
        StructType([*passthrough_fields, *StructType.fromDDL(added_schema)]),
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
    tasks: int | None = None,
) -> DataFrame:
    """Group by integer ``keys`` and stream each group's batches to ``func``, sorted by ``order_by``.

    Groups are hash-partitioned by default, which can cause skew when there are only a few large groups.
    If ``tasks`` is set, the first key is used as the partition ID instead.
    """

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        keyed_slices = (
            part for batch in batches for part in _split_by_key(batch, keys)
        )
        for _, group in groupby(keyed_slices, key=itemgetter(0)):
            yield from func(rows for _, rows in group)

    partitioned_df = (
        df.repartitionById(tasks, F.col(keys[0]).cast("int"))
        if tasks
        else df.repartition(*keys)
    )
    return _map_in_arrow(
        partitioned_df.sortWithinPartitions(*keys, *order_by), apply_to_groups, schema
    )


def map_row_groups(
    df: DataFrame,
    key: str,
    order_by: Column | str,
    func: Callable[[Iterator[dict]], Iterable[dict]],
    schema: StructType | str,
) -> DataFrame:
    """Like ``map_groups``, but the key can be any type and ``func`` consumes and yields rows as dictionaries."""

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        input_rows = (
            row
            for batch in batches
            for part in _split_batch(batch)
            for row in part.to_pylist()
        )
        output_rows = (
            row
            for _, group in groupby(input_rows, itemgetter(key))
            for row in func(group)
        )
        for chunk in batched(output_rows, _ROWS_PER_BATCH):
            yield {name: [row[name] for row in chunk] for name in chunk[0]}

    return _map_in_arrow(
        df.repartition(key).sortWithinPartitions(key, order_by), apply_to_groups, schema
    )


def sum_counts(counts: DataFrame) -> DataFrame:
    """Sum ``count`` by integer ``key`` for rows that were pre-aggregated within each task.

    Most keys are distinct at that point, so a radix sort is much cheaper than a two-phase hash aggregation.
    """

    def sum_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        carry = dict.fromkeys(("key", "count"), np.empty(0, np.int64))
        for batch in batches:
            keys, values = (
                np.concatenate([carry[name], batch[name].to_numpy()]) for name in carry
            )
            group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            keys = keys[group_starts]
            values = np.add.reduceat(values, group_starts)
            yield {"key": keys[:-1], "count": values[:-1]}
            carry = {"key": keys[-1:], "count": values[-1:]}
        yield carry

    return _map_in_arrow(
        counts.repartition("key").sortWithinPartitions("key"),
        sum_by_key,
        "key long, count long",
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in a flattened array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the ranges ``[start, start + length)`` into one flat array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def _map_in_arrow(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    add_package_to_worker_path(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.num_rows == 1 or batch.nbytes <= _SLICE_BYTES:
        yield batch
    else:
        yield from _split_batch(batch.slice(0, batch.num_rows // 2))
        yield from _split_batch(batch.slice(batch.num_rows // 2))


def _split_by_key(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    key_values = np.column_stack([batch[key].to_numpy() for key in keys])
    starts = [0, *(np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1)]
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield key_values[start].tolist(), batch.slice(start, end - start)
