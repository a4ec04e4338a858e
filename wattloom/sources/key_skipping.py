"""Data skipping on a string key, using sorted Parquet files and predicate pushdown.

Relies only on built-in Parquet metadata: page-level min/max statistics and each row group's dictionary
for the key column.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from wattloom.storage.workspace import materialize

_PAGE_ROWS = 512
_ROW_GROUP_ROWS = 1 << 17

# Parquet checks each key of a short IN list against page min/max statistics, and longer lists against dictionaries.
_SHORT_LIST = 10
_MAX_PAGE_KEYS = 1000
MAX_LISTED_KEYS = 50_000
_MAX_RANGES = 128


def sorted_writer(
    frame: DataFrame, key: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer that clusters rows by key, so each key spans only a few small pages."""
    parquet_options = {
        "parquet.page.row.count.limit": _PAGE_ROWS,
        "parquet.block.row.count.limit": _ROW_GROUP_ROWS,
        # Dictionary-encode only the key, since reading any page requires the column's entire dictionary.
        "parquet.enable.dictionary": False,
        f"parquet.enable.dictionary#{key}": True,
    }
    return (
        frame.sortWithinPartitions(*partition_by, key)
        .write.partitionBy(*partition_by)
        .options(**parquet_options)
    )


class KeyFilter:
    """Filters rows to those whose key matches a non-null value in a single-column DataFrame.

    Up to ``MAX_LISTED_KEYS`` keys are collected and pushed down to the scan as IN predicates. Above that limit,
    a few covering ranges are pushed down instead, and a left semi join removes the false positives.
    """

    def __init__(self, keys: DataFrame):
        (self._key,) = keys.columns
        distinct_keys = keys.dropna().distinct()
        key_values = sorted(
            row[0] for row in distinct_keys.limit(MAX_LISTED_KEYS + 1).collect()
        )
        if len(key_values) <= MAX_LISTED_KEYS:
            self._joined, self._tests = None, _build_in_predicates(
                self._key, key_values
            )
        else:
            self._joined = materialize(distinct_keys, "keys")
            self._tests = _build_range_predicates(self._key, self._joined)

    def __call__(self, df: DataFrame) -> DataFrame:
        filtered = df.filter(_combine_with_or(self._tests))
        return (
            filtered
            if self._joined is None
            else filtered.join(self._joined, self._key, "left_semi")
        )


def _build_in_predicates(key: str, key_values: Sequence[str]) -> list[str]:
    batch_size = _SHORT_LIST if len(key_values) <= _MAX_PAGE_KEYS else len(key_values)
    return [
        f"{key} IN ({', '.join(literals)})"
        for literals in batched(map(_to_sql_literal, key_values), batch_size)
    ]


def _build_range_predicates(key: str, keys: DataFrame) -> list[str]:
    """Build one range predicate per key prefix, using the longest prefix that ``_MAX_RANGES`` allows.

    Unlike equal-frequency ranges, prefix ranges end at large gaps in the key space, such as between two regions.
    """

    def get_prefix_ranges(length: int) -> DataFrame:
        return keys.groupBy(F.substring(key, 1, length)).agg(F.min(key), F.max(key))

    prefix_lengths = range(1, keys.select(F.max(F.length(key))).first()[0] + 1)
    key_ranges = get_prefix_ranges(
        bisect_right(
            prefix_lengths,
            _MAX_RANGES,
            key=lambda length: get_prefix_ranges(length).count(),
        )
    ).collect()
    return [
        f"({key} >= {_to_sql_literal(min_key)} AND {key} <= {_to_sql_literal(max_key)})"
        for _, min_key, max_key in key_ranges
    ]


def _combine_with_or(predicates: Sequence[str]) -> str:
    """Combine predicates into a balanced OR tree, since Spark and Parquet traverse expressions recursively."""
    while len(predicates) > 1:
        predicates = [f"({' OR '.join(pair)})" for pair in batched(predicates, 2)]
    return predicates[0] if predicates else "false"


def _to_sql_literal(text: str) -> str:
    escaped = "".join(
        f"\\u{ord(character):04x}" if character in "'\\$" else character
        for character in text
    )
    return f"'{escaped}'"
