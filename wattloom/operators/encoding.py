"""One-hot encoding, with fitted categories stored in a DataFrame that can be saved and reused.

Category indexing is distributed and lookups use a join, so there is no limit on cardinality.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.columns import quoted
from wattloom.operators.ranking import number_rows
from wattloom.operators.tables import union_by_name

# Broadcast the categories if their estimated size (string bytes plus per-row overhead) is within this limit.
_MAX_BROADCAST_BYTES = 16 << 20
_BYTES_PER_ROW = 64


def fit_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each string column's distinct non-null values, with a 0-based ``position`` in code point order."""
    values = (
        df.unpivot([], list(columns), "column_name", "category").dropna().distinct()
    )
    indexed = number_rows(values, ["column_name"], ["category"], "position")
    return indexed.withColumn("position", F.col("position").cast("int"))


def one_hot_encode(
    df: DataFrame,
    categories: DataFrame,
    output_cols: Mapping[str, str],
    sparse: bool = False,
) -> DataFrame:
    """Add a one-hot array for each entry in ``output_cols``, which maps input to output column names.

    No category is dropped. Null and unseen values encode as all zeros. With ``sparse``, the output is a struct of
    the array's ``width`` and nonzero ``indices``, so its size does not grow with the number of categories.
    """
    counts = (
        F.count_if(F.col("column_name") == input_col) for input_col in output_cols
    )
    total_bytes, *sizes = categories.select(_estimate_lookup_bytes(), *counts).first()
    for (input_col, output_col), size in zip(output_cols.items(), sizes):
        lookup = categories.filter(F.col("column_name") == input_col)
        vector = (_sparse_one_hot if sparse else _one_hot)(F.col("_position"), size)
        indexed = _with_category_index(
            df, F.col(quoted(input_col)), lookup, total_bytes or 0, "_position"
        )
        df = indexed.withColumn(output_col, vector).drop("_position")
    return df


def fit_feature_dictionary(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[Sequence[str]]
) -> DataFrame:
    """Return one row per matrix column: ``position`` (0-based), ``feature`` (its input columns) and ``category``.

    The ``numeric`` columns come first, with a null category. Each entry in ``categorical`` then adds a block with
    one column per distinct combination of its input values, sorted ascending. Combinations with nulls are dropped.
    """
    features = [*([name] for name in numeric), *map(list, categorical)]
    if (
        not features
        or not all(features)
        or len({*numeric}) + len({*map(tuple, categorical)}) < len(features)
    ):
        raise ValueError("A matrix needs at least one feature, and none of them twice.")
    blocks, sort_cols = [], ["block"]
    for block_id, feature in enumerate(features):
        block = df.sparkSession.range(1, numPartitions=1).selectExpr(
            "CAST(NULL AS array<string>) AS category"
        )
        if block_id >= len(numeric):
            sort_cols.append(f"values_{block_id}")
            values = df.select(*map(quoted, feature)).dropna().distinct()
            block = values.select(
                _category(feature).alias("category"), F.struct("*").alias(sort_cols[-1])
            )
        blocks.append(
            block.withColumns({"block": F.lit(block_id), "feature": F.lit(feature)})
        )
    indexed = number_rows(union_by_name(*blocks), [], sort_cols, "position")
    return indexed.select(F.col("position").cast("int"), "feature", "category")


def encode_matrix(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Encode each row as a sparse vector using a feature dictionary, adding ``width``, ``indices`` and ``entries``.

    Indices are ascending and omit null, NaN and zero entries. A null or unseen category leaves its block empty.
    """
    features = dictionary.groupBy(
        "feature", F.col("category").isNull().alias("is_numeric")
    ).agg(
        F.min("position").alias("first"),
        F.count("*").alias("width"),
        _estimate_lookup_bytes().alias("bytes"),
    )
    indexed, cells, width = df, [], 0
    for feature in sorted(features.collect(), key=lambda feature: feature.first):
        width += feature.width
        if feature.is_numeric:
            index = F.lit(feature.first)
            entry = F.col(quoted(*feature.feature)).cast("double")
        else:
            index_col = f"_position_{feature.first}"
            lookup = dictionary.filter(
                F.col("position").between(feature.first, width - 1)
            )
            indexed = _with_category_index(
                indexed, _category(feature.feature), lookup, feature.bytes, index_col
            )
            index = F.col(index_col)
            entry = F.when(F.col(index_col).isNotNull(), 1.0)
        cells.append(F.struct(index.alias("index"), entry.alias("entry")))
    cell_array = F.array(*cells).cast("array<struct<index: int, entry: double>>")
    encoded = indexed.withColumn(
        "_cells",
        F.filter(cell_array, lambda cell: (cell.entry != 0) & ~F.isnan(cell.entry)),
    )
    matrix_cols = {
        "width": F.lit(width),
        "indices": F.col("_cells.index"),
        "entries": F.col("_cells.entry"),
    }
    return encoded.withColumns(matrix_cols).drop(
        *set(encoded.columns).difference(df.columns)
    )


def _category(feature: Sequence[str]) -> Column:
    return F.array(*(F.col(quoted(name)).cast("string") for name in feature))


def _estimate_lookup_bytes() -> Column:
    return F.sum(F.octet_length(F.col("category").cast("string")) + _BYTES_PER_ROW)


def _with_category_index(
    df: DataFrame, value: Column, categories: DataFrame, size_bytes: int, name: str
) -> DataFrame:
    """Add the category index of ``value``. Large lookups use a sort-merge join, where Spark splits skewed keys."""
    positions = categories.select(
        F.col("category").alias("_category"), F.col("position").alias(name)
    )
    lookup = positions.hint(
        "broadcast" if size_bytes <= _MAX_BROADCAST_BYTES else "merge"
    )
    return (
        df.withColumn("_category", value)
        .join(lookup, "_category", "left")
        .drop("_category")
    )


def _one_hot(position: Column, size: int) -> Column:
    return F.transform(
        F.array_repeat(F.lit(0), size),
        lambda _, index: index.eqNullSafe(position).cast("int"),
    )


def _sparse_one_hot(position: Column, size: int) -> Column:
    return F.struct(
        F.lit(size).alias("width"), F.array_compact(F.array(position)).alias("indices")
    )
