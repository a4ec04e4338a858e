"""Test row numbering and encoding at cardinalities too high for a single task or a dense vector."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, configured, task_sizes
from wattloom.operators.encoding import (
    encode_matrix,
    fit_categories,
    fit_feature_dictionary,
    one_hot_encode,
)
from wattloom.operators.ranking import number_rows


def test_range_partitioned_numbering_matches_window_row_number(spark):
    df = spark.range(5000).selectExpr(
        "nullif(least(id % 7, 2), 0) AS key", "nullif(hash(id), hash(3L)) AS value"
    )
    expected_df = df.withColumn(
        "place",
        F.row_number().over(Window.partitionBy("key").orderBy(F.desc("value"))) - 1,
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert_rows_equal(
            number_rows(df, ["key"], [F.desc("value")], "place"), expected_df
        )


def test_high_cardinality_encoding_is_distributed_and_sparse(spark):
    df = spark.range(1_000_002).selectExpr(
        "id", "if(id < 1000001, lpad(string(id), 7, '0'), NULL) AS name"
    )
    categories_df = fit_categories(df.filter("id < 1000000"), ["name"])
    assert max(task_sizes(categories_df)) < 500_000
    encoded_df = one_hot_encode(df, categories_df, {"name": "vector"}, sparse=True)
    mismatched_df = encoded_df.filter("vector.indices <> array(int(id))").select(
        "id", "vector.*"
    )
    assert_rows_equal(
        mismatched_df, [(1_000_000, 1_000_000, []), (1_000_001, 1_000_000, [])]
    )


def test_matrix_omits_nulls_nans_zeros_and_unseen_categories(spark):
    training_rows = [
        (-1.5, "B", 10),
        (0.0, "a", 9),
        (float("nan"), "a", 10),
        (None, None, 9),
    ]
    df = spark.createDataFrame(
        [*training_rows, (2.0, "b", 8)], "`x.y` double, kind string, size int"
    )
    dictionary = fit_feature_dictionary(
        df.filter("size > 8"), ["x.y", "size"], [["size"], ["kind", "size"]]
    )
    assert_rows_equal(
        encode_matrix(df, dictionary).select("width", "indices", "entries"),
        [
            (7, [0, 1, 3, 4], [-1.5, 10.0, 1.0, 1.0]),
            (7, [1, 2, 5], [9.0, 1.0, 1.0]),
            (7, [1, 3, 6], [10.0, 1.0, 1.0]),
            (7, [1, 2], [9.0, 1.0]),
            (7, [0, 1], [2.0, 8.0]),
        ],
    )
    empty_dictionary = fit_feature_dictionary(df.limit(0), [], [["kind"]])
    assert_rows_equal(
        encode_matrix(df.limit(1), empty_dictionary).select("width", "indices"),
        [(0, [])],
    )
    with pytest.raises(ValueError, match="twice"):
        fit_feature_dictionary(df, ["size", "size"], [])
