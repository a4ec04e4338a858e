"""Helpers for building and checking small test corpora. All texts are synthetic."""

import re
from collections.abc import Iterable
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_rows_equal

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "document",
    "_salt",
    "_other_0",
    "row",
    "root",
    "numbers",
    "repeats",
    "stream",
    "original",
    "a.b `c`",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\n",
    "one",
    "\x0bform\x0cfeed\r\n",
    "no break wide　space",
    "황사 😀 ▁ \x00",
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a two-partition DataFrame with ``doc_id``, ``text`` and the ``CONFLICTING_COLUMNS``."""
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(list(rows), 2), "doc_id long, text string"
    )
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def collect_and_check_passthrough(result_df: DataFrame) -> list[dict]:
    """Collect an operator's result and assert that the ``CONFLICTING_COLUMNS`` passed through unchanged."""
    rows = result_df.toArrow().to_pylist()
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_sentence(rng: Random, n_words: int) -> str:
    """Generate a sentence of random words that are unique with high probability."""
    return " ".join(f"w{rng.getrandbits(32):x}" for _ in range(n_words)) + "."


def assert_matches_corpus_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result matches a DuckDB query over the corpus tables, comparing only the query's columns."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for name in ("documents", "embeddings"):
            if name in sql:
                connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    assert_rows_equal(result_df.select(*expected.column_names), expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
