"""Shared column expressions and helpers for the corpus operators."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"

Operator = Callable[..., DataFrame]


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Null text yields an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def lines(text: Column) -> Column:
    """Split text on line feeds. Null text yields a single empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def expand_struct(struct_col: Column) -> Column:
    """Expand an expensive struct into columns. Downstream filters cannot inline it, so it is evaluated once."""
    return F.inline(F.array(struct_col))


def document_key() -> Column:
    """Build the ``document`` key, which sorts by ``doc_id`` and distinguishes different texts with the same id.

    A 64-bit hash is required. With 32 bits, a collision is likely among 100,000 texts with the same or a null id.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("variant"),
    ).alias("document")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``document`` and ``text`` from rows where both ``doc_id`` and ``text`` are non-null."""
    return docs.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        document_key(), "text"
    )


def join_document_results(
    keyed_df: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join rows to their per-document results on the ``document`` key.

    The results grow with the corpus and compress so well that file size is a misleading signal for a broadcast.
    A shuffle hash join also avoids sorting the texts.
    """
    return keyed_df.join(results_df.hint("shuffle_hash"), "document", how)


def isolate_columns(*input_cols: str) -> Callable[[Operator], Operator]:
    """Decorate an operator so that all columns except ``input_cols`` have temporary aliases while it runs.

    The original names are restored afterwards. Columns that collide with the operator's output columns are dropped.
    """

    def decorator(operator: Operator) -> Operator:
        @wraps(operator)
        def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
            aliases = [
                name if name in input_cols else f"_other_{index}"
                for index, name in enumerate(df.columns)
            ]
            alias_to_name = {
                alias: name
                for alias, name in zip(aliases, df.columns)
                if name not in input_cols
            }
            result = operator(df.toDF(*aliases), *args, **kwargs)
            output_cols = {
                name.lower() for name in result.columns if name not in alias_to_name
            }
            result = result.drop(
                *(
                    alias
                    for alias, name in alias_to_name.items()
                    if name.lower() in output_cols
                )
            )
            return result.toDF(
                *(alias_to_name.get(name, name) for name in result.columns)
            )

        return wrapper

    return decorator
