"""Split conversations into parts of bounded size so that no task has to collect a very long conversation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.scratch import keep
from wattloom.operators.grids import replicate_rows
from wattloom.operators.ranking import number_rows

MAX_MESSAGES_PER_PART = 1024


def conversation_key() -> Column:
    """Build the null-safe ``conversation`` join key by wrapping ``conv_id`` in a struct."""
    return F.struct("conv_id").alias("conversation")


def split_by_length(
    messages: DataFrame,
    order_by: Sequence[str],
    max_messages: int,
    distinct: bool = False,
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into short conversations (at most ``max_messages`` rows) and long ones (``None`` if there are none).

    ``messages`` must contain ``conversation`` and the ``order_by`` columns. Rows of long conversations get a
    zero-based ``part`` from their rank in that order. If ``distinct`` is set, those rows are deduplicated first.
    """
    if max_messages < 1:
        raise ValueError("A part has at least one message.")
    sizes = messages.groupBy("conversation").count()
    long_keys = keep(
        sizes.filter(F.col("count") > max_messages).select("conversation"),
        "long-conversations",
    )
    if long_keys.isEmpty():
        return messages, None
    counts = (
        messages.join(long_keys, "conversation", "left_semi")
        .groupBy(*messages.columns)
        .count()
    )
    replicated = replicate_rows(
        counts,
        F.lit(1) if distinct else F.col("count"),
        "copy",
        spread_by=messages.columns,
    )
    ranked = number_rows(replicated, ["conversation"], [*order_by, "copy"], "rank")
    parts = ranked.select(*messages.columns, F.expr(f"rank DIV {max_messages} AS part"))
    return messages.join(long_keys, "conversation", "left_anti"), parts
