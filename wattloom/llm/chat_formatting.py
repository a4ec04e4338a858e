"""Format multi-party conversations as training examples, one from each participant's perspective.

The target participant gets the ``assistant`` role, and only their messages contribute to the loss. The others are
named ``user`` roles. Only built-in functions are used, and messages are aggregated once for all perspectives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.llm.columns import expand_struct, let
from wattloom.llm.conversation_parts import (
    MAX_MESSAGES_PER_PART,
    conversation_key,
    split_by_length,
)

# ChatML special tokens that delimit a message.
MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"

_SORT_COLUMNS = ("turn", "speaker", "text")
_SPAN_FIELDS = ("start", "end")


def rotate_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    system_roles: Sequence[str] = ("system",),
    part_messages: int = MAX_MESSAGES_PER_PART,
    keep_parts: bool = False,
) -> DataFrame:
    """Render each conversation once per participant from ``(conv_id, turn, <speaker_col>, text)`` rows.

    Returns ``conv_id``, ``perspective``, the ChatML ``text``, its ``mask_spans``, ``n_messages`` and
    ``n_target_chars``. The spans are half-open code point ranges covering the target participant's messages
    and their end tokens. Speakers in ``system_roles`` are rendered as ``system`` and get no perspective.

    Long conversations are rendered in parallel in parts of ``part_messages`` messages and then merged, which
    does not affect the result. If a conversation may be too large for one row, set ``keep_parts`` to return
    the parts separately, each with its own spans and a zero-based index in the ``part`` column.

    Rows are deduplicated. Ties on ``turn`` are kept and ordered by speaker and text, and null turns sort first.
    Null speakers become ``unknown`` and null text becomes empty; text is never truncated. Special tokens in
    names and text are escaped by inserting a space. Rows with a null ``conv_id`` and conversations with only
    system messages are dropped. Other columns are ignored. Empty input produces empty output.
    """
    messages = turns.filter(F.col("conv_id").isNotNull()).select(
        conversation_key(),
        F.col("turn").cast("long"),
        F.coalesce(F.col(speaker_col).cast("string"), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    short_df, long_df = split_by_length(
        messages, _SORT_COLUMNS, part_messages, distinct=True
    )
    grouped_df = _group_messages(short_df.withColumn("part", F.lit(0).cast("long")))
    examples = _build_examples(
        grouped_df.withColumn(
            "perspective", F.explode(F.array_distinct("said.speaker"))
        ),
        system_roles,
    )
    if long_df is not None:
        speakers = long_df.select(
            "conversation", F.col("speaker").alias("perspective")
        ).distinct()
        perspectives = (
            long_df.select("conversation", "part")
            .distinct()
            .join(speakers, "conversation")
        )
        parts = _build_examples(
            _group_messages(long_df).join(perspectives, ["conversation", "part"]),
            system_roles,
        )
        examples = examples.unionByName(parts if keep_parts else _merge_parts(parts))
    return examples if keep_parts else examples.drop("part")


def _group_messages(messages: DataFrame) -> DataFrame:
    return messages.groupBy("conversation", "part").agg(
        F.sort_array(F.collect_set(F.struct(*_SORT_COLUMNS))).alias("said")
    )


def _build_examples(perspectives: DataFrame, system_roles: Sequence[str]) -> DataFrame:
    example = let(
        F.transform("said", lambda message: _render_message(message, system_roles)),
        _build_example,
    )
    participants_df = perspectives.filter(
        ~F.col("perspective").isin(list(system_roles))
    )
    return participants_df.select(
        "conversation.conv_id", "part", "perspective", expand_struct(example)
    )


def _merge_parts(parts: DataFrame) -> DataFrame:
    """Merge parts into one row per conversation and perspective, offsetting spans by the preceding text length."""
    length, offset = F.length("text"), F.col("shift")
    window = Window.partitionBy("conv_id", "perspective").orderBy("part")
    shifted_spans = F.transform(
        "mask_spans",
        lambda span: F.struct(*((span[f] + offset).alias(f) for f in _SPAN_FIELDS)),
    )
    shifted_df = parts.withColumn(
        "shift", F.sum(length).over(window) - length
    ).withColumn("mask_spans", shifted_spans)
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "text", "mask_spans")))
    return shifted_df.groupBy("conv_id", "perspective").agg(
        F.min("part").alias("part"),
        F.concat_ws("", sorted_parts["text"]).alias("text"),
        F.flatten(sorted_parts["mask_spans"]).alias("mask_spans"),
        F.sum("n_messages").cast("int").alias("n_messages"),
        F.sum("n_target_chars").alias("n_target_chars"),
    )


def _render_message(message: Column, system_roles: Sequence[str]) -> Column:
    """Render a message's ``head`` line and ``body``, including the end token, for the row's perspective."""
    speaker = message["speaker"]
    is_target = speaker == F.col("perspective")
    named_user = F.concat(
        F.lit("user name="),
        _escape_special_tokens(F.regexp_replace(speaker, r"\s+", "_")),
    )
    role = (
        F.when(is_target, "assistant")
        .when(speaker.isin(list(system_roles)), "system")
        .otherwise(named_user)
    )
    return F.struct(
        F.concat(F.lit(MESSAGE_START), role, F.lit("\n")).alias("head"),
        F.concat(_escape_special_tokens(message["text"]), F.lit(MESSAGE_END)).alias(
            "body"
        ),
        is_target.alias("is_own"),
    )


def _escape_special_tokens(text: Column) -> Column:
    for token in (MESSAGE_START, MESSAGE_END):
        text = F.replace(text, F.lit(token), F.lit(f"{token[0]} {token[1:]}"))
    return text


def _build_example(rendered: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["chars"] + F.length(message["head"])
        end = start + F.length(message["body"])
        updated_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["is_own"], updated_spans).otherwise(acc["spans"])
        return F.struct((end + 1).alias("chars"), spans.alias("spans"))

    def build_result(spans: Column) -> Column:
        lines = F.transform(
            rendered,
            lambda message: F.concat(message["head"], message["body"], F.lit("\n")),
        )
        target_chars = F.aggregate(
            spans, zero, lambda total, span: total + span["end"] - span["start"]
        )
        return F.struct(
            F.concat_ws("", lines).alias("text"),
            spans.alias("mask_spans"),
            F.size(rendered).alias("n_messages"),
            target_chars.alias("n_target_chars"),
        )

    zero = F.lit(0).cast("long")
    initial = F.struct(
        zero.alias("chars"),
        F.array().cast("array<struct<start: long, end: long>>").alias("spans"),
    )
    return let(F.aggregate(rendered, initial, accumulate_spans)["spans"], build_result)
