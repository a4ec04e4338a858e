"""Repair conversations with missing, duplicate, blank or truncated turns using minimum-cost edits.

``repair_paths`` computes the edits. Long conversations are split into parts, each summarised as a 4x4 cost matrix.
The matrices determine the state at every part boundary, so the parts can then be repaired independently.
Splitting does not affect the result.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattloom.llm.batches import Columns, derive_columns, map_row_groups
from wattloom.llm.columns import WHITE_SPACE
from wattloom.llm.conversation_parts import (
    MAX_MESSAGES_PER_PART,
    conversation_key,
    split_by_length,
)
from wattloom.llm.groups import with_group_stats
from wattloom.llm.repair_paths import (
    BLANK,
    DUPLICATE,
    FAULTS,
    START,
    TRUNCATED,
    MessageShape,
    cheapest_edits,
    crossings,
    next_role,
    resolve_entry_states,
)
from wattloom.llm.scratch import keep

COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_SORT_COLUMNS = ("turn", "role", "text")
_VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
_MAX_LONG = 2**63 - 1

_COUNT_FIELDS = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
_NEIGHBOUR_SCHEMA = "struct<turn: long, role: string>"
_PART_CONTEXT_SCHEMA = (
    f"struct<entry: string, leaving: string, previous: {_NEIGHBOUR_SCHEMA}>"
)


def repair_conversations(
    turns: DataFrame, part_messages: int = MAX_MESSAGES_PER_PART
) -> DataFrame:
    """Repair ``(conv_id, turn, role, text)`` rows into an optional system message followed by user-assistant pairs.

    Each row gets the first fault that applies: ``blank`` (only ASCII whitespace), ``duplicate`` (same role and text
    as an earlier row) or ``truncated`` (no trailing ``.``, ``!`` or ``?``). Keeping a row costs 0, changing its role
    to user or assistant 2, inserting an empty message 2 and deleting a row 3. Blank and duplicate rows are always
    deleted, and retaining a truncated row adds 1. Roles are compared by their first character.

    Returns ``conv_id``, ``part``, the repaired ``messages``, an ``audit`` string with one initial per edit, and the
    ``COUNT_COLUMNS``: missing turn numbers, faults, ``illegal`` role transitions and the minimum ``cost``. Cost ties
    are broken by the ASCII order of the audit. Each conversation yields one part, numbered from 0, per
    ``part_messages`` rows. For the full result, concatenate messages and audits in part order and sum the counts.

    Rows are sorted by turn (nulls first), then role and text. Identical rows count as duplicates. A null role or
    text is treated as empty, long texts are never shortened, and rows with a null ``conv_id`` form one conversation.
    ``gaps`` is capped at the maximum long value. Other columns are ignored regardless of name, and empty input
    produces empty output.
    """
    string_cols = (
        F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(name)
        for name in _SORT_COLUMNS[1:]
    )
    messages = turns.select(
        conversation_key(), F.col("turn").cast("long"), *string_cols
    )
    short_df, long_df = split_by_length(messages, _SORT_COLUMNS, part_messages)
    parts = _group_messages(
        short_df.withColumn("part", F.lit(0).cast("long")), came_earlier=F.lit(False)
    )
    parts = parts.withColumn("surroundings", F.lit(None).cast(_PART_CONTEXT_SCHEMA))
    if long_df is not None:
        parts = parts.unionByName(_add_part_context(long_df))
    output_fields = f"messages array<struct<role: string, text: string>>, audit string, {_COUNT_FIELDS}"
    repaired = derive_columns(
        parts, ["rows", "surroundings"], _repair_parts, output_fields
    )
    return repaired.select(
        "conversation.conv_id", "part", "messages", "audit", *COUNT_COLUMNS
    )


def report_repairs(repaired: DataFrame, expected: DataFrame) -> DataFrame:
    """Return one row per ``conv_id`` in ``expected`` with its full audit, total counts and ``repaired_sha256``.

    The digest is computed incrementally over the ``role:text`` lines, one part at a time. A conversation
    with no rows gets zero counts, an empty audit and the digest of the empty string.
    """
    fields = f"{_COUNT_FIELDS}, audit string, repaired_sha256 string"
    keyed_df = repaired.select(conversation_key(), "*")
    totals = map_row_groups(
        keyed_df,
        "conversation",
        "part",
        _merge_part_reports,
        _build_keyed_schema(keyed_df, fields),
    )
    defaults = dict.fromkeys(COUNT_COLUMNS, 0) | {
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    report = (
        expected.select(conversation_key())
        .distinct()
        .join(totals, "conversation", "left")
    )
    return report.select("conversation.conv_id", *defaults).fillna(defaults)


def _group_messages(messages: DataFrame, came_earlier: Column) -> DataFrame:
    row = F.struct(*_SORT_COLUMNS, came_earlier.alias("came_earlier"))
    return messages.groupBy("conversation", "part").agg(
        F.sort_array(F.collect_list(row)).alias("rows")
    )


def _add_part_context(long_df: DataFrame) -> DataFrame:
    """Group long conversations by part and attach the context needed to repair each part independently."""
    with_first_part = with_group_stats(
        long_df, ["conversation", "role", "text"], "part", first_part=F.min("part")
    )
    parts = keep(
        _group_messages(with_first_part, F.col("first_part") < F.col("part")),
        "conversation-parts",
    )
    summaries = derive_columns(
        parts,
        ["rows"],
        _summarize_parts,
        f"crossings array<array<long>>, last {_NEIGHBOUR_SCHEMA}",
    )
    schema = _build_keyed_schema(
        parts, f"part long, surroundings {_PART_CONTEXT_SCHEMA}"
    )
    return parts.join(
        map_row_groups(summaries, "conversation", "part", _link_parts, schema),
        ["conversation", "part"],
    )


def _summarize_parts(rows: pa.Array) -> Columns:
    parts = rows.to_pylist()
    return {
        "crossings": [crossings(_get_message_shapes(part)) for part in parts],
        "last": [part[-1] for part in parts],
    }


def _link_parts(outlines: Iterator[dict]) -> Iterator[dict]:
    parts = list(outlines)
    entry_states = resolve_entry_states([part["crossings"] for part in parts])
    previous_rows = [None, *(part["last"] for part in parts)]
    for part, entry_state, exit_state, previous in zip(
        parts, entry_states, [*entry_states[1:], None], previous_rows
    ):
        yield part | {
            "surroundings": {
                "entry": entry_state,
                "leaving": exit_state,
                "previous": previous,
            }
        }


def _repair_parts(rows: pa.Array, surroundings: pa.Array) -> Columns:
    repairs = [
        _repair_part(part, **(context or {}))
        for part, context in zip(rows.to_pylist(), surroundings.to_pylist())
    ]
    return {name: [repair[name] for repair in repairs] for name in repairs[0]}


def _repair_part(
    rows: list[dict],
    entry: str = START,
    leaving: str | None = None,
    previous: dict | None = None,
) -> dict:
    shapes = _get_message_shapes(rows)
    cost, audit = cheapest_edits(shapes, entry, leaving)
    fault_counts = Counter(fault for _, fault in shapes)
    extended_rows = [previous, *rows] if previous else rows
    turns = [row["turn"] for row in extended_rows if row["turn"] is not None]
    return {
        "messages": list(_apply_edits(rows, audit, entry)),
        "audit": audit,
        "gaps": min(
            sum(max(turn - prev_turn - 1, 0) for prev_turn, turn in pairwise(turns)),
            _MAX_LONG,
        ),
        **{fault: fault_counts[fault] for fault in FAULTS},
        "illegal": sum(
            pair not in _VALID_ROLE_TRANSITIONS
            for pair in pairwise(row["role"][:1] for row in extended_rows)
        ),
        "cost": cost,
    }


def _get_message_shapes(rows: list[dict]) -> tuple[MessageShape, ...]:
    seen, shapes = set(), []
    for row in rows:
        dedup_key = (row["role"], row["text"])
        last_char = row["text"].rstrip(WHITE_SPACE)[-1:]
        if not last_char:
            fault = BLANK
        elif row["came_earlier"] or dedup_key in seen:
            fault = DUPLICATE
        else:
            fault = None if last_char in ".!?" else TRUNCATED
        seen.add(dedup_key)
        shapes.append((row["role"][:1], fault))
    return tuple(shapes)


def _apply_edits(rows: list[dict], audit: str, state: str) -> Iterator[dict]:
    row_iter = iter(rows)
    for edit in audit:
        row = {"text": ""} if edit == "I" else next(row_iter)
        if edit != "D":
            role = row["role"] if edit == "K" else next_role(state)
            state = role[0]
            yield {"role": role, "text": row["text"]}


def _merge_part_reports(parts: Iterator[dict]) -> Iterator[dict]:
    totals, audits, digest, separator = (
        dict.fromkeys(COUNT_COLUMNS, 0),
        [],
        hashlib.sha256(),
        "",
    )
    for part in parts:
        totals = {
            name: min(totals[name] + part[name], _MAX_LONG) for name in COUNT_COLUMNS
        }
        audits.append(part["audit"])
        for message in part["messages"]:
            digest.update(f"{separator}{message['role']}:{message['text']}".encode())
            separator = "\n"
    yield dict(
        totals,
        conversation=part["conversation"],
        audit="".join(audits),
        repaired_sha256=digest.hexdigest(),
    )


def _build_keyed_schema(keyed_df: DataFrame, fields: str) -> StructType:
    return StructType(
        [keyed_df.schema["conversation"], *StructType.fromDDL(fields)]
    ).toNullable()
