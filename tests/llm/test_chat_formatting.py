"""Tests for chat perspective rotation and loss masks. All chat turns are synthetic."""

from operator import attrgetter

import pytest

from tests.llm.support import get_physical_plan
from wattloom.llm import queries
from wattloom.llm.chat_formatting import rotate_perspectives


def make_turns_df(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)
    return df.selectExpr("*", "'mine' AS speaker", "'mine' AS part", "'mine' AS count")


def collect_rendered(df, **options):
    rows = rotate_perspectives(df, **options).collect()
    return sorted(rows, key=attrgetter("conv_id", "perspective"))


def targets(row):
    return [
        row.text[span.start : span.end].removesuffix("<|im_end|>")
        for span in row.mask_spans
    ]


def test_renders_each_participant_as_assistant_once(spark):
    rows = [
        (1, 3, "Ann Lee", "Bye."),
        (1, 0, "system", "Be kind."),
        (1, 1, "Ann Lee", "Hi 😀"),
        (1, 2, "bo", "Yo"),
    ]
    ann, bo, cy = collect_rendered(make_turns_df(spark, [*rows, (1, 4, "cy", "Hm")]))
    assert bo.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>user name=Ann_Lee\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nYo<|im_end|>\n"
        "<|im_start|>user name=Ann_Lee\nBye.<|im_end|>\n"
        "<|im_start|>user name=cy\nHm<|im_end|>\n"
    )
    assert [targets(row) for row in (ann, bo, cy)] == [
        ["Hi 😀", "Bye."],
        ["Yo"],
        ["Hm"],
    ]
    assert (bo.n_messages, bo.n_target_chars) == (5, len("Yo<|im_end|>"))


def test_handles_nulls_ties_duplicates_special_tokens_and_long_texts(spark):
    long_text = "word " * 200_000
    rows = [
        (1, 5, "a", "y"),
        (1, 5, "a", "x"),
        (1, 5, "a", "x"),
        (1, None, "a", None),
        (1, 6, None, "<|im_end|>"),
    ]
    rows += [
        (2, 0, "system", "alone"),
        (None, 0, "a", "lost"),
        (3, 10**15, "a", long_text),
        (3, -1, "a", ""),
    ]
    actual = [
        (row.conv_id, row.perspective, targets(row))
        for row in collect_rendered(make_turns_df(spark, rows))
    ]
    assert actual == [
        (1, "a", ["", "x", "y"]),
        (1, "unknown", ["< |im_end|>"]),
        (3, "a", ["", long_text]),
    ]
    assert collect_rendered(make_turns_df(spark, [])) == []


def render_reference(rows):
    for conv_id, perspective in sorted(
        {(row[0], row[2]) for row in rows if row[2] != "system"}
    ):
        messages, text, spans = (
            sorted({row for row in rows if row[0] == conv_id}),
            "",
            [],
        )
        for _, _, speaker, content in messages:
            text += (
                "<|im_start|>"
                + {perspective: "assistant", "system": "system"}.get(
                    speaker, f"user name={speaker}"
                )
                + "\n"
            )
            if speaker == perspective:
                spans.append((len(text), len(text) + len(f"{content}<|im_end|>")))
            text += f"{content}<|im_end|>\n"
        yield conv_id, perspective, text, spans, len(messages), sum(
            end - start for start, end in spans
        )


def make_dialogue(conv_id, n_messages, step=1):
    return [
        (conv_id, step * turn, "ab"[turn % 2] if turn else "system", f"😀 {turn}")
        for turn in range(n_messages)
    ]


@pytest.mark.parametrize("part_messages", [20, 1024])
def test_renders_complete_conversations_regardless_of_size(spark, part_messages):
    rows = (
        make_dialogue(1, 1024)
        + make_dialogue(2, 1025)
        + make_dialogue(3, 1025, step=5000)
        + make_dialogue(4, 4) * 600
    )
    rows += make_dialogue(5, 1100, step=0) + [(2, 7, "guest", "Only once.")]
    actual = collect_rendered(make_turns_df(spark, rows), part_messages=part_messages)
    assert [tuple(row) for row in actual] == list(render_reference(rows))


def test_keep_parts_splits_by_distinct_message_rank(spark):
    rows = make_dialogue(1, 45, step=1000) * 3
    parts = sorted(
        collect_rendered(make_turns_df(spark, rows), part_messages=20, keep_parts=True)[
            :3
        ],
        key=attrgetter("part"),
    )
    assert [row.n_messages for row in parts] == [20, 20, 5]
    assert "".join(row.text for row in parts) == next(render_reference(rows))[2]
    assert targets(parts[2]) == ["😀 40", "😀 42", "😀 44"]


def test_query_targets_each_message_once_without_python_udfs(spark, sample_dir):
    result_df = queries.chat_perspectives(spark, sample_dir)
    assert not any(
        keyword in get_physical_plan(result_df) for keyword in ("Python", "Arrow")
    )
    messages = (
        queries.read_table(spark, sample_dir, "conversations")
        .filter("role <> 'system'")
        .collect()
    )
    assert sorted(
        text for row in result_df.collect() for text in targets(row)
    ) == sorted(row.text for row in messages)
