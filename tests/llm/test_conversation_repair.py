"""Test conversation repair against an exhaustive edit script search. All chat turns are synthetic."""

import hashlib
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm import plain_repair
from tests.support import assert_rows_equal
from wattloom.llm.conversation_repair import repair_conversations, report_repairs

ROLES = ("system", "user", "assistant", "tool")


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, *row)
        for conv_id, messages in conversations.items()
        for row in messages
    ]
    Random(0).shuffle(rows)
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS {name}"
            for name in ("conversation", "part", "rank", "count", "cost")
        ),
    )


def assert_matches_reference(spark, conversations, **options):
    turns_df = make_turns_df(spark, conversations)
    expected = [
        (
            conv_id,
            *plain_repair.build_reference_report(
                [(turn, role or "", text or "") for turn, role, text in messages]
            ),
        )
        for conv_id, messages in conversations.items()
    ]
    assert_rows_equal(
        report_repairs(repair_conversations(turns_df, **options), turns_df), expected
    )


def test_repairs_example_conversation(spark):
    messages = [
        (0, "system", "Be kind."),
        (1, "user", "Hi."),
        (1, "user", "Hi."),
        (4, "user", "Well"),
        (5, "tool", " "),
    ]
    (repair,) = repair_conversations(make_turns_df(spark, {1: messages})).collect()
    assert repair.messages == [
        ("system", "Be kind."),
        ("user", "Hi."),
        ("assistant", "Well"),
    ]
    assert (repair.audit, repair.cost) == ("KKDRD", 9)
    assert (
        repair.gaps,
        repair.blank,
        repair.duplicate,
        repair.truncated,
        repair.illegal,
    ) == (2, 1, 1, 1, 3)


@pytest.mark.parametrize("part_messages", [1, 1024])
def test_matches_reference_for_all_conversations_up_to_four_messages(
    spark, part_messages
):
    templates = [*product(ROLES, ("{}.", "{}")), ("user", " ")]
    patterns = [
        pattern for size in range(1, 5) for pattern in product(templates, repeat=size)
    ]
    conversations = [
        [(turn, role, text.format(turn)) for turn, (role, text) in enumerate(pattern)]
        for pattern in patterns
    ]
    assert_matches_reference(
        spark, dict(enumerate(conversations)), part_messages=part_messages
    )


@pytest.mark.parametrize("part_messages", [7, 1024])
def test_matches_reference_for_random_conversations_with_nulls_ties_and_duplicates(
    spark, part_messages
):
    rng = Random(1)
    texts = [
        None,
        "",
        " \t\x0b",
        "\xa0",
        "Yes.",
        "Yes. \r\n",
        "Why?",
        "황사!",
        "😀",
        "word " * 20_000,
    ]

    def generate_row(size):
        text = rng.choice([*texts, *(f"{rng.random()}." for _ in texts)])
        return (
            rng.choice([None, *range(-1, size)]),
            rng.choice([*ROLES, *ROLES[1:3], "admin", "", None]),
            text,
        )

    sizes = {conv_id: rng.randint(1, 40) for conv_id in (None, *range(60))}
    conversations = {
        conv_id: [generate_row(size) for _ in range(size)]
        for conv_id, size in sizes.items()
    }
    conversations[60] = [(0, "user", "Again.")] * 30 + [(1, "assistant", "Fine.")] * 30
    assert_matches_reference(spark, conversations, part_messages=part_messages)


def test_repairs_long_conversation_in_parts(spark):
    role = F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role")
    text = F.concat(F.col("id").cast("string"), F.lit(".")).alias("text")
    turns_df = spark.range(30_000).select(
        F.lit(1).alias("conv_id"), (F.col("id") * 5).alias("turn"), role, text
    )
    repaired_df = repair_conversations(turns_df.filter("turn <> 5120"))
    assert repaired_df.select(F.count("*"), F.max(F.size("messages"))).first() == (
        30,
        1025,
    )
    (report,) = report_repairs(repaired_df, turns_df).collect()
    assert (report.audit, report.cost, report.illegal) == (
        "K" * 1024 + "I" + "K" * 28_975,
        2,
        1,
    )
    assert report.gaps == 4 * 29_999 + 1


def test_handles_empty_input_and_gap_count_overflow(spark):
    empty_repairs_df = repair_conversations(make_turns_df(spark, {}))
    max_gap_df = make_turns_df(
        spark, {5: [(-(2**63), "user", "A."), (2**63 - 1, "assistant", "B.")]}
    )
    assert empty_repairs_df.isEmpty()
    assert_rows_equal(
        report_repairs(empty_repairs_df, max_gap_df),
        [(5, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())],
    )
    assert repair_conversations(max_gap_df).first().gaps == 2**63 - 1
