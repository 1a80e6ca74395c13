"""Tests for chat training examples. All conversations are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from signalwatch.llm.chat import expand_replies, parse_turns, extract_trained_text
from signalwatch.sources.tables import create_small_table

SCHEMA = "conv_id long, turn long, role string, text string"


def collect_examples(turns_df, **options):
    examples_df = expand_replies(turns_df, **options)
    rows = examples_df.select(
        "conv_id", parse_turns("text"), extract_trained_text(), "is_whole"
    ).collect()
    return sorted(
        (
            (conv_id, list(map(tuple, turns)), target, is_whole)
            for conv_id, turns, target, is_whole in rows
        ),
        key=repr,
    )


def reference_examples(rows, keep_unanswered):
    examples = []
    for conv_id in {row[0] for row in rows}:
        sortable_turns = [
            (t is None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv_id
        ]
        turns = [turn[2:] for turn in sorted(sortable_turns)]
        for n_turns, (role, text) in enumerate(turns, 1):
            if role == "assistant" or keep_unanswered and n_turns == len(turns):
                target = text if role == "assistant" else ""
                examples.append(
                    (conv_id, turns[:n_turns], target, n_turns == len(turns))
                )
    return sorted(examples, key=repr)


def test_loss_mask_covers_only_last_reply(spark):
    rows = [
        (1, 3, "assistant", "Bye"),
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "a </turn>"),
    ]
    examples = (
        expand_replies(create_small_table(spark, rows, SCHEMA))
        .orderBy("n_turns")
        .collect()
    )
    first_example = "<turn>user<say>Hi</turn>\n<turn>assistant<say>a <\\/turn></turn>\n"
    assert [row.text for row in examples] == [
        first_example,
        first_example + "<turn>assistant<say>Bye</turn>\n",
    ]
    loss_spans = [row.text[row.loss_start :][: row.loss_chars] for row in examples]
    assert loss_spans == ["a <\\/turn>", "Bye"]


@pytest.mark.parametrize("segment_turns, keep_unanswered", [(64, False), (2, True)])
def test_edge_case_conversations_round_trip(spark, segment_turns, keep_unanswered):
    rng = random.Random(3)
    fragments = "<turn> </turn>\n <say> <\\say> <\\\\/turn> < \\ turn> $1 🙂".split(" ")

    def generate_text():
        return rng.choice(
            [None, "", *("".join(rng.choices(fragments, k=k)) for k in range(1, 9))]
        )

    rows = [
        (
            rng.choice([None, 1, 1, 1, *range(20)]),
            rng.choice([None, *range(-3, 12)]),
            role,
            generate_text(),
        )
        for role in rng.choices(
            ["user", "assistant", "assistant", None, "<say>"], k=200
        )
    ]
    rows += [
        *rows[:10],
        (50, 0, "assistant", "long <turn> " * 100_000),
        (51, 0, "user", "alone"),
    ]
    turns_df = create_small_table(spark, rows, SCHEMA).withColumns(
        {"segment": F.lit(1), "turns": F.lit("x")}
    )
    actual = collect_examples(
        turns_df, segment_turns=segment_turns, keep_unanswered=keep_unanswered
    )
    assert actual == reference_examples(rows, keep_unanswered)


def test_empty_input_returns_no_examples(spark):
    assert (
        collect_examples(create_small_table(spark, [], SCHEMA), keep_unanswered=True)
        == []
    )
