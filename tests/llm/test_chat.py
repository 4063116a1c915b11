"""Tests for chat templating and conversation expansion. All conversations are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate, groupby

import pytest

from tallyhouse.llm.chat import (
    ChatTemplate,
    audit_examples,
    chat_examples,
    expand_and_audit,
    expand_conversations,
)

from .samples import collect_row_counts, generate_text

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def compute_expected_digests(rows) -> Counter:
    expected = Counter()
    conversations = [
        (key, [row[1:] for row in rows if row[0] == key])
        for key in {row[0] for row in rows} - {None}
    ]
    for conv_id, conv_rows in conversations + [
        (None, [row[1:]]) for row in rows if row[0] is None
    ]:
        turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in conv_rows
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        replies = "".join(text for *_, role, text in turns if role == "assistant")
        transcript_digest, replies_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, replies)
        )
        expected[
            conv_id, len(turns), transcript_digest, len(replies), replies_digest
        ] += 1
    return expected


def collect_round_trip_audit(turns, template=ChatTemplate()) -> Counter:
    audit = audit_examples(
        expand_conversations(turns, template, keep_unanswered=True), template
    )
    return collect_row_counts(
        audit, "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    )


def test_each_reply_yields_example_with_loss_on_that_reply_only(table):
    text_by_turn = {3: "B😀", 0: "a", 1: "A", 2: "b", 4: "c"}
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in text_by_turn.items()
    ]
    first, second = (
        expand_conversations(table(rows, TURN_SCHEMA)).orderBy("n_turns").collect()
    )
    assert first.text == "<s>user<|sep|>a</s><s>assistant<|sep|>A</s>"
    assert second.text == first.text + "<s>user<|sep|>b</s><s>assistant<|sep|>B😀</s>"
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "A",
        "B😀",
    ]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>", ())],
)
def test_prevents_control_token_injection(table, template):
    fragments = [*template.controls, *"<>[]/\\|s\n$", "<\\/s>", "\\\\", "$1", "\\E"]
    choices = random.Random(0).choices
    roles = (
        "assistant" if turn % 2 else "".join(choices(fragments, k=2))
        for turn in range(800)
    )
    rows = [
        (turn // 4, turn, role, "".join(choices(fragments, k=6)))
        for turn, role in enumerate(roles)
    ]
    for example in expand_conversations(table(rows, TURN_SCHEMA), template).collect():
        assert list(map(example.text.count, template.controls)) == [
            example.n_turns
        ] * 3 + [0] * len(template.reserved)
    assert collect_round_trip_audit(
        table(rows, TURN_SCHEMA), template
    ) == compute_expected_digests(rows)


def test_handles_edge_case_rows(table):
    rows = [
        *[(1, 0, "user", None), (1, 1, "assistant", None), (1, None, None, "last")],
        *[
            (2, 0, "user", "b"),
            (2, 0, "user", "a"),
            (2, 1, "assistant", "x"),
            (2, 1, "assistant", "x"),
        ],
        *[
            (3, 0, "user", "never answered"),
            (4, 5, "assistant", generate_text(1, 100_000)),
        ],
        *[(None, 0, "user", ""), (None, 1, "assistant", "y")],
    ]
    assert collect_round_trip_audit(
        table(rows, TURN_SCHEMA)
    ) == compute_expected_digests(rows)
    assert collect_row_counts(
        expand_conversations(table(rows, TURN_SCHEMA)), "conv_id"
    ) == {(1,): 1, (2,): 2, (4,): 1, (None,): 1}


def test_null_conv_id_rows_are_not_grouped_or_sent_to_one_partition(spark):
    role_expr = "IF(id % 2 = 0, 'user', 'assistant') AS role"
    turns = spark.range(0, 6000, 1, 4).selectExpr(
        "IF(id < 2, 1L, NULL) AS conv_id", "id AS turn", role_expr, "'x' AS text"
    )
    null_key_df = (
        expand_conversations(turns)
        .filter("conv_id IS NULL")
        .selectExpr("*", "spark_partition_id() AS task")
    )
    assert collect_row_counts(
        null_key_df, "n_turns", "text", "loss_start", "loss_end"
    ) == {(1, "<s>assistant<|sep|>x</s>", 19, 20): 2999}
    assert len(collect_row_counts(null_key_df, "task")) == 4
    assert collect_row_counts(expand_and_audit(turns), "conv_id", "n_turns") == {
        (1, 2): 1,
        (None, 1): 5998,
    }


def test_long_conversation_is_expanded_across_partitions(table, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], generate_text(turn, 5))
        for turn in range(301)
    ]
    expanded_df = expand_conversations(table(rows, TURN_SCHEMA))
    examples = expanded_df.selectExpr(
        "n_turns", "spark_partition_id() AS task"
    ).collect()
    assert sorted(row.n_turns for row in examples) == list(range(2, 301, 2))
    assert len({row.task for row in examples}) > 3
    assert collect_round_trip_audit(
        table(rows, TURN_SCHEMA)
    ) == compute_expected_digests(rows)


def test_expand_and_audit_matches_separate_steps(table):
    turn_counts = {1: 1, 2: 32, 3: 33, 4: 100, None: 40}
    rows = [
        (conv_id, turn, ("user", "assistant")[turn % 2], generate_text(turn, 3))
        for conv_id, n_turns in turn_counts.items()
        for turn in range(n_turns)
    ]
    turns = table([*rows, (5, None, None, None), rows[0]], TURN_SCHEMA)
    assert collect_row_counts(expand_and_audit(turns)) == collect_row_counts(
        audit_examples(expand_conversations(turns, keep_unanswered=True))
    )
    assert not collect_row_counts(expand_and_audit(table([], TURN_SCHEMA)))


def test_sample_yields_one_example_per_reply(spark, sample_dir, sample):
    n_replies = sum(row["role"] == "assistant" for row in sample("conversations"))
    assert chat_examples(spark, sample_dir).count() == n_replies


def test_handles_empty_input_and_rejects_ambiguous_template(table):
    assert not collect_round_trip_audit(table([], TURN_SCHEMA))
    with pytest.raises(ValueError):
        ChatTemplate(start="<<SYS>>")


def test_sample_conversation_audits_match_reference(spark, sample_dir, sample):
    expected = Counter()
    sorted_rows = sorted(tuple(row.values()) for row in sample("conversations"))
    for conv_id, rows in groupby(sorted_rows, lambda row: row[0]):
        messages = [row[2:] for row in rows]
        prefix_lengths = accumulate(
            len(f"<s>{role}<|sep|>{text}</s>") for role, text in messages
        )
        example_lengths = [
            length
            for (role, _), length in zip(
                [*messages[:-1], ("assistant", "")], prefix_lengths
            )
            if role == "assistant"
        ]
        replies = "".join(text for role, text in messages if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest()
            for text in ("".join(f"{r}\n{t}\n" for r, t in messages), replies)
        ]
        expected[
            conv_id,
            len(messages),
            digests[0],
            len(replies),
            digests[1],
            sum(example_lengths),
            len(example_lengths),
        ] += 1
    assert (
        collect_row_counts(
            expand_and_audit(spark.read.parquet(f"{sample_dir}/conversations.parquet"))
        )
        == expected
    )
