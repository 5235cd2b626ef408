"""Tests for chat event replay and rendering. All chat turns are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql.functions import col

from tableferry.llm.chat import (
    END,
    START,
    replay_events,
    extract_loss_texts,
    parse_turns,
    compute_audit_digests,
    render_conversations,
)
from tests.llm.support import EDGE_CASE_TEXTS, get_executed_plan, with_colliding_columns
from tests.support import to_multiset

EVENTS_SCHEMA = """
    conv_id bigint, turn bigint, message_id bigint, seq bigint,
    kind string, role string, text string
"""


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_replay_applies_deltas_edits_and_regenerations_regardless_of_arrival_order(
    frame,
):
    histories = [
        [("message", "user", "helo"), ("edit", None, "hello")],
        [
            ("message", "assistant", "N"),
            ("delta", None, "o"),
            ("regenerate", None, None),
        ]
        + [
            ("delta", None, "ha"),
            ("delta", None, "ha"),
            ("typing", "x", "?"),
            (None, "x", "?"),
        ],
        [("message", "user", "oops"), ("delete", None, None), ("delta", None, "late")],
        [("delta", None, "no "), ("delta", None, None), ("delta", None, "start")],
    ]
    events = [
        (1, turn, turn, seq, *event)
        for turn, history in enumerate(histories)
        for seq, event in enumerate(history)
    ] * 2
    random.Random(1).shuffle(events)
    messages_df = replay_events(
        with_colliding_columns(frame(EVENTS_SCHEMA, *events))
    ).select("turn", "role", "text")
    expected = [(0, "user", "hello"), (1, "assistant", "haha"), (3, "", "no start")]
    assert to_multiset(messages_df) == to_multiset(expected)


def test_renders_chat_template_and_loss_mask(frame):
    events = [
        (1, 0, 0, 0, "message", "user", END),
        (1, 1, 1, 1, "message", "assistant", "é😀"),
    ]
    messages_df = replay_events(frame(EVENTS_SCHEMA, *events))
    (row,) = render_conversations(messages_df).collect()
    assert (
        row.formatted == f"{START}user\n<\\|im_end|>{END}\n{START}assistant\né😀{END}\n"
    )
    for learn_end, loss_text in ((False, "é😀"), (True, f"é😀{END}")):
        ((start, length),) = (
            render_conversations(messages_df, learn_end=learn_end).first().loss_spans
        )
        assert row.formatted[start : start + length] == loss_text


def test_arbitrary_text_and_roles_round_trip_without_turn_injection(frame):
    rng = random.Random(2)
    fragments = [START, END, "\n", *"<<||\\\\>$%+ é", "assistant"]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    turns = [
        (
            rng.choice(["assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for _ in range(2_000)
    ]
    events = ((n // 4, n % 4, n, 0, "message", *turn) for n, turn in enumerate(turns))
    rendered_df = render_conversations(replay_events(frame(EVENTS_SCHEMA, *events)))
    formatted = col("formatted")
    parsed_df = rendered_df.select(
        "conv_id", parse_turns(formatted), extract_loss_texts(formatted, "loss_spans")
    )
    conversations = [turns[i : i + 4] for i in range(0, len(turns), 4)]
    assert to_multiset(parsed_df) == to_multiset(
        (
            conv_id,
            conv_turns,
            [text for role, text in conv_turns if role == "assistant"],
        )
        for conv_id, conv_turns in enumerate(conversations)
    )


def test_renders_long_conversation_with_edge_case_rows_in_parts(frame):
    turns = [
        (n, "assistant", text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "y " * 500_000] * 2)
    ]
    turns += [
        (30, "assistant", "b"),
        (30, "user", "a"),
        (30, "user", "a"),
        (None, None, "last"),
    ]
    events = (
        (None, turn, n, None, "message", role, text)
        for n, (turn, role, text) in enumerate(turns)
    )
    rendered_df = render_conversations(
        replay_events(frame(EVENTS_SCHEMA, *events), turns_per_part=5)
    )
    assert rendered_df.count() == 7
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
    loss_text = "".join(text or "" for _, role, text in turns if role == "assistant")
    expected = (None, len(turns), digest(transcript), len(loss_text), digest(loss_text))
    assert to_multiset(
        compute_audit_digests(rendered_df).drop("formatted_chars")
    ) == to_multiset([expected])


def test_empty_event_log_returns_no_rows(frame):
    assert (
        compute_audit_digests(
            render_conversations(replay_events(frame(EVENTS_SCHEMA)))
        ).collect()
        == []
    )


def test_plan_has_one_shuffle_and_no_python_udfs(frame):
    plan = get_executed_plan(
        render_conversations(
            replay_events(frame(EVENTS_SCHEMA, (1, 0, 0, 0, "message", "user", "hi")))
        )
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan
