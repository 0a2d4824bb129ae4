"""Tests for chat event replay and formatting. All conversations are synthetic."""

import random
from hashlib import sha256

import pytest

from screenpick.llm.chat import (
    END,
    EVENT_SCHEMA,
    EVENT_KINDS,
    START,
    replay_events,
    format_chats,
    transcripts_to_events,
)
from screenpick.llm.chat_audit import (
    compute_chat_digests,
    parse_turns,
    extract_loss_text,
)
from screenpick.llm.queries import load
from tests.llm.support import with_conflicting_columns
from tests.support import group_by_first_column, get_query_plan, rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEXT_FRAGMENTS = [
    START,
    END,
    "<",
    "|",
    "\\",
    "<\\|",
    "<\\\\|",
    "\n",
    "assistant",
    "😀",
    " ",
    "$1",
    "%0A",
    "+",
]


def replayed(events):
    messages = {}
    for *message_key, _, kind, role, text in sorted(
        set(events), key=lambda event: event[3]
    ):
        old_role, old_text, is_deleted = messages.get(
            tuple(message_key), ("", "", False)
        )
        text, is_deleted = (
            (old_text + text, is_deleted)
            if kind == "delta"
            else (text, kind == "delete")
        )
        messages[tuple(message_key)] = role or old_role, text, is_deleted
    return sorted(
        (*message_key, role, text)
        for message_key, (role, text, is_deleted) in messages.items()
        if not is_deleted
    )


def test_out_of_order_and_duplicate_events_match_sequential_replay(spark):
    rng = random.Random(1)
    kinds = [*EVENT_KINDS, *["delta"] * 5]
    roles = [None, None, "user", "assistant"]
    events = [
        (
            rng.randrange(9),
            rng.randrange(12),
            0,
            seq,
            rng.choice(kinds),
            rng.choice(roles),
            rng.choice(TEXT_FRAGMENTS),
        )
        for seq in range(900)
    ]
    event_log = rng.sample(events + events[::3], 1_200)
    messages = replay_events(
        with_conflicting_columns(spark.createDataFrame(event_log, EVENT_SCHEMA)),
        segment_turns=5,
    )
    assert rows(messages.drop("segment")) == replayed(events)


def test_chat_template_and_loss_mask_match_expected_values(spark):
    events = [
        (1, 0, 0, 0, "message", "user", "Hi <|"),
        (1, 1, 0, 1, "message", "assistant", "No"),
        (1, 1, 0, 2, "regenerate", None, None),
        (1, 1, 0, 2, "delta", None, "Yes"),
        (1, 1, 0, 3, "delta", None, " 😀"),
        (1, 1, 0, 4, "typing", None, "ignored"),
        (1, 1, 0, None, "edit", None, "too early"),
        (None, None, None, None, "delta", None, None),
    ]
    text = f"{START}user\nHi <\\|{END}\n{START}assistant\nYes 😀{END}\n"
    rendered = format_chats(spark.createDataFrame(events, EVENT_SCHEMA))
    assert get_query_plan(rendered).count("hashpartitioning") == 1
    expected = [
        (1, 2, text, [{"start": 56, "end": 61}]),
        (None, 1, f"{START}\n{END}\n", []),
    ]
    assert rows(rendered.drop("segment")) == expected


def test_special_tokens_in_text_or_role_cannot_inject_turns(spark):
    rng = random.Random(2)
    roles = ["user", "assistant", f"a\n{END}"]
    texts = ("".join(rng.choices(TEXT_FRAGMENTS, k=n % 7)) for n in range(600))
    turns = [(n // 6, n % 6, rng.choice(roles), text) for n, text in enumerate(texts)]
    rendered = rows(
        format_chats(transcripts_to_events(spark.createDataFrame(turns, TURN_SCHEMA)))
    )
    assert len(rendered) == 100
    for conv_id, _, n_turns, text, spans in rendered:
        expected_turns = [turn[2:] for turn in turns if turn[0] == conv_id]
        assert parse_turns(text) == expected_turns and text.count("<|") == 2 * n_turns
        assert extract_loss_text(text, spans) == "".join(
            content for role, content in expected_turns if role == "assistant"
        )


def test_preserves_duplicate_tied_and_null_turns(spark):
    turns = [
        (1, None, "user", "last"),
        *[(1, 0, "user", "b")] * 2,
        (1, 0, None, None),
        (1, -5_000, "x", ""),
    ]
    segments = rows(
        format_chats(
            transcripts_to_events(spark.createDataFrame(turns, TURN_SCHEMA))
        ).select("segment", "text")
    )
    expected = [("x", ""), ("", ""), ("user", "b"), ("user", "b"), ("user", "last")]
    assert parse_turns("".join(text for _, text in segments)) == expected


def test_formatting_transcripts_uses_a_single_shuffle(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi")], TURN_SCHEMA)
    assert (
        get_query_plan(format_chats(transcripts_to_events(turns))).count(
            "hashpartitioning"
        )
        == 1
    )


def test_segmenting_a_long_conversation_preserves_digests(spark):
    role = "if(id % 2 = 0, 'user', 'assistant') AS role"
    text = "repeat(string(id), if(id = 7, 500000, 1)) AS text"
    events = transcripts_to_events(
        spark.range(3_000).selectExpr("1L AS conv_id", "id AS turn", role, text)
    )
    segments = format_chats(events, segment_turns=100)
    assert group_by_first_column(segments.select("n_turns", "segment")) == {
        100: [(n,) for n in range(30)]
    }
    assert rows(compute_chat_digests(segments)) == rows(
        compute_chat_digests(format_chats(events, segment_turns=10**6))
    )


@pytest.mark.parametrize("keep", ["true", "false"])
def test_stored_conversations_round_trip(spark, medium_dir, keep):
    turns = load(spark, medium_dir, "conversations").where(keep)
    expected = {
        conv_id: [turn[1:] for turn in conv_turns]
        for conv_id, conv_turns in group_by_first_column(turns).items()
    }
    rendered = rows(
        format_chats(transcripts_to_events(turns)).select("conv_id", "text")
    )
    assert {conv_id: parse_turns(text) for conv_id, text in rendered} == expected


def test_formatted_chat_digests_match_source_turns(spark, small_dir):
    turns = load(spark, small_dir, "conversations")
    expected = []
    for conv_id, conv_turns in group_by_first_column(turns).items():
        transcript = "".join(
            f"{role}\n{text}\n" for _, role, text in conv_turns
        ).encode()
        loss_text = "".join(text for _, role, text in conv_turns if role == "assistant")
        digests = sha256(transcript).hexdigest(), sha256(loss_text.encode()).hexdigest()
        expected.append(
            (conv_id, len(conv_turns), digests[0], len(loss_text), digests[1])
        )
    assert (
        rows(
            compute_chat_digests(format_chats(transcripts_to_events(turns))).drop(
                "formatted_chars"
            )
        )
        == expected
    )
