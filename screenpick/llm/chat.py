"""Reconstruct conversations from event logs and render them for training.

Each event applies to one message, keyed by ``conv_id``, ``turn`` and its ``part`` within the turn.
``seq`` orders a message's events, and ``kind`` is the event type:

- ``message`` creates the message with a role and text.
- ``delta`` appends streamed text.
- ``edit`` replaces the current text.
- ``regenerate`` restarts the response, usually with empty text that later deltas append to.
- ``delete`` removes the message.

Logs are partitioned by conversation and *segment*, a fixed range of turn numbers. A typical conversation
fits in one segment, while a very long one is split across many tasks and output rows. Replay and
rendering share this partitioning, so together they shuffle the log only once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    expr,
    length,
    lit,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    url_encode,
    when,
)

from screenpick.llm.documents import text_or_empty

EVENT_SCHEMA = "conv_id bigint, turn bigint, part int, seq bigint, kind string, role string, text string"
EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
SEGMENT_TURNS = 1024

# A turn is rendered as START, role, newline, text, END, newline.
START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

_MAX_BIGINT = 2**63 - 1
_SEGMENT_KEYS = ["conv_id", "segment"]
_MESSAGE_KEYS = [*_SEGMENT_KEYS, "turn", "part"]


def transcripts_to_events(
    turns: DataFrame, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Convert completed ``(conv_id, turn, role, text)`` transcripts to a log with one ``message`` event per row.

    Rows with the same turn number, including duplicates, become parts of that turn, ordered by role and text.
    The log is partitioned by segment, so replaying it with the same ``segment_turns`` needs no extra shuffle.
    """
    normalized = turns.select(
        "conv_id",
        "turn",
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    segment = _segment_id(segment_turns)
    part_index = (
        row_number().over(
            Window.partitionBy("conv_id", segment, "turn").orderBy("role", "text")
        )
        - 1
    )
    messages = normalized.repartition("conv_id", segment).withColumn("part", part_index)
    return messages.selectExpr(
        "conv_id", "turn", "part", "0L AS seq", "'message' AS kind", "role", "text"
    )


def replay_events(events: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """Replay events and return each message's final state as ``(conv_id, segment, turn, part, role, text)``.

    A message's text is that of its latest non-delta event, followed by any later deltas. Its role is the latest
    non-null role, or empty if there is none. Events are deduplicated, and those with an unknown or null kind are
    ignored. A null ``seq`` sorts first, and ties are broken by putting deltas last, then by text.
    A null turn sorts last, null text is treated as empty, and null conversation ids form one conversation.
    """
    segment = _segment_id(segment_turns).alias("segment")
    valid_events = events.where(col("kind").isin(*EVENT_KINDS))
    event_log = valid_events.select(
        "conv_id",
        segment,
        "turn",
        "part",
        "seq",
        "kind",
        "role",
        text_or_empty().alias("text"),
    )

    is_delta = col("kind") == "delta"
    sortable_event = struct("seq", is_delta.alias("is_delta"), "text", "kind")
    newest_first = Window.partitionBy(_MESSAGE_KEYS).orderBy(
        desc("seq"), is_delta.desc(), desc("text"), desc("kind")
    )
    n_later_resets = count_if(~is_delta).over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    messages = (
        event_log.repartition(*_SEGMENT_KEYS)
        .withColumn("live", n_later_resets == 0)
        .groupBy(_MESSAGE_KEYS)
        .agg(
            F.max(when(col("role").isNotNull(), struct("seq", "role")))["role"].alias(
                "role"
            ),
            sort_array(collect_set(when(col("live"), sortable_event))).alias("events"),
        )
    )
    active_messages = messages.where("events[0].kind != 'delete'")
    return active_messages.selectExpr(
        *_MESSAGE_KEYS,
        "coalesce(role, '') AS role",
        "array_join(events.text, '') AS text",
    )


def render_messages(messages: DataFrame) -> DataFrame:
    """Render the output of ``replay_events`` as ``(conv_id, segment, n_turns, text, loss_spans)``.

    Concatenating the segment texts in order gives the full conversation. ``loss_spans`` holds the ``(start, end)``
    offsets of assistant text within the segment, in code points, zero-based and end-exclusive.
    """
    turns = messages.select(
        *_MESSAGE_KEYS,
        (col("role") == TRAINED_ROLE).alias("trained"),
        concat(lit(START), url_encode("role"), lit("\n")).alias("head"),
        escape(col("text")).alias("body"),
    ).withColumn("text", concat("head", "body", lit(f"{END}\n")))
    segment_window = Window.partitionBy(_SEGMENT_KEYS).orderBy(
        asc_nulls_last("turn"), "part"
    )
    preceding_chars = F.sum(length("text")).over(
        segment_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    turns_with_offsets = turns.withColumn(
        "start", coalesce(preceding_chars, lit(0)) + length("head")
    )
    span = struct("start", (col("start") + length("body")).alias("end"))
    return turns_with_offsets.groupBy(_SEGMENT_KEYS).agg(
        count("*").alias("n_turns"),
        array_join(sort_array(collect_list(struct("start", "text")))["text"], "").alias(
            "text"
        ),
        sort_array(collect_list(when(col("trained"), span))).alias("loss_spans"),
    )


def format_chats(events: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """Replay an event log and render it. Conversations whose messages are all deleted are omitted.

    Text is never truncated. An empty log produces no rows. Extra columns are ignored regardless of their names.
    """
    return render_messages(replay_events(events, segment_turns))


def escape(text: Column) -> Column:
    """Add one backslash between each ``<`` and ``|`` so that message text cannot contain a special token."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def _segment_id(segment_turns: int) -> Column:
    return coalesce(expr(f"turn div {segment_turns}"), lit(_MAX_BIGINT))
