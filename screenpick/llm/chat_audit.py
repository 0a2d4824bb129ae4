"""Parse rendered conversations to verify the model's input and the text covered by the loss mask."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from screenpick.llm.chat import END, START
from screenpick.llm.words import rebatch_by_bytes

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*+)\|", r"<\1|", text)


def parse_turns(rendered: str) -> list[tuple[str, str]]:
    """Parse a rendered segment into its original ``(role, text)`` pairs."""
    turns = (
        turn.removeprefix(START).partition("\n")
        for turn in rendered.split(f"{END}\n")[:-1]
    )
    return [(unquote_plus(role), unescape(text)) for role, _, text in turns]


def extract_loss_text(rendered: str, loss_spans: Iterable[dict[str, int]]) -> str:
    """Return the unescaped text covered by a segment's loss mask."""
    return "".join(
        unescape(rendered[span["start"] : span["end"]]) for span in loss_spans
    )


def compute_chat_digests(rendered: DataFrame) -> DataFrame:
    """Compute ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)`` from rendered text alone.

    ``turns_sha256`` covers each turn's role, newline, text and newline. ``loss_sha256`` covers the text in the
    loss spans. SHA-256 is sequential, so a conversation's segments are streamed in order through a single task.
    """
    sorted_segments = rendered.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return sorted_segments.mapInArrow(
        _digest_batches, from_arrow_schema(_DIGEST_SCHEMA)
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segments = (
        segment for batch in rebatch_by_bytes(batches) for segment in batch.to_pylist()
    )
    digests = (
        _digest_conversation(conv_id, group)
        for conv_id, group in groupby(segments, itemgetter("conv_id"))
    )
    return (
        pa.record_batch(list(zip(*rows, strict=True)), schema=_DIGEST_SCHEMA)
        for rows in batched(digests, 10_000)
    )


def _digest_conversation(conv_id: int, segments: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for segment in segments:
        turns, loss_text = parse_turns(segment["text"]), extract_loss_text(
            segment["text"], segment["loss_spans"]
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(segment["text"])
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
