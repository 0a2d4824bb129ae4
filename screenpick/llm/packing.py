"""Pack documents into training sequences using hierarchical best-fit bin packing.

Documents are tokenized and split into pieces without a shuffle. A full-length piece is its own sequence. The lengths
of the other pieces are hash-partitioned, so every partition gets the same distribution regardless of input order,
and packed with best-fit decreasing. Nearly full bins are final. Underfull bins become the items of the next level,
which repacks them on fewer partitions. Only sizes, not tokens, are shuffled between levels.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from screenpick.llm.documents import select_id_and_text
from screenpick.llm.tokenizing import BATCH_BYTES, Encoder, Vocabulary
from screenpick.llm.words import (
    numpy_to_binary,
    offsets,
    concat_ranges,
    rebatch_by_bytes,
)
from screenpick.matrix.tiling import group_by_tile
from screenpick.operators.joins import hint_shuffle_join
from screenpick.sources.scratch import materialize_with_metrics

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_SCHEMA = "piece_id bigint, sequence_id bigint, offset bigint, fill bigint"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    A bin is final if it has at most ``slack`` free tokens, or if no other bin is small enough to merge with it. Each
    level uses enough partitions to hold about ``partition_items`` items each.
    """

    capacity: int = 2048
    end_id: int = 0
    slack: int = 2
    partition_items: int = 8192

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.partition_items < 2:
            raise ValueError(
                "packing needs a capacity of 1 or more, and 2 or more items per partition"
            )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset, placing items largest first into the fullest bin they fit."""
    bins = np.empty(len(sizes), np.int64)
    starts = np.empty(len(sizes), np.int64)
    open_bins: list[tuple[int, int]] = []
    n_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item_idx, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        best_fit_idx = bisect_left(open_bins, (size, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins[item_idx], starts[item_idx] = bin_id, capacity - free_space
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bins, starts


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack documents and return ``(doc_id, piece, start, length, ids, sequence_id, offset)`` for each piece.

    A document is encoded as its token ids followed by ``end_id``, so a null or empty text is one token. Only
    documents longer than the capacity are split, into full-length pieces and a remainder. ``ids`` holds a
    piece's token ids as little-endian 32-bit integers. Rows with null or duplicate ids are packed too, and
    empty input returns no rows. Other columns are ignored, regardless of name. Input partitioning affects
    which pieces share a sequence, but not packing efficiency.
    """
    get_encoder = vocabulary.share(docs.sparkSession)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _tokenize_and_split(batch, get_encoder(), config)
            for batch in rebatch_by_bytes(batches, BATCH_BYTES)
        )

    is_short = f"length < {config.capacity}"
    tokenized = select_id_and_text(docs).mapInArrow(tokenize_batches, _PIECE_SCHEMA)
    with_piece_ids = tokenized.withColumn("piece_id", monotonically_increasing_id())
    pieces, n_short = materialize_with_metrics(with_piece_ids, f"count_if({is_short})")
    full_pieces = pieces.where(f"NOT {is_short}").selectExpr(
        *tokenized.columns, "piece_id AS sequence_id", "0L AS offset"
    )
    short_pieces = pieces.where(is_short)
    return full_pieces.union(
        short_pieces.join(
            hint_shuffle_join(_places(short_pieces, n_short, config)), "piece_id"
        ).select(full_pieces.columns)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, ids, doc_ids, lengths)``, keeping boundaries for attention masks."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
        "ids"
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        token_ids,
        expr("pieces.doc_id AS doc_ids"),
        expr("pieces.length AS lengths"),
    )


def _tokenize_and_split(
    docs: pa.RecordBatch, encoder: Encoder, config: PackingConfig
) -> pa.RecordBatch:
    token_ids, doc_offsets = encoder.encode(docs["text"])
    n_tokens = np.diff(doc_offsets) + 1
    n_pieces = -(-n_tokens // config.capacity)
    doc_idx = np.repeat(np.arange(len(docs)), n_pieces)
    piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    lengths = np.minimum(
        n_tokens[doc_idx] - piece_idx * config.capacity, config.capacity
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * config.capacity,
            "length": lengths,
            "ids": numpy_to_binary(
                np.insert(token_ids, doc_offsets[1:], config.end_id), offsets(lengths)
            ),
        }
    )


def _places(pieces: DataFrame, n_items: int, config: PackingConfig) -> DataFrame:
    """Return ``(piece_id, sequence_id, offset)``. Pieces start in separate bins, each keyed by a member's piece id."""

    def merge_bins(placements: pa.Table) -> pa.Table:
        sequence_ids, first_idx, item_idx = np.unique(
            placements["sequence_id"].to_numpy(), return_index=True, return_inverse=True
        )
        sizes = placements["fill"].to_numpy()[first_idx]
        bins, starts = best_fit_decreasing(sizes, config.capacity)
        merged_ids = sequence_ids[np.unique(bins, return_index=True)[1]]
        bin_sizes = np.bincount(bins, sizes).astype(np.int64)
        columns = [
            placements["piece_id"],
            merged_ids[bins[item_idx]],
            placements["offset"].to_numpy() + starts[item_idx],
            bin_sizes[bins[item_idx]],
        ]
        return pa.table(columns, ["piece_id", "sequence_id", "offset", "fill"])

    pending = pieces.selectExpr(
        "piece_id", "piece_id AS sequence_id", "0L AS offset", "length AS fill"
    )
    finalized = []
    while n_items > 1:
        n_partitions = ceil(n_items / config.partition_items)
        partition_key = pmod(
            xxhash64("sequence_id", lit(len(finalized))), lit(n_partitions)
        )
        packed, min_fill = materialize_with_metrics(
            group_by_tile(pending, partition_key, n_partitions).applyInArrow(
                merge_bins, _PLACEMENT_SCHEMA
            ),
            "min(fill)",
        )
        is_open = col("fill") <= config.capacity - max(min_fill, config.slack + 1)
        finalized.append(packed.where(~is_open))
        pending = packed.where(is_open)
        n_items = pending.where("offset = 0").count() if n_partitions > 1 else 0
    return reduce(DataFrame.union, finalized, pending).drop("fill")
