"""Build word shingle sets from texts and find the shingles shared across a corpus.

Texts are split on ASCII whitespace, and A-Z is lowercased. A text with fewer words than the shingle size
produces one shingle, and a text with no words produces none.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from screenpick.llm.words import (
    TokenizedTexts,
    numpy_to_binary,
    byte_lengths,
    combine,
    binary_to_numpy,
    offsets,
    concat_ranges,
    runs,
    rebatch_by_bytes,
)
from screenpick.matrix.tiling import TaskLimits, group_by_tile
from screenpick.operators.joins import hint_shuffle_join
from screenpick.sources.scratch import materialize

# Target bytes of text per partitioning batch and per hashing chunk, respectively.
_BATCH_BYTES, _HASHED_BYTES = 2**21, 2**19
_SHINGLES_PER_SLICE = 2**19

# The per-batch aggregate of a token that is sent to its slice. The id is split, and ``group`` is XORed with the id,
# so that the 64-bit columns are nearly constant and compress well in the shuffle.
_ENTRY_DTYPES = {
    "residue": "<u4",
    "id_low": "<u2",
    "id_high": "<i8",
    "group": "<i8",
    "n_uses": "<i4",
    "is_shared": "?",
}
_TOKEN_USE_SCHEMA = pa.schema(dict.fromkeys(["doc_id", "token", "n_uses"], pa.int64()))


def as_ratio(threshold: float) -> tuple[int, int]:
    """Convert a similarity threshold to ``(numerator, denominator)`` to avoid rounding errors at the boundary."""
    return Fraction(threshold).limit_denominator().as_integer_ratio()


def hashed_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles."""
    shingle_sets = []
    for chunk in runs(byte_lengths(texts), _HASHED_BYTES):
        tokenized = TokenizedTexts.of(texts[chunk])
        columns, bounds = _build_shingles(tokenized, n_words)
        word_hashes = np.append(tokenized.hashes(), np.uint64(1))
        shingle_sets += _distinct_per_text(
            reduce(combine, (word_hashes[codes] for codes in columns), np.uint64(0)),
            bounds,
        )
    return shingle_sets


def exact_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted, collision-free integer codes."""
    columns, bounds = _build_shingles(TokenizedTexts.of(texts), n_words)
    shingle_bytes = numpy_to_binary(
        np.stack(columns, axis=1).ravel(), np.arange(bounds[-1] + 1) * n_words
    )
    return _distinct_per_text(
        shingle_bytes.dictionary_encode().indices.to_numpy(), bounds
    )


def digest_shingle_sets(shingle_sets: list[np.ndarray]) -> pa.Array:
    """Return a 128-bit digest of each hashed shingle set, or null for an empty set."""
    return pa.array(
        [
            xxhash.xxh3_128_digest(hashes) if len(hashes) else None
            for hashes in shingle_sets
        ],
        pa.binary(),
    )


def find_shared_tokens(docs: DataFrame, n_words: int, n_shingles: int) -> DataFrame:
    """Return ``(doc_id, token, n_uses)`` for each shingle whose token occurs in more than one group.

    ``docs`` has columns ``(doc_id, group, text)``. Its ``n_shingles`` shingles are hash-partitioned into slices of
    bounded size, and a token is a slice id plus 32 more hash bits. Collisions can therefore only overestimate a
    shingle's frequency. Tokens are packed into one row per batch and slice for the shuffle. To avoid skew from very
    common shingles, a token repeated within a batch is pre-aggregated into one partial count, and its occurrences
    are joined to the total afterwards.
    """
    n_slices = TaskLimits.of(docs.sparkSession).tasks(n_shingles, _SHINGLES_PER_SLICE)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _partition_tokens(batch, n_words, n_slices)
            for batch in rebatch_by_bytes(batches, _BATCH_BYTES)
        )

    packed_schema = ", ".join(
        [
            "slice bigint",
            *(
                f"{name} binary"
                for name in [*_ENTRY_DTYPES, "waiting_ids", "waiting_tokens"]
            ),
        ]
    )
    slices = group_by_tile(
        docs.select("doc_id", "group", "text").mapInArrow(
            partition_batches, packed_schema
        ),
        col("slice"),
        n_slices,
    )
    token_counts = materialize(
        slices.applyInArrow(
            _count_slice_tokens, "doc_id bigint, token bigint, n_uses bigint"
        )
    )
    totals = token_counts.where("doc_id IS NULL").drop("doc_id")
    pending_uses = token_counts.where("n_uses IS NULL").drop("n_uses")
    return token_counts.dropna().unionByName(
        pending_uses.join(hint_shuffle_join(totals), "token")
    )


def _partition_tokens(
    batch: pa.RecordBatch, n_words: int, n_slices: int
) -> pa.RecordBatch:
    """Aggregate a batch into one entry per distinct token, packed into one row per slice.

    Occurrences of repeated tokens are spread evenly across the rows, regardless of their own slice.
    """
    shingle_sets = hashed_shingle_sets(batch["text"], n_words)
    hashes = np.concatenate(shingle_sets)
    text_indices = np.repeat(np.arange(len(shingle_sets)), list(map(len, shingle_sets)))
    tokens = (hashes % np.uint64(n_slices << 32)).view(np.int64)
    order = np.argsort(tokens)
    tokens, doc_ids, groups = tokens[order], *(
        batch[name].to_numpy()[text_indices[order]] for name in ("doc_id", "group")
    )
    token_starts = np.flatnonzero(np.diff(tokens, prepend=-1))
    n_uses = np.diff(token_starts, append=len(tokens))
    entries = (
        tokens[token_starts],
        doc_ids[token_starts],
        doc_ids[token_starts] >> 16,
        (groups ^ doc_ids)[token_starts],
        n_uses,
        _has_multiple_values(groups, token_starts),
    )

    slice_ids, slice_starts = np.unique(tokens[token_starts] >> 32, return_index=True)
    bounds = np.append(slice_starts, len(token_starts))
    columns = [
        numpy_to_binary(values.astype(dtype), bounds)
        for values, dtype in zip(entries, _ENTRY_DTYPES.values(), strict=True)
    ]
    repeated_indices = np.flatnonzero(np.repeat(n_uses > 1, n_uses))
    pending_bounds = np.linspace(0, len(repeated_indices), len(bounds)).astype(np.int64)
    pending_columns = (
        numpy_to_binary(values[repeated_indices], pending_bounds)
        for values in (doc_ids, tokens)
    )
    return pa.record_batch(
        [slice_ids, *columns, *pending_columns],
        ["slice", *_ENTRY_DTYPES, "waiting_ids", "waiting_tokens"],
    )


def _count_slice_tokens(packed: pa.Table) -> pa.Table:
    """Count the shared tokens in one slice.

    Returns three kinds of rows: complete rows for tokens that occur once in their batch, totals for pre-aggregated
    tokens (null ``doc_id``), and occurrences still to be joined to their totals (null ``n_uses``).
    """

    def unpack_column(name: str) -> np.ndarray:
        return np.concatenate(
            [
                binary_to_numpy(chunk, _ENTRY_DTYPES.get(name, "<i8"))[0]
                for chunk in packed[name].chunks
            ]
        )

    residues = unpack_column("residue")
    order = np.argsort(residues)
    token_starts = np.flatnonzero(np.diff(residues[order].astype(np.int64), prepend=-1))
    n_entries = np.diff(token_starts, append=len(order))
    doc_ids = (unpack_column("id_high") << 16 | unpack_column("id_low"))[order]
    n_uses = unpack_column("n_uses")[order]
    is_shared = _has_multiple_values(
        unpack_column("group")[order] ^ doc_ids, token_starts
    )
    is_shared |= np.logical_or.reduceat(unpack_column("is_shared")[order], token_starts)

    shared_indices = concat_ranges(token_starts[is_shared], n_entries[is_shared])
    n_entries = n_entries[is_shared]
    tokens = residues[order[token_starts[is_shared]]].astype(np.int64) + (
        packed["slice"][0].as_py() << 32
    )
    token_indices = np.repeat(np.arange(len(tokens)), n_entries)
    totals = np.bincount(token_indices, n_uses[shared_indices]).astype(np.int64)
    is_single_use = n_uses[shared_indices] == 1
    is_preaggregated = totals > n_entries
    parts = [
        {
            "doc_id": doc_ids[shared_indices[is_single_use]],
            "token": tokens[token_indices[is_single_use]],
            "n_uses": totals[token_indices[is_single_use]],
        },
        {"token": tokens[is_preaggregated], "n_uses": totals[is_preaggregated]},
        {
            "doc_id": unpack_column("waiting_ids"),
            "token": unpack_column("waiting_tokens"),
        },
    ]
    return pa.concat_tables(map(pa.table, parts), promote_options="default").cast(
        _TOKEN_USE_SCHEMA
    )


def _has_multiple_values(values: np.ndarray, segment_starts: np.ndarray) -> np.ndarray:
    """Return whether each segment, given by its start index, contains more than one distinct value."""
    return np.minimum.reduceat(values, segment_starts) != np.maximum.reduceat(
        values, segment_starts
    )


def _build_shingles(
    tokenized: TokenizedTexts, n_words: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one array of word codes per shingle position, and per-text offsets. Pad short texts to one shingle."""
    padded = np.insert(
        tokenized.codes,
        np.repeat(tokenized.bounds[1:], n_words - 1),
        len(tokenized.vocabulary),
    )
    shingle_counts = np.maximum(tokenized.lengths - n_words + 1, tokenized.lengths > 0)
    starts = concat_ranges(
        offsets(tokenized.lengths + n_words - 1)[:-1], shingle_counts
    )
    return [padded[starts + position] for position in range(n_words)], offsets(
        shingle_counts
    )


def _distinct_per_text(values: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    sorted_segments = (
        np.sort(values[start:end]) for start, end in pairwise(bounds.tolist())
    )
    return [
        np.append(segment[:1], segment[1:][segment[1:] != segment[:-1]])
        for segment in sorted_segments
    ]
