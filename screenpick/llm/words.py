"""Splitting and hashing the texts of an Arrow batch inside a task, without a Python step per word."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one range after the other."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def runs(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive runs, each of which passes ``limit`` by less than its last item."""
    cuts = np.flatnonzero(np.diff(offsets(sizes)[:-1] // limit, prepend=-1))
    return (slice(start, end) for start, end in pairwise([*cuts.tolist(), len(sizes)]))


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy().astype(np.int64)


def as_bytes(values: pa.Array) -> list[bytes]:
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def binary_to_numpy(
    values: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """All strings or binaries as one array of numbers, and the offsets of each within it."""
    values = values.cast(pa.large_binary())
    _, bounds, data = values.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    numbers = np.frombuffer(data[bounds[0] : bounds[-1]], dtype)
    return numbers, (bounds - bounds[0]) // numbers.itemsize


def numpy_to_binary(numbers: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``contents``."""
    buffers = [
        None,
        pa.py_buffer((bounds * numbers.itemsize).astype(np.int64)),
        pa.py_buffer(numbers),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], n_bytes: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``n_bytes`` of ``text``, so that arrays per word stay small."""
    for batch in batches:
        yield from (batch[run] for run in runs(byte_lengths(batch["text"]), n_bytes))


def combine(hashes: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Extend 64-bit hashes of sequences by one more element each."""
    mixed = (hashes ^ more) * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed *= _HASH_MULTIPLIER
    return mixed


class TokenizedTexts(NamedTuple):
    """The words of some texts. Text n consists of ``vocabulary[codes[bounds[n]:bounds[n + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, keep_case: bool = False) -> Self:
        """Split at ASCII white space, and lower-case A to Z."""
        pieces = pc.ascii_split_whitespace(
            texts if keep_case else pc.ascii_lower(texts)
        )
        words = pieces.flatten()
        filled = byte_lengths(words) > 0
        encoded = (words if filled.all() else words.filter(filled)).dictionary_encode()
        bounds = offsets(filled)[pieces.offsets.to_numpy()]
        return cls(
            encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), bounds
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The text that each word stands in."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Add up one value per running word."""
        return np.bincount(self.owners, values, len(self.bounds) - 1).astype(np.float64)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word of the vocabulary."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_bytes(self.vocabulary)),
            np.uint64,
            len(self.vocabulary),
        )

    def subwords(self, sizes: range) -> tuple[np.ndarray, np.ndarray]:
        """``(code, hash)`` of each vocabulary word and of its character n-grams, its two ends being characters."""
        marked = b"".join(
            [b"\t%b\n" % word for word in as_bytes(self.vocabulary)]
        ).decode(errors="replace")
        characters = np.frombuffer(marked.encode("utf-32-le"), "<u4").astype(np.uint64)
        owner = np.cumsum(characters == ord("\t"), dtype=np.int32) - 1
        codes = [np.arange(len(self.vocabulary), dtype=np.int32)]
        hashes = [self.hashes()]
        grams = np.full(len(characters) + 1, _HASH_MULTIPLIER)
        for size in range(1, sizes.stop):
            grams = combine(grams[:-1], characters[size - 1 :])
            if size in sizes:
                inside = owner[: len(grams)] == owner[size - 1 :]
                codes.append(owner[size - 1 :][inside])
                hashes.append(grams[inside])
        return np.concatenate(codes), np.concatenate(hashes)
