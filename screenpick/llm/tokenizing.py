"""Encode texts as token ids inside Spark tasks, using a vocabulary file from the ``tokenizers`` library."""

import hashlib
import os
from collections.abc import Callable
from dataclasses import astuple, dataclass
from itertools import chain, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from screenpick.llm.words import (
    as_bytes,
    numpy_to_binary,
    byte_lengths,
    binary_to_numpy,
    offsets,
    runs,
)

# Recommended bytes of text per encoding batch.
BATCH_BYTES = 2**22

_CACHE_BYTES = 48 * 2**20
_BYTES_PER_CALL = 2**12

# Sample text used to detect tokenizers whose rules cross word boundaries.
_PROBE_TEXT = "It's one of the 1 234 cafés,  in  New York ! \n\tSo.\n\nA, e.g. Mr.\n <|endoftext|> é \u0301 ΟΔΟΣ 中 文 . . "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition. It is broadcast, so executors do not need access to its file."""

    name: str
    definition: str
    plain_special_tokens: bool = False

    @classmethod
    def load(
        cls,
        file_name: str,
        directory: str | None = None,
        plain_special_tokens: bool = False,
    ) -> Self:
        """Load a tokenizer file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable.

        With ``plain_special_tokens``, special tokens that appear in a text are encoded as ordinary text.
        """
        path = Path(directory or os.environ["TOKENIZER_DIR"], file_name)
        return cls(path.stem, path.read_text(encoding="utf-8"), plain_special_tokens)

    @property
    def version(self) -> str:
        """A version string that changes whenever the token ids could change."""
        digest = hashlib.sha256(
            f"{self.plain_special_tokens}{self.definition}".encode()
        )
        return f"{self.name}@{digest.hexdigest()[:8]}"

    def share(self, spark: SparkSession) -> Callable[[], "Encoder"]:
        """Broadcast the vocabulary and return a function that tasks call to get its encoder.

        Each worker reuses its encoder, including the word cache, across tasks.
        """
        broadcast = spark.sparkContext.broadcast({"fields": astuple(self)})

        def get_encoder() -> Encoder:
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = Encoder(
                    Vocabulary(*broadcast.value["fields"])
                )
            return broadcast.value["encoder"]

        return get_encoder


class Encoder:
    """Produces the same ids as running the tokenizer on the full text, without adding special tokens.

    Common tokenizers never merge a word with the whitespace, comma or period after it. For these, texts are split
    at those boundaries and each distinct word is encoded once. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.encode_special_tokens = vocabulary.plain_special_tokens
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = self._ids = pa.array([], pa.binary())
        self._separable = _is_separable(self._tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat little-endian uint32 array, and per-text offsets."""
        encoded = (
            self._by_word(texts)
            if self._separable
            else binary_to_numpy(self._encode_each(texts), "<u4")
        )
        # Arrow's memory pool would otherwise retain over 100 MB of freed memory per worker.
        pa.default_memory_pool().release_unused()
        return encoded

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_bounds = binary_to_numpy(texts, np.uint8)
        word_starts = _find_word_starts(data, text_bounds)
        words = numpy_to_binary(data, word_starts).dictionary_encode()
        cached_codes = (
            pc.index_in(self._words, words.dictionary).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(cached_codes >= 0)
        new_codes = np.delete(
            np.arange(len(words.dictionary)), cached_codes[cache_hits]
        )
        new_words = words.dictionary.take(new_codes)
        new_ids = [
            self._encode_each(new_words[chunk])
            for chunk in runs(byte_lengths(new_words), _BYTES_PER_CALL)
        ]
        encoded = pa.concat_arrays([self._ids.take(cache_hits), *new_ids]).take(
            np.argsort(np.append(cached_codes[cache_hits], new_codes))
        )
        if self._words.nbytes + self._ids.nbytes < _CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays(
                [self._words, new_words]
            ), pa.concat_arrays([self._ids, *new_ids])
        token_ids, word_bounds = binary_to_numpy(encoded.take(words.indices), "<u4")
        return token_ids, word_bounds[np.searchsorted(word_starts, text_bounds)]

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        decoded = [text.decode(errors="replace") for text in as_bytes(texts)]
        token_ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
        ]
        return numpy_to_binary(
            np.fromiter(chain.from_iterable(token_ids), "<u4"),
            offsets(list(map(len, token_ids))),
        )


def _is_separable(tokenizer: Tokenizer) -> bool:
    def pre_tokenize(text: bytes) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text.decode())
            if tokenizer.normalizer
            else text.decode()
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    probe = _PROBE_TEXT.encode()
    words = [
        probe[start:end]
        for start, end in pairwise(
            _find_word_starts(*binary_to_numpy(pa.array([probe]), np.uint8))
        )
    ]
    return tokenizer.pre_tokenizer is not None and pre_tokenize(probe) == [
        piece for word in words for piece in pre_tokenize(word)
    ]


def _find_word_starts(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    A space is a boundary only next to a visible ASCII character, since any other could be inside a whitespace run.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = (data | 0x20) - ord("a") < 26
    inner_bytes = data[1:-1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (inner_bytes == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    is_boundary[1:-2] |= (inner_bytes == ord("\n")) & is_visible[:-2]
    is_boundary[1:-2] |= (
        (inner_bytes == ord(",")) | (inner_bytes == ord("."))
    ) & is_letter[:-2]
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)
