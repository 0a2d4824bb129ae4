"""MinHash signatures of word shingles, sequential candidate pruning, and exact Jaccard verification."""

from dataclasses import dataclass
from functools import reduce
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash

from screenpick.llm.shingles import (
    as_ratio,
    exact_shingle_sets,
    hashed_shingle_sets,
    digest_shingle_sets,
)
from screenpick.llm.words import numpy_to_binary, combine, offsets, concat_ranges

# Each MinHash value is stored in 16 bits. Collisions can only keep an extra pair, never prune one.
SIGNATURE_TYPE = np.dtype("<u2")


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Texts are linked if the Jaccard similarity of their shingle sets is at least ``threshold``. For a pair exactly
    at the threshold, the false negative rate is at most ``miss_probability``, split evenly between LSH banding and
    pruning. It is far lower for more similar pairs. Pairs below the threshold are never linked.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5
    band_hashes: int = 5
    batch_hashes: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "the threshold and the miss probability must lie between 0 and 1"
            )

    @property
    def n_bands(self) -> int:
        return ceil(
            log(self.miss_probability / 2) / log(1 - self.threshold**self.band_hashes)
        )

    @property
    def n_hashes(self) -> int:
        return (
            ceil(self.n_bands * self.band_hashes / self.batch_hashes)
            * self.batch_hashes
        )

    def fewest_agreements(self) -> list[int]:
        """Return the minimum cumulative number of matching hashes a pair needs after each batch to avoid pruning.

        With a uniform prior and m matches out of n, the similarity's posterior is Beta(m + 1, n - m + 1), so
        P(similarity >= t) = P(Binomial(n + 1, t) <= m). Pruning when this is below epsilon drops a pair with
        similarity t with probability at most epsilon / (1 - t) per batch.
        """
        t = self.threshold
        sample_sizes = range(self.batch_hashes, self.n_hashes + 1, self.batch_hashes)
        epsilon = self.miss_probability / 2 * (1 - t) / len(sample_sizes)

        def compute_posterior_tail(n: int) -> np.ndarray:
            m = np.arange(n + 1)
            log_binomials = np.cumsum(np.append(0, np.log((n + 2 - m[1:]) / m[1:])))
            return np.cumsum(
                np.exp(log_binomials + m * log(t) + (n + 1 - m) * log(1 - t))
            )

        return [
            int(np.searchsorted(compute_posterior_tail(n), epsilon))
            for n in sample_sizes
        ]


def compute_sketches(
    texts: pa.Array, config: MinHashConfig
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Return each text's distinct shingle count, a 128-bit digest of its shingle set, and its MinHash signature.

    A text with no words has a null digest and an empty signature.
    """
    shingle_sets = hashed_shingle_sets(texts, config.shingle_words)
    sizes = np.array(list(map(len, shingle_sets)))
    starts = offsets(sizes)[:-1][sizes > 0]
    hashes32 = (np.concatenate(shingle_sets) >> np.uint64(32)).astype(np.uint32)
    multipliers = (
        xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(config.n_hashes)
    )
    min_hashes = np.stack(
        [
            np.minimum.reduceat(hashes32 * np.uint32(multiplier), starts)
            for multiplier in multipliers
        ],
        axis=1,
    )
    signatures = (
        combine(min_hashes.astype(np.uint64), np.uint64(1)) >> np.uint64(48)
    ).astype(SIGNATURE_TYPE)
    return (
        sizes,
        digest_shingle_sets(shingle_sets),
        numpy_to_binary(signatures.ravel(), offsets(sizes > 0) * config.n_hashes),
    )


def filter_candidate_pairs(
    signatures: np.ndarray, candidate_mask: np.ndarray, config: MinHashConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs in the square ``candidate_mask`` that share an LSH band and pass pruning on every batch."""
    bands = signatures[:, : config.n_bands * config.band_hashes].reshape(
        len(signatures), config.n_bands, -1
    )
    shares_band = np.zeros_like(candidate_mask)
    for band_keys in np.ascontiguousarray(
        reduce(combine, bands.T.astype(np.uint64), np.uint64(1))
    ):
        shares_band |= band_keys[:, None] == band_keys
    left, right = np.nonzero(candidate_mask & shares_band)
    n_matches = np.zeros(len(left), np.int64)
    match_thresholds = config.fewest_agreements()
    for batch, min_matches in zip(
        np.hsplit(signatures, len(match_thresholds)), match_thresholds, strict=True
    ):
        n_matches += (batch[left] == batch[right]).sum(axis=1)
        keep_mask = n_matches >= min_matches
        left = left[keep_mask]
        right = right[keep_mask]
        n_matches = n_matches[keep_mask]
    return left, right


def merge_similar(
    texts: pa.Array,
    candidate_mask: np.ndarray,
    labels: np.ndarray,
    config: MinHashConfig,
) -> np.ndarray:
    """Assign linked texts their minimum label, using the exact Jaccard similarity of their unhashed shingle sets.

    Only pairs marked in ``candidate_mask`` are compared, and only while their labels still differ.
    """
    shingle_sets = exact_shingle_sets(texts, config.shingle_words)
    all_shingles = np.concatenate(shingle_sets)
    sizes = np.array(list(map(len, shingle_sets)))
    starts = offsets(sizes)
    in_current_set = np.zeros(len(all_shingles), bool)
    labels = labels.copy()
    numerator, denominator = as_ratio(config.threshold)
    for index, shingles in enumerate(shingle_sets):
        candidates = np.flatnonzero(candidate_mask[index] & (labels != labels[index]))
        if len(candidates):
            in_current_set[shingles] = True
            is_shared = in_current_set[
                all_shingles[concat_ranges(starts[candidates], sizes[candidates])]
            ]
            in_current_set[shingles] = False
            n_shared = np.add.reduceat(
                is_shared, offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            linked_labels = labels[
                [
                    index,
                    *candidates[
                        denominator * n_shared
                        >= numerator * (len(shingles) + sizes[candidates] - n_shared)
                    ],
                ]
            ]
            labels[np.isin(labels, linked_labels)] = linked_labels.min()
    return labels
