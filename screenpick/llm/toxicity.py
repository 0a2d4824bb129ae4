"""A toxicity classifier with counterfactual regularization.

The model is a logistic regression. A word's weight is the sum of its hashed subword weights, so the model
generalizes to variants of an insult. A text's logit is a bias plus the sum of its word weights divided by
the square root of its length: a few insults are still detected in a long text, but one isolated word does
not flag it. Weights are sparse and non-negative, so no word contributes negatively. Harmless words do
dilute the score, though: in a text four times as long, the same insults contribute half as much. Score a
long text in chunks to find a short abusive passage.

Identity terms are frequent in abusive text, and a naive classifier learns to flag them. To counter this,
each labelled sentence that mentions an identity group is paired with versions that mention another, and
the squared difference of their logits is added to the loss (counterfactual logit pairing, Garg et al., 2019).
"""

import string
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from screenpick.llm.identities import (
    IDENTITY_TERMS,
    IdentityGroups,
    generate_counterfactuals,
)
from screenpick.llm.labelled import (
    Model,
    SamplingConfig,
    fit_on_sample,
    logistic,
    score_column,
)
from screenpick.llm.words import (
    TokenizedTexts,
    as_bytes,
    byte_lengths,
    offsets,
    concat_ranges,
    runs,
)
from screenpick.matrix.blocks import lookup_positions

TOXICITY_THRESHOLD = 0.7

_NGRAM_SIZES = range(5, 8)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_VOCABULARY_STEP_BYTES = 2**17
_N_STEPS, _STEP_SIZE, _BIAS_SCALE = 300, 0.05, 4


@dataclass(frozen=True)
class ToxicityTraining:
    """Training hyperparameters.

    A subword is a candidate feature if the log-likelihood ratio of its association with toxic texts is at least
    ``min_evidence``. The ``l1`` and ``l2`` penalties are relative to the summed loss, and ``pairing`` to the mean loss.
    """

    sample: SamplingConfig = SamplingConfig(positive_odds=3)
    identity_terms: IdentityGroups = IDENTITY_TERMS
    pairing: float = 1.0
    min_evidence: float = 3.0
    l1: float = 0.05
    l2: float = 0.5


def train_toxicity(
    docs: DataFrame, labels: DataFrame, training: ToxicityTraining = ToxicityTraining()
) -> Model:
    """Train on ``(doc_id, toxic)`` labels with balanced class weights. See ``fit_on_sample`` for edge cases."""
    return fit_on_sample(
        docs,
        labels,
        "toxic",
        lambda texts, sample_labels: _fit(texts, sample_labels, training),
        training.sample,
    )


def toxicity_score(spark: SparkSession, model: Model) -> Column:
    """Return a column with the probability that ``text`` is toxic, computed from the full text alone.

    A null or blank text gets the model's lowest score. If the model had no labelled data, every text scores 0.5.
    """
    return score_column(spark.sparkContext.broadcast(model), _score)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Return ``(doc_id, score)`` per row, including duplicates and null ids. Empty input produces no rows.

    Texts are never truncated. Other columns are ignored, regardless of their names.
    """
    return docs.select(
        "doc_id", toxicity_score(docs.sparkSession, model).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: Model, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Does not shuffle."""
    return docs.where(toxicity_score(docs.sparkSession, model) < threshold)


class _CooMatrix(NamedTuple):
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> Self:
        return type(self)(self.columns, self.rows, self.values, self.shape[::-1])

    def only(self, mask: np.ndarray) -> Self:
        return type(self)(
            self.rows[mask], self.columns[mask], self.values[mask], self.shape
        )


def _words(texts: list[bytes]) -> TokenizedTexts:
    return TokenizedTexts.of(
        pa.array(
            [text.translate(_PUNCTUATION_TO_SPACE) for text in texts], pa.binary()
        ).view(pa.string())
    )


def _bag_of_words(tokenized: TokenizedTexts) -> _CooMatrix:
    """Build a document-term matrix of log-scaled counts, normalized so that one occurrence in 90 words equals 1."""
    shape = len(tokenized.lengths), len(tokenized.vocabulary)
    flat_indices, term_counts = np.unique(
        tokenized.owners * shape[1] + tokenized.codes, return_counts=True
    )
    rows, columns = np.divmod(flat_indices, shape[1])
    return _CooMatrix(
        rows,
        columns,
        (1 + np.log(term_counts)) * np.sqrt(100 / (tokenized.lengths + 10))[rows],
        shape,
    )


def _score(model: Model, texts: pa.Array) -> np.ndarray:
    tokenized = _words(as_bytes(texts))
    codes, hashes = tokenized.subwords(_NGRAM_SIZES)
    word_weights = np.bincount(
        codes,
        np.append(model["weights"], 0)[lookup_positions(model["subwords"], hashes)],
    )
    return logistic(_bag_of_words(tokenized) @ word_weights + model["bias"])


def _extract_subwords(
    tokenized: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct subword hashes, indices into them grouped by word, and the subword count per word."""
    hashes = [np.empty(0, np.uint64)]
    subword_counts = [np.empty(0, np.int64)]
    for chunk in runs(byte_lengths(tokenized.vocabulary), _VOCABULARY_STEP_BYTES):
        codes, chunk_hashes = tokenized._replace(
            vocabulary=tokenized.vocabulary[chunk]
        ).subwords(_NGRAM_SIZES)
        hashes.append(chunk_hashes[np.argsort(codes, kind="stable")])
        subword_counts.append(np.bincount(codes))
    encoded = pa.array(np.concatenate(hashes)).dictionary_encode()
    return (
        encoded.dictionary.to_numpy(),
        encoded.indices.to_numpy(),
        np.concatenate(subword_counts),
    )


def _select_toxic_subwords(
    tokenized: TokenizedTexts,
    doc_term_matrix: _CooMatrix,
    labels: np.ndarray,
    min_evidence: float,
) -> tuple[np.ndarray, _CooMatrix]:
    """Return the subwords associated with toxicity, and a word-subword matrix of evidence-weighted log ratios."""
    subwords, subword_indices, subword_counts = _extract_subwords(tokenized)
    word_starts = offsets(subword_counts)
    doc_freq = np.zeros((2, len(subwords)))
    for label, (start, end) in zip(
        labels,
        pairwise(np.searchsorted(doc_term_matrix.rows, range(len(labels) + 1))),
        strict=True,
    ):
        doc_codes = doc_term_matrix.columns[start:end]
        doc_freq[
            label,
            subword_indices[
                concat_ranges(word_starts[doc_codes], subword_counts[doc_codes])
            ],
        ] += 1

    prior = (np.bincount(labels, minlength=2)[:, None] + 1) / (len(labels) + 2)
    expected = np.maximum(doc_freq.sum(axis=0), 1) * prior
    evidence = (doc_freq * np.log(np.maximum(doc_freq, 1) / expected)).sum(axis=0)
    log_ratio = np.diff(np.log(doc_freq / prior + 2), axis=0)[0]
    is_selected = (evidence >= min_evidence) & (log_ratio > 1)
    scales = log_ratio * np.minimum(1, evidence / (4 * min_evidence))
    selected_entries = np.flatnonzero(is_selected[subword_indices])
    selected_subwords, columns = np.unique(
        subwords[subword_indices[selected_entries]], return_inverse=True
    )
    rows = np.searchsorted(word_starts, selected_entries, "right") - 1
    return selected_subwords, _CooMatrix(
        rows,
        columns,
        scales[subword_indices[selected_entries]],
        (len(subword_counts), len(selected_subwords)),
    )


def _fit(texts: pa.Array, labels: np.ndarray, training: ToxicityTraining) -> Model:
    """Fit the model with full-batch Adam, projecting onto non-negative weights.

    Counterfactual sentence pairs are appended as rows after the labelled texts.
    """
    labelled_texts = as_bytes(texts)
    n_labelled = len(labels)
    pairs = generate_counterfactuals(
        (text.decode(errors="replace") for text in labelled_texts),
        training.identity_terms,
    )
    tokenized = _words(
        labelled_texts + [sentence.encode() for pair in pairs for sentence in pair]
    )
    doc_term_matrix = _bag_of_words(tokenized)
    subwords, subword_matrix = _select_toxic_subwords(
        tokenized, doc_term_matrix, labels, training.min_evidence
    )
    doc_term_matrix = doc_term_matrix.only(
        np.isin(doc_term_matrix.columns, subword_matrix.rows)
    )
    sample_weights = 0.5 / np.bincount(labels)[labels]

    weights, first_moment, second_moment = np.zeros((3, len(subwords) + 1))
    for step in range(1, _N_STEPS + 1):
        logits = (
            doc_term_matrix @ (subword_matrix @ weights[:-1])
            + _BIAS_SCALE * weights[-1]
        )
        logit_diffs = logits[n_labelled::2] - logits[n_labelled + 1 :: 2]
        pairing_gradient = np.outer(logit_diffs, [2, -2]) * (
            training.pairing / max(len(logit_diffs), 1)
        )
        logit_gradient = np.append(
            (logistic(logits[:n_labelled]) - labels) * sample_weights, pairing_gradient
        )
        penalty_gradient = (training.l1 + training.l2 * weights[:-1]) / max(
            n_labelled, 1
        )
        gradient = np.append(
            subword_matrix.transposed()
            @ (doc_term_matrix.transposed() @ logit_gradient)
            + penalty_gradient,
            logit_gradient.sum(),
        )
        first_moment += (gradient - first_moment) * 0.1
        second_moment += (gradient * gradient - second_moment) * max(0.02, 1 / step)
        weights -= (
            _STEP_SIZE
            * (1 - step / _N_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        weights[:-1].clip(min=0, out=weights[:-1])

    scaled_weights = np.zeros(len(subwords))
    scaled_weights[subword_matrix.columns] = (
        weights[subword_matrix.columns] * subword_matrix.values
    )
    return {
        "subwords": subwords[scaled_weights > 0],
        "weights": scaled_weights[scaled_weights > 0],
        "bias": _BIAS_SCALE * weights[-1],
    }
