"""Text quality classifier based on supervised subword embeddings.

Words, their character n-grams and word bigrams are hashed to rows of an embedding table. A word vector
is the mean of the word's row and its n-gram rows. A document vector is the mean over its words, bigrams
and an end-of-text marker, and a softmax layer predicts the label from it. Case and punctuation are preserved,
since all-caps text and stray symbols signal low quality. Both layers are trained with stochastic gradient descent.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from screenpick.llm.labelled import (
    Model,
    SamplingConfig,
    fit_on_sample,
    logistic,
    score_column,
)
from screenpick.llm.words import TokenizedTexts, combine

_NGRAM_SIZES = range(1, 5)

# Embedding row shared by all bigrams of two identical words, so repetition is detected for any word.
_REPEAT_ROW = 0

# End-of-text row. It occurs once per text, so its weight encodes text length. It is a blank text's only feature.
_END_ROW = 1

# The output layer is updated at every step. At the embedding learning rate, early errors would collapse it to zero.
_OUTPUT_LR_SCALE = 0.02


@dataclass(frozen=True)
class QualityTraining:
    """Training settings. Training stops when an epoch lowers the mean log loss by less than ``tolerance``.

    The learning rate halves every ``half_life`` steps.
    """

    sample: SamplingConfig = SamplingConfig(max_bytes=12 * 2**20)
    n_buckets: int = 2**18
    n_dimensions: int = 8
    tolerance: float = 0.002
    learning_rate: float = 1.0
    half_life: int = 3000


def train_quality(
    docs: DataFrame, labels: DataFrame, training: QualityTraining = QualityTraining()
) -> Model:
    """Train ``embeddings`` and ``output`` on ``(doc_id, quality)`` labels. See ``fit_on_sample`` for edge cases."""
    return fit_on_sample(
        docs,
        labels,
        "quality",
        lambda texts, targets: _fit(texts, targets, training),
        training.sample,
    )


def quality_score(spark: SparkSession, model: Model) -> Column:
    """Return the probability that ``text`` has quality 1, using the full text as the only input.

    Null or blank text scores as the empty string, a negative example. A model trained without labels always gives 0.5.
    """
    # A two-class softmax needs only the difference of its logits, which is linear in the embeddings.
    margins = model["embeddings"] @ (model["output"][1] - model["output"][0])
    return score_column(spark.sparkContext.broadcast({"margins": margins}), _score)


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """Return ``(doc_id, score)`` for every row, including null and duplicate ids. Empty input returns no rows.

    Texts are never truncated. Other columns are ignored, regardless of name.
    """
    return docs.select("doc_id", quality_score(docs.sparkSession, model).alias("score"))


def _hashes_to_rows(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (
        ((hashes >> np.uint64(32)) * np.uint64(n_buckets - 2)) >> np.uint64(32)
    ).astype(np.int32) + 2


def _bigram_rows(
    words: TokenizedTexts, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and embedding row of each word bigram."""
    hashes = words.hashes()[words.codes]
    text_idx = words.owners
    rows = _hashes_to_rows(combine(hashes[:-1] * np.uint64(3), hashes[1:]), n_buckets)
    rows[hashes[:-1] == hashes[1:]] = _REPEAT_ROW
    is_same_text = text_idx[:-1] == text_idx[1:]
    return text_idx[1:][is_same_text], rows[is_same_text]


def _score(model: Model, texts: pa.Array) -> np.ndarray:
    margins = model["margins"]
    words = TokenizedTexts.of(texts, keep_case=True)
    codes, hashes = words.subwords(_NGRAM_SIZES)
    word_margins = np.bincount(
        codes, margins[_hashes_to_rows(hashes, len(margins))]
    ) / np.bincount(codes)
    text_idx, rows = _bigram_rows(words, len(margins))
    totals = words.sum_by_text(word_margins[words.codes]) + np.bincount(
        text_idx, margins[rows], len(texts)
    )
    return logistic((totals + margins[_END_ROW]) / np.maximum(2 * words.lengths, 1))


def _extract_features(text: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct embedding rows of a single text and their weights in its document vector."""
    words = TokenizedTexts.of(text, keep_case=True)
    codes, hashes = words.subwords(_NGRAM_SIZES)
    bigram_and_end_rows = np.append(_bigram_rows(words, n_buckets)[1], _END_ROW)
    rows, inverse_idx = np.unique(
        np.append(_hashes_to_rows(hashes, n_buckets), bigram_and_end_rows),
        return_inverse=True,
    )
    weights = np.append(
        (np.bincount(words.codes) / np.bincount(codes))[codes],
        np.ones(len(bigram_and_end_rows)),
    )
    return rows.astype(np.int32), np.bincount(
        inverse_idx, weights / weights.sum()
    ).astype(np.float32)


def _fit(texts: pa.Array, labels: np.ndarray, training: QualityTraining) -> Model:
    """Run SGD with one document per step and a decaying learning rate. Updates are normalized for text length."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((training.n_buckets, training.n_dimensions), np.float32)
    output = rng.normal(
        0, training.n_dimensions**-0.5, (2, training.n_dimensions)
    ).astype(np.float32)
    examples = [
        (*_extract_features(texts[i : i + 1], training.n_buckets), label)
        for i, label in enumerate(labels)
    ]
    if examples:
        examples.append((*_extract_features(pa.array([""]), training.n_buckets), 0))
    learning_rate = training.learning_rate
    losses = [np.inf]
    while examples and (
        len(losses) == 1 or losses[-2] - losses[-1] >= training.tolerance
    ):
        losses.append(0.0)
        for example_idx in rng.permutation(len(examples)):
            rows, weights, label = examples[example_idx]
            vectors = embeddings.take(rows, axis=0)
            hidden = weights @ vectors
            logits = output @ hidden
            log_probs = logits - np.logaddexp(*logits)
            losses[-1] -= float(log_probs[label]) / len(examples)
            error = np.exp(log_probs)
            error[label] -= 1
            error *= learning_rate
            embeddings[rows] = vectors - np.outer(
                weights / (weights @ weights), error @ output
            )
            output -= np.outer(
                error, hidden * (_OUTPUT_LR_SCALE / (1 + hidden @ hidden))
            )
            learning_rate *= 0.5 ** (1 / training.half_life)
    return {"embeddings": embeddings, "output": output}
