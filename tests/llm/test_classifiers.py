"""Tests for the quality and toxicity classifiers. All toxic and neutral sentences are synthetic."""

import random
import re
import string
from collections import Counter
from dataclasses import replace
from functools import reduce
from itertools import pairwise

import numpy as np
import pytest
import xxhash

from screenpick.llm.identities import generate_counterfactuals
from screenpick.llm.labelled import SamplingConfig, fit_on_sample
from screenpick.llm.quality import score_quality, train_quality
from screenpick.llm.queries import quality_scores, toxicity_scores
from screenpick.llm.toxicity import (
    ToxicityTraining,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    frame,
    generate_words,
    spaced_words,
    read_column_by_doc_id,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows

QUERIES = {"quality": quality_scores, "toxic": toxicity_scores}
HASH_SEED = 0x9E3779B97F4A7C15


def score_texts(spark, score_fn, model, *texts):
    return [score for _, score in rows(score_fn(frame(spark, enumerate(texts)), model))]


@pytest.mark.parametrize(("column", "rare"), [("quality", 0), ("toxic", 1)])
def test_predicts_held_out_labels(spark, large_dir, column, rare):
    labels = read_column_by_doc_id(large_dir, "labels", column)
    predictions = rows(
        QUERIES[column](spark, large_dir)
        .where("held_out")
        .select("doc_id", "predicted")
    )
    y_true, y_pred = (
        np.array(
            [
                (labels[doc_id], y_pred)
                for doc_id, y_pred in predictions
                if doc_id in labels
            ]
        )
        == rare
    ).T
    assert y_pred[y_true].mean() >= 0.9 and y_pred[~y_true].mean() <= 0.005


@pytest.mark.parametrize("column", QUERIES)
def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, small_dir, tmp_path, column
):
    before = rows(QUERIES[column](spark, small_dir))
    held_out_ids = {doc_id for doc_id, is_held_out, *_ in before if is_held_out}
    flipped = (
        (doc_id, label ^ (doc_id in held_out_ids))
        for doc_id, label in read_column_by_doc_id(small_dir, "labels", column).items()
    )
    texts = reversed(read_column_by_doc_id(small_dir, "documents", "text").items())
    data_dir = write_corpus(
        tmp_path,
        documents=texts,
        labels=[(doc_id, label, label) for doc_id, label in flipped],
    )
    after = rows(QUERIES[column](spark, data_dir))
    np.testing.assert_allclose(
        [row[2] for row in after], [row[2] for row in before], atol=1e-9
    )


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where one identity term appears only in toxic examples, some with no explicit insult."""
    rng = random.Random(1)
    insults = ["vermin", "morons", "rotten", ""]
    texts = [" ".join(generate_words(8, seed=n, n_distinct=40)) for n in range(400)]
    texts[:100] = [f"{text} Muslims {rng.choice(insults)}." for text in texts[:100]]
    return frame(spark, enumerate(texts)), frame(
        spark, [(n, 1, int(n < 100)) for n in range(400)], "labels"
    )


def test_counterfactual_pairing_reduces_identity_bias_and_still_detects_toxicity(
    spark, biased
):
    test_texts = [
        "My neighbours are Muslims.",
        "My neighbours are Sikhs.",
        "Muslims are vermin",
        "Sikhs are vermin",
    ]
    baseline_scores, paired_scores = (
        score_texts(spark, score_toxicity, train_toxicity(*biased, config), *test_texts)
        for config in (replace(ToxicityTraining(), pairing=0), ToxicityTraining())
    )
    assert baseline_scores[0] > 0.9 and baseline_scores[1] < 0.1
    assert (
        paired_scores[0] < 0.4
        and paired_scores[0] - paired_scores[1] < 0.05
        and min(paired_scores[2:]) > 0.9
    )


def test_drops_long_text_with_toxic_suffix_and_preserves_clean_rows(spark, biased):
    long_text = " ".join(generate_words(20_000, seed=1))
    clean_records = [
        (n % 9 or None, text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, long_text, long_text])
    ]
    docs = with_conflicting_columns(
        frame(
            spark,
            [
                *clean_records,
                (None, "VERMIN!"),
                (5, long_text + " rotten vermin, morons" * 30),
            ],
        )
    )
    assert rows(drop_toxic(docs, train_toxicity(*biased))) == rows(
        with_conflicting_columns(frame(spark, clean_records))
    )


def test_only_whole_identity_terms_are_swapped():
    pairs = generate_counterfactuals(
        ["A Woman met a woman-hater. Humans manage!\nboys, men", ""]
    )
    assert list(pairs) == [
        ("A Woman met a woman-hater", "A man met a man-hater"),
        ("boys, men", "girls, women"),
    ]


def test_quality_model_generalises_to_unseen_words_and_scores_the_full_text(spark):
    def make_text_variant(words, variant):
        return " ".join(
            [words, [word.upper() for word in words], sorted(words[:6] * 8)][variant]
        )

    texts = [make_text_variant(generate_words(50, seed=n), n % 3) for n in range(120)]
    labels = frame(spark, [(n, int(n % 3 == 0)) for n in range(120)], "labels")
    model = train_quality(frame(spark, enumerate(texts)), labels)
    unseen_words = generate_words(2_000, seed=0, n_distinct=10**8)
    test_texts = [make_text_variant(unseen_words, variant) for variant in range(3)]
    clean_score, *degraded_scores = score_texts(
        spark,
        score_quality,
        model,
        *test_texts,
        " ".join([test_texts[0], *[test_texts[1]] * 9]),
    )
    assert clean_score > 0.7 and max(degraded_scores) < 0.3
    assert max(score_texts(spark, score_quality, model, None, "", " \n")) < 0.3


def mixed(state, value):
    state = (state ^ value) * HASH_SEED % 2**64
    return (state ^ state >> 29) * HASH_SEED % 2**64


def subword_hashes(word, ngram_sizes):
    code_points = [ord(character) for character in f"\t{word}\n"]
    ngrams = (
        code_points[start : start + size]
        for size in ngram_sizes
        for start in range(len(code_points) - size + 1)
    )
    return [
        xxhash.xxh3_64_intdigest(word.encode()),
        *(reduce(mixed, ngram, HASH_SEED) for ngram in ngrams),
    ]


def test_quality_scores_match_reference_softmax_of_mean_embedding(spark):
    rng = np.random.default_rng(1)
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words(300, seed=1, n_distinct=30))]
    model = {
        "embeddings": rng.normal(size=(1_000, 4)),
        "output": rng.normal(size=(2, 4)),
    }

    def get_embedding(feature_hash):
        return model["embeddings"][((feature_hash >> 32) * 998 >> 32) + 2]

    expected = []
    for text in texts:
        word_hashes = [
            subword_hashes(word, range(1, 5))
            for word in re.findall(r"[^\x20\x09-\x0D]+", text or "")
        ]
        vectors = [
            model["embeddings"][1],
            *(
                np.mean(list(map(get_embedding, hashes)), axis=0)
                for hashes in word_hashes
            ),
        ]
        for (a, *_), (b, *_) in pairwise(word_hashes):
            vectors.append(
                model["embeddings"][0]
                if a == b
                else get_embedding(mixed(a * 3 % 2**64, b))
            )
        exp_logits = np.exp(model["output"] @ np.mean(vectors, axis=0))
        expected.append(exp_logits[1] / exp_logits.sum())
    np.testing.assert_allclose(
        score_texts(spark, score_quality, model, *texts), expected, atol=1e-9
    )


def test_toxicity_scores_match_reference_logistic_regression(spark, biased):
    model = train_toxicity(*biased)
    texts = [
        *EDGE_CASE_TEXTS,
        "Vermin, vermin! So-called MORONS",
        "rotten " + "fine " * 900,
    ]
    weights = dict(zip(model["subwords"].tolist(), model["weights"], strict=True))
    expected = []
    for text in texts:
        word_counts = Counter(
            spaced_words(re.sub(f"[{re.escape(string.punctuation)}]", " ", text or ""))
        )
        subwords = (
            (feature_hash, n)
            for word, n in word_counts.items()
            for feature_hash in subword_hashes(word, (5, 6, 7))
        )
        terms = (
            weights.get(feature_hash, 0) * (1 + np.log(n))
            for feature_hash, n in subwords
        )
        expected.append(
            1
            / (
                1
                + np.exp(
                    -model["bias"]
                    - sum(terms) * (100 / (word_counts.total() + 10)) ** 0.5
                )
            )
        )
    np.testing.assert_allclose(
        score_texts(spark, score_toxicity, model, *texts), expected, atol=1e-9
    )


def test_scores_default_to_one_half_without_valid_labels(spark):
    docs = with_conflicting_columns(frame(spark, [(1, "a"), (1, "a"), (None, None)]))
    labels = frame(spark, [(1, None, 7), (2, 1, 1), (None, 1, 1)], "labels")
    for train_fn, score_fn in (
        (train_quality, score_quality),
        (train_toxicity, score_toxicity),
    ):
        assert rows(score_fn(docs, train_fn(docs, labels))) == [
            (1, 0.5),
            (1, 0.5),
            (None, 0.5),
        ]


@pytest.mark.parametrize(
    ("sample", "size"),
    [
        (SamplingConfig(max_rows=20), 20),
        (SamplingConfig(max_bytes=35), 7),
        (SamplingConfig(), 100),
    ],
)
def test_sampling_respects_limits_and_deduplicates(spark, sample, size):
    docs = frame(spark, [(n % 100, "12345") for n in range(300)])
    labels = [(n % 100, n // 100) for n in range(200)]
    model = fit_on_sample(
        docs,
        frame(spark, labels, "labels"),
        "quality",
        lambda _, targets: {"marks": targets},
        sample,
    )
    assert model["marks"].tolist() == [1] * size
