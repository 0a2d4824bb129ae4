import random
from itertools import product

import numpy as np
import pytest

from screenpick.llm import gru
from screenpick.llm.gru import END, NetworkLayout, GRUNetwork
from screenpick.llm.language_model import (
    LanguageModelTraining,
    score_documents,
    train_language_model,
)
from screenpick.llm.queries import language_model_scores
from screenpick.llm.words import offsets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    frame,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal, rows

TINY_LAYOUT = NetworkLayout(n_hidden=3, n_classes=3, class_size=4)


@pytest.fixture
def network():
    return GRUNetwork(
        TINY_LAYOUT,
        np.random.default_rng(1).normal(0, 0.7, GRUNetwork(TINY_LAYOUT).weights.shape),
    )


def compute_reference_score(network, symbols):
    def softmax(logits):
        return np.exp(logits) / np.exp(logits).sum()

    state = np.zeros(TINY_LAYOUT.n_hidden)
    log_likelihood = 0
    for previous, symbol in zip([END, *symbols], symbols, strict=False):
        input_proj = np.split(
            network.input @ network.embedding[previous] + network.bias[:, 0], 3
        )
        hidden_proj = np.split(network.recurrent @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-2 * (input_proj[n] + hidden_proj[n]))) for n in (0, 1)
        )
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_index, member_index = divmod(symbol, TINY_LAYOUT.class_size)
        log_likelihood += np.log(softmax(network.classes @ [*state, 1])[class_index])
        log_likelihood += np.log(
            softmax(network.members[class_index] @ [*state, 1])[member_index]
        )
    return log_likelihood


def test_gradient_matches_finite_differences(network):
    sequences = [[5, 11, END, 7, 2, END], [1, 1, 9, 4, 8, END]]
    docs = [sequences[0][:3], sequences[0][3:], sequences[1]]
    targets = np.array(sequences).T
    gradient = network.gradient(np.roll(targets, 1, axis=0), targets, np.ones((3, 2)))[
        1
    ]

    def loss(weights):
        return -sum(
            compute_reference_score(GRUNetwork(TINY_LAYOUT, weights), doc)
            for doc in docs
        )

    steps = np.eye(len(gradient)) * 1e-6
    expected = [
        (loss(network.weights + step) - loss(network.weights - step)) / 2e-6
        for step in steps
    ]
    np.testing.assert_allclose(gradient, expected, atol=1e-6)


@pytest.mark.parametrize("window_tokens", [7, 3_600])
def test_hidden_state_persists_across_windows_and_resets_between_documents(
    network, monkeypatch, window_tokens
):
    monkeypatch.setattr(gru, "_WINDOW_TOKENS", window_tokens)
    docs = [
        [*np.random.default_rng(n).integers(1, 12, n), END]
        for n in (3, 0, 200, 41, 41, 1)
    ]
    actual = network.log_likelihoods(
        np.concatenate(docs), offsets(list(map(len, docs)))
    )
    np.testing.assert_allclose(
        actual, [compute_reference_score(network, doc) for doc in docs]
    )


def test_model_beats_unigram_baseline_on_held_out_documents(spark, medium_dir):
    held_out = (
        language_model_scores(spark, medium_dir).where("held_out").toArrow().to_pandas()
    )
    assert (
        0.3 < (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() < 1
    )
    assert (held_out.score > held_out.base_score).mean() > 0.95


def test_averaged_replicas_learn_long_range_dependency(spark):
    rng = random.Random(1)
    texts = [
        f"open{n % 2} {' '.join(rng.choices('abc', k=4))} close{n % 2}"
        for n in range(9_000)
    ]
    config = LanguageModelTraining(
        NetworkLayout(8, 4, 4),
        n_shared=2,
        shard_tokens=12_000,
        n_lanes=3,
        first_lanes=3,
    )
    model = train_language_model(frame(spark, enumerate(texts)), config)
    eval_texts = [
        f"open{first} a b c a close{last}" for first, last in product((0, 1), repeat=2)
    ]
    scores = [
        row[-1]
        for row in rows(score_documents(frame(spark, enumerate(eval_texts)), model))
    ]
    assert min(scores[0], scores[3]) > max(scores[1], scores[2]) + 1
    assert scores[0] == pytest.approx(np.log10(1 / 2 / 3**4), abs=0.2)


def test_shared_symbol_probability_is_split_exactly_among_its_words(spark):
    model = train_language_model(
        frame(spark, [(1, "a a a b")]), LanguageModelTraining(TINY_LAYOUT, n_shared=1)
    )
    scores = [
        row[-1]
        for row in rows(
            score_documents(frame(spark, enumerate(["a", "b", "unseen"])), model)
        )
    ]
    shared_log_prob = GRUNetwork(TINY_LAYOUT, model.weights).log_likelihoods(
        np.array([11, END]), np.array([0, 2])
    )
    np.testing.assert_allclose(
        np.power(10, scores), np.exp(shared_log_prob) * [4 / 7, 2 / 7, 1 / 7], rtol=1e-5
    )


def test_broadcast_and_joined_counts_match_and_every_row_is_scored(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(generate_words(200, seed=n, n_distinct=10 * n))
            for n in range(1, 30)
        ),
    ]
    docs = with_conflicting_columns(
        frame(
            spark, [(n % 40 or None, text) for n, text in enumerate(texts + texts[:45])]
        )
    )
    broadcast_scores, joined_scores = (
        score_documents(
            docs,
            train_language_model(
                docs.where("doc_id > 9"), LanguageModelTraining(broadcast_words=n)
            ),
        ).drop("score")
        for n in (10**6, 5)
    )
    assert broadcast_scores.count() == docs.count()
    assert_tables_equal(joined_scores.toArrow(), broadcast_scores.toArrow())
