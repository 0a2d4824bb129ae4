"""Test evaluating recommendations from multiple scoring rules at once."""

import numpy as np

from screenpick.operators.evaluation import evaluate_recommendations
from screenpick.operators.hybrid import build_hybrid_rule
from screenpick.settings import DEFAULT_SETTINGS
from tests.support import get_query_plan, rows


def test_evaluation_looks_up_each_pair_once_across_rules(spark):
    rec_rows = [
        (rule, user, movie)
        for rule in range(70)
        for user in (1, 2)
        for movie in range(rule % 4)
    ]
    recs = spark.createDataFrame(rec_rows, "rule int, user_id bigint, movie_id bigint")
    relevant = spark.createDataFrame(
        [(1, 0), (1, 1), (2, 2)], "user_id bigint, movie_id bigint"
    )
    metrics = evaluate_recommendations(recs, 70, relevant)
    expected = [(0, 0, 0), (1, 0.5, 0.25), (2, 0.5, 0.5), (3, 1, 1)]
    assert rows(metrics) == [(rule, 2, *expected[rule % 4]) for rule in range(70)]
    assert "partial_bit_or" in get_query_plan(metrics)


def test_hybrid_rules_reuse_collaborative_scores_for_same_input():
    scores = {"fit": np.array([[1.0, 2.0]]), "collab": np.array([[0.0, 3.0]])}
    first, second = (build_hybrid_rule(DEFAULT_SETTINGS)(scores) for _ in range(2))
    assert first["collab_score"] is second["collab_score"]
    assert second["score"].tolist() == [[102, 309]]
