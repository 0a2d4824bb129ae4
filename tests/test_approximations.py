"""Test sketches and approximate similarity searches against exact results."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from screenpick.operators.minhash import Banding
from screenpick.queries import delivered_scores, likeness, reporting
from screenpick.queries.shared_sql import (
    DELIVERED_SCORES,
    GENRES,
    RATED,
    IS_VALID_RATING,
)
from tests.support import (
    group_by_first_column,
    histories,
    rows,
    run_sql,
    compute_normalized_profiles,
    write_tables,
)


def find_overlapping_pairs(data_dir, set_column, element_column, min_size, threshold):
    return rows(
        run_sql(
            f"""WITH {RATED}, sets AS (
                SELECT {set_column} AS id, {element_column} AS element, count(*) OVER (PARTITION BY {set_column}) AS n
                FROM rated QUALIFY n >= {min_size})
            SELECT a.id, b.id AS other, count(*) AS common, common / (a.n + b.n - common) AS overlap
            FROM sets a JOIN sets b USING (element) WHERE a.id < b.id
            GROUP BY a.id, b.id, a.n, b.n HAVING overlap >= {threshold}""",
            data_dir,
        )
    )


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
@pytest.mark.parametrize("n_sets", [0, 10**3, 10**6, 10**10])
def test_lsh_banding_bounds_miss_rate_and_false_positives_at_any_scale(
    threshold, n_sets
):
    plan = Banding.plan(threshold, n_sets)
    assert (
        plan.miss_rate(threshold) <= 0.005
        and plan.chance_candidates(threshold, n_sets) <= 100
    )


@pytest.mark.parametrize("data", ["odd_dir", "large_dir"])
def test_approx_similar_movies_has_high_recall_and_exact_jaccard(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = {
        (a, b, jaccard)
        for a, b, _, jaccard in find_overlapping_pairs(
            data_dir, "movie_id", "user_id", 5, 0.3
        )
    }
    actual = rows(likeness.approx_similar_movies(spark, data_dir))
    assert len(actual) == len(expected.intersection(actual)) >= 0.95 * len(expected) > 0


def test_approx_copied_histories_has_high_recall_and_exact_jaccard(spark, large_dir):
    expected = set(find_overlapping_pairs(large_dir, "user_id", "movie_id", 20, 0.8))
    actual = rows(likeness.approx_copied_histories(spark, large_dir))
    assert len(actual) == len(expected.intersection(actual)) >= 0.95 * len(expected) > 0


def test_finds_all_pairs_in_large_near_duplicate_group(tiled, tmp_path):
    near_duplicates = [
        (user, movie) for user in range(60) for movie in range(30 + user % 2)
    ]
    below_min_size = [(user, movie) for user in (100, 101) for movie in range(19)]
    data_dir = write_tables(
        tmp_path,
        ratings=[(*pair, 3.0, None) for pair in near_duplicates * 2 + below_min_size],
    )
    actual = rows(likeness.approx_copied_histories(tiled, data_dir))
    assert [row[:2] for row in actual] == list(combinations(range(60), 2))
    assert actual == find_overlapping_pairs(data_dir, "user_id", "movie_id", 20, 0.8)


@pytest.mark.parametrize("data", ["odd_dir", "large_dir"])
def test_approx_similar_users_are_close_to_exact_nearest_neighbours(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    users, profiles = compute_normalized_profiles(data_dir)
    actual = likeness.approx_similar_users(spark, data_dir)
    neighbours_by_user = group_by_first_column(
        actual.select("user_id", "rank", "similarity", "similar_id")
    )
    assert list(neighbours_by_user) == users.tolist()
    similarity_gaps = []
    for index in random.Random(1).sample(range(len(users)), min(len(users), 1_000)):
        ranks, similarities, neighbour_ids = zip(
            *neighbours_by_user[users[index]], strict=True
        )
        cosines = profiles @ profiles[index]
        assert ranks == tuple(range(1, 11)) and users[index] not in neighbour_ids
        np.testing.assert_allclose(
            similarities, cosines[np.searchsorted(users, neighbour_ids)], atol=1e-6
        )
        similarity_gaps.append(
            np.sort(np.delete(cosines, index))[-10:].mean() - np.mean(similarities)
        )
    assert np.mean(np.array(similarity_gaps) <= 0.05) >= 0.95


@pytest.mark.parametrize("data", ["odd_dir", "large_dir"])
def test_approx_genre_reach_is_close_to_exact_distinct_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_sql = f"""WITH {GENRES} SELECT genre, year(ts) AS rating_year, count(DISTINCT user_id) AS n
        FROM ratings JOIN vectors USING (movie_id) WHERE {IS_VALID_RATING} AND ts IS NOT NULL
        GROUP BY CUBE (genre, rating_year)"""
    estimates = rows(reporting.approx_genre_reach(spark, data_dir))
    for estimate, expected in zip(
        estimates, rows(run_sql(exact_sql, data_dir)), strict=True
    ):
        assert estimate == (*expected[:2], pytest.approx(expected[2], rel=0.03, abs=1))


@pytest.mark.parametrize("data", ["odd_dir", "large_dir"])
def test_approx_score_quantiles_are_within_rank_error_bound(spark, request, data):
    data_dir = request.getfixturevalue(data)
    estimates = group_by_first_column(
        delivered_scores.approx_score_quantiles(spark, data_dir)
    )
    for recommender, table in (
        ("content", "content"),
        ("collaborative", "collab"),
        ("hybrid", "products"),
    ):
        sorted_scores = np.sort(
            run_sql(f"WITH {DELIVERED_SCORES} SELECT score FROM {table}", data_dir)[
                "score"
            ]
        )
        assert [percentile for percentile, _ in estimates[recommender]] == [
            1,
            5,
            25,
            50,
            75,
            95,
            99,
        ]
        for percentile, score in estimates[recommender]:
            ranks = 1 + np.flatnonzero(
                np.isclose(sorted_scores, score, rtol=1e-12, atol=0)
            )
            assert (
                np.abs(ranks - percentile * len(sorted_scores) / 100).min()
                <= 0.001 * len(sorted_scores) + 1
            )
