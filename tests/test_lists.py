"""Test recommenders that have no reference SQL or have multiple execution paths."""

from collections import Counter
from math import hypot, log1p

import pytest

from screenpick.operators import collaborative, content, hybrid
from screenpick.operators.scope import IdRange, Scope
from screenpick.queries import delivered_scores, recommendations, recommendations_sql
from screenpick.queries.inputs import load_rating_set
from screenpick.queries.shared_sql import COLLAB, DELIVERED_SCORES, GENRES, ranked
from screenpick.sources.tables import load_movies
from tests.support import (
    assert_tables_equal,
    group_by_first_column,
    histories,
    rows,
    run_sql,
)


def with_limits(spark, **limits):
    session = spark.newSession()
    for name, limit in limits.items():
        session.conf.set(f"spark.screenpick.{name}", limit)
    return session


@pytest.mark.parametrize(
    ("data", "length", "panel_cells"), [("odd_dir", 25, 700), ("medium_dir", 40, 10**5)]
)
def test_pruning_with_per_band_bounds_returns_exact_recommendations(
    spark, request, data, length, panel_cells
):
    data_dir = request.getfixturevalue(data)
    session = with_limits(spark, head_cells=length, panel_cells=panel_cells)
    ratings = load_rating_set(session, data_dir)
    movies = load_movies(session, data_dir)
    for recs, expected_sql in (
        (
            collaborative.recommend_collaborative(ratings),
            recommendations_sql.COLLABORATIVE_LISTS,
        ),
        (hybrid.recommend_hybrid(movies, ratings), recommendations_sql.HYBRID_LISTS),
        (content.recommend_content(movies, ratings), recommendations_sql.CONTENT_LISTS),
    ):
        assert_tables_equal(recs.toArrow(), run_sql(expected_sql, data_dir))


def test_falls_back_when_top_candidates_have_too_few_unrated_movies(spark, odd_dir):
    recs = recommendations.recommend_hybrid_in_scope(
        with_limits(spark, head_cells=2, panel_cells=300), odd_dir
    )
    assert_tables_equal(
        recs.toArrow(), run_sql(recommendations_sql.SCOPED_HYBRID_LISTS, odd_dir)
    )


def test_approx_collaborative_scores_are_within_tolerance_at_every_rank(
    spark, medium_dir
):
    actual = rows(
        recommendations.approx_collaborative(spark, medium_dir).select(
            "user_id", "rank", "score", "movie_id"
        )
    )
    exact = rows(
        run_sql(
            f"SELECT user_id, rank, score FROM ({recommendations_sql.COLLABORATIVE_LISTS})",
            medium_dir,
        )
    )
    ratings_by_user = histories(medium_dir)
    for (user, rank, score, movie), (*exact_key, exact_score) in zip(
        actual, exact, strict=True
    ):
        assert [user, rank] == exact_key and movie not in ratings_by_user[user]
        assert 0.95 * exact_score <= score <= exact_score


def test_id_range_filters_rows_without_changing_scores(spark, odd_dir):
    scope = Scope(IdRange(2, 9), IdRange(5, 30))
    recs = collaborative.recommend_collaborative(
        load_rating_set(spark, odd_dir), scope=scope
    )
    expected_sql = f"WITH {COLLAB} {ranked('collab WHERE user_id BETWEEN 2 AND 9 AND movie_id BETWEEN 5 AND 30')}"
    assert_tables_equal(recs.toArrow(), run_sql(expected_sql, odd_dir))


def test_neighbour_recommendations_match_sql_when_sparse_model_spans_multiple_panels(
    spark, odd_dir
):
    recs = recommendations.recommend_from_neighbours(
        with_limits(spark, panel_cells=1_000), odd_dir
    )
    assert_tables_equal(
        recs.toArrow(), run_sql(recommendations_sql.NEIGHBOUR_LISTS, odd_dir)
    )


@pytest.mark.parametrize("data", ["odd_dir", "medium_dir"])
def test_diversified_recommendations_match_reference_mmr(spark, request, data):
    data_dir = request.getfixturevalue(data)
    genres = group_by_first_column(
        run_sql(f"WITH {GENRES} SELECT movie_id, genre FROM vectors", data_dir)
    )
    max_scores_sql = f"WITH {DELIVERED_SCORES} SELECT user_id, movie_id, max(score) FROM collab GROUP BY ALL"
    candidates_by_user = group_by_first_column(run_sql(max_scores_sql, data_dir))
    expected = []
    for user, candidates in candidates_by_user.items():
        scores = dict(candidates)
        low, high = min(scores.values()), max(scores.values())
        relevance = {
            movie: (score - low) / (high - low) if high > low else 1
            for movie, score in candidates
        }
        max_similarity = dict.fromkeys(scores, 0)
        for rank in range(1, min(10, len(candidates)) + 1):
            _, selected = min(
                (-round(0.7 * relevance[movie] - 0.3 * max_similarity[movie], 9), movie)
                for movie in max_similarity
            )
            expected.append((user, selected, scores[selected], rank))
            del max_similarity[selected]
            for movie in max_similarity:
                movie_genres = set(genres[movie])
                selected_genres = set(genres[selected])
                max_similarity[movie] = max(
                    max_similarity[movie],
                    len(movie_genres & selected_genres)
                    / max(len(movie_genres | selected_genres), 1),
                )
    assert rows(delivered_scores.diversify_recommendations(spark, data_dir)) == sorted(
        expected
    )


def test_user_based_recommendations_match_brute_force_when_all_users_share_a_cell(
    spark, odd_dir
):
    ratings_by_user = histories(odd_dir)
    rater_counts = Counter(
        movie for movies in ratings_by_user.values() for movie in movies
    )
    weights = {
        user: {
            m: r * log1p(len(ratings_by_user) / rater_counts[m])
            for m, r in history.items()
        }
        for user, history in ratings_by_user.items()
    }

    def cosine_similarity(a, b):
        dot_product = sum(
            weight * weights[b].get(movie, 0) for movie, weight in weights[a].items()
        )
        return round(
            dot_product / hypot(*weights[a].values()) / hypot(*weights[b].values()), 6
        )

    expected = []
    for user, history in ratings_by_user.items():
        votes = {}
        for neg_similarity, neighbour in sorted(
            (-cosine_similarity(user, neighbour), neighbour)
            for neighbour in ratings_by_user
            if neighbour != user
        )[:20]:
            for movie, rating in ratings_by_user[neighbour].items():
                if neg_similarity < 0 and rating >= 2.5 and movie not in history:
                    votes.setdefault(movie, []).append(neg_similarity)
        top_movies = sorted(
            (round(sum(weights), 6), movie, len(weights))
            for movie, weights in votes.items()
        )[:10]
        expected += [
            (user, movie, -neg_score, n_votes, rank)
            for rank, (neg_score, movie, n_votes) in enumerate(top_movies, 1)
        ]
    assert rows(recommendations.recommend_from_similar_users(spark, odd_dir)) == sorted(
        expected
    )
