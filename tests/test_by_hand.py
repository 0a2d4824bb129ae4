"""Test backtests, explanations and graph jobs on small tables with hand-computed expected values."""

from datetime import UTC, datetime
from math import log, log2, sqrt

import pytest
from pytest import approx

from screenpick.queries import (
    backtests,
    delivered_scores,
    graphs,
    recommendations,
    reporting,
)
from tests.support import rows, write_tables

GENRES = ["War", "War", "Crime", "Crime|War", "Crime", "Noir"]
MOVIES = [(movie, None, genres) for movie, genres in enumerate(GENRES, 1)]


def make_rating_log(**ratings_by_user):
    """Build rating rows, timestamping each user's ratings in the given order, one per year from 2001."""
    return [
        (int(user[1:]), movie, float(rating), datetime(year, 6, 1, tzinfo=UTC))
        for user, ratings in ratings_by_user.items()
        for year, (movie, rating) in enumerate(ratings.items(), 2001)
    ]


@pytest.fixture
def answer(spark, tmp_path):
    return lambda query, **tables: rows(
        query(spark, write_tables(tmp_path, **{"movies": MOVIES, **tables}))
    )


def test_evaluate_collaborative_with_held_out_like_ranked_second(answer):
    # User 1's movie 5 is held out. It shares one rater with movie 1, and movie 6 shares two.
    ratings = make_rating_log(
        u1={1: 4, 2: 4, 3: 4, 4: 4, 5: 5}, u2={1: 1, 5: 1, 6: 1}, u3={1: 1, 6: 1}
    )
    assert answer(backtests.evaluate_collaborative, ratings=ratings) == [
        (1, 1, 1, 1.0, approx(1 / log2(3)))
    ]


def test_evaluate_content_with_concordant_discordant_and_tied_pairs(answer):
    movies = [(movie, None, "War" if movie < 11 else "Noir") for movie in range(1, 13)]
    train_ratings = dict.fromkeys(range(1, 9), 5)
    ratings = make_rating_log(
        u1=train_ratings | {9: 5, 11: 1},
        u2=train_ratings | {9: 1, 11: 5},
        u3=train_ratings | {9: 5, 10: 1},
    )
    actual = answer(backtests.evaluate_content, ratings=ratings, movies=movies)
    assert actual == [(1, 1, 1, 1.0), (2, 1, 1, 0.0), (3, 1, 1, 0.5)]


def test_like_threshold_separates_users_only_between_their_ratings(answer):
    movies = [(movie, None, "War" if movie < 6 else "Noir") for movie in range(1, 7)]
    ratings = make_rating_log(
        u1={1: 2, 2: 2, 3: 2, 4: 2, 5: 1}, u2={1: 3, 2: 3, 3: 3, 4: 3, 5: 5}
    )
    actual = answer(backtests.sweep_like_threshold, ratings=ratings, movies=movies)
    assert actual == [
        (half_stars / 2, 2, approx(1) if half_stars in (5, 6) else None)
        for half_stars in range(3, 9)
    ]


def test_cross_validation_predicts_only_from_other_folds(answer):
    # Each rating is in its own fold, so its prediction is the user's other rating. User 7 has only one, so gets none.
    ratings = make_rating_log(u0={0: 1, 1: 4}, u2={0: 5, 1: 3}, u7={2: 3})
    expected = [
        (0, 1, 1, 3, 3),
        (1, 1, 1, 3, 3),
        (2, 1, 1, 2, 2),
        (3, 1, 1, 2, 2),
        (4, 1, 0, None, None),
    ]
    assert answer(backtests.cross_validate_collaborative, ratings=ratings) == expected


def test_recommenders_differ_in_coverage_of_future_likes(answer):
    # Movie 2 shares a rater, movie 3 has none, and movie 9 is rated by an unrelated user but is not in the catalogue.
    ratings = make_rating_log(u1={1: 4}, u2={1: 4, 2: 4}, u3={9: 4})
    updates = make_rating_log(u1={2: 5, 3: 5, 9: 5}, u2={3: 5, 4: 1})
    actual = answer(
        backtests.compare_recommenders,
        ratings=ratings,
        rating_updates=[(*row, 1) for row in updates],
    )
    assert actual == [
        *(
            ("collaborative", 2, 1, 0.5, approx(1 / 6)),
            ("content", 2, 3, 1.0, approx(5 / 6)),
        ),
        *(("hybrid", 2, 3, 1.0, approx(5 / 6)), ("popular", 2, 2, 0.5, approx(1 / 3))),
    ]


def test_collaborative_contributions_sum_to_score(answer):
    ratings = make_rating_log(u1={1: 5, 2: 3}, u2={1: 1, 2: 1, 3: 1}, u3={2: 1, 3: 1})
    actual = answer(recommendations.explain_collaborative, ratings=ratings)
    assert actual == [
        (1, 3, 11, 1, 2, 6),
        (1, 3, 11, 2, 1, 5),
        (3, 1, 3, 1, 2, 2),
        (3, 1, 3, 2, 3, 1),
    ]


def test_content_contributions_sum_to_score_minus_offset(answer):
    actual = answer(
        recommendations.explain_content, ratings=make_rating_log(u1={1: 5, 2: 5, 3: 1})
    )
    idf = log(6 / 3)
    normalized_idf = idf / sqrt(2)
    contributions = [
        (4, "Crime", -normalized_idf, normalized_idf),
        (4, "War", 2 * normalized_idf, normalized_idf),
        (5, "Crime", -idf, -idf),
        (6, "Noir", 0, 0),
    ]
    assert actual == [
        (1, *key, approx(contribution, abs=1e-6), approx(101 + fit))
        for *key, contribution, fit in contributions
    ]


def test_walk_rank_on_three_node_path(answer):
    middle_rank = 1 / 3
    for _ in range(20):
        middle_rank = 0.05 + 0.85 * (1 - middle_rank)
    actual = answer(
        graphs.movie_walk_rank,
        ratings=make_rating_log(u1={1: 3, 2: 3}, u2={2: 3, 3: 3}),
    )
    assert dict(actual) == approx(
        {1: (1 - middle_rank) / 2, 2: middle_rank, 3: (1 - middle_rank) / 2}
    )


def test_disjoint_audiences_form_separate_communities(answer):
    ratings = make_rating_log(u1={1: 3, 2: 3, 3: 3}, u2={4: 3, 5: 3}, u3={6: 3})
    expected = [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 2), (5, 4, 2), (6, 6, 1)]
    assert answer(graphs.movie_communities, ratings=ratings) == expected


def test_taste_drift_measures_year_over_year_profile_similarity(answer):
    actual = answer(
        reporting.taste_drift,
        ratings=make_rating_log(u1={1: 5, 2: 5, 4: 5, 3: 1, 6: 5}),
    )
    assert actual == [
        (1, 2002, 1),
        (1, 2003, 0.707107),
        (1, 2004, -0.707107),
        (1, 2005, 0),
    ]


def test_recommender_agreement_with_identical_and_reversed_rankings(answer):
    def make_score_lines(*scores):
        return [
            ("scores", f"{user}\t{movie},{score}")
            for user, user_scores in enumerate(scores)
            for movie, score in enumerate(user_scores)
        ]

    content = make_score_lines([1, 2, 3], [1, 2, 3, 4])
    collab = make_score_lines([10, 20, 30], [30, 20, 10])
    actual = answer(
        delivered_scores.recommender_agreement,
        content_score_lines=content,
        collab_score_lines=collab,
    )
    assert actual == [(0, 3, 3, 3, 3, 1), (1, 4, 3, 3, 3, -1)]


def test_replay_applies_rating_updates_and_uses_only_strictly_earlier_events(
    spark, tmp_path
):
    events = [
        (1, 1, 4.0, 1),
        (1, 2, 3.0, 1),
        (2, 1, 5.0, 2),
        (2, 1, 1.0, 3),
        (2, 2, 2.0, 4),
        (2, 2, 4.5, 4),
    ]
    events += [
        (2, 1, 3.0, 4),
        (3, 1, 2.5, 3),
        (3, 2, 1.0, 4),
        (4, 1, 2.0, 1),
        (4, 2, 5.0, 5),
        (4, 9, 5.0, 6),
    ]
    data_dir = write_tables(
        tmp_path,
        ratings=[
            *(
                (*row, datetime.fromtimestamp(epoch_seconds, UTC))
                for *row, epoch_seconds in events
            ),
            (5, 1, 3.0, None),
        ],
        movies=[(1, "A", "War"), (2, "B", "War"), (3, "C", "Drama"), (4, "D", None)],
    )
    columns = (
        "user_id",
        "movie_id",
        "rating",
        "n_history",
        "round(content_score, 3)",
        "collab_score",
        "round(score, 2)",
    )
    replayed = rows(
        backtests.replay_rating_log(spark, data_dir)
        .where("movie_id > 1")
        .selectExpr(*columns)
    )
    assert replayed == [
        (1, 2, 3.0, 0, None, None, None),
        (2, 2, 4.5, 1, 100.307, 1.0, 100.31),
        (3, 2, 1.0, 1, 101.693, 2.5, 254.23),
        (4, 2, 5.0, 1, 100.307, 6.0, 601.84),
        (4, 9, 5.0, 2, None, None, None),
    ]
