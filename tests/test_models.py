"""Test learned models for accuracy on held-out data and for data leakage."""

from dataclasses import astuple

import numpy as np
import pytest
from pyspark.sql.functions import array, avg, col, expr, lit, when

from screenpick.models import factors, segments, tuning
from screenpick.models.als import ImplicitLoss, fit_factors
from screenpick.models.genre_guess import predict_genres
from screenpick.models.likes import build_like_features
from screenpick.operators.collaborative import recommend_collaborative
from screenpick.operators.content import recommend_content
from screenpick.operators.hybrid import recommend_hybrid
from screenpick.operators.ratings import PAIR_KEYS, RatingSet
from screenpick.plans.publishing import (
    publish_tuning,
    load_published_settings,
    run_tuned_hybrid,
)
from screenpick.queries import learned, recommendations_sql
from screenpick.queries.inputs import load_pairs, load_split
from screenpick.queries.shared_sql import (
    COOC,
    GENRES,
    NEIGHBOURS,
    RATED,
    RATERS,
    SPLIT,
    ranked,
)
from screenpick.settings import DEFAULT_SETTINGS, Settings
from screenpick.sources.tables import load, load_movies
from tests.support import (
    assert_tables_equal,
    group_by_first_column,
    histories,
    rows,
    run_sql,
    read_part_lines,
    compute_normalized_profiles,
)


@pytest.fixture(scope="module")
def split(spark, odd_dir):
    return RatingSet.of(load_split(spark, odd_dir))


def query_pairs(sql, data_dir):
    return {row[:2] for row in rows(run_sql(sql, data_dir))}


@pytest.mark.parametrize("data", ["odd_dir", "medium_dir"])
def test_user_and_movie_biases_are_optimal_given_each_other(spark, request, data):
    data_dir = request.getfixturevalue(data)
    ratings = run_sql(f"WITH {RATED} FROM rated", data_dir).to_pandas()
    fitted = learned.fit_rating_biases(spark, data_dir).toArrow().to_pandas()
    fitted = fitted.set_index(["kind", "node_id"]).sort_index()
    for kind, other in (("user", "movie"), ("movie", "user")):
        residuals = (
            ratings.rating
            - ratings.rating.mean()
            - ratings[f"{other}_id"].map(fitted.loc[other].bias)
        )
        per_node = residuals.groupby(ratings[f"{kind}_id"])
        assert fitted.loc[kind].n_ratings.to_dict() == per_node.size().to_dict()
        np.testing.assert_allclose(
            fitted.loc[kind].bias, per_node.sum() / (per_node.size() + 10), atol=0.004
        )


def test_als_factors_satisfy_normal_equations_regardless_of_sharding(
    spark, tiled, odd_dir
):
    loss = ImplicitLoss(width=4)
    user_histories = histories(odd_dir)
    fits = [
        fit_factors(RatingSet.current(load(session, odd_dir, "ratings")), loss, 0.1)
        for session in (spark, tiled)
    ]
    unsharded, sharded = (dict(rows(fit.users)) for fit in fits)
    movie_ids, movie_factors = map(np.array, zip(*rows(fits[1].movies), strict=True))
    for user, history in user_histories.items():
        preferences = np.isin(movie_ids, list(history))
        weighted = movie_factors.T * (1 + loss.confidence * preferences)
        expected = np.linalg.solve(
            weighted @ movie_factors + loss.penalty * np.eye(4), weighted @ preferences
        )
        np.testing.assert_allclose(
            [unsharded[user], sharded[user]], [expected, expected], atol=1e-9
        )


def test_predicted_ratings_outperform_mean_baseline(spark, medium_dir):
    predictions = rows(learned.factor_rating_prediction(spark, medium_dir))
    assert [row[:3] for row in predictions] == rows(
        run_sql(f"WITH {SPLIT} FROM held", medium_dir)
    )
    [(mean,)] = rows(run_sql(f"WITH {SPLIT} SELECT avg(rating) FROM rated", medium_dir))
    y_true, y_pred = np.array([row[2:] for row in predictions]).T
    assert 0.5 <= y_pred.min() and y_pred.max() <= 5
    assert np.linalg.norm(y_pred - y_true) <= 0.9 * np.linalg.norm(mean - y_true)


def test_cold_start_prediction_falls_back_to_global_mean(spark, split):
    cold_start_pairs = spark.createDataFrame(
        [(-1, -1)], "user_id bigint, movie_id bigint"
    )
    mean = split.frame.agg(avg("rating")).first()[0]
    assert rows(factors.predict_ratings(split, cold_start_pairs)) == [
        (-1, -1, pytest.approx(mean))
    ]


def test_held_out_ratings_do_not_leak_into_predictions(split):
    def predict(ratings):
        return factors.predict_ratings(
            ratings.where("NOT held_out"),
            ratings.frame.where("held_out").select(PAIR_KEYS),
        )

    perturbed = RatingSet.of(
        split.frame.withColumn("rating", expr("if(held_out, 5.5 - rating, rating)"))
    )
    assert_tables_equal(predict(perturbed).toArrow(), predict(split).toArrow())


def test_factor_recommendations_are_personalized_and_comparable_to_popularity_baseline(
    spark, medium_dir
):
    recs = rows(learned.factor_recommendations(spark, medium_dir))
    recommended_pairs = {row[:2] for row in recs}
    unseen = "(SELECT DISTINCT user_id FROM rated) CROSS JOIN raters ANTI JOIN rated USING (user_id, movie_id)"
    popular = query_pairs(
        f"WITH {SPLIT}, {RATERS} {ranked(unseen, 'n_raters DESC, movie_id')}",
        medium_dir,
    )
    held_out, training = (
        query_pairs(f"WITH {SPLIT} FROM {part}", medium_dir)
        for part in ("held", "rated")
    )
    assert (
        len(recs) == len(recommended_pairs) == len(popular)
        and not recommended_pairs & training
    )
    assert len(recommended_pairs & held_out) >= 0.8 * len(popular & held_out)
    assert len(recommended_pairs - popular) >= 0.3 * len(recommended_pairs)
    assert sorted(recs, key=lambda row: (row[0], -row[2])) == sorted(
        recs, key=lambda row: (row[0], row[3])
    )


@pytest.mark.parametrize("data", ["medium_dir", "large_dir"])
def test_embeddings_keep_nearest_neighbours_close(spark, request, data):
    data_dir = request.getfixturevalue(data)
    movie_ids, _, vectors = map(
        np.array, zip(*rows(learned.movie_embeddings(spark, data_dir)), strict=True)
    )
    nearest_sql = f"""WITH {RATED}, {COOC}, {NEIGHBOURS}, kept AS (SELECT movie_id FROM raters WHERE n_raters >= 5)
        SELECT movie_id, first(similar_id ORDER BY similarity DESC, similar_id) AS closest FROM cosines
        WHERE movie_id IN (FROM kept) AND similar_id IN (FROM kept) GROUP BY movie_id"""
    movie_idx, neighbour_idx = np.searchsorted(
        movie_ids, np.array(rows(run_sql(nearest_sql, data_dir))).T
    )
    cosines = vectors @ vectors.T
    np.testing.assert_allclose(cosines.diagonal(), 1)
    neighbour_ranks = (
        cosines[movie_idx] >= cosines[movie_idx, neighbour_idx, None]
    ).sum(axis=1) - 1
    assert vectors.shape[1] == 16 and (
        neighbour_ranks <= len(movie_ids) // 4
    ).sum() >= 0.85 * len(movie_ids)


def test_learned_blend_ranks_likes_above_dislikes(spark, medium_dir):
    result = learned.learned_blend(spark, medium_dir).toArrow().to_pandas()
    assert set(zip(result.user_id, result.movie_id, strict=True)) == query_pairs(
        f"WITH {SPLIT} FROM held", medium_dir
    )
    assert result.probability.between(0, 1).all()
    likes, dislikes = (
        result.probability[result.liked == liked].to_numpy() for liked in (True, False)
    )
    assert (likes[:, None] > dislikes).mean() >= 0.75


def test_like_features_are_independent_of_own_rating_and_held_out_flag(
    spark, split, odd_dir
):
    is_target = expr("user_id = 0 AND movie_id = 7")

    def build_target_features(held_out, rating):
        modified = split.frame.where(is_target).withColumns(
            {"held_out": lit(held_out), "rating": lit(rating)}
        )
        df = split.frame.where(~is_target).union(modified)
        features = build_like_features(
            RatingSet(df, split.shape), load_movies(spark, odd_dir), mean=3.0
        )
        return features.where(is_target).drop("held_out", "liked").toArrow()

    assert_tables_equal(
        build_target_features(False, 5.0), build_target_features(True, 0.5)
    )


@pytest.mark.parametrize("data", ["odd_dir", "medium_dir"])
def test_segments_are_compact_and_report_distance_to_centroid(spark, request, data):
    data_dir = request.getfixturevalue(data)
    users, points = compute_normalized_profiles(data_dir)
    actual_users, labels, distances = map(
        np.array, zip(*rows(learned.taste_segments(spark, data_dir)), strict=True)
    )
    assert actual_users.tolist() == users.tolist() and set(labels) == set(range(12))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(12)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        distances, centroid_distances[np.arange(len(users)), labels], atol=1e-9
    )
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (distances**2).sum() <= 0.7 * ((points - points.mean(axis=0)) ** 2).sum()


def test_segments_support_high_cardinality_genres(spark):
    movies = spark.range(12_000).selectExpr(
        "id AS movie_id", "array(concat('own', id), string(id % 2)) AS genres"
    )
    ratings = spark.range(600).selectExpr(
        "id % 60 AS user_id", "id AS movie_id", "4D AS rating"
    )
    actual = group_by_first_column(
        segments.cluster_users_by_taste(ratings, movies, n_segments=2).selectExpr(
            "segment", "user_id % 2"
        )
    )
    assert sorted(actual.values()) == [[(0,)] * 30, [(1,)] * 30]


def test_genre_predictions_meet_accuracy_threshold(spark, large_dir):
    labels_sql = f"WITH {GENRES} SELECT movie_id, genre FROM vectors WHERE genre NOT IN ('IMAX', '(no genres listed)')"
    labels = group_by_first_column(run_sql(labels_sql, large_dir))
    predictions = rows(learned.infer_missing_genres(spark, large_dir))
    catalogue = [
        movie for (movie,) in rows(run_sql("SELECT movie_id FROM movies", large_dir))
    ]
    assert [row[:2] for row in predictions] == [
        (m, m in labels) for m in catalogue if m % 5 == 0 or m not in labels
    ]
    assert (
        np.mean(
            [
                (genre,) in labels[movie]
                for movie, held_out, genre in predictions
                if held_out
            ]
        )
        >= 0.85
    )


def test_held_out_labels_do_not_leak_into_genre_predictions(spark, odd_dir):
    movies = load_movies(spark, odd_dir)
    is_held_out = col("movie_id") % 5 == 0
    relabelled = movies.withColumn(
        "genres", when(is_held_out, array(lit("Other"))).otherwise(col("genres"))
    )
    feature_sources = load(spark, odd_dir, "movie_tags"), load_pairs(spark, odd_dir)
    predictions = rows(predict_genres(movies, *feature_sources, is_held_out))
    assert predictions == rows(
        predict_genres(relabelled, *feature_sources, is_held_out)
    )
    assert all(genre for _, _, genre in predictions)


def test_tuning_reports_correct_hits_and_publishes_highest_recall_settings(
    spark, split, odd_dir, tmp_path
):
    movies = load_movies(spark, odd_dir)
    path = str(tmp_path)
    grid = [
        Settings(like_threshold=3.5, frozen_weights=True, offset=1.0),
        Settings(blend="scaled"),
        DEFAULT_SETTINGS,
    ]
    assert load_published_settings(spark, path) == DEFAULT_SETTINGS
    trials = {
        tuple(row[:4]): row
        for row in publish_tuning(
            tuning.tune_hybrid_settings(split, movies, grid), path
        ).collect()
    }
    relevant = split.frame.where("held_out AND rating >= 2.5")
    for settings in grid:
        recs = recommend_hybrid(movies, split.where("NOT held_out"), settings=settings)
        assert trials[astuple(settings)].hits == recs.join(relevant, PAIR_KEYS).count()
    assert load_published_settings(spark, path) == max(
        grid, key=lambda settings: trials[astuple(settings)].recall
    )


def test_tuned_job_writes_recommendations_using_published_settings(
    spark, split, odd_dir, tmp_path
):
    publish_tuning(
        tuning.tune_hybrid_settings(
            split, load_movies(spark, odd_dir), [DEFAULT_SETTINGS]
        ),
        str(tmp_path / "tuning"),
    )
    recs = run_tuned_hybrid(
        spark, odd_dir, str(tmp_path / "tuning"), str(tmp_path / "out")
    )
    assert rows(recs.select(recs.columns[6:]).distinct()) == [
        (2.5, "computed", "product", 101)
    ]
    assert_tables_equal(
        recs.select(recs.columns[:6]).toArrow(),
        run_sql(recommendations_sql.HYBRID_LISTS, odd_dir),
    )
    written = [
        line.replace("\t", ",").split(",")
        for line in read_part_lines(tmp_path / "out" / "scores")
    ]
    expected = [
        (user, *rest)
        for user, _, *rest in rows(recs.select("user_id", "rank", "movie_id", "score"))
    ]
    assert [
        (int(user), int(movie), float(score)) for user, movie, score in written
    ] == expected
