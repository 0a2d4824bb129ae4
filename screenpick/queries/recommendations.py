"""Queries that generate and explain movie recommendations."""

from pyspark.sql import DataFrame, SparkSession

from screenpick.operators import (
    collaborative,
    content,
    graph,
    hybrid,
    neighbours,
    similarity,
    tags,
)
from screenpick.operators.ranking import diff_recommendations
from screenpick.operators.ratings import RatingSet, get_valid_ratings
from screenpick.operators.scope import restrict_scope
from screenpick.plans.cooccurrence_store import CooccurrenceStore
from screenpick.queries.inputs import (
    load_all_ratings,
    load_current_ratings,
    load_rating_set,
    load_scope,
)
from screenpick.session import run_concurrently
from screenpick.settings import FROZEN_WEIGHT_SETTINGS
from screenpick.sources.scratch import materialize, scratch_path
from screenpick.sources.tables import load, load_movies


def recommend_collaborative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten unrated movies by co-occurrence with their rated movies."""
    return collaborative.recommend_collaborative(load_rating_set(spark, data_dir))


def recommend_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten unrated movies by IDF-weighted genre profile."""
    model, ratings = run_concurrently(
        spark,
        lambda: content.GenreModel.of(load_movies(spark, data_dir)),
        lambda: load_rating_set(spark, data_dir),
    )
    return model.recommend(ratings)


def recommend_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten unrated movies by the product of content and collaborative scores."""
    return hybrid.recommend_hybrid(
        load_movies(spark, data_dir), load_rating_set(spark, data_dir)
    )


def recommend_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend offered movies to target users with a collaborative model built from all users' ratings."""
    return collaborative.recommend_collaborative(
        load_rating_set(spark, data_dir), scope=load_scope(spark, data_dir)
    )


def recommend_content_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all unrated offered movies for each target user by genre profile, using the frozen genre weights."""
    movies = load_movies(spark, data_dir)
    ratings = load_rating_set(spark, data_dir)
    return content.recommend_content(
        movies, ratings, None, FROZEN_WEIGHT_SETTINGS, load_scope(spark, data_dir)
    )


def recommend_hybrid_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend offered movies to target users with a hybrid model built from all users' ratings."""
    movies = load_movies(spark, data_dir)
    ratings = load_rating_set(spark, data_dir)
    return hybrid.recommend_hybrid(movies, ratings, scope=load_scope(spark, data_dir))


def recommend_popular_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten movies per target user, padding with popular movies when co-occurrence yields too few."""
    users = load(spark, data_dir, "target_users")
    return collaborative.recommend_with_fallback(
        load_rating_set(spark, data_dir), users
    )


def approx_collaborative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate collaborative recommendations, mainly from each movie's largest co-occurrence counts.

    The score at each rank is guaranteed to be within 5% of the optimum.
    """
    return collaborative.recommend_collaborative(
        load_rating_set(spark, data_dir), quality=0.95
    )


def recommend_from_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a model built from the historical log, then use it to recommend movies to users in later batches."""
    model_dir = scratch_path(spark, "model")
    valid_updates = get_valid_ratings(load(spark, data_dir, "rating_updates"))
    _, histories = run_concurrently(
        spark,
        lambda: CooccurrenceStore(spark, model_dir).refresh(
            load(spark, data_dir, "ratings")
        ),
        lambda: RatingSet.current(
            restrict_scope(load_all_ratings(spark, data_dir), valid_updates)
        ),
    )
    return CooccurrenceStore(spark, model_dir).recommend(histories)


def recommend_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend from each rated movie's twenty nearest neighbours to reduce popularity bias."""
    return similarity.recommend_from_neighbours(load_rating_set(spark, data_dir))


def recommend_from_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend movies liked by each user's twenty approximate nearest neighbours by rating history."""
    return neighbours.recommend_from_similar_users(
        materialize(load_current_ratings(spark, data_dir).drop("ts"))
    )


def recommend_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return content-based recommendations using each movie's ten most frequent tags instead of genres."""
    return tags.recommend_by_tags(
        load(spark, data_dir, "movie_tags"), load_rating_set(spark, data_dir)
    )


def recommend_by_random_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend movies within four hops of each target user's liked movies in the similarity graph."""
    return graph.recommend_by_random_walk(
        load_rating_set(spark, data_dir), load(spark, data_dir, "target_users")
    )


def audience_for_unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 best-matching users for each movie with no ratings."""
    return content.find_audience_for_unrated_movies(
        load_movies(spark, data_dir), load_rating_set(spark, data_dir)
    )


def explain_collaborative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three rated movies that contribute most to each collaborative recommendation."""
    return collaborative.explain_collaborative(load_rating_set(spark, data_dir))


def explain_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's contribution to each content-based recommendation."""
    return content.explain_content(
        load_movies(spark, data_dir), load_rating_set(spark, data_dir)
    )


def recommendation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff collaborative recommendations before and after the rating updates, so only changes need to be sent."""
    old_recs, new_recs = run_concurrently(
        spark,
        lambda: recommend_collaborative(spark, data_dir),
        lambda: collaborative.recommend_collaborative(
            RatingSet.current(load_all_ratings(spark, data_dir))
        ),
    )
    return diff_recommendations(old_recs, new_recs)
