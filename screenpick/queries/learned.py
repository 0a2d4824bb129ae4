"""Queries that train a model. Predictive queries hold out each user's latest 20% of ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from screenpick.models import embeddings, factors, segments
from screenpick.models.biases import fit_biases
from screenpick.models.genre_guess import predict_genres
from screenpick.models.likes import predict_likes
from screenpick.operators.ratings import RatingSet
from screenpick.queries.inputs import (
    load_current_ratings,
    load_pairs,
    load_rating_set,
    load_split,
)
from screenpick.settings import DEFAULT_TOP_K
from screenpick.sources.scratch import materialize
from screenpick.sources.tables import load, load_movies


def fit_rating_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and movie rating biases, each controlling for the other."""
    return fit_biases(materialize(load_current_ratings(spark, data_dir).drop("ts")))


def factor_rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out rating with its prediction from a latent factor model."""
    split = RatingSet.of(load_split(spark, data_dir))
    return factors.predict_ratings(
        split.where("NOT held_out"), split.frame.where("held_out").drop("held_out")
    )


def factor_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten from a latent factor model trained on implicit feedback."""
    return factors.recommend_by_factors(
        RatingSet.of(load_split(spark, data_dir).where("NOT held_out")), DEFAULT_TOP_K
    )


def movie_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 16-dimensional embeddings in which movies with a shared audience are close together."""
    return embeddings.movie_embeddings(load_rating_set(spark, data_dir))


def learned_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each held-out rating is a like from content and collaborative features."""
    return predict_likes(
        RatingSet.of(load_split(spark, data_dir)), load_movies(spark, data_dir)
    )


def taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into twelve segments by their normalised genre profiles."""
    return segments.cluster_users_by_taste(
        load_current_ratings(spark, data_dir), load_movies(spark, data_dir)
    )


def infer_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for each unlabelled movie and, for validation, labelled movies with IDs divisible by five."""
    movies = load_movies(spark, data_dir)
    tags = load(spark, data_dir, "movie_tags")
    return predict_genres(
        movies, tags, load_pairs(spark, data_dir), hold_out=col("movie_id") % 5 == 0
    )
