"""Similarity and association queries for movies and users."""

from pyspark.sql import DataFrame, SparkSession

from screenpick.functions.ratings import is_like
from screenpick.operators import cooccurrence, itemsets, similarity
from screenpick.operators.minhash import find_similar_sets
from screenpick.operators.neighbours import similar_users
from screenpick.operators.ratings import PAIR_KEYS, RatingSet
from screenpick.queries.inputs import (
    load_current_ratings,
    load_pairs,
    load_profiles,
    load_rating_set,
)
from screenpick.sources.tables import load_movies


def similar_movies_by_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's twenty nearest neighbours by shared raters, normalised for popularity."""
    return similarity.find_similar_by_audience(
        RatingSet.of(load_pairs(spark, data_dir))
    )


def similar_movies_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's twenty nearest neighbours by Pearson correlation of ratings from shared raters."""
    return similarity.find_similar_by_rating(load_rating_set(spark, data_dir))


def similar_movies_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's ten nearest neighbours by cosine similarity of genre vectors. Requires no ratings."""
    return similarity.find_similar_by_genre(load_movies(spark, data_dir))


def next_movie_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten movies most often rated immediately after each movie."""
    return cooccurrence.compute_movie_transitions(load_current_ratings(spark, data_dir))


def frequent_movie_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four movies liked by the same users."""
    likes = RatingSet.of(
        load_current_ratings(spark, data_dir).where(is_like()).select(PAIR_KEYS)
    )
    return itemsets.find_frequent_itemsets(likes).selectExpr(
        "array_join(CAST(movies AS array<string>), ',') AS movie_ids",
        "size(movies) AS n_movies",
        "n_users",
        "lift",
    )


def approx_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use MinHash to find movie pairs with at least five raters each and audience Jaccard similarity >= 0.3."""
    audiences = load_pairs(spark, data_dir).select("movie_id", "user_id")
    return find_similar_sets(audiences, threshold=0.3, min_size=5).selectExpr(
        "a AS movie_a", "b AS movie_b", "similarity"
    )


def approx_copied_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs with near-duplicate rating histories, which inflate co-occurrence counts.

    The histories must contain at least twenty movies each and have Jaccard similarity >= 0.8.
    """
    pairs = find_similar_sets(load_pairs(spark, data_dir), threshold=0.8, min_size=20)
    return pairs.withColumnsRenamed({"a": "user_a", "b": "user_b"})


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's ten approximate nearest neighbours by genre profile."""
    return similar_users(load_profiles(spark, data_dir))
