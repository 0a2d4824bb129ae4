"""Standalone queries for the recommenders' intermediate tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from screenpick.functions.genres import GENRE_VOCABULARY
from screenpick.functions.numbers import round_half_up
from screenpick.operators import collaborative, content, profiles, ratings, scope, tags
from screenpick.operators.cooccurrence import (
    build_cooccurrence_matrix,
    to_cooccurrence_table,
)
from screenpick.operators.ratings import PAIR_KEYS, RatingSet
from screenpick.queries.inputs import (
    load_current_ratings,
    load_pairs,
    load_profiles,
    load_rating_set,
    load_scope,
)
from screenpick.settings import SCORE_DECIMALS
from screenpick.sources.scratch import save_table, scratch_path
from screenpick.sources.tables import load, load_movies


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's full rating history as ``movie:rating`` entries sorted by movie ID."""
    history_expr = "array_join(transform(history, entry -> concat(entry.movie_id, ':', entry.rating)), ',') AS history"
    histories = ratings.build_user_histories(load_current_ratings(spark, data_dir))
    return histories.selectExpr(
        "user_id", "bigint(size(history)) AS n_movies", history_expr
    )


def movie_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who rated both movies of each ordered pair, omitting pairs with a zero count."""
    return to_cooccurrence_table(
        build_cooccurrence_matrix(RatingSet.of(load_pairs(spark, data_dir)))
    )


def collaborative_scores_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw collaborative scores for target users and offered movies, including already rated movies."""
    current_ratings = load_rating_set(spark, data_dir)
    target_scope = load_scope(spark, data_dir)
    model = build_cooccurrence_matrix(current_ratings, target_scope.movies)
    return collaborative.compute_collaborative_scores(
        scope.served(current_ratings, target_scope.users), model
    )


def score_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rated movie's contribution to each of the user's top 10 collaborative recommendations."""
    return collaborative.compute_recommendation_terms(
        load_rating_set(spark, data_dir)
    ).drop("score", "rank")


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per movie and genre token, exactly as listed in the catalogue."""
    return profiles.explode_genres(load_movies(spark, data_dir))


def movie_genre_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's genre weights, flagging whether each genre is in the frozen vocabulary."""
    vectors = profiles.build_movie_vectors(load_movies(spark, data_dir))
    return vectors.withColumn("in_vocabulary", col("genre").isin(*GENRE_VOCABULARY))


def genre_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's inverse document frequency for the actual catalogue size and a fixed size of 40,000."""
    return profiles.compute_genre_idf(load_movies(spark, data_dir)).withColumnRenamed(
        "fixed_idf", "idf_40000"
    )


def rating_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each current rating as a like (+1) or a dislike (-1)."""
    return ratings.with_polarity(load_current_ratings(spark, data_dir)).select(
        *PAIR_KEYS, "polarity"
    )


def net_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the polarity of all valid ratings per user and movie, without deduplicating, to expose repeat ratings."""
    return ratings.compute_net_polarity(
        ratings.with_polarity(
            ratings.get_valid_ratings(load(spark, data_dir, "ratings"))
        )
    )


def rated_movie_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rating's polarity to its movie's genre weights, giving the terms summed into user profiles."""
    vectors = profiles.build_movie_vectors(load_movies(spark, data_dir))
    rated_vectors = profiles.join_rated_movie_vectors(
        load_current_ratings(spark, data_dir), vectors
    )
    return rated_vectors.select(*PAIR_KEYS, "genre", "weight", "polarity")


def user_genre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's signed affinity for every genre in their rating history."""
    return load_profiles(spark, data_dir).withColumn(
        "affinity", round_half_up("affinity", SCORE_DECIMALS)
    )


def weighted_profile_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save one dense vector per user, scaled by the frozen genre weights, and return one row per user and genre."""
    vectors = profiles.build_movie_vectors(
        load_movies(spark, data_dir), keep_empty=True
    )
    dense_profiles = profiles.build_profile_vectors(
        profiles.build_user_profiles(load_current_ratings(spark, data_dir), vectors)
    )
    saved_profiles = save_table(dense_profiles, scratch_path(spark, "vectors"))
    entries = saved_profiles.selectExpr("user_id", "explode(profile) AS (genre, value)")
    return entries.select(
        "user_id",
        "genre",
        round_half_up("value", SCORE_DECIMALS).alias("weighted_affinity"),
    )


def _load_candidate_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RatingSet, DataFrame]:
    """Load the catalogue, the target users' ratings of catalogue movies, and the offered subset of the catalogue."""
    movies = load_movies(spark, data_dir)
    target_scope = load_scope(spark, data_dir)
    histories = RatingSet.current(
        scope.restrict_scope(
            load(spark, data_dir, "ratings"), target_scope.users, movies
        )
    )
    return movies, histories, scope.restrict_scope(movies, movies=target_scope.movies)


def unseen_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each target user with a profile, return the offered catalogue movies they have not rated."""
    _, histories, offered_movies = _load_candidate_inputs(spark, data_dir)
    return scope.generate_unseen_candidates(histories, offered_movies)


def content_scores_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute content scores for the offered movies that each target user has not rated."""
    movies, histories, offered_movies = _load_candidate_inputs(spark, data_dir)
    return content.GenreModel.of(movies, candidates=offered_movies).scores(histories)


def movie_tag_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an L2-normalised TF-IDF tag vector for each movie."""
    return tags.movie_tag_vectors(load(spark, data_dir, "movie_tags"))
