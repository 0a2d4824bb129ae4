"""Stored user genre profiles, refreshed incrementally for affected users only."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from screenpick.operators.profiles import build_movie_vectors, build_user_profiles
from screenpick.operators.ratings import current_ratings, get_valid_ratings
from screenpick.plans.catalogue_store import merge_edition
from screenpick.plans.rating_store import get_current_ratings_table
from screenpick.session import run_concurrently
from screenpick.sources.scratch import materialize
from screenpick.sources.stored import StoredTable, UserTable
from screenpick.sources.tables import MOVIE_SCHEMA, with_genre_lists


class ProfileStore:
    """Stores user profiles in ``<folder>/profiles``, along with their source ``ratings`` and ``movies``.

    A refresh commits the profiles before their inputs, so it is safe to retry after a failure:
    the retry either detects the same changes or has nothing left to do.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.ratings = get_current_ratings_table(spark, f"{folder}/ratings")
        self.movies = StoredTable(spark, f"{folder}/movies", MOVIE_SCHEMA)
        schema = "user_id bigint, genre string, n_movies bigint, affinity double"
        self.profiles = UserTable(spark, f"{folder}/profiles", schema)

    def build(self, rating_log: DataFrame, movies: DataFrame) -> None:
        """Build and save all profiles from a raw rating log and a catalogue with unparsed genre strings."""
        ratings = current_ratings(rating_log)
        run_concurrently(
            self.spark,
            lambda: self.ratings.replace(ratings),
            lambda: self.movies.replace(movies),
        )
        self.profiles.replace(_build_profiles(self.ratings.read(), self.movies.read()))

    def refresh(
        self, updates: DataFrame, edition_lines: DataFrame, order_col: str = "line_no"
    ) -> None:
        """Upsert raw ratings and a catalogue edition, and rebuild the affected users' profiles."""
        movies = materialize(
            merge_edition(self.movies.read(), edition_lines, order_col)
        )
        changed_movies = movies.where(
            "outcome IN ('inserted', 'genres_changed')"
        ).select("movie_id")
        new_ratings = get_valid_ratings(updates).select(
            "user_id", "movie_id", "rating", "ts"
        )
        affected_users = materialize(
            self.ratings.read(only=changed_movies)
            .unionByName(new_ratings)
            .select("user_id")
            .distinct()
        )
        histories = current_ratings(
            self.ratings.read(only=affected_users).unionByName(new_ratings)
        )
        self.profiles.replace_users(affected_users, _build_profiles(histories, movies))
        run_concurrently(
            self.spark,
            lambda: self.ratings.add(current_ratings(new_ratings)),
            lambda: self.movies.replace(movies),
        )

    def copy_without(self, users: DataFrame, target: Self) -> None:
        """Copy to an empty store, excluding the profiles and ratings of ``users``."""
        run_concurrently(
            self.spark,
            lambda: self.profiles.copy_without(users, target.profiles),
            lambda: self.ratings.copy_without(users, target.ratings),
            lambda: target.movies.replace(self.movies.read()),
        )


def _build_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    return build_user_profiles(ratings, build_movie_vectors(with_genre_lists(movies)))
