"""Input loaders shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from screenpick.operators.profiles import build_movie_vectors, build_user_profiles
from screenpick.operators.ratings import (
    RatingSet,
    current_ratings,
    split_holdout,
    rated_pairs,
)
from screenpick.operators.scope import Scope
from screenpick.sources.lines import extract_valid_scores
from screenpick.sources.tables import load, load_movies


def load_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_ratings(load(spark, data_dir, "ratings"))


def load_rating_set(spark: SparkSession, data_dir: str) -> RatingSet:
    return RatingSet.current(load(spark, data_dir, "ratings"))


def load_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return rated_pairs(load(spark, data_dir, "ratings"))


def load_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_holdout(load(spark, data_dir, "ratings"))


def load_all_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the raw rating log and all later update batches."""
    return load(spark, data_dir, "ratings").union(
        load(spark, data_dir, "rating_updates").drop("delivery")
    )


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_user_profiles(
        load_current_ratings(spark, data_dir),
        build_movie_vectors(load_movies(spark, data_dir)),
    )


def load_scope(spark: SparkSession, data_dir: str) -> Scope:
    return Scope(
        load(spark, data_dir, "target_users"), load(spark, data_dir, "offered_movies")
    )


def load_content_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_valid_scores(load(spark, data_dir, "content_score_lines"))


def load_collab_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_valid_scores(load(spark, data_dir, "collab_score_lines"))


def load_both_scores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_content_scores(spark, data_dir), load_collab_scores(spark, data_dir)
