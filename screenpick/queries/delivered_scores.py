"""Queries that filter, blend, compare and publish precomputed content and collaborative scores."""

from pyspark.sql import DataFrame, SparkSession

from screenpick.operators import blending, ranking
from screenpick.operators.diversity import diversify
from screenpick.operators.ratings import PAIR_KEYS
from screenpick.operators.scope import restrict_scope
from screenpick.plans import publishing
from screenpick.queries.inputs import (
    load_both_scores,
    load_collab_scores,
    load_content_scores,
    load_current_ratings,
    load_pairs,
    load_scope,
)
from screenpick.sources.scratch import scratch_path
from screenpick.sources.tables import load, load_movies


def scores_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the precomputed collaborative scores to target users and offered movies."""
    scope = load_scope(spark, data_dir)
    return restrict_scope(
        load_collab_scores(spark, data_dir), scope.users, scope.movies
    )


def exclude_seen_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the precomputed content scores, excluding movies the user has already rated."""
    return ranking.exclude_seen(
        load_content_scores(spark, data_dir), load_pairs(spark, data_dir)
    )


def unmatched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user-movie pairs that occur exactly once across the collaborative scores and current ratings."""
    return ranking.find_unmatched_pairs(
        load_collab_scores(spark, data_dir), load_current_ratings(spark, data_dir)
    )


def blend_scaled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's blended top ten, min-max scaling the scores so that neither recommender dominates."""
    return blending.blend_scaled_scores(*load_both_scores(spark, data_dir))


def blend_offset_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of the hybrid top-ten lists to the content score offset of 101."""
    return blending.offset_sensitivity(*load_both_scores(spark, data_dir))


def recommender_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user overlap and rank correlation between the two recommenders."""
    return blending.recommender_agreement(*load_both_scores(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of content, collaborative and blended scores to compare their scales."""
    return blending.score_quantiles(*load_both_scores(spark, data_dir))


def diversify_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten from the precomputed collaborative scores, re-ranked for genre diversity."""
    return diversify(load_collab_scores(spark, data_dir), load_movies(spark, data_dir))


def publish_user_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each user's blended top ten with titles and external IDs, and return one row per entry."""
    scores = blending.blend_scores(*load_both_scores(spark, data_dir))
    rating_log, movies, links = (
        load(spark, data_dir, table) for table in ("ratings", "movies", "movie_links")
    )
    records = publishing.publish_user_lists(
        scores, rating_log, movies, links, scratch_path(spark, "publication")
    )
    entries = records.selectExpr("user_id", "inline(movies)")
    return entries.select(
        *PAIR_KEYS, "score", "rank", "title", "archive_code", "outlet_id"
    )
