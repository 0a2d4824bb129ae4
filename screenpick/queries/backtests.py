"""Offline evaluation of the recommenders on held-out ratings."""

from pyspark.sql import DataFrame, SparkSession

from screenpick.models import tuning
from screenpick.operators import evaluation
from screenpick.operators.ratings import RatingSet, current_ratings
from screenpick.operators.replay import compute_point_in_time_scores
from screenpick.plans.publishing import publish_tuning, run_tuned_hybrid
from screenpick.queries.inputs import load_rating_set, load_split
from screenpick.sources.scratch import materialize, scratch_path
from screenpick.sources.tables import load, load_movies


def evaluate_collaborative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute collaborative recall and NDCG per user against the likes in their latest 20% of ratings."""
    return evaluation.evaluate_collaborative(RatingSet.of(load_split(spark, data_dir)))


def evaluate_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-user AUC of content scores on held-out likes and dislikes."""
    return evaluation.evaluate_content(
        materialize(load_split(spark, data_dir)), load_movies(spark, data_dir)
    )


def sweep_like_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well genre profiles predict held-out ratings at each like threshold."""
    return evaluation.sweep_like_threshold(
        materialize(load_split(spark, data_dir)), load_movies(spark, data_dir)
    )


def cross_validate_collaborative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-fold cross-validation RMSE and MAE for co-occurrence rating predictions."""
    return evaluation.cross_validate_collaborative(load_rating_set(spark, data_dir))


def compare_recommenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three recommenders and a popularity baseline against likes from later batches."""
    later_ratings = current_ratings(load(spark, data_dir, "rating_updates"))
    return evaluation.compare_recommenders(
        load_rating_set(spark, data_dir), later_ratings, load_movies(spark, data_dir)
    )


def replay_rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time scores just before each user first rated each movie, without leaking future data."""
    return compute_point_in_time_scores(
        load(spark, data_dir, "ratings"), load_movies(spark, data_dir)
    )


def tune_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search hybrid settings on held-out likes and publish the trials with the best at rank 1."""
    return _tune_and_publish(spark, data_dir, scratch_path(spark, "tuning"))


def tuned_hybrid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the best hybrid settings, then read them back and write every user's top ten from all ratings."""
    tuning_path = scratch_path(spark, "tuning")
    _tune_and_publish(spark, data_dir, tuning_path)
    return run_tuned_hybrid(spark, data_dir, tuning_path, scratch_path(spark, "output"))


def _tune_and_publish(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    trials = tuning.tune_hybrid_settings(
        RatingSet.of(load_split(spark, data_dir)), load_movies(spark, data_dir)
    )
    return publish_tuning(trials, path)
