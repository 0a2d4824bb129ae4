"""Reporting queries on the input data and the recommendations."""

from pyspark.sql import DataFrame, SparkSession

from screenpick.operators import profiles, reports
from screenpick.operators.collaborative import recommend_collaborative
from screenpick.queries.inputs import load_current_ratings, load_pairs, load_rating_set
from screenpick.sources.tables import load, load_movies


def audit_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the ratings and catalogue that would fail a run or distort its results."""
    return reports.audit_inputs(
        load(spark, data_dir, "ratings"), load_movies(spark, data_dir)
    )


def history_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of user history lengths and each bucket's share of co-occurrence pairs."""
    return reports.build_history_size_report(load_pairs(spark, data_dir))


def genre_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 top-rated movies per genre, for cold-start users."""
    return reports.rank_movies_by_genre(
        load_current_ratings(spark, data_dir), load_movies(spark, data_dir)
    )


def approx_genre_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated each genre, per year and overall."""
    return reports.estimate_genre_reach(
        load(spark, data_dir, "ratings"), load_movies(spark, data_dir)
    )


def taste_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year cosine similarity of each user's genre profile."""
    return profiles.compute_taste_drift(
        load_current_ratings(spark, data_dir), load_movies(spark, data_dir)
    )


def catalogue_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure popularity bias by comparing each movie's collaborative recommendation count with its rating count."""
    ratings = load_rating_set(spark, data_dir)
    return reports.compute_catalogue_exposure(
        recommend_collaborative(ratings), ratings.frame, load_movies(spark, data_dir)
    )
