"""Queries that replay a stored table through a streaming job in micro-batches and return the final result."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from screenpick.session import run_concurrently
from screenpick.sources.scratch import scratch_path
from screenpick.sources.tables import load, load_movies
from screenpick.streaming.activity import (
    CooccurrenceCounts,
    MovieStats,
    RatingSessions,
    TrendingMovies,
)
from screenpick.streaming.ingest import RatingFileIngest
from screenpick.streaming.lists import BlendedLists, ContentLists, LiveHybridLists
from screenpick.streaming.replay import ReplayFeed, replay


def _load_ratings_feed(spark: SparkSession, data_dir: str) -> ReplayFeed:
    return ReplayFeed.of_rows(load(spark, data_dir, "ratings"))


def _load_updates_feed(spark: SparkSession, data_dir: str) -> ReplayFeed:
    return ReplayFeed.of_rows(
        load(spark, data_dir, "rating_updates"), arrival="delivery"
    )


def _replay_on_stored_ratings(
    job: ContentLists | LiveHybridLists, data_dir: str
) -> DataFrame:
    spark = job.spark
    feed, _ = run_concurrently(
        spark,
        lambda: _load_updates_feed(spark, data_dir),
        lambda: job.seed(load(spark, data_dir, "ratings")),
    )
    return replay(job, feed)


def stream_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest rating files as they arrive, and count the accepted, rejected and skipped lines per file."""
    job = RatingFileIngest(spark, scratch_path(spark, "stream"))
    return replay(job, ReplayFeed.of_lines(load(spark, data_dir, "rating_lines")))


def stream_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each movie's rater count, like count and mean rating across new, updated and late ratings."""
    return replay(
        MovieStats(spark, scratch_path(spark, "stream")),
        _load_ratings_feed(spark, data_dir),
    )


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 10 movies by the number of distinct users who liked them."""
    return replay(
        TrendingMovies(spark, scratch_path(spark, "stream")),
        _load_ratings_feed(spark, data_dir),
    )


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's ratings into sessions separated by inactivity gaps of more than 30 minutes."""
    return replay(
        RatingSessions(spark, scratch_path(spark, "stream")),
        _load_ratings_feed(spark, data_dir),
    )


def stream_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute co-occurrence counts from the rating updates, starting from empty state."""
    return replay(
        CooccurrenceCounts(spark, scratch_path(spark, "stream")),
        _load_updates_feed(spark, data_dir),
    )


def stream_content_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the top 10 content-based recommendations for each user with a rating update."""
    job = ContentLists(
        spark, scratch_path(spark, "stream"), load_movies(spark, data_dir)
    )
    return _replay_on_stored_ratings(job, data_dir)


def stream_live_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the hybrid top 10 for each user with a rating update, rebuilding the model every two batches."""
    job = LiveHybridLists(
        spark,
        scratch_path(spark, "stream"),
        load_movies(spark, data_dir),
        renew_every=2,
        lag=1,
    )
    with closing(job):
        return _replay_on_stored_ratings(job, data_dir)


def stream_blend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each user's hybrid top 10 as score files arrive independently from the two recommenders."""
    feeds = run_concurrently(
        spark,
        lambda: ReplayFeed.of_lines(load(spark, data_dir, "content_score_lines")),
        lambda: ReplayFeed.of_lines(load(spark, data_dir, "collab_score_lines")),
    )
    return replay(BlendedLists(spark, scratch_path(spark, "stream")), *feeds)
