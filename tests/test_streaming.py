"""Streaming jobs restart after a mid-batch failure without losing or duplicating data."""

from functools import partial

import pytest

from screenpick.queries import file_jobs_sql, shared_sql, streams_sql
from screenpick.sources.tables import load, load_movies
from screenpick.sources.text import stream_lines
from screenpick.streaming.activity import (
    CooccurrenceCounts,
    MovieStats,
    RatingSessions,
    TrendingMovies,
)
from screenpick.streaming.ingest import RatingFileIngest
from screenpick.streaming.lists import BlendedLists, ContentLists, LiveHybridLists
from screenpick.streaming.replay import ReplayFeed
from tests.support import assert_tables_equal, rows, run_sql, stopped_at


def run_with_restart(create_job, failure_context, *feeds):
    """Run three batches, injecting one failure into the second. Each run uses a new job instance."""
    stream = (
        feeds[0].stream if len(feeds) == 1 else feeds[0].stream.union(feeds[1].stream)
    )
    for batch_index in range(3):
        for feed in feeds:
            feed.deliver(batch_index)
        job = create_job()
        if batch_index == 1:
            with failure_context:
                job.start(stream).awaitTermination()
        else:
            job.start(stream).awaitTermination()
    return job


@pytest.mark.parametrize(
    ("job_type", "source", "table", "written", "expected"),
    [
        (MovieStats, "ratings", "figures", False, streams_sql.MOVIE_RATING_STATS),
        (MovieStats, "ratings", "figures", True, streams_sql.MOVIE_RATING_STATS),
        (TrendingMovies, "ratings", "charts", False, streams_sql.WEEKLY_CHARTS),
        (RatingSessions, "ratings", "sessions", True, streams_sql.SESSIONS),
        (
            CooccurrenceCounts,
            "rating_updates",
            "counts",
            False,
            streams_sql.DELIVERED_COOCCURRENCE,
        ),
    ],
    ids=["figures-unwritten", "figures-written", "charts", "sessions", "counts"],
)
def test_rating_streams_resume(
    spark, odd_dir, tmp_path, job_type, source, table, written, expected
):
    create_job = partial(job_type, spark, str(tmp_path))
    feed = ReplayFeed.of_rows(load(spark, odd_dir, source))
    job = run_with_restart(create_job, stopped_at(table, written=written), feed)
    assert_tables_equal(job.result().toArrow(), run_sql(expected, odd_dir))


def test_file_ingestion_resumes_and_stores_exactly_the_valid_lines(
    spark, odd_dir, tmp_path
):
    feed = ReplayFeed.of_lines(load(spark, odd_dir, "rating_lines"))
    job = run_with_restart(
        partial(RatingFileIngest, spark, str(tmp_path)), stopped_at("rejected"), feed
    )
    assert_tables_equal(
        job.result().toArrow(), run_sql(streams_sql.FILE_LEDGER, odd_dir)
    )
    valid_sql = f"SELECT * EXCLUDE (problem, bad_line) FROM ({file_jobs_sql.CHECKED_RATING_LINES}) WHERE problem IS NULL"
    assert_tables_equal(job.ratings.read().toArrow(), run_sql(valid_sql, odd_dir))
    assert job.ratings.versions() == [1, 2, 3]


def test_running_job_ingests_new_text_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = RatingFileIngest(spark, str(tmp_path / "job"))
    query = job.start(stream_lines(spark, str(input_dir)), every="100 milliseconds")
    try:
        for name, lines in (
            ("monday.csv", "1,2,3.0\n1,3,4.0\n"),
            ("tuesday.csv", "\n1,2\n"),
        ):
            (tmp_path / name).write_text(lines)
            (tmp_path / name).rename(input_dir / name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows(job.result()) == [
        ("monday.csv", 2, 0, 0, None, None),
        ("tuesday.csv", 0, 1, 1, None, None),
    ]


def test_blended_lists_resume_without_multiplying_scores_twice(
    spark, odd_dir, tmp_path
):
    feeds = [
        ReplayFeed.of_lines(load(spark, odd_dir, f"{source}_score_lines"))
        for source in ("content", "collab")
    ]
    job = run_with_restart(
        partial(BlendedLists, spark, str(tmp_path)), stopped_at("lists"), *feeds
    )
    assert_tables_equal(
        job.result().toArrow(), run_sql(streams_sql.BLENDED_LISTS, odd_dir)
    )


def _seed_job(job, data_dir):
    job.seed(load(job.spark, data_dir, "ratings"))
    return job


def test_content_lists_resume(spark, odd_dir, tmp_path):
    def create_job():
        return _seed_job(
            ContentLists(spark, str(tmp_path), load_movies(spark, odd_dir)), odd_dir
        )

    job = run_with_restart(
        create_job,
        stopped_at("lists"),
        ReplayFeed.of_rows(load(spark, odd_dir, "rating_updates")),
    )
    assert_tables_equal(
        job.result().toArrow(), run_sql(streams_sql.REFRESHED_CONTENT_LISTS, odd_dir)
    )


def test_live_hybrid_lists_use_latest_ratings_and_active_model(
    spark, odd_dir, tmp_path
):
    jobs = []

    def create_job():
        for previous_job in jobs:
            previous_job.close()
        jobs.append(
            LiveHybridLists(
                spark, str(tmp_path), load_movies(spark, odd_dir), renew_every=2, lag=1
            )
        )
        return _seed_job(jobs[-1], odd_dir)

    feed = ReplayFeed.of_rows(
        load(spark, odd_dir, "rating_updates"), arrival="delivery"
    )
    recommendations = run_with_restart(create_job, stopped_at("lists"), feed).result()

    # The first two batches cover days 1 to 6. Only users with later ratings are scored by the retrained model.
    for model_version, training_filter, last_delivery_condition in (
        (0, "false", "<= 6"),
        (2, "delivery <= 6", "> 6"),
    ):
        expected = f"""
        WITH counted AS (FROM ratings UNION ALL SELECT * EXCLUDE (delivery) FROM rating_updates WHERE {training_filter}),
        users AS (
            SELECT user_id FROM rating_updates WHERE {shared_sql.IS_VALID_RATING} GROUP BY ALL HAVING max(delivery) {last_delivery_condition}),
        served AS (FROM {shared_sql.ALL_RATINGS} SEMI JOIN users USING (user_id)),
        {shared_sql.current("counted", "evidence")}, {shared_sql.cooccurrence("evidence")},
        {shared_sql.current("served")}, {shared_sql.collab_scores()}, {shared_sql.CONTENT}, {shared_sql.HYBRID}
        {shared_sql.ranked("hybrid")}"""
        actual = (
            recommendations.where(f"model_version = {model_version}")
            .drop("model_version")
            .toArrow()
        )
        assert actual.num_rows > 0
        assert_tables_equal(actual, run_sql(expected, odd_dir))


@pytest.mark.parametrize(
    "job_type", [MovieStats, CooccurrenceCounts, ContentLists, BlendedLists]
)
def test_stream_resumed_after_erasure_matches_run_without_erased_users(
    spark, odd_dir, tmp_path, job_type
):
    def process_batches(job, feed, *batch_indices):
        for batch_index in batch_indices:
            feed.deliver(batch_index)
        lines = feed.stream.selectExpr(
            r"concat(user_id, '\t', movie_id, ',', rating) AS line"
        )
        job.start(lines if job_type is BlendedLists else feed.stream).awaitTermination()

    job_args = [load_movies(spark, odd_dir)] if job_type is ContentLists else []
    old, clean, expected = (
        job_type(spark, f"{tmp_path}/{name}", *job_args)
        for name in ("old", "clean", "expected")
    )
    ratings = load(spark, odd_dir, "ratings").selectExpr(
        "*", "pmod(hash(ts), if(user_id < 9, 2, 3)) AS day"
    )
    feed, retained_feed = (
        ReplayFeed.of_rows(df, "day") for df in (ratings, ratings.where("user_id >= 9"))
    )
    process_batches(old, feed, 0, 1)
    old.copy_without(ratings.where("user_id < 9"), clean)
    process_batches(clean, feed, 2)
    process_batches(expected, retained_feed, 0, 1, 2)
    assert_tables_equal(clean.result().toArrow(), expected.result().toArrow())


def test_erasure_rejects_stream_with_uncommitted_batch(spark, tmp_path):
    (tmp_path / "old" / "checkpoint" / "offsets" / "0").mkdir(parents=True)
    old, clean = (MovieStats(spark, f"{tmp_path}/{name}") for name in ("old", "clean"))
    with pytest.raises(RuntimeError, match="open batch"):
        old.copy_without(spark.range(1).toDF("user_id"), clean)
