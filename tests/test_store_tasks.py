"""Test that each task sorts and writes a bounded number of rows of a stored table."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from screenpick.plans.erasure import TagStore
from screenpick.plans.profile_store import ProfileStore
from screenpick.plans.rating_store import RatingStore
from screenpick.streaming.lists import ContentLists

TASK_ROWS = 1_000


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.screenpick.task_rows", TASK_ROWS)
    return session


@pytest.fixture
def log(session):
    columns = (
        "id div 20 AS user_id",
        "id % 20 AS movie_id",
        "4D AS rating",
        "timestamp_seconds(id) AS ts",
    )
    return session.range(4_000).selectExpr(*columns)


@pytest.fixture
def movies(session):
    return session.range(20).selectExpr(
        "id AS movie_id", "'M' AS title", "'Drama' AS genres"
    )


def assert_tasks_balanced(table_dir):
    rows_per_task = Counter()
    for file in table_dir.rglob("part-*.parquet"):
        rows_per_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    assert (
        rows_per_task.total() == 4_000 and max(rows_per_task.values()) < 1.5 * TASK_ROWS
    )


@pytest.mark.parametrize("bucket_rows", [1_900, 8_000])
def test_profile_store_bounds_task_size_regardless_of_bucket_size(
    session, log, movies, tmp_path, bucket_rows
):
    session.conf.set("spark.screenpick.bucket_rows", bucket_rows)
    store = ProfileStore(session, str(tmp_path))
    store.build(log, movies)
    assert_tasks_balanced(tmp_path / "ratings")
    assert store.profiles.read().where("affinity = 20").count() == 200


def test_stream_seeding_bounds_task_size(session, log, movies, tmp_path):
    ContentLists(
        session, str(tmp_path), movies.selectExpr("movie_id", "array(genres) AS genres")
    ).seed(log)
    assert_tasks_balanced(tmp_path / "ratings")


def test_tag_store_bounds_task_size_with_skewed_user_id(session, log, tmp_path):
    tags = log.selectExpr("0L AS user_id", "movie_id", "'slow' AS tag", "ts")
    TagStore(session, str(tmp_path)).tagged.replace(tags)
    assert_tasks_balanced(tmp_path)


def test_rating_compaction_bounds_task_size(session, log, tmp_path):
    store = RatingStore(session, str(tmp_path))
    for batch_filter in ("movie_id < 12", "movie_id > 8"):
        store.merge(log.where(batch_filter))
    store.current.compact()
    assert_tasks_balanced(*tmp_path.glob("current/*-whole-*"))


def test_long_tags_are_partitioned_by_byte_size(session, log, tmp_path):
    session.conf.unset("spark.screenpick.task_rows")
    session.conf.set("spark.screenpick.task_bytes", 500 * TASK_ROWS)
    tags = log.selectExpr("user_id", "movie_id", "repeat('slow ', 100) AS tag", "ts")
    TagStore(session, str(tmp_path)).tagged.replace(tags)
    assert_tasks_balanced(tmp_path)


def test_merge_and_change_detection_bound_task_size(session, log, tmp_path):
    store = RatingStore(session, str(tmp_path))
    for batch_filter in ("movie_id < 12", "movie_id > 8"):
        store.merge(log.where(batch_filter))
    merged = store.current.read()
    store.current.compact()
    changes = store.changes_since(0)
    for df in (merged, changes):
        rows_per_task = Counter(
            df.selectExpr("spark_partition_id()", "*").toArrow().column(0).to_pylist()
        )
        assert (
            rows_per_task.total() == 4_000 and max(rows_per_task.values()) < TASK_ROWS
        )
    assert Counter(changes.toArrow()["outcome"].to_pylist()) == {
        "kept": 2_400,
        "inserted": 1_600,
    }
