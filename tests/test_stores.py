"""Stored tables stay consistent, and maintenance is idempotent across interruptions and retries."""

import shutil
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from screenpick.plans import erasure, publishing
from screenpick.plans.catalogue_store import CatalogueStore
from screenpick.plans.cooccurrence_store import CooccurrenceStore
from screenpick.plans.profile_store import ProfileStore
from screenpick.plans.rating_store import RatingStore, save_current_ratings
from screenpick.queries import upkeep_sql
from screenpick.session import run_concurrently
from screenpick.sources.scratch import (
    IterationCheckpointer,
    materialize,
    scratch_path,
    short_lived_scratch,
)
from screenpick.sources.stored import StoredTable, UserTable
from screenpick.sources.tables import RATING_SCHEMA, load
from tests.support import assert_tables_equal, rows, run_sql, stopped_at


def make_numbers_df(spark, *values):
    return spark.range(1).select(explode(lit(list(values))).alias("n"))


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "n int")
    table.replace(make_numbers_df(spark, 1, 2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(8).selectExpr(
                "int(if(id = 7, raise_error('stopped by the test'), id)) AS n"
            )
        )
    assert rows(table.read()) == [(1,), (2,)]
    table.replace(make_numbers_df(spark, 3))
    assert rows(table.read()) == [(3,)]


def test_versions_are_written_once_and_survive_compaction(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), "n int", lambda df: df.distinct(), compact_after=2
    )
    for version in (1, 2, 2, 3, 5):
        table.add(make_numbers_df(spark, 0, version), version)
    assert table.versions() == [1, 2, 3, 5]
    assert len(list(tmp_path.glob("*-whole-*"))) == 1
    assert rows(table.read()) == [(0,), (1,), (2,), (3,), (5,)]
    assert rows(table.read(2)) == [(0,), (1,), (2,)]
    assert rows(table.added(3)) == [(0,), (3,)]
    with pytest.raises(ValueError, match="cannot take version 4"):
        table.add(make_numbers_df(spark, 4), 4)


def test_version_committed_by_two_attempts_is_read_once(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "n int")
    table.add(make_numbers_df(spark, 1))
    [version_dir] = tmp_path.iterdir()
    shutil.copytree(version_dir, f"{version_dir}0")
    assert rows(table.read()) == [(1,)]


@pytest.mark.parametrize("compact_after", [2, None])
def test_replace_users_overwrites_or_deletes_all_rows_for_each_user(
    spark, tmp_path, compact_after
):
    table = UserTable(
        spark, str(tmp_path), "user_id bigint, n int", compact_after=compact_after
    )
    users = spark.range(3, numPartitions=1).toDF("user_id")
    table.replace(users.withColumn("n", explode(lit([1, 2]))))
    table.replace_users(
        users.where("user_id > 0"), users.where("user_id > 0").withColumn("n", lit(3))
    )
    table.replace_users(users.where("user_id = 2"), table.read().limit(0))
    assert rows(table.read()) == [(0, 1), (0, 2), (1, 3)]


def test_scratch_data_uses_checkpoint_dir_and_cleanup_is_scoped(spark):
    with short_lived_scratch(spark):
        scoped_file = Path(
            materialize(make_numbers_df(spark, 1)).inputFiles()[0].removeprefix("file:")
        ).resolve()
        assert scoped_file.exists()
    unscoped_file = Path(
        materialize(make_numbers_df(spark, 1)).inputFiles()[0].removeprefix("file:")
    ).resolve()
    assert not scoped_file.exists()
    assert unscoped_file.exists() and unscoped_file.is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.save(make_numbers_df(spark, 1))
    first_file = Path(first_df.inputFiles()[0].removeprefix("file:"))
    assert (
        rows(checkpointer.save(first_df.selectExpr("n + 1 AS n"))) == [(2,)]
        and not first_file.exists()
    )


def count_scanned_rows(df):
    """Return the total number of rows output by the Parquet scans in a DataFrame's executed plan."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "parquet" in scan.nodeName()
    )


def test_reading_by_user_scans_small_fraction_of_large_table(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.screenpick.bucket_rows", 1_000_000)
    table = StoredTable(session, str(tmp_path), "user_id bigint, n int", by_user=True)
    table.replace(
        session.range(10_000_000).selectExpr(
            "xxhash64(id div 10) AS user_id", "int(id % 10) AS n"
        )
    )
    table.add(session.sql("SELECT xxhash64(0L) AS user_id, 10 AS n"))
    session.conf.set("spark.sql.adaptive.enabled", "false")
    batch_df = table.read(
        only=session.range(0, 1_000_000, 1_000).selectExpr("xxhash64(id) AS user_id")
    )
    assert Counter(n for _, n in rows(batch_df)) == {
        **dict.fromkeys(range(10), 1_000),
        10: 1,
    }
    assert count_scanned_rows(batch_df) < 0.06 * 10_000_000
    single_user_df = table.read(only=session.sql("SELECT xxhash64(7L) AS user_id"))
    assert len(single_user_df.inputFiles()) == 2 and len(table.read().inputFiles()) > 7


def test_compaction_rewrites_splits_and_empties_only_changed_buckets(tiled, tmp_path):
    def make_user_rows(users, n):
        return users.withColumn("n", lit(n))

    table, expected = UserTable(
        tiled, str(tmp_path), "user_id bigint, n int"
    ), dict.fromkeys(range(1_000), 0)
    table.replace(make_user_rows(tiled.range(1_000).toDF("user_id"), 0))
    initial_files = set(table.read().inputFiles())
    for n, (low, high) in enumerate([(990, 1_500), (0, 300), (1_400, 1_410)], 1):
        users = tiled.range(low, high).toDF("user_id")
        table.replace_users(users, make_user_rows(users, n).where("n != 2"))
        table.compact()
        table.forget_before(n)
        expected |= dict.fromkeys(range(low, high), n)
    reloaded_df = UserTable(tiled, str(tmp_path), "user_id bigint, n int").read()
    assert rows(reloaded_df) == [row for row in expected.items() if row[1] != 2]
    assert len(initial_files & set(reloaded_df.inputFiles())) >= len(initial_files) / 3
    assert (
        reloaded_df.groupBy("_metadata.file_path")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 300
    )
    assert len(list(tmp_path.rglob("*.parquet"))) == len(reloaded_df.inputFiles())


def test_table_expires_only_superseded_versions_written_by_same_instance(
    spark, tmp_path
):
    StoredTable(spark, str(tmp_path), "n int").replace(make_numbers_df(spark, 0))
    table = StoredTable(spark, str(tmp_path), "n int")
    for version, write in enumerate(
        [table.add, table.replace, table.add, table.replace], 1
    ):
        write(make_numbers_df(spark, version))
    table.forget_before(3)
    assert table.versions() == [0, 2, 3, 4] and rows(table.read(3)) == [(2,), (3,)]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "step")


def test_saving_ratings_again_overwrites_table(spark, odd_dir, tmp_path):
    save_current_ratings(load(spark, odd_dir, "rating_updates"), str(tmp_path))
    saved = save_current_ratings(load(spark, odd_dir, "ratings"), str(tmp_path))
    assert_tables_equal(saved.toArrow(), run_sql(upkeep_sql.CURRENT_RATINGS, odd_dir))
    assert RatingStore(spark, str(tmp_path)).rejected.read().count() == 8


def test_rating_merge_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    save_current_ratings(load(spark, odd_dir, "ratings"), str(tmp_path))
    store = RatingStore(spark, str(tmp_path))
    updates = load(spark, odd_dir, "rating_updates")
    with stopped_at("current"):
        store.merge(updates)
    for batch_filter in ("delivery > 4", "delivery < 7", "delivery > 4"):
        store.merge(updates.where(batch_filter))
    assert_tables_equal(
        store.changes_since(0).toArrow(), run_sql(upkeep_sql.MERGED_RATINGS, odd_dir)
    )
    assert store.rejected.read().where("user_id = 2").count() == 1


def test_quarantine_keeps_duplicate_rows_and_ignores_replayed_batches(spark, tmp_path):
    def make_invalid_df(n_rows, user):
        return spark.createDataFrame([(user, 1, 9.0, None)] * n_rows, RATING_SCHEMA)

    store = RatingStore(spark, str(tmp_path))
    for batch_df in (
        make_invalid_df(3, user=1),
        make_invalid_df(1, user=2),
        make_invalid_df(3, user=1),
    ):
        store.merge(batch_df)
    assert rows(store.rejected.read().groupBy("user_id").count()) == [(1, 3), (2, 1)]


def build_and_update_stores(root, ratings, tags, movies, updates, movie_lines):
    """Build all four stores and apply one round of incremental updates to create multiple versions."""
    erasure.save_stores(ratings, tags, movies, root)
    spark = ratings.sparkSession
    run_concurrently(
        spark,
        lambda: RatingStore(spark, f"{root}/ratings").merge(updates),
        lambda: ProfileStore(spark, f"{root}/profiles").refresh(updates, movie_lines),
        lambda: CooccurrenceStore(spark, f"{root}/cooccurrence").refresh(updates),
    )


def read_all_tables(spark, root):
    stores = {
        "ratings": RatingStore,
        "profiles": ProfileStore,
        "cooccurrence": CooccurrenceStore,
    }
    stores["tags"] = erasure.TagStore
    attrs = (
        attr
        for name, store_cls in stores.items()
        for attr in vars(store_cls(spark, f"{root}/{name}")).values()
    )
    return run_concurrently(
        spark,
        *(table.read().toArrow for table in attrs if isinstance(table, StoredTable)),
    )


def test_overlapping_erasures_fully_remove_target_users_and_preserve_others(
    spark, odd_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.screenpick.bucket_rows", 100)
    names = "ratings", "movie_tags", "movies", "rating_updates", "movie_lines"
    inputs = [load(session, odd_dir, name) for name in names]
    users = load(session, odd_dir, "target_users")
    retained_inputs = [
        df.join(users, "user_id", "left_anti") if "user_id" in df.columns else df
        for df in inputs
    ]
    run_concurrently(
        session,
        lambda: build_and_update_stores(f"{tmp_path}/0", *inputs),
        lambda: build_and_update_stores(f"{tmp_path}/expected", *retained_inputs),
    )
    erasure.erase_users(f"{tmp_path}/0", users.where("user_id < 9"), f"{tmp_path}/1")
    erasure.erase_users(f"{tmp_path}/1", users, f"{tmp_path}/2")
    for tables in zip(
        read_all_tables(session, f"{tmp_path}/2"),
        read_all_tables(session, f"{tmp_path}/expected"),
        strict=True,
    ):
        assert_tables_equal(*tables)

    def read_user_ids(store_dir):
        contents = (
            pq.ParquetFile(file).read().to_pydict()
            for file in (tmp_path / store_dir).rglob("*.parquet")
        )
        return {user for columns in contents for user in columns.get("user_id", [])}

    erased_ids = {user for (user,) in rows(users)}
    assert (
        erased_ids & read_user_ids("0")
        and read_user_ids("2") == read_user_ids("0") - erased_ids
    )
    assert not [
        path for user in erased_ids for path in (tmp_path / "2").rglob(f"*={user}")
    ]


def test_single_store_can_be_erased_and_refreshed_after_interruption(
    spark, odd_dir, tmp_path
):
    ratings, updates, users = (
        load(spark, odd_dir, name)
        for name in ("ratings", "rating_updates", "target_users")
    )
    store, clean, expected = (
        CooccurrenceStore(spark, f"{tmp_path}/{name}")
        for name in ("old", "clean", "expected")
    )
    store.refresh(ratings)
    with stopped_at("counts"):
        store.refresh(updates)
    erasure.erase_users(f"{tmp_path}/old", users, f"{tmp_path}/clean")
    clean.refresh(ratings.limit(0))
    expected.refresh(
        ratings.union(updates.drop("delivery")).join(users, "user_id", "left_anti")
    )
    assert rows(clean.table()) == rows(expected.table())


def test_erasure_rejects_directory_with_unknown_store(spark, tmp_path):
    (tmp_path / "old" / "lists").mkdir(parents=True)
    with pytest.raises(erasure.UnknownStoreError):
        erasure.erase_users(
            f"{tmp_path}/old", spark.range(1).toDF("user_id"), f"{tmp_path}/clean"
        )


def test_catalogue_merge_is_idempotent(spark, odd_dir, tmp_path):
    store = CatalogueStore(spark, str(tmp_path))
    lines = load(spark, odd_dir, "movie_lines")
    store.movies.replace(load(spark, odd_dir, "movies"))
    first_df = store.merge(lines)
    second_df = store.merge(lines)
    assert rows(first_df.drop("outcome")) == rows(second_df.drop("outcome"))
    assert rows(second_df.select("outcome").distinct()) == [("absent",), ("same",)]
    assert store.rejected.read().count() == 4


def test_interrupted_cooccurrence_refresh_recovers_with_different_batch(
    spark, odd_dir, tmp_path
):
    store = CooccurrenceStore(spark, str(tmp_path))
    updates = load(spark, odd_dir, "rating_updates")
    base_version = store.refresh(load(spark, odd_dir, "ratings"))
    with stopped_at("counts"):
        store.refresh(updates.where("delivery < 5"))
    store.refresh(updates.where("delivery > 3"))
    store.refresh(updates)
    assert_tables_equal(
        store.changes_since(base_version).toArrow(),
        run_sql(upkeep_sql.CHANGED_COUNTS, odd_dir),
    )


def test_interrupted_profile_refresh_can_be_retried(spark, odd_dir, tmp_path):
    store = ProfileStore(spark, str(tmp_path))
    updates = load(spark, odd_dir, "rating_updates"), load(
        spark, odd_dir, "movie_lines"
    )
    store.build(load(spark, odd_dir, "ratings"), load(spark, odd_dir, "movies"))
    for table in ("profiles", "ratings"):
        with stopped_at(table):
            store.refresh(*updates)
    store.refresh(*updates)
    profiles = (
        store.profiles.read()
        .drop("n_movies")
        .withColumn("affinity", F.round("affinity", 6))
    )
    assert_tables_equal(
        profiles.toArrow(), run_sql(upkeep_sql.REFRESHED_PROFILES, odd_dir)
    )


def test_interrupted_publish_preserves_previous_lists(spark, odd_dir, tmp_path):
    path = str(tmp_path / "lists")
    tables = [
        load(spark, odd_dir, name) for name in ("ratings", "movies", "movie_links")
    ]
    scores = spark.range(2, 5).selectExpr(
        "777L AS user_id", "id AS movie_id", "double(id) AS score"
    )
    publishing.publish_user_lists(scores, *tables, path)
    with stopped_at("lists"):
        publishing.publish_user_lists(scores.limit(1), *tables, path)
    published = publishing.get_user_lists_table(spark, path).read()
    assert rows(published.select("user_id", "movies.archive_code")) == [
        (777, ["0000004", "0000003", None])
    ]
