"""Erasure of user accounts from all stored and derived data.

The input is the folder of a rating, profile, co-occurrence or tag store, as left by incremental updates, or a folder
of several such stores. The output stores have no version history and support further updates. They are written
atomically and the source is never modified, so a rerun or restart cannot subtract a user's data twice.
The library never deletes an input folder: its owner must remove the source afterwards.
"""

from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from screenpick.plans.cooccurrence_store import CooccurrenceStore
from screenpick.plans.profile_store import ProfileStore
from screenpick.plans.rating_store import RatingStore, save_current_ratings
from screenpick.session import run_concurrently
from screenpick.sources import files
from screenpick.sources.scratch import materialize, short_lived_scratch
from screenpick.sources.stored import StoredTable
from screenpick.sources.tables import SCHEMAS


class UnknownStoreError(ValueError):
    """Raised when a folder contains an unrecognized store, so that erasure never silently skips data."""


class TagStore:
    """Stores all raw user-applied movie tags in ``<folder>/tagged``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.tagged = StoredTable(
            spark, f"{folder}/tagged", SCHEMAS["movie_tags"], by_user=True
        )

    def copy_without(self, users: DataFrame, target: "TagStore") -> None:
        self.tagged.copy_without(users, target.tagged)


Store = RatingStore | ProfileStore | CooccurrenceStore | TagStore

# Maps the table names in a folder to its store type.
_STORE_TYPES_BY_TABLES = {
    frozenset({"current", "rejected"}): RatingStore,
    frozenset({"ratings", "movies", "profiles"}): ProfileStore,
    frozenset({"pairs", "counts"}): CooccurrenceStore,
    frozenset({"tagged"}): TagStore,
}


def save_stores(
    rating_log: DataFrame, tags: DataFrame, movies: DataFrame, output: str
) -> None:
    """Write all four stores from a raw rating log, all tags, and a catalogue with unparsed genre strings."""
    spark = rating_log.sparkSession
    with files.new_output(spark, output) as staging_dir:
        run_concurrently(
            spark,
            lambda: save_current_ratings(rating_log, f"{staging_dir}/ratings"),
            lambda: ProfileStore(spark, f"{staging_dir}/profiles").build(
                rating_log, movies
            ),
            lambda: CooccurrenceStore(spark, f"{staging_dir}/cooccurrence").refresh(
                rating_log
            ),
            lambda: TagStore(spark, f"{staging_dir}/tags").tagged.replace(tags),
        )


def erase_users(folder: str, users: DataFrame, output: str) -> DataFrame:
    """Copy a folder's stores without any data from ``users`` and return a before/after report of each main table.

    Co-occurrences are recomputed only for the erased users. Duplicate and unknown ids are ignored. The report
    is also saved under ``_erasure`` in the output.
    """
    spark = users.sparkSession
    stores = list(_find_stores(spark, folder))
    if not stores:
        raise FileNotFoundError(f"there is no store in {folder}")
    with files.new_output(spark, output) as staging_dir, short_lived_scratch(spark):
        user_ids = materialize(users.select("user_id").distinct())

        def erase_from_store(subpath: str, store_type: type[Store]) -> DataFrame:
            source = store_type(spark, folder + subpath)
            target = store_type(spark, staging_dir + subpath)
            source.copy_without(user_ids, target)
            return _summarize_erasure(source, target)

        reports = run_concurrently(
            spark, *(partial(erase_from_store, *store) for store in stores)
        )
        reduce(DataFrame.union, reports).write.parquet(f"{staging_dir}/_erasure/report")
    return spark.read.parquet(f"{output}/_erasure/report")


def run_erasure(spark: SparkSession, store: str, users_table: str, output: str) -> None:
    """Copy a store, or a folder of stores, excluding the users in a Parquet table's ``user_id`` column."""
    erase_users(store, spark.read.parquet(users_table), output)


def _find_stores(
    spark: SparkSession, folder: str, subpath: str = ""
) -> Iterator[tuple[str, type[Store]]]:
    names = frozenset(
        name
        for name in files.list_names(spark, folder + subpath)
        if not name.startswith(("_", "."))
    )
    if names in _STORE_TYPES_BY_TABLES:
        yield subpath, _STORE_TYPES_BY_TABLES[names]
    elif subpath:
        raise UnknownStoreError(
            f"{folder}{subpath} is no store that accounts can be erased from"
        )
    else:
        for name in sorted(names):
            yield from _find_stores(spark, folder, f"/{name}")


def _get_main_table(store: Store) -> tuple[str, DataFrame, str]:
    """Return a store's report name, its main table, and the SQL expression to sum for its total."""
    match store:
        case RatingStore():
            return "ratings", store.current.read(), "coalesce(n_rows, 1)"
        case ProfileStore():
            return "profiles", store.profiles.read(), "n_movies"
        case CooccurrenceStore():
            return "cooccurrence", store.table(), "n_users"
    return "tags", store.tagged.read(), "1"


def _summarize_erasure(source: Store, target: Store) -> DataFrame:
    (name, before_df, total_expr), (_, after_df, _) = _get_main_table(
        source
    ), _get_main_table(target)
    # Only co-occurrence counts aggregate across users. Other rows belong to one user and are unchanged or deleted.
    n_changed = (
        after_df.subtract(before_df).count()
        if isinstance(source, CooccurrenceStore)
        else 0
    )
    return after_df.selectExpr(
        f"'{name}' AS table_name",
        f"{before_df.count()}L AS n_before",
        "count(*) AS n_after",
        f"{n_changed}L AS n_changed",
        f"coalesce(sum({total_expr}), 0) AS total_after",
    )
