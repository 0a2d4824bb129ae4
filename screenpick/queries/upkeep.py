"""Table maintenance queries: initial loads and incremental upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from screenpick.functions.numbers import round_half_up
from screenpick.plans import erasure, rating_store
from screenpick.plans.catalogue_store import CatalogueStore
from screenpick.plans.cooccurrence_store import CooccurrenceStore
from screenpick.plans.profile_store import ProfileStore
from screenpick.settings import SCORE_DECIMALS
from screenpick.sources.files import temporary_folder
from screenpick.sources.scratch import scratch_path
from screenpick.sources.tables import load


def save_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the latest valid rating per user and movie, and return the saved table."""
    return rating_store.save_current_ratings(
        load(spark, data_dir, "ratings"), scratch_path(spark, "ratings")
    )


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the current ratings, upsert the updates in two batches in arrival order, and report the changes."""
    store_path = scratch_path(spark, "ratings")
    updates = load(spark, data_dir, "rating_updates")
    rating_store.save_current_ratings(load(spark, data_dir, "ratings"), store_path)
    store = rating_store.RatingStore(spark, store_path)
    in_first_batch = col("delivery") <= updates.selectExpr("avg(delivery)").first()[0]
    for batch_filter in (in_first_batch, ~in_first_batch):
        store.merge(updates.where(batch_filter))
    store.current.compact()
    return store.changes_since(0)


def upsert_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the catalogue, upsert its new version, and report the changes."""
    store = CatalogueStore(spark, scratch_path(spark, "catalogue"))
    store.movies.replace(load(spark, data_dir, "movies"))
    return store.merge(load(spark, data_dir, "movie_lines"))


def refresh_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the co-occurrence counts, apply the rating updates incrementally, and return the counts that changed."""
    store = CooccurrenceStore(spark, scratch_path(spark, "model"))
    base_version = store.refresh(load(spark, data_dir, "ratings"))
    store.refresh(load(spark, data_dir, "rating_updates"))
    return store.changes_since(base_version)


def refresh_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the genre profiles, apply the rating and catalogue updates, and return all profiles."""
    store = ProfileStore(spark, scratch_path(spark, "profiles"))
    store.build(load(spark, data_dir, "ratings"), load(spark, data_dir, "movies"))
    store.refresh(
        load(spark, data_dir, "rating_updates"), load(spark, data_dir, "movie_lines")
    )
    return store.profiles.read().select(
        "user_id", "genre", round_half_up("affinity", SCORE_DECIMALS).alias("affinity")
    )


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save ratings, tags, profiles and co-occurrence, delete the target users' data, and report changes per table."""
    ratings, tags, users = (
        load(spark, data_dir, name)
        for name in ("ratings", "movie_tags", "target_users")
    )
    with temporary_folder(spark, scratch_path(spark, "before")) as store_dir:
        erasure.save_stores(ratings, tags, load(spark, data_dir, "movies"), store_dir)
        return erasure.erase_users(store_dir, users, scratch_path(spark, "after"))
