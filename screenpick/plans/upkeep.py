"""Recurring store maintenance jobs. Input ratings are Parquet tables, such as those written by ingestion."""

from pyspark.sql import DataFrame, SparkSession

from screenpick.operators.ratings import RatingSet
from screenpick.plans.cooccurrence_store import CooccurrenceStore
from screenpick.plans.rating_store import RatingStore
from screenpick.plans.serving import ServingModel
from screenpick.settings import DEFAULT_TOP_K
from screenpick.sources.files import new_output
from screenpick.sources.scratch import save_table
from screenpick.sources.tables import RATING_SCHEMA
from screenpick.sources.text import write_scores


def _read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RATING_SCHEMA).parquet(path)


def _require_populated_store(spark: SparkSession, model: str) -> CooccurrenceStore:
    store = CooccurrenceStore(spark, model)
    if not store.counts.versions():
        raise FileNotFoundError(f"there is no saved model in {model}")
    return store


def merge_ratings(spark: SparkSession, ratings_table: str, store: str) -> None:
    """Upsert a batch into the stored current ratings. The merge is idempotent."""
    RatingStore(spark, store).merge(_read_log(spark, ratings_table))


def refresh_model(spark: SparkSession, ratings_table: str, model: str) -> None:
    """Build or incrementally update a co-occurrence model. Previously processed ratings have no effect."""
    CooccurrenceStore(spark, model).refresh(_read_log(spark, ratings_table))


def publish_model(spark: SparkSession, model: str, output: str) -> None:
    """Pack and index a saved model for reuse across ``recommend`` runs."""
    ServingModel.publish(_require_populated_store(spark, model).matrix(), output)


def serve_from_model(
    spark: SparkSession,
    model: str,
    ratings_table: str,
    output: str,
    k: int = DEFAULT_TOP_K,
) -> None:
    """Write ``lists`` and ``scores`` for the users in a ratings table, using a saved or published model."""
    recommender = (
        ServingModel.load(spark, model)
        if ServingModel.is_in(spark, model)
        else _require_populated_store(spark, model)
    )
    with new_output(spark, output) as staging_dir:
        recommendations = save_table(
            recommender.recommend(
                RatingSet.current(_read_log(spark, ratings_table)), k
            ),
            f"{staging_dir}/lists",
        )
        write_scores(
            recommendations.orderBy("user_id", "rank"), f"{staging_dir}/scores"
        )
