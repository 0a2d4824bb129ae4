"""Publishing of serving tables. Each new version replaces the previous one only once it is fully written."""

from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, lit, sort_array, struct

from screenpick.operators.hybrid import recommend_hybrid
from screenpick.operators.ranking import exclude_seen, rank_recommendations
from screenpick.operators.ratings import RatingSet, rated_pairs
from screenpick.operators.scope import restrict_scope
from screenpick.settings import DEFAULT_SETTINGS, DEFAULT_TOP_K, Settings
from screenpick.sources.files import new_output
from screenpick.sources.scratch import save_table
from screenpick.sources.stored import StoredTable
from screenpick.sources.tables import load, load_movies
from screenpick.sources.text import write_scores

_ENTRY_SCHEMA = "rank int, movie_id bigint, score double, title string, archive_code string, outlet_id bigint"
_TRIAL_SCHEMA = """like_threshold double, frozen_weights boolean, offset double, blend string,
            n_users bigint, hits bigint, hit_rate double, recall double, rank int"""


def get_user_lists_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the serving table, which has one row per user with recommendations in rank order."""
    return StoredTable(
        spark, path, f"user_id bigint, movies array<struct<{_ENTRY_SCHEMA}>>"
    )


def publish_user_lists(
    scores: DataFrame,
    rating_log: DataFrame,
    movies: DataFrame,
    links: DataFrame,
    path: str,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Publish and return each user's top ``k`` unrated catalogue movies, with titles and external ids."""
    unseen = exclude_seen(
        restrict_scope(scores, movies=movies), rated_pairs(rating_log)
    )
    entries = (
        rank_recommendations(unseen, k)
        .join(movies, "movie_id")
        .join(links, "movie_id", "left")
    )
    entry = struct("rank", "movie_id", "score", "title", "archive_code", "outlet_id")
    table = get_user_lists_table(scores.sparkSession, path)
    table.replace(
        entries.groupBy("user_id").agg(sort_array(collect_list(entry)).alias("movies"))
    )
    return table.read()


def publish_tuning(trials: DataFrame, path: str) -> DataFrame:
    """Publish the ranked trials of a hyperparameter search and return the published rows."""
    table = StoredTable(trials.sparkSession, path, _TRIAL_SCHEMA)
    table.replace(trials)
    return table.read()


def load_published_settings(spark: SparkSession, path: str) -> Settings:
    """Load the best settings from the latest published hyperparameter search, or the defaults if there is none."""
    best_trial = (
        StoredTable(spark, path, _TRIAL_SCHEMA).read().where("rank = 1").first()
    )
    return (
        Settings(*(best_trial[field.name] for field in fields(Settings)))
        if best_trial
        else DEFAULT_SETTINGS
    )


def run_tuned_hybrid(
    spark: SparkSession, data_dir: str, tuning: str, output: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Write hybrid recommendations for every user, using the published settings and all ratings in ``data_dir``.

    Text output goes to ``<output>/scores``. Returns ``<output>/lists``, which records the settings in every row.
    """
    settings = load_published_settings(spark, tuning)
    settings_cols = {
        "like_threshold": lit(settings.like_threshold),
        "genre_weights": lit("frozen" if settings.frozen_weights else "computed"),
        "blend": lit(settings.blend),
        "content_offset": lit(round(settings.offset)),
    }
    with new_output(spark, output) as staging_dir:
        ratings = RatingSet.current(load(spark, data_dir, "ratings"))
        recommendations = recommend_hybrid(
            load_movies(spark, data_dir), ratings, k, settings
        ).withColumns(settings_cols)
        write_scores(
            save_table(recommendations, f"{staging_dir}/lists").orderBy(
                "user_id", "rank"
            ),
            f"{staging_dir}/scores",
        )
    return spark.read.parquet(f"{output}/lists")
