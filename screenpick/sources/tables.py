"""Schemas and loaders for the input tables, each stored in the data folder as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from screenpick.functions.genres import genre_tokens

RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts timestamp"
MOVIE_SCHEMA = "movie_id bigint, title string, genres string"
_LINE_SCHEMA = "file_name string, line string"

SCHEMAS = {
    "ratings": RATING_SCHEMA,
    "rating_updates": f"{RATING_SCHEMA}, delivery int",
    "rating_lines": _LINE_SCHEMA,
    "content_score_lines": _LINE_SCHEMA,
    "collab_score_lines": _LINE_SCHEMA,
    "movies": MOVIE_SCHEMA,
    "movie_lines": "line_no bigint, line string",
    "movie_tags": "user_id bigint, movie_id bigint, tag string, ts timestamp",
    "movie_links": "movie_id bigint, archive_code string, outlet_id bigint",
    "target_users": "user_id bigint",
    "offered_movies": "movie_id bigint",
}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load an input table without transforming it."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def with_genre_lists(movies: DataFrame) -> DataFrame:
    """Convert pipe-separated ``genres`` to the array column that the operators expect."""
    return movies.withColumn("genres", genre_tokens("genres"))


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movie catalogue with ``genres`` as an array."""
    return with_genre_lists(load(spark, data_dir, "movies"))
