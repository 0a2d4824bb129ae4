"""Ingestion of text files into typed tables. Each job quarantines malformed lines in ``<output>/rejected``."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from screenpick.session import run_concurrently
from screenpick.sources.files import new_output
from screenpick.sources.lines import (
    select_valid_rows,
    parse_movie_lines,
    parse_rating_lines,
    parse_score_lines,
    rejected,
)
from screenpick.sources.scratch import save_table
from screenpick.sources.tables import with_genre_lists
from screenpick.sources.text import read_lines

_log = logging.getLogger(__name__)


class MalformedInputError(ValueError):
    """Raised in strict mode when the input contains a malformed line."""


def quarantine(rejected_df: DataFrame, folder: str, *, strict: bool = False) -> int:
    """Write malformed lines to ``<folder>/rejected`` and return their count. If ``strict``, raise if there are any."""
    quarantined_df = save_table(rejected_df, f"{folder}/rejected")
    n_rejected = quarantined_df.count()
    if n_rejected and strict:
        raise MalformedInputError(
            f"{n_rejected} malformed lines, such as {quarantined_df.first().asDict()}"
        )
    _log.info("set %d malformed lines aside", n_rejected)
    return n_rejected


def _ingest(
    spark: SparkSession,
    valid_df: DataFrame,
    rejected_df: DataFrame,
    output: str,
    table: str,
    strict: bool,
) -> int:
    with new_output(spark, output) as staging_dir:
        n_rejected, _ = run_concurrently(
            spark,
            lambda: quarantine(rejected_df, staging_dir, strict=strict),
            lambda: valid_df.write.parquet(f"{staging_dir}/{table}"),
        )
    return n_rejected


def ingest_ratings(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    strict: bool = False,
    file_name: Column | None = None,
) -> int:
    """Ingest rating CSV files into ``<output>/ratings`` and return the number of rejected lines."""
    parsed = parse_rating_lines(read_lines(spark, source, file_name))
    ratings = select_valid_rows(
        parsed, "file_name", "user_id", "movie_id", "rating", "ts"
    )
    return _ingest(spark, ratings, rejected(parsed), output, "ratings", strict)


def ingest_movies(
    spark: SparkSession, source: str, output: str, *, strict: bool = False
) -> int:
    """Ingest a catalogue CSV file into ``<output>/movies`` and return the number of rejected lines."""
    parsed = parse_movie_lines(read_lines(spark, source))
    movies = with_genre_lists(select_valid_rows(parsed, "movie_id", "title", "genres"))
    return _ingest(spark, movies, rejected(parsed), output, "movies", strict)


def ingest_scores(
    spark: SparkSession,
    content: str,
    collaborative: str,
    output: str,
    *,
    strict: bool = False,
) -> int:
    """Ingest both recommenders' score files into ``<output>/scores`` and return the number of rejected lines."""
    content_lines = read_lines(spark, content).withColumn("recommender", lit("content"))
    collab_lines = read_lines(spark, collaborative).withColumn(
        "recommender", lit("collaborative")
    )
    parsed = parse_score_lines(content_lines.union(collab_lines))
    scores = select_valid_rows(parsed, "recommender", "user_id", "movie_id", "score")
    return _ingest(
        spark,
        scores,
        rejected(parsed, "recommender", "file_name"),
        output,
        "scores",
        strict,
    )
