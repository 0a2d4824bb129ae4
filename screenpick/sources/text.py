"""Readers and writers for rating, catalogue and score text files.

Lines end with LF or CRLF. Any other carriage return is treated as
part of the line. A byte order mark is stripped at the start of a file and preserved elsewhere.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, max_by, struct

from screenpick.sources.lines import (
    select_valid_rows,
    parse_movie_lines,
    parse_rating_lines,
    extract_valid_scores,
)
from screenpick.sources.tables import with_genre_lists

_TEXT_READ_OPTIONS = {"recursiveFileLookup": True, "lineSep": "\n"}

_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def _select_file_lines(
    raw_lines: DataFrame, file_name: Column | None, *extra_columns: Column
) -> DataFrame:
    name_column = col("_metadata.file_name") if file_name is None else file_name
    line_column = expr(
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
    )
    return raw_lines.select(
        name_column.alias("file_name"), line_column.alias("line"), *extra_columns
    )


def read_lines(
    spark: SparkSession, path: str, file_name: Column | None = None
) -> DataFrame:
    """Read ``(file_name, line)`` from a UTF-8 file, or from all files under a folder."""
    return _select_file_lines(spark.read.text(path, **_TEXT_READ_OPTIONS), file_name)


def stream_lines(
    spark: SparkSession, folder: str, file_name: Column | None = None, **options: str
) -> DataFrame:
    """Like :func:`read_lines`, but stream files as they arrive in a folder."""
    return _select_file_lines(
        spark.readStream.options(**options).text(folder, **_TEXT_READ_OPTIONS),
        file_name,
    )


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_lines`, but add a ``position`` sort key that orders by file, then by line within the file."""
    position = expr(
        "struct(_metadata.file_path AS file, _metadata.file_block_start AS split, monotonically_increasing_id() AS n)"
    )
    return _select_file_lines(
        spark.read.text(path, **_TEXT_READ_OPTIONS), None, position.alias("position")
    )


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(user_id, movie_id, rating, ts)`` from rating files, dropping malformed lines."""
    return select_valid_rows(
        parse_rating_lines(read_lines(spark, path)),
        "user_id",
        "movie_id",
        "rating",
        "ts",
    )


def get_latest_movie_records(
    parsed: DataFrame, order_column: str = "position"
) -> DataFrame:
    """Return ``(movie_id, title, genres)`` from the last valid catalogue line for each movie."""
    valid_movies = select_valid_rows(
        parsed, "movie_id", "title", "genres", order_column
    )
    latest_movies = valid_movies.groupBy("movie_id").agg(
        max_by(struct("title", "genres"), order_column).alias("last")
    )
    return latest_movies.select("movie_id", "last.*")


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue file, deduplicated by movie, with ``genres`` as an array."""
    return with_genre_lists(
        get_latest_movie_records(parse_movie_lines(read_ordered_lines(spark, path)))
    )


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(user_id, movie_id, score)`` from either recommender's files, dropping malformed lines."""
    return extract_valid_scores(read_lines(spark, path))


def write_scores(
    scores: DataFrame,
    path: str,
    max_records_per_file: int = 0,
    *,
    compress: bool = False
) -> None:
    """Write ``user<TAB>movie,score`` lines, limiting each file to ``max_records_per_file`` (0 for no limit).

    Reading the files in name order preserves the DataFrame's row order. ``compress`` enables gzip compression.
    """
    lines = scores.selectExpr(r"concat(user_id, '\t', movie_id, ',', score)")
    lines.write.option("maxRecordsPerFile", max_records_per_file).options(
        **_GZIP_OPTIONS if compress else {}
    ).text(path)


def write_hybrid_scores(
    scores: DataFrame, path: str, *, compress: bool = False
) -> None:
    """Write ``user:movie<TAB>score`` lines. ``compress`` enables gzip compression."""
    lines = scores.selectExpr(r"concat(user_id, ':', movie_id, '\t', score)")
    lines.write.options(**_GZIP_OPTIONS if compress else {}).text(path)


def read_hybrid_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_hybrid_scores`, failing on any malformed line."""
    return spark.read.csv(
        path, "pair string, score string", sep="\t", mode="FAILFAST"
    ).selectExpr(
        "bigint(split_part(pair, ':', 1)) AS user_id",
        "bigint(split_part(pair, ':', 2)) AS movie_id",
        "double(score) AS score",
    )
