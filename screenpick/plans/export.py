"""Export of ratings, tags, the catalogue and links as four mutually consistent CSV files."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, replace, when

from screenpick.operators.joins import hint_shuffle_join
from screenpick.operators.numbering import with_row_number
from screenpick.operators.ratings import current_ratings
from screenpick.session import run_concurrently
from screenpick.sources.files import new_output
from screenpick.sources.lines import MOVIE_HEADER, RATING_HEADER
from screenpick.sources.scratch import materialize
from screenpick.sources.tables import load

TAG_HEADER = "userId,movieId,tag,timestamp"
LINK_HEADER = "movieId,archiveCode,outletId"

_EPOCH_SECONDS_EXPR = "unix_seconds(ts) AS seconds"


def export_dataset(
    spark: SparkSession, data_dir: str, output: str, min_ratings: int = 20
) -> DataFrame:
    """Export active users' data as ``ratings.csv``, ``tags.csv``, ``movies.csv`` and ``links.csv``.

    Users with at least ``min_ratings`` current ratings are renumbered from 1 in id order. Their ratings and distinct
    non-empty tags are written, along with the catalogue and link rows of the referenced movies. Each file is a folder
    of UTF-8 part files in name order, with a single header. Returns ``(file_name, line_no, line)`` for all records.
    """
    latest_ratings = materialize(current_ratings(load(spark, data_dir, "ratings")))
    active_users = (
        latest_ratings.groupBy("user_id")
        .count()
        .where(col("count") >= min_ratings)
        .select("user_id")
    )
    id_map = hint_shuffle_join(with_row_number(active_users, ["user_id"], "number"))
    ratings = materialize(
        latest_ratings.join(id_map, "user_id").selectExpr(
            "number", "movie_id", "rating", _EPOCH_SECONDS_EXPR
        )
    )
    tags = materialize(
        load(spark, data_dir, "movie_tags").where("tag != ''").distinct()
    )
    tags = materialize(
        tags.join(id_map, "user_id").selectExpr(
            "number", "movie_id", "tag", _EPOCH_SECONDS_EXPR
        )
    )
    movie_ids = materialize(
        ratings.select("movie_id").union(tags.select("movie_id")).distinct()
    )
    exports = {
        "ratings.csv": (RATING_HEADER, ratings),
        "tags.csv": (TAG_HEADER, tags),
        "movies.csv": (
            MOVIE_HEADER,
            load(spark, data_dir, "movies").join(movie_ids, "movie_id", "left_semi"),
        ),
        "links.csv": (
            LINK_HEADER,
            load(spark, data_dir, "movie_links").join(
                movie_ids, "movie_id", "left_semi"
            ),
        ),
    }
    with new_output(spark, output) as staging_dir:
        results = run_concurrently(
            spark,
            *(
                partial(_write_file, staging_dir, name, *spec)
                for name, spec in exports.items()
            ),
        )
    return reduce(DataFrame.union, results)


def _quote_csv_field(name: str) -> Column:
    value = coalesce(col(name).cast("string"), lit(""))
    quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    return when(value.rlike('[,"\r\n]'), quoted).otherwise(value)


def _write_file(folder: str, name: str, header: str, records: DataFrame) -> DataFrame:
    """Write records as CSV, sorted ascending by all columns. The header has null sort keys, so it comes first."""
    lines = records.withColumn(
        "line", concat_ws(",", *map(_quote_csv_field, records.columns))
    )
    header_df = records.sparkSession.range(1, numPartitions=1).select(
        lit(header).alias("line")
    )
    numbered = with_row_number(
        lines.unionByName(header_df, allowMissingColumns=True),
        records.columns,
        "line_no",
    )
    numbered.orderBy("line_no").select("line").write.text(f"{folder}/{name}")
    return numbered.select(lit(name).alias("file_name"), "line_no", "line")
