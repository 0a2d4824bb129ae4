"""The stored movie catalogue, updated by upserting new editions of the catalogue file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, equal_null, isnull, sort_array, struct, when

from screenpick.functions.genres import genre_tokens
from screenpick.session import run_concurrently
from screenpick.sources.lines import parse_movie_lines, rejected
from screenpick.sources.stored import StoredTable
from screenpick.sources.tables import MOVIE_SCHEMA
from screenpick.sources.text import get_latest_movie_records


def merge_edition(
    catalogue: DataFrame, lines: DataFrame, order_col: str = "line_no"
) -> DataFrame:
    """Upsert an edition's lines into the catalogue and add each movie's ``outcome``. No rows are deleted.

    The last well-formed line per movie by ``order_col`` is used. The outcome is the first match among
    inserted, absent (from the edition), genres_changed, title_changed and same.
    """
    old = catalogue.select("movie_id", struct("title", "genres").alias("old"))
    new = get_latest_movie_records(parse_movie_lines(lines), order_col).select(
        "movie_id", struct("title", "genres").alias("new")
    )
    outcome = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "absent")
        .when(
            sort_array(genre_tokens("old.genres"))
            != sort_array(genre_tokens("new.genres")),
            "genres_changed",
        )
        .when(~equal_null("old.title", "new.title"), "title_changed")
        .otherwise("same")
    )
    merged = old.join(new, "movie_id", "full").withColumns(
        {"kept": coalesce("new", "old"), "outcome": outcome}
    )
    return merged.select("movie_id", "kept.*", "outcome")


class CatalogueStore:
    """Stores the catalogue and last merge outcomes in ``<folder>/movies``, and malformed lines in ``rejected``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.movies = StoredTable(
            spark, f"{folder}/movies", f"{MOVIE_SCHEMA}, outcome string"
        )
        self.rejected = StoredTable(
            spark, f"{folder}/rejected", "line string, problem string"
        )

    def merge(self, lines: DataFrame, order_col: str = "line_no") -> DataFrame:
        """Upsert an edition's lines and return the updated catalogue."""
        run_concurrently(
            self.spark,
            lambda: self.movies.replace(
                merge_edition(self.movies.read(), lines, order_col)
            ),
            lambda: self.rejected.replace(
                rejected(parse_movie_lines(lines), order_col)
            ),
        )
        return self.movies.read()
