"""Streaming ingestion of rating files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from screenpick.session import run_concurrently
from screenpick.sources.lines import (
    RATING_HEADER,
    select_valid_rows,
    parse_rating_lines,
    rejected,
)
from screenpick.sources.stored import StoredTable
from screenpick.sources.tables import RATING_SCHEMA
from screenpick.sources.text import stream_lines
from screenpick.streaming.job import StreamJob

_COUNT_COLUMNS = ("n_accepted", "n_rejected", "n_skipped")
_LEDGER_SCHEMA = """file_name string, n_accepted bigint, n_rejected bigint, n_skipped bigint,
             first_ts timestamp, last_ts timestamp"""


def _aggregate_by_file(entries: DataFrame) -> DataFrame:
    totals = (
        expr(f"coalesce(sum({column}), 0) AS {column}") for column in _COUNT_COLUMNS
    )
    ts_range = F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    return entries.groupBy("file_name").agg(*totals, *ts_range)


class RatingFileIngest(StreamJob):
    """Ingests a ``(file_name, line)`` stream into typed ``ratings``, ``rejected`` lines and a per-file audit ``ledger``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ratings = StoredTable(
            spark,
            f"{folder}/ratings",
            f"file_name string, {RATING_SCHEMA}",
            compact_after=None,
        )
        self.rejected = StoredTable(
            spark,
            f"{folder}/rejected",
            "file_name string, line string, problem string",
            compact_after=None,
        )
        self.ledger = StoredTable(
            spark, f"{folder}/ledger", _LEDGER_SCHEMA, _aggregate_by_file
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        parsed = parse_rating_lines(batch)
        run_concurrently(
            self.spark,
            lambda: self.ratings.add(
                select_valid_rows(
                    parsed, "file_name", "user_id", "movie_id", "rating", "ts"
                ),
                version,
            ),
            lambda: self.rejected.add(rejected(parsed), version),
        )
        # Read the committed rows back so that the ledger counts reflect what was actually written.
        accepted_rows = self.ratings.added(version).selectExpr(
            "file_name", "1 AS n_accepted", "ts AS first_ts", "ts AS last_ts"
        )
        rejected_rows = self.rejected.added(version).selectExpr(
            "file_name", "1 AS n_rejected"
        )
        skipped_rows = batch.where(col("line").isin("", RATING_HEADER)).selectExpr(
            "file_name", "1 AS n_skipped"
        )
        entries = accepted_rows.unionByName(
            rejected_rows, allowMissingColumns=True
        ).unionByName(skipped_rows, allowMissingColumns=True)
        self.ledger.add(_aggregate_by_file(entries), version)

    def result(self) -> DataFrame:
        return self.ledger.read()


def watch_rating_files(
    spark: SparkSession, inbox: str, folder: str, every: str | None = None
) -> None:
    """Ingest new rating files from ``inbox``. If ``every`` is set, keep polling at that trigger interval."""
    RatingFileIngest(spark, folder).start(
        stream_lines(spark, inbox), every
    ).awaitTermination()
