"""Replay stored tables through a streaming job in arrival order, e.g. for a backfill."""

from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor

from screenpick.matrix.tiling import TaskLimits
from screenpick.operators.joins import prepare_skew_join_lookup
from screenpick.operators.numbering import with_row_number
from screenpick.sources import files
from screenpick.sources.archive import decode_file_name, write_exact_lines
from screenpick.sources.scratch import scratch_path
from screenpick.sources.text import stream_lines
from screenpick.streaming.job import StreamJob

N_DELIVERIES = 3

# A log without an arrival column is assumed to be stored in arrival order.
_ROW_ORDER = "_metadata.row_index"


@dataclass(frozen=True)
class ReplayFeed:
    """A table's unmodified rows, staged as batches of files (deliveries) to move into the source folder of ``stream``."""

    folder: str
    stream: DataFrame
    n_rows: int

    @classmethod
    def of_rows(cls, df: DataFrame, arrival: str = _ROW_ORDER) -> Self:
        """Stage a table as Parquet files, split into deliveries by the ``arrival`` column."""
        folder, (delivery, n_rows) = _make_feed_folder(df), _assign_deliveries(
            df, arrival
        )
        df.select("*", delivery).write.partitionBy("part").parquet(f"{folder}/waiting")
        reader = df.sparkSession.readStream.schema(df.schema)
        return cls(
            folder, reader.parquet(f"{folder}/inbox", recursiveFileLookup=True), n_rows
        )

    @classmethod
    def of_lines(cls, lines: DataFrame) -> Self:
        """Stage ``(file_name, line)`` rows as text files, never splitting a file across deliveries."""
        folder = _make_feed_folder(lines)
        line_counts = with_row_number(
            lines.groupBy("file_name").count(), ["file_name"], "number"
        )
        (n_rows,) = line_counts.selectExpr("coalesce(sum(count), 0)").first()
        assigned_lines = lines.join(
            prepare_skew_join_lookup(
                line_counts.select(
                    "file_name", _assign_deliveries(line_counts, "number")[0]
                )
            ),
            "file_name",
        )
        # The streaming ledger counts empty lines, so the writer must not add any.
        write_exact_lines(assigned_lines, f"{folder}/waiting", "part")
        return cls(
            folder,
            stream_lines(lines.sparkSession, f"{folder}/inbox", decode_file_name()),
            n_rows,
        )

    def deliver(self, delivery_index: int) -> None:
        spark = self.stream.sparkSession
        staging_path = f"{self.folder}/waiting/part={delivery_index}"
        if files.exists(spark, staging_path):
            files.move(spark, staging_path, f"{self.folder}/inbox/{delivery_index}")


def _make_feed_folder(df: DataFrame) -> str:
    folder = scratch_path(df.sparkSession, "feed")
    files.make_folder(df.sparkSession, f"{folder}/inbox")
    return folder


def _assign_deliveries(df: DataFrame, arrival: str) -> tuple[Column, int]:
    """Return a column with each row's delivery index, and the total row count."""
    stats = df.selectExpr(
        f"coalesce(min({arrival}), 0)", f"coalesce(max({arrival}), 0)", "count(*)"
    )
    min_arrival, max_arrival, n_rows = stats.first()
    return (
        floor(
            (col(arrival).cast("bigint") - min_arrival)
            * N_DELIVERIES
            / (max_arrival - min_arrival + 1)
        ).alias("part"),
        n_rows,
    )


def replay(job: StreamJob, *feeds: ReplayFeed) -> DataFrame:
    """Run a job over the union of the feeds, one batch per delivery, and return its final result.

    The job stops after each delivery and resumes from its checkpoint, as a scheduled job would.
    """
    stream = reduce(DataFrame.unionByName, (feed.stream for feed in feeds))
    state_partitions = TaskLimits.of(job.spark).tasks(
        sum(feed.n_rows for feed in feeds)
    )
    for delivery_index in range(N_DELIVERIES):
        for feed in feeds:
            feed.deliver(delivery_index)
        job.start(stream, state_partitions=state_partitions).awaitTermination()
    return job.result()
