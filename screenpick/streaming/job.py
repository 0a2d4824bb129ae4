"""Base class for streaming jobs, providing a storage folder, checkpointing and exactly-once batch processing."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from screenpick.sources import files
from screenpick.sources.scratch import materialize, short_lived_scratch
from screenpick.sources.stored import StoredTable

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_shuffle_partitions_lock = threading.Lock()


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, n_partitions: int
) -> Iterator[None]:
    """Temporarily set the session's shuffle partitions. Queries copy this on start and have no per-query option for it."""
    with _shuffle_partitions_lock:
        original_value = spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
        spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, n_partitions)
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, original_value)


class StreamJob(ABC):
    """A job that incrementally updates the stored tables in ``folder`` from a stream.

    Batch n writes version n + 1 of each table; version 0 is reserved for data that predates the stream.
    On restart, Spark retries the uncommitted batch, which then writes only the missing versions.
    """

    # Whether ``prepare`` uses Spark's state store.
    stateful = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        # Tables whose old versions are pruned after each batch, since a batch needs only the previous version.
        self.tidied: list[StoredTable] = []

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Update the stored tables to ``version`` with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current stored output."""

    def start(
        self,
        stream: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``, e.g. "1 minute". By default, process available data and stop.

        The number of state partitions is fixed on the first start and defaults to the session's shuffle partitions.
        """
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._run_batch)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with (
            _override_shuffle_partitions(self.spark, state_partitions)
            if self.stateful and state_partitions
            else nullcontext()
        ):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def copy_without(self, users: DataFrame, target: Self) -> None:
        """Copy the tables and checkpoint so that ``target`` can resume this job without the data of ``users``.

        The target folder must be empty, and this job must have committed its last batch.
        The source folder is left unchanged; its owner is responsible for decommissioning it.
        """
        log_listings = (
            files.list_names(self.spark, f"{self.folder}/checkpoint/{log}")
            for log in ("offsets", "commits")
        )
        last_started, last_committed = (
            max(map(int, filter(str.isdigit, names)), default=-1)
            for names in log_listings
        )
        if last_started != last_committed:
            raise RuntimeError(
                f"the job in {self.folder} has an open batch; let it catch up first"
            )
        with short_lived_scratch(self.spark):
            self.copy_tables(materialize(users.select("user_id").distinct()), target)
        files.copy_folder(
            self.spark, f"{self.folder}/checkpoint", f"{target.folder}/checkpoint"
        )

    def copy_tables(self, users: DataFrame, target: Self) -> None:
        """Copy the tables for :meth:`copy_without`. Override in jobs that need only the latest table versions."""
        raise NotImplementedError(
            f"accounts cannot be erased from {type(self).__name__}; start it afresh without them"
        )

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(self.spark):
            # State only advances when the batch is evaluated, so materialize it even if nothing is left to write.
            self.apply(materialize(batch) if self.stateful else batch, batch_id + 1)
        for table in self.tidied:
            table.forget_before(batch_id)
