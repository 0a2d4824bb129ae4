"""Scratch storage for intermediate results, kept in the shared checkpoint folder to survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from screenpick.sources.files import (
    make_temporary_folder,
    allocate_path,
    temporary_folder,
)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_app_folders: dict[str, str] = {}
_lock = threading.Lock()
_scoped_folder: ContextVar[str | None] = ContextVar("short_lived_scratch", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _get_or_create_app_folder(spark: SparkSession) -> str:
    scratch_root = _get_scratch_root(spark)
    with _lock:
        if scratch_root not in _app_folders:
            _app_folders[scratch_root] = make_temporary_folder(
                spark, scratch_root, "screenpick"
            )
        return _app_folders[scratch_root]


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return an unused scratch path. Data written there is deleted when the application exits."""
    return f"{_scoped_folder.get() or _get_or_create_app_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch data on exit, so that it does not accumulate in a long-running stream."""
    with temporary_folder(spark, _get_or_create_app_folder(spark)) as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def save_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    Unlike a checkpoint, the result has size statistics, which Spark needs to plan downstream joins.
    """
    return save_table(frame, scratch_path(frame.sparkSession, "step"))


def materialize_with_metrics(frame: DataFrame, *aggregates: str) -> tuple:
    """Return the materialized DataFrame, followed by the values of the SQL aggregates observed during the write."""
    observation = Observation()
    metrics = (
        expr(aggregate).alias(f"measure_{index}")
        for index, aggregate in enumerate(aggregates)
    )
    return materialize(frame.observe(observation, *metrics)), *observation.get.values()


class IterationCheckpointer:
    """Checkpoints the state of each iteration, retaining only the latest checkpoint."""

    def __init__(self) -> None:
        self._remove_last: Callable[[], object] = lambda: None

    def save(self, state: DataFrame) -> DataFrame:
        """Materialize ``state`` and delete the previous checkpoint, whose DataFrame can then no longer be read."""
        path, cleanup = allocate_path(
            state.sparkSession, scratch_path(state.sparkSession, "pass")
        )
        checkpointed = save_table(state, path)
        self._remove_last()
        self._remove_last = cleanup
        return checkpointed
