"""Helpers for creating a SparkSession and running independent actions concurrently."""

import threading
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column doubles the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs reuse more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Split skewed join partitions even if this introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state never expires here, so it must be stored on disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def start_session(
    app_name: str = "screenpick", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and shuffle partitions come from the cluster or ``conf``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    This lets one action use the cores that another leaves idle. All actions finish before any exception is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def memoize[T](action: Callable[[], T]) -> Callable[[], T]:
    """Return a thread-safe wrapper that runs ``action`` on the first call and caches the result for all threads."""
    lock = threading.Lock()
    cached_action = cache(action)

    def wrapper() -> T:
        with lock:
            return cached_action()

    return wrapper
