"""Aggregation by high-cardinality keys, most of which occur only once or twice."""

from collections.abc import Callable, Sequence
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from screenpick.matrix.tiling import TaskLimits

# Number of keys sampled per task's worth of rows, and the sample count at which a key is considered hot.
_SAMPLES_PER_TASK, _FREQUENT = 64, 16


def reduce_by_key(
    df: DataFrame, keys: Sequence[str], reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``reduce_fn(df)`` in tasks of bounded size. ``reduce_fn`` must not combine rows that differ in ``keys``.

    Spark runs partial aggregation in the scan tasks, in a hash table that holds nearly all their rows if few keys
    repeat. Here only hot keys take that path, and all other rows are repartitioned first. Hot keys are detected
    by an eager sampling scan at call time, which does not affect the result.
    """
    if df.isStreaming:
        return reduce_fn(df)
    limits = TaskLimits.of(df.sparkSession)
    key_hash = xxhash64(*keys)
    # After repartitioning, each task holds both the partial and the final aggregation hash table.
    rows_per_task = ceil(limits.task_rows / 2)
    sample_fraction = min(_SAMPLES_PER_TASK / rows_per_task, 1.0)
    sample = (
        df.sample(sample_fraction, seed=0)
        .select(key_hash)
        .toArrow()
        .column(0)
        .to_numpy()
    )
    if (estimated_rows := ceil(len(sample) / sample_fraction)) <= rows_per_task:
        return reduce_fn(df)
    hashes, counts = np.unique(sample, return_counts=True)
    hot_key_hashes = hashes[counts >= _FREQUENT].tolist()
    n_tasks = limits.tasks(estimated_rows, rows_per_task)
    if not hot_key_hashes:
        return reduce_fn(df.repartition(n_tasks, *keys))
    repartitioned = df.where(~key_hash.isin(hot_key_hashes)).repartition(n_tasks, *keys)
    return reduce_fn(repartitioned).unionByName(
        reduce_fn(df.where(key_hash.isin(hot_key_hashes)))
    )
