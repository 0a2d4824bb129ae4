"""Subtree sums over a forest using centroid decomposition.

A component's *centroid* is the deepest node whose subtree holds more than half of the component's weight.
That subtree is summed once, and the sum is added to each node on the path from the centroid to the component's
root. Removing the centroid then leaves components of at most half the weight. Each ancestor-descendant pair is
separated exactly once, so the number of iterations is logarithmic in the weight, regardless of tree depth.

Components too large for one task are decomposed with Spark aggregations and joins. Smaller ones are
hash-partitioned across tasks, and each task runs the same algorithm on all of its components at once.
"""

from collections.abc import Sequence
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from screenpick.operators.joins import (
    broadcast_if_small,
    hint_shuffle_join,
    prepare_skew_join_lookup,
)
from screenpick.sources.scratch import materialize, materialize_with_metrics

# Lower and upper bounds on the default number of nodes per task.
_FEWEST_TASK_NODES, _MOST_TASK_NODES = 2**8, 2**18


def subtree_sums(
    nodes: DataFrame,
    paths: DataFrame,
    values: Sequence[str],
    n_nodes: int,
    task_nodes: int | None = None,
) -> DataFrame:
    """Return each ``node`` with the integer columns in ``values`` summed over the node and its descendants.

    ``nodes`` has ``node``, ``parent``, ``depth``, ``component`` (the root of its tree), ``weight`` (the subtree sum
    of arbitrary positive weights) and ``path`` (the id of a path from the root through the node). ``paths`` lists
    those paths as ``(path, depth, node, parent)``. ``task_nodes`` does not affect the result.
    """
    if task_nodes is None:
        target_task_nodes = n_nodes // (
            4 * nodes.sparkSession.sparkContext.defaultParallelism
        )
        task_nodes = min(max(target_task_nodes, _FEWEST_TASK_NODES), _MOST_TASK_NODES)
    initial_sums = {f"sum_{name}": lit(0).cast("bigint") for name in values}
    state = nodes.select(
        "node", "parent", "depth", "path", "component", "weight", *values
    ).withColumns(initial_sums)
    small_components = []
    while True:
        sizes = state.groupBy("component").agg(
            count("*").alias("size"), F.max("weight").alias("whole")
        )
        oversized, n_oversized = materialize_with_metrics(
            sizes.where(col("size") > task_nodes).drop("size"), "count(*)"
        )
        if not n_oversized:
            break
        oversized = broadcast_if_small(oversized, n_oversized)
        small_components.append(state.join(oversized, "component", "left_anti"))
        state = materialize(
            _split(state.join(oversized, "component"), paths, values).select(
                state.columns
            )
        )

    def compute_task_sums(table: pa.Table) -> pa.Table:
        parent = pc.index_in(table["parent"], table["node"].combine_chunks())
        parent = pc.if_else(
            pc.equal(table["component"].take(parent), table["component"]), parent, -1
        ).fill_null(-1)
        node_values, partial_sums = (
            np.array([table[name].to_numpy() for name in names])
            for names in (values, sum_cols)
        )
        totals = partial_sums + local_subtree_sums(
            parent.to_numpy(), table["weight"].to_numpy(), node_values
        )
        return pa.table([table["node"], *totals], ["node", *values])

    sum_cols = list(initial_sums)
    task_id = pmod(xxhash64("component"), lit(max(ceil(n_nodes / task_nodes), 1)))
    bucketed = (
        reduce(DataFrame.unionByName, small_components, state)
        .drop("depth", "path")
        .withColumn("task", task_id)
    )
    schema = state.select(
        "node", *(col(name).cast("bigint") for name in values)
    ).schema.toNullable()
    return bucketed.groupBy("task").applyInArrow(compute_task_sums, schema)


def local_subtree_sums(
    parent: np.ndarray, weight: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Compute subtree sums for each row of ``values`` within a task. ``parent`` holds indices, with -1 for a root."""
    indices = np.arange(len(parent))
    parent_idx = np.where(parent < 0, indices, parent)
    weight = weight.astype(np.int64)
    totals = np.zeros_like(values, np.int64)
    while len(active := np.flatnonzero(weight)):
        root = parent_idx
        while not np.array_equal(next_ancestor := root[root], root):
            root = next_ancestor
        path = active[2 * weight[active] > weight[root[active]]]
        centroid_weight = np.full(len(indices), np.iinfo(np.int64).max)
        np.minimum.at(centroid_weight, root[path], weight[path])
        is_centroid = np.zeros(len(indices), bool)
        is_centroid[path[weight[path] == centroid_weight[root[path]]]] = True

        # Pointer jumping stops at centroids, so any node that resolves to a centroid is in its subtree.
        ancestor = np.where(is_centroid, indices, parent_idx)
        while not np.array_equal(next_ancestor := ancestor[ancestor], ancestor):
            ancestor = next_ancestor
        subtree_nodes = np.flatnonzero(is_centroid[ancestor])
        for value, total in zip(values, totals, strict=True):
            component_sums = np.zeros(len(indices), np.int64)
            np.add.at(component_sums, root[subtree_nodes], value[subtree_nodes])
            total[path] += component_sums[root[path]]
        weight[path] -= centroid_weight[root[path]]
        parent_idx = np.where(
            is_centroid | is_centroid[parent_idx], indices, parent_idx
        )
    return totals


def _split(state: DataFrame, paths: DataFrame, values: Sequence[str]) -> DataFrame:
    """Run one decomposition iteration on Spark. Each centroid becomes a singleton component with its values zeroed."""
    on_path = expr("2 * weight > whole")
    centroid = max_by(struct("node", "depth", "weight"), "depth").alias("centroid")
    state = state.join(
        prepare_skew_join_lookup(
            state.where(on_path).groupBy("component").agg(centroid)
        ),
        "component",
    )

    # A deeper node is a descendant of the centroid if its path from the root passes through the centroid.
    edges = paths.selectExpr(
        "path AS way", "depth - 1 AS fork_depth", "parent AS fork", "node AS branch"
    )
    through_centroid = "path = way AND centroid.depth = fork_depth AND centroid.node = fork AND depth > fork_depth"
    state = materialize(
        state.join(hint_shuffle_join(edges), expr(through_centroid), "left").drop(
            "way", "fork_depth", "fork"
        )
    )

    is_centroid = expr("node = centroid.node")
    subtrees = state.where(is_centroid | isnotnull("branch")).groupBy("component")
    state = state.join(
        prepare_skew_join_lookup(
            subtrees.agg(*(F.sum(name).alias(f"below_{name}") for name in values))
        ),
        "component",
    )
    updates = {
        "component": when(is_centroid, col("node")).otherwise(
            coalesce("branch", "component")
        ),
        "weight": col("weight")
        - when(on_path & ~is_centroid, col("centroid.weight")).otherwise(0),
    }
    for name in values:
        updates[f"sum_{name}"] = col(f"sum_{name}") + when(
            on_path, col(f"below_{name}")
        ).otherwise(0)
        updates[name] = when(is_centroid, 0).otherwise(col(name))
    return state.withColumns(updates)
