"""Connected components of an edge list, using hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenpick.operators.joins import prepare_skew_join_lookup
from screenpick.sources.scratch import IterationCheckpointer, materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each node in a two-column edge list that is transitively connected to a smaller id.

    ``root`` is the smallest id in the component. In each iteration, a node hooks its other parents to its minimum
    parent, then jumps to that parent's own minimum parent. Path lengths halve and the edge count never grows, so stars
    and long chains converge quickly and no task processes a whole component. Iteration stops when no edge changes.
    """
    edge_list = edge_list.toDF("a", "b").where("a != b")
    checkpointer = IterationCheckpointer()
    edges = checkpointer.save(
        edge_list.selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
    )
    n_edges = edges.count()
    while True:
        min_parents = prepare_skew_join_lookup(
            edges.groupBy("node").agg(F.min("parent").alias("root")), n_edges
        )
        edges = checkpointer.save(
            edges.join(min_parents, "node")
            .join(min_parents.toDF("parent", "above"), "parent", "left")
            .selectExpr(
                "if(parent = root, node, parent) AS node",
                "if(parent = root, coalesce(above, parent), root) AS parent",
                "parent != root OR above IS NOT NULL AS moved",
            )
        )
        if not edges.where("moved").count():
            return materialize(edges.selectExpr("node", "parent AS root").distinct())
