"""Build a Merkle manifest of a dataset, with an inclusion proof for every row, using time-forward processing.

Each row is a leaf. A source's leaves, ordered by id, form a tree with 16 children per node, whose root is
the source's *subroot*. The subroots, ordered by source, form a top-level tree under the dataset's *root*.

Nodes are labelled by tree, level and index, which orders every parent after its children. Instead of looking
up other nodes, a node sends messages addressed by label through a priority queue that delivers them in label
order. The external part of the queue is a set of Parquet tables, which Spark sorts and partitions into *pages*
of 256 nodes and their two levels of ancestors. Within a page the queue is a heap. The upward pass sends
digests to parents. The downward pass sends each child its sibling digests and the rest of its proof.

A task holds only one page at a time, so source sizes may be arbitrarily skewed. A proof's suffix is
shuffled once per page, and complete proofs are assembled only in the last step.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from heapq import heapify, heappop, heappush
from math import ceil
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    octet_length,
    sha2,
    transform,
)

from screenpick.operators.joins import broadcast_if_small, hint_shuffle_join
from screenpick.operators.numbering import with_row_number
from screenpick.sources.files import list_names, new_output
from screenpick.sources.scratch import (
    materialize,
    materialize_with_metrics,
    short_lived_scratch,
)

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 16

_PAGE_LEVELS = 2
_PAGE_SIZE = ARITY**_PAGE_LEVELS

# A source's tree id is its position in sort order. This id is reserved for the tree of subroots.
_TOP_TREE_ID = -1

# A queued digest belongs to node ``index`` of the ``width`` nodes on its level, and is delivered in step ``due``.
_NODE_SCHEMA = "tree bigint, index bigint, width bigint, digest string"
_LEAF_SCHEMA = f"{_NODE_SCHEMA}, doc_id bigint, source string"
_MESSAGE_SCHEMA = (
    f"{_NODE_SCHEMA}, due bigint, from_step bigint, from_tree bigint, from_page bigint"
)

# For each level, a proof holds the concatenated digests of the siblings before and after the node on the path.
_PROOF_TYPE = "array<struct<before: string, after: string>>"
_ARROW_PROOF_TYPE = pa.list_(pa.struct({"before": pa.string(), "after": pa.string()}))

_NodeLabel = tuple[int, int]


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<UTF-8 length>:<value>``, or ``-`` if null."""
    values = [col(name).cast("string") for name in fields]
    encoded = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in encoded)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf digest and its proof. The result is null if the digest is null."""
    return aggregate(
        proof,
        leaf,
        lambda digest, step: sha2(concat(step["before"], digest, step["after"]), 256),
    )


@dataclass(frozen=True)
class Manifest:
    """A manifest stored in a directory accessible to all executors. It contains digests but no document text."""

    spark: SparkSession
    path: str
    fields: Sequence[str] = FIELDS

    @classmethod
    def write(cls, docs: DataFrame, path: str, fields: Sequence[str] = FIELDS) -> Self:
        """Run the upward pass and write the manifest atomically to a new directory.

        Every row is a leaf, including duplicates, and texts are hashed in full regardless of length. Null and empty
        fields hash differently. Null sources and ids sort first, sources sort bytewise, and ties on id are broken
        by digest. A single node is its own root. Empty input gives a manifest with no root or proofs.
        Columns other than ``doc_id``, ``source`` and the ``fields`` are ignored regardless of their names.
        """
        spark = docs.sparkSession
        with new_output(spark, path) as folder, short_lived_scratch(spark):
            leaves, n_sources, max_width = _build_labelled_leaves(docs, fields)
            leaves.write.parquet(f"{folder}/leaves")
            staged = cls(spark, folder)
            first_top_step = _n_steps(max_width)
            for step in range(first_top_step + _n_steps(n_sources)):
                messages = _propagate_digests_up(
                    staged._inbox(step), step, first_top_step, n_sources
                )
                messages.write.parquet(f"{folder}/queue/{step:03d}")
        return cls(spark, path, fields)

    @property
    def root(self) -> str | None:
        """The Merkle root of the whole dataset, or ``None`` if it is empty."""
        return next((row.digest for row in self._inbox(self._n_steps).take(1)), None)

    def proofs(self) -> DataFrame:
        """Return ``(doc_id, source, leaf, subroot, root, proof)`` for every row.

        Use :func:`compute_root_from_proof` to verify a proof.
        """
        return self._prove(self._inbox(0))

    def audit(self, replica: DataFrame) -> DataFrame:
        """Return the ``proofs`` with ``folded_root``, recomputed from each replica row, and a ``verified`` flag.

        Each leaf is checked against an identical replica row if one exists, and otherwise against the changed row
        with the same id and the lowest digest. If neither exists, ``folded_root`` is null. Rows found only in the
        replica are not reported.
        """
        leaves = self._inbox(0)
        replica_digest = leaf_digest(self.fields).alias("shown")
        replica_rows = materialize(
            replica.select(
                col("doc_id").cast("bigint").alias("id"), replica_digest
            ).distinct()
        )
        digests_match = expr("shown = digest")
        changed = (
            replica_rows.join(hint_shuffle_join(leaves), digests_match, "left_anti")
            .groupBy("id")
            .agg(F.min("shown").alias("changed"))
        )
        matched = leaves.join(
            hint_shuffle_join(replica_rows.drop("id")), digests_match, "left"
        )
        matched = matched.join(
            hint_shuffle_join(materialize(changed)), expr("id <=> doc_id"), "left"
        )
        with_proofs = self._prove(
            matched.selectExpr(*leaves.columns, "coalesce(shown, changed) AS shown"),
            "shown",
        )
        with_roots = with_proofs.withColumn(
            "folded_root", compute_root_from_proof(col("shown"), col("proof"))
        ).drop("shown")
        return with_roots.withColumn("verified", expr("folded_root <=> root"))

    @property
    def _n_steps(self) -> int:
        return len(list_names(self.spark, f"{self.path}/queue"))

    def _inbox(self, step: int) -> DataFrame:
        if step == 0:
            return self.spark.read.schema(_LEAF_SCHEMA).parquet(f"{self.path}/leaves")
        queue = self.spark.read.schema(_MESSAGE_SCHEMA).parquet(
            f"{self.path}/queue", recursiveFileLookup=True
        )
        return queue.where(col("due") == step)

    def _prove(self, leaves: DataFrame, *extra_columns: str) -> DataFrame:
        """Run the downward pass, sending a proof suffix back to the sender of each message in the upward pass."""
        suffixes = [
            self.spark.createDataFrame(
                [],
                f"due long, tree long, page long, subroot string, proof {_PROOF_TYPE}",
            )
        ]

        def get_suffixes(step: int) -> DataFrame:
            return reduce(DataFrame.union, suffixes[1:], suffixes[0].limit(0)).where(
                col("due") == step
            )

        for step in range(self._n_steps - 1, 0, -1):
            sender_columns = ["from_step", "from_tree", "from_page"]
            suffixes.append(
                materialize(
                    _propagate_proofs_down(
                        self._inbox(step), get_suffixes(step), sender_columns
                    )
                )
            )
        with_proofs = _propagate_proofs_down(
            leaves, get_suffixes(0), ["doc_id", "source", "digest", *extra_columns]
        )
        root = lit(self.root).cast("string").alias("root")
        return with_proofs.select(
            "doc_id",
            "source",
            col("digest").alias("leaf"),
            "subroot",
            root,
            "proof",
            *extra_columns,
        )


def build_audit_report(docs: DataFrame, replica: DataFrame, path: str) -> DataFrame:
    """Write the manifest of ``docs`` and audit ``replica`` against it, reporting each proof as its SHA-256."""
    siblings = array_join(
        transform("proof", lambda step: concat(step["before"], step["after"])), ""
    )
    audited = (
        Manifest.write(docs, path)
        .audit(replica)
        .withColumn("proof_sha256", sha2(siblings, 256))
    )
    return audited.select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"
    )


def _tree_height(width: int) -> int:
    return 0 if width <= 1 else 1 + _tree_height(-(-width // ARITY))


def _n_steps(width: int) -> int:
    return max(ceil(_tree_height(width) / _PAGE_LEVELS), 1)


def _build_labelled_leaves(
    docs: DataFrame, fields: Sequence[str]
) -> tuple[DataFrame, int, int]:
    """Return the labelled leaves, the number of sources, and the row count of the largest source."""
    keys = col("doc_id").cast("bigint"), col("source").cast("string")
    digests = materialize(docs.select(*keys, leaf_digest(fields).alias("digest")))
    leaves = with_row_number(digests, ["source", "doc_id", "digest"], "place")
    source_ranges = leaves.groupBy(col("source").alias("name")).agg(
        F.min("place").alias("first"), expr("count(*) width")
    )
    source_ranges, n_sources, max_width = materialize_with_metrics(
        source_ranges, "count(*)", "coalesce(max(width), 0)"
    )
    trees = broadcast_if_small(
        with_row_number(source_ranges, ["first"], "tree", first=0), n_sources
    )
    labelled = leaves.join(trees, expr("source <=> name"))
    return (
        labelled.selectExpr(
            "tree", "place - first AS index", "width", *digests.columns
        ),
        n_sources,
        max_width,
    )


def _group_by_page(nodes: DataFrame) -> GroupedData:
    return nodes.withColumn("page", expr(f"index div {_PAGE_SIZE}")).groupBy(
        "tree", "page"
    )


def _propagate_digests_up(
    nodes: DataFrame, step: int, first_top_step: int, n_sources: int
) -> DataFrame:
    """Emit each page's root digest, addressed to the next level of its tree or, for a subroot, the top-level tree."""

    def emit_digest(page: pa.Table) -> pa.Table:
        tree, page_index, width = (
            page[name][0].as_py() for name in ("tree", "page", "width")
        )
        if width <= _PAGE_SIZE and tree != _TOP_TREE_ID:
            destination = {
                "due": first_top_step,
                "tree": _TOP_TREE_ID,
                "index": tree,
                "width": n_sources,
            }
        else:
            destination = {
                "due": step + 1,
                "tree": tree,
                "index": page_index,
                "width": -(-width // _PAGE_SIZE),
            }
        sender = {"from_step": step, "from_tree": tree, "from_page": page_index}
        return pa.Table.from_pylist(
            [{**destination, **sender, "digest": _compute_page_digests(page)[1]}]
        )

    return _group_by_page(
        nodes.select("tree", "index", "width", "digest")
    ).applyInArrow(emit_digest, _MESSAGE_SCHEMA)


def _propagate_proofs_down(
    nodes: DataFrame, suffixes: DataFrame, output_columns: Sequence[str]
) -> DataFrame:
    """Return the ``output_columns`` of each node in a step, with its subroot and its proof up to the root."""

    def emit_proofs(page: pa.Table, suffix: pa.Table) -> pa.Table:
        root_label, digest, children = _compute_page_digests(page)
        suffix_row = (
            suffix.to_pylist()[0] if suffix.num_rows else {"subroot": None, "proof": []}
        )
        subroot = (
            None
            if page["tree"][0].as_py() == _TOP_TREE_ID
            else suffix_row["subroot"] or digest
        )
        proofs = _compute_page_proofs(
            root_label,
            tuple((step["before"], step["after"]) for step in suffix_row["proof"]),
            children,
        )
        ordered_proofs = pa.array(
            [proofs[index] for index in page["index"].to_pylist()], _ARROW_PROOF_TYPE
        )
        subroots = pa.array([subroot] * page.num_rows, pa.string())
        return (
            page.select(output_columns)
            .append_column("subroot", subroots)
            .append_column("proof", ordered_proofs)
        )

    columns_ddl = ", ".join(
        f"{name} {dtype}" for name, dtype in nodes.select(*output_columns).dtypes
    )
    pages = _group_by_page(nodes).cogroup(suffixes.groupBy("tree", "page"))
    return pages.applyInArrow(
        emit_proofs, f"{columns_ddl}, subroot string, proof {_PROOF_TYPE}"
    )


def _compute_page_digests(
    page: pa.Table,
) -> tuple[_NodeLabel, str, dict[_NodeLabel, list[str]]]:
    """Return the page root's label and digest, and the child digests of each internal node. Levels are 0-based."""
    root_level = min(_tree_height(page["width"][0].as_py()), _PAGE_LEVELS)
    nodes = zip(page["index"].to_pylist(), page["digest"].to_pylist(), strict=True)
    queue = [((1, index // ARITY), index, digest) for index, digest in nodes]
    children = {}
    heapify(queue)
    while True:
        (level, index), child_index, digest = heappop(queue)
        if level > root_level:
            return (root_level, child_index), digest, children
        child_digests = children[level, index] = [digest]
        while queue and queue[0][0] == (level, index):
            child_digests.append(heappop(queue)[2])
        heappush(
            queue,
            (
                (level + 1, index // ARITY),
                index,
                hashlib.sha256("".join(child_digests).encode()).hexdigest(),
            ),
        )


def _compute_page_proofs(
    root_label: _NodeLabel, suffix: tuple, children: dict[_NodeLabel, list[str]]
) -> dict[int, tuple]:
    """Extend the page root's proof to each bottom-level node, visiting labels in descending order."""
    queue = [(-root_label[0], -root_label[1], suffix)]
    proofs = {}
    while queue:
        *label, suffix = heappop(queue)
        level, index = -label[0], -label[1]
        if not level:
            proofs[index] = suffix
            continue
        child_digests = children[level, index]
        for position in range(len(child_digests)):
            siblings = "".join(child_digests[:position]), "".join(
                child_digests[position + 1 :]
            )
            heappush(
                queue, (1 - level, -(index * ARITY + position), (siblings, *suffix))
            )
    return proofs
