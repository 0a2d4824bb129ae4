"""Build a trie of conversation prefixes and compute the tokens a prefix cache would save in each subtree.

Each node is a distinct prefix of turns, identified by a 120-bit fingerprint: the XOR of the SHA-256 hashes of
each turn combined with its position. This lets even very long conversations be fingerprinted in bounded segments.
Texts are reduced to digests and word counts during the scan and are never shuffled. Identical prefixes are also
combined map-side, which leaves the trie as a forest of parent edges. :mod:`screenpick.llm.centroids` then computes
subtree sums in a logarithmic number of rounds.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    lpad,
    octet_length,
    regexp_count,
    sha2,
    unhex,
    zeroifnull,
)

from screenpick.llm.centroids import subtree_sums
from screenpick.llm.documents import text_or_empty
from screenpick.operators.joins import hint_shuffle_join, prepare_skew_join_lookup
from screenpick.operators.numbering import with_row_number
from screenpick.sources.scratch import (
    materialize,
    materialize_with_metrics,
    save_table,
    scratch_path,
    short_lived_scratch,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_HASH_HALVES = ("high", "low")
_ROOT_FINGERPRINT = bytes(15)

# Number of turns per fingerprint segment, and number of consecutive ids serialized into one string.
_SEGMENT_TURNS, _SEGMENT_IDS = 4_096, 4_096
_DIGESTS_PER_BATCH = 10_000


def prefix_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None, task_nodes: int | None = None
) -> DataFrame:
    """Return one row per node of the trie of ``(conv_id, turn, role, text)``, with an empty root at ``depth`` 0.

    A node's members are the ``n_convs`` conversations with that prefix, and ``conv_id`` is the smallest member id.
    ``parent_conv_id`` identifies the parent in the same way. ``n_children`` counts its children, and ``n_leaves`` the
    leaves in its subtree. ``saved_tokens`` is the subtree sum of each node's last-turn word count times
    ``n_convs - 1``. ``ends_sha256`` hashes the ascending, comma-separated ids of the members that end at the node.

    Turns are ordered by ``turn``, nulls first, with ties broken by content digest. Duplicate rows count as separate
    turns. A null role or text is treated as empty, and texts are never truncated. Rows with a null ``conv_id`` are
    dropped, and other columns are ignored, regardless of name. ``conv_ids`` may list additional conversations, which
    have no turns and end at the root. The result is empty if there are no conversations.
    """
    spark = turns.sparkSession
    output_path = scratch_path(spark, "prefix-trie")
    with short_lived_scratch(spark):
        paths = materialize(_build_prefix_paths(turns, conv_ids))
        prefixes = materialize(
            paths.groupBy("node", "parent", "depth").agg(
                expr("min(path) AS path"),
                expr("count(*) AS n_convs"),
                expr("(count(*) - 1) * max(n_words) AS saved_tokens"),
                # A node's weight is its member count, so the subtree weight is its members' turns from this depth on.
                expr("sum(n_turns - depth + 1) AS weight"),
            )
        )
        child_counts = prefixes.groupBy(col("parent").alias("node")).agg(
            count("*").alias("n_children")
        )
        nodes = prefixes.join(
            hint_shuffle_join(child_counts), "node", "left"
        ).withColumn("n_children", zeroifnull("n_children"))
        nodes = nodes.withColumns(
            {
                "n_leaves": expr("bigint(n_children = 0)"),
                "component": lit(_ROOT_FINGERPRINT),
            }
        )
        nodes, n_nodes = materialize_with_metrics(nodes, "count(*)")

        rollup_cols = ["n_leaves", "saved_tokens"]
        subtree_totals = subtree_sums(nodes, paths, rollup_cols, n_nodes, task_nodes)
        # A single-member parent has the same conversation id as its child, so it needs no lookup.
        shared_parents = nodes.where("n_convs > 1").selectExpr(
            "node AS parent", "path AS parent_path"
        )
        node_stats = (
            nodes.drop(*rollup_cols)
            .join(prepare_skew_join_lookup(shared_parents), "parent", "left")
            .join(hint_shuffle_join(subtree_totals), "node")
            .join(
                hint_shuffle_join(_digest_terminal_ids(paths.where("depth = n_turns"))),
                "node",
                "left",
            )
        )
        report = node_stats.selectExpr(
            "path AS conv_id",
            "depth",
            "if(depth = 0, NULL, coalesce(parent_path, path)) AS parent_conv_id",
            "n_convs",
            "n_children",
            *rollup_cols,
            "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256",
        )
        return save_table(report, output_path)


def _build_prefix_paths(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return ``(path, depth, n_turns, n_words, node, parent)`` for every conversation prefix, including the root."""
    role = coalesce(col("role").cast("string"), lit(""))
    conv_id = col("conv_id").cast("bigint").alias("path")
    content_hash = unhex(
        sha2(
            concat(octet_length(role).cast("string"), lit(":"), role, text_or_empty()),
            256,
        )
    )
    n_words = regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("bigint")
    valid_turns = turns.where("conv_id IS NOT NULL")
    digests = valid_turns.select(
        conv_id, "turn", content_hash.alias("said"), n_words.alias("n_words")
    )
    numbered_turns = with_row_number(
        materialize(digests), ["path", "turn", "said"], "place"
    )

    positions = numbered_turns.select("path", "place")
    if conv_ids is not None:
        positions = positions.union(
            conv_ids.where("conv_id IS NOT NULL").select(conv_id, lit(None))
        )
    conv_ranges = materialize(
        positions.groupBy("path").agg(
            F.min("place").alias("first"), count("place").alias("n_turns")
        )
    )
    turn_hashes = numbered_turns.join(
        hint_shuffle_join(conv_ranges), "path"
    ).selectExpr(
        "path",
        "place - first + 1 AS depth",
        f"depth div {_SEGMENT_TURNS} AS segment",
        "n_turns",
        "n_words",
        "sha2(concat(said, binary(string(depth))), 256) AS step",
        "bigint(conv(left(step, 15), 16, 10)) AS high",
        "bigint(conv(right(step, 15), 16, 10)) AS low",
    )

    segments = turn_hashes.where(f"n_turns >= {_SEGMENT_TURNS}").groupBy(
        "path", "segment"
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_hashes = segments.agg(
        *(bit_xor(half).alias(half) for half in _HASH_HALVES)
    ).select(
        "path",
        "segment",
        *(
            bit_xor(half).over(preceding_window).alias(f"earlier_{half}")
            for half in _HASH_HALVES
        ),
    )
    running_window = (
        Window.partitionBy("path", "segment")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    node_halves = [
        bit_xor(half).over(running_window).bitwiseXOR(zeroifnull(f"earlier_{half}"))
        for half in _HASH_HALVES
    ]
    parent_halves = [
        node_half.bitwiseXOR(col(half))
        for node_half, half in zip(node_halves, _HASH_HALVES, strict=True)
    ]
    non_root_nodes = turn_hashes.join(
        prepare_skew_join_lookup(preceding_hashes), ["path", "segment"], "left"
    ).select(
        "path",
        "depth",
        "n_turns",
        "n_words",
        _fingerprint(node_halves).alias("node"),
        _fingerprint(parent_halves).alias("parent"),
    )
    return non_root_nodes.union(
        conv_ranges.select(
            "path", lit(0), "n_turns", lit(0), lit(_ROOT_FINGERPRINT), lit(None)
        )
    )


def _fingerprint(halves: list[Column]) -> Column:
    return unhex(concat(*(lpad(F.hex(half), 15, "0") for half in halves)))


def _digest_terminal_ids(terminal_nodes: DataFrame) -> DataFrame:
    """Return ``(node, ends_sha256)``. Id ranges are sorted and serialized in parallel, then stream-hashed in order."""

    def iter_node_digests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[bytes, str]]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for node, node_rows in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256()
            for i, (_, ids) in enumerate(node_rows):
                digest.update((f",{ids}" if i else ids).encode())
            yield node, digest.hexdigest()

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_node_digests(batches), _DIGESTS_PER_BATCH):
            yield pa.record_batch(
                list(zip(*rows, strict=True)), ["node", "ends_sha256"]
            )

    id_ranges = terminal_nodes.groupBy(
        "node", expr(f"path div {_SEGMENT_IDS} AS range")
    )
    id_chunks = id_ranges.agg(
        expr(
            "array_join(cast(sort_array(collect_list(path)) AS array<string>), ',') AS ids"
        )
    )
    sorted_chunks = (
        id_chunks.repartition("node")
        .sortWithinPartitions("node", "range")
        .select("node", "ids")
    )
    return sorted_chunks.mapInArrow(digest_partition, "node binary, ends_sha256 string")
