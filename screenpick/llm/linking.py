"""Build connected components of similar texts from candidate buckets, independent of the bucketing method.

Two documents are candidates if they share a bucket and each one's ``size`` (shingle count) is at most the other's
``reach`` (the largest size it can match). Candidate pairs are never materialized as rows, and no bucket is capped.

1. Documents with identical shingle sets are deduplicated first, so each set is processed once.
2. Each document is compared with up to two anchors, the minimum id in its smallest bucket and the minimum id across
   all its buckets, and with those anchors' other documents in the same tile. This connects even a billion
   near-duplicates in one pass.
3. A bucket that still has many unconnected documents comes from a common passage or from divergent versions of one
   text. A single aggregation counts how many of each member's shingles occur in any other component. This tightens
   its ``reach`` and prunes whole groups at once.
4. In buckets that still span components, those components are compared exhaustively in tiles of bounded size.

A candidate pair is therefore skipped only if it is already connected or provably below the threshold. Work is
quadratic only among documents still unconnected after all these steps, and is then distributed over many tasks.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from screenpick.llm.components import connected_components
from screenpick.llm.meetings import (
    DEDICATED_BLOCK_THRESHOLD,
    TileAssignments,
    assign_tiles,
    assign_tiles_with_anchors,
)
from screenpick.llm.shingles import as_ratio, exact_shingle_sets, find_shared_tokens
from screenpick.operators.joins import (
    broadcast_if_small,
    hint_shuffle_join,
    prepare_skew_join_lookup,
)
from screenpick.sources.scratch import materialize, materialize_with_metrics

# Above this many members outside a bucket's largest component, counting shingles is cheaper than comparing all pairs.
_LARGE_BUCKET_THRESHOLD = 8

# A bucket holding this fraction of a cohort generates candidates for the whole cohort. Does not affect results.
_MIN_SHARED_FRACTION = 1 / 4


@dataclass(frozen=True)
class Linker:
    """Links ``texts`` of ``(doc_id, text)`` whose shingle sets have a Jaccard similarity of at least ``threshold``."""

    texts: DataFrame
    shingle_words: int
    threshold: float

    def copies(self, shingle_sets: DataFrame) -> DataFrame:
        """Return ``(doc_id, original)`` for each document with the same shingle set as one with a smaller id.

        The input has columns ``(doc_id, digest, load)``. Digests only identify candidates: each duplicate is
        verified against its original, and no original is itself a duplicate.
        """
        shingle_words = self.shingle_words

        def verify_duplicates(tile: pa.Table) -> pa.Table:
            ids = tile["doc_id"].to_numpy()
            normalized = pc.ascii_lower(
                tile["text"].combine_chunks()
            ).dictionary_encode()
            encoded_sets = pa.array(
                map(bytes, exact_shingle_sets(normalized.dictionary, shingle_words))
            ).dictionary_encode()
            set_ids = encoded_sets.indices.take(normalized.indices).to_numpy()
            original_ids = ids[np.unique(set_ids, return_index=True)[1]][set_ids]
            return pa.table({"doc_id": ids, "original": original_ids}).filter(
                ids != original_ids
            )

        groups = (
            shingle_sets.where("digest IS NOT NULL")
            .groupBy("digest")
            .agg(expr("min(doc_id) host"), count("*"))
        )
        duplicate_digests = prepare_skew_join_lookup(
            groups.toDF("digest", "host", "n_docs").where("n_docs > 1")
        )
        assignments = assign_tiles_with_anchors(
            shingle_sets.join(duplicate_digests, "digest").select(
                "doc_id", "load", "host"
            )
        )
        return materialize(
            assignments.in_tiles(
                assignments.with_texts(self.texts),
                verify_duplicates,
                "doc_id bigint, original bigint",
            )
        )

    def components(
        self, members: DataFrame, find_edges: Callable[[TileAssignments], DataFrame]
    ) -> DataFrame:
        """Return ``(node, root)`` for each linked, non-root document in ``(bucket, doc_id, load, size, reach)``.

        ``find_edges`` compares the documents in each tile and returns the linked pairs of ``component`` values.
        """
        members = _filter_candidate_members(members)
        anchors_expr = "array(min_by(smallest, struct(n_members, smallest)), min(smallest)) AS hosts"
        docs = members.groupBy("doc_id", "load").agg(expr(anchors_expr))
        doc_anchors = docs.selectExpr(
            "doc_id", "load", "posexplode(array_distinct(hosts)) AS (choice, host)"
        )
        assignments = assign_tiles_with_anchors(doc_anchors)
        singletons = assignments.rows.selectExpr(
            "tile", "doc_id", "doc_id AS component"
        )
        roots = connected_components(find_edges(assignments._replace(rows=singletons)))

        primary_tiles = assignments.rows.where("choice = 0").join(
            hint_shuffle_join(roots), expr("doc_id = node"), "left"
        )
        labelled = members.join(
            prepare_skew_join_lookup(
                primary_tiles.selectExpr(
                    "doc_id", "tile", "coalesce(root, doc_id) component"
                )
            ),
            "doc_id",
        )
        in_large_bucket = f"n_strangers > {_LARGE_BUCKET_THRESHOLD}"
        unresolved, n_unresolved, n_in_large_buckets = materialize_with_metrics(
            _find_unresolved_members(labelled),
            "count(*)",
            f"count_if({in_large_bucket})",
        )
        if not n_unresolved:
            return roots
        if n_in_large_buckets:
            unresolved = materialize(
                self._thinned(unresolved.where(in_large_bucket)).union(
                    unresolved.where(f"NOT {in_large_bucket}")
                )
            )
        assignments = assign_tiles(_plan_comparisons(unresolved))
        return (
            connected_components(roots.union(find_edges(assignments)))
            if assignments.n_rows
            else roots
        )

    def _thinned(self, members: DataFrame) -> DataFrame:
        """Tighten ``reach`` using the shingles shared with other components, and drop members that cannot match."""
        numerator, denominator = as_ratio(self.threshold)
        distinct_docs = members.selectExpr(
            "doc_id", "component AS group", "size"
        ).distinct()
        docs, n_docs, n_shingles = materialize_with_metrics(
            distinct_docs, "count(*)", "sum(size)"
        )
        texts = self.texts.join(broadcast_if_small(docs, n_docs), "doc_id")
        shared_shingles = find_shared_tokens(texts, self.shingle_words, n_shingles)
        with_counts = members.join(
            prepare_skew_join_lookup(shared_shingles.groupBy("doc_id").count(), n_docs),
            "doc_id",
        )
        bounded = with_counts.withColumn(
            "reach",
            expr(
                f"least(reach, count * {denominator + numerator} div {numerator} - size)"
            ),
        )
        return bounded.where(f"reach * {denominator} >= size * {numerator}").select(
            members.columns
        )


def assign_component_ids(
    shingle_sets: DataFrame, duplicates: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for every document. Duplicates get their original's component."""
    nodes = shingle_sets.join(
        hint_shuffle_join(duplicates), "doc_id", "left"
    ).withColumn("node", coalesce("original", "doc_id"))
    joined = nodes.join(broadcast_if_small(roots, roots.count()), "node", "left")
    return joined.selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(root, node) AS component_id"
    )


def _filter_candidate_members(members: DataFrame) -> DataFrame:
    """Keep members that may have a match in their bucket, adding the bucket's ``smallest`` id and ``n_members``."""
    bucket_stats = members.groupBy("bucket").agg(
        expr("min(doc_id) AS smallest"),
        expr("count(*) AS n_members"),
        expr("min(size) AS least_size"),
        expr("max(reach) AS most_reach"),
    )
    candidate_buckets = prepare_skew_join_lookup(
        bucket_stats.where("n_members > 1 AND least_size <= most_reach")
    )
    candidates = members.join(candidate_buckets, "bucket").where(
        "least_size <= reach AND size <= most_reach"
    )
    return materialize(candidates.drop("least_size", "most_reach"))


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components and tiles.

    ``n_strangers`` counts the members outside the bucket's largest component.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        count("*").alias("n"), F.min("tile").alias("low"), F.max("tile").alias("high")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        expr("sum(n) - max(n) AS n_strangers"),
        expr("count(*) > 1 AND min(low) < max(high) AS unsettled"),
    )
    return members.drop("tile", "smallest").join(
        prepare_skew_join_lookup(bucket_stats.where("unsettled").drop("unsettled")),
        "bucket",
    )


def _plan_comparisons(members: DataFrame) -> DataFrame:
    """Plan the comparison groups that resolve all buckets: one per cohort pair, however many buckets it shares.

    Near-duplicates share most of their buckets and would each find the same cohorts in all of them. So when a bucket
    holds at least ``_MIN_SHARED_FRACTION`` of a cohort, one summary row probes for candidates and the whole cohort
    is compared. Otherwise documents probe individually, so a document similar to only a few members of a huge
    cohort is compared with just those.
    """
    cohorts, n_docs = materialize_with_metrics(_assign_cohorts(members), "count(*)")
    cohort_members = members.join(
        broadcast_if_small(cohorts.select("doc_id", "party"), n_docs), "doc_id"
    )
    cohort_sizes = prepare_skew_join_lookup(
        cohorts.groupBy("party").agg(expr("count(*) AS n_docs")), n_docs
    )
    summaries, n_summaries = materialize_with_metrics(
        _summarize_cohort_buckets(cohort_members).join(cohort_sizes, "party"),
        "count(*)",
    )
    cohort_probes = summaries.where(
        col("n_present") >= col("n_docs") * _MIN_SHARED_FRACTION
    )
    join_keys = ["bucket", "party"]
    doc_probes = cohort_members.join(
        broadcast_if_small(cohort_probes.select(join_keys), n_summaries),
        join_keys,
        "left_anti",
    )

    other_cohorts = summaries.selectExpr(
        "bucket", "party other", "size least_size", "reach most_reach", "component sole"
    )
    candidates, n_cohort_pairs = materialize_with_metrics(
        doc_probes.unionByName(cohort_probes, allowMissingColumns=True)
        .join(broadcast_if_small(other_cohorts, n_summaries), "bucket")
        .where(
            "least_size <= reach AND size <= most_reach AND coalesce(sole != component, true)"
        )
        .select("party", "other", "doc_id")
        .distinct(),
        "count_if(doc_id IS NULL)",
    )
    cohort_candidates = cohorts.join(
        broadcast_if_small(
            candidates.where("doc_id IS NULL").drop("doc_id"), n_cohort_pairs
        ),
        "party",
    )
    doc_candidates = candidates.drop("party").join(
        broadcast_if_small(cohorts, n_docs), "doc_id"
    )
    group_expr = "xxhash64(least(party, other), greatest(party, other)) AS meeting"
    side_expr = "int(party > other) - int(party < other) AS side"
    return (
        cohort_candidates.unionByName(doc_candidates)
        .selectExpr(group_expr, side_expr, "doc_id", "component", "load")
        .distinct()
    )


def _assign_cohorts(members: DataFrame) -> DataFrame:
    """Return ``(doc_id, component, load, party)`` for each document, where ``party`` is its cohort id.

    A large component forms its own cohort and is never compared with itself, so a few unconnected documents cost
    one pass over a huge component. Every other document is assigned to the cohort of its largest bucket.
    """
    largest_bucket = expr("max_by(bucket, struct(n_members, bucket)) AS crowd")
    docs, total_load = materialize_with_metrics(
        members.groupBy("doc_id", "component", "load").agg(largest_bucket),
        "coalesce(sum(load), 0)",
    )
    large_components = (
        docs.groupBy("component")
        .agg(F.sum("load").alias("heavy"))
        .where(col("heavy") >= DEDICATED_BLOCK_THRESHOLD)
    )
    joined = docs.join(
        prepare_skew_join_lookup(
            large_components, ceil(total_load / DEDICATED_BLOCK_THRESHOLD)
        ),
        "component",
        "left",
    )
    return joined.selectExpr(
        "doc_id", "component", "load", "if(heavy IS NULL, crowd, component) AS party"
    )


def _summarize_cohort_buckets(cohort_members: DataFrame) -> DataFrame:
    """Aggregate by bucket and cohort: member count, minimum size, maximum reach, and component (null if several)."""
    return cohort_members.groupBy("bucket", "party").agg(
        expr("count(*) AS n_present"),
        expr("min(size) AS size"),
        expr("max(reach) AS reach"),
        expr("if(min(component) = max(component), min(component), NULL) AS component"),
    )
