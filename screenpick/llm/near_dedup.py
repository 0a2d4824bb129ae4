"""Near-duplicate detection using MinHash LSH banding, sequential Bayesian pruning and exact verification.

Documents that share an LSH bucket are candidates, and :mod:`screenpick.llm.linking` groups them into tiles of
bounded size. Each task first reads only a tile's signatures and prunes its candidate pairs in batches. Texts are
joined in only for documents with a remaining pair, and those pairs are verified on their full shingle sets.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from screenpick.llm.documents import select_unique_docs, deduplicate_by_id, exclude_ids
from screenpick.llm.linking import Linker, assign_component_ids
from screenpick.llm.meetings import BlockLimits, TileAssignments
from screenpick.llm.minhash import (
    SIGNATURE_TYPE,
    MinHashConfig,
    merge_similar,
    filter_candidate_pairs,
    compute_sketches,
)
from screenpick.llm.shingles import as_ratio
from screenpick.llm.words import binary_to_numpy, rebatch_by_bytes
from screenpick.operators.joins import hint_shuffle_join
from screenpick.sources.scratch import (
    materialize,
    materialize_with_metrics,
    save_table,
    scratch_path,
    short_lived_scratch,
)

_SKETCH_BATCH_BYTES = 2**19


def near_duplicates(
    docs: DataFrame,
    matching: MinHashConfig = MinHashConfig(),
    blocks: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` per document. ``kept`` marks each component's smallest id.

    Texts are split on ASCII whitespace, with A to Z lowercased, and are never truncated. A text shorter than the
    shingle size yields a single shingle. A null or blank text has no shingles and matches nothing. Rows are
    deduplicated by id, keeping the text that sorts last. Rows with a null id are dropped, and empty input returns
    no rows. Other columns are ignored, regardless of name.
    """
    spark = docs.sparkSession
    output_path = scratch_path(spark, "near-duplicates")
    with short_lived_scratch(spark):
        texts = select_unique_docs(docs)
        sets = materialize(_sketch_documents(texts, matching, blocks))
        linker = Linker(texts, matching.shingle_words, matching.threshold)
        duplicates = linker.copies(sets)
        bucket_members = _assign_lsh_buckets(
            exclude_ids(sets.where("size > 0"), duplicates), matching
        )
        roots = linker.components(
            bucket_members, partial(_find_component_links, texts, sets, matching)
        )
        return save_table(
            assign_component_ids(sets, duplicates, roots).withColumn(
                "kept", expr("doc_id = component_id")
            ),
            output_path,
        )


def drop_near_duplicates(
    docs: DataFrame, matching: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return one row, with all columns, per document that ``near_duplicates`` keeps. Null-id rows are retained."""
    return exclude_ids(
        deduplicate_by_id(docs), near_duplicates(docs, matching).where("NOT kept")
    )


def _sketch_documents(
    texts: DataFrame, matching: MinHashConfig, blocks: BlockLimits
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _SKETCH_BATCH_BYTES):
            columns = [
                batch["doc_id"],
                blocks.loads(batch["text"]),
                *compute_sketches(batch["text"], matching),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "load", "size", "digest", "signature"]
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, load double, size bigint, digest binary, signature binary",
    )


def _assign_lsh_buckets(sets: DataFrame, matching: MinHashConfig) -> DataFrame:
    """Assign each document one LSH bucket per band. ``reach`` is the largest shingle set size it could match."""
    numerator, denominator = as_ratio(matching.threshold)
    band_bytes = matching.band_hashes * SIGNATURE_TYPE.itemsize
    band_keys = (
        f"xxhash64({band}, substring(signature, {band * band_bytes + 1}, {band_bytes}))"
        for band in range(matching.n_bands)
    )
    bucket_expr = f"explode(array({', '.join(band_keys)})) AS bucket"
    max_size_expr = f"size * {denominator} div {numerator} AS reach"
    return sets.selectExpr(bucket_expr, "doc_id", "load", "size", max_size_expr)


def _find_component_links(
    texts: DataFrame, sets: DataFrame, matching: MinHashConfig, visits: TileAssignments
) -> DataFrame:
    """Find the edges between connected components within each tile."""

    def prune_candidates(tile: pa.Table) -> pa.Table:
        components = tile["component"].to_numpy()
        signatures = binary_to_numpy(
            tile["signature"].combine_chunks(), SIGNATURE_TYPE
        )[0].reshape(len(tile), -1)
        pair_mask = np.triu(components[:, None] != components)
        left_idx, right_idx = filter_candidate_pairs(signatures, pair_mask, matching)
        pair_mask[:] = False
        pair_mask[left_idx, right_idx] = True
        candidate_idx = np.flatnonzero(pair_mask.any(axis=0) | pair_mask.any(axis=1))
        bitmaps = pa.array(
            map(
                bytes,
                np.packbits(pair_mask[np.ix_(candidate_idx, candidate_idx)], axis=1),
            ),
            pa.binary(),
        )
        return (
            tile.select(["tile", "doc_id", "component"])
            .take(candidate_idx)
            .append_column("partners", bitmaps)
        )

    def verify_candidates(tile: pa.Table) -> pa.Table:
        bitmaps = binary_to_numpy(tile["partners"].combine_chunks(), np.uint8)[
            0
        ].reshape(len(tile), -1)
        pair_mask = np.unpackbits(bitmaps, axis=1, count=len(tile)).view(bool)
        components = tile["component"].to_numpy()
        merged = merge_similar(
            tile["text"].combine_chunks(), pair_mask, components, matching
        )
        return pa.table(
            list(
                np.unique(
                    np.stack([components, merged])[:, components != merged], axis=1
                )
            ),
            ["node", "root"],
        )

    with_signatures = visits.rows.join(
        hint_shuffle_join(sets.select("doc_id", "signature")), "doc_id"
    )
    pruned = visits.in_tiles(
        with_signatures,
        prune_candidates,
        "tile bigint, doc_id bigint, component bigint, partners binary",
    )
    candidates = TileAssignments(
        *materialize_with_metrics(pruned, "count(*)"), visits.n_tasks
    )
    return candidates.in_tiles(
        candidates.with_texts(texts), verify_candidates, "node bigint, root bigint"
    )
