"""An exact Jaccard self-join on word shingles, using prefix filtering with token combinations.

Shingles (*tokens*) are counted across the corpus and sorted by ascending frequency. The threshold limits how many
tokens a matching document can be missing, so any matching pair shares a token early in that order. Rare tokens are
selective enough to index individually, but frequent ones would generate too many candidates. Frequent tokens are
therefore indexed in pairs and very frequent ones in triples, and the prefix is extended until a shared combination
is guaranteed (based on the k-wise signatures of Wang et al., 2016).

Enumerating all combinations in a prefix would be quadratic in text length, so each frequency class is
hash-partitioned into *cells* (more for longer texts) and tokens are only combined within a cell. Until two documents
share k tokens in a cell, each token after the cell's first k - 1 implies one missing from the other document. This
count determines the prefix length and bounds the size of a match at each signature, which prunes pairs that only
share boilerplate.

Documents that share a signature are grouped into bounded tiles (see :mod:`screenpick.llm.linking`) and verified on
their full, unhashed shingle sets. There are no false negatives, and hash collisions cause no false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from screenpick.llm.documents import select_unique_docs, exclude_ids
from screenpick.llm.linking import Linker, assign_component_ids
from screenpick.llm.meetings import BlockLimits, TileAssignments
from screenpick.llm.shingles import (
    as_ratio,
    exact_shingle_sets,
    hashed_shingle_sets,
    digest_shingle_sets,
    find_shared_tokens,
)
from screenpick.llm.words import combine, offsets, concat_ranges, rebatch_by_bytes
from screenpick.matrix.blocks import group_indices_by_key
from screenpick.sources.scratch import (
    materialize,
    materialize_with_metrics,
    save_table,
    scratch_path,
    short_lived_scratch,
)

_INDEX_COLUMNS = ["bucket", "doc_id", "load", "size", "reach"]

# Shingles in more than ``_DENSE_SHARE`` of a tile's documents are counted with a dense matrix product,
# in chunks of ``_DENSE_COLUMNS``.
_DENSE_SHARE, _DENSE_COLUMNS = 1 / 16, 4_096


@dataclass(frozen=True)
class JaccardJoin:
    """Join settings. Two texts match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    A token is combined with one additional token for each of the ``class_bounds`` that its frequency exceeds.
    Neither ``class_bounds`` nor ``blocks`` affects the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    class_bounds: tuple[int, ...] = (16, 65_536)
    blocks: BlockLimits = BlockLimits(n_docs=512, n_bytes=2**20)

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must lie above 0 and be at most 1")


def similarity_classes(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for each document.

    ``component_id`` is the smallest id in the document's connected component of the similarity graph.

    Texts are ASCII-lowercased, split on ASCII whitespace and never truncated. A text shorter than a shingle counts
    as one shingle. Null and blank texts have no shingles and match nothing. The threshold is inclusive. Rows that
    share an id count as one document, using the text that sorts last. Rows with a null id are omitted, and empty
    input gives an empty result. Other columns are ignored, regardless of their names.
    """

    def summarize_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            shingle_sets = hashed_shingle_sets(batch["text"], config.shingle_words)
            columns = [
                batch["doc_id"],
                list(map(len, shingle_sets)),
                config.blocks.loads(batch["text"]),
                digest_shingle_sets(shingle_sets),
            ]
            yield pa.record_batch(columns, ["doc_id", "size", "load", "digest"])

    def find_edges(assignments: TileAssignments) -> DataFrame:
        return assignments.in_tiles(
            assignments.with_texts(texts),
            lambda tile: _verify_tile_candidates(tile, config),
            "node bigint, root bigint",
        )

    spark = docs.sparkSession
    output_path = scratch_path(spark, "similarity-classes")
    with short_lived_scratch(spark):
        texts = select_unique_docs(docs)
        summaries = texts.mapInArrow(
            summarize_shingles, "doc_id bigint, size bigint, load double, digest binary"
        )
        doc_stats, n_shingles = materialize_with_metrics(
            summaries, "coalesce(sum(size), 0)"
        )
        linker = Linker(texts, config.shingle_words, config.threshold)
        duplicates = linker.copies(doc_stats)
        representatives = exclude_ids(texts, duplicates).withColumn(
            "group", col("doc_id")
        )
        index = _build_signature_index(
            find_shared_tokens(representatives, config.shingle_words, n_shingles),
            doc_stats,
            config,
        )
        return save_table(
            assign_component_ids(
                doc_stats, duplicates, linker.components(materialize(index), find_edges)
            ),
            output_path,
        )


def prefix_signatures(
    sizes: np.ndarray,
    doc_offsets: np.ndarray,
    tokens: np.ndarray,
    frequencies: np.ndarray,
    config: JaccardJoin,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, hash and reach of each prefix signature.

    The reach is the size of the largest matching document for which this can be the first shared signature.

    Document n has ``sizes[n]`` shingles. Those that also occur in other documents are
    ``tokens[doc_offsets[n]:doc_offsets[n + 1]]``, in global token order. A pair's cell count depends on the scale
    (floor of log2) of its smaller size, so a document emits signatures for every scale a smaller match could have.
    """
    numerator, denominator = as_ratio(config.threshold)
    min_overlap = -(-sizes * numerator // denominator)
    min_scale, max_scale = (
        np.frexp(size)[1].astype(np.int64) - 1 for size in (min_overlap, sizes)
    )
    doc_idx = np.repeat(np.arange(len(sizes)), max_scale - min_scale + 1)
    scale = concat_ranges(min_scale, max_scale - min_scale + 1)
    # Limit the cell count so that at most half of a matching pair's shared tokens can fail to form a combination.
    total_extra_tokens = len(config.class_bounds) * (len(config.class_bounds) + 1) // 2
    n_cells = (numerator << scale) // (denominator * 2 * max(total_extra_tokens, 1))

    lengths = np.diff(doc_offsets)[doc_idx]
    prefix_idx = np.repeat(np.arange(len(doc_idx)), lengths)
    token_idx = concat_ranges(doc_offsets[doc_idx], lengths)
    hashes = combine(tokens[token_idx].view(np.uint64), np.uint64(1))
    n_extra_tokens = np.searchsorted(config.class_bounds, frequencies[token_idx]) * (
        n_cells[prefix_idx] > 0
    )
    cell = (hashes >> np.uint64(1)).view(np.int64) % np.maximum(n_cells[prefix_idx], 1)

    cell_order = np.lexsort((cell, n_extra_tokens, prefix_idx))
    keys = np.stack([prefix_idx, n_extra_tokens, cell])[:, cell_order]
    is_cell_start = (np.diff(keys, prepend=-1) != 0).any(axis=0)
    cell_start, sorted_pos = np.empty((2, len(prefix_idx)), np.int64)
    cell_start[cell_order] = np.flatnonzero(is_cell_start)[np.cumsum(is_cell_start) - 1]
    sorted_pos[cell_order] = np.arange(len(prefix_idx))

    implies_mismatch = sorted_pos - cell_start >= n_extra_tokens
    cum_mismatches = offsets(implies_mismatch)
    min_mismatches = (
        cum_mismatches[:-1]
        + (sizes[doc_idx] - lengths - cum_mismatches[offsets(lengths)[:-1]])[prefix_idx]
    )
    last_idx = np.flatnonzero(
        implies_mismatch
        & (min_mismatches <= (sizes - min_overlap)[doc_idx[prefix_idx]])
    )

    # Build each signature backwards from its last token, adding tokens from earlier positions in the same cell.
    signature, earliest_pos = (
        combine(hashes[last_idx], scale[prefix_idx[last_idx]].view(np.uint64)),
        sorted_pos[last_idx],
    )
    for n_added in range(len(config.class_bounds)):
        is_incomplete = n_extra_tokens[last_idx] > n_added
        n_choices = np.where(is_incomplete, earliest_pos - cell_start[last_idx], 1)
        earliest_pos = concat_ranges(cell_start[last_idx], n_choices)
        last_idx, signature, is_incomplete = (
            np.repeat(values, n_choices)
            for values in (last_idx, signature, is_incomplete)
        )
        signature = np.where(
            is_incomplete,
            combine(signature, hashes[cell_order[earliest_pos]]),
            signature,
        )
    signature_doc = doc_idx[prefix_idx[last_idx]]
    return (
        signature_doc,
        signature.view(np.int64),
        (sizes[signature_doc] - min_mismatches[last_idx])
        * (denominator + numerator)
        // numerator
        - sizes[signature_doc],
    )


def pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes for sets of small integers. The diagonal is undefined."""
    n_sets, members = len(sets), np.concatenate(sets)
    set_idx = np.repeat(np.arange(n_sets), list(map(len, sets)))
    frequencies = np.bincount(members)[members]
    is_dense = frequencies > max(n_sets * _DENSE_SHARE, 2)

    rare_idx = np.flatnonzero((frequencies > 1) & ~is_dense)
    rare_idx = rare_idx[np.argsort(members[rare_idx])]
    rare_members = np.append(members[rare_idx], -1)
    rare_set_idx = set_idx[rare_idx]
    counts = np.zeros(n_sets * n_sets, np.int64)
    positions = np.arange(len(rare_idx))
    gap = 1
    while len(
        positions := positions[rare_members[positions + gap] == rare_members[positions]]
    ):
        np.add.at(
            counts, rare_set_idx[positions] * n_sets + rare_set_idx[positions + gap], 1
        )
        gap += 1
    counts = counts.reshape(n_sets, n_sets) + counts.reshape(n_sets, n_sets).T

    rows = set_idx[is_dense]
    columns = np.unique(members[is_dense], return_inverse=True)[1]
    for _, chunk_indices in group_indices_by_key(columns // _DENSE_COLUMNS):
        chunk_columns = columns[chunk_indices] % _DENSE_COLUMNS
        dense = np.zeros((n_sets, chunk_columns.max() + 1), np.float32)
        dense[rows[chunk_indices], chunk_columns] = 1
        counts += (dense @ dense.T).astype(np.int64)
    return counts


def _build_signature_index(
    shared_tokens: DataFrame, doc_stats: DataFrame, config: JaccardJoin
) -> DataFrame:
    """Return ``(bucket, doc_id, load, size, reach)`` for each signature of each document."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_document(batches):
            header_idx = np.flatnonzero(batch["token"].is_null())
            headers = batch.select(["doc_id", "load", "size"]).take(header_idx)
            tokens, frequencies = (
                batch[name].drop_null().to_numpy() for name in ("token", "n_uses")
            )
            doc_offsets = np.append(
                header_idx - np.arange(len(header_idx)), len(tokens)
            )
            doc_idx, buckets, max_match_sizes = prefix_signatures(
                headers["size"].to_numpy(), doc_offsets, tokens, frequencies, config
            )
            yield pa.record_batch(
                [buckets, *headers.take(doc_idx).columns, max_match_sizes],
                _INDEX_COLUMNS,
            )

    # After sorting, each document has a header row with its size, followed by one row per token.
    rows = shared_tokens.unionByName(
        doc_stats.drop("digest").where("size > 0"), allowMissingColumns=True
    )
    sorted_rows = rows.repartition("doc_id").sortWithinPartitions(
        "doc_id", "n_uses", "token"
    )
    return sorted_rows.mapInArrow(
        compute_signatures,
        "bucket bigint, doc_id bigint, load double, size bigint, reach bigint",
    )


def _rebatch_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``doc_id`` so that no document is split across batches."""
    buffer = []
    for batch in filter(len, batches):
        ids = batch["doc_id"].to_numpy()
        if split_idx := int(np.searchsorted(ids, ids[-1])):
            yield pa.concat_batches([*buffer, batch[:split_idx]])
            buffer = []
        buffer.append(batch[split_idx:])
    if buffer:
        yield pa.concat_batches(buffer)


def _verify_tile_candidates(tile: pa.Table, config: JaccardJoin) -> pa.Table:
    """Verify a tile's pairs and return ``(node, root)`` for each component merged into one with a smaller id."""
    numerator, denominator = as_ratio(config.threshold)
    shingle_sets = exact_shingle_sets(
        tile["text"].combine_chunks(), config.shingle_words
    )
    initial_components = tile["component"].to_numpy()
    sizes = np.array(list(map(len, shingle_sets)))
    src, dst = np.nonzero(
        pairwise_intersection_sizes(shingle_sets) * (denominator + numerator)
        >= numerator * (sizes[:, None] + sizes)
    )
    component_ids, component_idx = np.unique(initial_components, return_inverse=True)
    src = component_idx[src]
    dst = component_idx[dst]
    root = np.arange(len(component_ids))
    while (is_unmerged := root[src] != root[dst]).any():
        np.minimum.at(root, root[src[is_unmerged]], root[dst[is_unmerged]])
        while not np.array_equal(next_root := root[root], root):
            root = next_root
    return pa.table({"node": component_ids, "root": component_ids[root]}).filter(
        component_ids != component_ids[root]
    )
