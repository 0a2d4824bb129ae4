"""Exact deduplication using an extendible hash index on shared storage.

The leading bits of a text's hash key select a directory slot, which points to a bucket. A bucket is a
key range, stored as one Parquet page and written by a single task. A bucket that would overflow is split
on the next bit, and the directory doubles if the bucket's local depth then exceeds the global depth.
Keys are only used for partitioning: hash collisions are resolved by chaining and comparing text bytes.

Duplicates within an input batch are pre-aggregated into one entry, which is shuffled without their ids.
This limits skew: even for a billion copies, a task receives one entry per batch and keeps one in memory.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, lit, shiftright
from pyspark.sql.pandas.types import from_arrow_schema

from screenpick.llm.documents import select_unique_docs, deduplicate_by_id, exclude_ids
from screenpick.llm.words import as_bytes
from screenpick.operators.joins import hint_shuffle_join
from screenpick.sources.files import list_names, new_output, temporary_folder
from screenpick.sources.scratch import materialize, scratch_path

KEY_BITS = 63

# The directory has 8 to about a million slots. Beyond that, buckets grow and their tasks spill to disk.
_FIRST_DEPTH, _LAST_DEPTH = 3, 20
_OUTPUT_BATCH_BYTES = 2**22

# An entry represents ``group_size`` identical texts, and its ``entry_id`` is the largest of their ids.
# ``known`` is true if the text was in the index before the insert that wrote the entry.
_ENTRY_FIELDS = [
    *((name, pa.int64()) for name in ("key", "entry_id", "group_size")),
    ("known", pa.bool_()),
    ("text", pa.binary()),
]
_ENTRY_COLUMNS = [name for name, _ in _ENTRY_FIELDS]
_STAGED_SCHEMA = pa.schema(
    [*_ENTRY_FIELDS, ("n_bytes", pa.int64()), ("doc_id", pa.int64())]
)
_PAGE_SCHEMA = pa.schema(
    [
        *_ENTRY_FIELDS,
        ("n_bytes", pa.int64()),
        ("keep_id", pa.int64()),
        ("text_sha256", pa.string()),
    ]
)
_ENTRY_OVERHEAD_BYTES = 100


@dataclass(frozen=True)
class BucketDirectory:
    """An extendible hash directory that stores the local depth (key bits used) of each slot's bucket.

    A bucket id is a 1 bit followed by the bucket's key prefix, so it is stable when the directory doubles.
    """

    local_depths: np.ndarray

    @classmethod
    def of(cls, buckets: Iterable[int]) -> Self:
        depths = np.array(
            [bucket.bit_length() - 1 for bucket in sorted(buckets, key=bin)]
        )
        return cls(np.repeat(depths, 1 << (depths.max() - depths)))

    @property
    def depth(self) -> int:
        return len(self.local_depths).bit_length() - 1

    @property
    def buckets(self) -> np.ndarray:
        """The bucket id of each slot."""
        return np.arange(1 << self.depth, 2 << self.depth) >> (
            self.depth - self.local_depths
        )

    def split(self, prefix_bytes: np.ndarray, capacity: int) -> Self:
        """Split buckets until each fits in ``capacity`` or covers a single key prefix.

        ``prefix_bytes`` holds the total bytes in each of a set of equal-width key ranges.
        """
        bucket_idx = np.unique(self.buckets, return_inverse=True)[1]
        bucket_sizes = np.bincount(
            bucket_idx, prefix_bytes.reshape(len(bucket_idx), -1).sum(axis=1)
        )[bucket_idx]
        needs_split = (bucket_sizes > capacity) & (
            1 << self.local_depths < len(prefix_bytes)
        )
        if not needs_split.any():
            return self
        depths = self.local_depths + needs_split
        return type(self)(
            np.repeat(depths, 2) if depths.max() > self.depth else depths
        ).split(prefix_bytes, capacity)


@dataclass(frozen=True)
class TextIndex:
    """An index of distinct texts, stored in a folder shared by all executors. Supports one writer at a time.

    Each insert adds a numbered version, which is visible only once complete. A version holds the batch's results,
    the new directory and the pages of the buckets affected by the batch. Other pages are not rewritten.
    """

    spark: SparkSession
    path: str
    bucket_bytes: int = 2**25
    hash_bits: int = KEY_BITS

    def insert(self, docs: DataFrame, batch_id: str) -> DataFrame:
        """Insert documents with new ids and return their ``find_exact_duplicates`` rows, counting earlier batches.

        ``known`` indicates whether an earlier batch contained the text. Inserts are idempotent and safe to retry
        after any failure: a committed ``batch_id`` leaves the index unchanged and returns its stored results.
        """
        versions = self._versions()
        batch_hash = hashlib.sha256(batch_id.encode()).hexdigest()[:32]
        version = next(
            (name for name in versions if name.endswith(batch_hash)),
            f"{len(versions):08d}-{batch_hash}",
        )
        if version not in versions:
            with (
                temporary_folder(
                    self.spark, scratch_path(self.spark, "staged")
                ) as staging_path,
                new_output(self.spark, f"{self.path}/{version}") as pending_path,
            ):
                _deduplicate_within_batches(
                    select_unique_docs(docs), self.hash_bits
                ).write.parquet(staging_path, compression="zstd")
                staged = self.spark.read.schema(
                    from_arrow_schema(_STAGED_SCHEMA)
                ).parquet(staging_path)
                self._write_pages(
                    version, staged.where("key IS NOT NULL"), pending_path
                )
                _build_dedup_results(
                    staged, self._read([f"{pending_path}/pages"])
                ).write.parquet(f"{pending_path}/verdicts")
        return self.spark.read.parquet(f"{self.path}/{version}/verdicts")

    def pages(self) -> dict[int, str | None]:
        """Map each bucket to the version that holds its page, or to ``None`` if it has no page."""
        if versions := self._versions():
            return dict(
                self.spark.read.parquet(
                    f"{self.path}/{versions[-1]}/directory"
                ).collect()
            )
        return dict.fromkeys(range(1 << _FIRST_DEPTH, 2 << _FIRST_DEPTH))

    def _versions(self) -> list[str]:
        return [
            name for name in list_names(self.spark, self.path) if name[:8].isdigit()
        ]

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(_PAGE_SCHEMA)).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write_pages(self, version: str, entries: DataFrame, output_path: str) -> None:
        pages = self.pages()
        directory = BucketDirectory.of(pages)
        prefix_bytes = _bytes_per_prefix(entries, directory.depth)
        affected_buckets = np.unique(directory.buckets[prefix_bytes > 0]).tolist()
        entries = entries.drop("doc_id")
        if page_paths := [
            f"{self.path}/{pages[bucket]}/pages/bucket={bucket}"
            for bucket in affected_buckets
            if pages[bucket]
        ]:
            existing_entries = (
                self._read(page_paths)
                .where("entry_id = keep_id")
                .withColumn("known", lit(True))
            )
            entries = entries.union(existing_entries.select(entries.columns))

        extra_bits = int(prefix_bytes.max() // self.bucket_bytes).bit_length() + 2
        prefix_bytes = _bytes_per_prefix(
            entries, min(directory.depth + extra_bits, _LAST_DEPTH)
        )
        directory = directory.split(prefix_bytes, self.bucket_bytes)
        target_buckets = np.unique(
            directory.buckets[
                prefix_bytes.reshape(1 << directory.depth, -1).any(axis=1)
            ]
        )
        pages = {bucket: pages.get(bucket) for bucket in directory.buckets.tolist()}
        pages |= dict.fromkeys(target_buckets.tolist(), version)

        records = _merge_into_buckets(entries, directory, target_buckets)
        records.write.parquet(
            f"{output_path}/pages", partitionBy="bucket", compression="zstd"
        )
        manifest = pa.table(
            {"bucket": list(pages), "version": pa.array(pages.values(), pa.string())}
        )
        self.spark.createDataFrame(manifest).coalesce(1).write.parquet(
            f"{output_path}/directory"
        )


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = TextIndex.bucket_bytes
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for each document, using a temporary index.

    Texts of any length are compared byte for byte after ASCII lowercasing. The largest id in each duplicate group
    is kept. Null and empty texts form one group. Rows that share an id count as one document, using the text that
    sorts last. Rows with a null id are omitted, and empty input gives an empty result. Other columns are ignored,
    regardless of their names.
    """
    spark = docs.sparkSession
    with temporary_folder(spark, scratch_path(spark, "index")) as index_path:
        return materialize(
            TextIndex(spark, index_path, bucket_bytes).insert(docs, "all").drop("known")
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one full row per document kept by ``find_exact_duplicates``, plus any rows with a null id."""
    return exclude_ids(
        deduplicate_by_id(docs), find_exact_duplicates(docs).where("NOT kept")
    )


def _build_dedup_results(staged: DataFrame, page_records: DataFrame) -> DataFrame:
    distinct_texts = page_records.where("entry_id = keep_id").select(
        "keep_id", "group_size", "text_sha256", "known"
    )
    entries = page_records.select("entry_id", "keep_id").join(
        hint_shuffle_join(distinct_texts), "keep_id"
    )
    results = staged.select("doc_id", "entry_id").join(
        hint_shuffle_join(entries), "entry_id"
    )
    return results.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id = keep_id AS kept",
        "text_sha256",
        "known",
    )


def _deduplicate_within_batches(docs: DataFrame, hash_bits: int) -> DataFrame:
    """Assign each document an ``entry_id`` within its batch. Only the row with that id holds the full entry."""

    def deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            ids_by_text: dict[bytes, list[int]] = {}
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(),
                as_bytes(pc.ascii_lower(batch["text"])),
                strict=True,
            ):
                ids_by_text.setdefault(text, []).append(doc_id)
            for text, ids in ids_by_text.items():
                *duplicate_ids, entry_id = sorted(ids)
                key = (
                    xxhash.xxh3_64_intdigest(text)
                    >> (64 - hash_bits)
                    << (KEY_BITS - hash_bits)
                )
                yield key, entry_id, len(ids), False, text, len(
                    text
                ) + _ENTRY_OVERHEAD_BYTES, entry_id
                yield from (
                    (None, entry_id, None, None, None, 0, doc_id)
                    for doc_id in duplicate_ids
                )

    return docs.mapInArrow(
        lambda batches: _to_batches(deduplicate_batches(batches), _STAGED_SCHEMA),
        from_arrow_schema(_STAGED_SCHEMA),
    )


def _bytes_per_prefix(entries: DataFrame, depth: int) -> np.ndarray:
    """Return the total entry size in bytes for each key prefix of ``depth`` bits."""
    sums = entries.groupBy(shiftright("key", KEY_BITS - depth)).sum("n_bytes").toArrow()
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), 1 << depth)


def _merge_into_buckets(
    entries: DataFrame, directory: BucketDirectory, target_buckets: np.ndarray
) -> DataFrame:
    """Shuffle the entries into one partition per target bucket and deduplicate them into page records."""
    buckets = directory.buckets
    slot_lookup = pa.table(
        {
            "slot": np.arange(len(buckets)),
            "bucket": buckets,
            "owner": np.searchsorted(target_buckets, buckets),
        }
    )
    slot_lookup = broadcast(entries.sparkSession.createDataFrame(slot_lookup))
    join_condition = shiftright("key", KEY_BITS - directory.depth) == col("slot")
    partitioned = entries.join(slot_lookup, join_condition).repartitionById(
        max(len(target_buckets), 1), col("owner").cast("int")
    )
    sorted_entries = partitioned.sortWithinPartitions("key", desc("entry_id")).select(
        _ENTRY_COLUMNS
    )
    records = sorted_entries.mapInArrow(
        lambda batches: _to_batches(_deduplicate_hash_chains(batches), _PAGE_SCHEMA),
        from_arrow_schema(_PAGE_SCHEMA),
    )
    return records.join(slot_lookup, join_condition).select(
        *_PAGE_SCHEMA.names, "bucket"
    )


def _deduplicate_hash_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield one record per distinct text, and a reference to that record for each duplicate entry.

    The input must be sorted by key, then by descending ``entry_id``.
    """
    entries = (
        entry
        for batch in batches
        for entry in zip(
            *(column.to_pylist() for column in batch.columns[:-1]),
            as_bytes(batch["text"]),
            strict=True,
        )
    )
    for key, key_entries in groupby(entries, itemgetter(0)):
        chain = []
        keep_ids = []
        sizes = []
        known_flags = []
        for _, entry_id, group_size, known, text in key_entries:
            if text in chain:
                chain_idx = chain.index(text)
                sizes[chain_idx] += group_size
                known_flags[chain_idx] |= known
                yield key, entry_id, None, None, None, 0, keep_ids[chain_idx], None
            else:
                chain.append(text)
                keep_ids.append(entry_id)
                sizes.append(group_size)
                known_flags.append(known)
        for text, keep_id, size, known in zip(
            chain, keep_ids, sizes, known_flags, strict=True
        ):
            digest = hashlib.sha256(text).hexdigest()
            yield key, keep_id, size, known, text, len(
                text
            ) + _ENTRY_OVERHEAD_BYTES, keep_id, digest


def _to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    size_idx = schema.get_field_index("n_bytes")
    buffer = []
    n_bytes = 0
    for row in rows:
        buffer.append(row)
        n_bytes += max(row[size_idx], _ENTRY_OVERHEAD_BYTES)
        if n_bytes >= _OUTPUT_BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer, strict=True)), schema=schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer, strict=True)), schema=schema)
