"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas.

All measures are additive. An insert adds a document's counts, a delete subtracts them, and an update
does both. A batch's cost therefore scales with its size plus the size of the totals, and no text is
tokenized twice.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from screenpick.llm.documents import text_or_empty
from screenpick.llm.tokenizing import BATCH_BYTES, Vocabulary
from screenpick.llm.words import byte_lengths, rebatch_by_bytes
from screenpick.sources.files import list_names, new_output
from screenpick.sources.scratch import save_table

GROUP_KEYS = ["source", "lang", "tokenizer"]
MEASURES = ["n_docs", "n_tokens", "n_bytes"]
TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint, n_bytes bigint"


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``(doc_id, source, lang, n_tokens, n_bytes, tokenizer)`` per row, including duplicates and null ids.

    A null or empty text has zero tokens. A null source or language stays null and forms its own group.
    Texts are never truncated. Empty input produces no rows. Other columns are ignored,
    regardless of their names.
    """
    get_encoder = vocabulary.share(docs.sparkSession)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            with_counts = batch.append_column(
                "n_tokens", pa.array(np.diff(get_encoder().encode(batch["text"])[1]))
            )
            yield with_counts.append_column(
                "n_bytes", pa.array(byte_lengths(batch["text"]))
            ).drop_columns("text")

    group_columns = [col(name).cast("string") for name in ("source", "lang")]
    input_df = docs.select(
        col("doc_id").cast("bigint"), *group_columns, text_or_empty().alias("text")
    )
    counts = input_df.mapInArrow(
        count_batch_tokens,
        "doc_id bigint, source string, lang string, n_tokens bigint, n_bytes bigint",
    )
    return counts.withColumn("tokenizer", lit(vocabulary.version))


def inserted(counts: DataFrame) -> DataFrame:
    """Return the delta for inserting documents with the given counts."""
    return counts.selectExpr(*GROUP_KEYS, "1L AS n_docs", "n_tokens", "n_bytes")


def deletion_delta(counts: DataFrame) -> DataFrame:
    """Return the delta for deleting documents, given the counts they were inserted with."""
    return counts.selectExpr(
        *GROUP_KEYS, "-1L AS n_docs", "-n_tokens AS n_tokens", "-n_bytes AS n_bytes"
    )


def update_delta(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return the delta for updating documents' counts, source, language or tokenizer."""
    return deletion_delta(old_counts).union(inserted(new_counts))


@dataclass(frozen=True)
class TokenRollup:
    """Token totals stored in a shared directory. Concurrent writers are not supported.

    Each batch writes a ``<number>-<batch id>`` directory with its aggregated delta and the updated totals.
    The directory is published with a single rename, so the totals and the batch record commit atomically.
    """

    spark: SparkSession
    path: str

    def commit(self, deltas: DataFrame, batch_id: str | int) -> bool:
        """Apply a batch unless its id is already committed, and return whether it was applied.

        This makes it an idempotent ``foreachBatch`` sink. Null measures are treated as 0. The entire
        batch is rejected if it would leave a negative total, or tokens without documents.
        """
        committed_ids = self.batch_ids()
        if str(batch_id) in committed_ids:
            return False
        with new_output(
            self.spark,
            f"{self.path}/{len(committed_ids):010d}-{quote(str(batch_id), safe='')}",
        ) as staging_path:
            batch_delta = save_table(
                _aggregate_deltas(deltas), f"{staging_path}/change"
            )
            totals = save_table(
                _aggregate_deltas(self.totals().union(batch_delta)),
                f"{staging_path}/totals",
            )
            if invalid_row := totals.where(
                "n_docs <= 0 OR n_tokens < 0 OR n_bytes < 0"
            ).first():
                raise ValueError(
                    f"batch {batch_id} removes what was never added, leaving {invalid_row.asDict()}"
                )
        return True

    def batch_ids(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return [unquote(name.partition("-")[2]) for name in self._versions()]

    def totals(self, as_of: str | int | None = None) -> DataFrame:
        """Return the latest totals, or the snapshot taken right after batch ``as_of``.

        The columns are ``(source, lang, tokenizer, n_docs, n_tokens, n_bytes)``. Groups whose documents
        have all been deleted are omitted.
        """
        versions = self._versions()
        if not versions and as_of is None:
            return self.spark.createDataFrame([], TOTALS_SCHEMA).limit(0)
        version = versions[-1 if as_of is None else self.batch_ids().index(str(as_of))]
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(
            f"{self.path}/{version}/totals"
        )

    def _versions(self) -> list[str]:
        return [
            name
            for name in list_names(self.spark, self.path)
            if name.partition("-")[0].isdigit()
        ]


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    sums = (
        coalesce(F.sum(name), lit(0)).cast("bigint").alias(name) for name in MEASURES
    )
    grouped = deltas.groupBy(
        *(col(name).cast("string").alias(name) for name in GROUP_KEYS)
    )
    return grouped.agg(*sums).where(" OR ".join(f"{name} != 0" for name in MEASURES))
