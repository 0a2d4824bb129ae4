"""Shared Spark helpers for selecting, filtering and deduplicating documents."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    max_by,
    struct,
    to_json,
    translate,
)

from screenpick.operators.joins import broadcast_if_small
from screenpick.sources.scratch import materialize


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in ``fold``, based on the CRC-32 of its id as a decimal string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def all_columns(df: DataFrame) -> list[Column]:
    """Return all columns, quoting their names to handle dots and backticks."""
    return [col("`" + name.replace("`", "``") + "`") for name in df.columns]


def keep_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids``. Documents are shuffled only if ``ids`` is too large to broadcast."""
    return _filter_by_id(docs, ids, "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is null or not in ``ids``."""
    return _filter_by_id(docs, ids, "left_anti")


def _filter_by_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    ids = materialize(ids.select("doc_id"))
    return docs.join(broadcast_if_small(ids, ids.count()), "doc_id", how).select(
        all_columns(docs)
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last. All rows with a null id are kept."""
    duplicate_ids = (
        docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL")
    )
    if not duplicate_ids.count():
        return docs
    row = struct(*all_columns(docs))
    last_row = max_by(row, struct(text_or_empty(), to_json(row))).alias("row")
    deduplicated = (
        keep_ids(docs, duplicate_ids).groupBy("doc_id").agg(last_row).select("row.*")
    )
    return exclude_ids(docs, duplicate_ids).union(deduplicated)


def select_unique_docs(docs: DataFrame) -> DataFrame:
    """Return one ``(doc_id, text)`` row per non-null id, for operators whose results reference documents by id."""
    return deduplicate_by_id(select_id_and_text(docs).where("doc_id IS NOT NULL"))
