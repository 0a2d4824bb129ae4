"""Helpers for building small test corpora. All words, people and numbers in them are synthetic."""

import random
import re
import string
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
    ),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"}),
    "benchmark": pa.schema({"item_id": "int64", "text": "string"}),
}

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\t\n\x0b\x0c\r ",
        "\x00",
        "a",
        "A",
        "a b",
        "A  b\n",
        "a b c d",
        "É",
        "é",
        "İ",
        "i",
        "ΟΔΟΣ.",
    ),
    *(
        "a\u00a0b\u2003c\x1cd",
        "e\u0301 \u0301e",
        "😀 😀😀 中文",
        "\ufeffa",
        "it's 'll <|endoftext|>",
        "x " * 50,
        "x" * 300,
    ),
]

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = [
    "key",
    "count",
    "row",
    "words",
    "spans",
    "score",
    "kept",
    "text_hash",
    "component_id",
    "a.b",
    "c`d",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def generate_words(n_words: int, seed: int, n_distinct: int = 5_000) -> list[str]:
    rng = random.Random(seed)
    syllables = ["ba", "ke", "li", "mo", "nu", "pa", "re", "si", "to", "vu"]
    return [
        "".join(syllables[int(digit)] for digit in str(rng.randrange(n_distinct)))
        for _ in range(n_words)
    ]


def replace_random_words(words: list[str], n_edits: int, seed: int) -> list[str]:
    edit_indices = random.Random(seed).sample(range(len(words)), n_edits)
    return [
        f"edit{seed}" if index in edit_indices else word
        for index, word in enumerate(words)
    ]


def with_random_ids(word_lists: list[list[str]]) -> list[tuple[int, str]]:
    ids = random.Random(0).sample(range(-10_000, 10_000), len(word_lists))
    return list(zip(ids, map(" ".join, word_lists), strict=True))


def brute_force_components(
    records, shingle_size: int, threshold_percent: int
) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id)`` rows, using the Jaccard similarity of every pair of texts."""
    shingles = {}
    for doc_id, text in records:
        words = spaced_words(text)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            " ".join(words[start : start + shingle_size]) for start in starts
        }
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if (
            labels[a] != labels[b]
            and shingles[a]
            and 100 * len(shingles[a] & shingles[b])
            >= threshold_percent * len(shingles[a] | shingles[b])
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), label) for doc_id, label in labels.items()
    )


def table(name: str, records) -> pa.Table:
    schema = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record, strict=False)) for record in records], schema
    )


def frame(spark, records, name: str = "documents", n_partitions: int = 3):
    """Create a DataFrame with the named schema, filling missing trailing columns with nulls."""
    return spark.createDataFrame(table(name, records)).coalesce(n_partitions)


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS)
    )


def write_corpus(folder: Path, **tables) -> str:
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def read_column_by_doc_id(data_dir: str, name: str, column: str) -> dict:
    """Read one column of a stored table into a dict keyed by ``doc_id``."""
    columns = pq.read_table(f"{data_dir}/{name}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column], strict=True))


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        for name, extra_table in extra_tables.items():
            connection.register(name, extra_table)
        return connection.sql(sql).to_arrow_table()
