"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables. All stages but
the last filter ``docs`` and preserve its columns. Extra columns never affect a stage, regardless of their names.
Null text is treated as empty, text is never truncated, and empty input produces empty output. The first
deduplication stage keeps one row per id. Rows with a null id go through the text filters like any other row,
but are never treated as duplicates.
"""

from pyspark.sql import DataFrame, SparkSession

from screenpick.llm.decontamination import drop_contaminated
from screenpick.llm.exact_dedup import drop_exact_duplicates
from screenpick.llm.near_dedup import drop_near_duplicates
from screenpick.llm.packing import pack_documents
from screenpick.llm.queries import PACKING_VOCABULARY, load, toxicity_model
from screenpick.llm.tokenizing import Vocabulary
from screenpick.llm.toxicity import drop_toxic
from screenpick.sources.scratch import save_table, scratch_path, short_lived_scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates, linked by 80% overlap of five-word shingles."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence."""
    return pack_documents(docs, Vocabulary.load(PACKING_VOCABULARY)).selectExpr(
        "*", "crc32(ids) AS ids_crc32"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage's output is saved as Parquet and read by the next."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = scratch_path(spark, name)
        with short_lived_scratch(spark):
            docs = save_table(stage(spark, docs, sf_dir), output_path)
    return docs
