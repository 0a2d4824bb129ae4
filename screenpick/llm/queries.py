"""Predefined corpus queries over a directory of input tables. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, lit, sha2, size, transform

from screenpick.llm.decontamination import find_contamination
from screenpick.llm.documents import in_fold
from screenpick.llm.exact_dedup import find_exact_duplicates
from screenpick.llm.jaccard_join import JaccardJoin, similarity_classes
from screenpick.llm.labelled import Model
from screenpick.llm.language_model import score_documents, train_language_model
from screenpick.llm.minhash import MinHashConfig
from screenpick.llm.near_dedup import near_duplicates
from screenpick.llm.packing import pack_documents
from screenpick.llm.pii import find_pii
from screenpick.llm.quality import score_quality, train_quality
from screenpick.llm.tokenizing import Vocabulary
from screenpick.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity, train_toxicity

PACKING_VOCABULARY = "word_bpe_49k.json"
QUALITY_THRESHOLD = 0.3

# (held-out fold, number of folds) for each model.
_LANGUAGE_FOLD = (2, 7)
_QUALITY_FOLD = (0, 5)
_TOXICITY_FOLD = (1, 3)

# PII kinds that get their own count column in the report.
_COUNTED_PII_KINDS = ("email", "ip", "card", "phone")


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the raw ``documents``, ``labels``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document kept from that group."""
    return find_exact_duplicates(load(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at 80% Jaccard similarity of four-word shingles and flag the document to keep."""
    return near_duplicates(
        load(spark, data_dir, "documents"), MinHashConfig(shingle_words=4)
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component from an exact 85% Jaccard join on four-word shingles."""
    return similarity_classes(
        load(spark, data_dir, "documents"), JaccardJoin(shingle_words=4, threshold=0.85)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    contamination = find_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's placement in 2,048-token sequences, with a checksum of its token ids."""
    pieces = pack_documents(
        load(spark, data_dir, "documents"), Vocabulary.load(PACKING_VOCABULARY)
    )
    return pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the four common kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_pii(load(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in _COUNTED_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*_COUNTED_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a corpus language model. One of seven folds is held out."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(*_LANGUAGE_FOLD)
    model = train_language_model(docs.where(~held_out))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    scores = score_documents(docs, model).withColumn("held_out", held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. A fifth of the labels is held out of training."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(*_QUALITY_FOLD)
    model = train_quality(docs, load(spark, data_dir, "labels").where(~held_out))
    return _scores_to_predictions(
        score_quality(docs, model), held_out, QUALITY_THRESHOLD
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> Model:
    """Train a toxicity classifier on the labelled documents. A third of the labels is held out of training."""
    labels = load(spark, data_dir, "labels").where(~in_fold(*_TOXICITY_FOLD))
    return train_toxicity(load(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic according to ``toxicity_model``."""
    scores = score_toxicity(
        load(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return _scores_to_predictions(scores, in_fold(*_TOXICITY_FOLD), TOXICITY_THRESHOLD)


def _scores_to_predictions(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
