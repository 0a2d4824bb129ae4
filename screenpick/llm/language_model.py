"""Score whole documents with a GRU language model trained on the corpus.

A document is tokenized by splitting on ASCII whitespace, lowercasing A to Z, and appending an end token.
The network predicts *symbols* (output classes). The end token and each frequent word have a dedicated symbol.
Other words are hashed by prefix to a shared symbol, whose probability is split among them by their exact counts
with add-one smoothing, reserving one count for unseen words. The network stays small for any vocabulary size.

Word counts are stored in a Spark table. A bounded number of the most frequent words are broadcast, and the rest
are looked up with a join. Only a frequent word that is too long to broadcast can skew that join, and adaptive
query execution splits it. Training covers every document: replicas train on disjoint shards, their weights are
averaged by tree aggregation, and the number of replicas quadruples each round.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, size

from screenpick.llm.documents import select_id_and_text
from screenpick.llm.gru import END, NetworkLayout, GRUNetwork
from screenpick.llm.words import (
    TokenizedTexts,
    numpy_to_binary,
    combine,
    binary_to_numpy,
    offsets,
    rebatch_by_bytes,
)
from screenpick.operators.joins import hint_shuffle_join
from screenpick.sources.files import temporary_folder
from screenpick.sources.scratch import materialize, scratch_path

_BATCH_BYTES = 2**23
_LONGEST_BROADCAST_WORD = 64
_GROWTH, _FAN_IN = 4, 64


@dataclass(frozen=True)
class LanguageModelTraining:
    """Training configuration for a language model.

    ``n_shared`` of the layout's symbols are shared, and a word needs ``min_count`` occurrences for a dedicated one.
    Each replica trains on a shard of about ``shard_tokens`` tokens for ``n_epochs``, with a batch of ``n_lanes``
    parallel sequences. The first replica trains from scratch and uses ``first_lanes`` to take more, smaller steps.
    No setting depends on the corpus size. ``broadcast_words`` limits how many words are broadcast instead of joined.
    """

    layout: NetworkLayout = NetworkLayout()
    n_shared: int = 1024
    min_count: int = 8
    shard_tokens: int = 2_000_000
    n_epochs: int = 1
    n_lanes: int = 450
    first_lanes: int = 60
    learning_rate: float = 0.03
    broadcast_words: int = 2**18


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model and its vocabulary statistics.

    ``counts`` holds every training word. ``lexicon`` holds the frequent words and their symbols.
    ``masses`` holds the smoothed symbol counts. ``n_tokens`` and ``n_distinct`` include the end token.
    """

    training: LanguageModelTraining
    counts: DataFrame
    lexicon: Broadcast
    masses: np.ndarray
    weights: np.ndarray
    n_docs: int
    n_tokens: int
    n_distinct: int


def train_language_model(
    docs: DataFrame, config: LanguageModelTraining = LanguageModelTraining()
) -> LanguageModel:
    """Train on every row, including duplicates and null ids. Empty input gives a model uniform over its symbols."""
    texts = select_id_and_text(docs)
    counts = materialize(_count_words(texts, config))
    n_docs = texts.count()
    histogram = (
        counts.groupBy(expr("length(bin(count)) AS bits"), "shared")
        .agg(count("*"), F.sum("count"))
        .toArrow()
    )
    bit_lengths, shared_symbols, n_words, n_occurrences = (
        column.to_numpy() for column in histogram.columns
    )

    n_words_above = n_words.sum() - np.cumsum(np.bincount(bit_lengths, n_words, 1))
    count_cutoff = 1 << int(np.argmax(n_words_above <= config.broadcast_words))
    frequent_words = counts.where(
        f"count >= {count_cutoff} AND octet_length(word) <= {_LONGEST_BROADCAST_WORD}"
    ).toArrow()
    symbol_counts = np.bincount(
        shared_symbols, n_words + n_occurrences, config.layout.n_symbols
    ).astype(np.float64)
    lexicon, symbol_counts = _assign_symbols(
        frequent_words, symbol_counts, n_docs, config
    )

    n_tokens = int(n_occurrences.sum()) + n_docs
    n_distinct = int(n_words.sum()) + (n_docs > 0)
    lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)
    weights = _fit(
        texts,
        lexicon,
        GRUNetwork.untrained(config.layout, symbol_counts).weights,
        n_tokens,
        config,
    )
    return LanguageModel(
        config, counts, lexicon, symbol_counts, weights, n_docs, n_tokens, n_distinct
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, score)`` for every row, including duplicates and null ids.

    ``score`` is the model's log10 probability of the whole text. ``base_score`` is the same under a unigram model
    with add-one smoothing, and ``n_known`` counts the tokens seen in training. A null or empty text contains only
    the end token. The hidden state is carried through the whole text, regardless of length. Empty input returns
    no rows, and other columns are ignored regardless of their names.
    """
    config = model.training
    lexicon = model.lexicon
    weights = model.weights
    symbol_counts = model.masses

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = GRUNetwork(config.layout, weights)
        log_symbol_counts = np.log10(np.maximum(symbol_counts, 1))
        log_counts = np.append(np.log10(lexicon.value["count"].to_numpy() + 1), 0)
        next_row_id = TaskContext.get().partitionId() << 33
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            words = TokenizedTexts.of(batch["text"])
            lexicon_indices, symbols, bounds = _encode(words, lexicon.value, config)
            is_rare = (lexicon_indices < 0)[words.codes]
            rare_words = words.vocabulary.take(words.codes[is_rare])
            log_probs = network.log_likelihoods(symbols, bounds) / np.log(10)
            yield pa.record_batch(
                {
                    "row": next_row_id + np.arange(len(batch)),
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(bounds),
                    "log_counts": words.sum_by_text(
                        log_counts[lexicon_indices][words.codes]
                    ),
                    "log_rate": log_probs
                    - np.add.reduceat(log_symbol_counts[symbols], bounds[:-1]),
                    "rare": pa.ListArray.from_arrays(
                        offsets(is_rare)[words.bounds], rare_words
                    ),
                }
            )
            next_row_id += len(batch)

    schema = "row bigint, doc_id bigint, n_tokens bigint, log_counts double, log_rate double, rare array<string>"
    scored = materialize(select_id_and_text(docs).mapInArrow(score_batches, schema))
    rare_counts = scored.select("row", explode("rare").alias("word")).join(
        hint_shuffle_join(model.counts), "word"
    )
    rare_stats = rare_counts.groupBy("row").agg(
        expr("count(*) AS n_found"), expr("sum(log10(count + 1)) AS log_found")
    )
    log_counts = expr("log_counts + coalesce(log_found, 0)") + log10(model.n_docs + 1)
    return (
        scored.withColumn("rare", size("rare"))
        .join(hint_shuffle_join(rare_stats), "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (
                expr("n_tokens - rare + coalesce(n_found, 0)") - int(model.n_docs == 0)
            ).alias("n_known"),
            (
                log_counts
                - col("n_tokens") * log10(model.n_tokens + model.n_distinct + 1)
            ).alias("base_score"),
            (log_counts + col("log_rate")).alias("score"),
        )
    )


def _shared_symbols(vocabulary: pa.Array, config: LanguageModelTraining) -> np.ndarray:
    """Hash each word's first three bytes to one of the layout's last ``n_shared`` symbols."""
    data, bounds = binary_to_numpy(vocabulary, np.uint8)
    hashes = np.ones(len(vocabulary), np.uint64)
    for byte_index in range(3):
        hashes = combine(
            hashes, data[np.minimum(bounds[:-1] + byte_index, bounds[1:] - 1)]
        )
    return (
        config.layout.n_symbols
        - 1
        - (hashes >> np.uint64(33)).astype(np.int32) % config.n_shared
    )


def _count_words(texts: DataFrame, config: LanguageModelTraining) -> DataFrame:
    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            vocabulary, codes, _ = TokenizedTexts.of(batch["text"])
            columns = [
                vocabulary,
                _shared_symbols(vocabulary, config),
                np.bincount(codes),
            ]
            yield pa.record_batch(columns, ["word", "shared", "count"])

    partial_counts = texts.select("text").mapInArrow(
        count_batch_words, "word string, shared int, count bigint"
    )
    return partial_counts.groupBy("word", "shared").agg(F.sum("count").alias("count"))


def _assign_symbols(
    frequent_words: pa.Table,
    symbol_counts: np.ndarray,
    n_docs: int,
    config: LanguageModelTraining,
) -> tuple[pa.Table, np.ndarray]:
    """Assign dedicated symbols to the most frequent words and move their smoothed counts off the shared symbols."""
    frequent_words = frequent_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    ).combine_chunks()
    word_counts = frequent_words["count"].to_numpy()
    symbols = frequent_words["shared"].to_numpy().copy()
    n_dedicated = min(
        np.count_nonzero(word_counts >= config.min_count),
        len(symbol_counts) - config.n_shared - 1,
    )
    symbol_counts = symbol_counts - np.bincount(
        symbols[:n_dedicated], word_counts[:n_dedicated] + 1, len(symbol_counts)
    )
    symbols[:n_dedicated] = np.arange(1, n_dedicated + 1)
    symbol_counts[: n_dedicated + 1] = np.append(n_docs, word_counts[:n_dedicated]) + 1
    symbol_counts[-config.n_shared :] += 1
    return (
        frequent_words.drop_columns("shared").append_column(
            "symbol", pa.array(symbols)
        ),
        symbol_counts,
    )


def _encode(
    words: TokenizedTexts, lexicon: pa.Table, config: LanguageModelTraining
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct word's lexicon index (-1 if absent), all token symbols, and each text's symbol offsets."""
    lexicon_indices = (
        pc.index_in(words.vocabulary, lexicon["word"]).fill_null(-1).to_numpy()
    )
    symbols = _shared_symbols(words.vocabulary, config).astype("<u2")
    symbols[lexicon_indices >= 0] = lexicon["symbol"].to_numpy()[
        lexicon_indices[lexicon_indices >= 0]
    ]
    return (
        lexicon_indices,
        np.insert(symbols[words.codes], words.bounds[1:], END),
        offsets(words.lengths + 1),
    )


def _fit(
    texts: DataFrame,
    lexicon: Broadcast,
    weights: np.ndarray,
    n_tokens: int,
    config: LanguageModelTraining,
) -> np.ndarray:
    if not n_tokens:
        return weights
    spark = texts.sparkSession
    n_shards = ceil(n_tokens / config.shard_tokens)
    # The first round uses one replica because networks trained separately from scratch cannot be averaged.
    round_offsets = [0]
    while round_offsets[-1] < n_shards:
        round_offsets.append(min(round_offsets[-1] * _GROWTH + 1, n_shards))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            symbols = numpy_to_binary(
                *_encode(TokenizedTexts.of(batch["text"]), lexicon.value, config)[1:]
            )
            shard_ids = batch["lot"].to_numpy() % n_shards
            round_ids = np.searchsorted(round_offsets, shard_ids, "right") - 1
            columns = [
                batch["lot"],
                symbols,
                (shard_ids - np.array(round_offsets)[round_ids]).astype(np.int32),
                round_ids,
            ]
            yield pa.record_batch(columns, ["lot", "symbols", "replica", "round"])

    schema = "lot bigint, symbols binary, replica int, round bigint"
    with temporary_folder(spark, scratch_path(spark, "shards")) as folder:
        encoded = texts.selectExpr("xxhash64(doc_id, text) AS lot", "text").mapInArrow(
            encode_batches, schema
        )
        encoded.write.parquet(folder, partitionBy="round")
        shards = spark.read.schema(schema).parquet(folder)
        for round_id, n_replicas in enumerate(np.diff(round_offsets).tolist()):
            n_lanes = config.n_lanes if round_id else config.first_lanes
            weights = _train_round(
                shards.where(col("round") == round_id),
                n_replicas,
                weights,
                n_lanes,
                config,
            )
    return weights


def _train_round(
    shards: DataFrame,
    n_replicas: int,
    weights: np.ndarray,
    n_lanes: int,
    config: LanguageModelTraining,
) -> np.ndarray:
    """Train each replica on its shard and average the resulting models, weighted by token count."""

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if chunks := [binary_to_numpy(batch["symbols"], "<u2")[0] for batch in batches]:
            network = GRUNetwork(config.layout, weights.copy())
            symbols = np.concatenate(chunks)
            network.train(symbols, config.n_epochs, n_lanes, config.learning_rate)
            node = TaskContext.get().partitionId()
            yield pa.record_batch(
                {
                    "node": [node],
                    "n_tokens": [len(symbols)],
                    "weights": [network.weights.tobytes()],
                }
            )

    def average_weights(children: pa.Table) -> pa.Table:
        token_counts = children["n_tokens"].to_numpy()
        stacked = binary_to_numpy(children["weights"].combine_chunks(), np.float32)[
            0
        ].reshape(len(token_counts), -1)
        mean = np.average(stacked, axis=0, weights=token_counts).astype(np.float32)
        return pa.table(
            {
                "node": children["node"][:1],
                "n_tokens": [token_counts.sum()],
                "weights": [mean.tobytes()],
            }
        )

    schema = "node bigint, n_tokens bigint, weights binary"
    shuffled = (
        shards.repartitionById(n_replicas, "replica")
        .sortWithinPartitions("lot")
        .select("symbols")
    )
    models = shuffled.mapInArrow(train_replica, schema)
    while n_replicas > 1:
        n_replicas = ceil(n_replicas / _FAN_IN)
        models = (
            models.withColumn("node", expr(f"node div {_FAN_IN}"))
            .groupBy("node")
            .applyInArrow(average_weights, schema)
        )
    return next(
        (np.frombuffer(model.weights, np.float32) for model in models.collect()),
        weights,
    )
