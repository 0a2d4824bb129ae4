"""Fitting a classifier on a bounded sample of labelled documents, and applying it to all texts."""

import io
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from screenpick.llm.documents import select_id_and_text, text_or_empty
from screenpick.llm.words import byte_lengths, runs
from screenpick.sources.scratch import materialize

Model = dict[str, np.ndarray]

_BATCH_BYTES = 2**21


@dataclass(frozen=True)
class SamplingConfig:
    """The bounds on what a classifier learns from: so many labelled documents, whole, of so many bytes in all.

    Where the bounds bind, a document labelled 1 is drawn ``positive_odds`` times as readily as another.
    """

    max_rows: int = 20_000
    max_bytes: int = 2**24
    positive_odds: float = 1.0


def fit_on_sample(
    docs: DataFrame,
    labels: DataFrame,
    column: str,
    fit: Callable[[pa.Array, np.ndarray], Model],
    sample: SamplingConfig,
) -> Model:
    """Run ``fit(texts, labels)`` in a task, on documents drawn and ordered by a hash of their id.

    Labels other than 0 and 1 are ignored, as are those without a document. A repeated id counts once,
    with its highest label and the text that sorts last. If nothing is labelled, ``fit`` gets no rows.
    """

    def train(rows: pa.Table) -> pa.Table:
        rows, buffer = rows.sort_by("lot"), io.BytesIO()
        np.savez(
            buffer,
            **fit(
                rows["text"].combine_chunks(), rows["label"].to_numpy().astype(np.int64)
            ),
        )
        return pa.table({"model": [buffer.getvalue()]})

    known = labels.select(
        col("doc_id").cast("bigint"), col(column).cast("int").alias("label")
    )
    lots = (
        known.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    lot = shiftrightunsigned(xxhash64("doc_id"), 1) / F.pow(
        lit(sample.positive_odds), "label"
    )
    drawn = materialize(
        lots.withColumn("lot", lot).orderBy("lot").limit(sample.max_rows)
    )
    joined = select_id_and_text(docs).join(broadcast(drawn), "doc_id")
    examples = materialize(
        joined.groupBy("doc_id", "lot", "label").agg(F.max("text").alias("text"))
    )

    fitting, room = [], sample.max_bytes
    for _, doc_id, n_bytes in sorted(
        examples.select("lot", "doc_id", octet_length("text")).collect()
    ):
        if n_bytes <= room:
            fitting.append(doc_id)
            room -= n_bytes
    ids = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(fitting, pa.int64())})
    )
    for row in (
        examples.join(broadcast(ids), "doc_id")
        .groupBy()
        .applyInArrow(train, "model binary")
        .collect()
    ):
        return dict(np.load(io.BytesIO(row.model)))
    return fit(pa.array([], pa.string()), np.empty(0, np.int64))


def score_column(
    model: Broadcast, score: Callable[[Model, pa.Array], np.ndarray]
) -> Column:
    """``score(model, texts)`` of the ``text`` column, as a column of doubles."""

    @arrow_udf("double")
    def apply(texts: pa.Array) -> pa.Array:
        scores = [
            score(model.value, texts[run])
            for run in runs(byte_lengths(texts), _BATCH_BYTES)
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return apply(text_or_empty())


def logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
