"""Text quality classifier over hashed word n-grams.

Words are runs of letters, of digits or of other signs. A document is the share of
each hashed word and word pair among all of its own; a logistic regression trained
with follow-the-regularised-leader updates scores it as one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.llm.arrays import Words, arrow_column, frees_memory, words_of
from billflow.llm.ftrl import Example, FtrlModel, softmax, temperature
from billflow.llm.sampling import labelled_sample

ORDERS = (1, 2)
BITS = 18
_SCALE = 20.0
_KINDS = np.full(256, 3, dtype=np.uint8)
_KINDS[[9, 10, 11, 12, 13, 32]] = 0
_KINDS[48:58] = 2
_KINDS[65:91] = _KINDS[97:123] = _KINDS[128:] = 1


@dataclass(frozen=True)
class QualityModel:
    """Score per feature bucket; the last entry is the intercept."""
    scores: np.ndarray
    temperature: float


def _buckets(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature buckets and row bounds for each n-gram order.

    Which word is repeated matters less than that one is: a word that follows itself,
    directly or after one other, has a bucket of its own for every word.
    """
    for order in ORDERS:
        hashes, bounds = words.runs(order)
        yield (hashes >> np.uint64(64 - BITS)).astype(np.int64), bounds
    for distance in (1, 2):
        _, bounds = words.runs(distance + 1)
        at = np.arange(bounds[-1]) + np.repeat(words.first[:-1] - bounds[:-1], np.diff(bounds))
        yield np.where(words.hashes[at] == words.hashes[at + distance], 2 * distance, 2 * distance + 1), bounds


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for low, high, words in words_of(batch.column(0), classes=_KINDS):
            parts = list(_buckets(words))
            for i in range(high - low):
                values, counts = np.unique(np.concatenate([b[at[i]:at[i + 1]] for b, at in parts]), return_counts=True)
                rows.append((values.astype(np.int32).tobytes(), counts.astype(np.int32).tobytes()))
        yield pa.RecordBatch.from_arrays(
            [arrow_column([r[0] for r in rows]), arrow_column([r[1] for r in rows]),
             batch.column(1).cast(pa.int64())], names=["buckets", "counts", "label"])


def train_quality_model(docs: DataFrame, labels: DataFrame, per_label: int = 3000, epochs: int = 4,
                        id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel | None:
    """Learn label 1 against label 0; without rows of both labels, return None.

    ``per_label`` bounds the documents of each label that are used. Documents with
    contradicting labels are left out.
    """
    clear = (labels.where(F.col(id_col).isNotNull()).groupBy(id_col)
             .agg(F.min(label_col).alias("label"), F.max(label_col).alias("other"))
             .where("label = other").drop("other"))
    chosen = labelled_sample(clear, id_col, "label", per_label)
    # The sample's size is bounded by per_label, so it can be sent to every task.
    rows = (docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).orderBy(id_col)
            .select(text_col, "label").mapInArrow(frees_memory(_features), "buckets binary, counts binary, label long").collect())
    if len({r.label for r in rows}) < 2:
        return None
    examples = []
    for row in rows:
        buckets, counts = np.frombuffer(row.buckets, dtype=np.int32), np.frombuffer(row.counts, dtype=np.int32)
        examples.append(Example(buckets, _SCALE * counts / max(1, counts.sum()), int(row.label > 0)))
    held, fitted = examples[::5], [e for i, e in enumerate(examples) if i % 5]
    weights = FtrlModel(1 << BITS, 2, l1=0.01, l2=0.001).fit(fitted, epochs).weights()
    logits = np.array([e.values @ weights[e.features] + weights[-1] for e in held])
    scores = weights[:, 1] - weights[:, 0]
    scores[:-1] *= _SCALE
    return QualityModel(scores.astype(np.float32), temperature(logits, np.array([e.label for e in held])))


def score_quality(docs: DataFrame, model: QualityModel | None, text_col: str = "text",
                  score_col: str = "score") -> DataFrame:
    """Add the chance of label 1 as ``score_col``, replacing a column of that name.

    A null or empty text gets the score of the intercept alone; without a model
    every document gets 0.5.
    """
    docs = docs.drop(score_col)
    if model is None:
        return docs.withColumn(score_col, F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for column in columns:
            out = np.zeros(len(column))
            for low, high, words in words_of(column, classes=_KINDS):
                totals, n = np.zeros(high - low), np.zeros(high - low)
                for buckets, bounds in _buckets(words):
                    filled = np.flatnonzero(np.diff(bounds))
                    if len(filled):
                        totals[filled] += np.add.reduceat(known.scores[buckets], bounds[filled], dtype=np.float64)
                    n += np.diff(bounds)
                out[low:high] = totals / np.maximum(n, 1)
            yield arrow_column(1 / (1 + np.exp(-np.clip((out + known.scores[-1]) / known.temperature, -500, 500))))

    return docs.withColumn(score_col, F.arrow_udf(frees_memory(score), "double")(F.col(text_col)))
