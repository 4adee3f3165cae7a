"""Language identification from character n-grams.

A document is described by the TF-IDF weights of its hashed character n-grams
(term frequency: share of the document's n-grams). A sparse multinomial logistic
regression, trained with follow-the-regularised-leader and elastic-net penalties,
scores the languages; a temperature fitted on held-back samples turns scores into
calibrated probabilities. Document frequencies cover every training document; only
the regression is fitted on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.llm.arrays import row_slices, summed_vectors, text_buffer
from billflow.llm.ftrl import Example, FtrlModel, softmax, temperature
from billflow.llm.sampling import labelled_sample

ORDERS = (1, 2, 3)
BITS = 16
_SIZE = 1 << BITS
_SCALE = 20.0


@dataclass(frozen=True)
class LanguageModel:
    """Class names and per-n-gram scores; the last score row is the intercept."""
    languages: tuple[str, ...]
    scores: np.ndarray
    temperature: float


def _grams(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Hashed n-grams in slices: first row, end row, row bounds, one line per order.

    Positions where a row has no n-gram of that order hold the number of buckets.
    """
    column = pc.utf8_lower(pc.fill_null(column, ""))
    data, bounds = text_buffer(column)
    lengths = np.r_[0, np.cumsum(pc.utf8_length(column).to_numpy(zero_copy_only=False))].astype(np.int64)
    for low, high in row_slices(bounds):
        text = data[bounds[low]:bounds[high]].tobytes().decode("utf-8", "replace")
        chars = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        at = lengths[low:high + 1] - lengths[low]
        out = np.full((len(ORDERS), len(chars)), _SIZE, dtype=np.int32)
        for line, order in zip(out, ORDERS):
            if len(chars) < order:
                continue
            n = len(chars) - order + 1
            code = chars[:n] + np.uint32(order)
            for j in range(1, order):
                code = code * np.uint32(0x01000193) + chars[j:j + n]
            line[:n] = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
            for j in range(1, order):
                line[np.maximum(at[1:] - j, 0)[at[1:] > 0]] = _SIZE
        yield low, high, at, out


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    total = np.zeros(_SIZE + 2, dtype=np.int64)
    for batch in batches:
        for low, high, at, grams in _grams(batch.column(0)):
            seen = np.zeros(_SIZE + 1, dtype=bool)
            for begin, end in zip(at[:-1], at[1:]):
                seen[:] = False
                seen[grams[:, begin:end]] = True
                total[:-1] += seen
            total[-1] += high - low
    return total


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for _, _, at, grams in _grams(batch.column(0)):
            for begin, end in zip(at[:-1], at[1:]):
                values, counts = np.unique(grams[:, begin:end], return_counts=True)
                known = values < _SIZE
                rows.append((values[known].astype(np.int32).tobytes(), counts[known].astype(np.int32).tobytes()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.binary()), batch.column(1)],
            names=["grams", "counts", "label"])


def train_language_model(docs: DataFrame, per_language: int = 800, epochs: int = 4, id_col: str = "doc_id",
                         text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Learn from the documents whose language is known; without any, return None.

    ``per_language`` bounds the documents of each language that the regression is
    fitted on; a fifth of them is held back for the temperature.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    frequencies = summed_vectors(known.select(text_col), _document_frequencies, _SIZE + 2)
    idf = np.log((1 + frequencies[-1]) / (1 + frequencies[:_SIZE])) + 1
    sample = labelled_sample(known.select(id_col, text_col, lang_col), id_col, lang_col, per_language)
    rows = sample.select(text_col, lang_col).mapInArrow(_features, "grams binary, counts binary, label string").collect()
    if not rows:
        return None
    languages = tuple(sorted({r.label for r in rows}))
    examples = []
    for row in rows:
        grams, counts = np.frombuffer(row.grams, dtype=np.int32), np.frombuffer(row.counts, dtype=np.int32)
        examples.append(Example(grams, _SCALE * idf[grams] * counts / max(1, counts.sum()), languages.index(row.label)))
    held, fitted = examples[::5], [e for i, e in enumerate(examples) if i % 5]
    weights = FtrlModel(_SIZE, len(languages), l1=0.001, l2=0.001).fit(fitted or examples, epochs).weights()
    logits = np.array([e.values @ weights[e.features] + weights[-1] for e in held])
    scores = np.r_[weights[:-1] * (_SCALE * idf)[:, None], weights[-1:]]
    return LanguageModel(languages, scores.astype(np.float32), temperature(logits, np.array([e.label for e in held])))


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (calibrated probability) to every document.

    Columns of these names are replaced. A null text, a text without letters and
    every text under a missing model give ``und`` with score 0.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(column: pa.Array) -> pa.Array:
        known = shared.value
        table = np.r_[known.scores[:-1], np.zeros((1, len(known.languages)), dtype=np.float32)]
        best, score = [], []
        for low, high, at, grams in _grams(column):
            n = np.maximum((grams < _SIZE).sum(axis=0), 0)
            totals = np.zeros((high - low, len(known.languages)))
            filled = np.flatnonzero(at[1:] > at[:-1])
            if len(filled):
                for line in grams:
                    totals[filled] += np.add.reduceat(table[line], at[filled], axis=0)
                totals[filled] /= np.maximum(np.add.reduceat(n, at[filled]), 1)[:, None]
            chance = softmax((totals + known.scores[-1]) / known.temperature)
            best.extend(known.languages[i] for i in chance.argmax(axis=1))
            score.extend(chance.max(axis=1).tolist())
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(score, pa.float64())],
                                          names=["lang_pred", "score"])

    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    guess = F.arrow_udf(predict, "lang_pred string, score double")
    return (docs.withColumn("_guess", guess(F.col(text_col)))
            .withColumns({"lang_pred": F.when(has_letter, F.col("_guess.lang_pred")).otherwise("und"),
                          "score": F.when(has_letter, F.col("_guess.score")).otherwise(0.0)}).drop("_guess"))
