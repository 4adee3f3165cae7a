"""Ranked lexical search of a set of texts over a whole corpus, by bags of words.

To a search only the searched terms of a document matter. Every document is therefore
restricted to the vocabulary of the items, as a vector of term frequencies. Documents
with equal vectors and equal length weights form one class: grouping hashes the vectors
and compares them, each class is scored once, and only classes that reach a result are
expanded to their documents, by ascending id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billflow.llm.arrays import _LOWER, frees_memory, words_of
from billflow.llm.storage import ascii_lower, saved

#: Terms are runs of ASCII letters, digits and all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Distinct terms of items, summed over items, that are searched in one pass over the
#: documents. Bounds what every task receives; more items take more passes.
TERMS_PER_PASS = 500_000
#: Classes scored at once, and scores held at once.
_ROWS, _SCORES = 1000, 1_000_000

_TERM_BYTES = np.zeros(256, dtype=np.uint8)
_TERM_BYTES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


class Vocabulary:
    """Finds terms in the words of many texts, by hash and then by their bytes."""

    def __init__(self, terms: list[str]):
        (_, _, words), = words_of(pa.array([" ".join(terms)]), fold_case=True, classes=_TERM_BYTES) if terms else [(0, 0, None)]
        self.size = len(terms)
        if not terms:
            return
        self.order = np.argsort(words.hashes)
        self.hashes = words.hashes[self.order]
        if (self.hashes[1:] == self.hashes[:-1]).any():
            raise ValueError("two terms share a 64-bit hash")
        self.bytes, self.starts, self.lengths = words.data, words.starts, words.ends - words.starts

    def find(self, words) -> tuple[np.ndarray, np.ndarray]:
        """Indexes of the words that are terms, and the number of each one's term."""
        if not self.size:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        at = np.minimum(np.searchsorted(self.hashes, words.hashes), self.size - 1)
        lengths = words.ends - words.starts
        found = np.flatnonzero((self.hashes[at] == words.hashes) & (self.lengths[self.order[at]] == lengths))
        terms, lengths = self.order[at[found]], lengths[found]
        if not len(found):
            return found, terms
        first = np.r_[0, np.cumsum(lengths)[:-1]]
        inner = np.arange(lengths.sum()) - np.repeat(first, lengths)
        own = _LOWER[words.data[np.repeat(words.starts[found], lengths) + inner]]
        other = _LOWER[self.bytes[np.repeat(self.starts[terms], lengths) + inner]]
        equal = np.add.reduceat((own != other).astype(np.int64), first) == 0
        return found[equal], terms[equal]


def term_vectors(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's number of terms, ``n``, and the ``terms`` of the vocabulary that it
    holds, ascending, with their frequencies ``tfs``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        size = max(1, vocabulary.size)
        for batch in batches:
            for low, high, words in words_of(batch.column(1), fold_case=True, classes=_TERM_BYTES):
                found, terms = vocabulary.find(words)
                row = np.searchsorted(words.first, found, side="right") - 1
                cells, tfs = np.unique(row * size + terms, return_counts=True)
                bounds = pa.array(np.searchsorted(cells, np.arange(high - low + 1) * size), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(words.counts(), pa.int64()),
                     pa.ListArray.from_arrays(bounds, pa.array(cells % size, pa.int32())),
                     pa.ListArray.from_arrays(bounds, pa.array(tfs, pa.int32()))], ["doc_id", "n", "terms", "tfs"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        frees_memory(task), "doc_id long, n long, terms array<int>, tfs array<int>")


class Postings:
    """The items of each term with the term's occurrences there, and the terms' weights."""

    def __init__(self, n_items: int, terms: np.ndarray, items: np.ndarray, counts: np.ndarray, weights: np.ndarray):
        order = np.argsort(terms, kind="stable")
        self.n_items, self.items, self.counts, self.weights = n_items, items[order], counts[order], weights
        self.first = np.searchsorted(terms[order], np.arange(len(weights) + 1))

    def scores(self, bounds: np.ndarray, terms: np.ndarray, tfs: np.ndarray, m: np.ndarray) -> np.ndarray:
        """Scores of classes (rows) for items (columns), in whole numbers."""
        row = np.repeat(np.arange(len(m)), np.diff(bounds))
        value = self.weights[terms] * ((1_000_000_000 * tfs) // (1000 * tfs + 8 * m[row]))
        n = self.first[terms + 1] - self.first[terms]
        at = np.arange(n.sum()) + np.repeat(self.first[terms] - np.r_[0, np.cumsum(n)[:-1]], n)
        out = np.zeros(len(m) * self.n_items, dtype=np.int64)
        np.add.at(out, np.repeat(row, n) * self.n_items + self.items[at], np.repeat(value, n) * self.counts[at])
        return out.reshape(len(m), self.n_items)


def _best_classes(classes: DataFrame, postings: Postings, k: int) -> DataFrame:
    """The ``k`` best classes of each item in each task: by score, then by first document."""
    shared = classes.sparkSession.sparkContext.broadcast(postings)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings = shared.value
        # Layers: score, first document and class of the best so far, one column per item.
        best = np.zeros((3, 0, postings.n_items), dtype=np.int64)
        step = min(_ROWS, max(1, _SCORES // max(1, postings.n_items)))
        for batch in batches:
            for low in range(0, batch.num_rows, step):
                part = batch.slice(low, step)
                number, first, m = (part.column(i).to_numpy() for i in range(3))
                terms, tfs = part.column(3), part.column(4)
                bounds = terms.offsets.to_numpy()
                scores = postings.scores(bounds - bounds[0], terms.flatten().to_numpy().astype(np.int64),
                                         tfs.flatten().to_numpy().astype(np.int64), m)
                wide = np.broadcast_to(np.stack([first, number])[:, :, None], (2, *scores.shape))
                best = np.concatenate([best, np.concatenate([scores[None], wide])], axis=1)
                order = np.lexsort((best[1], -best[0]), axis=0)[:k]
                best = np.take_along_axis(best, order[None], axis=1)
        place, item = np.nonzero(best[0] > 0)
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), *[pa.array(layer[place, item], pa.int64()) for layer in best]],
                                         ["item", "score", "first_doc", "class"])

    return classes.select("class", "first_doc", "m", "terms", "tfs").mapInArrow(
        frees_memory(task), "item int, score long, first_doc long, class long")


def _search(docs: DataFrame, item_terms: DataFrame, k: int, id_col: str, text_col: str) -> DataFrame:
    spark = docs.sparkSession
    found = item_terms.collect()  # at most TERMS_PER_PASS rows, on average
    terms, items = sorted({r.term for r in found}), list({r.item_id: None for r in found})
    term_no, item_no = {t: i for i, t in enumerate(terms)}, {item: i for i, item in enumerate(items)}
    vectors = saved(term_vectors(docs, Vocabulary(terms), id_col, text_col), "vectors")
    total = vectors.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    with_term = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = [math.floor(1000 * math.log((2 * total.docs + 2) / (2 * with_term.get(i, 0) + 1))) for i in range(len(terms))]
    numbers = lambda values: np.fromiter(values, dtype=np.int64, count=len(found))
    postings = Postings(len(items), numbers(term_no[r.term] for r in found), numbers(item_no[r.item_id] for r in found),
                        numbers(r.n for r in found), np.array(weights, dtype=np.int64))

    # Decimals, as the product can exceed 64 bits in a very large corpus.
    m = F.expr(f"25 + (cast(75 * n as decimal(19, 0)) * cast({total.docs} as decimal(19, 0))) div cast({max(1, total.terms or 0)} as decimal(19, 0))")
    bags = vectors.where("size(terms) > 0").select("doc_id", m.alias("m"), "terms", "tfs")
    last = F.lit((1 << 63) - 1)
    classes = saved(bags.groupBy("m", "terms", "tfs").agg(F.coalesce(F.min("doc_id"), last).alias("first_doc"))
                    .withColumn("class", F.monotonically_increasing_id()), "classes")
    rank = lambda by, *order: F.row_number().over(Window.partitionBy(by).orderBy(*order))
    best = saved(_best_classes(classes, postings, k).withColumn("place", rank("item", F.desc("score"), "first_doc"))
                 .where(F.col("place") <= k).select("item", "score", "class"), "best")
    reached = saved(classes.join(best.select("class").distinct(), "class", "left_semi").select("class", "m", "terms", "tfs"), "reached")
    members = (bags.join(reached, ["m", "terms", "tfs"]).select("class", "doc_id")
               .withColumn("place", rank("class", F.asc_nulls_last("doc_id"))).where(F.col("place") <= k).drop("place"))
    ids = spark.createDataFrame(list(enumerate(items)), f"item int, item_id {item_terms.schema['item_id'].dataType.simpleString()}")
    return (best.join(members, "class").withColumn("rank", rank("item", F.desc("score"), F.asc_nulls_last("doc_id")))
            .where(F.col("rank") <= k).join(ids, "item").select("item_id", "rank", "doc_id", "score"))


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id``, ``rank`` (from 1),
    ``doc_id`` and ``score``, always above 0.

    A term counts more the fewer documents hold it and the shorter the document is; terms
    repeated in the item count repeatedly. Equal scores rank by ascending id, documents
    without an id last. Null and empty texts match nothing. Repeated rows of ``items`` count
    once, and different texts under one item id are searched as one text. Document ids are
    whole numbers; repeated ones are ranked row by row.
    """
    texts = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text")).distinct()
    terms = saved(texts.select("item_id", F.explode(F.regexp_extract_all(ascii_lower("text"), F.lit(TERM), 0)).alias("term"))
                  .groupBy("item_id", "term").agg(F.count("*").alias("n")), "item_terms")
    passes = max(1, math.ceil(terms.count() / TERMS_PER_PASS))
    parts = [terms.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i) for i in range(passes)]
    return reduce(DataFrame.unionByName, (_search(docs, part, k, id_col, text_col) for part in parts))
