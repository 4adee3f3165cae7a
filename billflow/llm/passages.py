"""Repeated passages, found from anchors at difference-cover positions.

A difference cover is a small set of residues such that for any two positions some
common shift brings both into the set. Hashing short word runs only at covered
positions is therefore enough: wherever two documents share a long passage, they share
an aligned anchor inside it. Only around anchors that repeat are full windows hashed
and compared, which extends the match to its true length.

Copies of a whole text share every window, so they are settled by one hash of the text:
only the copy with the smallest id has its windows compared with those of other texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.llm.arrays import Words, words_of
from billflow.llm.storage import saved

#: Residue sets in which every difference modulo the period occurs.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
# A document is known by its id and a tag of its text, held above the word position.
_TAG_SHIFT = 40
# Stands for a word position where the whole text is meant.
_WHOLE = (1 << _TAG_SHIFT) - 1


def cover_for(window: int) -> tuple[int, np.ndarray]:
    """The longest period whose anchors still have at least two fifths of the window."""
    period = max(p for p in COVERS if p == 1 or window - p + 1 >= 0.4 * window)
    return period, np.array(COVERS[period])


def _documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    body = F.xxhash64(text_col)
    tag = F.shiftrightunsigned(body, _TAG_SHIFT + 1)
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("id"), body.alias("body"),
                       F.shiftleft(tag, _TAG_SHIFT).alias("tag"), F.col(text_col).alias("text"))


def _anchors(window: int):
    period, cover = cover_for(window)
    covered = np.zeros(period, dtype=bool)
    covered[cover] = True

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = batch.column(0).to_numpy()
            first_copy = np.zeros(len(bodies), dtype=bool)
            first_copy[np.unique(bodies, return_index=True)[1]] = True
            for low, _, words in words_of(batch.column(1)):
                hashes, bounds = words.runs(window - period + 1)
                row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                at = np.arange(len(hashes)) - bounds[row]
                # Shorter documents hold no window.
                chosen = covered[at % period] & (words.counts()[row] >= window) & first_copy[row + low]
                yield pa.RecordBatch.from_arrays([pa.array(hashes[chosen].view(np.int64)), pa.array(bodies[row[chosen] + low]),
                                                  pa.array(at[chosen])], names=["hash", "body", "at"])

    return task


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by all columns, those whose hash a different neighbour has too; equal
    rows come from copies of a text and count once. The first and last row of a task count
    as well, since their neighbours may be in another task."""
    last = None
    for batch in batches:
        rows = [batch.column(i).to_numpy() for i in range(3)]
        if last is not None:
            rows = [np.r_[a, b] for a, b in zip(last[:3], rows)]
        if not len(rows[0]):
            continue
        new = np.r_[True, np.any([x[1:] != x[:-1] for x in rows], axis=0)]
        hashes, bodies, at = (x[new] for x in rows)
        same = hashes[1:] == hashes[:-1]
        first = last is None or last[3]
        keep = np.r_[first, same] | np.r_[same, False]
        yield pa.RecordBatch.from_arrays([pa.array(bodies[:-1][keep[:-1]]), pa.array(at[:-1][keep[:-1]])], names=["body", "at"])
        last = hashes[-1:], bodies[-1:], at[-1:], bool(keep[-1])
    if last is not None:
        yield pa.RecordBatch.from_arrays([pa.array(last[1]), pa.array(last[2])], names=["body", "at"])


def _windows(window: int):
    period, _ = cover_for(window)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for low, high, words in words_of(batch.column(2)):
                hashes, bounds = words.runs(window)
                near = np.zeros(len(hashes) + 1, dtype=np.int64)
                for row in range(low, high):
                    anchors = batch.column(3)[row].values
                    begin, end = bounds[row - low], bounds[row - low + 1]
                    if anchors is None or end == begin:
                        continue
                    at = np.asarray(anchors)
                    # A window holds an anchor if it starts at most period - 1 words before it.
                    np.add.at(near, begin + np.clip(at - period + 1, 0, end - begin), 1)
                    np.add.at(near, begin + np.clip(at + 1, 0, end - begin), -1)
                chosen = np.flatnonzero(np.cumsum(near)[:-1] > 0)
                row = np.searchsorted(bounds, chosen, side="right") - 1
                yield pa.RecordBatch.from_arrays([pa.array(hashes[chosen].view(np.int64)), pa.array(ids[row + low]),
                                                  pa.array(tags[row + low] + chosen - bounds[row])], names=["hash", "id", "place"])

    return task


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by (hash, id), those after the hash's smallest id.

    A hash may begin in an earlier task, so the rows of a task's first hash that have its
    smallest id here are passed on with ``hash`` set, and so is the last hash of every
    task, with no place; these few rows are settled together.
    """
    columns = ["hash", "id", "place"]
    current, least, opening = None, None, None
    for batch in batches:
        hashes, ids, places = (batch.column(i).to_numpy() for i in range(3))
        if not len(hashes):
            continue
        starts = np.flatnonzero(np.r_[current is None or hashes[0] != current, hashes[1:] != hashes[:-1]])
        if opening is None:
            opening = hashes[0], ids[0]
        firsts = np.zeros(len(hashes), dtype=np.int64)
        smallest = np.r_[least if least is not None else 0, ids[starts]]
        firsts[starts] = 1
        smallest = smallest[np.cumsum(firsts)]
        later = ids > smallest
        unsure = (hashes == opening[0]) & (ids == opening[1])
        chosen = later | unsure
        known = later[chosen]
        yield pa.RecordBatch.from_arrays([pa.array(hashes[chosen], pa.int64(), mask=known), pa.array(ids[chosen]),
                                          pa.array(places[chosen])], names=columns)
        current, least = hashes[-1], smallest[-1]
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([least], pa.int64()),
                                          pa.array([None], pa.int64())], names=columns)


def removed_words(n_words: int, starts: np.ndarray, window: int) -> np.ndarray:
    """Which words the windows that start at ``starts`` cover."""
    change = np.zeros(n_words + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    return np.cumsum(change)[:-1] > 0


def _without(window: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for low, high, words in words_of(batch.column(1)):
                n_words.extend(words.counts().tolist())
                for row in range(low, high):
                    begin, end = words.first[row - low], words.first[row - low + 1]
                    starts = batch.column(2)[row].values
                    stay = np.ones(end - begin, dtype=bool)
                    if starts is not None:
                        at = np.unique(np.asarray(starts) & _WHOLE)
                        if at[-1] == _WHOLE:
                            stay[:] = end - begin < window
                        else:
                            stay = ~removed_words(end - begin, at, window)
                    n_removed.append(int(len(stay) - stay.sum()))
                    kept.append(_joined(words, begin, stay))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                              pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])
    return task


def _joined(words: Words, begin: int, stay: np.ndarray) -> str:
    if not len(stay):
        return ""
    at = words.starts[begin]
    text = words.data[at:words.ends[begin + len(stay) - 1]].tobytes()
    if stay.all():
        return b" ".join(text.split()).decode("utf-8", "replace")
    spans = zip((words.starts[begin:begin + len(stay)][stay] - at).tolist(), (words.ends[begin:begin + len(stay)][stay] - at).tolist())
    return b" ".join([text[s:e] for s, e in spans]).decode("utf-8", "replace")


def drop_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove passages that a document with a smaller id has too.

    A word goes if it lies in ``window`` consecutive words that also occur, word for word,
    in a document with a smaller id, judged on the input texts. Words are separated by
    blanks and control characters 9 to 13. Returns one row per input row: ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept_text``, the words that stay, joined by blanks.
    Rows without id count as the last documents; rows of equal id do not affect each
    other; null, empty and short texts lose nothing.
    """
    texts = _documents(docs, id_col, text_col)
    rows = "hash long, id long, place long"
    width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    anchors = (texts.select("body", "text").mapInArrow(_anchors(window), "hash long, body long, at long")
               .repartitionByRange(width, "hash", "body", "at").sortWithinPartitions("hash", "body", "at")
               .mapInArrow(_repeated, "body long, at long"))
    no_value = F.lit(None).cast("long")
    places = (anchors.select("body", "at", no_value.alias("id")).union(texts.select("body", no_value, "id"))
              .groupBy("body").agg(F.min("id").alias("id"), F.collect_list("at").alias("places")).where(F.size("places") > 0))
    windows = texts.join(places, ["id", "body"]).select("id", "tag", "text", "places").mapInArrow(_windows(window), rows)
    whole = texts.select(F.col("body").alias("hash"), "id", F.col("tag").bitwiseOR(F.lit(_WHOLE)).alias("place"))
    later = saved(windows.union(whole).repartitionByRange(width, "hash", "id", "place").sortWithinPartitions("hash", "id")
                  .mapInArrow(_later, rows), "later_windows")
    # A hash cut by a task border: rows are late if an earlier task saw a smaller id.
    borders = later.where("hash is not null")
    smallest = borders.groupBy("hash").agg(F.min("id").alias("least"))
    settled = (borders.where("place is not null").join(smallest, "hash").where(F.col("id") > F.col("least"))
               .select("id", "place"))
    starts = (later.where("hash is null").select("id", "place").union(settled)
              .groupBy("id", F.shiftleft(F.shiftright("place", _TAG_SHIFT), _TAG_SHIFT).alias("tag"))
              .agg(F.collect_list("place").alias("starts")))
    result = "doc_id long, n_words long, n_removed long, kept_text string"
    return (texts.join(starts, ["id", "tag"], "left")
            .select(F.nullif("id", F.lit(2**63 - 1)).alias("doc_id"), "text", "starts").mapInArrow(_without(window), result))
