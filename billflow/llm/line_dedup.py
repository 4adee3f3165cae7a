"""Repeated lines across documents, found in hash order.

Line keys are hashed, range-partitioned by (hash, document, position) and sorted,
so a task streams over the occurrences of a line in document order and sees its
first occurrence first. A frequent line may span tasks: each task reports what it
saw of the first and last hash it holds, and these few rows settle the counts at
the borders. The outcome is one compressed bitmap of kept lines per document, not
text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billflow.llm.storage import saved

_BLANKS = " \t\n\x0b\x0c\r"


def line_keys(text: str | None) -> list[bytes]:
    """Normalised lines of a text: outer blanks stripped, A to Z lower-cased."""
    return [line.strip(_BLANKS).encode().lower() for line in (text or "").split("\n")]


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, hashes, positions = [], [], []
        for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = [(xxhash.xxh3_64_intdigest(key), at) for at, key in enumerate(line_keys(text.as_py())) if key]
            docs.append(np.full(len(found), row, dtype=np.int64))
            hashes.extend(h for h, _ in found)
            positions.extend(at for _, at in found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.array(hashes, dtype=np.uint64).view(np.int64)),
             pa.array(np.concatenate(docs) if docs else np.zeros(0, dtype=np.int64)),
             pa.array(positions, pa.int32())], names=["line", "row", "position"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per sorted partition: each line's number of documents and first occurrence."""
    open_run: list | None = None  # line, documents, last document, first document, its position
    for batch in batches:
        line, row, position = (batch.column(i).to_numpy() for i in range(3))
        if not len(line):
            continue
        new_line = np.r_[True, line[1:] != line[:-1]]
        new_doc = new_line | np.r_[True, row[1:] != row[:-1]]
        if open_run and line[0] == open_run[0]:
            new_doc[0] = row[0] != open_run[2]
        starts = np.flatnonzero(new_line)
        counts = np.add.reduceat(new_doc.astype(np.int64), starts)
        last = np.r_[starts[1:], len(line)] - 1
        runs = [list(x) for x in zip(line[starts].tolist(), counts.tolist(), row[last].tolist(),
                                     row[starts].tolist(), position[starts].tolist())]
        if open_run:
            if runs[0][0] == open_run[0]:
                runs[0] = [open_run[0], open_run[1] + runs[0][1], runs[0][2], *open_run[3:]]
            else:
                runs.insert(0, open_run)
        open_run = runs.pop()
        if runs:
            yield _run_batch(runs)
    if open_run:
        yield _run_batch([open_run])


def _run_batch(runs: list[list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
        zip(*runs), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32()))],
        names=["line", "n_docs", "last_row", "first_row", "first_position"])


def keep_bitmap(n_lines: int, dropped: list[int]) -> bytes:
    """Compressed bitmap with a bit per line, set where the line stays."""
    bits = np.ones(n_lines, dtype=bool)
    bits[dropped] = False
    return zlib.compress(np.packbits(bits).tobytes())


def kept_lines(text: str | None, bitmap: bytes | None) -> list[str]:
    """The lines of ``text`` that a bitmap keeps; without a bitmap, all."""
    lines = (text or "").split("\n")
    if bitmap is None:
        return lines
    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), dtype=np.uint8), count=len(lines))
    return [line for line, bit in zip(lines, bits) if bit]


def repeated_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop the lines found in at least ``min_docs`` documents.

    Lines are compared without outer blanks and with A to Z lower-cased; lines that
    are then empty always stay. With ``keep_first``, a repeated line's first
    occurrence (smallest row, then position) stays. Returns one row per input row:
    ``doc_id``, ``text``, ``n_lines``, ``n_dropped`` and ``keep_bitmap`` (null where
    nothing is dropped; read it with ``kept_lines``). Every input row counts as a
    document of its own, so rows with equal or null ids need no special care; a null
    text is one empty line.
    """
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                             F.col(text_col).alias("text")), "lines_input")
    lines = saved(rows.select("row", "text").mapInArrow(_line_rows, "line long, row long, position int"), "lines")
    width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = saved(lines.repartitionByRange(width, "line", "row", "position")
                 .sortWithinPartitions("line", "row", "position")
                 .mapInArrow(_runs, "line long, n_docs long, last_row long, first_row long, first_position int"),
                 "line_runs")
    # A line that spans tasks has one run in each; a document cut in two counts once.
    in_order = Window.partitionBy("line").orderBy("first_row", "first_position")
    frequent = (runs.withColumn("cut", (F.lag("last_row").over(in_order) == F.col("first_row")).cast("long"))
                .groupBy("line").agg((F.sum("n_docs") - F.coalesce(F.sum("cut"), F.lit(0))).alias("n_docs"),
                                     F.min(F.struct("first_row", "first_position")).alias("first"))
                .where(F.col("n_docs") >= min_docs))
    # Joined from a table, not from the aggregation, so that Spark can split a very common line.
    dropped = lines.join(saved(frequent, "frequent_lines"), "line")
    if keep_first:
        dropped = dropped.where(~((F.col("row") == F.col("first.first_row"))
                                  & (F.col("position") == F.col("first.first_position"))))
    marks = dropped.groupBy("row").agg(F.collect_list("position").alias("positions"))

    def bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, positions = (batch.column(i) for i in range(3))
            n_lines = pc.add(pc.count_substring(pc.fill_null(texts, ""), "\n"), 1)
            dropped_at = positions.to_pylist()
            yield pa.RecordBatch.from_arrays(
                [ids, texts, n_lines.cast(pa.int64()), pa.array([len(p or ()) for p in dropped_at], pa.int64()),
                 pa.array([keep_bitmap(n, p) if p else None for n, p in zip(n_lines.to_pylist(), dropped_at)],
                          pa.binary())],
                names=["doc_id", "text", "n_lines", "n_dropped", "keep_bitmap"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.join(marks, "row", "left").select("doc_id", "text", "positions").mapInArrow(
        bitmaps, f"doc_id {id_type}, text string, n_lines long, n_dropped long, keep_bitmap binary")


def with_kept_text(lines: DataFrame) -> DataFrame:
    """Add ``kept_text``: each text without the lines its bitmap drops."""
    def keep(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        return pa.array(("\n".join(kept_lines(t.as_py(), b.as_py())) for t, b in zip(texts, bitmaps)), pa.string())

    return lines.withColumn("kept_text", F.arrow_udf(keep, "string")("text", "keep_bitmap"))
