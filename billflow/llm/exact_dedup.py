"""Exact duplicates by counting quotient filters with byte verification.

Every task builds counting quotient filters over the fingerprints of its
documents: the high bits of a fingerprint (its quotient) name a section of the
filter, the low bits (its remainder) are kept sorted within the section with a
counter. Sections of different tasks merge without loss by merging their sorted
remainders and adding counters. Only fingerprints whose counter exceeds one can
belong to duplicates; the texts behind them are compared byte for byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.llm.arrays import arrow_column, frees_memory, int64_values
from billflow.llm.storage import ascii_lower, saved, without_matches

#: Fingerprints a merged section holds on average; bounds a merging task's memory.
SECTION_FINGERPRINTS = 250_000
#: Fingerprints after which a task starts another filter.
FILTER_FINGERPRINTS = 2_000_000
_SECTIONS = "section long, remainders binary, counts binary"


def quotient_filter(fingerprints: np.ndarray, quotient_bits: int) -> Iterator[dict]:
    """The filter's sections: per quotient, sorted remainders and their counters."""
    values, counts = np.unique(fingerprints, return_counts=True)
    shift = np.uint64(64 - quotient_bits)
    quotients = values >> shift if quotient_bits else np.zeros_like(values)
    remainders = values & np.uint64((1 << (64 - quotient_bits)) - 1)
    starts = np.flatnonzero(np.r_[True, quotients[1:] != quotients[:-1]][:len(values)])
    for low, high in zip(starts, np.r_[starts[1:], len(values)]):
        yield {"section": int(quotients[low]), "remainders": remainders[low:high].tobytes(),
               "counts": counts[low:high].astype(np.int64).tobytes()}


def merge_sections(sections: list[tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sections of one quotient: sorted remainders with their added counters."""
    remainders = np.concatenate([np.frombuffer(r, dtype=np.uint64) for r, _ in sections])
    counts = np.concatenate([np.frombuffer(c, dtype=np.int64) for _, c in sections])
    order = np.argsort(remainders, kind="stable")
    remainders, counts = remainders[order], counts[order]
    starts = np.flatnonzero(np.r_[True, remainders[1:] != remainders[:-1]])
    return remainders[starts], np.add.reduceat(counts, starts)


def repeated_fingerprints(prints: DataFrame, fingerprint: str = "fingerprint") -> DataFrame:
    """Fingerprints that occur in more than one row, with their counter."""
    n_rows = prints.count()
    bits = max(0, math.ceil(math.log2(max(1, n_rows / SECTION_FINGERPRINTS))))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def sections():
            rows = list(quotient_filter(np.concatenate(held).view(np.uint64), bits))
            return pa.RecordBatch.from_arrays(
                [arrow_column(np.array([r["section"] for r in rows], dtype=np.int64)), arrow_column([r["remainders"] for r in rows]),
                 arrow_column([r["counts"] for r in rows])], names=["section", "remainders", "counts"])

        for batch in batches:
            held.append(int64_values(batch.column(0)))
            n += len(held[-1])
            if n >= FILTER_FINGERPRINTS:
                yield sections()
                held, n = [], 0
        if n:
            yield sections()

    def merge(table: pa.Table) -> pa.Table:
        remainders, counts = merge_sections(list(zip(table["remainders"].to_pylist(), table["counts"].to_pylist())))
        quotient = np.uint64(table["section"][0].as_py() << (64 - bits) if bits else 0)
        often = counts > 1
        return pa.Table.from_arrays([arrow_column((remainders[often] | quotient).view(np.int64)), arrow_column(counts[often])],
                                    names=["fingerprint", "copies"])

    return (prints.select(fingerprint).mapInArrow(frees_memory(build), _SECTIONS)
            .groupBy("section").applyInArrow(merge, "fingerprint long, copies long"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal once A to Z are lower-cased.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest id of the
    group), ``group_size``, ``kept`` (true for exactly one row of a group) and
    ``text_sha256`` of the normalised text. A null text counts as empty; a row
    without id stays only if no row of its group has one; of repeated rows one
    stays. An empty table gives an empty result.
    """
    normal = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    texts = docs.select(F.col(id_col).alias("doc_id"), normal.alias("body"))
    prints = saved(texts.select("doc_id", F.xxhash64("body").alias("fingerprint"),
                                F.sha2("body", 256).alias("text_sha256"),
                                F.monotonically_increasing_id().alias("row")), "fingerprints")
    repeated = saved(repeated_fingerprints(prints), "repeated_fingerprints")
    # Grouping by the text itself is the byte comparison; copies combine before the shuffle.
    verified = (texts.select("body", F.xxhash64("body").alias("fingerprint"))
                .join(repeated, "fingerprint", "left_semi")
                .groupBy("body").agg(F.count("*").alias("copies")).where("copies > 1")
                .select(F.sha2("body", 256).alias("text_sha256")))
    groups = (prints.join(saved(verified, "verified"), "text_sha256", "left_semi")
              .groupBy("text_sha256").agg(F.max(F.struct("doc_id", "row")).alias("keep"),
                                          F.count("*").alias("group_size")))
    # Joined from a table, not from the aggregation, so that Spark can split a text with very many copies.
    groups = saved(groups, "groups")
    return prints.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"),
        "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every group of equal texts, as ``exact_duplicates`` decides."""
    decisions = exact_duplicates(docs, id_col, text_col)
    dropped = saved(decisions.where("not kept").select(
        F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha256"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("_repeated")), "dropped")
    body = F.sha2(ascii_lower(F.coalesce(docs[text_col], F.lit(""))), 256)
    same = docs[id_col].eqNullSafe(dropped["_id"]) & (body == dropped["_sha256"])
    kept = without_matches(docs, dropped, id_col, "_id", same)
    repeated = dropped.where("_repeated")
    if not repeated.isEmpty():
        # Rows that share text and id went together; one of each comes back.
        same = docs[id_col].eqNullSafe(repeated["_id"]) & (body == repeated["_sha256"])
        back = docs.join(repeated, same, "left_semi").select(body.alias("body"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
        back = back.dropDuplicates(["body"]).select("row.*")
        kept = kept.union(back)
    return kept
