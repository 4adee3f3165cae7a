"""Near-duplicate documents by an exact Jaccard join of word n-gram sets.

Sets are joined by size. Small sets that can be linked differ by one n-gram at most, so
each enumerates its subsets of that fixed size and meets the other set by equality.
Large sets are looked up in inverted lists of their rarest n-grams: two sets as similar
as asked must share one of these. The members of a short list are compared pair by pair.
For a long list, where pairs would cost more than the sets themselves, the sets are sent
to tasks that compare them in tiles and return only links that connect new documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billflow.llm.arrays import arrow_column, frees_memory, int64_values, list_column, mix, summed_vectors, words_of
from billflow.llm.components import connected_components
from billflow.llm.storage import likely_matches, saved

#: Counters that tell frequent n-grams from rare ones; a fixed size at any scale.
_SKETCH_BITS = 18
#: Sets of a long list that one task compares with as many others.
TILE = 1024


def least_overlap(a: int, b: int, percent: int) -> int:
    """N-grams that sets of these sizes must share to be linked."""
    return -(-percent * (a + b) // (100 + percent))


def small_limit(percent: int) -> int:
    """Largest size up to which linked sets are equal or differ by one n-gram."""
    for size in range(1, 1000):
        for other in range(1, size + 1):
            shared = least_overlap(other, size, percent)
            if shared < other or shared == other and size - other > 1:
                return size - 1
    return 1000


def prefix_length(size, percent: int):
    """How many of a set's rarest n-grams its inverted lists need."""
    return size + (-percent * size) // 100 + 1


def _sets(column: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct n-gram hashes of every text."""
    for low, high, words in words_of(column, fold_case=True):
        hashes, bounds = words.runs(n, short=True)
        for row in range(high - low):
            yield low + row, np.unique(hashes[bounds[row]:bounds[row + 1]])


def _signature(grams: np.ndarray) -> np.ndarray:
    return mix(grams).sum(dtype=np.uint64)


def _profile(n: int, small: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, subsets = [], [], []
            for _, grams in _sets(batch.column(1), n):
                nodes.append(_signature(grams))
                sizes.append(len(grams))
                subsets.append((nodes[-1] - mix(grams)).view(np.int64) if 1 < len(grams) <= small else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), arrow_column(np.array(nodes, dtype=np.uint64).view(np.int64)),
                 arrow_column(np.array(sizes, dtype=np.int64)), list_column(subsets)],
                names=["doc_id", "body", "node", "size", "subsets"])
    return task


def _frequencies(n: int):
    def task(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(1 << _SKETCH_BITS, dtype=np.int64)
        for batch in batches:
            for _, _, words in words_of(batch.column(0), fold_case=True):
                slots = (words.runs(n, short=True)[0] >> np.uint64(64 - _SKETCH_BITS)).astype(np.int64)
                total += np.bincount(slots, minlength=len(total))
        return total
    return task


def _postings(n: int, percent: int, least_size: int, frequencies):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = frequencies.value, set()
        for batch in batches:
            grams_out, nodes, sizes = [np.zeros(0, dtype=np.uint64)], [], []
            for _, grams in _sets(batch.column(0), n):
                node = _signature(grams)
                if len(grams) < least_size or int(node) in seen:
                    continue
                if len(seen) < 1_000_000:  # equal sets of a task are listed once; later steps merge the rest
                    seen.add(int(node))
                rarity = counts[(grams >> np.uint64(64 - _SKETCH_BITS)).astype(np.int64)]
                chosen = grams[np.argsort(rarity, kind="stable")[:prefix_length(len(grams), percent)]]
                grams_out.append(chosen)
                nodes.append(np.full(len(chosen), node))
                sizes.append(np.full(len(chosen), len(grams)))
            if nodes:
                yield pa.RecordBatch.from_arrays(
                    [arrow_column(np.concatenate(grams_out).view(np.int64)), arrow_column(np.concatenate(nodes).view(np.int64)),
                     arrow_column(np.concatenate(sizes))], names=["gram", "node", "size"])
    return task


def _wanted_sets(n: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = int64_values(batch.column(0)).view(np.uint64)
            rows = [(int(np.int64(wanted[i].view(np.int64))), grams.view(np.int64)) for i, grams in _sets(batch.column(1), n)
                    if _signature(grams) == wanted[i]]
            yield pa.RecordBatch.from_arrays([arrow_column(np.array([r[0] for r in rows], dtype=np.int64)),
                                              list_column([r[1] for r in rows])], names=["node", "grams"])
    return task


def linked_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix that tells which of the given sets are linked."""
    sizes = np.array([len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    often = np.bincount(column, minlength=len(values)) > 1
    place = np.cumsum(often) - 1
    row, column = row[often[column]], place[column[often[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for low in range(0, int(often.sum()), 4096):
        begin, end = np.searchsorted(column, (low, low + 4096))
        member = np.zeros((len(sets), min(4096, int(often.sum()) - low)), dtype=np.float32)
        member[row[begin:end], column[begin:end] - low] = 1
        shared += member @ member.T
    union = sizes[:, None] + sizes[None, :] - shared
    return (100 * shared >= percent * union) & (sizes[:, None] > 0)


def _tile(percent: int):
    def task(table: pa.Table) -> pa.Table:
        nodes = int64_values(table["node"])
        nodes, first = np.unique(nodes, return_index=True)
        grams = table["grams"].combine_chunks()
        linked = linked_pairs([int64_values(grams[int(i)].values) for i in first], percent)
        # A breadth-first forest connects what the matrix connects, with fewer links.
        left, links = set(range(len(nodes))), []
        while left:
            front = [left.pop()]
            while front:
                at = front.pop()
                near = [i for i in np.flatnonzero(linked[at]).tolist() if i in left]
                left.difference_update(near)
                front.extend(near)
                links.extend((at, i) for i in near)
        ends = np.array(links, dtype=np.int64).reshape(-1, 2)
        return pa.Table.from_arrays([arrow_column(nodes[ends[:, 0]]), arrow_column(nodes[ends[:, 1]])], names=["a", "b"])
    return task


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of ``n``-word runs have a Jaccard similarity of at least
    ``percent`` / 100, directly or through other documents.

    Words are separated by blanks and control characters 9 to 13, with A to Z
    lower-cased; a text of fewer than ``n`` words is one run. Returns one row per input
    row: ``doc_id``, ``n_shingles``, ``component_id``, the smallest id of the group, and
    ``body``, a fingerprint of the text that tells rows of equal id apart.
    Null and empty texts are linked with nothing. Rows without an id link others too; a
    group in which no row has one has no ``component_id``.
    """
    context, small = docs.sparkSession.sparkContext, small_limit(percent)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                        F.xxhash64(text_col).alias("body"))
    profile = saved(texts.mapInArrow(frees_memory(_profile(n, small)), "doc_id long, body long, node long, size long, subsets array<long>"), "profile")
    sets = profile.where("size > 0").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.min("body").alias("first_body"), F.min("size").alias("size"))
    sets = saved(sets, "sets")

    # Small sets: one that lacks a single n-gram of another.
    subsets = profile.where("subsets is not null").select("node", "size", F.explode("subsets").alias("subset")).distinct()
    whole = sets.select(F.col("node").alias("subset"), F.col("size").alias("subset_size"))
    small_links = (subsets.join(whole, "subset").where(F.col("subset_size") == F.col("size") - 1)
                   .where(100 * F.col("subset_size") >= percent * F.col("size"))
                   .select(F.col("node").alias("a"), F.col("subset").alias("b")))

    # Large sets: inverted lists of rare n-grams.
    least_size = -(-percent * (small + 1) // 100)
    frequencies = context.broadcast(summed_vectors(texts.select("text"), _frequencies(n), 1 << _SKETCH_BITS))
    postings = saved(texts.select("text").mapInArrow(frees_memory(_postings(n, percent, least_size, frequencies)),
                                                     "gram long, node long, size long"), "postings")
    lists = postings.groupBy("gram").agg(F.count("*").alias("members"), F.avg("size").alias("mean_size")).where("members > 1")
    # A pair of ids costs about three numbers per pair, a set one number per n-gram.
    lists = lists.withColumn("long", 3 * (F.col("members") - 1) / 2 > F.col("mean_size"))
    members = saved(postings.join(lists, "gram").distinct(), "members")

    short = members.where("not long").select("gram", "node", "size")
    other = short.select("gram", F.col("node").alias("other"), F.col("size").alias("other_size"))
    rest = lambda size: size - prefix_length_of(size, percent)
    pairs = (short.join(other, "gram").where("node < other")
             .where(100 * F.least("size", "other_size") >= percent * F.greatest("size", "other_size"))
             .groupBy("node", "other", "size", "other_size").agg(F.count("*").alias("shared"))
             # What two sets share lies in both prefixes or beyond one of them.
             .where((100 + percent) * (F.col("shared") + F.greatest(rest(F.col("size")), rest(F.col("other_size"))))
                    >= percent * (F.col("size") + F.col("other_size"))))
    pairs = saved(pairs.select("node", "other"), "pairs")

    chunks = F.ceil(F.col("members") / TILE)
    chunk = F.pmod(F.xxhash64("node"), chunks)
    tiles = (members.where("long").select("gram", "node", chunk.alias("chunk"), F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)).alias("with"))
             .select("gram", "node", F.least("chunk", "with").alias("i"), F.greatest("chunk", "with").alias("j")))

    needed = pairs.select("node").union(pairs.select("other")).union(members.where("long").select("node")).distinct()
    # A set is fetched from its document of the smallest id, or by its text where none has an id.
    source = lambda doc_id, body: F.xxhash64(doc_id, F.when(F.col(doc_id).isNull(), F.col(body))).alias("source")
    needed = saved(sets.join(needed, "node").select("node", source("first_id", "first_body")), "needed")
    sources = texts.select("text", source("doc_id", "body"))
    grams = saved(likely_matches(sources, needed, "source").join(needed, "source").select("node", "text").mapInArrow(frees_memory(_wanted_sets(n)), "node long, grams array<long>")
                  .dropDuplicates(["node"]), "grams")
    shared = F.size(F.array_intersect("grams", "other_grams"))
    pair_links = (pairs.join(grams, "node").join(grams.select(F.col("node").alias("other"), F.col("grams").alias("other_grams")), "other")
                  .where(100 * shared >= percent * (F.size("grams") + F.size("other_grams") - shared))
                  .select(F.col("node").alias("a"), F.col("other").alias("b")))
    tile_links = tiles.join(grams, "node").groupBy("gram", "i", "j").applyInArrow(_tile(percent), "a long, b long")

    groups = connected_components(small_links.union(pair_links).union(tile_links))
    smallest = _smallest_ids(groups, sets)
    return (profile.select("doc_id", "body", "node", "size").join(smallest, "node", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
                    "body"))


def prefix_length_of(size: Column, percent: int) -> Column:
    """``prefix_length`` for a column of sizes."""
    return size - F.ceil(percent * size / 100) + 1


def _smallest_ids(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """The smallest document id for every set, over its whole group."""
    labelled = sets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return labelled.join(saved(smallest, "smallest_ids"), "component").select("node", "component_id")
