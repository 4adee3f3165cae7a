"""Repair conversations to strictly alternating turns by the cheapest edits.

A repaired conversation may open with a system turn, then user and assistant take turns
and the assistant has the last word. Turns are kept, given another role, deleted or
inserted. The letters of the edits in order are the audit; among equally cheap repairs
the one with the least audit in ASCII order is taken.

Positions between turns, together with the role that came last, are the nodes of a graph
whose arcs are edits. Working backwards gives every node its cheapest cost to the end, and
only arcs that keep to it stay. Nodes are ranked by the letters of their arcs, and pointers
along the least arcs are doubled, so that all least paths of a batch are read off in a few
array operations. Long conversations are cut into pieces that are solved side by side: the
costs from each role to each other role stand for a piece when pieces are put together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.llm.arrays import frees_memory
from billflow.llm.storage import saved

#: Turns of a piece: two to this power.
PIECE_BITS = 16
_BLANKS = " \t\n\x0b\x0c\r"

# What came last in a conversation, and the first letters of roles in the same order.
START, SYSTEM, USER, ASSISTANT = range(4)
_INITIALS = "-sua"
#: What follows when the next turn is made a user's or an assistant's.
_NEXT = np.array([USER, USER, ASSISTANT, USER])
#: What follows a kept turn, by its role and by what came last; -1 where it may not follow.
_KEPT = np.full((4, 4), -1)
_KEPT[SYSTEM, START] = SYSTEM
_KEPT[USER, [START, SYSTEM, ASSISTANT]] = USER
_KEPT[ASSISTANT, USER] = ASSISTANT
_BLANK, _DUPLICATE, _TRUNCATED, _END, _BORDER = 4, 8, 16, 32, 64
_NEVER = 1 << 50
#: Costs at the end of a conversation, missing turns inserted.
_AT_END = (0, 4, 2, 0)
_DELETE, _INSERT, _KEEP, _REROLE = b"DIKR"


def costs_to_end(codes: list[int], end: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The cheapest cost from before each turn, and from the end, by what came last."""
    start, system, user, assistant = end
    costs = [end]
    for code in reversed(codes):
        if code & (_BLANK | _DUPLICATE):
            start, system, user, assistant = start + 3, system + 3, user + 3, assistant + 3
        else:
            role, cut = code & 3, code >> 4 & 1
            to_user = user + cut + (0 if role == USER else 2)
            to_assistant = assistant + cut + (0 if role == ASSISTANT else 2)
            start = min(start + 3, to_user, system + cut if role == SYSTEM else _NEVER)
            system, user, assistant = min(system + 3, to_user), min(user + 3, to_assistant), min(assistant + 3, to_user)
        user, assistant = min(user, assistant + 2), min(assistant, user + 2)
        start, system = min(start, user + 2), min(system, user + 2)
        costs.append((start, system, user, assistant))
    costs.reverse()
    return costs


def least_arcs(costs: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter and head of every node's least arc; 0 and the node itself where paths end.

    Node ``4 * i + s`` stands before position ``i`` with ``s`` as what came last.
    """
    n, roles = len(codes), np.arange(4)
    after = np.concatenate([costs[1:], np.full((1, 4), _NEVER)])
    turn = codes < _END
    free = turn & (codes & (_BLANK | _DUPLICATE) == 0)
    cut = (codes >> 4 & 1)[:, None]
    kept = _KEPT[codes & 3]
    letters, heads = np.zeros((n, 4), dtype=np.int64), np.arange(4 * n).reshape(n, 4)
    here, later = 4 * np.arange(n)[:, None], 4 * np.arange(1, n + 1)[:, None]
    # From the highest letter to the lowest, so that the least one stays.
    for letter, allowed, cost, head in (
            (_REROLE, free[:, None], 2 + cut + after[:, _NEXT], later + _NEXT),
            (_KEEP, free[:, None] & (kept >= 0), cut + np.take_along_axis(after, np.maximum(kept, 0), axis=1), later + kept),
            (_INSERT, (codes < _BORDER)[:, None], 2 + costs[:, _NEXT], here + _NEXT),
            (_DELETE, turn[:, None], 3 + after, later + roles)):
        optimal = allowed & (cost == costs)
        letters[optimal] = letter
        heads[optimal] = np.broadcast_to(head, (n, 4))[optimal]
    return letters.ravel(), heads.ravel()


def least_paths(letters: np.ndarray, heads: np.ndarray, starts: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The letters along the path from each start, and the node where it ends."""
    jumps = [heads]
    while (jumps[-1][jumps[-1]] != jumps[-1]).any():
        jumps.append(jumps[-1][jumps[-1]])
    nodes, step, path = starts, np.zeros(len(starts), dtype=np.int64), np.arange(len(starts))
    live = letters[nodes] > 0
    nodes, step, path = nodes[live], step[live], path[live]
    for k in range(len(jumps) - 1, -1, -1):
        # Every node known so far finds the one that lies 2^k letters further on.
        further = jumps[k][nodes]
        live = letters[further] > 0
        nodes = np.r_[nodes, further[live]]
        step, path = np.r_[step, step[live] + (1 << k)], np.r_[path, path[live]]
    order = np.lexsort((step, path))
    text = letters[nodes[order]].astype(np.uint8).tobytes().decode()
    bounds = np.searchsorted(path[order], np.arange(len(starts) + 1))
    return [text[a:b] for a, b in zip(bounds[:-1], bounds[1:])], jumps[-1][starts]


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Least paths through pieces: from the start of a whole conversation, or from
    everything that may have come before a part of one."""
    for batch in batches:
        pieces, costs, codes, first, starts, owner = batch.to_pylist(), [], [], [], [], []
        for i, piece in enumerate(pieces):
            final = piece["final"] is not False
            first.append(len(codes))
            costs += costs_to_end(piece["codes"], _AT_END if final else tuple(piece["ends"]))
            codes += piece["codes"]
            codes.append(_END if final else _BORDER)
            entries = range(4) if piece["ends"] else [START]
            starts += [4 * first[i] + s for s in entries]
            owner += [i] * len(entries)
        costs, codes, starts = np.array(costs, dtype=np.int64), np.array(codes, dtype=np.int64), np.array(starts)
        audits, ends = least_paths(*least_arcs(costs, codes), starts)
        spent = costs.ravel()[starts] - costs.ravel()[ends]
        pairs = np.isin((codes[:-1] & 3) * 4 + (codes[1:] & 3), [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER])
        wrong = np.r_[0, np.cumsum(~pairs & (codes[:-1] < _END) & (codes[1:] < _END))]
        rows = []
        for i, start, audit, end, cost in zip(owner, starts.tolist(), audits, ends.tolist(), spent.tolist()):
            piece, low = pieces[i], first[i]
            last = low + len(piece["codes"]) - 1
            rows.append({"conv_id": piece["conv_id"], "place": piece["place"], "entry": start % 4, "exit": end % 4, "cost": cost,
                         "audit": audit, "illegal": int(wrong[last] - wrong[low])})
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
            ("conv_id", batch.schema.field("conv_id").type), ("place", pa.int64()), ("entry", pa.int32()), ("exit", pa.int32()),
            ("cost", pa.int64()), ("audit", pa.string()), ("illegal", pa.int64())]))


def _crossings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs from each role to each other role through pieces of longer conversations."""
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            codes = row.pop("codes")
            ends = [_AT_END] * 4 if row["final"] else [tuple(0 if s == e else _NEVER for s in range(4)) for e in range(4)]
            row["crossing"] = [min(c, _NEVER) for end in ends for c in costs_to_end(codes, end)[0]]
            row["opens"], row["closes"] = codes[0] & 3, codes[-1] & 3
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
            *[batch.schema.field(c) for c in ("conv_id", "place", "final")], ("crossing", pa.list_(pa.int64())),
            ("opens", pa.int32()), ("closes", pa.int32())]))


def _costs_behind(pieces: pa.Table) -> pa.Table:
    """For the pieces of one conversation, the costs from their ends to its end, and
    whether the turns where a piece meets the one before may not follow each other."""
    rows = sorted(pieces.to_pylist(), key=lambda r: r["place"], reverse=True)
    ends = np.zeros(4, dtype=np.int64)
    for row, before in zip(rows, rows[1:] + [None]):
        row["ends"] = ends.tolist()
        ends = np.minimum((np.array(row["crossing"]).reshape(4, 4) + ends[:, None]).min(axis=0), _NEVER)
        meeting = before and _INITIALS[before["closes"]] + _INITIALS[row["opens"]]
        row["border"] = int(meeting not in (None, "su", "ua", "au"))
    return pa.Table.from_pylist(rows, schema=pa.schema([("place", pa.int64()), ("final", pa.bool_()), ("ends", pa.list_(pa.int64())),
                                                        ("border", pa.int64())]))


def _entries(paths: pa.Table) -> pa.Table:
    """Which of the paths through the pieces of one conversation join up from its start."""
    exits = {(r["place"], r["entry"]): r["exit"] for r in paths.to_pylist()}
    state, chosen = START, []
    for place in sorted({place for place, _ in exits}):
        chosen.append({"place": place, "chosen": state})
        state = exits[place, state]
    return pa.Table.from_pylist(chosen, schema=pa.schema([("place", pa.int64()), ("chosen", pa.int32())]))


def ordered_turns(turns: DataFrame, id_col: str = "conv_id", order_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """The turns with ``place``, which rises along each conversation, and a ``code`` that
    holds role and faults. Turns of one conversation may be spread over many tasks."""
    texts = turns.select(F.col(id_col).alias("conv_id"), F.col(order_col).alias("turn"), *[
        F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))])
    order = ["conv_id", "turn", "role", F.substring("text", 1, 32), F.xxhash64("text")]
    trimmed = F.rtrim("text", F.lit(_BLANKS))
    role = F.when(F.startswith("role", F.lit("s")), SYSTEM).when(F.startswith("role", F.lit("u")), USER).when(
        F.startswith("role", F.lit("a")), ASSISTANT).otherwise(START)
    fault = F.when(trimmed == "", _BLANK).when(F.right(trimmed, F.lit(1)).isin(".", "!", "?"), 0).otherwise(_TRUNCATED)
    placed = saved(texts.repartitionByRange(*order).sortWithinPartitions(*order).withColumns({
        "place": F.monotonically_increasing_id(), "code": role + fault,
        "print": F.unhex(F.md5(F.to_json(F.struct("conv_id", "role", "text"))))}), "turns")
    repeated = saved(placed.groupBy("print").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated")
    again = (F.col("place") > F.col("first")) & (F.col("code").bitwiseAND(_BLANK) == 0)
    return placed.join(repeated, "print", "left").withColumn(
        "code", F.when(again, F.col("code").bitwiseAND(3) + _DUPLICATE).otherwise(F.col("code"))).drop("print", "first")


def plan_repairs(turns: DataFrame, piece_bits: int = PIECE_BITS) -> DataFrame:
    """Cheapest edits for the turns that ``ordered_turns`` returns, one row per piece of a
    conversation: its first ``place``, what came last before it (``entry``), the ``audit``
    of its edits, their ``cost`` and its number of ``illegal`` neighbours."""
    coded = F.sort_array(F.collect_list(F.struct("place", "code")))
    pieces = saved(turns.groupBy("conv_id", F.shiftright("place", piece_bits)).agg(F.min("place").alias("place"), coded.alias("codes"))
                   .select("conv_id", "place", F.transform("codes", lambda c: c["code"]).alias("codes")), "pieces")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    cut = (pieces.groupBy(F.col("conv_id").alias("cut_id")).agg(F.count("*").alias("n"), F.max("place").alias("last")).where("n > 1"))
    parts = pieces.join(cut, pieces.conv_id.eqNullSafe(cut.cut_id)).select("conv_id", "place", (F.col("place") == F.col("last")).alias("final"), "codes")
    # One row of 16 costs stands for 2^piece_bits turns here and in _entries.
    behind = saved(parts.mapInArrow(_crossings, f"conv_id {id_type}, place long, final boolean, crossing array<long>, opens int, closes int")
                   .groupBy("conv_id").applyInArrow(_costs_behind, "place long, final boolean, ends array<long>, border long"), "behind")
    paths = saved(pieces.join(behind.drop("border"), "place", "left").select("conv_id", "place", "codes", "final", "ends").mapInArrow(
        frees_memory(_solve), f"conv_id {id_type}, place long, entry int, exit int, cost long, audit string, illegal long"), "paths")
    chosen = (paths.join(behind, "place", "left_semi").select("conv_id", "place", "entry", "exit")
              .groupBy("conv_id").applyInArrow(_entries, "place long, chosen int"))
    return (paths.join(chosen, "place", "left").join(behind.select("place", "border"), "place", "left")
            .where(F.col("entry") == F.coalesce("chosen", F.lit(START)))
            .select("conv_id", "place", "entry", "audit", "cost", (F.col("illegal") + F.coalesce("border", F.lit(0))).alias("illegal")))


def repaired_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """Carry out a plan: ``conv_id``, ``role`` and ``text`` of the repaired turns.

    All turns of a conversation come from one partition and in order. They stream through,
    so its length does not matter. Inserted turns have an empty text.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, state = "", 0, START
        for batch in batches:
            ids, out = [], []

            def put(role, text):
                ids.append(i)
                out.append((role, text))

            for i, (kind, role, text, entry) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("kind", "role", "text", "entry")))):
                if kind == 0:
                    audit, at, state = text, 0, entry
                else:
                    edit = audit[at]
                    at += 1
                    if edit != "D":
                        state = _INITIALS.index(role[0]) if edit == "K" else int(_NEXT[state])
                        put(role if edit == "K" else ("user", "assistant")[state - USER], text)
                while at < len(audit) and audit[at] == "I":
                    at += 1
                    state = int(_NEXT[state])
                    put(("user", "assistant")[state - USER], "")
            yield pa.RecordBatch.from_arrays([batch.column("conv_id").take(pa.array(ids, pa.int64())), pa.array([r for r, _ in out], pa.string()),
                                              pa.array([t for _, t in out], pa.string())], ["conv_id", "role", "text"])

    edits = plan.select("conv_id", "place", F.lit(0).alias("kind"), F.lit("").alias("role"), F.col("audit").alias("text"), "entry")
    both = turns.select("conv_id", "place", F.lit(1).alias("kind"), "role", "text", F.lit(0).alias("entry")).unionByName(edits)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "place", "kind").mapInArrow(
        frees_memory(apply), f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as ``role:text`` lines. Needs the rows
    as ``repaired_turns`` gives them; a conversation without turns has no row."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []
        for batch in batches:
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv_id != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = conv_id, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield table(done, batch.schema)
            done, schema = [], batch.schema
        if state is not None:
            yield table([(current, state.hexdigest())], schema)

    def table(rows, schema):
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], schema.field(0).type), pa.array([r[1] for r in rows], pa.string())],
                                          ["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(digest, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def repair_report(turns: DataFrame, id_col: str = "conv_id", order_col: str = "turn", role_col: str = "role",
                  text_col: str = "text", piece_bits: int = PIECE_BITS) -> DataFrame:
    """What is wrong with each conversation and how it is repaired.

    Turns are taken by ``order_col``, nulls first, equal ones by role and the beginning of
    their text. A null role or text counts as one blank, and a null id names a conversation
    like any other. A turn is ``blank``, else a ``duplicate`` of an earlier one with equal
    role and text, else ``truncated`` when its last visible character is none of ``.!?``.
    Blank turns and duplicates must go. Deleting costs 3, another role or an insertion 2, and
    keeping a truncated turn 1. ``gaps`` counts missing whole numbers in ``order_col``,
    ``illegal`` neighbours whose roles may not follow each other. An empty table gives none.
    """
    ordered = saved(ordered_turns(turns, id_col, order_col, role_col, text_col), "ordered_turns")
    plan = saved(plan_repairs(ordered, piece_bits), "plan")
    has = lambda bit: F.count_if(F.col("code").bitwiseAND(bit) > 0)
    faults = ordered.groupBy("conv_id").agg(
        has(_BLANK).alias("blank"), has(_DUPLICATE).alias("duplicate"), has(_TRUNCATED).alias("truncated"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    audits = F.transform(F.sort_array(F.collect_list(F.struct("place", "audit"))), lambda p: p["audit"])
    repairs = plan.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), F.array_join(audits, "").alias("audit"))
    digests = conversation_digests(repaired_turns(ordered, plan))
    same = lambda other: faults.conv_id.eqNullSafe(other.conv_id)
    return faults.join(repairs, same(repairs)).join(digests, same(digests), "left").select(
        faults.conv_id, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
