"""Conversation repair against a search over all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from billflow.llm.conversation_repair import repair_report

SCHEMA = "conv_id long, turn long, role string, text string"


def _repair(rows):
    """Report of one conversation by a shortest-path search over (cost, audit)."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, last, out = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            break
        after = "a" if last == "u" else "u"
        name = {"u": "user", "a": "assistant"}[after]
        heapq.heappush(heap, (cost + 2, audit + "I", i, after, (*out, (name, ""))))
        if i < len(rows):
            _, role, text = rows[i]
            cut = faults[i] == "truncated"
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last, out))
            if faults[i] not in ("blank", "duplicate"):
                heapq.heappush(heap, (cost + 2 + cut, audit + "R", i + 1, after, (*out, (name, text))))
                if role[:1] == after or role[:1] == "s" and not last:
                    heapq.heappush(heap, (cost + cut, audit + "K", i + 1, role[:1], (*out, (role, text))))
    turns = [t for t, *_ in rows if t is not None]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())


@pytest.mark.parametrize("piece_bits", [3, 16])
def test_repairs_equal_a_search_over_all_edits(spark, piece_bits):
    """With pieces of eight turns most conversations are put together from several."""
    rng = random.Random(piece_bits)
    conversations = {c or None: [(rng.choice([t, t, t, t - 1, None]), rng.choice(["user", "assistant", "assistant", "system", "x", "", None]),
                                  rng.choice(["a.", "b", "c!", "d?  ", "", None, " \n", f"w{t}.", f"{t}", "é."]))
                                 for t in range(rng.choice([1, 2, 5, 9, 60]))] for c in range(40)}
    rows = [(c, *turn) for c, turns in conversations.items() for turn in turns]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(frame, piece_bits=piece_bits).collect()}
    assert got == {c: _repair(turns) for c, turns in conversations.items()}


def test_clean_and_missing_conversations(spark):
    turns = [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi!")]
    frame = spark.createDataFrame([(1, i, *t) for i, t in enumerate(turns)], SCHEMA)
    row = repair_report(frame).first()
    assert (row.audit, row.cost, row.illegal, row.gaps) == ("KKK", 0, 0, 0)
    assert row.repaired_sha256 == hashlib.sha256(b"system:Be kind.\nuser:Hello?\nassistant:Hi!").hexdigest()
    assert repair_report(frame.limit(0)).count() == 0
