"""Previous rows across slices and differences of tables."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from billflow.operators.changes import changed_rows, with_previous


def test_previous_rows_equal_a_walk_through_each_group(spark):
    rng = random.Random(4)
    rows = [(rng.choice([1, 1, 1, 2, None]), rng.randrange(50), i, rng.choice([None, 1, 2, 3])) for i in range(300)]
    frame = spark.createDataFrame(rows, "g long, at long, id long, value long").repartition(6)
    got = {r.id: r.previous for r in with_previous(frame, "g", ["at", "id"], "value", "previous", F.floor(F.col("at") / 7)).collect()}
    want, last = {}, {}
    for g, _, i, value in sorted(rows, key=lambda r: (r[1], r[2])):
        want[i], last[g] = last.get(g), value
    assert got == want


def test_differences_count_copies_and_nulls(spark):
    one, two = [(1, None), (1, None), (2, "a"), (3, "b")], [(1, None), (2, "a"), (4, None)]
    before, after = (spark.createDataFrame(rows, "x long, y string") for rows in (one, two))
    counts = {row: (Counter(one)[row], Counter(two)[row]) for row in {*one, *two} if Counter(one)[row] != Counter(two)[row]}
    assert {(r.x, r.y): (r.copies_before, r.copies_after) for r in changed_rows(before, after).collect()} == counts
    assert {(r.x, r.y): (r.copies_after, r.copies_before) for r in changed_rows(after, before).collect()} == counts
    assert changed_rows(before, before).count() == 0
