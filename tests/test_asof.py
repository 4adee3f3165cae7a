"""The previous billed period lookup against cases and a brute force."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings, strategies as st

from billflow.plans.billing import previous_billed_periods

D = dt.date
CANDIDATES = [(1, 10, D(2024, 1, 31)), (1, 11, D(2024, 3, 15)), (1, 12, D(2024, 2, 29)),
              (1, 13, D(2024, 4, 30)), (2, 10, None), (2, 11, D(2024, 2, 29)),
              (3, 10, D(2024, 1, 31)), (3, 11, D(2024, 1, 31))]
CASES = {(1, 13): 11,   # latest date, not highest id
         (1, 11): 10,   # strict bound
         (1, 10): None,  # nothing earlier
         (1, 99): 13,   # probe is not itself a candidate
         (2, 12): 10,   # NULL date ranks first
         (3, 12): 11,   # date tie goes to the highest id
         (9, 12): None}  # unknown cycle


def _lookup(spark, probes, candidates):
    p = spark.createDataFrame(probes, "cycle_id int, period_id bigint")
    c = spark.createDataFrame(candidates, "cycle_id int, period_id bigint, closed_on date")
    return {(r.cycle_id, r.period_id): r.previous_period_id
            for r in previous_billed_periods(p, c).collect()}


def test_cases(spark):
    got = _lookup(spark, list(CASES) + [(1, None), (None, 5)], CANDIDATES)
    assert {k: got[k] for k in CASES} == CASES
    assert (1, None) not in got and (None, 5) not in got


def _brute(probe, candidates):
    cycle, period = probe
    pool = [c for c in candidates if c[0] == cycle and c[1] is not None and c[1] < period]
    if not pool:
        return None
    pool.sort(key=lambda c: (c[2] is None, c[2] or D(1, 1, 1), c[1]), reverse=True)
    return pool[0][1]


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(1, 30),
                          st.one_of(st.none(), st.dates(D(2024, 1, 1), D(2024, 3, 1)))),
                min_size=1, max_size=60),
       st.lists(st.tuples(st.integers(1, 4), st.integers(0, 32)), min_size=1, max_size=40))
def test_matches_brute_force(spark, candidates, probes):
    got = _lookup(spark, probes, candidates)
    for probe in set(probes):
        assert got[probe] == _brute(probe, candidates), probe
