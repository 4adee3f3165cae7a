"""Month attribution and month shift."""

from __future__ import annotations

import calendar
import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from billflow.functions.calendar import attribution_month, days_left, shift_month

D = dt.date

# (start, end, days_left, end_day, expected (yr, mth))
CASES = [
    (D(2024, 3, 5), D(2024, 4, 4), 26, 4, (2024, 3)),        # start wins
    (D(2024, 3, 25), D(2024, 4, 24), 6, 24, (2024, 4)),      # end wins
    (D(2024, 3, 16), D(2024, 4, 15), 15, 15, (2024, 3)),     # tie keeps the start month
    (D(2023, 12, 20), D(2024, 1, 19), 11, 19, (2024, 1)),    # year boundary
    (D(2024, 1, 31), D(2024, 2, 29), 31, 29, (2024, 1)),     # last-day wrap changes the answer
    (D(2024, 3, 31), D(2024, 4, 30), 29, 30, (2024, 4)),     # last-day wrap, end still wins
    (D(2024, 2, 15), D(2024, 3, 14), 14, 14, (2024, 2)),     # leap year
    (D(2023, 2, 15), D(2023, 3, 14), 13, 14, (2023, 3)),     # common year
    (D(2024, 1, 10), D(2024, 4, 25), 21, 25, (2024, 4)),     # middle months ignored
    (D(2024, 3, 25), None, 6, None, (2024, 3)),              # NULL end
    (None, D(2024, 4, 24), None, 24, (None, None)),          # NULL start
]


def _attribute(spark, rows):
    df = spark.createDataFrame(rows, "start_date date, end_date date")
    yr, mth = attribution_month(F.col("start_date"), F.col("end_date"))
    return df.select("start_date", "end_date", days_left(F.col("start_date")).alias("a"),
                     F.dayofmonth("end_date").alias("b"), yr.alias("yr"), mth.alias("mth"))


def test_attribution_cases(spark):
    got = {(r.start_date, r.end_date): (r.a, r.b, (r.yr, r.mth))
           for r in _attribute(spark, [(s, e) for s, e, *_ in CASES]).collect()}
    for start, end, a, b, month in CASES:
        assert got[(start, end)] == (a, b, month), (start, end)


def _model(start: dt.date, end: dt.date) -> tuple[int, int]:
    last = calendar.monthrange(start.year, start.month)[1]
    a = (dt.date(start.year, start.month, last) - dt.timedelta(days=start.day)).day
    chosen = end if a < end.day else start
    return chosen.year, chosen.month


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.dates(dt.date(1990, 1, 1), dt.date(2040, 12, 31)),
                          st.integers(0, 120)), min_size=200, max_size=200))
def test_attribution_matches_calendar_model(spark, pairs):
    rows = [(s, s + dt.timedelta(days=n)) for s, n in pairs]
    for r in _attribute(spark, rows).collect():
        assert (r.yr, r.mth) == _model(r.start_date, r.end_date)


def test_shift_month_rolls_the_year(spark):
    df = spark.createDataFrame([(2024, 1), (2024, 2), (2024, 3), (2024, 12), (None, 5)],
                               "yr int, mth int")
    s_yr, s_mth = shift_month(F.col("yr"), F.col("mth"), -2)
    got = [(r[0], r[1]) for r in df.select(s_yr, s_mth).collect()]
    assert got == [(2023, 11), (2023, 12), (2024, 1), (2024, 10), (None, None)]
