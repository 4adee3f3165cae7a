"""Billing queries against their DuckDB statements, on regular and odd data."""

from __future__ import annotations

from collections import Counter

import pytest

from billflow.plans import billing, reference_sql
from billflow.sources.tables import SourceTables
from tests.sql_check import assert_same_rows

BILLING_QUERIES = [
    "open_reviews", "peer_average", "prior_period_average", "previous_period",
    "review_attribution_month", "review_locations", "shifted_month_peer_average",
    "review_consumption_comparison", "dropped_reviews", "duplicate_review_rows",
    "period_attribution_month", "period_shifted_month", "peer_group_average",
    "peer_group_drift", "review_deviation", "review_deviation_by_location", "stale_peer_totals",
]


def test_review_deviation_against_brute_force(spark, data_dir):
    from decimal import ROUND_HALF_UP, Decimal

    t = SourceTables.parquet(spark, str(data_dir / "sf0.01"))
    got = sorted(tuple(r) for r in billing.review_deviation(t, tolerance=0.5).collect())
    want = []
    for r in billing.review_consumption_comparison(t).collect():
        if r.peer_avg is None or r.prior_avg is None:
            continue
        ratio = None if r.peer_avg == 0 else (r.prior_avg / r.peer_avg).quantize(
            Decimal("0.000001"), rounding=ROUND_HALF_UP)
        direction = ("no_peer_usage" if ratio is None else "high" if ratio > Decimal("1.5")
                     else "low" if ratio < Decimal("0.5") else "in_line")
        want.append((r.review_id, r.service_id, r.period_id, r.usage_type, r.peer_avg,
                     r.prior_avg, ratio, direction))
    assert got == sorted(want) and len(got) > 0


def test_peer_group_drift_against_brute_force(spark, data_dir):
    from decimal import ROUND_HALF_UP, Decimal

    root = data_dir / "odd"
    t = SourceTables.parquet(spark, str(root))
    rows = set(tuple(r) for r in t.peer_totals.collect())
    pooled = {}
    for loc, cat, sub, ut, yr, mth, total, n in rows:
        key = (loc, cat, sub, ut, yr * 12 + mth)
        acc = pooled.setdefault(key, [None, None, (yr, mth)])
        if total is not None:
            acc[0] = (acc[0] or 0) + total
        if n is not None:
            acc[1] = (acc[1] or 0) + n
    six = Decimal("0.000001")
    avg = {k: None if v[0] is None or v[1] is None else
           (v[0] / Decimal(v[1])).quantize(six, rounding=ROUND_HALF_UP)
           for k, v in pooled.items()}
    want = []
    for k, v in pooled.items():
        prev = avg.get(k[:4] + (k[4] - 1,))
        ratio = None if avg[k] is None or prev in (None, 0) else (avg[k] / prev).quantize(
            six, rounding=ROUND_HALF_UP)
        want.append(k[:4] + v[2] + (avg[k], prev, ratio))
    got = [tuple(r) for r in billing.peer_group_drift(t).collect()]
    assert Counter(got) == Counter(want)


def test_review_backlog_age_adds_up(spark, data_dir):
    import datetime as dt

    t = SourceTables.parquet(spark, str(data_dir / "odd"))
    now = dt.datetime(2025, 6, 30, 12, tzinfo=dt.timezone.utc)
    got = billing.review_backlog_age(t, now).collect()
    assert sum(r.reviews for r in got) == billing.open_reviews(t).count()
    reviews = {r.review_id for r in billing.open_reviews(t).collect()}
    created = {r.order_activity_id: r for r in t.order_activities.collect()}
    orders = {r.order_id: r.created_at for r in t.work_orders.collect()}
    buckets = Counter()
    for r in t.reviews.collect():
        if r.review_id not in reviews:
            continue
        age = (now.date() - orders[created[r.order_activity_id].order_id].date()).days
        buckets["not_yet_created" if age < 0 else "0-7d" if age <= 7 else "8-30d"
                if age <= 30 else "31-90d" if age <= 90 else "91d+"] += 1
    by_bucket = Counter()
    for r in got:
        by_bucket[r.age_bucket] += r.reviews
    assert by_bucket == buckets


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backlog_matches_reference_sql(spark, data_dir, folder):
    root = data_dir / folder
    df = billing.review_backlog_age(SourceTables.parquet(spark, str(root)), "2025-12-31T23:59:59Z")
    assert_same_rows(df, root, reference_sql("review_backlog_age"))


def test_review_deviation_by_location_against_brute_force(spark, data_dir):
    t = SourceTables.parquet(spark, str(data_dir / "odd"))
    locations = {r.service_id: r.location_id for r in billing.service_locations(t).collect()}
    months = {r.period_id: (r.yr, r.mth) for r in billing.period_months(t).collect()}
    want = {}
    for r in billing.review_deviation(t).collect():
        if r.service_id not in locations or r.period_id not in months:
            continue
        key = (locations[r.service_id],) + months[r.period_id]
        acc = want.setdefault(key, [0, 0, 0])
        acc[0] += 1
        acc[1] += r.direction == "high"
        acc[2] += r.direction == "low"
    got = {(r.location_id, r.yr, r.mth): [r.compared, r.high, r.low]
           for r in billing.review_deviation_by_location(t).collect()}
    assert got == want and got


def test_stale_peer_totals_against_brute_force(spark, data_dir):
    import datetime as dt

    t = SourceTables.parquet(spark, str(data_dir / "odd"))
    stored = {}
    for r in t.peer_totals.collect():
        key = (r.location_id, r.category, r.subcategory, r.usage_type)
        stored[key] = max(stored.get(key, -1), r.yr * 12 + r.mth - 1)
    needed = {}
    # Reviews without a location have no peer group that could be stale.
    for r in billing._review_peer_keys(t, 5, 102010).where("location_id IS NOT NULL").collect():
        key = (r.location_id, r.category, r.subcategory, r.usage_type)
        needed.setdefault(key, []).append(r.yr * 12 + r.mth - 1)
    want = {}
    for key, ms in needed.items():
        s = stored.get(key)
        if s is None or max(ms) > s:
            def day(m):
                return None if m is None else dt.date(m // 12, m % 12 + 1, 1)
            want[key] = (day(max(ms)), day(s), None if s is None else max(ms) - s,
                         sum(1 for m in ms if s is None or m > s))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in billing.stale_peer_totals(t).collect()}
    assert got == want and got
