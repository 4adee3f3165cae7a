"""The billing-review queries.

Every reading under review (a ``reviews`` row of an open quality order's
consumption-review activity) gets two reference values:

* ``peer_average`` - the average usage per service of its peer group
  (location, category, subcategory, usage type) in the calendar month its
  consumption period is attributed to;
* ``prior_period_average`` - the service's own stored average for the billing
  cycle's previous period.

All lookups are inner equi-joins (NULL keys never match) and nothing is
deduplicated: two activities for one service, period and type give two
identical rows, which the loads keep on purpose.

Join layout. The review facts (reviews of open orders' activities) are
joined on unique ids first. Services, products and addresses are joined to
each other (dimension tables only), so the facts meet them in a single
sort-merge join on ``service_id``; one industrial service carries a large
share of the activities, and adaptive execution splits that skewed partition.
Periods and peer totals keep a fixed size whatever the review volume, and the
planner broadcasts them by its own size check. So do the billed periods of each
cycle, from which a review picks its previous period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billflow.functions.calendar import attribution_month, days_left, shift_month
from billflow.functions.numeric import decimal_ratio
from billflow.functions.timing import instant_lit
from billflow.operators.asof import latest_before
from billflow.sources.tables import SourceTables

# Work-order status of an open quality order and activity code of a
# consumption review; both are parameters of every billing query.
OPEN_STATUS = 5
REVIEW_ACTIVITY = 102010

PEER_KEYS = ["location_id", "category", "subcategory", "usage_type", "yr", "mth"]


def open_review_facts(t: SourceTables, open_status: int = OPEN_STATUS,
                      review_activity: int = REVIEW_ACTIVITY) -> DataFrame:
    """Reviews of open orders' consumption-review activities, before any service lookup.

    A review must match its activity on both the activity id and the service
    id. These joins are on unique, high-cardinality ids, so they stay even
    when one service dominates.
    """
    orders = t.work_orders.where(F.col("status_id") == open_status).select("order_id")
    activities = (t.order_activities.where(F.col("activity_id") == review_activity)
                  .select("order_activity_id", "order_id", "service_id"))
    reviews = t.reviews.select("review_id", "order_activity_id", "service_id",
                               "period_id", "usage_type")
    return (reviews.join(activities, ["order_activity_id", "service_id"])
            .join(orders, "order_id")
            .select("review_id", "service_id", "period_id", "usage_type"))


SERVICE_ATTRIBUTES = ["service_type", "category", "subcategory", "cycle_id"]


def open_reviews(t: SourceTables, open_status: int = OPEN_STATUS,
                 review_activity: int = REVIEW_ACTIVITY) -> DataFrame:
    """Every review of an open order's consumption-review activity, with its service.

    Each review appears at most once because activity, order and service ids
    are unique in their tables.
    """
    services = t.services.select("service_id", *SERVICE_ATTRIBUTES)
    return (open_review_facts(t, open_status, review_activity)
            .join(services, "service_id")
            .select("review_id", "service_id", *SERVICE_ATTRIBUTES, "period_id", "usage_type"))


def period_months(t: SourceTables) -> DataFrame:
    """Each consumption period with its dates and attributed (yr, mth).

    Computed once per period, before any join to the reviews.
    """
    yr, mth = attribution_month(F.col("start_date"), F.col("end_date"))
    return t.usage_periods.select("period_id", "cycle_id", "start_date", "end_date",
                                  yr.alias("yr"), mth.alias("mth"))


def service_locations(t: SourceTables) -> DataFrame:
    """service_id -> (address_id, location_id) through products and addresses."""
    products = t.products.select("service_id", "address_id")
    addresses = t.addresses.select("address_id", "location_id")
    return products.join(addresses, "address_id").select("service_id", "address_id",
                                                          "location_id")


def review_attribution_month(t: SourceTables, open_status: int = OPEN_STATUS,
                             review_activity: int = REVIEW_ACTIVITY) -> DataFrame:
    """Each open review with its period's dates and attributed month."""
    periods = period_months(t).drop("cycle_id")
    return (open_reviews(t, open_status, review_activity).join(periods, "period_id")
            .select("review_id", "service_id", "period_id", "usage_type", "start_date",
                    "end_date", "yr", "mth"))


def review_locations(t: SourceTables, open_status: int = OPEN_STATUS,
                     review_activity: int = REVIEW_ACTIVITY) -> DataFrame:
    """Each open review with its service's address and location (NULL location kept)."""
    return (open_reviews(t, open_status, review_activity)
            .join(service_locations(t), "service_id")
            .select("review_id", "service_id", "address_id", "location_id"))


def _peer_rows(t: SourceTables, open_status: int, review_activity: int,
               month_shift: int = 0) -> DataFrame:
    """Open reviews matched to their peer_totals rows (inner, duplicates kept).

    The service attributes and the location are joined to each other first
    (dimension tables only), so the review facts meet them in a single join on
    ``service_id``, whose skewed partition adaptive execution can split.
    """
    periods = period_months(t).drop("cycle_id", "start_date", "end_date")
    if month_shift:
        p_yr, p_mth = shift_month(F.col("yr"), F.col("mth"), month_shift)
        periods = periods.select("period_id", p_yr.alias("yr"), p_mth.alias("mth"))
    services = (t.services.select("service_id", *SERVICE_ATTRIBUTES)
                .join(service_locations(t), "service_id"))
    peers = t.peer_totals.select(*PEER_KEYS, "total_usage", "n_services")
    return (open_review_facts(t, open_status, review_activity)
            .join(services, "service_id")
            .join(periods, "period_id")
            .join(peers, PEER_KEYS))


def peer_average(t: SourceTables, open_status: int = OPEN_STATUS,
                 review_activity: int = REVIEW_ACTIVITY) -> DataFrame:
    """(peer_avg, service_id, period_id, usage_type) for every open review.

    ``peer_avg`` is the stored group total divided by the group's service
    count, as DECIMAL(20,6) rounded half away from zero; a zero count fails
    the job. Reviews without a period, location or peer row drop out.
    """
    rows = _peer_rows(t, open_status, review_activity)
    return rows.select(decimal_ratio(F.col("total_usage"), F.col("n_services")).alias("peer_avg"),
                       "service_id", "period_id", "usage_type")


def shifted_month_peer_average(t: SourceTables, months: int = -2,
                               open_status: int = OPEN_STATUS,
                               review_activity: int = REVIEW_ACTIVITY) -> DataFrame:
    """peer_average against the peer month ``months`` before the attributed one."""
    rows = _peer_rows(t, open_status, review_activity, month_shift=months)
    return rows.select(decimal_ratio(F.col("total_usage"), F.col("n_services")).alias("peer_avg"),
                       "service_id", "period_id", "usage_type",
                       F.col("yr").alias("peer_yr"), F.col("mth").alias("peer_mth"))


def previous_billed_periods(probes: DataFrame, billing_periods: DataFrame) -> DataFrame:
    """For each (cycle_id, period_id) probe: previous_period_id.

    The billed period of the same cycle with a smaller id and the latest
    closing date; a NULL closing date ranks above every date, and ties go to
    the highest id. NULL when there is none.
    """
    return latest_before(probes.select("cycle_id", "period_id"),
                         billing_periods.select("cycle_id", "period_id", "closed_on"),
                         group="cycle_id", key="period_id", order_by="closed_on",
                         out="previous_period_id")


def with_previous_period(reviews: DataFrame, billing_periods: DataFrame) -> DataFrame:
    """``reviews`` (with ``cycle_id`` and ``period_id``) plus ``previous_period_id``.

    The same answer as ``previous_billed_periods``, for rows that are read only once:
    every cycle's billed periods are one short list, bounded by the calendar, and each
    review picks from the list of its cycle. NULL when there is none.
    """
    rank = F.struct(F.col("closed_on").isNull().alias("open"), "closed_on", "period_id")
    billed = (billing_periods.where(F.col("cycle_id").isNotNull() & F.col("period_id").isNotNull())
              .groupBy("cycle_id").agg(F.collect_set(rank).alias("_billed")))
    earlier = F.filter("_billed", lambda p: p["period_id"] < F.col("period_id"))
    return (reviews.join(billed, "cycle_id", "left")
            .withColumn("previous_period_id", F.array_max(earlier)["period_id"]).drop("_billed"))


def previous_period(t: SourceTables) -> DataFrame:
    """Every consumption period with the previous billed period of its cycle."""
    lookup = previous_billed_periods(t.usage_periods, t.billing_periods)
    return (t.usage_periods.select("cycle_id", "period_id")
            .join(lookup, ["cycle_id", "period_id"], "left")
            .select("cycle_id", "period_id", "previous_period_id"))


def prior_period_average(t: SourceTables, open_status: int = OPEN_STATUS,
                         review_activity: int = REVIEW_ACTIVITY) -> DataFrame:
    """(avg_usage, service_id, period_id, usage_type) for every open review.

    ``period_id`` is the previous billed period of the review's cycle (not the
    reviewed one) and ``avg_usage`` the stored history value for the service,
    usage type and that period. Every matching history row gives a row.
    """
    reviews = with_previous_period(open_reviews(t, open_status, review_activity), t.billing_periods)
    history = t.usage_history.select(
        "service_id", "usage_type", F.col("period_id").alias("previous_period_id"),
        "avg_usage")
    return (reviews.join(history, ["service_id", "usage_type", "previous_period_id"])
            .select("avg_usage", "service_id", F.col("previous_period_id").alias("period_id"),
                    "usage_type"))


def review_consumption_comparison(t: SourceTables, open_status: int = OPEN_STATUS,
                                  review_activity: int = REVIEW_ACTIVITY) -> DataFrame:
    """Each open review with its peer average beside its prior-period average.

    Every lookup is optional: a review with no match keeps one row with NULLs.
    Several peer or history matches give one row per combination. The review
    facts flow through one chain of left joins (service dimension, period,
    peer row, previous period, history), with no self-join.
    """
    return (_compared_reviews(t, open_status, review_activity)
            .select("review_id", "service_id", "period_id", "usage_type", "peer_avg",
                    "previous_period_id", "prior_avg"))


def _compared_reviews(t: SourceTables, open_status: int, review_activity: int) -> DataFrame:
    """The comparison with each review's location and attributed month."""
    facts = open_review_facts(t, open_status, review_activity)
    services = (t.services.select("service_id", *SERVICE_ATTRIBUTES)
                .join(service_locations(t).select("service_id", "location_id"),
                      "service_id", "left"))
    reviews = facts.join(services, "service_id")
    periods = period_months(t).select("period_id", "yr", "mth")
    peers = t.peer_totals.select(*PEER_KEYS, "total_usage", "n_services")
    history = t.usage_history.select(
        "service_id", "usage_type", F.col("period_id").alias("previous_period_id"),
        F.col("avg_usage").alias("prior_avg"))
    return (with_previous_period(reviews.join(periods, "period_id", "left")
                                 .join(peers, PEER_KEYS, "left"), t.billing_periods)
            .join(history, ["service_id", "usage_type", "previous_period_id"], "left")
            .select("review_id", "service_id", "period_id", "usage_type", "location_id", "yr", "mth",
                    decimal_ratio(F.col("total_usage"), F.col("n_services")).alias("peer_avg"),
                    "previous_period_id", "prior_avg"))


def dropped_reviews(t: SourceTables, open_status: int = OPEN_STATUS,
                    review_activity: int = REVIEW_ACTIVITY) -> DataFrame:
    """Open reviews that get no peer average, with the first lookup that fails.

    ``reason`` is ``no_period`` (period unknown or without a start date),
    ``no_location`` (no product, address or location) or ``no_peer_row``.
    Each lookup is a left join against a table with at most one row per key,
    so no review is multiplied.
    """
    periods = (period_months(t).where(F.col("yr").isNotNull())
               .select("period_id", "yr", "mth", F.lit(True).alias("_has_period")))
    locations = (service_locations(t).where(F.col("location_id").isNotNull())
                 .select("service_id", "location_id"))
    services = (t.services.select("service_id", *SERVICE_ATTRIBUTES)
                .join(locations, "service_id", "left"))
    peer_keys = (t.peer_totals.select(*PEER_KEYS).distinct()
                 .withColumn("_has_peer", F.lit(True)))
    rows = (open_review_facts(t, open_status, review_activity)
            .join(services, "service_id")
            .join(periods, "period_id", "left")
            .join(peer_keys, PEER_KEYS, "left"))
    reason = (F.when(F.col("_has_period").isNull(), "no_period")
              .when(F.col("location_id").isNull(), "no_location")
              .when(F.col("_has_peer").isNull(), "no_peer_row"))
    return (rows.select("review_id", "service_id", "period_id", "usage_type",
                        reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def duplicate_review_rows(t: SourceTables, open_status: int = OPEN_STATUS,
                          review_activity: int = REVIEW_ACTIVITY) -> DataFrame:
    """Repeated rows of the peer_average result with their number of copies."""
    return (peer_average(t, open_status, review_activity)
            .groupBy("service_id", "period_id", "usage_type", "peer_avg")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def period_attribution_month(t: SourceTables) -> DataFrame:
    """Every consumption period with the two day numbers and its attributed month."""
    yr, mth = attribution_month(F.col("start_date"), F.col("end_date"))
    return t.usage_periods.select(
        "period_id", "cycle_id", "start_date", "end_date",
        days_left(F.col("start_date")).alias("days_left"),
        F.dayofmonth("end_date").alias("end_day"), yr.alias("yr"), mth.alias("mth"))


def period_shifted_month(t: SourceTables, months: int = -2) -> DataFrame:
    """Every consumption period's attributed month and the month ``months`` away."""
    yr, mth = attribution_month(F.col("start_date"), F.col("end_date"))
    s_yr, s_mth = shift_month(yr, mth, months)
    return t.usage_periods.select("period_id", yr.alias("yr"), mth.alias("mth"),
                                  s_yr.alias("shifted_yr"), s_mth.alias("shifted_mth"))


def peer_group_average(t: SourceTables) -> DataFrame:
    """Average usage per service for every stored peer-group month (repeats kept)."""
    return t.peer_totals.select(
        *PEER_KEYS, decimal_ratio(F.col("total_usage"), F.col("n_services")).alias("peer_avg"))


def review_deviation(t: SourceTables, tolerance: float = 0.5, open_status: int = OPEN_STATUS,
                     review_activity: int = REVIEW_ACTIVITY) -> DataFrame:
    """Open reviews whose own prior average departs from their peer average.

    For every review row with both values, ``usage_ratio = prior_avg /
    peer_avg`` (DECIMAL(38,6), wide enough for any ratio of the two stored
    types; NULL when the peer average is 0) and
    ``direction``: ``high`` above ``1 + tolerance``, ``low`` below
    ``1 - tolerance``, ``in_line`` otherwise, ``no_peer_usage`` when the peer
    average is 0. Field teams start from the ``high`` and ``low`` readings.
    """
    return (_deviations(t, tolerance, open_status, review_activity)
            .select("review_id", "service_id", "period_id", "usage_type", "peer_avg",
                    "prior_avg", "usage_ratio", "direction"))


def _deviations(t: SourceTables, tolerance: float, open_status: int, review_activity: int) -> DataFrame:
    """``review_deviation`` with each review's location and attributed month."""
    rows = (_compared_reviews(t, open_status, review_activity)
            .where(F.col("peer_avg").isNotNull() & F.col("prior_avg").isNotNull()))
    ratio = F.try_divide(F.col("prior_avg"), F.col("peer_avg")).cast(T.DecimalType(38, 6))
    direction = (F.when(F.col("usage_ratio").isNull(), "no_peer_usage")
                 .when(F.col("usage_ratio") > F.lit(1 + tolerance), "high")
                 .when(F.col("usage_ratio") < F.lit(1 - tolerance), "low")
                 .otherwise("in_line"))
    return rows.withColumn("usage_ratio", ratio).withColumn("direction", direction)


def peer_group_drift(t: SourceTables) -> DataFrame:
    """Month-over-month change of each peer group's stored average usage per service.

    Per peer group and month: ``peer_avg`` pools the distinct stored rows of
    that month (sum of totals over sum of service counts, DECIMAL(20,6));
    ``prev_peer_avg`` is the same for the calendar month before (NULL when that
    month is not stored); ``change_ratio = peer_avg / prev_peer_avg``
    (DECIMAL(20,6), NULL when either is NULL or the previous one is 0). A peer
    total that jumps between loads shows up as a ratio far from 1. The month
    before is found by an equi-join on a month number, not a window, so groups
    of any size stay spread out.
    """
    groups = ["location_id", "category", "subcategory", "usage_type"]
    monthly = (t.peer_totals.distinct()
               .groupBy(*groups, "yr", "mth")
               .agg(F.sum("total_usage").alias("total_usage"),
                    F.sum("n_services").alias("n_services"))
               .withColumn("peer_avg", decimal_ratio(F.col("total_usage"), F.col("n_services")))
               .withColumn("_month", F.col("yr") * 12 + F.col("mth")))
    previous = monthly.select(*groups, (F.col("_month") + 1).alias("_month"),
                              F.col("peer_avg").alias("prev_peer_avg"))
    ratio = F.try_divide(F.col("peer_avg"), F.col("prev_peer_avg")).cast(T.DecimalType(20, 6))
    return (monthly.join(previous, [*groups, "_month"], "left")
            .select(*groups, "yr", "mth", "peer_avg", "prev_peer_avg",
                    ratio.alias("change_ratio")))


# Age buckets of open reviews, in days since their order was created.
BACKLOG_BUCKETS = [(0, 7, "0-7d"), (8, 30, "8-30d"), (31, 90, "31-90d"), (91, None, "91d+")]


def review_backlog_age(t: SourceTables, now: dt.datetime | str, open_status: int = OPEN_STATUS,
                       review_activity: int = REVIEW_ACTIVITY) -> DataFrame:
    """Open reviews per location, category and age of their order at ``now``.

    Age is whole days from the order's ``created_at`` to ``now`` (UTC dates);
    orders created after ``now`` fall in ``not_yet_created``. Reviews whose
    service has no known location are counted under a NULL location, so the
    counts add up to open_reviews. Sizes the field backlog per area.
    """
    orders = (t.work_orders.where(F.col("status_id") == open_status)
              .select("order_id", "created_at"))
    activities = (t.order_activities.where(F.col("activity_id") == review_activity)
                  .select("order_activity_id", "order_id", "service_id"))
    reviews = t.reviews.select("review_id", "order_activity_id", "service_id")
    services = (t.services.select("service_id", "category")
                .join(service_locations(t).select("service_id", "location_id"),
                      "service_id", "left"))
    age = F.datediff(F.to_date(instant_lit(now)), F.to_date("created_at"))
    bucket = F.when(age < 0, "not_yet_created")
    for low, high, label in BACKLOG_BUCKETS:
        bucket = bucket.when(age <= high, label) if high is not None else bucket.when(
            age >= low, label)
    return (reviews.join(activities, ["order_activity_id", "service_id"])
            .join(orders, "order_id")
            .join(services, "service_id")
            .groupBy("location_id", "category", bucket.alias("age_bucket"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.min("created_at").alias("oldest_created_at")))


def review_deviation_by_location(t: SourceTables, tolerance: float = 0.5,
                                 open_status: int = OPEN_STATUS,
                                 review_activity: int = REVIEW_ACTIVITY) -> DataFrame:
    """Per location and attributed month: how many compared readings are high, low or in line.

    Built on ``review_deviation``; ``high_share`` and ``low_share`` are the
    fractions of compared readings outside the tolerance band. Shows where
    readings drift away from their peer groups.
    """
    return (_deviations(t, tolerance, open_status, review_activity)
            .groupBy("location_id", "yr", "mth")
            .agg(F.count(F.lit(1)).alias("compared"),
                 F.count_if(F.col("direction") == "high").alias("high"),
                 F.count_if(F.col("direction") == "low").alias("low"))
            .withColumns({"high_share": F.col("high") / F.col("compared"),
                          "low_share": F.col("low") / F.col("compared")}))


def stale_peer_totals(t: SourceTables, open_status: int = OPEN_STATUS,
                      review_activity: int = REVIEW_ACTIVITY) -> DataFrame:
    """Peer groups whose newest stored month is older than a month their open reviews need.

    Per peer group (location, category, subcategory, usage type) with open
    reviews: the newest attributed month the reviews need, the newest month
    stored in peer_totals (NULL if none), the number of months between them and
    the reviews in months after the newest stored one. Such reviews drop out of
    peer_average for lack of a peer row.
    """
    groups = ["location_id", "category", "subcategory", "usage_type"]
    month = F.col("yr") * 12 + F.col("mth") - 1
    # Reviews without a location have no peer group that could be stale.
    needed = (_review_peer_keys(t, open_status, review_activity).where("location_id IS NOT NULL")
              .withColumn("_month", month))
    stored = (t.peer_totals.groupBy(*groups)
              .agg(F.max(F.col("yr") * 12 + F.col("mth") - 1).alias("_stored")))
    per_group = (needed.join(stored, groups, "left")
                 .groupBy(*groups)
                 .agg(F.max("_month").alias("_needed"), F.max("_stored").alias("_stored"),
                      F.count_if(F.col("_stored").isNull()
                                 | (F.col("_month") > F.col("_stored"))).alias("reviews_after")))
    return (per_group.where(F.col("_stored").isNull() | (F.col("_needed") > F.col("_stored")))
            .select(*groups, _month_start("_needed").alias("newest_needed_month"),
                    _month_start("_stored").alias("newest_stored_month"),
                    (F.col("_needed") - F.col("_stored")).alias("months_behind"),
                    "reviews_after"))


def _month_start(month_number: str):
    """First day of the month numbered ``year * 12 + month - 1``."""
    n = F.col(month_number)
    return F.make_date(F.floor(n / 12).cast("int"), (n % 12 + 1).cast("int"), F.lit(1))


def _review_peer_keys(t: SourceTables, open_status: int, review_activity: int) -> DataFrame:
    """Open reviews with the full peer key they look up (attributed month included)."""
    periods = period_months(t).where(F.col("yr").isNotNull()).select("period_id", "yr", "mth")
    services = (t.services.select("service_id", *SERVICE_ATTRIBUTES)
                .join(service_locations(t).select("service_id", "location_id"), "service_id"))
    return (open_review_facts(t, open_status, review_activity)
            .join(services, "service_id")
            .join(periods, "period_id")
            .select("review_id", *PEER_KEYS))
