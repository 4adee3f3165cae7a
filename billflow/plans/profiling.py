"""Profiles of the source tables and the review volume.

All counts are aggregations with map-side partial aggregation. References are
checked by first reducing the child column to its distinct values with their
row counts, so a hot value (one service holds about a tenth of all
activities) is one row before it is shuffled to the anti-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.plans.billing import OPEN_STATUS, REVIEW_ACTIVITY, open_reviews
from billflow.sources.tables import SourceTables

# Key columns of each source table.
SOURCE_KEYS: dict[str, list[str]] = {
    "work_orders": ["order_id"],
    "order_activities": ["order_activity_id"],
    "reviews": ["review_id"],
    "services": ["service_id"],
    "products": ["service_id"],
    "addresses": ["address_id"],
    "usage_periods": ["period_id"],
    "billing_periods": ["billing_period_id"],
    "peer_totals": ["location_id", "category", "subcategory", "usage_type", "yr", "mth"],
    "usage_history": ["service_id", "usage_type", "period_id"],
}

# References that should point to an existing row: (table, column, parent, parent column).
SOURCE_REFERENCES = [
    ("order_activities", "order_id", "work_orders", "order_id"),
    ("order_activities", "service_id", "services", "service_id"),
    ("reviews", "order_activity_id", "order_activities", "order_activity_id"),
    ("reviews", "period_id", "usage_periods", "period_id"),
    ("products", "address_id", "addresses", "address_id"),
    ("usage_history", "period_id", "usage_periods", "period_id"),
]


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def key_profile(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """rows, null_key_rows and repeated_key_rows of one table, as report rows.

    One aggregation per key with map-side partial counts, then a sum: each
    table shuffles only its own key columns, so single-column keys stay
    compact, and the tables' aggregations run side by side in one job.
    """
    any_null = F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False))
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).withColumn("_null", any_null)
    stats = groups.agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("_null"), F.col("n"))).alias("null_key_rows"),
        F.sum(F.when(~F.col("_null") & (F.col("n") > 1), F.col("n"))).alias("repeated_key_rows"))
    checks = ["rows", "null_key_rows", "repeated_key_rows"]
    return stats.select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("check_name"),
                 F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("observed"))
        for c in checks])))


def key_profiles(t: SourceTables, tables: dict[str, list[str]] = SOURCE_KEYS) -> DataFrame:
    """Key profiles of every table in one DataFrame."""
    return _union([key_profile(t[name], name, keys) for name, keys in tables.items()])


def orphan_counts(t: SourceTables, references=SOURCE_REFERENCES) -> DataFrame:
    """orphan_<column> per referencing table, for all references in one anti-join.

    Each child column is first reduced to its distinct values with row
    counts (so a hot value is one row), then matched against the unioned
    parent keys.
    """
    spark = t.spark
    children = _union([
        t[table].where(F.col(column).isNotNull())
        .select(F.lit(i).alias("ref"), F.col(column).cast("bigint").alias("value"))
        for i, (table, column, _, _) in enumerate(references)])
    counts = children.groupBy("ref", "value").agg(F.count(F.lit(1)).alias("n"))
    parents = _union([
        t[parent].where(F.col(key).isNotNull())
        .select(F.lit(i).alias("ref"), F.col(key).cast("bigint").alias("value"))
        for i, (_, _, parent, key) in enumerate(references)]).distinct()
    missing = (counts.join(parents, ["ref", "value"], "left_anti")
               .groupBy("ref").agg(F.sum("n").alias("orphans")))
    refs = spark.createDataFrame(
        [(i, table, f"orphan_{column}") for i, (table, column, _, _) in enumerate(references)],
        "ref int, table_name string, check_name string")
    return (refs.join(missing, "ref", "left")
            .select("table_name", "check_name",
                    F.coalesce(F.col("orphans"), F.lit(0)).cast("bigint").alias("observed")))


def source_quality_report(t: SourceTables) -> DataFrame:
    """(table_name, check_name, observed) for every source table and reference."""
    return key_profiles(t).unionByName(orphan_counts(t))


def history_key_conflicts(t: SourceTables) -> DataFrame:
    """usage_history keys with several rows: row count, distinct values, value range.

    NULL keys group together; a NULL value counts as one distinct value.
    """
    return (t.usage_history
            .groupBy("service_id", "usage_type", "period_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 (F.count_distinct("avg_usage")
                  + F.max(F.col("avg_usage").isNull().cast("int"))).alias("n_values"),
                 F.min("avg_usage").alias("min_usage"), F.max("avg_usage").alias("max_usage"))
            .where(F.col("n_rows") > 1)
            .select("service_id", "usage_type", "period_id",
                    F.col("n_rows").cast("bigint"), F.col("n_values").cast("bigint"),
                    "min_usage", "max_usage"))


def approx_reviewed_services(t: SourceTables, lg_config_k: int = 14,
                             open_status: int = OPEN_STATUS,
                             review_activity: int = REVIEW_ACTIVITY) -> DataFrame:
    """Per usage type: estimated distinct services under open review, and exact reviews.

    The estimate is a mergeable HLL sketch (relative error about 0.8% at the
    default size); small groups stay in the sketch's exact list mode.
    """
    return (open_reviews(t, open_status, review_activity)
            .groupBy("usage_type")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("service_id", lg_config_k))
                 .alias("approx_services"),
                 F.count(F.lit(1)).alias("reviews")))
