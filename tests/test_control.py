"""Control-table merges, backfill, ids and ordering."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import Phase, given, settings, strategies as st
from pyspark.sql import functions as F

from billflow.operators.merge import DuplicateKeyError
from billflow.plans import control as ctl
from billflow.sources.declared import CONTROL_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
NOW = dt.datetime(2025, 6, 30, 12, tzinfo=dt.timezone.utc)


def _row(load_id, table, active=True, job="review_averages", run_order=10, query_key=None,
         load_type="QUERY_FULL_OVERWRITE", catalog="c", schema="s"):
    return (load_id, catalog, schema, table, load_type, query_key or f"{table}_q", job, active,
            run_order, None, None, None, T0, T0, None)


def _control(spark, rows):
    return spark.createDataFrame(rows, CONTROL_SCHEMA)


def _seeds(spark, *tables):
    seeds = [ctl.SeedLoad(t, f"{t}_q", 10 * (i + 1), f"seed {t}") for i, t in enumerate(tables)]
    return ctl.seed_rows(spark, "c", "s", seeds)


def test_insert_missing_never_touches_existing_rows(spark):
    control = _control(spark, [_row(5, "a", active=False), _row(7, "b")])
    merged = ctl.insert_missing_seeds(control, _seeds(spark, "a", "c"), NOW)
    rows = {r.target_table: r for r in merged.collect()}
    assert sorted(rows) == ["a", "b", "c"]
    assert rows["a"].active is False and rows["a"].modified_at == T0.replace(tzinfo=None)
    assert rows["c"].load_id > 7 and rows["c"].created_at == NOW.replace(tzinfo=None)
    again = ctl.insert_missing_seeds(merged, _seeds(spark, "a", "c"), NOW)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_upsert_updates_settings_and_stamps(spark):
    control = _control(spark, [_row(5, "a", active=False), _row(7, "b")])
    merged = ctl.upsert_seeds(control, _seeds(spark, "a", "c"), NOW)
    rows = {r.target_table: r for r in merged.collect()}
    assert rows["a"].active is True and rows["a"].load_id == 5
    assert rows["a"].modified_at == NOW.replace(tzinfo=None)
    assert rows["a"].created_at == T0.replace(tzinfo=None)
    assert rows["b"].modified_at == T0.replace(tzinfo=None)
    assert rows["c"].load_id > 7


def test_duplicate_seed_keys_are_refused(spark):
    control = _control(spark, [_row(1, "a")])
    with pytest.raises(DuplicateKeyError):
        ctl.insert_missing_seeds(control, _seeds(spark, "x", "x"), NOW).collect()


def test_new_ids_rise_in_list_order_above_existing(spark):
    control = _control(spark, [_row(3, "a"), _row(40, "b")])
    names = [f"t{i}" for i in range(25)]
    got = {r.target_table: r.load_id for r in ctl.assign_load_ids(control, names).collect()}
    ids = [got[n] for n in names]
    assert min(ids) > 40 and ids == sorted(ids) and len(set(ids)) == len(ids)


def test_backfill_is_exact_and_case_sensitive(spark):
    control = _control(spark, [_row(1, "peer_average", job=None),
                               _row(2, "Peer_Average", job="other"),
                               _row(3, "meter_readings_raw", job=None),
                               _row(4, "elsewhere", job="keep")])
    got = {r.load_id: r.job_name for r in
           ctl.backfill_job_names(control, ctl.DEFAULT_JOB_ASSIGNMENTS).collect()}
    assert got == {1: "review_averages", 2: "other", 3: "raw_ingest", 4: "keep"}


def test_active_loads_order(spark):
    control = _control(spark, [_row(1, "x20", run_order=20), _row(2, "xnull", run_order=None),
                               _row(3, "x10b", run_order=10), _row(4, "x10a", run_order=10),
                               _row(5, "off", active=False), _row(6, "other", job="o"),
                               _row(7, "nojob", job=None)])
    got = [(r.ordinal, r.load_id) for r in ctl.active_loads(control).collect()]
    assert got == [(1, 3), (2, 4), (3, 1), (4, 2)]


def test_not_null_check_lists_each_null(spark):
    rows = [_row(1, "a"), _row(2, "b")]
    rows[1] = rows[1][:4] + (None,) + rows[1][5:7] + (None,) + rows[1][8:]
    got = sorted(tuple(r) for r in ctl.control_not_null_check(_control(spark, rows)).collect())
    assert got == [(2, "active"), (2, "load_type")]


def test_control_columns_lists_types(spark):
    cols = ctl.control_columns(_control(spark, []).drop("job_name")
                               .withColumn("job_name", F.lit(None).cast("string"))).collect()
    assert cols[-1].column_name == "job_name" and cols[-1].data_type == "string"
    assert cols[0].data_type == "bigint"


@settings(max_examples=4, deadline=None,
          phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d", "e"]), st.sampled_from(["s1", "s2"]),
                          st.booleans(), st.one_of(st.none(), st.integers(0, 50))),
                max_size=8, unique_by=lambda r: (r[0], r[1])),
       st.lists(st.sampled_from(["a", "b", "c", "x", "y"]), min_size=1, max_size=4, unique=True))
def test_merges_on_random_control_tables(spark, existing, seed_tables):
    rows = [(i + 1, "c", schema, table, "QUERY_FULL_OVERWRITE", f"{table}_q", "review_averages",
             active, run_order, None, None, None, T0, T0, None)
            for i, (table, schema, active, run_order) in enumerate(existing)]
    control = _control(spark, rows)
    seeds = [ctl.SeedLoad(t, f"{t}_seed_q", 10, "seed") for t in seed_tables]
    seed_df = ctl.seed_rows(spark, "c", "s1", seeds)
    keys = {(r[1], r[2], r[3]) for r in rows}
    new_keys = {("c", "s1", t) for t in seed_tables} - keys

    once = ctl.insert_missing_seeds(control, seed_df, NOW)
    twice = ctl.insert_missing_seeds(once, seed_df, NOW)
    once_rows = sorted(map(tuple, once.collect()))
    assert once_rows == sorted(map(tuple, twice.collect()))
    assert len(once_rows) == len(rows) + len(new_keys)
    assert set(map(tuple, control.collect())) <= set(once_rows)
    assert len({r[0] for r in once_rows}) == len(once_rows)

    upserted = {(r.target_catalog, r.target_schema, r.target_table): r
                for r in ctl.upsert_seeds(control, seed_df, NOW).collect()}
    assert len(upserted) == len(rows) + len(new_keys)
    for r in control.collect():
        got = upserted[(r.target_catalog, r.target_schema, r.target_table)]
        if r.target_schema == "s1" and r.target_table in seed_tables:
            assert (got.query_key, got.load_id, got.active, got.created_at) == \
                (f"{r.target_table}_seed_q", r.load_id, True, r.created_at)
        else:
            assert tuple(got) == tuple(r)
