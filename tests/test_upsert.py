"""Merging batches into the per-expert fact store gives the same table as a full rebuild."""

import datetime
import decimal
import os

import pytest
from pyspark.sql import functions as F

from acqlens.operators import facts as X
from acqlens.plans import upsert
from acqlens.sources import buckets
from acqlens.sources import tables as T
from tests.conftest import data_dir


def _split(df, pieces=3):
    h = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(pieces))
    return [df.filter(h == k) for k in range(pieces)]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def tables(spark):
    base = data_dir("odd")
    return T.experts(spark, base), T.funnel_events(spark, base), T.engagements(spark, base)


def test_batches_in_any_order_equal_full_rebuild(spark, scratch, tables):
    ex, ev, pay = tables
    exs, evs, pays = _split(ex), _split(ev), _split(pay)
    # events and payouts of some experts arrive before their signup rows
    assert upsert.merge_batch(spark, scratch, "b1", events=evs[0], engagements=pays[0])
    assert upsert.merge_batch(spark, scratch, "b2", experts=exs[0], events=evs[1])
    assert upsert.merge_batch(spark, scratch, "b3", experts=exs[1], events=evs[2], engagements=pays[1])
    assert upsert.merge_batch(spark, scratch, "b4", experts=exs[2], engagements=pays[2])
    got = upsert.stored_facts(spark, scratch)
    expected = X.expert_facts_table(ex, ev, pay)
    assert got.dtypes == expected.dtypes
    assert _rows(got) == _rows(expected)


def test_replayed_batch_adds_nothing(spark, scratch, tables):
    ex, ev, pay = tables
    assert upsert.merge_batch(spark, scratch, "all", experts=ex, events=ev, engagements=pay)
    before = _rows(upsert.stored_facts(spark, scratch))
    assert not upsert.merge_batch(spark, scratch, "all", experts=ex, events=ev, engagements=pay)
    assert _rows(upsert.stored_facts(spark, scratch)) == before
    assert [r.batch_id for r in upsert.applied_batches(spark, scratch).collect()] == ["all"]


def test_failed_merge_leaves_store_unchanged_and_retry_applies_once(spark, scratch, tables):
    ex, ev, pay = tables
    assert upsert.merge_batch(spark, scratch, "signups", experts=ex)
    before = _rows(upsert.stored_facts(spark, scratch))
    # a batch whose event rows fail while the new version is being written
    broken = ev.filter(F.coalesce(F.when(F.col("expert_id").isNotNull(), F.raise_error(F.lit("lost input"))), F.lit(True)))
    versions_before = sorted(os.listdir(f"{scratch}/{upsert.STORE}"))
    with pytest.raises(Exception):
        upsert.merge_batch(spark, scratch, "activity", events=broken, engagements=pay)
    assert _rows(upsert.stored_facts(spark, scratch)) == before
    # the failed merge removed the partial version it had started
    assert sorted(os.listdir(f"{scratch}/{upsert.STORE}")) == versions_before
    assert upsert.merge_batch(spark, scratch, "activity", events=ev, engagements=pay)
    assert _rows(upsert.stored_facts(spark, scratch)) == _rows(X.expert_facts_table(ex, ev, pay))


def test_held_events_apply_when_expert_arrives(spark, scratch):
    ev = spark.createDataFrame(
        [(7, "first_engagement_completed", "2024-02-03 00:00:00"), (8, "signup", "2024-01-01 00:00:00")],
        "expert_id bigint, event_name string, event_timestamp string",
    ).withColumn("event_timestamp", F.to_timestamp_ntz("event_timestamp"))
    ex = spark.createDataFrame(
        [(7, "2024-02-01 00:00:00", "organic", None, "US", "Tech")],
        "expert_id bigint, signup_date string, signup_source string, utm_campaign string, country string, industry string",
    ).withColumn("signup_date", F.to_timestamp_ntz("signup_date"))
    upsert.merge_batch(spark, scratch, "events", events=ev)
    assert upsert.stored_facts(spark, scratch).count() == 0
    upsert.merge_batch(spark, scratch, "signups", experts=ex)
    (row,) = upsert.stored_facts(spark, scratch).collect()
    assert (row.expert_id, row.is_activated, row.days_to_activate, float(row.total_payout)) == (7, 1, 2.0, 0.0)


def test_store_keeps_only_its_newest_versions(spark, scratch, tables):
    ex, ev, pay = tables
    store = upsert.FactStore(spark, scratch, keep=2)
    for i, piece in enumerate(_split(ev)):
        assert store.merge(f"events-{i}", events=piece)
    assert store.merge("signups", experts=ex, engagements=pay)
    assert not store.merge("signups", experts=ex, engagements=pay)
    folder = f"{scratch}/{upsert.STORE}"
    versions = [v for v in os.listdir(folder) if v.startswith("v")]
    assert len(versions) == 2
    assert _rows(store.facts()) == _rows(X.expert_facts_table(ex, ev, pay))


def test_merged_rows_are_written_without_another_shuffle(spark, scratch):
    rows = spark.range(100).selectExpr("id % 50 AS expert_id").groupBy("expert_id").count()
    with upsert.FactStore(spark, scratch).table.change(spark, None, {}) as change:
        written = change.numbered(rows)
        assert [df._jdf.queryExecution().executedPlan().toString().count("Exchange") for df in (rows, written)] == [1, 1]


def test_signups_are_stored_once_and_repeated_or_odd_rows_change_nothing(spark, scratch):
    # made-up rows: copies within and across batches, rows without an id, missing texts, an expert without a signup
    signup = "expert_id bigint, signup_date timestamp_ntz, signup_source string, utm_campaign string, country string, industry string"
    day = datetime.datetime(2024, 2, 1)
    one, two, no_id = (1, day, "organic", None, "US", "Tech"), (2, None, None, None, None, None), (None, day, "organic", None, "US", "Tech")
    ex = [spark.createDataFrame(rows, signup) for rows in ([one, one, no_id], [one, two, two])]
    ev = spark.createDataFrame(
        [(1, "first_engagement_completed", day), (3, "signup", day), (None, "signup", day), (2, None, None)],
        "expert_id bigint, event_name string, event_timestamp timestamp_ntz",
    )
    pay = spark.createDataFrame([(1, decimal.Decimal(5)), (1, None), (3, None)], "expert_id bigint, payout_amount decimal(18,2)")
    store = upsert.FactStore(spark, scratch)
    assert store.merge("a", experts=ex[0], engagements=pay)
    assert store.merge("b", experts=ex[1])
    assert store.merge("c", events=ev)
    assert store.merge("d", experts=ex[0].limit(0), events=ev.limit(0), engagements=pay.limit(0))
    assert _rows(store.facts()) == _rows(X.expert_facts_table(ex[0].union(ex[1]), ev, pay))
    assert sorted(store.table.last(spark).details["places"]) == ["events", "facts", "payouts"]


def test_rows_with_nothing_to_merge_with_are_written_once(spark, scratch, tables, monkeypatch):
    ex, ev, pay = tables
    staged = []
    stage = buckets.Change.stage
    monkeypatch.setattr(buckets.Change, "stage", lambda self, df, part: staged.append(part) or stage(self, df, part))
    assert upsert.merge_batch(spark, scratch, "first", events=ev, engagements=pay)
    assert staged == []
    assert upsert.merge_batch(spark, scratch, "second", experts=ex, events=ev)
    assert staged == ["new_experts", "new_events"]
