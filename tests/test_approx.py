"""Approximate queries against exact brute-force answers computed from the same rows."""

import math

import pytest
from pyspark.sql import functions as F

from acqlens.operators import cohorts
from acqlens.operators import quality
from acqlens.plans import insights, reports
from acqlens.sources import tables as T
from tests.conftest import data_dir

DATA_SETS = ["sf0.01", "odd"]


def _rank_ok(value, sorted_values, q, slack):
    """``value`` is one of the values and sits within ``slack`` positions of the nearest-rank position."""
    n = len(sorted_values)
    target = max(math.ceil(q * n) - 1, 0)
    positions = [i for i, v in enumerate(sorted_values) if math.isclose(v, value, rel_tol=1e-12, abs_tol=1e-12)]
    return bool(positions) and min(abs(p - target) for p in positions) <= slack


@pytest.mark.parametrize("data", DATA_SETS)
def test_approx_weekly_percentiles_are_near_rank_exact(spark, data):
    base = data_dir(data)
    got = {r.signup_week: r for r in reports.approx_days_to_activate_percentiles(spark, base).collect()}
    exact = {r.signup_week: r for r in reports.report_weekly_cohorts(spark, base).collect()}
    assert got.keys() == exact.keys()
    rows = cohorts.cohort_rows(T.experts(spark, base), T.funnel_events(spark, base))
    days = {}
    for r in rows.filter("in_window = 1").select("signup_week", "days_raw").collect():
        days.setdefault(r.signup_week, []).append(r.days_raw)
    for week, r in got.items():
        assert (r.cohort_size, r.activated_count) == (exact[week].cohort_size, exact[week].activated_count)
        values = sorted(days.get(week, []))
        for q, name in zip((0.5, 0.75, 0.9), ("approx_p50", "approx_p75", "approx_p90")):
            v = getattr(r, name)
            if not values:
                assert v is None
            else:
                assert _rank_ok(v, values, q, len(values) / 10000 + 1)


@pytest.mark.parametrize("data", DATA_SETS)
def test_approx_distinct_signups_close_to_exact(spark, data):
    base = data_dir(data)
    got = insights.approx_distinct_signups_by_source(spark, base)
    ex = T.experts(spark, base).filter(F.col("expert_id").isNotNull())
    labelled = ex.withColumn("q", F.concat(F.lit("Q"), F.quarter("signup_date"), F.lit(" "), F.year("signup_date")))
    exact_all = labelled.groupBy("signup_source").agg(F.countDistinct("expert_id").alias("n")).withColumn("time_period", F.lit("All"))
    exact_q = (
        labelled.filter(F.col("q").isin("Q1 2024", "Q2 2024", "Q3 2024", "Q4 2024"))
        .groupBy(F.col("q").alias("time_period"), "signup_source")
        .agg(F.countDistinct("expert_id").alias("n"))
    )
    exact = {(r.time_period, r.signup_source): r.n for r in exact_all.unionByName(exact_q).collect()}
    approx = {(r.time_period, r.signup_source): r.approx_signups for r in got.collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert approx[k] == n if n < 100 else abs(approx[k] - n) <= 0.05 * n, (k, approx[k], n)


@pytest.mark.parametrize("data", DATA_SETS)
def test_approx_payout_deciles_are_near_rank_exact(spark, data):
    base = data_dir(data)
    got = insights.approx_payout_deciles(spark, base).collect()
    paid = quality.paid_experts(T.experts(spark, base), T.engagements(spark, base))
    values = {}
    for r in paid.select("signup_source", F.col("total_payout").cast("double").alias("v")).collect():
        values.setdefault(r.signup_source, []).append(r.v)
    assert {r.signup_source for r in got} == set(values)
    for r in got:
        vals = sorted(values[r.signup_source])
        assert r.experts == len(vals)
        assert _rank_ok(r.cut_point, vals, r.decile / 10, len(vals) / 10000 + 1)
