"""Results worked out by hand on a few rows."""

import datetime as dt
from decimal import Decimal

import pytest

from acqlens.functions import vocabulary as V
from acqlens.operators import drivers, economics, funnel, payouts, quality, sequence
from acqlens.sources import schemas


def test_equal_ratios_of_payouts_to_spend_are_ordered_by_name(spark):
    rows = [
        ("All", "paid_search", name, 40, 4, Decimal(payout), Decimal(spend))
        for name, payout, spend in (("b", "3.00", "1.00"), ("a", "0.30", "0.10"), ("c", "6.00", "1.00"), ("d", "6.00", "0.00"))
    ]
    table = spark.createDataFrame(
        rows,
        "time_period string, channel string, campaign_name string, total_signups long, activated_count long,"
        " total_payouts decimal(28,2), total_spend decimal(28,2)",
    )
    ranked = {r["campaign_name"]: r["rank_by_ltv_cac"] for r in economics.rank_campaigns(table).collect()}
    assert ranked == {"c": 1, "a": 2, "b": 3, "d": 4}


def test_tenure_does_not_depend_on_the_session_time_zone(spark):
    experts = spark.createDataFrame([(1, dt.datetime(2024, 1, 2), "organic", None, None, None)], schemas.TABLES["experts"])
    payouts = spark.createDataFrame([(1, Decimal("100.00"))], schemas.TABLES["engagements"])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        (row,) = quality.tenure_weighted_ltv(experts, payouts).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["expert_years"] == pytest.approx(1.0)  # 365 days up to 2025-01-01
    assert row["payout_per_expert_year"] == 100.0


def test_experiment_sizes(spark):
    labels = [label for _, label, _ in V.STAGES]
    reached = (1000, 500, 480, 0, 0, 0)
    counts = spark.createDataFrame([(k + 1, labels[k], n) for k, n in enumerate(reached)], "sort_order int, stage string, experts_reached long")
    found = {r["to_sort_order"]: r for r in funnel.experiment_sizes(counts).collect()}
    # 2.8^2 * (0.5 * 0.5 + 0.55 * 0.45) / 0.05^2 = 1560.16
    assert (found[2]["eligible_experts"], found[2]["base_rate"], found[2]["experts_per_arm"]) == (1000, 0.5, 1561)
    assert found[2]["weeks_needed"] == pytest.approx(2 * 1561 / (1000 * 7 / 366))
    # 96 % cannot rise by five points
    assert (found[3]["base_rate"], found[3]["experts_per_arm"], found[3]["weeks_needed"]) == (0.96, None, None)
    assert found[4]["base_rate"] == 0.0
    assert (found[5]["eligible_experts"], found[5]["base_rate"], found[5]["experts_per_arm"]) == (0, None, None)


def _experts(spark, *rows):
    return spark.createDataFrame([(i, day, source, None, None, None) for i, day, source in rows], schemas.TABLES["experts"])


def _paid(spark, *rows):
    return spark.createDataFrame([(i, Decimal(a) if a else None, day) for i, a, day in rows], schemas.TABLES["dated_payouts"])


def _spend(spark, *rows):
    return spark.createDataFrame([(day, c, None, Decimal(a), None, None) for day, c, a in rows], schemas.TABLES["daily_channel_spend"])


def test_payback_is_the_first_age_that_reaches_the_spend(spark):
    january = dt.datetime(2024, 1, 10, 23, 0)
    experts = _experts(spark, (1, january, "paid_search"), (1, january, "paid_search"), (2, january, "paid_search"), (3, None, "paid_social"))
    paid = _paid(
        spark,
        (1, "30.00", dt.date(2024, 1, 2)),  # before the signup: age 0
        (2, "40.00", dt.date(2024, 1, 15)),
        (1, "15.00", dt.date(2024, 1, 19)),
        (1, "15.00", dt.date(2024, 1, 19)),
        (2, "-50.00", dt.date(2024, 1, 22)),
        (2, None, dt.date(2024, 1, 11)),
        (2, "999.00", None),
        (3, "999.00", dt.date(2024, 1, 11)),
        (4, "999.00", dt.date(2024, 1, 11)),
    )
    spend = _spend(
        spark, (dt.date(2024, 2, 1), "paid_search", "100.00"), (dt.date(2024, 5, 1), "paid_search", "0.01"),
        (dt.date(2024, 5, 1), "paid_social", "7.00"), (dt.date(2024, 5, 1), "Paid_search", "7.00"),
    )
    found = {(r[0], r[1]): tuple(r)[2:] for r in payouts.payback_days(experts, paid, spend).collect()}
    assert found == {
        ("Q1 2024", "paid_search"): (Decimal("100.00"), Decimal("50.00"), 9),
        ("All", "paid_search"): (Decimal("100.01"), Decimal("50.00"), None),
        ("All", "paid_social"): (Decimal("7.00"), Decimal("0.00"), None),
    }


def test_value_curves_count_experts_observed_that_long(spark):
    experts = _experts(
        spark, (1, dt.datetime(2024, 3, 1), None), (2, dt.datetime(2024, 4, 1, 18), None), (3, dt.datetime(2024, 5, 10), None), (4, None, None)
    )
    # at the end of May 1 was observed for 91 days, 2 for 60 and 3 for 21
    paid = _paid(
        spark, (1, "10.00", dt.date(2024, 2, 1)), (1, "5.00", dt.date(2024, 3, 30)), (1, "2.00", dt.date(2024, 3, 31)),
        (2, "1.00", dt.date(2024, 5, 1)), (2, "7.00", dt.date(2024, 6, 5)), (3, "99.00", dt.date(2024, 5, 10)),
    )
    found = payouts.lifetime_value_curves(experts, paid, dt.date(2024, 5, 31)).orderBy("month").collect()
    assert [tuple(r) for r in found] == [
        (None, 1, 2, Decimal("15.00"), 7.5), (None, 2, 2, Decimal("18.00"), 9.0), (None, 3, 1, Decimal("17.00"), 17.0)
    ]


def test_projection_follows_the_growth_of_earlier_signups(spark):
    experts = _experts(spark, (1, dt.datetime(2023, 12, 1), "a"), (2, dt.datetime(2024, 1, 20), "a"), (3, dt.datetime(2024, 1, 20), "b"))
    # on 1 March 1 was observed for 3 months and 2 for 1; payouts of 1 grew from 10 to 20 to 30
    paid = _paid(
        spark, (1, "10.00", dt.date(2023, 12, 2)), (1, "10.00", dt.date(2024, 1, 2)), (1, "10.00", dt.date(2024, 2, 2)), (2, "4.00", dt.date(2024, 1, 21))
    )
    spend = _spend(spark, (dt.date(2024, 1, 1), "a", "6.00"))
    found = payouts.projected_lifetime_value(experts, paid, spend, dt.date(2024, 3, 1)).orderBy("signup_source").collect()
    assert [tuple(r) for r in found] == [
        ("a", "Q1 2024", 1, Decimal("4.00"), pytest.approx(12.0), Decimal("6.00"), pytest.approx(2.0)),
        ("b", "Q1 2024", 1, Decimal("0.00"), 0.0, Decimal("0.00"), None),
    ]


def test_projection_reads_signups_and_payouts_once(spark, tmp_path):
    # made-up signups: one delivered twice, one without a source, one without a date; payouts without id, amount or date
    day = dt.datetime(2024, 1, 5, 23, 59)
    signups = [(1, day, "organic"), (1, day, "organic"), (2, day, None), (3, None, "organic")]
    paid = [(1, 10, dt.date(2024, 1, 5)), (1, 10, dt.date(2024, 1, 5)), (2, 5, dt.date(2024, 2, 10)), (3, 7, dt.date(2024, 2, 1))]
    paid += [(None, 1, dt.date(2024, 2, 1)), (1, None, dt.date(2024, 2, 1)), (1, 1, None)]
    spark.createDataFrame(signups, "expert_id long, signup_date timestamp_ntz, signup_source string").write.parquet(f"{tmp_path}/signups")
    amounts = [(i, None if a is None else Decimal(a), d) for i, a, d in paid]
    spark.createDataFrame(amounts, schemas.DATED_PAYOUTS).write.parquet(f"{tmp_path}/paid")
    spend = spark.createDataFrame([], schemas.DAILY_CHANNEL_SPEND)
    experts, ledger = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("signups", "paid"))
    found = payouts.projected_lifetime_value(experts, ledger, spend, dt.date(2024, 3, 10))
    assert "FileScan" not in found._jdf.queryExecution().executedPlan().toString()
    rows = {(r.signup_source, r.quarter_label): (r.experts, r.observed_payout, r.projected_payout) for r in found.collect()}
    assert rows == {("organic", "Q1 2024"): (1, 20, 20.0), (None, "Q1 2024"): (1, 5, 5.0)}


def test_effects_add_up_to_the_change_of_the_rate(spark):
    january, july = dt.datetime(2024, 1, 5), dt.datetime(2024, 7, 5)
    groups = [(january, "a", 10, 5), (january, "b", 10, 1), (july, "a", 5, 2), (july, "b", 14, 3), (july, None, 1, 0)]
    facts = spark.createDataFrame(
        [(day, source, int(k < active)) for day, source, size, active in groups for k in range(size)],
        "signup_date timestamp_ntz, signup_source string, is_activated int",
    )
    found = {r["value"]: r for r in drivers.activation_change_drivers(None, None, ["signup_source"], facts=facts).collect()}
    # 6 of 20 activated, then 5 of 20
    assert {r["quarter_label"] for r in found.values()} == {"Q3 2024"}
    assert sum(r["rate_effect_ppt"] + r["mix_effect_ppt"] for r in found.values()) == pytest.approx(-5.0)
    assert (found["a"]["rate_effect_ppt"], found["a"]["mix_effect_ppt"]) == (-2.5, -5.0)
    assert (found["b"]["rate_effect_ppt"], found["b"]["mix_effect_ppt"]) == (8.0, -4.0)
    assert tuple(found[None])[3:] == (1, 0, 0, 0, 0.0, -1.5)


def test_milestones_out_of_order(spark):
    day = lambda n: dt.datetime(2024, 2, n)
    experts = _experts(spark, (1, day(5), "a"), (2, day(5), "a"), (3, None, "a"))
    events = spark.createDataFrame(
        [
            (1, "signup", day(4)), (1, "signup", day(6)), (1, "profile_started", day(3)), (1, "profile_started", day(7)),
            (2, "profile_completed", day(8)), (2, "verification_rejected", None), (2, "signup", None), (2, "profile_started", day(6)),
            (3, "verification_approved", day(1)), (9, "signup", day(1)), (None, "signup", day(1)), (2, "Signup", day(1)),
        ],
        schemas.TABLES["funnel_events"],
    )
    found = {(r[0], r[1]): tuple(r)[3:] for r in sequence.funnel_sequence_audit(experts, events).collect()}
    assert len(found) == 12
    assert found["All", 1] == (2, None, None, 1, 1)
    assert found["All", 2] == (2, 0, 1, 1, 1)
    assert found["All", 3] == (1, 0, 0, 0, 1)
    assert found["All", 5] == (1, 1, 0, 0, 0)
    assert found["Q1 2024", 5] == (0, 0, 0, 0, 0)
