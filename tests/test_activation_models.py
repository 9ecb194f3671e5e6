"""Break dates, spend response and activation chances on small tables made up for the tests."""

import datetime as dt
import math
from decimal import Decimal

import pytest

from acqlens.operators import drivers, propensity, spend_response
from acqlens.sources import schemas

DAY = dt.timedelta(days=1)


def _facts(spark, groups):
    """Experts per (signup day, source, size, activated): the first ``activated`` of each engage a day after signup."""
    rows = [
        (day, source, day + DAY if k < activated else None, 0)
        for day, source, size, activated in groups for k in range(size)
    ]
    facts = spark.createDataFrame(rows, "signup_date timestamp_ntz, signup_source string, activated_at timestamp_ntz, was_rejected int")
    return facts.selectExpr("monotonically_increasing_id() AS expert_id", "*")


def test_break_is_the_day_that_splits_activation_most(spark):
    day = [dt.datetime(2024, 3, 1, 12) + k * DAY for k in range(4)]
    groups = [(day[0], "a", 10, 8), (day[1], "a", 10, 8), (day[2], "a", 10, 2), (day[3], "a", 10, 2), (day[0], None, 10, 0), (day[3], None, 10, 0), (day[0], "b", 9, 1)]
    out = drivers.activation_break_dates(None, None, ["signup_source"], min_experts=10, facts=_facts(spark, groups))
    found = {(r["dimension"], r["value"]): tuple(r)[2:] for r in out.collect()}
    # 16 of 20, then 4 of 20: -0.6 / sqrt(0.25 * 0.1)
    assert found["signup_source", "a"] == (dt.date(2024, 3, 3), 20, 16, 20, 4, pytest.approx(-0.6 / math.sqrt(0.025)))
    assert found["signup_source", None] == (dt.date(2024, 3, 4), 10, 0, 10, 0, 0.0)
    assert set(found) == {("all", "All"), ("signup_source", "a"), ("signup_source", None)}


def test_equally_strong_breaks_take_the_earlier_day(spark):
    day = [dt.datetime(2024, 3, 1) + k * DAY for k in range(3)]
    out = drivers.activation_break_dates(None, None, [], min_experts=10, facts=_facts(spark, [(d, None, 10, 10) for d in day]))
    assert [(r["break_date"], r["z_score"]) for r in out.collect()] == [(dt.date(2024, 3, 2), 0.0)]


def test_spend_response_follows_the_weekly_line(spark):
    week = [dt.datetime(2024, 1, 3) + 7 * k * DAY for k in range(5)]
    # activations double when spend grows fourfold: elasticity 0.5
    facts = _facts(spark, [(week[0], "paid_search", 9, 2), (week[1], "paid_search", 4, 4), (week[2], "paid_search", 8, 8), (week[3], "paid_search", 3, 0)]
                   + [(w, "paid_social", 5, 5) for w in week[:3]])
    spend = [(w.date(), "paid_search", None, Decimal(s), None, None) for w, s in zip(week, (100, 400, 1600, 50, 70))]
    spend += [(w.date(), "paid_social", None, Decimal(30), None, None) for w in week] + [(week[0].date(), "paid_search", "x", None, None, None)]
    table = spark.createDataFrame(spend, schemas.TABLES["daily_channel_spend"])
    (row,) = spend_response.channel_spend_response(None, None, table, facts=facts).collect()
    assert tuple(row)[:4] == ("paid_search", 3, Decimal("2100.00"), 14)
    assert tuple(row)[4:] == pytest.approx((0.5, 0.0, 150.0, 300.0))


def _journeys(first_id, signup, n, later):
    """Signups of which every second one completes its profile on the next day; ``later`` tells who of them engage after 20 days."""
    experts = [(first_id + k, signup, "organic" if k % 3 else None, None, "DE", "x" * 500) for k in range(n)]
    events = [(i, "profile_completed", signup + DAY) for i, *_ in experts if i % 2]
    return experts, events + [(i, "first_engagement_completed", signup + 20 * DAY) for i, *_ in experts if later(i)]


def _score(spark, *parts):
    experts = spark.createDataFrame([e for p in parts for e in p[0]], schemas.TABLES["experts"])
    events = spark.createDataFrame([e for p in parts for e in p[1]], schemas.TABLES["funnel_events"])
    return {r["expert_id"]: r for r in propensity.activation_propensity(experts, events).collect()}


def test_chances_follow_earlier_signups_and_ignore_later_events(spark):
    learned = _journeys(0, dt.datetime(2024, 2, 1), 200, lambda i: i % 2 and i % 10 != 1)
    signup = dt.datetime(2024, 11, 1)
    scored = _journeys(1000, signup, 10, lambda i: i == 1001)
    early = ([(2000, signup, None, None, None, None)], [(2000, "first_engagement_completed", signup + 6 * DAY)])
    found = _score(spark, learned, scored, scored, early)
    assert sorted(found) == list(range(1000, 1010))
    assert all((r["propensity"] > 0.6) if i % 2 else (r["propensity"] < 0.1) for i, r in found.items())
    assert [i for i, r in found.items() if r["activated_60d"]] == [1001]
    changed = _score(spark, learned, _journeys(1000, signup, 10, lambda i: i % 2 == 0))
    assert [changed[i]["propensity"] for i in sorted(changed)] == pytest.approx([found[i]["propensity"] for i in sorted(found)], abs=1e-9)
    assert [i for i, r in sorted(changed.items()) if r["activated_60d"]] == [1000, 1002, 1004, 1006, 1008]


def test_chances_are_even_without_earlier_signups(spark):
    found = _score(spark, _journeys(1, dt.datetime(2024, 11, 1), 4, lambda i: False))
    assert [r["propensity"] for r in found.values()] == pytest.approx([0.5] * 4)
