"""Physical-plan guards: each report scans the event log once and reads only the columns it uses."""

import re

import pytest

from acqlens.plans import insights, reports
from tests.conftest import data_dir

SINGLE_PASS = [
    reports.report_funnel_conversion,
    reports.report_period_over_period,
    reports.report_period_over_period_collapsed,
    reports.report_channel_performance,
    reports.funnel_conversion_rates,
    reports.period_over_period_by_industry,
    reports.funnel_bottlenecks_by_industry,
    insights.rejection_rate,
    insights.tenure_weighted_ltv,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line and f"{table}.parquet" in line]


@pytest.mark.parametrize("job", SINGLE_PASS, ids=lambda j: j.__name__)
def test_event_log_is_scanned_once(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert len(_scans(plan, "funnel_events")) <= 1
    assert len(_scans(plan, "engagements")) <= 1


def test_period_report_reads_only_needed_signup_columns(spark):
    plan = _plan(reports.report_period_over_period(spark, data_dir("sf0.001")))
    (scan,) = _scans(plan, "experts")
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", scan).group(1)
    assert schema == "struct<expert_id:bigint,signup_date:timestamp_ntz>"
    assert "IsNotNull(expert_id)" in scan


def test_industry_comparison_reads_only_needed_columns(spark):
    plan = _plan(reports.period_over_period_by_industry(spark, data_dir("sf0.001")))
    (scan,) = _scans(plan, "experts")
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", scan).group(1)
    assert schema == "struct<expert_id:bigint,signup_date:timestamp_ntz,industry:string>"
    (events,) = _scans(plan, "funnel_events")
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", events).group(1)
    assert schema == "struct<expert_id:bigint,event_name:string,event_timestamp:timestamp_ntz>"


def test_campaign_tag_variants_lists_every_spelling_with_its_signups_and_spend(spark):
    from decimal import Decimal

    from acqlens.operators import audits

    # made-up signups and spend: one tag spelled three ways, one tag spelled once, a repeated signup row
    experts = spark.createDataFrame(
        [
            (1, "paid_search", "Spring"),
            (1, "paid_search", "Spring"),
            (2, "paid_search", "SPRING "),
            (3, "paid_search", None),
            (4, "paid_social", "spring"),
            (5, None, "x"),
            (6, None, "X"),
        ],
        "expert_id bigint, signup_source string, utm_campaign string",
    )
    spend = spark.createDataFrame(
        [("paid_search", "spring", Decimal("10.00")), ("paid_search", "spring", None), ("paid_social", "fall", Decimal("5.00"))],
        "channel string, campaign_name string, spend_usd decimal(18,2)",
    )
    got = {
        (r["channel"], r["campaign_name"]): (r["normalized_tag"], r["variant_count"], r["signups"], r["spend_rows"], r["spend_usd"])
        for r in audits.campaign_tag_variants(experts, spend).collect()
    }
    assert got == {
        ("paid_search", "Spring"): ("spring", 3, 1, 0, Decimal("0.00")),
        ("paid_search", "SPRING "): ("spring", 3, 1, 0, Decimal("0.00")),
        ("paid_search", "spring"): ("spring", 3, 0, 2, Decimal("10.00")),
        (None, "x"): ("x", 2, 1, 0, Decimal("0.00")),
        (None, "X"): ("x", 2, 1, 0, Decimal("0.00")),
    }
