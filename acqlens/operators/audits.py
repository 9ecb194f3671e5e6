"""Data-quality and tracking audits, and the cross-report consistency check.

These answer "can the reports be trusted?": how much of the signup base has
no usable source or campaign tag, which events and payouts point at no
signup, how many submitters were rejected, and whether the reports agree on
the number of activated experts.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acqlens.functions import columns as C
from acqlens.functions import vocabulary as V
from acqlens.operators import facts as X
from acqlens.operators import periods as P


def signup_source_categories(experts: DataFrame) -> DataFrame:
    """Each stored signup source value (NULL included) with its channel category and signups."""
    ex = X.distinct_experts(experts)
    return ex.groupBy("signup_source").agg(F.count("expert_id").cast("bigint").alias("signups")).select(
        "signup_source", C.channel_category("signup_source").alias("channel_category"), "signups"
    )


def unknown_source_share(experts: DataFrame, periods: Iterable[str] = V.DEFAULT_PERIODS) -> DataFrame:
    """Per period: signups, those with source exactly ``unknown``, those with NULL source, unknown share."""
    rows = P.explode_periods(P.with_quarter(X.distinct_experts(experts)), periods=periods)
    out = rows.groupBy("time_period").agg(
        F.count("expert_id").cast("bigint").alias("total_signups"),
        F.count_if(F.col("signup_source") == V.UNKNOWN_SOURCE).cast("bigint").alias("unknown_signups"),
        F.count_if(F.col("signup_source").isNull()).cast("bigint").alias("null_source_signups"),
    )
    return out.withColumn("unknown_pct", C.percent("unknown_signups", "total_signups"))


def tracking_completeness(experts: DataFrame, dimensions: Sequence[str] = ("country", "industry", "signup_source")) -> DataFrame:
    """Unknown-source and untagged-paid shares per value of each dimension.

    The dimensions are stacked into one ``(dimension, value)`` column pair
    with a single ``explode``, so one scan and one aggregate cover them all.
    """
    ex = X.distinct_experts(experts)
    paid = F.col("signup_source").isin(list(V.PAID_CHANNELS))
    untagged = paid & (F.col("utm_campaign").isNull() | (F.col("utm_campaign") == ""))
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions])
    rows = ex.select(
        "expert_id",
        C.flag(F.col("signup_source") == V.UNKNOWN_SOURCE).alias("_unknown"),
        C.flag(paid).alias("_paid"),
        C.flag(untagged).alias("_untagged"),
        F.explode(pairs).alias("_d"),
    ).select("expert_id", "_unknown", "_paid", "_untagged", "_d.dimension", "_d.value")
    out = rows.groupBy("dimension", "value").agg(
        F.count("expert_id").cast("bigint").alias("signups"),
        F.sum("_unknown").cast("bigint").alias("unknown_source"),
        F.sum("_paid").cast("bigint").alias("paid_signups"),
        F.sum("_untagged").cast("bigint").alias("untagged_paid"),
    )
    return out.withColumn("unknown_pct", C.percent("unknown_source", "signups")).withColumn(
        "untagged_pct", C.percent("untagged_paid", "paid_signups")
    )


def rejection_rate(experts: DataFrame, events: DataFrame, periods: Iterable[str] = V.DEFAULT_PERIODS) -> DataFrame:
    """Per period: experts who submitted for verification, those rejected at any time, and the share."""
    f = P.explode_periods(P.with_quarter(X.expert_facts(experts, events)), periods=periods)
    submitted = F.col("has_verification_submitted") == 1
    out = f.groupBy("time_period").agg(
        F.count_if(submitted).cast("bigint").alias("submitted_count"),
        F.count_if(submitted & (F.col("was_rejected") == 1)).cast("bigint").alias("rejected_count"),
    )
    return out.withColumn("rejection_rate_pct", C.percent("rejected_count", "submitted_count"))


def orphan_references(experts: DataFrame, events: DataFrame, engagements: DataFrame) -> DataFrame:
    """Event and payout rows whose expert id is NULL or matches no signup, counted per table and id.

    Rows are reduced per id first (map-side), then anti-joined to the
    distinct signup ids on the id, so both sides shuffle once on the key.
    """
    ids = X.distinct_experts(experts).select("expert_id")
    ev = events.groupBy("expert_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_if(F.col("event_name").isin(list(V.FUNNEL_EVENT_NAMES))).cast("bigint").alias("event_rows_named_funnel"),
    ).withColumn("payout_total", F.lit(None).cast(C.MONEY_TYPE)).withColumn("table_name", F.lit("funnel_events"))
    pay = engagements.groupBy("expert_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("payout_amount"), F.lit(0)).cast(C.MONEY_TYPE).alias("payout_total"),
    ).withColumn("event_rows_named_funnel", F.lit(None).cast("bigint")).withColumn("table_name", F.lit("engagements"))
    cols = ["table_name", "expert_id", "row_count", "event_rows_named_funnel", "payout_total"]
    both = ev.select(*cols).unionByName(pay.select(*cols))
    return both.join(ids, "expert_id", "left_anti").select(*cols)


def activation_totals_consistency(
    funnel_report: DataFrame, period_report: DataFrame, channel_report: DataFrame, experts: DataFrame, events: DataFrame
) -> DataFrame:
    """Activated totals of the three reports' ``All`` rows against a direct count, one row per report.

    The direct count takes signups and events as they are, without the shared
    per-expert facts, so that an error in those shows as a difference.
    """
    activated = X.activated_experts(events).join(experts.select("expert_id"), "expert_id", "left_semi")
    direct = activated.agg(F.count("*").alias("expected_total"))
    all_rows = F.col("time_period") == V.ALL_PERIOD
    parts = [
        funnel_report.filter(all_rows & (F.col("sort_order") == 6)).agg(F.sum("experts_reached").alias("t")).select(
            F.lit("funnel").alias("report_name"), "t"
        ),
        period_report.filter(all_rows).agg(F.sum("total_activated").alias("t")).select(F.lit("period").alias("report_name"), "t"),
        channel_report.filter(all_rows).agg(F.sum("activated_count").alias("t")).select(F.lit("channel").alias("report_name"), "t"),
    ]
    totals = parts[0].unionByName(parts[1]).unionByName(parts[2])
    expected = direct.scalar()
    out = totals.select(
        "report_name",
        F.coalesce(F.col("t"), F.lit(0)).cast("bigint").alias("activated_total"),
        F.coalesce(expected, F.lit(0)).cast("bigint").alias("expected_total"),
    )
    return out.withColumn("agrees", F.col("activated_total") == F.col("expected_total"))


def campaign_tag_variants(experts: DataFrame, spend: DataFrame) -> DataFrame:
    """Campaign tags of a channel that differ only in letter case or surrounding spaces.

    The reports match campaign names exactly as stored, so ``Brand`` and
    ``BRAND `` are two campaigns there; this lists every spelling of such a
    tag with its signups and spend, so the tracking can be fixed at the
    source.  Signups (distinct experts with a tag) and spend rows (with a
    campaign name) are stacked and reduced to one row per channel and
    spelling, so the window that counts spellings runs on that small table.
    """
    money0 = F.lit(0).cast(C.MONEY_TYPE)
    tagged = X.distinct_experts(experts).filter(F.col("utm_campaign").isNotNull()).select(
        F.col("signup_source").alias("channel"),
        F.col("utm_campaign").alias("campaign_name"),
        F.lit(1).alias("_signup"),
        F.lit(0).alias("_spend_row"),
        money0.alias("_spend"),
    )
    paid = spend.filter(F.col("campaign_name").isNotNull()).select(
        "channel",
        "campaign_name",
        F.lit(0).alias("_signup"),
        F.lit(1).alias("_spend_row"),
        F.coalesce(F.col("spend_usd").cast(C.MONEY_TYPE), money0).alias("_spend"),
    )
    per_spelling = tagged.unionByName(paid).groupBy("channel", "campaign_name").agg(
        F.sum("_signup").cast("bigint").alias("signups"),
        F.sum("_spend_row").cast("bigint").alias("spend_rows"),
        F.sum("_spend").cast(C.MONEY_TYPE).alias("spend_usd"),
    )
    per_spelling = per_spelling.withColumn("normalized_tag", F.lower(F.trim(F.col("campaign_name"))))
    variants = F.count(F.lit(1)).over(Window.partitionBy("channel", "normalized_tag"))
    out = per_spelling.withColumn("variant_count", variants.cast("bigint")).filter(F.col("variant_count") > 1)
    return out.select(
        "channel", "normalized_tag", "campaign_name", "variant_count", "signups", "spend_rows", "spend_usd"
    )
