"""Tracking-quality audits, quality segments and value-over-time jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acqlens.functions import vocabulary as V
from acqlens.operators import audits, comparison, economics, funnel, payouts, propensity, quality, sequence, spend_response
from acqlens.operators import facts as X
from acqlens.sources.storage import materialize
from acqlens.sources import tables as T


def signup_source_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored signup source with its channel category and signup count."""
    return audits.signup_source_categories(T.experts(spark, base_dir))


def unknown_source_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of signups with source exactly ``unknown`` per period."""
    return audits.unknown_source_share(T.experts(spark, base_dir))


def tracking_completeness_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unknown-source and untagged-paid shares by country, industry and signup source."""
    return audits.tracking_completeness(T.experts(spark, base_dir))


def campaign_tag_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign tags that differ only in case or surrounding spaces, with each spelling's signups and spend."""
    out = audits.campaign_tag_variants(T.experts(spark, base_dir), T.daily_channel_spend(spark, base_dir))
    return out.orderBy(F.col("channel").asc_nulls_last(), "normalized_tag", "campaign_name")


def rejection_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of verification submitters who were rejected, per period."""
    return audits.rejection_rate(T.experts(spark, base_dir), T.funnel_events(spark, base_dir))


def orphan_references_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event and payout rows whose expert id is NULL or unknown, per table and id."""
    i = T.load(spark, base_dir)
    return audits.orphan_references(i.experts, i.funnel_events, i.engagements)


def activation_totals_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the funnel, period and channel reports agree on the number of activated experts."""
    i = T.load(spark, base_dir)
    # the three reports start from one written copy of the per-expert facts, so the event log and
    # payouts are aggregated once rather than once per report
    facts = materialize(X.expert_facts(i.experts, i.funnel_events, i.engagements))
    return audits.activation_totals_consistency(
        funnel.funnel_conversion(None, None, facts=facts),
        comparison.period_over_period(None, None, facts=facts),
        economics.channel_performance(None, None, None, i.daily_channel_spend, facts=facts),
        i.experts,
        i.funnel_events,
    )


def expert_quality_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per paid expert: payout count, total, earner type and payout decile."""
    return quality.quality_segments(T.experts(spark, base_dir), T.engagements(spark, base_dir))


def channel_quality_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each source's paid experts spread over payout deciles and earner types."""
    segments = quality.quality_segments(T.experts(spark, base_dir), T.engagements(spark, base_dir))
    return quality.channel_quality_mix(segments)


def approx_payout_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate decile cut points of lifetime payouts per signup source."""
    return quality.approx_payout_deciles(T.experts(spark, base_dir), T.engagements(spark, base_dir))


def tenure_weighted_ltv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payouts per expert-year of tenure by signup source."""
    return quality.tenure_weighted_ltv(T.experts(spark, base_dir), T.engagements(spark, base_dir))


def activation_survival_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily share of each source's experts not yet activated, with censoring."""
    out = quality.survival_curves(T.experts(spark, base_dir), T.funnel_events(spark, base_dir))
    return out.orderBy(F.col("signup_source").asc_nulls_last(), "day")


def approx_distinct_signups_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct signups per period and source."""
    out = quality.approx_distinct_signups(T.experts(spark, base_dir))
    return out.orderBy(F.col("time_period") != V.ALL_PERIOD, "time_period", F.col("signup_source").asc_nulls_last())


def funnel_sequence_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Experts whose recorded milestones contradict the funnel's order, per period and stage."""
    out = sequence.funnel_sequence_audit(T.experts(spark, base_dir), T.funnel_events(spark, base_dir))
    return out.orderBy(F.col("time_period") != V.ALL_PERIOD, "time_period", "sort_order")


def channel_payback_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from signup until payouts to a channel's experts add up to its spend, per period."""
    out = payouts.payback_days(
        T.experts(spark, base_dir), T.dated_payouts(spark, base_dir), T.daily_channel_spend(spark, base_dir)
    )
    return out.orderBy(F.col("time_period") != V.ALL_PERIOD, "time_period", F.col("payback_days").asc_nulls_last(), "signup_source")


def lifetime_value_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payouts per expert by months since signup for each source, over experts observed that long."""
    out = payouts.lifetime_value_curves(T.experts(spark, base_dir), T.dated_payouts(spark, base_dir))
    return out.orderBy(F.col("signup_source").asc_nulls_last(), "month")


def projected_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each signup quarter's payouts projected to a full year, and their ratio to its spend, by source."""
    out = payouts.projected_lifetime_value(
        T.experts(spark, base_dir), T.dated_payouts(spark, base_dir), T.daily_channel_spend(spark, base_dir)
    )
    return out.orderBy(F.col("signup_source").asc_nulls_last(), "quarter_label")


def stalled_experts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Experts who stopped short of activation, with stage, waiting time and the share of comparable ones who moved on."""
    return sequence.stalled_experts(T.experts(spark, base_dir), T.funnel_events(spark, base_dir))


def activation_propensity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each new expert's chance to activate, judged a week after signup."""
    return propensity.activation_propensity(T.experts(spark, base_dir), T.funnel_events(spark, base_dir))


def channel_spend_response(spark: SparkSession, base_dir: str) -> DataFrame:
    """What one more activated expert costs in each paid channel, beside the average cost."""
    out = spend_response.channel_spend_response(
        T.experts(spark, base_dir), T.funnel_events(spark, base_dir), T.daily_channel_spend(spark, base_dir)
    )
    return out.orderBy("channel")
