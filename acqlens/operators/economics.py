"""Unit economics: spend, payouts, acquisition cost and lifetime value by channel and campaign.

Spend has no foreign key to signups: it is matched by channel text (channel
report) or by campaign text (campaign report), per period.  Spend is summed
per (key, period) first, a table that grows only with the number of
campaigns, and then joined to the aggregated signup rows; Spark's adaptive
execution broadcasts it once its measured size is small.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acqlens.functions import columns as C
from acqlens.functions import vocabulary as V
from acqlens.operators import facts as X
from acqlens.operators import ordering as O
from acqlens.operators import periods as P
from acqlens.sources.storage import materialize


def spend_by_period(
    spend: DataFrame,
    keys: Sequence[str] = ("channel",),
    periods: Iterable[str] = V.DEFAULT_PERIODS,
    measures: Sequence[str] = ("spend_usd",),
) -> DataFrame:
    """Sums of ``measures`` per ``keys`` and period: ``All`` over every date, plus each listed quarter.

    Key text is exact and a NULL key is a group of its own.  Sums ignore NULL
    values and are 0 when every value is NULL.  One scan, one aggregate: each
    row is generated under at most two periods.
    """
    rows = P.explode_periods(spend.withColumn("_label", C.quarter_label("date")), "_label", periods)
    aggs = []
    for m in measures:
        total = F.coalesce(F.sum(m), F.lit(0))
        aggs.append((total.cast(C.MONEY_TYPE) if m == "spend_usd" else total.cast("bigint")).alias(m))
    aggs.append(F.count(F.lit(1)).alias("spend_rows"))
    return rows.groupBy(*keys, "time_period").agg(*aggs)


def _expert_periods(
    experts: DataFrame | None,
    events: DataFrame | None,
    engagements: DataFrame | None,
    periods: Iterable[str],
    facts: DataFrame | None = None,
) -> DataFrame:
    f = facts if facts is not None else X.expert_facts(experts, events, engagements)
    return P.explode_periods(P.with_quarter(f), periods=periods)


def channel_performance(
    experts: DataFrame | None,
    events: DataFrame | None,
    engagements: DataFrame | None,
    spend: DataFrame,
    periods: Iterable[str] = V.DEFAULT_PERIODS,
    *,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Signups, activation, payouts, spend, acquisition cost and LTV:CAC by period and signup source.

    ``activation_rate_pct`` is an unrounded fraction (0 to 1).  Payouts of
    non-activated experts count in the total, while the mean divides by
    activated experts only.  Spend matches ``signup_source`` by exact text;
    spend of a channel and period without signups has no row.  Costs and
    LTV:CAC are NULL unless spend is positive.
    """
    periods = list(periods)
    base = _expert_periods(experts, events, engagements, periods, facts).groupBy("time_period", "signup_source").agg(
        F.count("expert_id").cast("bigint").alias("total_signups"),
        F.sum("is_activated").cast("bigint").alias("activated_count"),
        F.coalesce(F.sum("total_payout"), F.lit(0)).cast(C.MONEY_TYPE).alias("total_expert_payouts"),
    )
    totals = spend_by_period(spend, ["channel"], periods).select(
        F.col("channel").alias("signup_source"), "time_period", F.col("spend_usd").alias("_spend")
    )
    out = base.join(totals, ["signup_source", "time_period"], "left")
    spend_total = F.coalesce(F.col("_spend"), F.lit(0).cast(C.MONEY_TYPE)).cast(C.MONEY_TYPE)
    out = out.withColumn("total_spend_usd", spend_total)
    avg_payout = C.round_half_up(C.ratio("total_expert_payouts", "activated_count"), 2)
    out = out.withColumn("_avg_payout", avg_payout)
    positive = F.col("total_spend_usd") > 0
    cac = C.ratio("total_spend_usd", "activated_count")
    return out.select(
        "time_period",
        "signup_source",
        "total_signups",
        "activated_count",
        C.ratio("activated_count", "total_signups").alias("activation_rate_pct"),
        "total_expert_payouts",
        F.col("_avg_payout").cast("double").alias("avg_payout_per_activated_expert"),
        "total_spend_usd",
        F.when(positive, C.round_double(C.ratio("total_spend_usd", "total_signups"), 2)).alias("cost_per_signup"),
        F.when(positive, C.round_double(cac, 2)).alias("cost_per_activated_expert"),
        F.when(positive & (F.col("activated_count") > 0), C.round_double(F.try_divide(F.col("_avg_payout").cast("double"), cac), 2)).alias(
            "ltv_cac_ratio"
        ),
        C.channel_category("signup_source").alias("channel_category"),
    )


def campaign_base(
    experts: DataFrame | None,
    events: DataFrame | None,
    engagements: DataFrame | None,
    periods: Iterable[str] = V.DEFAULT_PERIODS,
    paid_channels: Sequence[str] = V.PAID_CHANNELS,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Paid signups per period, channel and campaign (NULL campaign becomes ``[untagged]``)."""
    rows = _expert_periods(experts, events, engagements, periods, facts).filter(F.col("signup_source").isin(list(paid_channels)))
    is_all = F.col("time_period") == V.ALL_PERIOD
    rows = rows.select(
        "time_period",
        F.when(~is_all, F.col("signup_quarter")).alias("signup_quarter"),
        F.when(~is_all, F.col("quarter_label")).otherwise(F.lit(V.ALL_PERIOD)).alias("quarter_label"),
        F.col("signup_source").alias("channel"),
        F.coalesce(F.col("utm_campaign"), F.lit(V.UNTAGGED_CAMPAIGN)).alias("campaign_name"),
        "expert_id",
        "is_activated",
        "total_payout",
    )
    return rows.groupBy("time_period", "signup_quarter", "quarter_label", "channel", "campaign_name").agg(
        F.count("expert_id").cast("bigint").alias("total_signups"),
        F.sum("is_activated").cast("bigint").alias("activated_count"),
        F.coalesce(F.sum("total_payout"), F.lit(0)).cast(C.MONEY_TYPE).alias("total_payouts"),
    )


def _rank_score_rate(min_signups: int) -> Column:
    rate = C.round_half_up(C.percent("activated_count", "total_signups", None), 2).cast("double")
    return F.when(F.col("total_signups") >= min_signups, rate).otherwise(F.lit(-1.0))


def _rank_score_ltv_cac() -> Column:
    eligible = (F.col("total_spend") > 0) & (F.col("activated_count") > 0)
    # whole cents divide to the same double wherever the ratios are equal, so ties stay ties
    cents = [(F.col(c) * 100).cast("bigint").cast("double") for c in ("total_payouts", "total_spend")]
    return F.when(eligible, cents[0] / cents[1]).otherwise(F.lit(-1.0))


def rank_campaigns(
    df: DataFrame,
    *,
    min_signups: int = V.MIN_SIGNUPS_FOR_RATE_RANK,
    top_k: int = V.TOP_K,
) -> DataFrame:
    """Per period: ranks by volume, by activation rate and by payouts / spend, plus a top-k label.

    Input needs ``time_period, channel, campaign_name, total_signups,
    activated_count, total_payouts, total_spend``.  Ranks are 1..k without
    gaps; every tie is broken by channel then campaign name.  Campaigns under
    ``min_signups`` score -1 for the rate rank, and those without positive
    spend and activations score -1 for the LTV:CAC rank.  The label is the
    first of volume, rate (needs ``min_signups``) and LTV:CAC whose rank is
    within ``top_k``.  Ranks are computed with range-partitioned positions,
    so a period with a long tail of campaigns is not sorted in one task.

    The three rankings run as one position computation: each campaign row is
    stacked three times, once per ranking with its score, and the ranking
    name joins the period as the group.  ``(time_period, channel,
    campaign_name)`` identifies a row, so the ranks join back on it.
    """
    ties = [F.col("channel").asc(), F.col("campaign_name").asc()]
    out = df.withColumn("_score_rate", _rank_score_rate(min_signups)).withColumn("_score_ltv", _rank_score_ltv_cac())
    # the campaign rows feed both the ranking and the join back; write them once
    out = materialize(out)
    keys = ["time_period", "channel", "campaign_name"]
    scores = {
        "rank_by_volume": F.col("total_signups").cast("double"),
        "rank_by_activation_rate": F.col("_score_rate"),
        "rank_by_ltv_cac": F.col("_score_ltv"),
    }
    stacked = out.select(
        *keys,
        F.explode(F.array(*[F.struct(F.lit(n).alias("_rank"), s.alias("_score")) for n, s in scores.items()])).alias("_r"),
    ).select(*keys, "_r._rank", "_r._score")
    ranked = O.row_number_within(stacked, ["time_period", "_rank"], [F.col("_score").desc(), *ties], "_place")
    wide = ranked.groupBy(*keys).agg(*[F.max(F.when(F.col("_rank") == n, F.col("_place"))).alias(n) for n in scores])
    out = out.join(wide, keys, "inner")
    label = (
        F.when(F.col("rank_by_volume") <= top_k, F.lit(V.TOP_BY_VOLUME))
        .when((F.col("rank_by_activation_rate") <= top_k) & (F.col("total_signups") >= min_signups), F.lit(V.TOP_BY_ACTIVATION_RATE))
        .when(F.col("rank_by_ltv_cac") <= top_k, F.lit(V.TOP_BY_LTV_CAC))
    )
    return out.withColumn("top_campaign_flag", label).drop("_score_rate", "_score_ltv")


CAMPAIGN_COLUMNS = (
    "time_period",
    "signup_quarter",
    "quarter_label",
    "channel",
    "campaign_name",
    "total_signups",
    "activated_count",
    "activation_rate_pct",
    "total_spend",
    "cost_per_signup",
    "cost_per_activated",
    "avg_ltv_per_activated",
    "ltv_cac_ratio",
    "total_impressions",
    "total_clicks",
    "ctr_pct",
    "rank_by_volume",
    "rank_by_activation_rate",
    "rank_by_ltv_cac",
    "top_campaign_flag",
)


def campaign_analysis(
    experts: DataFrame | None,
    events: DataFrame | None,
    engagements: DataFrame | None,
    spend: DataFrame,
    periods: Iterable[str] = V.DEFAULT_PERIODS,
    *,
    facts: DataFrame | None = None,
    match_channel: bool = False,
    min_signups: int = V.MIN_SIGNUPS_FOR_RATE_RANK,
    top_k: int = V.TOP_K,
) -> DataFrame:
    """Paid-campaign economics per period with click-through rate, three rankings and a top-k label.

    Spend, impressions and clicks are matched on campaign name alone by
    default, so a name shared by several channels is charged their combined
    spend in each; ``match_channel`` matches on channel and campaign name.
    """
    periods = list(periods)
    base = campaign_base(experts, events, engagements, periods, facts=facts)
    keys = ["channel", "campaign_name"] if match_channel else ["campaign_name"]
    totals = spend_by_period(spend, keys, periods, ("spend_usd", "impressions", "clicks")).filter(
        F.col("campaign_name").isNotNull()
    )
    totals = totals.select(
        *keys,
        "time_period",
        F.col("spend_usd").alias("_spend"),
        F.col("impressions").alias("_impr"),
        F.col("clicks").alias("_clicks"),
    )
    out = base.join(totals, [*keys, "time_period"], "left")
    out = out.withColumn("total_spend", F.coalesce("_spend", F.lit(0)).cast(C.MONEY_TYPE))
    out = out.withColumn("total_impressions", F.coalesce("_impr", F.lit(0)).cast("bigint"))
    out = out.withColumn("total_clicks", F.coalesce("_clicks", F.lit(0)).cast("bigint"))
    out = rank_campaigns(out, min_signups=min_signups, top_k=top_k)
    avg_ltv = C.round_half_up(C.ratio("total_payouts", "activated_count"), 2)
    cac = C.ratio("total_spend", "activated_count")
    eligible = (F.col("total_spend") > 0) & (F.col("activated_count") > 0)
    out = out.withColumn("_avg_ltv", avg_ltv)
    return out.select(
        "time_period",
        "signup_quarter",
        "quarter_label",
        "channel",
        "campaign_name",
        "total_signups",
        "activated_count",
        C.percent("activated_count", "total_signups").alias("activation_rate_pct"),
        "total_spend",
        C.round_double(C.ratio("total_spend", "total_signups"), 2).alias("cost_per_signup"),
        C.round_double(cac, 2).alias("cost_per_activated"),
        F.col("_avg_ltv").cast("double").alias("avg_ltv_per_activated"),
        F.when(eligible, C.round_double(F.try_divide(F.col("_avg_ltv").cast("double"), cac), 2)).alias("ltv_cac_ratio"),
        "total_impressions",
        "total_clicks",
        C.percent("total_clicks", "total_impressions").alias("ctr_pct"),
        "rank_by_volume",
        "rank_by_activation_rate",
        "rank_by_ltv_cac",
        "top_campaign_flag",
    )


def channel_group_totals(channel_report: DataFrame, channels: Sequence[str] = ("paid_search", "paid_social")) -> DataFrame:
    """Combined signups, activations, payouts and spend of a set of channels per period."""
    rows = channel_report.filter(F.col("signup_source").isin(list(channels)))
    out = rows.groupBy("time_period").agg(
        F.sum("total_signups").cast("bigint").alias("total_signups"),
        F.sum("activated_count").cast("bigint").alias("activated_count"),
        F.sum("total_expert_payouts").cast(C.MONEY_TYPE).alias("total_expert_payouts"),
        F.sum("total_spend_usd").cast(C.MONEY_TYPE).alias("total_spend_usd"),
    )
    return out.withColumn("ltv_to_spend", C.round_double(C.ratio("total_expert_payouts", "total_spend_usd"), 2))


def unattributed_spend(experts: DataFrame, spend: DataFrame, periods: Iterable[str] = V.DEFAULT_PERIODS) -> DataFrame:
    """Spend per (period, channel) with no signup of that exact channel in the period."""
    periods = list(periods)
    totals = spend_by_period(spend, ["channel"], periods)
    signups = P.explode_periods(P.with_quarter(X.distinct_experts(experts)), periods=periods).select(
        F.col("signup_source").alias("channel"), "time_period"
    ).filter(F.col("channel").isNotNull()).distinct()
    orphan = totals.join(signups, ["channel", "time_period"], "left_anti")
    return orphan.select(
        "time_period", "channel", F.col("spend_usd").alias("total_spend_usd"), F.col("spend_rows").cast("bigint")
    )


def shared_campaign_names(spend: DataFrame) -> DataFrame:
    """Campaign names that occur under two or more channels, with the channels and combined spend."""
    per_channel = spend.filter(F.col("campaign_name").isNotNull()).groupBy("campaign_name", "channel").agg(
        F.sum("spend_usd").alias("_spend")
    )
    out = per_channel.groupBy("campaign_name").agg(
        F.sort_array(F.collect_list("channel")).alias("channels"),
        F.count(F.lit(1)).cast("bigint").alias("channel_count"),
        F.sum("_spend").cast(C.MONEY_TYPE).alias("total_spend_usd"),
    )
    return out.filter(F.col("channel_count") >= 2)


__all__ = [
    "spend_by_period",
    "channel_performance",
    "campaign_base",
    "rank_campaigns",
    "campaign_analysis",
    "channel_group_totals",
    "unattributed_spend",
    "shared_campaign_names",
]
