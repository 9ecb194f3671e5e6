"""The five dashboard reports and their variants, as jobs over a folder of input tables.

Each function takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns the report DataFrame, sorted for presentation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acqlens.functions import vocabulary as V
from acqlens.operators import cohorts, comparison, drivers, economics, funnel
from acqlens.operators import facts as X
from acqlens.sources import tables as T


def report_funnel_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Experts reaching each of the six stages by period, signup source, country and industry."""
    out = funnel.funnel_conversion(T.experts(spark, base_dir), T.funnel_events(spark, base_dir))
    return out


def report_weekly_cohorts(spark: SparkSession, base_dir: str, *, null_aware: bool = False) -> DataFrame:
    """Per signup week: 60-day activation, rate, mean and exact percentiles of days, week-over-week change."""
    out = cohorts.weekly_cohorts(
        T.experts(spark, base_dir), T.funnel_events(spark, base_dir), null_aware_rejection=null_aware
    )
    return out.orderBy(F.col("signup_week").asc_nulls_last())


def report_weekly_cohorts_null_aware(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly cohorts where a rejection event with a NULL expert id cancels every activation."""
    return report_weekly_cohorts(spark, base_dir, null_aware=True)


def report_period_over_period(spark: SparkSession, base_dir: str, *, null_aware: bool = False) -> DataFrame:
    """Quarterly activation with changes against the preceding row and a pooled z-test."""
    out = comparison.period_over_period(
        T.experts(spark, base_dir), T.funnel_events(spark, base_dir), null_aware_rejection=null_aware
    )
    return out.orderBy(F.col("time_period") != V.ALL_PERIOD, "time_period", F.col("sort_quarter").asc_nulls_last())


def report_period_over_period_null_aware(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarterly comparison where a rejection event with a NULL expert id cancels every activation."""
    return report_period_over_period(spark, base_dir, null_aware=True)


def report_period_over_period_collapsed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarterly comparison with a single overall row."""
    out = comparison.period_over_period(
        T.experts(spark, base_dir), T.funnel_events(spark, base_dir), collapse_total=True
    )
    return out.orderBy(F.col("time_period") != V.ALL_PERIOD, F.col("signup_quarter").asc_nulls_first())


def report_period_over_period_pair_pool(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarter-over-quarter textbook two-proportion test, pooling only the two quarters compared."""
    out = comparison.pair_pooled_test(T.experts(spark, base_dir), T.funnel_events(spark, base_dir))
    return out.orderBy("quarter_label")


def period_over_period_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarter-over-quarter activation change and z-test within each signup source."""
    out = comparison.period_over_period_by(T.experts(spark, base_dir), T.funnel_events(spark, base_dir))
    return out.orderBy(F.col("signup_source").asc_nulls_last(), "quarter_label")


def period_over_period_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarter-over-quarter activation change and z-test within each country.

    Each country is tested against its own pooled rate, so a drop confined to
    one market stands out from a drop everywhere.
    """
    out = comparison.period_over_period_by(
        T.experts(spark, base_dir), T.funnel_events(spark, base_dir), by=("country",)
    )
    return out.orderBy(F.col("country").asc_nulls_last(), "quarter_label")


def period_over_period_by_industry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarter-over-quarter activation change and z-test within each industry.

    Each industry is tested against its own pooled rate, so a drop among, say,
    healthcare experts is not hidden by steady activation elsewhere.  Experts
    without an industry form their own group.
    """
    out = comparison.period_over_period_by(
        T.experts(spark, base_dir), T.funnel_events(spark, base_dir), by=("industry",)
    )
    return out.orderBy(F.col("industry").asc_nulls_last(), "quarter_label")


def period_over_period_by_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarter-over-quarter activation change and z-test within each paid channel and campaign.

    Campaign tags are compared with their own earlier quarters, so a campaign
    whose activation fell can be told apart from a channel-wide shift.
    """
    out = comparison.period_over_period_by(
        T.experts(spark, base_dir),
        T.funnel_events(spark, base_dir),
        by=("signup_source", "campaign_name"),
        sources=V.PAID_CHANNELS,
    ).withColumnRenamed("signup_source", "channel")
    return out.orderBy("channel", "campaign_name", "quarter_label")


def activation_change_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each source, country and industry added to a quarter's change in activation rate.

    The effects of a dimension add up to the overall change, so sorting by
    them shows where a drop comes from.
    """
    out = drivers.activation_change_drivers(T.experts(spark, base_dir), T.funnel_events(spark, base_dir))
    return out.orderBy("quarter_label", "dimension", F.col("rate_effect_ppt") + F.col("mix_effect_ppt"))


def activation_break_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The signup day at which activation changed most, overall and for each source, country and industry."""
    out = drivers.activation_break_dates(T.experts(spark, base_dir), T.funnel_events(spark, base_dir))
    return out.orderBy("dimension", F.abs("z_score").desc(), "value")


def pooled_activation_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activation rate pooled over the calendar-year quarters (the z-test's null hypothesis)."""
    return comparison.pooled_activation(T.experts(spark, base_dir), T.funnel_events(spark, base_dir))


def _channel_report(spark: SparkSession, base_dir: str) -> DataFrame:
    i = T.load(spark, base_dir)
    return economics.channel_performance(i.experts, i.funnel_events, i.engagements, i.daily_channel_spend)


def report_channel_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signups, activation, payouts, spend, CAC and LTV:CAC by period and signup source."""
    out = _channel_report(spark, base_dir)
    return out.orderBy(F.col("time_period") != V.ALL_PERIOD, "time_period", F.col("total_signups").desc())


def report_slice_by_period(spark: SparkSession, base_dir: str, period: str = "Q4 2024") -> DataFrame:
    """The channel report's rows of one period (``All`` or one quarter), so nothing is counted twice."""
    out = _channel_report(spark, base_dir).filter(F.col("time_period") == F.lit(period))
    return out.orderBy(F.col("total_signups").desc())


def channel_group_totals(
    spark: SparkSession, base_dir: str, channels: tuple[str, ...] = ("paid_search", "paid_social")
) -> DataFrame:
    """Combined spend, payouts and activations of a set of channels per period."""
    out = economics.channel_group_totals(_channel_report(spark, base_dir), channels)
    return out.orderBy(F.col("time_period") != V.ALL_PERIOD, "time_period")


def report_campaign_analysis(spark: SparkSession, base_dir: str, *, match_channel: bool = False) -> DataFrame:
    """Paid-campaign economics with click-through rate, three per-period rankings and a top-3 label."""
    i = T.load(spark, base_dir)
    out = economics.campaign_analysis(
        i.experts, i.funnel_events, i.engagements, i.daily_channel_spend, match_channel=match_channel
    )
    return out.orderBy(F.col("time_period") != V.ALL_PERIOD, "time_period", "rank_by_volume")


def report_campaign_analysis_channel_matched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign economics with spend matched on channel and campaign name."""
    return report_campaign_analysis(spark, base_dir, match_channel=True)


def campaign_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per period, each campaign's ranks by volume, activation rate and LTV:CAC with its top-3 label."""
    return report_campaign_analysis(spark, base_dir).select(
        "time_period",
        "channel",
        "campaign_name",
        "rank_by_volume",
        "rank_by_activation_rate",
        "rank_by_ltv_cac",
        "top_campaign_flag",
    )


def channel_spend_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Advertising spend per channel, overall and per calendar-year quarter."""
    out = economics.spend_by_period(T.daily_channel_spend(spark, base_dir), ["channel"])
    return out.select("channel", "time_period", F.col("spend_usd").alias("total_spend_usd"))


def campaign_spend_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend, impressions and clicks per campaign name (across channels), overall and per quarter."""
    out = economics.spend_by_period(
        T.daily_channel_spend(spark, base_dir), ["campaign_name"], measures=("spend_usd", "impressions", "clicks")
    )
    return out.select(
        "campaign_name",
        "time_period",
        F.col("spend_usd").alias("total_spend"),
        F.col("impressions").alias("total_impressions"),
        F.col("clicks").alias("total_clicks"),
    )


def unattributed_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend the channel report cannot attribute: no signup of that exact channel in the period."""
    return economics.unattributed_spend(
        T.experts(spark, base_dir), T.daily_channel_spend(spark, base_dir)
    )


def shared_campaign_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign names used by several channels, which a name-only spend match charges to each."""
    return economics.shared_campaign_names(T.daily_channel_spend(spark, base_dir))


def experiment_sizing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Experts and weeks an A/B test on each funnel step needs, from the 2024 signups.

    Every stage has a row even without signups, so there are always five steps.
    """
    counts = funnel.conversion_rates(T.experts(spark, base_dir), T.funnel_events(spark, base_dir)).where(F.col("time_period") != V.ALL_PERIOD)
    stages = F.explode(F.array(*[F.struct(F.lit(order).alias("sort_order"), F.lit(label).alias("stage")) for order, label, _ in V.STAGES]))
    every = spark.range(1).select(stages.alias("s")).select("s.*", F.lit(0).cast("bigint").alias("experts_reached"))
    return funnel.experiment_sizes(counts.select("sort_order", "stage", "experts_reached").unionByName(every)).orderBy("to_sort_order")


def funnel_conversion_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overall funnel per period with step conversion, conversion from signup and drop-off."""
    out = funnel.conversion_rates(T.experts(spark, base_dir), T.funnel_events(spark, base_dir)).drop("_step_ratio")
    return out.orderBy(F.col("time_period") != V.ALL_PERIOD, "time_period", "sort_order")


def funnel_conversion_by_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    """The funnel per period for each paid channel and campaign tag, with step conversion and drop-off.

    Shows at which step a campaign's experts stall, next to its economics in
    the campaign report; an untagged signup counts under ``[untagged]``.
    """
    # copies of a signup row are identical, so the channel filter can run before de-duplication,
    # where it reaches the scan
    paid = T.experts(spark, base_dir).filter(F.col("signup_source").isin(list(V.PAID_CHANNELS)))
    facts = X.expert_facts(paid, T.funnel_events(spark, base_dir)).select(
        "*", F.coalesce(F.col("utm_campaign"), F.lit(V.UNTAGGED_CAMPAIGN)).alias("campaign_name")
    )
    rates = funnel.conversion_rates(None, None, dims=("signup_source", "campaign_name"), facts=facts)
    out = rates.drop("_step_ratio").withColumnRenamed("signup_source", "channel")
    return out.orderBy(
        F.col("time_period") != V.ALL_PERIOD, "time_period", "channel", "campaign_name", "sort_order"
    )


def funnel_bottlenecks(spark: SparkSession, base_dir: str, by: str = "lost") -> DataFrame:
    """The five funnel steps of each period ranked by experts lost (or by lowest step rate)."""
    rates = funnel.conversion_rates(T.experts(spark, base_dir), T.funnel_events(spark, base_dir))
    out = funnel.bottlenecks(rates, by=by)
    return out.orderBy(F.col("time_period") != V.ALL_PERIOD, "time_period", "bottleneck_rank")


def funnel_bottlenecks_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five funnel steps ranked by experts lost within each period and signup source.

    Shows where each channel's experts drop out, which the overall ranking
    blends together.
    """
    dims = ("signup_source",)
    rates = funnel.conversion_rates(T.experts(spark, base_dir), T.funnel_events(spark, base_dir), dims=dims)
    out = funnel.bottlenecks(rates, by="lost", dims=dims)
    return out.orderBy(
        F.col("time_period") != V.ALL_PERIOD, "time_period", F.col("signup_source").asc_nulls_last(), "bottleneck_rank"
    )


def funnel_bottlenecks_by_industry(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five funnel steps ranked by experts lost within each period and industry.

    Shows whether experts of one sector stall at a different step (for
    example verification) than the rest; experts without an industry form
    their own group.
    """
    dims = ("industry",)
    rates = funnel.conversion_rates(T.experts(spark, base_dir), T.funnel_events(spark, base_dir), dims=dims)
    out = funnel.bottlenecks(rates, by="lost", dims=dims)
    return out.orderBy(
        F.col("time_period") != V.ALL_PERIOD, "time_period", F.col("industry").asc_nulls_last(), "bottleneck_rank"
    )


def funnel_bottlenecks_by_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five funnel steps of each period ranked by lowest step conversion rate."""
    return funnel_bottlenecks(spark, base_dir, by="rate")


def weekly_cohorts_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly 60-day activation cohorts split by signup source."""
    out = cohorts.weekly_cohorts(T.experts(spark, base_dir), T.funnel_events(spark, base_dir), by=["signup_source"])
    return out.orderBy(F.col("signup_source").asc_nulls_last(), F.col("signup_week").asc_nulls_last())


def campaign_weekly_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly 60-day activation cohorts per paid channel and campaign tag.

    Shows whether a campaign's experts activate more slowly or only less
    often; untagged signups (NULL campaign) form their own group.
    """
    paid = T.experts(spark, base_dir).filter(F.col("signup_source").isin(list(V.PAID_CHANNELS)))
    out = cohorts.weekly_cohorts(paid, T.funnel_events(spark, base_dir), by=["signup_source", "utm_campaign"])
    return out.orderBy(
        "signup_source", F.col("utm_campaign").asc_nulls_last(), F.col("signup_week").asc_nulls_last()
    )


def approx_days_to_activate_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly cohort percentiles of days to activate from a bounded-memory sketch."""
    out = cohorts.approx_weekly_percentiles(T.experts(spark, base_dir), T.funnel_events(spark, base_dir))
    return out.orderBy(F.col("signup_week").asc_nulls_last())


def stage_transition_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 90th-percentile days between consecutive funnel stages per period and signup source."""
    out = funnel.stage_transition_times(T.experts(spark, base_dir), T.funnel_events(spark, base_dir))
    return out.orderBy(F.col("time_period") != V.ALL_PERIOD, "time_period", F.col("signup_source").asc_nulls_last(), "sort_order")
