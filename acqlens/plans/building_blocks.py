"""Per-expert building blocks that every report shares, as jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acqlens.operators import facts, periods
from acqlens.sources import tables as T


def rejected_experts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct experts rejected at any time, with their first rejection time and rejection count."""
    return facts.rejected_experts(T.funnel_events(spark, base_dir))


def first_activation_per_expert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest engagement time of each expert and its number of engagement rows."""
    return facts.first_activation(T.funnel_events(spark, base_dir))


def activated_experts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Experts with an engagement event and no rejection event."""
    return facts.activated_experts(T.funnel_events(spark, base_dir))


def expert_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total and count of non-null payouts per expert id of the payout table."""
    return facts.expert_ltv(T.engagements(spark, base_dir))


def expert_period_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each expert under ``All`` and under its calendar-year signup quarter."""
    return periods.period_membership(T.experts(spark, base_dir))


def expert_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-expert fact table (dimensions, stage flags, rejection, activation, payouts)."""
    i = T.load(spark, base_dir)
    return facts.expert_facts_table(i.experts, i.funnel_events, i.engagements)


def expert_facts_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-expert facts once per period the expert belongs to, period first."""
    f = expert_facts(spark, base_dir)
    rows = periods.explode_periods(periods.with_quarter(f).withColumnRenamed("signup_quarter", "_q"))
    return rows.select("time_period", *[F.col(c) for c in f.columns])
