"""What experts are paid as time passes since their signup.

Payouts are first summed per expert and day, so that an expert with very many
payouts is a few rows before the join with the signups.  After the join they
are summed per source and age, which leaves one row per day at most; running
totals and curves are taken over those.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acqlens.functions import columns as C
from acqlens.functions import vocabulary as V
from acqlens.operators import facts as X
from acqlens.operators import periods as P
from acqlens.operators.economics import spend_by_period
from acqlens.operators.joins import join_null_safe
from acqlens.sources.storage import materialize

#: Payouts are known up to the day before this one.
PAID_UNTIL = dt.date(2025, 7, 1)
MONTHS = 12
MONTH_DAYS = 30


def _signups(experts: DataFrame) -> DataFrame:
    return P.with_quarter(X.distinct_experts(experts.select("expert_id", "signup_date", "signup_source")))


def aged_payouts(signups: DataFrame, payouts: DataFrame) -> DataFrame:
    """Payouts per expert and day with the signup's columns and ``age``, the days from signup to payout.

    Payouts without amount or date, and those to experts without a signup row
    or date, are left out.  A payout before the signup has a negative age.
    """
    paid = payouts.filter(F.col("expert_id").isNotNull() & F.col("payout_amount").isNotNull() & F.col("payout_date").isNotNull())
    daily = paid.groupBy("expert_id", "payout_date").agg(F.sum("payout_amount").alias("amount"))
    dated = signups.filter(F.col("signup_date").isNotNull())
    return dated.join(daily, "expert_id").withColumn("age", F.date_diff("payout_date", F.col("signup_date").cast("date")))


def payback_days(
    experts: DataFrame, payouts: DataFrame, spend: DataFrame, periods: Iterable[str] = V.DEFAULT_PERIODS
) -> DataFrame:
    """The age at which payouts to a channel's experts first add up to the channel's spend, per period.

    One row per period and source that has experts and positive spend.
    Payouts before the signup count at age 0.  ``payback_days`` is NULL when
    the spend is never reached; reversals after the first time change nothing.
    """
    periods = list(periods)
    signups = _signups(experts)
    held = P.explode_periods(signups.select("signup_source", "quarter_label").distinct(), periods=periods)
    groups = held.select("time_period", "signup_source").distinct()
    target = spend_by_period(spend, ["channel"], periods).filter("spend_usd > 0").select(
        "time_period", F.col("channel").alias("signup_source"), F.col("spend_usd").alias("total_spend_usd")
    )
    by_age = aged_payouts(signups, payouts).groupBy(
        "signup_source", "quarter_label", F.greatest("age", F.lit(0)).alias("age")
    ).agg(F.sum("amount").alias("amount"))
    by_age = P.explode_periods(by_age, periods=periods).groupBy("time_period", "signup_source", "age").agg(
        F.sum("amount").alias("amount")
    )
    keys = ["time_period", "signup_source"]
    until = Window.partitionBy(*keys).orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ages = groups.join(target, keys).join(by_age.withColumn("paid", F.sum("amount").over(until)), keys, "left")
    return ages.groupBy(*keys, "total_spend_usd").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(C.MONEY_TYPE).alias("total_payouts"),
        F.min(F.when(F.col("paid") >= F.col("total_spend_usd"), F.col("age"))).cast("int").alias("payback_days"),
    ).select(*keys, F.col("total_spend_usd").cast(C.MONEY_TYPE).alias("total_spend_usd"), "total_payouts", "payback_days")


def _observed_months(as_of: dt.date) -> Column:
    """Whole months from signup to ``as_of``, at most MONTHS."""
    days = F.date_diff(F.lit(as_of), F.col("signup_date").cast("date"))
    return F.least(F.floor(days / MONTH_DAYS), F.lit(MONTHS)).cast("int")


def value_by_month(experts: DataFrame, payouts: DataFrame, as_of: dt.date = PAID_UNTIL) -> DataFrame:
    """Experts and what they were paid until each month since signup, by source, signup quarter and months observed.

    Columns: ``signup_source``, ``quarter_label``, ``observed``, ``month``
    (1 to ``observed``), ``experts`` and ``amount`` (payouts younger than
    ``month`` months).  Experts observed for less than a month have no row.
    """
    dated = _signups(experts).filter(F.col("signup_date").isNotNull())
    signups = dated.withColumn("observed", _observed_months(as_of)).filter("observed >= 1")
    keys = ["signup_source", "quarter_label", "observed"]
    counted = signups.select(*keys, F.lit(1).alias("first"), F.lit(1).alias("experts"), F.lit(0).cast(C.MONEY_TYPE).alias("amount"))
    first = F.greatest(F.floor(F.col("age") / MONTH_DAYS) + 1, F.lit(1)).cast("int")
    paid = aged_payouts(signups, payouts).select(*keys, first.alias("first"), F.lit(0).alias("experts"), "amount")
    steps = counted.unionByName(paid.filter("first <= observed")).groupBy(*keys, "first").agg(
        F.sum("experts").alias("experts"), F.sum("amount").alias("amount")
    )
    # what is paid in one month also counts in all later ones
    months = steps.withColumn("month", F.explode(F.sequence("first", "observed")))
    return months.groupBy(*keys, "month").agg(F.sum("experts").alias("experts"), F.sum("amount").alias("amount"))


def lifetime_value_curves(experts: DataFrame, payouts: DataFrame, as_of: dt.date = PAID_UNTIL) -> DataFrame:
    """Payouts per expert until each month since signup, by source, over the experts observed that long."""
    out = value_by_month(experts, payouts, as_of).groupBy("signup_source", "month").agg(
        F.sum("experts").cast("bigint").alias("experts"), F.sum("amount").cast(C.MONEY_TYPE).alias("total_payout")
    )
    # both are exact decimals, so the quotient is rounded only once
    per_expert = F.round(F.col("total_payout") / F.col("experts").cast("decimal(18,0)"), 2).cast("double")
    return out.withColumn("payout_per_expert", per_expert)


def projected_lifetime_value(
    experts: DataFrame, payouts: DataFrame, spend: DataFrame, as_of: dt.date = PAID_UNTIL, periods: Iterable[str] = V.DEFAULT_PERIODS
) -> DataFrame:
    """Payouts of each signup quarter projected to a full year, and their ratio to the quarter's spend, by source.

    Payouts grow from one month to the next as they did for all of the
    source's experts who were observed that long; where that can't be told,
    they stay.  The ratio is NULL unless spend is positive.
    """
    periods = list(periods)
    # a few rows for each source and quarter, used for the growth and for what it is applied to
    months = materialize(value_by_month(experts, payouts, as_of))
    sums = months.groupBy("signup_source", "month").agg(
        F.sum("amount").alias("paid"), F.sum(F.when(F.col("observed") > F.col("month"), F.col("amount"))).alias("still_observed")
    )
    before = F.lag("still_observed").over(Window.partitionBy("signup_source").orderBy("month"))
    growth = F.when((F.col("paid") > 0) & (before > 0), F.col("paid").cast("double") / before.cast("double")).otherwise(1.0)
    # at most MONTHS entries a source
    grown = sums.withColumn("growth", growth).groupBy("signup_source").agg(
        F.sort_array(F.collect_list(F.struct("month", "growth"))).alias("steps")
    )
    latest = months.filter((F.col("month") == F.col("observed")) & F.col("quarter_label").isin(periods))
    later = F.filter("steps", lambda s: s["month"] > F.col("observed"))
    factor = F.aggregate(later, F.lit(1.0), lambda product, s: product * s["growth"])
    out = join_null_safe(latest, grown, ["signup_source"]).groupBy("signup_source", "quarter_label").agg(
        F.sum("experts").cast("bigint").alias("experts"),
        F.sum("amount").cast(C.MONEY_TYPE).alias("observed_payout"),
        F.sum(F.col("amount").cast("double") * factor).alias("projected_payout"),
    )
    spent = spend_by_period(spend, ["channel"], periods).select(
        F.col("channel").alias("signup_source"), F.col("time_period").alias("quarter_label"), F.col("spend_usd").alias("total_spend_usd")
    )
    out = out.join(spent, ["signup_source", "quarter_label"], "left").withColumn(
        "total_spend_usd", F.coalesce("total_spend_usd", F.lit(0)).cast(C.MONEY_TYPE)
    )
    ratio = F.when(F.col("total_spend_usd") > 0, C.ratio("projected_payout", "total_spend_usd"))
    return out.withColumn("projected_ltv_cac", ratio)
