"""Expert quality beyond activation: payout frequency and deciles, tenure-weighted value, survival.

Deciles need each value's standing among all experts.  Instead of a global
window (one task for the whole table), the cut points are read at exact
positions of a range-partitioned sort (:mod:`acqlens.operators.ordering`) and
compared with every value; nine numbers per group decide every decile.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acqlens.functions import columns as C
from acqlens.functions import vocabulary as V
from acqlens.operators import facts as X
from acqlens.operators import ordering as O
from acqlens.operators import periods as P
from acqlens.operators.joins import join_null_safe
from acqlens.sources.storage import materialize

DEFAULT_AS_OF = dt.datetime(2025, 1, 1)


def paid_experts(experts: DataFrame, engagements: DataFrame) -> DataFrame:
    """Experts of ``experts`` with at least one non-null payout: count and sum of their payouts."""
    ltv = X.expert_ltv(engagements).filter(F.col("payout_count") > 0)
    ex = X.distinct_experts(experts).select("expert_id", "signup_source")
    return ex.join(ltv, "expert_id", "inner")


def quality_segments(experts: DataFrame, engagements: DataFrame) -> DataFrame:
    """Per paid expert: payout count and total, one-and-done or repeat, and payout decile.

    With ``N`` paid experts and ``s`` of them paid strictly less, the decile
    is ``1 + floor(10 s / N)``, so ties share a decile.  Equivalently the
    decile is 1 plus the number of cut points ``v[ceil(k N / 10) - 1]``
    (k = 1..9, sorted ascending) that the value exceeds; those nine values
    are read at exact positions and attached as one scalar subquery.
    """
    # the cut points and the per-expert rows both read the paid experts; build them once
    paid = materialize(paid_experts(experts, engagements))
    value = F.col("total_payout").cast("double")
    cuts = _cut_points(paid.select(value.alias("_v")), [], "_v", range(1, 10), 10)
    cut_array = cuts.select(F.array(*[F.col(f"_cut{k}") for k in range(9)])).scalar()
    exceeded = sum((F.when(value > cut_array[k], F.lit(1)).otherwise(F.lit(0)) for k in range(9)), F.lit(0))
    return paid.select(
        "expert_id",
        "signup_source",
        F.col("payout_count").cast("bigint").alias("payout_count"),
        "total_payout",
        F.when(F.col("payout_count") == 1, F.lit("one_and_done")).otherwise(F.lit("repeat")).alias("earner_type"),
        (F.lit(1) + exceeded).cast("int").alias("payout_decile"),
    )


def _cut_points(
    df: DataFrame, group_cols: Sequence[str], value_col: str, numerators: Iterable[int], denominator: int
) -> DataFrame:
    """Per group, the values at 0-based positions ``ceil(k n / d) - 1`` of the ascending order, with ``n``."""
    pos = O.with_positions(df, group_cols, [F.col(value_col).asc()])
    wanted = O.rank_positions(F.col(O.SIZE), numerators, denominator)
    hit = None
    for w in wanted:
        c = F.col(O.POS) == w
        hit = c if hit is None else hit | c
    picked = pos.filter(hit)
    aggs = [F.max(F.when(F.col(O.POS) == w, F.col(value_col))).alias(f"_cut{i}") for i, w in enumerate(wanted)]
    aggs.append(F.max(O.SIZE).alias("_size"))
    return picked.groupBy(*group_cols).agg(*aggs)


def channel_quality_mix(segments: DataFrame) -> DataFrame:
    """Per signup source: experts and payouts by payout decile and earner type, with the share of the source."""
    cells = segments.groupBy("signup_source", "payout_decile", "earner_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("experts"),
        F.sum("total_payout").cast(C.MONEY_TYPE).alias("total_payout"),
    )
    per_source = Window.partitionBy("signup_source")
    return cells.withColumn(
        "share_of_source_pct", C.percent(F.col("experts"), F.sum("experts").over(per_source))
    )


def approx_payout_deciles(experts: DataFrame, engagements: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per signup source, approximate decile cut points of lifetime payouts from a bounded sketch."""
    paid = paid_experts(experts, engagements)
    fractions = [k / 10 for k in range(1, 10)]
    agg = paid.groupBy("signup_source").agg(
        F.percentile_approx(F.col("total_payout").cast("double"), fractions, accuracy).alias("_cuts"),
        F.count(F.lit(1)).cast("bigint").alias("experts"),
    )
    return agg.select(
        "signup_source",
        F.posexplode("_cuts").alias("_i", "cut_point"),
        "experts",
    ).select("signup_source", (F.col("_i") + 1).cast("int").alias("decile"), "cut_point", "experts")


def _moment(when: dt.datetime) -> Column:
    """``when`` as a timestamp without a zone, whatever the session's time zone."""
    return F.lit(when.isoformat(sep=" ")).cast("timestamp_ntz")


def tenure_weighted_ltv(experts: DataFrame, engagements: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Payouts per expert-year of tenure by signup source, for experts signed up before ``as_of``."""
    ex = X.distinct_experts(experts).filter(F.col("signup_date") < _moment(as_of))
    ltv = X.expert_ltv(engagements).select("expert_id", "total_payout")
    rows = ex.join(ltv, "expert_id", "left").select(
        "signup_source",
        "expert_id",
        F.coalesce("total_payout", F.lit(0)).alias("total_payout"),
        (C.elapsed_days("signup_date", _moment(as_of)) / F.lit(365.0)).alias("_years"),
    )
    out = rows.groupBy("signup_source").agg(
        F.count("expert_id").cast("bigint").alias("experts"),
        F.sum("total_payout").cast(C.MONEY_TYPE).alias("total_payout"),
        F.sum("_years").alias("expert_years"),
    )
    return out.withColumn("payout_per_expert_year", C.round_double(C.ratio("total_payout", "expert_years"), 2))


def survival_curves(
    experts: DataFrame,
    events: DataFrame,
    *,
    as_of: dt.datetime = DEFAULT_AS_OF,
    horizon_days: int = 90,
    by: Sequence[str] = ("signup_source",),
) -> DataFrame:
    """Kaplan-Meier share of each group's experts not yet activated, per day since signup.

    An expert activates on day ``max(0, floor(T))`` where ``T`` is the
    fractional days to its earliest engagement (never-rejected experts only);
    everyone else, and activations after ``as_of``, is censored on day
    ``floor`` of its days to ``as_of``.  Experts are reduced to (group, day,
    event) counts before any window; the product over days runs on at most
    ``horizon + 1`` rows per group.
    """
    cutoff = _moment(as_of)
    f = X.expert_facts(experts, events).filter(F.col("signup_date").isNotNull() & (F.col("signup_date") < cutoff))
    t_act = C.elapsed_days("signup_date", "activated_at")
    t_cens = C.elapsed_days("signup_date", cutoff)
    activates = (F.col("is_activated") == 1) & F.col("activated_at").isNotNull() & (F.col("activated_at") <= cutoff)
    per_expert = f.select(
        *by,
        F.when(activates, F.greatest(F.floor(t_act), F.lit(0))).otherwise(F.floor(t_cens)).cast("int").alias("_day"),
        C.flag(activates).alias("_event"),
    )
    # the day counts (a few rows per group) feed both the group totals and the day grid; writing
    # them once keeps the event log from being aggregated twice
    counts = materialize(
        per_expert.groupBy(*by, "_day").agg(
            F.sum("_event").cast("bigint").alias("activated_on_day"),
            F.sum(F.lit(1) - F.col("_event")).cast("bigint").alias("censored_on_day"),
        )
    )
    totals = counts.groupBy(*by).agg(F.sum(F.col("activated_on_day") + F.col("censored_on_day")).alias("_total"))
    grid = totals.select(*by, "_total", F.explode(F.sequence(F.lit(0), F.lit(horizon_days))).alias("day"))
    full = join_null_safe(grid, counts.withColumnRenamed("_day", "day"), [*by, "day"], "left").fillna(
        {"activated_on_day": 0, "censored_on_day": 0}
    )
    w_day = Window.partitionBy(*by).orderBy("day")
    left_before = F.sum(F.col("activated_on_day") + F.col("censored_on_day")).over(
        w_day.rowsBetween(Window.unboundedPreceding, -1)
    )
    full = full.withColumn("at_risk", (F.col("_total") - F.coalesce(left_before, F.lit(0))).cast("bigint"))
    step = F.when(
        F.col("at_risk") > 0,
        F.lit(1.0) - F.col("activated_on_day").cast("double") / F.col("at_risk").cast("double"),
    ).otherwise(F.lit(1.0))
    survival = F.product(step).over(w_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return full.select(
        *by,
        F.col("day").cast("int").alias("day"),
        "at_risk",
        "activated_on_day",
        "censored_on_day",
        survival.alias("survival"),
    )


def approx_distinct_signups(experts: DataFrame, periods: Iterable[str] = V.DEFAULT_PERIODS, log_entries: int = 14) -> DataFrame:
    """Approximate distinct signups per period and source from a theta sketch.

    The sketch is merged map-side, so repeated rows never change it and its
    memory per group is fixed.  It keeps up to ``2 ** log_entries`` hashes:
    smaller groups are counted exactly, larger ones with a relative standard
    error of about ``2 ** (-log_entries / 2)``, under 1 % by default.
    """
    rows = P.explode_periods(P.with_quarter(experts.filter(F.col("expert_id").isNotNull())), periods=periods)
    return rows.groupBy("time_period", "signup_source").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("expert_id", log_entries)).cast("bigint").alias("approx_signups")
    )
