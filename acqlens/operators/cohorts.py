"""Weekly signup cohorts: activation within a window and speed to activate.

An expert's days to activate run from signup to its *earliest* non-null
engagement time, in signed fractional days.  It counts as activated in the
window when that value lies between 0 and ``window_days`` inclusive and it
was never rejected; an engagement before signup therefore disqualifies a
later one.  Percentiles are exact and computed without gathering a week into
one task (see :mod:`acqlens.operators.ordering`); an approximate variant
keeps a fixed-size sketch per group instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acqlens.functions import columns as C
from acqlens.functions import vocabulary as V
from acqlens.operators import facts as X
from acqlens.operators import ordering as O
from acqlens.operators.joins import join_null_safe
from acqlens.sources.storage import materialize

PERCENTILE_NAMES = ("median_days_to_activate", "p75_days_to_activate", "p90_days_to_activate")


def cohort_rows(
    experts: DataFrame | None,
    events: DataFrame | None,
    *,
    window_days: int = V.ACTIVATION_WINDOW_DAYS,
    null_aware_rejection: bool = False,
    facts: DataFrame | None = None,
    dims: Sequence[str] = ("signup_source",),
) -> DataFrame:
    """One row per distinct expert with ``dims``, ``signup_week``, ``days_raw`` and ``in_window`` (0/1)."""
    f = facts if facts is not None else X.expert_facts(experts, events)
    days = C.elapsed_days("signup_date", "activated_at")
    ok = F.col("activated_at").isNotNull() & days.between(0, window_days) & (F.col("was_rejected") == 0)
    if null_aware_rejection:
        ok = ok & ~X.null_id_rejection(events)
    return f.select(
        "expert_id",
        *dims,
        C.week_start("signup_date").alias("signup_week"),
        days.alias("days_raw"),
        C.flag(ok).alias("in_window"),
    )


def _weekly_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.count("expert_id").alias("cohort_size"),
        F.sum("in_window").cast("bigint").alias("activated_count"),
        F.avg(F.when(F.col("in_window") == 1, F.col("days_raw"))).alias("_avg_days"),
    )


def weekly_cohorts(
    experts: DataFrame | None,
    events: DataFrame | None,
    *,
    by: Sequence[str] = (),
    window_days: int = V.ACTIVATION_WINDOW_DAYS,
    quantiles: Sequence[float] = V.COHORT_PERCENTILES,
    null_aware_rejection: bool = False,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Per signup week (and ``by`` columns): size, activations in window, rate, mean and percentiles.

    ``wow_activation_rate_change_ppt`` is this week's rounded rate minus the
    rounded rate of the previous existing week of the same ``by`` group
    (weeks ascending, the NULL week last).  The window over weeks runs after
    aggregation, on one row per week.
    """
    rows = cohort_rows(
        experts,
        events,
        window_days=window_days,
        null_aware_rejection=null_aware_rejection,
        facts=facts,
        dims=tuple(dict.fromkeys(("signup_source", *by))),
    )
    # The counts and the percentiles both read the per-expert rows; writing them once to the
    # shared checkpoint folder keeps the event log from being aggregated twice.
    rows = materialize(rows)
    keys = [*by, "signup_week"]
    counts = _weekly_counts(rows, keys)
    active = rows.filter(F.col("in_window") == 1)
    pct = O.exact_percentiles(active, keys, "days_raw", quantiles, PERCENTILE_NAMES)
    out = join_null_safe(counts, pct, keys, "left")
    rate = C.round_half_up(C.percent("activated_count", "cohort_size", None), 2)
    out = out.withColumn("_rate", rate)
    w = Window.partitionBy(*by).orderBy(F.col("signup_week").asc_nulls_last()) if by else Window.orderBy(
        F.col("signup_week").asc_nulls_last()
    )
    out = out.withColumn("_wow", F.col("_rate") - F.lag("_rate").over(w))
    return out.select(
        *keys,
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        "activated_count",
        C.round_double("_avg_days", 1).alias("avg_days_to_activate"),
        F.col("_rate").cast("double").alias("activation_rate_pct"),
        *[C.round_double(n, 1).alias(n) for n in PERCENTILE_NAMES],
        C.round_double("_wow", 2).alias("wow_activation_rate_change_ppt"),
    )


def approx_weekly_percentiles(
    experts: DataFrame,
    events: DataFrame,
    *,
    window_days: int = V.ACTIVATION_WINDOW_DAYS,
    quantiles: Sequence[float] = V.COHORT_PERCENTILES,
    accuracy: int = 10000,
) -> DataFrame:
    """Weekly sizes and activations with approximate percentiles of days to activate.

    ``percentile_approx`` keeps a mergeable sketch of bounded size per week,
    so its memory does not grow with the week; with the default accuracy the
    returned value's rank is within ``n / accuracy`` of the exact rank.
    """
    rows = cohort_rows(experts, events, window_days=window_days)
    days_in = F.when(F.col("in_window") == 1, F.col("days_raw"))
    agg = rows.groupBy("signup_week").agg(
        F.count("expert_id").cast("bigint").alias("cohort_size"),
        F.sum("in_window").cast("bigint").alias("activated_count"),
        F.percentile_approx(days_in, list(quantiles), accuracy).alias("_p"),
    )
    names = [f"approx_p{int(round(q * 100))}" for q in quantiles]
    return agg.select(
        "signup_week", "cohort_size", "activated_count", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)]
    )


def weekly_activation(
    facts: DataFrame, *, by: Sequence[str] = (), window_days: int = V.ACTIVATION_WINDOW_DAYS
) -> DataFrame:
    """Per signup week (and ``by`` columns): cohort size, activations within the window and the rate.

    The counting half of :func:`weekly_cohorts`, for callers that keep it
    current incrementally and need no percentiles.
    """
    keys = [*by, "signup_week"]
    counts = _weekly_counts(cohort_rows(None, None, window_days=window_days, facts=facts), keys)
    rate = C.round_half_up(C.percent("activated_count", "cohort_size", None), 2)
    return counts.select(
        *keys,
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        "activated_count",
        rate.cast("double").alias("activation_rate_pct"),
    )
