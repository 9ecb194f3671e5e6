"""Experts' milestones in time: whether they follow the order of the funnel, and where experts stopped."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acqlens.functions import columns as C
from acqlens.functions import vocabulary as V
from acqlens.operators import facts as X
from acqlens.operators import periods as P


def stage_times(events: DataFrame) -> DataFrame:
    """Per expert: whether each stage has an event (``_has1`` to ``_has6``), its earliest time (``_at1``...), and rejection.

    Minima and maxima are combined before the shuffle, so an expert with very
    many events is one row in it.
    """
    aggs = [F.max(F.col("event_name") == V.REJECTION).alias("_rejected"), F.min(F.when(F.col("event_name") == V.REJECTION, F.col("event_timestamp"))).alias("_rejected_at")]
    for order, _, name in V.STAGES:
        is_stage = F.col("event_name") == name
        aggs += [F.max(is_stage).alias(f"_has{order}"), F.min(F.when(is_stage, F.col("event_timestamp"))).alias(f"_at{order}")]
    return X.funnel_rows(events).groupBy("expert_id").agg(*aggs)


def funnel_sequence_audit(experts: DataFrame, events: DataFrame, periods: Iterable[str] = V.DEFAULT_PERIODS) -> DataFrame:
    """Experts per period and stage whose milestones contradict the order of the funnel.

    ``experts_with_event`` counts experts with an event of the stage, rejected
    or not.  Of these, ``missing_previous`` lack the stage before,
    ``before_previous`` have an earlier time than at the stage before,
    ``before_signup`` one earlier than their signup date, and ``was_rejected``
    were rejected at some time.  A missing time is neither earlier nor later.
    """
    signups = P.with_quarter(X.distinct_experts(experts.select("expert_id", "signup_date")))
    timed = signups.join(stage_times(events), "expert_id", "left")

    def count(*conditions):
        condition = conditions[0]
        for more in conditions[1:]:
            condition = condition & more
        return F.sum(C.flag(condition)).cast("bigint")

    measures = ("experts_with_event", "missing_previous", "before_previous", "before_signup", "was_rejected")
    aggs = []
    for order, _, _ in V.STAGES:
        has, at = F.col(f"_has{order}"), F.col(f"_at{order}")
        previous = f"{order - 1}"
        counts = (
            count(has),
            count(has, ~F.coalesce(f"_has{previous}", F.lit(False))) if order > 1 else None,
            count(at < F.col(f"_at{previous}")) if order > 1 else None,
            count(at < F.col("signup_date")),
            count(has, F.col("_rejected")),
        )
        aggs += [c.alias(f"{m}{order}") for m, c in zip(measures, counts) if c is not None]
    # counted per quarter first, so each expert is one row however many periods it belongs to
    quarterly = timed.groupBy("quarter_label").agg(*aggs)
    names = [c for c in quarterly.columns if c != "quarter_label"]
    periodic = P.explode_periods(quarterly, periods=periods).groupBy("time_period").agg(*[F.sum(c).alias(c) for c in names])
    stages = [
        F.struct(
            F.lit(order).alias("sort_order"), F.lit(label).alias("stage"),
            *[(F.col(f"{m}{order}") if f"{m}{order}" in names else F.lit(None)).cast("bigint").alias(m) for m in measures],
        )
        for order, label, _ in V.STAGES
    ]
    return periodic.select("time_period", F.explode(F.array(*stages)).alias("_s")).select("time_period", "_s.*")


#: Stalled experts are judged by what comparable ones did in this many further days.
OUTLOOK_DAYS = 30
AS_OF = dt.datetime(2025, 1, 1)


def _stays(timed: DataFrame, now) -> DataFrame:
    """One row per expert and stage reached: ``sort_order``, days since then, days until its end, and whether it ended in a move.

    A stay ends with the earliest time of a higher stage, which is a move, or
    with an earlier rejection.  ``days_stayed`` is NULL while it lasts.
    """
    rows = []
    for order, _, _ in V.STAGES:
        at = F.col(f"_at{order}")
        higher = [F.col(f"_at{k}") for k, _, _ in V.STAGES if k > order]
        none = F.lit(None).cast("timestamp_ntz")
        moved_at = F.least(*higher, none) if higher else none
        rows.append(F.struct(
            F.lit(order).alias("sort_order"),
            F.floor(C.elapsed_days(at, now)).cast("int").alias("days_ago"),
            F.floor(C.elapsed_days(at, F.least(moved_at, F.col("_rejected_at")))).cast("int").alias("days_stayed"),
            (moved_at.isNotNull() & (F.col("_rejected_at").isNull() | (moved_at <= F.col("_rejected_at")))).alias("moved"),
        ))
    return timed.select("expert_id", F.explode(F.array(*rows)).alias("_s")).select("expert_id", "_s.*").filter("days_ago IS NOT NULL")


def _outlook(stays: DataFrame, days: int) -> DataFrame:
    """Per stage and days waited ``w``: comparable experts, and those who moved on before ``w + days``.

    An expert is comparable for every ``w`` up to a last one, and among those
    who moved for the ``w`` of one interval.  So each adds and takes away one at
    the ends of its intervals, and running sums over ``w`` give the counts:
    what is sorted is one row per stage and day, not per expert.
    """
    spans = stays.withColumn("_last", F.least(F.col("days_ago") - days, "days_stayed")).filter("_last >= 0")
    first_moved = F.greatest(F.col("days_stayed") - days + 1, F.lit(0))
    counts_move = F.col("moved") & (first_moved <= F.col("_last"))
    one, none = F.lit(1), F.lit(0)
    steps = F.array(
        F.struct(F.lit(0).alias("days_waiting"), one.alias("comparable"), none.alias("moved_on")),
        F.struct((F.col("_last") + 1).alias("days_waiting"), (-one).alias("comparable"), none.alias("moved_on")),
        F.struct(F.coalesce(first_moved, none).alias("days_waiting"), none.alias("comparable"), C.flag(counts_move).alias("moved_on")),
        F.struct((F.col("_last") + 1).alias("days_waiting"), none.alias("comparable"), (-C.flag(counts_move)).alias("moved_on")),
    )
    sums = [F.sum(c).alias(c) for c in ("comparable", "moved_on")]
    changes = spans.select("sort_order", F.inline(steps)).groupBy("sort_order", "days_waiting").agg(*sums)
    until = Window.partitionBy("sort_order").orderBy("days_waiting")
    running = changes.select(
        "sort_order", "days_waiting", F.lead("days_waiting").over(until).alias("_next"),
        *[F.sum(c).over(until.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias(c) for c in ("comparable", "moved_on")],
    )
    # the counts hold until the next change; behind the last one nobody is comparable
    days_held = F.explode(F.sequence("days_waiting", F.col("_next") - 1))
    return running.filter("_next IS NOT NULL").select("sort_order", days_held.alias("days_waiting"), "comparable", "moved_on")


def stalled_experts(experts: DataFrame, events: DataFrame, as_of: dt.datetime = AS_OF, days: int = OUTLOOK_DAYS) -> DataFrame:
    """Experts who stopped short of activation, how long they have waited, and how many like them still moved on.

    An expert is listed at the highest stage it has a time for, unless it was
    rejected or activated.  Comparable experts reached that stage early enough
    to be seen for ``days`` more than it has waited, and stayed at least as
    long; ``moved_on_pct`` of them moved on within those ``days``.  What
    happened from ``as_of`` on is ignored.
    """
    now = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    signups = X.distinct_experts(experts).filter(F.col("signup_date").isNull() | (F.col("signup_date") < now))
    known = events.filter(F.col("event_timestamp").isNull() | (F.col("event_timestamp") < now))
    timed = signups.join(stage_times(known), "expert_id", "left").withColumn("_at1", F.col("signup_date"))
    stays = _stays(timed, now)
    open_ = timed.filter(~F.coalesce("_has6", F.lit(False)) & ~F.coalesce("_rejected", F.lit(False)))
    reached = [F.when(F.col(f"_at{k}").isNotNull(), F.struct(F.lit(k).alias("k"), F.col(f"_at{k}").alias("at"))) for k, _, _ in V.STAGES]
    waiting = open_.withColumn("_top", F.coalesce(*reversed(reached))).filter(F.col("_top").isNotNull()).select(
        "expert_id", "signup_source", "country", "industry", F.col("_top.k").alias("sort_order"),
        F.element_at(F.array(*[F.lit(label) for _, label, _ in V.STAGES]), F.col("_top.k")).alias("stage"),
        F.floor(C.elapsed_days(F.col("_top.at"), now)).cast("int").alias("days_waiting"),
    )
    out = waiting.join(_outlook(stays, days), ["sort_order", "days_waiting"], "left")
    return out.select(
        "expert_id", "signup_source", "country", "industry", "sort_order", "stage", "days_waiting",
        F.coalesce("comparable", F.lit(0)).cast("bigint").alias("comparable_experts"),
        C.percent("moved_on", "comparable", None).alias("moved_on_pct"),
    )
