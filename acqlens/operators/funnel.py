"""Funnel reports: experts reaching each stage, conversion between stages, bottlenecks.

A stage is reached when the expert has at least one event of the stage's
exact name; event order, times and repeats are ignored, so a later stage can
exceed an earlier one.  A rejection at any time removes the expert from the
Verified and Activated stages.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acqlens.functions import columns as C
from acqlens.functions import vocabulary as V
from acqlens.operators import facts as X
from acqlens.operators import ordering as O
from acqlens.operators import periods as P
from acqlens.operators.joins import join_null_safe
from acqlens.sources.storage import materialize

FUNNEL_DIMENSIONS = ("signup_source", "country", "industry")


def _stage_count_columns() -> list:
    """Per-stage sums over expert rows; stages 5 and 6 skip rejected experts."""
    cols = []
    for order, _, name in V.STAGES:
        flag = F.col(X.STAGE_FLAG_COLUMNS[name])
        if order in V.STAGES_CANCELLED_BY_REJECTION:
            flag = F.when(F.col("was_rejected") == 0, flag).otherwise(F.lit(0))
        cols.append(F.sum(flag).cast("bigint").alias(f"_stage{order}"))
    return cols


def stage_counts(
    experts: DataFrame | None,
    events: DataFrame | None,
    dims: Sequence[str] = FUNNEL_DIMENSIONS,
    periods: Iterable[str] = V.DEFAULT_PERIODS,
    facts: DataFrame | None = None,
) -> DataFrame:
    """One row per (time_period, *dims) holding experts, with ``_stage1``..``_stage6`` counts.

    ``facts`` (the per-expert fact table) replaces ``experts`` and ``events`` when given.
    """
    f = facts if facts is not None else X.expert_facts(experts, events)
    f = P.explode_periods(P.with_quarter(f), periods=periods)
    return f.groupBy("time_period", *dims).agg(*_stage_count_columns())


def _unpivot_stages(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Six rows per input row with stage order, label, count, previous count and stage-1 count.

    Built with one ``explode`` over an array of structs, so the previous-stage
    and signup columns need no window or extra shuffle.
    """
    rows = []
    for order, label, _ in V.STAGES:
        prev = F.col(f"_stage{order - 1}") if order > 1 else F.lit(None).cast("bigint")
        rows.append(
            F.struct(
                F.lit(order).alias("sort_order"),
                F.lit(label).alias("stage"),
                F.col(f"_stage{order}").alias("experts_reached"),
                prev.alias("prev_stage_count"),
                F.col("_stage1").alias("signup_total"),
            )
        )
    return counts.select(*keys, F.explode(F.array(*rows)).alias("_s")).select(*keys, "_s.*")


def funnel_conversion(
    experts: DataFrame | None,
    events: DataFrame | None,
    periods: Iterable[str] = V.DEFAULT_PERIODS,
    *,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Experts reaching each stage by period, signup source, country and industry.

    Six rows per group holding at least one expert, zero counts included;
    group values are raw text and NULL is a value of its own.
    """
    keys = ["time_period", *FUNNEL_DIMENSIONS]
    return _unpivot_stages(stage_counts(experts, events, FUNNEL_DIMENSIONS, periods, facts), keys)


def conversion_rates(
    experts: DataFrame | None,
    events: DataFrame | None,
    dims: Sequence[str] = (),
    periods: Iterable[str] = V.DEFAULT_PERIODS,
    *,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Stage counts summed over everything but ``dims``, with step and overall conversion and drop-off.

    ``step_conversion_pct`` is ``100 * reached / previous``, ``overall_conversion_pct``
    is ``100 * reached / stage 1`` (2 decimals, NULL on a zero divisor) and
    ``drop_off`` is ``previous - reached`` (negative when a later stage is larger).
    """
    keys = ["time_period", *dims]
    out = _unpivot_stages(stage_counts(experts, events, dims, periods, facts), keys)
    out = out.withColumn("step_conversion_pct", C.percent("experts_reached", "prev_stage_count"))
    out = out.withColumn("overall_conversion_pct", C.percent("experts_reached", "signup_total"))
    out = out.withColumn("drop_off", (F.col("prev_stage_count") - F.col("experts_reached")).cast("bigint"))
    out = out.withColumn("_step_ratio", C.ratio("experts_reached", "prev_stage_count"))
    return out.select(
        *keys,
        F.col("sort_order").cast("int").alias("sort_order"),
        "stage",
        "experts_reached",
        "prev_stage_count",
        "step_conversion_pct",
        "overall_conversion_pct",
        "drop_off",
        "_step_ratio",
    )


def bottlenecks(rates: DataFrame, by: str = "lost", dims: Sequence[str] = ()) -> DataFrame:
    """Rank the five steps of each period: by experts lost (largest first) or by lowest step rate.

    Ties go to the earlier step; a NULL measure ranks last.  All five steps
    are returned, so the caller can filter ``bottleneck_rank <= k``.  The
    window holds five rows per period.
    """
    keys = ["time_period", *dims]
    steps = rates.filter(F.col("sort_order") > 1)
    labels = {order: label for order, label, _ in V.STAGES}
    from_stage = F.create_map(*[x for o, lab in labels.items() if o < 6 for x in (F.lit(o + 1), F.lit(lab))])
    if by == "lost":
        measure = F.col("drop_off").desc_nulls_last()
    elif by == "rate":
        measure = F.col("_step_ratio").asc_nulls_last()
    else:
        raise ValueError("by must be 'lost' or 'rate'")
    w = Window.partitionBy(*keys).orderBy(measure, F.col("sort_order").asc())
    return steps.select(
        *keys,
        F.col("sort_order").cast("int").alias("to_sort_order"),
        from_stage[F.col("sort_order")].alias("from_stage"),
        F.col("stage").alias("to_stage"),
        F.col("drop_off").alias("experts_lost"),
        "step_conversion_pct",
        F.row_number().over(w).cast("int").alias("bottleneck_rank"),
    )


TRANSITION_PERCENTILES = (0.5, 0.9)
TRANSITION_PERCENTILE_NAMES = ("median_days", "p90_days")


def stage_transition_times(
    experts: DataFrame,
    events: DataFrame,
    by: Sequence[str] = ("signup_source",),
    periods: Iterable[str] = V.DEFAULT_PERIODS,
) -> DataFrame:
    """Days between consecutive funnel stages per period and ``by`` group: count, median and p90.

    For each expert the first time of each stage is its earliest non-null
    event time of that exact name.  The step into stage ``k`` (``sort_order``
    2 to 6) is measured in signed fractional days from the first time of
    stage ``k - 1`` to that of stage ``k``, for experts with both times.
    Percentiles are exact and linearly interpolated; each group's values are
    range-partitioned, so a step shared by most experts is still spread over
    many tasks.
    """
    firsts = X.funnel_rows(events).groupBy("expert_id").agg(
        *[F.min(F.when(X._is(name), F.col("event_timestamp"))).alias(f"_t{order}") for order, _, name in V.STAGES]
    )
    dims = X.distinct_experts(experts).select("expert_id", "signup_date", *by)
    f = P.explode_periods(P.with_quarter(dims.join(firsts, "expert_id")), periods=periods)
    steps = []
    for (prev_order, prev_label, _), (order, label, _) in zip(V.STAGES, V.STAGES[1:]):
        steps.append(
            F.struct(
                F.lit(order).alias("sort_order"),
                F.lit(f"{prev_label} -> {label}").alias("transition"),
                C.elapsed_days(f"_t{prev_order}", f"_t{order}").alias("days"),
            )
        )
    keys = ["time_period", *by, "sort_order", "transition"]
    # the step rows feed both the counts and the percentiles; write them once
    rows = materialize(
        f.select("time_period", *by, F.explode(F.array(*steps)).alias("_s"))
        .select("time_period", *by, "_s.*")
        .filter(F.col("days").isNotNull())
    )
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("experts"))
    pct = O.exact_percentiles(rows, keys, "days", TRANSITION_PERCENTILES, TRANSITION_PERCENTILE_NAMES)
    out = join_null_safe(counts, pct, keys, "inner")
    return out.select(
        "time_period",
        *by,
        F.col("sort_order").cast("int").alias("sort_order"),
        "transition",
        "experts",
        *TRANSITION_PERCENTILE_NAMES,
    )


def experiment_sizes(
    counts: DataFrame, *, change_ppt: float = 5.0, z_confidence: float = 1.96, z_power: float = 0.84, days: int = 366
) -> DataFrame:
    """Size of an A/B test on each funnel step, from ``counts (sort_order, stage, experts_reached)``.

    Per step: the observed rate, the experts each of two equal arms needs to
    detect a rise of ``change_ppt`` points, and the weeks until the step has
    seen both arms' experts at the volume of the past ``days``.  A step without
    eligible experts has no rate, and one whose raised rate passes 100 % no size.
    """
    stages = counts.groupBy("sort_order", "stage").agg(F.sum("experts_reached").alias("reached"))
    before = stages.select((F.col("sort_order") + 1).alias("sort_order"), F.col("stage").alias("from_stage"), F.col("reached").alias("eligible"))
    change = change_ppt / 100
    base, raised = F.col("base_rate"), F.col("base_rate") + change
    needed = (z_confidence + z_power) ** 2 * (base * (1 - base) + raised * (1 - raised)) / change**2
    steps = stages.join(before, "sort_order").withColumn(
        "base_rate", F.when(F.col("eligible") > 0, F.col("reached").cast("double") / F.col("eligible"))
    )
    sized = steps.withColumn("experts_per_arm", F.when(raised <= 1, F.ceil(needed)))
    weekly = F.col("eligible").cast("double") * 7 / days
    return sized.select(
        F.col("sort_order").cast("int").alias("to_sort_order"),
        "from_stage",
        F.col("stage").alias("to_stage"),
        F.col("eligible").cast("bigint").alias("eligible_experts"),
        "base_rate",
        F.lit(float(change_ppt)).alias("change_ppt"),
        F.col("experts_per_arm").cast("bigint").alias("experts_per_arm"),
        weekly.alias("eligible_per_week"),
        F.when(F.col("eligible") > 0, 2 * F.col("experts_per_arm") / weekly).alias("weeks_needed"),
    )
