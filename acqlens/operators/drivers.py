"""Why and when the activation rate changed."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acqlens.functions import columns as C
from acqlens.functions import vocabulary as V
from acqlens.operators import cohorts
from acqlens.operators import facts as X
from acqlens.operators import periods as P

DRIVER_DIMENSIONS = ("signup_source", "country", "industry")


def counts_by_dimension(rows: DataFrame, dims: Sequence[str], keys: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """``sums`` per ``keys`` and each value of each dimension, as columns ``dimension`` and ``value``.

    Rows are summed over all dimensions together first, so that only sums are
    repeated for each dimension.
    """
    together = rows.groupBy(*keys, *dims).agg(*[F.sum(c).alias(c) for c in sums])
    named = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])
    each = together.select(*keys, F.explode(named).alias("_d"), *sums).select(*keys, "_d.*", *sums)
    return each.groupBy("dimension", "value", *keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in sums])


def _points(effect: Column) -> Column:
    return F.round((effect * 100).cast("decimal(38,18)"), 6).cast("double")


def activation_change_drivers(
    experts: DataFrame | None,
    events: DataFrame | None,
    dims: Sequence[str] = DRIVER_DIMENSIONS,
    periods: Iterable[str] = V.DEFAULT_PERIODS,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Each value's part in the change of the activation rate against the quarter before, in percentage points.

    ``rate_effect_ppt`` is what the value's own rate changed, at its present
    share of signups.  ``mix_effect_ppt`` is what its share changed, by how
    far the value's earlier rate lay from the overall one.  Over all values of
    a dimension both add up to the change of the overall rate.

    A quarter is compared with the one before it that has experts; the first
    has no rows.  A value missing from one of the two quarters takes its rate
    from the other, so that it has a mix effect alone.
    """
    f = P.with_quarter(facts if facts is not None else X.expert_facts(experts, events))
    rows = f.filter(F.col("quarter_label").isin(list(periods))).select(
        *dims, "signup_quarter", F.lit(1).alias("signups"), F.col("is_activated").alias("activated")
    )
    counts = counts_by_dimension(rows, dims, ["signup_quarter"], ["signups", "activated"])
    # one row per quarter
    totals = counts.filter(F.col("dimension") == dims[0]).groupBy("signup_quarter").agg(
        F.sum("signups").alias("all_signups"), F.sum("activated").alias("all_activated")
    )
    in_order = Window.orderBy("signup_quarter")
    quarters = totals.select(
        "*",
        F.lead("signup_quarter").over(in_order).alias("next_quarter"),
        F.lag("all_signups").over(in_order).alias("before_signups"),
        F.lag("all_activated").over(in_order).alias("before_activated"),
    )
    # each count is the present one of its own quarter and the previous one of the next
    placed = counts.join(quarters.select("signup_quarter", "next_quarter"), "signup_quarter").select(
        "dimension", "value", F.explode(F.array(
            F.struct(F.col("signup_quarter"), *_side("signups", "activated", now=True)),
            F.struct(F.col("next_quarter").alias("signup_quarter"), *_side("signups", "activated", now=False)),
        )).alias("_c")
    ).select("dimension", "value", "_c.*")
    names = ["signups", "activated", "previous_signups", "previous_activated"]
    pairs = placed.groupBy("dimension", "value", "signup_quarter").agg(*[F.sum(c).cast("bigint").alias(c) for c in names])
    pairs = pairs.join(quarters.filter(F.col("before_signups").isNotNull()), "signup_quarter")
    share, share_before = C.ratio("signups", "all_signups"), C.ratio("previous_signups", "before_signups")
    rate, rate_before = C.ratio("activated", "signups"), C.ratio("previous_activated", "previous_signups")
    rate, rate_before = F.coalesce(rate, rate_before), F.coalesce(rate_before, rate)
    return pairs.select(
        "dimension", "value", C.quarter_label("signup_quarter").alias("quarter_label"), *names,
        _points(share * (rate - rate_before)).alias("rate_effect_ppt"),
        _points((share - share_before) * (rate_before - C.ratio("before_activated", "before_signups"))).alias("mix_effect_ppt"),
    )


def _side(*counts: str, now: bool) -> list[Column]:
    none = F.lit(0).cast("bigint")
    present = [(F.col(c) if now else none).alias(c) for c in counts]
    return present + [(none if now else F.col(c)).alias(f"previous_{c}") for c in counts]


#: A day splits a group only if it leaves this many experts on each side.
MIN_EXPERTS_A_SIDE = 100


def activation_break_dates(
    experts: DataFrame | None,
    events: DataFrame | None,
    dims: Sequence[str] = DRIVER_DIMENSIONS,
    year: int = V.DEFAULT_YEAR,
    min_experts: int = MIN_EXPERTS_A_SIDE,
    facts: DataFrame | None = None,
) -> DataFrame:
    """The signup day from which on activation differs most from before, overall and for each value of each dimension.

    Days are compared by the two-proportion z-score of experts signed up
    before the day and from it on, activated within the usual window.  The
    earliest of equally strong days counts.  Groups too small to leave
    ``min_experts`` on each side of any day have no row.
    """
    rows = cohorts.cohort_rows(experts, events, facts=facts, dims=("signup_date", *dims)).filter(F.year("signup_date") == year)
    daily = counts_by_dimension(
        rows.select(F.lit(V.ALL_PERIOD).alias("all"), *dims, F.to_date("signup_date").alias("break_date"), F.lit(1).alias("signups"), F.col("in_window").alias("activated")),
        ["all", *dims], ["break_date"], ["signups", "activated"],
    )
    # a group has one row a day, so a year at most
    group = Window.partitionBy("dimension", "value")
    earlier = group.orderBy("break_date").rowsBetween(Window.unboundedPreceding, -1)
    split = daily.select(
        "dimension", "value", "break_date",
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("signups", "activated")],
        *[F.sum(c).over(group).alias(f"_all_{c}") for c in ("signups", "activated")],
    ).select("*", *[(F.col(f"_all_{c}") - F.col(f"{c}_before")).alias(f"{c}_after") for c in ("signups", "activated")])
    z = C.two_proportion_z(
        C.ratio("activated_after", "signups_after"), C.ratio("activated_before", "signups_before"),
        F.col("signups_after"), F.col("signups_before"), C.ratio("_all_activated", "_all_signups"),
    )
    found = ["break_date", "signups_before", "activated_before", "signups_after", "activated_after", "z_score"]
    strongest = F.struct(F.abs("z_score"), -F.unix_date("break_date"))
    return (
        split.filter((F.col("signups_before") >= min_experts) & (F.col("signups_after") >= min_experts))
        .withColumn("z_score", F.coalesce(z, F.lit(0.0)))
        .groupBy("dimension", "value").agg(F.max_by(F.struct(*found), strongest).alias("_b"))
        .select("dimension", "value", "_b.*")
    )
