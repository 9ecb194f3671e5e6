"""Period-over-period activation with a two-proportion z-test.

Rates are published with 2 decimals and changes are differences of the
published (rounded) values against the preceding row.  The z-test compares
consecutive rows' rounded rates against a pooled rate, by default the rate
pooled over all listed quarters; ``pool='pair'`` pools only the two quarters
compared (the textbook test on unrounded rates).

All windows here run on aggregated rows (a handful per quarter), never on
expert rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acqlens.functions import columns as C
from acqlens.functions import vocabulary as V
from acqlens.operators import facts as X
from acqlens.operators import periods as P

_MONEY_PCT_DIGITS = 2


def _activation_rows(
    experts: DataFrame | None, events: DataFrame | None, null_aware_rejection: bool, facts: DataFrame | None = None
) -> DataFrame:
    f = facts if facts is not None else X.expert_facts(experts, events, null_aware_rejection=null_aware_rejection)
    # grouping dimensions beyond the signup source, when the facts carry them
    extra = [F.col(c) for c in ("country", "industry") if c in f.columns]
    if "utm_campaign" in f.columns:
        extra.append(F.coalesce(F.col("utm_campaign"), F.lit(V.UNTAGGED_CAMPAIGN)).alias("campaign_name"))
    return P.with_quarter(f).select(
        "expert_id",
        "signup_source",
        *extra,
        "signup_quarter",
        "quarter_label",
        "is_activated",
        "days_to_activate",
    )


def _stats(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Signups, activations and the sum and count of activated days per group of expert rows."""
    act = F.col("is_activated") == 1
    return rows.groupBy(*keys).agg(
        F.count("expert_id").cast("bigint").alias("total_signups"),
        F.sum("is_activated").cast("bigint").alias("total_activated"),
        F.sum(F.when(act, F.col("days_to_activate"))).alias("_sum_days"),
        F.count(F.when(act, F.col("days_to_activate"))).alias("_cnt_days"),
    )


def _rollup(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine per-quarter stats into coarser groups (sums of the decomposable parts)."""
    return stats.groupBy(*keys).agg(
        F.sum("total_signups").cast("bigint").alias("total_signups"),
        F.sum("total_activated").cast("bigint").alias("total_activated"),
        F.sum("_sum_days").alias("_sum_days"),
        F.sum("_cnt_days").alias("_cnt_days"),
    )


def _with_rounded(stats: DataFrame) -> DataFrame:
    stats = stats.withColumn("_avg_days", F.try_divide(F.col("_sum_days"), F.col("_cnt_days").cast("double")))
    return stats.withColumn(
        "_rate", C.round_half_up(C.percent("total_activated", "total_signups", None), _MONEY_PCT_DIGITS)
    ).withColumn("_days", C.round_half_up("_avg_days", 1))


def _changes(df: DataFrame, w: Window, pooled: Column, first_row: Column | None = None) -> DataFrame:
    """Changes against the preceding row of ``w`` and the pooled z-test."""
    prev_n = F.lag("total_signups").over(w)
    prev_rate = F.lag("_rate").over(w)
    prev_days = F.lag("_days").over(w)
    pct_change = C.round_double(
        F.try_divide(F.lit(100.0) * (F.col("total_signups") - prev_n).cast("double"), prev_n.cast("double")), 1
    )
    rate_change = (F.col("_rate") - prev_rate).cast("double")
    days_change = (F.col("_days") - prev_days).cast("double")
    z = C.two_proportion_z(F.col("_rate") / 100, prev_rate / 100, F.col("total_signups"), prev_n, pooled)
    out = df.withColumn("signups_pct_change", pct_change)
    out = out.withColumn("activation_rate_ppt_change", rate_change)
    out = out.withColumn("avg_days_change", days_change)
    out = out.withColumn("_z", z)
    if first_row is not None:
        for c in ("signups_pct_change", "activation_rate_ppt_change", "avg_days_change", "_z"):
            out = out.withColumn(c, F.when(~first_row, F.col(c)))
    return out.withColumn("z_score", C.round_double("_z", 2)).withColumn("significance_flag", C.significance("_z"))


def _pooled_over(quarter_rows: Column, by: Sequence[str] = ()) -> Column:
    """Window expression: activated / signups summed over the quarter rows of the (small) stats table."""
    w = Window.partitionBy(*by)
    a = F.sum(F.when(quarter_rows, F.col("total_activated"))).over(w)
    n = F.sum(F.when(quarter_rows, F.col("total_signups"))).over(w)
    return F.try_divide(a.cast("double"), n.cast("double"))


OUTPUT = (
    "total_signups",
    "total_activated",
    "activation_rate_pct",
    "avg_days_to_activate",
    "signups_pct_change",
    "activation_rate_ppt_change",
    "avg_days_change",
    "z_score",
    "significance_flag",
)


def _published(df: DataFrame) -> list[Column]:
    return [
        F.col("total_signups"),
        F.col("total_activated"),
        F.col("_rate").cast("double").alias("activation_rate_pct"),
        F.col("_days").cast("double").alias("avg_days_to_activate"),
        F.col("signups_pct_change"),
        F.col("activation_rate_ppt_change"),
        F.col("avg_days_change"),
        F.col("z_score"),
        F.col("significance_flag"),
    ]


def period_over_period(
    experts: DataFrame | None,
    events: DataFrame | None,
    periods: Iterable[str] = V.DEFAULT_PERIODS,
    *,
    collapse_total: bool = False,
    null_aware_rejection: bool = False,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Quarterly activation with changes and a pooled z-test.

    By default there is one ``All`` row per signup quarter present (its
    ``sort_quarter`` is that quarter, ``signup_quarter`` NULL) and one row
    per listed quarter; rows are ordered by ``time_period`` then
    ``sort_quarter`` (NULL last) and each is compared with the preceding
    row.  With ``collapse_total`` a single ``All`` row covers every expert,
    and only quarter rows are compared with each other.
    """
    periods = list(periods)
    rows = _activation_rows(experts, events, null_aware_rejection, facts)
    per_quarter = _stats(rows, ["signup_quarter", "quarter_label"])
    # Each (small) per-quarter row feeds its ``All`` row and, when listed, its quarter row.  One
    # Generate over the aggregated rows keeps a single lineage, so the expert rows are built once.
    ts = "timestamp_ntz"
    total_label = F.struct(
        F.lit(V.ALL_PERIOD).alias("time_period"),
        (F.lit(None).cast(ts) if collapse_total else F.col("signup_quarter")).alias("sort_quarter"),
        F.lit(None).cast(ts).alias("signup_quarter"),
        F.lit(V.ALL_PERIOD).alias("quarter_label"),
    )
    quarter_label = F.struct(
        F.col("quarter_label").alias("time_period"),
        F.col("signup_quarter").alias("sort_quarter"),
        F.col("signup_quarter").alias("signup_quarter"),
        F.col("quarter_label").alias("quarter_label"),
    )
    labels = F.when(F.col("quarter_label").isin(periods), F.array(quarter_label, total_label)).otherwise(
        F.array(total_label)
    )
    labelled = per_quarter.select(
        F.explode(labels).alias("_p"), "total_signups", "total_activated", "_sum_days", "_cnt_days"
    ).select("_p.*", "total_signups", "total_activated", "_sum_days", "_cnt_days")
    keys = ["time_period", "sort_quarter", "signup_quarter", "quarter_label"]
    stats = _with_rounded(_rollup(labelled, keys))
    is_total = F.col("time_period") == V.ALL_PERIOD
    stats = stats.withColumn("_pool", _pooled_over(~is_total))
    if collapse_total:
        w = Window.partitionBy(is_total).orderBy(F.col("sort_quarter").asc_nulls_last())
        first_row = is_total | (F.row_number().over(w) == 1)
        out = _changes(stats.withColumn("_first", first_row), w, F.col("_pool"), F.col("_first"))
        return out.select("time_period", "signup_quarter", "quarter_label", *_published(out))
    w = Window.orderBy(F.col("time_period").asc(), F.col("sort_quarter").asc_nulls_last())
    out = _changes(stats, w, F.col("_pool"))
    return out.select("time_period", "sort_quarter", "signup_quarter", "quarter_label", *_published(out))


def pair_pooled_test(
    experts: DataFrame,
    events: DataFrame,
    periods: Iterable[str] = V.DEFAULT_PERIODS,
) -> DataFrame:
    """Each listed quarter against the preceding existing one, pooling only those two quarters."""
    periods = list(periods)
    rows = _activation_rows(experts, events, False)
    q = _stats(rows.filter(F.col("quarter_label").isin(periods)), ["quarter_label", "signup_quarter"])
    w = Window.orderBy("signup_quarter")
    n, a = F.col("total_signups"), F.col("total_activated")
    n0, a0 = F.lag(n).over(w), F.lag(a).over(w)
    pooled = F.try_divide((a + a0).cast("double"), (n + n0).cast("double"))
    z = C.two_proportion_z(C.ratio(a, n), C.ratio(a0, n0), n, n0, pooled)
    out = q.withColumn("_z", z)
    return out.select(
        "quarter_label",
        "total_signups",
        "total_activated",
        C.percent("total_activated", "total_signups").alias("activation_rate_pct"),
        C.round_double("_z", 2).alias("z_score"),
        C.significance("_z").alias("significance_flag"),
    )


def period_over_period_by(
    experts: DataFrame,
    events: DataFrame,
    by: Sequence[str] = ("signup_source",),
    periods: Iterable[str] = V.DEFAULT_PERIODS,
    *,
    sources: Sequence[str] | None = None,
) -> DataFrame:
    """Quarter-over-quarter changes and z-test within each ``by`` group.

    The pooled rate of a group is its activated / signups over all listed
    quarters; a group's first quarter row has NULL changes.  ``by`` may name
    ``signup_source``, ``campaign_name`` (untagged as ``[untagged]``),
    ``country`` or ``industry``; ``sources`` keeps only those signup sources.
    """
    periods = list(periods)
    rows = _activation_rows(experts, events, False)
    listed = rows.filter(F.col("quarter_label").isin(periods))
    if sources is not None:
        listed = listed.filter(F.col("signup_source").isin(list(sources)))
    stats = _with_rounded(_stats(listed, [*by, "quarter_label", "signup_quarter"]))
    stats = stats.withColumn("_pool", _pooled_over(F.lit(True), by))
    w = Window.partitionBy(*by).orderBy("signup_quarter")
    out = _changes(stats, w, F.col("_pool"))
    return out.select(*by, "quarter_label", *_published(out))


def pooled_activation(
    experts: DataFrame, events: DataFrame, periods: Iterable[str] = V.DEFAULT_PERIODS
) -> DataFrame:
    """One row: signups in the listed quarters, their activations and the unrounded pooled rate."""
    rows = _activation_rows(experts, events, False).filter(F.col("quarter_label").isin(list(periods)))
    return rows.agg(
        F.count("expert_id").cast("bigint").alias("signups"),
        F.coalesce(F.sum("is_activated"), F.lit(0)).cast("bigint").alias("activated"),
    ).withColumn("pooled_rate", C.ratio("activated", "signups"))
