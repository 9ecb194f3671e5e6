"""Scalar column expressions used across the reports.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation.  Rounding follows one rule everywhere: the value
is cast to ``decimal(38,9)`` and rounded half away from zero, which gives the
same answer as exact decimal arithmetic (``35.25`` becomes ``35.3``), unlike
rounding a binary double.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from acqlens.functions import vocabulary as V

SECONDS_PER_DAY = 86400.0
ROUNDING_TYPE = "decimal(38,9)"
MONEY_TYPE = "decimal(28,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quarter_label(ts: str | Column) -> Column:
    """``Qn YYYY`` label of a timestamp or date; NULL stays NULL."""
    t = col(ts)
    return F.concat(F.lit("Q"), F.quarter(t).cast("string"), F.lit(" "), F.year(t).cast("string"))


def week_start(ts: str | Column) -> Column:
    """Monday 00:00 on or before the timestamp, as a zoneless timestamp."""
    return F.trunc(col(ts).cast("date"), "week").cast("timestamp_ntz")


def quarter_start(ts: str | Column) -> Column:
    """First day 00:00 of the timestamp's calendar quarter, as a zoneless timestamp."""
    return F.trunc(col(ts).cast("date"), "quarter").cast("timestamp_ntz")


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Signed fractional days from ``start`` to ``end`` (zoneless timestamps).

    The interval is converted to exact decimal seconds first, so no time zone
    or daylight-saving rule is involved.
    """
    seconds = (col(end) - col(start)).cast("decimal(20,6)").cast("double")
    return seconds / F.lit(SECONDS_PER_DAY)


def round_half_up(x: str | Column, digits: int) -> Column:
    """Round half away from zero on the decimal value, returned as decimal."""
    return F.round(col(x).cast(ROUNDING_TYPE), digits)


def round_double(x: str | Column, digits: int) -> Column:
    """``round_half_up`` returned as a double, the type reports publish."""
    return round_half_up(x, digits).cast("double")


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Double division that is NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def percent(numerator: str | Column, denominator: str | Column, digits: int | None = 2) -> Column:
    """``100 * numerator / denominator``, rounded half away from zero; NULL on a zero divisor."""
    raw = F.try_divide(F.lit(100.0) * col(numerator).cast("double"), col(denominator).cast("double"))
    return raw if digits is None else round_double(raw, digits)


def flag(condition: Column) -> Column:
    """1 when the condition holds, else 0 (NULL counts as false)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def time_periods(quarter: str | Column, periods: Iterable[str] = V.DEFAULT_PERIODS) -> Column:
    """Array of the periods a row belongs to: ``All`` and its quarter when listed."""
    q = col(quarter)
    return F.array_compact(F.array(F.lit(V.ALL_PERIOD), F.when(q.isin(list(periods)), q)))


def channel_category(source: str | Column) -> Column:
    """``Paid``, ``Organic/Earned`` or ``Unknown / Untracked`` (anything else, NULL included)."""
    s = col(source)
    return (
        F.when(s.isin(list(V.PAID_CHANNELS)), F.lit(V.CATEGORY_PAID))
        .when(s.isin(list(V.EARNED_CHANNELS)), F.lit(V.CATEGORY_EARNED))
        .otherwise(F.lit(V.CATEGORY_UNKNOWN))
    )


def significance(z: str | Column, critical: float = V.CRITICAL_Z) -> Column:
    """Label a z-score: significant when ``|z|`` exceeds the critical value; NULL is not significant."""
    return F.when(F.abs(col(z)) > F.lit(critical), F.lit(V.SIGNIFICANT)).otherwise(F.lit(V.NOT_SIGNIFICANT))


def two_proportion_z(rate: Column, prev_rate: Column, n: Column, prev_n: Column, pooled: Column) -> Column:
    """``(r - r0) / sqrt(p (1 - p) (1/n + 1/n0))``; NULL when a term is missing or the spread is 0."""
    spread = F.sqrt(
        pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / n.cast("double") + F.try_divide(F.lit(1.0), prev_n.cast("double")))
    )
    return F.try_divide((rate - prev_rate).cast("double"), F.when(spread != 0, spread))
