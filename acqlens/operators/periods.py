"""Reporting periods.

Every period report shows each expert under ``All`` and, when its signup
falls in a listed quarter, under that quarter as well.  The fan-out is a
``Generate`` of at most two labels per row: no join, no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acqlens.functions import columns as C
from acqlens.functions import vocabulary as V


def with_quarter(df: DataFrame, ts_col: str = "signup_date") -> DataFrame:
    """Add ``signup_quarter`` (quarter start) and ``quarter_label`` (``Qn YYYY``) of a timestamp."""
    return df.withColumn("signup_quarter", C.quarter_start(ts_col)).withColumn("quarter_label", C.quarter_label(ts_col))


def explode_periods(
    df: DataFrame,
    label_col: str = "quarter_label",
    periods: Iterable[str] = V.DEFAULT_PERIODS,
    out_col: str = "time_period",
) -> DataFrame:
    """One row per period a row belongs to: ``All`` always, plus its listed quarter."""
    return df.withColumn(out_col, F.explode(C.time_periods(label_col, periods)))


def period_membership(experts: DataFrame, periods: Iterable[str] = V.DEFAULT_PERIODS) -> DataFrame:
    """Each distinct expert under ``All`` and under its signup quarter when listed."""
    from acqlens.operators.facts import distinct_experts

    base = with_quarter(distinct_experts(experts).select("expert_id", "signup_date"))
    return explode_periods(base, periods=periods).select("expert_id", "time_period", "signup_quarter", "quarter_label")
