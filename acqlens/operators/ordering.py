"""Exact positions within sorted groups, without sending a group to one task.

A window such as ``row_number() OVER (PARTITION BY g ORDER BY v)`` sorts each
group inside a single task.  When one group holds a large share of the rows
(a busy week, one period of a long campaign tail) that task holds the group.
The operators here instead range-partition the rows on ``(g, v)``, so a large
group is split over many tasks, and derive every row's position from small
per-task counts:

1. ``repartitionByRange`` on the group and order keys, then sort each task.
2. ``monotonically_increasing_id`` numbers rows in that order within a task.
3. Per task and group, count rows and take the first number (a table of at
   most tasks + groups rows), and turn the counts into offsets with a window
   over that small table.
4. Join the offsets back (Spark broadcasts them once their measured size is
   small): position = offset + number - first number.

The numbered rows are checkpointed to the shared checkpoint folder before
they are read twice.  Range bounds come from sampling, so two evaluations of
the same plan could split and number rows differently; the checkpoint fixes
one numbering and cuts the lineage, so a lost executor re-reads it instead of
recomputing a different one.

Positions are exact.  Rows tied on every order key receive consecutive
positions in an unspecified order; the values at those positions are the
same either way, which is all percentiles and cut points need, and rankings
pass a total order.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acqlens.operators.joins import join_null_safe
from acqlens.sources.storage import shared_dir


POS = "_pos"
SIZE = "_n"


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    *,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``_pos`` (0-based position of the row in its group under ``order``) and ``_n`` (group size).

    ``order`` holds sort expressions (e.g. ``F.col('v').asc()``); group
    columns may be NULL, and a NULL group is a group of its own.
    """
    n_parts = partitions or _shuffle_partitions(df)
    keys = [F.col(g).asc_nulls_last() for g in group_cols] + list(order)
    shared_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    spans = ranged.groupBy("_task", *group_cols).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_seq").alias("_first")
    )
    in_group = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
    spans = spans.withColumn(
        "_offset", F.sum("_cnt").over(in_group.orderBy("_task")) - F.col("_cnt")
    ).withColumn(SIZE, F.sum("_cnt").over(in_group))
    out = join_null_safe(ranged, spans.select("_task", *group_cols, "_offset", "_first", SIZE), ["_task", *group_cols])
    out = out.withColumn(POS, F.col("_offset") + F.col("_seq") - F.col("_first"))
    return out.drop("_task", "_seq", "_offset", "_first")


def row_number_within(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], name: str, *, partitions: int | None = None
) -> DataFrame:
    """``row_number()`` within each group under a total ``order``, computed without a per-group task."""
    out = with_positions(df, group_cols, order, partitions=partitions)
    return out.withColumn(name, (F.col(POS) + 1).cast("bigint")).drop(POS, SIZE)


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Sequence[float],
    names: Sequence[str],
    *,
    partitions: int | None = None,
) -> DataFrame:
    """Linearly interpolated exact percentiles of ``value_col`` per group (``percentile_cont``).

    For ``n`` non-null values and quantile ``q`` the position is
    ``h = q (n - 1)``; the result is ``v[floor h] + (v[ceil h] - v[floor h]) * (h - floor h)``.
    Returns one row per group holding at least one non-null value.
    """
    vals = df.filter(F.col(value_col).isNotNull()).select(*group_cols, value_col)
    pos = with_positions(vals, group_cols, [F.col(value_col).asc()], partitions=partitions)
    h = [F.lit(q) * (F.col(SIZE) - 1).cast("double") for q in quantiles]
    needed = None
    for hq in h:
        c = (F.col(POS) == F.floor(hq)) | (F.col(POS) == F.ceil(hq))
        needed = c if needed is None else needed | c
    picked = pos.filter(needed)
    aggs = []
    for i, hq in enumerate(h):
        aggs.append(F.max(F.when(F.col(POS) == F.floor(hq), F.col(value_col))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when(F.col(POS) == F.ceil(hq), F.col(value_col))).alias(f"_hi{i}"))
        aggs.append(F.first(hq - F.floor(hq)).alias(f"_fr{i}"))
    grouped = picked.groupBy(*group_cols).agg(*aggs)
    outs = [
        (F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_fr{i}")).alias(name)
        for i, name in enumerate(names)
    ]
    return grouped.select(*group_cols, *outs)


def rank_positions(count: Column, numerators: Iterable[int], denominator: int) -> list[Column]:
    """0-based positions ``ceil(k n / d) - 1`` (floored at 0) of nearest-rank cut points.

    The ceiling is taken in integer arithmetic, ``(k n + d - 1) div d``, so no
    binary fraction can push a position across an integer.
    """
    n = count.cast("bigint")
    d = F.lit(denominator).cast("bigint")
    return [
        F.greatest(F.floor((F.lit(k).cast("bigint") * n + d - 1) / d) - 1, F.lit(0)).cast("bigint")
        for k in numerators
    ]


__all__ = ["with_positions", "row_number_within", "exact_percentiles", "rank_positions"]
