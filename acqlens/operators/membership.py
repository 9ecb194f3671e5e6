"""A fixed-size test for membership in a set of hashes, to keep rows out of a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acqlens.sources.storage import materialize

#: 64-bit entries of the table that tells which hashes cannot be in the set.
FILTER_WORDS = 65_536


def maybe_in(hashes: DataFrame, name: str, keep: bool = False) -> Column:
    """A test on column ``name`` that is true for every value in ``hashes`` and false for most others.

    The table behind it has a fixed size, so it can go to every task.  With
    ``keep`` it is made at once and written, for a test that several queries use.
    """
    filled = hashes.groupBy(F.pmod(F.shiftright(name, 6), F.lit(FILTER_WORDS)).alias("at")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast({name} & 63 AS int)))").alias("bits")
    )
    every = hashes.sparkSession.range(FILTER_WORDS).withColumnRenamed("id", "at").join(filled, "at", "left")
    table = every.agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("t")).select("t.bits")
    table = materialize(table) if keep else table
    entry = F.element_at(table.scalar(), (F.pmod(F.shiftright(name, 6), F.lit(FILTER_WORDS)) + 1).cast("int"))
    return entry.bitwiseAND(F.expr(f"shiftleft(1L, cast({name} & 63 AS int))")) != 0
