"""Interleaving sources at target weights with Pfair scheduling."""

from __future__ import annotations

import heapq
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Characters in one block of a source.
BLOCK_CHARS = 65_536
#: Running totals of a source are taken in this many independent lanes.
LANES = 4096
#: Default weights are character shares raised to this power, which lifts small sources.
FLATTENING = 0.7


def block_slots(weights: dict[str, float], blocks: dict[str, int]) -> dict[str, list[tuple[int, int, int]]]:
    """Release, deadline and slot of each of the ``blocks`` of every source with a weight.

    Block ``k`` of a source with share ``w`` of all weights may start at slot
    ``k / w`` rounded down and is due by ``(k + 1) / w`` rounded up.  Serving
    the earliest deadline among the released blocks meets all deadlines, so at
    any time a source is less than one block away from its share.  Shares are
    exact fractions, so nothing adds up however long the run is.
    """
    exact = {name: Fraction(weight) for name, weight in weights.items() if weight > 0}
    total = sum(exact.values())
    pace = {name: (total / weight).as_integer_ratio() for name, weight in exact.items()}
    slots: dict[str, list[tuple[int, int, int]]] = {name: [] for name in exact}

    def window(name: str, k: int) -> tuple[int, int, str]:
        over, under = pace[name]
        return k * over // under, -(-(k + 1) * over // under), name

    waiting = [window(name, 0) for name in exact if blocks.get(name)]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])  # turns of sources that have ended pass unused
        while waiting and waiting[0][0] <= slot:
            release, due, name = heapq.heappop(waiting)
            heapq.heappush(ready, (due, name, release))
        due, name, release = heapq.heappop(ready)
        slots[name].append((release, due, slot))
        if len(slots[name]) < blocks[name]:
            heapq.heappush(waiting, window(name, len(slots[name])))
        slot += 1
    return slots


def source_chars(docs: DataFrame) -> dict[str, int]:
    """Characters of each source, with one more for each document; one number per source comes back."""
    sizes = docs.groupBy(F.coalesce("source", F.lit("")).alias("name")).agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("chars"))
    return {row["name"]: row["chars"] for row in sizes.collect()}


def _placed(docs: DataFrame, weights: dict[str, float] | None, carried) -> DataFrame:
    """``carried`` columns of each document with its source, block, release, deadline, slot and order within the slot."""
    sizes = source_chars(docs)
    if weights is None:
        weights = {name: chars**FLATTENING for name, chars in sizes.items()}
    slots = block_slots(weights, {name: -(-chars // BLOCK_CHARS) for name, chars in sizes.items()})
    # one row for each BLOCK_CHARS characters of the documents
    turns = [(name, k, *turn) for name, own in slots.items() for k, turn in enumerate(own)]
    kinds = {"source_name": pa.string(), "block": pa.int64(), "release": pa.int64(), "deadline": pa.int64(), "slot": pa.int64()}
    columns = zip(*turns) if turns else [[]] * len(kinds)
    schedule = docs.sparkSession.createDataFrame(pa.table({name: pa.array(values, kind) for (name, kind), values in zip(kinds.items(), columns)}))
    rows = docs.select(
        carried,
        F.coalesce("source", F.lit("")).alias("source_name"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(LANES)).alias("lane"),
        F.xxhash64("text", "doc_id").alias("place"),
        (F.coalesce(F.length("text"), F.lit(0)) + 1).cast("long").alias("chars"),
    )
    lane = Window.partitionBy("source_name", "lane").orderBy("place")
    running = rows.withColumn("in_lane", F.sum("chars").over(lane.rowsBetween(Window.unboundedPreceding, 0)) - F.col("chars"))
    # its own narrow pass over the documents: at most LANES rows for each source remain
    totals = docs.groupBy(
        F.coalesce("source", F.lit("")).alias("source_name"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(LANES)).alias("lane")
    ).agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("lane_chars"))
    ahead = Window.partitionBy("source_name").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("source_name", "lane", F.coalesce(F.sum("lane_chars").over(ahead), F.lit(0)).alias("before"))
    at = F.col("before") + F.col("in_lane")
    return (
        running.join(offsets, ["source_name", "lane"])
        .withColumn("block", F.floor(at / BLOCK_CHARS))
        .join(schedule, ["source_name", "block"], "left")
        .withColumn("offset", at - F.col("block") * BLOCK_CHARS)
    )


def mix_order(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Where each row of ``docs (doc_id, text, source)`` stands in a mix that follows ``weights``.

    Every source is read in a fixed shuffled order and cut into blocks of
    65,536 characters.  ``slot`` is the turn in which a block is read, within
    its ``release`` and ``deadline``; ``offset`` orders the rows inside it.
    Until a source runs out, each is less than one block from its weight.
    Every row is kept once: when a source ends, its turns pass unused.

    ``weights`` maps source names to positive numbers; without it, flattened
    character shares are used.  Null and empty source names are one source,
    sources without a weight have a null ``slot`` and come last, and texts may
    be null.  Repeated rows each keep a place; other columns are ignored.
    """
    placed = _placed(docs, weights, F.col("doc_id"))
    return placed.select("doc_id", F.col("source_name").alias("source"), "chars", "block", "release", "deadline", "slot", "offset")


def mix_documents(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``docs`` with all rows and columns, sorted into the order of ``mix_order``, so that files follow the mix."""
    placed = _placed(docs, weights, F.struct("*").alias("row"))
    return placed.orderBy(F.asc_nulls_last("slot"), "source_name", "offset").select("row.*")
