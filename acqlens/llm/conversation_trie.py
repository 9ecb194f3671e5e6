"""The tree of shared openings of conversations, and what sharing them saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acqlens.sources.storage import materialize

NAME = ("name_1", "name_2")
CUT = ("cut_1", "cut_2")


def _openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and number of turns from 0: the opening's name, its parent's, and the last text's length.

    A name is 128 bits that depend on every turn of the opening and its place.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("said_1"), F.xxhash64(F.lit("again"), role, text).alias("said_2"),
        F.length(text).cast("long").alias("chars"), F.lit(1).alias("step"),
    )
    start = conversations.select(
        "conv_id", F.lit(None).cast("long").alias("turn"), F.lit(0).cast("long").alias("said_1"), F.lit(0).cast("long").alias("said_2"),
        F.lit(0).cast("long").alias("chars"), F.lit(0).alias("step"),
    )
    order = [F.col("step"), F.col("turn").asc_nulls_first(), F.col("said_1"), F.col("said_2")]
    here = Window.partitionBy("conv_id").orderBy(*order)
    placed = start.unionByName(said).withColumn("depth", (F.row_number().over(here) - 1).cast("long"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    for name, said_ in zip(NAME, ("said_1", "said_2")):
        placed = placed.withColumn(name, F.bit_xor(F.when(F.col("step") == 1, F.xxhash64("depth", said_)).otherwise(0)).over(so_far))
    before = Window.partitionBy("conv_id").orderBy("depth")
    return placed.select(
        "conv_id", "depth", *NAME, *[F.lag(n).over(before).alias(f"parent_{n}") for n in NAME], "chars",
        F.lead("depth").over(before).isNull().alias("is_end"),
    )


def _half_of(depth: Column, half: int) -> Column:
    """0 for depths in the upper half of a stretch of ``2 * half`` levels, 1 for the lower."""
    return F.floor(depth / half) % 2


def _ends(openings: DataFrame) -> DataFrame:
    """Per opening that is a whole conversation: the digest of the ascending, comma-joined ids of these conversations."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, running = None, None
        for batch in batches:
            done = []
            for *this, conv_id in batch.itertuples(index=False):
                if this == name:
                    running.update(f",{conv_id}".encode())
                else:
                    if name:
                        done.append((*name, running.hexdigest()))
                    name, running = this, hashlib.sha256(str(conv_id).encode())
            yield pd.DataFrame(done, columns=[*NAME, "ends_sha256"])
        if name:
            yield pd.DataFrame([(*name, running.hexdigest())], columns=[*NAME, "ends_sha256"])

    # the ids of one opening pass through a task in order, without being held
    sorted_ = openings.where("is_end").select(*NAME, "conv_id").repartition(*NAME).sortWithinPartitions(*NAME, "conv_id")
    return sorted_.mapInPandas(digest, "name_1 long, name_2 long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every different opening of the conversations in ``turns (conv_id, turn, role, text)``, as nodes of a tree.

    An opening is the first ``depth`` turns (role and text) of a conversation,
    in the order of ``turn``, nulls first; turns with an equal ``turn`` are
    put in an order that depends on what they say alone.  Returns per opening
    ``conv_id`` (the smallest that begins with it), ``depth``,
    ``parent_conv_id`` (its parent's ``conv_id``; null at depth 0),
    ``n_convs``, ``n_children``, ``n_leaves`` (openings below it, or itself,
    that nothing continues), ``saved_tokens`` (characters that need not be
    read again: for it and all below it, the last text's length for each
    conversation but one) and ``ends_sha256`` (a digest of the ids of the
    conversations that end there).

    The levels are cut at half depth, again and again.  Of the conversations
    that share the opening at a cut, one stands for all above the cut, so the
    upper tree and the lower ones shrink at the same time.  Totals are then
    grafted upwards: first from every other level to the one above, then over
    stretches of 2, 4 and more levels.

    ``conversations (conv_id)`` adds conversations that may have no turns.  A
    null role or text counts as empty; rows without ``conv_id`` are left out;
    repeated rows are turns of their own; other columns are ignored; without
    any conversation the result is empty.
    """
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id"))
    openings = materialize(_openings(turns, ids.where("conv_id is not null").distinct()))
    deepest = openings.agg(F.max("depth")).first()[0] or 0
    halves = [2**k for k in range((deepest + 1).bit_length())]

    ends = openings.where("is_end").select("conv_id", F.col("depth").alias("length"))
    rows = openings.drop("is_end").join(ends, "conv_id").withColumn("n_convs", F.lit(1).cast("long"))
    above_cuts = {}
    for half in reversed(halves):
        stretch = F.floor(F.col("depth") / (2 * half))
        cut = stretch * 2 * half + half - 1
        rows = rows.withColumn("stretch", stretch)
        shared = (_half_of(F.col("depth"), half) == 0) & (F.col("length") >= cut)
        chosen = rows.where(F.col("depth") == cut).groupBy("stretch", *[F.col(n).alias(c) for n, c in zip(NAME, CUT)]).agg(
            F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")
        )
        upper = rows.where(shared).drop("n_convs").join(chosen, ["conv_id", "stretch"])
        rows = materialize(upper.unionByName(rows.where(~shared), allowMissingColumns=True))
        above_cuts[half] = rows.where(F.col(CUT[0]).isNotNull()).select(*NAME, *CUT)
        rows = rows.drop("stretch", *CUT)

    parents = [F.col(f"parent_{n}").alias(n) for n in NAME]
    children = rows.where("depth > 0").groupBy(*parents).agg(F.count("*").alias("n_children"))
    nodes = rows.join(children, [*NAME], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))
    nodes = materialize(nodes)
    totals = nodes.select(
        *NAME, *[f"parent_{n}" for n in NAME], "depth", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    )
    sums = [F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")]
    for half in halves:
        # the roots of lower trees hang from the openings at the cut
        roots = (F.col("depth") % (2 * half)) == half
        below = totals.where(roots).groupBy(*[F.col(f"parent_{n}").alias(c) for n, c in zip(NAME, CUT)]).agg(*sums)
        grafts = above_cuts[half].join(below, [*CUT]).groupBy(*NAME).agg(*[F.sum(c).alias(f"more_{c}") for c in ("n_leaves", "saved_tokens")])
        totals = totals.join(grafts, [*NAME], "left")
        for c in ("n_leaves", "saved_tokens"):
            totals = totals.withColumn(c, F.col(c) + F.coalesce(f"more_{c}", F.lit(0)))
        totals = materialize(totals.drop("more_n_leaves", "more_saved_tokens"))

    named = nodes.select(*[F.col(n).alias(f"parent_{n}") for n in NAME], F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(totals.select(*NAME, "n_leaves", "saved_tokens"), [*NAME])
        .join(named, [f"parent_{n}" for n in NAME], "left")
        .join(_ends(openings), [*NAME], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
