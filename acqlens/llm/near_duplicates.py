"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acqlens.llm.components import connected_components
from acqlens.sources.storage import materialize

SEED = 42
BITS = 64
#: Shingles hashed at a time, which bounds the memory a very long text needs.
CHUNK = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # on bytes, both treat ASCII only
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, last, CHUNK):
        stop = min(last, at + CHUNK)
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), SEED) for i in range(at, stop)), dtype="<u8", count=stop - at
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash of a text column, computed a batch at a time."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints ``fp`` at most ``max_bits`` apart, directly or in steps.

    Fingerprints are cut into ``max_bits + 2`` blocks.  A close pair differs in
    at most ``max_bits`` of them, so it agrees on some pair of blocks; only
    fingerprints that share a pair of blocks with another go on.  Two of those
    are close exactly if some value lies within ``max_bits / 2`` flips of
    both.  Each therefore meets its partners at the values around it and is
    linked with the smallest one there.  At most a few hundred distinct
    fingerprints can meet at one value, so a large group of near copies costs
    rows in proportion to its size and never all its pairs.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: partners meet half-way between their fingerprints")
    edges = np.linspace(0, BITS, max_bits + 3).astype(int)
    blocks = [range(lo, hi) for lo, hi in zip(edges, edges[1:])]
    masks, flips = [], []
    for shared in combinations(range(len(blocks)), len(blocks) - max_bits):
        fixed = {int(bit) for k in shared for bit in blocks[k]}
        free = [bit for bit in range(BITS) if bit not in fixed]
        masks.append(F.lit(_signed(sum(1 << bit for bit in fixed))))
        near = [sum(1 << b for b in some) for n in range(max_bits // 2 + 1) for some in combinations(free, n)]
        flips.append(F.array(*[F.lit(_signed(x)) for x in near]))
    keyed = prints.select("fp", F.posexplode(F.array(*masks)).alias("block", "mask")).select(
        "fp", "block", F.col("fp").bitwiseAND(F.col("mask")).alias("key")
    )
    shared = materialize(keyed.groupBy("block", "key").agg(F.count("*").alias("n")).where("n > 1").select("block", "key"))
    probes = keyed.join(shared, ["block", "key"], "left_semi").select(
        "fp", F.explode(F.element_at(F.array(*flips), F.col("block") + 1)).alias("flip")
    )
    met = probes.select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("value")).distinct()
    groups = met.groupBy("value").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
    pairs = groups.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where("a <> b").distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fp, component_id, group)`` for every row of ``docs (doc_id, text)``.

    ``fp`` is the row's SimHash, ``component_id`` the smallest ``doc_id`` that
    a chain of close fingerprints reaches, and ``group`` a key of that chain.
    A null or empty text has fingerprint 0 and is linked like any other.
    Repeated rows each give a row; rows with a null ``doc_id`` take part, but
    only a group made of such rows has a null ``component_id``.  Other columns
    are ignored; an empty table gives an empty result.
    """
    rows = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")))
    lowest = rows.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = connected_components(close_links(lowest.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    placed = lowest.join(roots, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("group"))
    named = placed.groupBy("group").agg(F.min("first").alias("component_id"))
    # written, so that the join below sees plain shuffles on both sides and a popular fingerprint can be split
    labels = materialize(placed.join(named, "group").select("fp", "group", "component_id"))
    return rows.join(labels, "fp").select("doc_id", "fp", "component_id", "group")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest ``doc_id``.

    All columns are kept as they are.  Of repeated rows, and of rows that share
    both ``doc_id`` and text, one stays.  Rows without ``doc_id`` stay only if
    nothing in their group has one.
    """
    key = [F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id_key"), F.xxhash64("text").alias("text_hash")]
    named = docs.select(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *key).alias("doc_id"), "text")
    groups = near_duplicate_groups(named, shingle_words, max_bits)
    kept = groups.groupBy("group").agg(F.min("doc_id").alias("kept")).select("kept.id_key", "kept.text_hash")
    rows = docs.select(F.struct("*").alias("row"), *key).join(kept, ["id_key", "text_hash"], "left_semi")
    # the join has already brought equal keys together, so numbering them moves nothing
    repeats = Window.partitionBy("id_key", "text_hash").orderBy("text_hash")
    return rows.withColumn("nth", F.row_number().over(repeats)).where("nth = 1").select("row.*")
