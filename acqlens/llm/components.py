"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acqlens.sources.storage import materialize

#: A node with very many links is spread over this many join keys.
SALTS = 16


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """``links (node, other)`` with ``low``, the smallest of the node and all its others.

    The minimum is pre-aggregated before its shuffle; the join back is salted,
    so the links of one busy node go to several tasks.
    """
    lows = links.groupBy("node").agg(F.min("other").alias("low")).select(
        "node", F.least("node", "low").alias("low"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    )
    salted = links.withColumn("salt", F.pmod(F.xxhash64("other"), F.lit(SALTS)).cast("int"))
    return salted.join(lows, ["node", "salt"]).select("node", "other", "low")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``; ``root`` is the smallest node it can reach.

    Each pass hangs the larger neighbours of every node, then its smaller
    ones, on the smallest node nearby.  Path lengths shrink geometrically, so
    the number of passes grows with the logarithm of the longest chain.  Links
    stay distributed; only a row count and a checksum come back per pass.
    Nulls and self-links are ignored; an empty table gives an empty result.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _smallest_neighbour(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        near = _smallest_neighbour(larger.where("node <> other").distinct())
        edges = materialize(
            near.select("node", F.col("low").alias("other"))
            .unionByName(near.where("other <> low").select(F.col("other").alias("node"), F.col("low").alias("other")))
            .distinct()
        )
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, other))")).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct()
    return edges.select("node", F.col("other").alias("root")).unionByName(roots)
