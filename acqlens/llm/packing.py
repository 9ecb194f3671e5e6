"""Packing tokenized documents into training sequences by cutting-stock column generation."""

from __future__ import annotations

import base64
import functools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from acqlens.operators.ordering import POS, SIZE, with_positions
from acqlens.sources.storage import materialize

SEQUENCE = 2048
END_ID = 1
#: Lengths are planned in steps of this many tokens, which wastes about half a step a piece.
GRAIN = 16
#: The linear program stops when it is proven to be within this share of the fewest sequences.
GAP = 0.002

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

#: The fast encoder fails on some hundred thousand white space characters in a row; texts with as many as this take the slow one.
LONG_SPACE = re.compile(r"\s{10000}")
#: Sequences that one row is unfolded into at a time.
UNFOLD = 65_536

PIECES = "place string, doc_id long, start long, length long, ids_crc32 long, doc_tokens long, size_class int, task int, nth long"


def byte_level_encoder(ranks_file: str) -> tiktoken.Encoding:
    """The byte-level BPE of a file of base64 tokens and ranks; its end-of-text marker is the next id."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


@functools.cache
def _patient_encoder(tokenizer_dir: str, special: bool) -> Tokenizer:
    encoder = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    encoder.encode_special_tokens = not special
    return encoder


def byte_level_ids(encoder: tiktoken.Encoding, tokenizer_dir: str, text: str, special: bool = True) -> np.ndarray:
    """A text's ids; with ``special``, the end-of-text marker inside it is one id and not plain text."""
    if LONG_SPACE.search(text):
        return np.array(_patient_encoder(tokenizer_dir, special).encode(text, add_special_tokens=False).ids, dtype="<u4")
    return encoder.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())


def _pieces(tokenizer_dir: str | None):
    """Cuts each text's ids into full sequences and a rest, numbering the pieces of each size class within the task."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
        encoder = byte_level_encoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
        task, seen = TaskContext.get().partitionId(), np.zeros(SEQUENCE // GRAIN + 1, dtype=np.int64)
        for batch in batches:
            out = []
            for place, doc_id, text in zip(batch["place"], batch["doc_id"].astype("Int64"), batch["text"]):
                ids = np.append(byte_level_ids(encoder, folder, text or ""), END_ID).astype("<u4")
                for start in range(0, len(ids), SEQUENCE):
                    piece = ids[start : start + SEQUENCE]
                    size = -(-len(piece) // GRAIN)
                    out.append((place, doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), size, task, seen[size]))
                    seen[size] += 1
            frame = pd.DataFrame(out, columns=["place", "doc_id", "start", "length", "ids_crc32", "doc_tokens", "size_class", "task", "nth"])
            yield frame.astype({"doc_id": "Int64"})

    return cut


def _best_pattern(values: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable way to fill a sequence: an unbounded knapsack over sizes 1 to ``capacity``."""
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        totals = values[1 : room + 1] + best[room - 1 :: -1][:room]
        size = int(np.argmax(totals)) + 1
        best[room], choice[room] = (totals[size - 1], size) if totals[size - 1] > best[room - 1] + 1e-12 else (best[room - 1], 0)
    pattern, room = np.zeros(capacity + 1), capacity
    while room > 0:
        pattern[choice[room]] += choice[room] > 0
        room -= max(1, int(choice[room]))
    return pattern


def sequence_patterns(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns of size classes, and how often to use each, that hold ``demand[size]`` pieces of every size.

    A linear program over patterns starts with one size per pattern.  The
    prices of its solution go into a knapsack, whose best pattern joins the
    program until no new pattern can save more than ``GAP``.  The solution is
    rounded to whole uses; the few pieces left over, whose number depends on
    the number of sizes and not on the data, are placed largest first.
    """
    capacity = len(demand) - 1
    sizes = np.flatnonzero(demand)
    if not len(sizes):
        return []
    wanted = demand[sizes].astype(float)
    columns = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1 / np.diag(columns))
    uses = inverse @ wanted
    while True:
        prices = inverse.sum(axis=0)
        values = np.full(capacity + 1, -1.0)
        values[sizes] = prices
        pattern = _best_pattern(values, capacity)[sizes]
        if prices @ pattern <= 1 + GAP:
            break
        change = inverse @ pattern
        ratios = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        out = int(np.argmin(ratios))
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        columns[:, out] = pattern
        uses = np.maximum(uses - ratios[out] * change, 0)
        uses[out] = ratios[out]
    left, plan = demand[sizes].astype(np.int64), []
    for k in np.argsort(-(uses % 1), kind="stable"):
        pattern = np.round(columns[:, k]).astype(np.int64)
        times = min(int(np.ceil(uses[k] - 1e-6)), int((left[pattern > 0] // pattern[pattern > 0]).min()))
        if times > 0:
            left -= times * pattern
            plan.append((pattern, times))
    while left.any():
        pattern, room = np.zeros(len(sizes), dtype=np.int64), capacity
        for k in range(len(sizes) - 1, -1, -1):
            pattern[k] = min(left[k], room // sizes[k])
            room -= pattern[k] * sizes[k]
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        left -= times * pattern
        plan.append((pattern, times))
    spread = np.zeros((len(plan), capacity + 1), dtype=np.int64)
    spread[:, sizes] = [pattern for pattern, _ in plan]
    return [(pattern, times) for pattern, (_, times) in zip(spread, plan)]


def _slots(plan: list[tuple[np.ndarray, int]]) -> list[tuple[int, int, int, int, int]]:
    """For each size class, which ranks go to which sequences: ``(size_class, low, high, per_sequence, first_sequence)``."""
    rows, first = [], 0
    used = np.zeros(len(plan[0][0]) if plan else 0, dtype=np.int64)
    for pattern, times in plan:
        for size in np.flatnonzero(pattern):
            taken = int(pattern[size]) * times
            rows.append((int(size), int(used[size]), int(used[size]) + taken, int(pattern[size]), first))
            used[size] += taken
        first += times
    return rows


def _slots_in_order(spark: SparkSession, plan: list[tuple[np.ndarray, int]]) -> DataFrame:
    """A slot for each piece: ``(size_class, rank, sequence_id)``, the uses of every pattern spread evenly over all sequences."""
    patterns = spark.createDataFrame(
        [(k, times, [(int(s), int(pattern[s])) for s in np.flatnonzero(pattern)]) for k, (pattern, times) in enumerate(plan)],
        "pattern int, times long, sizes array<struct<size_class: int, per_sequence: int>>",
    )
    parts = patterns.withColumn("part", F.explode(F.expr(f"sequence(0L, (times - 1) div {UNFOLD})")))
    uses = parts.repartition("pattern", "part").withColumn(
        "use", F.explode(F.expr(f"sequence(part * {UNFOLD}, least(times, (part + 1) * {UNFOLD}) - 1)"))
    )
    uses = uses.withColumn("turn", (F.col("use") + 0.5) / F.col("times"))
    sequences = with_positions(uses, [], [F.col("turn").asc(), F.col("pattern").asc()]).withColumnRenamed(POS, "sequence_id").drop(SIZE)
    slots = sequences.select("sequence_id", F.inline("sizes")).withColumn("nth", F.explode(F.expr("sequence(1, per_sequence)")))
    ranked = with_positions(slots, ["size_class"], [F.col("sequence_id").asc(), F.col("nth").asc()])
    return ranked.select("size_class", F.col(POS).alias("rank"), "sequence_id")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, place: str | None = None) -> DataFrame:
    """Places every token of ``docs (doc_id, text)`` in a training sequence of at most 2048 tokens.

    A document is its token ids and a closing id 1.  It is cut into full
    sequences and a rest; the rests are combined by patterns found over the
    histogram of their lengths.  Pieces are ranked within their length class
    and the rank decides the sequence, so only the histogram, at most 128
    numbers, reaches Spark's driver.  Returns per piece ``doc_id, start, length,
    ids_crc32, doc_tokens, sequence_id, offset``.

    ``place`` names a column whose order the sequences shall follow: the
    pieces of each length class then go to sequences spread evenly over all,
    in that order, so any stretch of sequences holds about the documents of
    the same stretch of ``place``.  Without it, sequences have no order.

    Null and empty texts consist of the closing id alone.  Repeated rows and
    rows without ``doc_id`` are packed like any other.  Other columns are
    ignored; an empty table gives an empty result.  ``tokenizer_dir`` holds
    the vocabulary and defaults to the environment variable TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    order = F.lit(None) if place is None else F.col(place)
    texts = docs.select(order.cast("string").alias("place"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = materialize(texts.mapInPandas(_pieces(tokenizer_dir), PIECES))
    demand = np.zeros(SEQUENCE // GRAIN + 1, dtype=np.int64)
    for row in pieces.groupBy("size_class").count().collect():
        demand[row["size_class"]] = row["count"]
    plan = sequence_patterns(demand)
    if place is not None and plan:
        ranked = with_positions(pieces, ["size_class"], [F.col("place").asc_nulls_last(), F.col("start").asc()])
        return _filled(ranked.withColumnRenamed(POS, "rank").join(_slots_in_order(spark, plan), ["size_class", "rank"]))
    counts = pieces.groupBy("size_class", "task").count()
    earlier = Window.partitionBy("size_class").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("size_class", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    slots = spark.createDataFrame(
        _slots(plan), "size_class int, low long, high long, per_sequence long, first_sequence long"
    )
    ranked = pieces.join(before, ["size_class", "task"]).withColumn("rank", F.col("before") + F.col("nth"))
    # at most one row for each size of each pattern: some thousand, whatever the data
    placed = ranked.join(F.broadcast(slots), ["size_class"]).where("rank >= low and rank < high")
    sequence = F.col("first_sequence") + F.expr("(rank - low) div per_sequence")
    return _filled(placed.withColumn("sequence_id", sequence))


def _filled(placed: DataFrame) -> DataFrame:
    """The pieces with their offsets in the sequences they were given."""
    ahead = Window.partitionBy("sequence_id").orderBy("size_class", "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("offset")
    )
