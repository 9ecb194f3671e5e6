"""Removal of long passages that occur more than once, byte by byte, anywhere in a corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acqlens.llm.steps import materialize
from acqlens.operators.membership import maybe_in

#: Bytes of a passage that count as a repeat.
LENGTH = 400
#: Bytes of the anchors that equal passages are found by.
ANCHOR = 64
#: Window starts hashed at a time, which bounds the memory a very long text needs.
CHUNK = 1 << 20
#: Runs whose windows are listed at a time.
RUNS = 1000
#: Neighbouring windows judged together by the bytes they all have.
SPAN = 32

_BASE = 0x9E3779B97F4A7C15
_WRAP = (1 << 64) - 1
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


class Powers:
    """Powers of the hash base and their inverses, modulo 2^64, grown as needed."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 14)
            self.up, self.down = (
                np.cumprod(np.insert(np.full(size - 1, base, dtype=np.uint64), 0, np.uint64(1)), dtype=np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64))
            )
        return self.up[:n], self.down[:n]


def _sums(data: np.ndarray, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial sums of ``data``, from which any stretch's hash follows, and the factors that make it free of position."""
    up, down = powers.upto(len(data) + 1)
    return np.insert(np.cumsum(_CODES[data] * up[:-1], dtype=np.uint64), 0, np.uint64(0)), down


def _anchored(data: np.ndarray, powers: Powers) -> np.ndarray:
    """Runs of 400-byte windows that share an anchor: columns anchor hash, hash of the run's bytes, first and last window start.

    The anchor of a window is the 64-byte string in it whose scrambled hash is
    smallest, the leftmost of equals.  It depends on the window's bytes only,
    so equal windows have equal anchors at equal places.
    """
    total, down = _sums(data, powers)
    grams = (total[ANCHOR:] - total[:-ANCHOR]) * down[: len(data) - ANCHOR + 1]
    mixed = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    ranked = (mixed & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, windows = LENGTH - ANCHOR + 1, len(data) - LENGTH + 1
    blocks = np.full(-(-len(ranked) // width) * width, _WRAP, dtype=np.uint64)
    blocks[: len(ranked)] = ranked
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    at = np.minimum(behind[:windows], ahead[width - 1 : width - 1 + windows]) & np.uint64(0xFFFFFFFF)
    first = np.flatnonzero(np.insert(at[1:] != at[:-1], 0, True))
    last = np.append(first[1:], windows) - 1
    run = (total[last + LENGTH] - total[first]) * down[first]
    return np.stack([grams[at[first].astype(np.int64)].view(np.int64), run.view(np.int64), first, last], axis=1)


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    powers = Powers()
    for batch in batches:
        found, owners = [], []
        for text_hash, text in zip(batch["text_hash"], batch["text"]):
            data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
            for at in range(0, len(data) - LENGTH + 1, CHUNK):
                runs = _anchored(data[at : at + CHUNK + LENGTH - 1], powers)
                runs[:, 2:] += at
                found.append(runs)
                owners.append(np.full(len(runs), text_hash))
        if found:
            frame = pd.DataFrame(np.concatenate(found), columns=["anchor", "run", "first", "last"])
            yield frame.assign(text_hash=np.concatenate(owners))


def _cut_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of the wanted runs of each text."""
    for batch in batches:
        rows = []
        for text, wanted in zip(batch["text"], batch["wanted"]):
            data = text.encode("utf-8", "replace")
            rows += [(run["anchor"], run["run"], data[run["first"] : run["last"] + LENGTH]) for run in wanted]
        yield pd.DataFrame(rows, columns=["anchor", "run", "data"])


def _opened(data: bytes, anchor: int, powers: Powers) -> tuple[np.ndarray, np.ndarray, int]:
    """The running sums of a run's bytes and the place of its anchor."""
    total, down = _sums(np.frombuffer(data, dtype=np.uint8), powers)
    grams = (total[ANCHOR:] - total[:-ANCHOR]) * down[: len(data) - ANCHOR + 1]
    return total, down, int(np.argmax(grams.view(np.int64) == anchor))


def _hashes(total: np.ndarray, down: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    return ((total[starts + length] - total[starts]) * down[starts]).view(np.int64)


def _of_runs(runs: pd.DataFrame, places: list[np.ndarray], hashes: list[np.ndarray], names: tuple[str, str]) -> pd.DataFrame:
    """A row for each place and hash of each run."""
    sizes = [len(p) for p in places]
    keys = {name: np.repeat(runs[name].to_numpy(), sizes) for name in ("anchor", "run")}
    return pd.DataFrame(keys | {names[0]: np.concatenate(places), names[1]: np.concatenate(hashes)})


def _cores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each span of a run's windows, the hash of the bytes that all windows of the span have.

    Spans are counted from the anchor to the left, so equal windows of two runs
    lie in spans of the same number.
    """
    powers = Powers()
    for batch in batches:
        if len(batch):
            spans, hashes = [], []
            for anchor, data in zip(batch["anchor"], batch["data"]):
                total, down, at = _opened(data, anchor, powers)
                spans.append(np.arange((at - len(data) + LENGTH) // SPAN, at // SPAN + 1))
                hashes.append(_hashes(total, down, at - spans[-1] * SPAN, LENGTH - SPAN + 1))
            yield _of_runs(batch, spans, hashes, ("span", "core"))


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hash of each 400-byte window in the given spans of the runs, and its place in the run."""
    powers = Powers()
    for batch in batches:
        for low in range(0, len(batch), RUNS):
            rows, places, hashes = batch.iloc[low : low + RUNS], [], []
            for anchor, data, spans in zip(rows["anchor"], rows["data"], rows["spans"]):
                total, down, at = _opened(data, anchor, powers)
                place = np.arange(len(data) - LENGTH + 1)
                places.append(place[np.isin((at - place) // SPAN, spans)])
                hashes.append(_hashes(total, down, places[-1], LENGTH))
            yield _of_runs(rows, places, hashes, ("place", "window"))


def windows_in_common(pieces: DataFrame) -> DataFrame:
    """``(anchor, run, low, high)``: ranges of windows that another run of the same anchor has too.

    ``pieces (anchor, run, data)`` holds each run once.  Neighbouring windows
    have most bytes in common; only where these occur in another run are the
    windows themselves compared.  Both are counted one by one, so an anchor in
    any number of runs is spread over all tasks.
    """
    cores = pieces.mapInPandas(_cores, "anchor long, run long, span long, core long")
    likely = materialize(cores.groupBy("anchor", "core").agg(F.count("*").alias("n")).where("n > 1").drop("n"))
    spans = cores.where(maybe_in(likely, "core")).join(likely, ["anchor", "core"]).groupBy("anchor", "run").agg(F.collect_set("span").alias("spans"))
    windows = materialize(pieces.join(spans, ["anchor", "run"]).mapInPandas(_windows, "anchor long, run long, place long, window long"))
    again = materialize(windows.groupBy("anchor", "window").agg(F.count("*").alias("n")).where("n > 1").drop("n"))
    found = windows.where(maybe_in(again, "window")).join(again, ["anchor", "window"])
    # places that follow each other have the same distance from their rank; a run has at most 337
    rank = F.row_number().over(Window.partitionBy("anchor", "run").orderBy("place"))
    ranges = found.select("anchor", "run", "place", (F.col("place") - rank).alias("range")).groupBy("anchor", "run", "range")
    return ranges.agg(F.min("place").alias("low"), F.max("place").alias("high")).drop("range")


def _without(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text's bytes outside the given spans of window starts."""
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"], batch["spans"]):
            data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
            steps = np.zeros(len(data) + 1, dtype=np.int64)
            for span in spans if spans is not None else ():
                steps[span["low"]] += 1
                steps[span["high"] + LENGTH] -= 1
            gone = np.cumsum(steps[:-1]) > 0
            kept = data[~gone].tobytes()
            starts = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((len(data), int(gone.sum()), starts, hashlib.sha256(kept).hexdigest(), kept))
        frame = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
        yield frame.assign(doc_id=batch["doc_id"].astype("Int64").array)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``(text_hash, spans)``: for each text, ranges of starts of 400-byte strings that also start elsewhere."""
    texts = docs.where(F.octet_length("text") >= LENGTH).select(F.xxhash64("text").alias("text_hash"), "text")
    runs = materialize(texts.mapInPandas(_runs, "anchor long, run long, first long, last long, text_hash long"))
    kinds = runs.groupBy("anchor", "run").agg(F.count("*").alias("n"), F.min(F.struct("text_hash", "first", "last")).alias("example"))
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("n").alias("total")).where("total > 1")
    shared = materialize(kinds.join(mixed, "anchor").select("anchor", "run", "n", "kinds", "example"))
    # runs that differ but share an anchor may still have some windows in common
    wanted = shared.where("kinds > 1").select("example.text_hash", F.struct("anchor", "run", "example.first", "example.last").alias("one"))
    by_text = materialize(wanted.groupBy("text_hash").agg(F.collect_list("one").alias("wanted")))
    pieces = texts.where(maybe_in(by_text, "text_hash")).join(by_text, "text_hash").select("text", "wanted").mapInPandas(_cut_runs, "anchor long, run long, data binary")
    partly = windows_in_common(materialize(pieces.dropDuplicates(["anchor", "run"])))
    wholly = shared.where("n > 1").select("anchor", "run", F.lit(0).cast("long").alias("low"), (F.col("example.last") - F.col("example.first")).alias("high"))
    marks = materialize(wholly.unionByName(partly))
    spans = runs.join(marks, ["anchor", "run"]).select(
        "text_hash", F.struct((F.col("first") + F.col("low")).alias("low"), (F.col("first") + F.col("high")).alias("high")).alias("span")
    )
    return spans.groupBy("text_hash").agg(F.collect_set("span").alias("spans"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept)`` for every row of ``docs (doc_id, text)``.

    Every byte goes that a 400-byte string covers which also starts at another
    place, in the same text or any other; ``kept`` holds the rest.  Matches are
    judged on the texts as given, so all copies of a passage go.  Repeated rows
    count as copies of each other.  Null and empty texts have no bytes; other
    columns are ignored.

    Equal 400-byte strings contain the same anchor at the same place, so only
    the windows of stretches around anchors that occur twice are compared.
    """
    spans = materialize(repeated_spans(docs))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    # texts without a repeat stay where they are; only the others are brought together with their spans
    repeats = F.coalesce(maybe_in(spans, "text_hash"), F.lit(False))
    untouched = rows.where(~repeats).withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    found = rows.where(repeats).join(spans, "text_hash", "left").select("doc_id", "text", "spans").unionByName(untouched.drop("text_hash"))
    return found.mapInPandas(_without, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
