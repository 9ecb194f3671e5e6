"""Judging urls by host and path rules kept in a sorted array of digests."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acqlens.sources.storage import table_root

#: Rules in one file; the driver holds one file's rules at a time.
IN_FILE = 1_000_000
ALLOW, BLOCK = "allow", "block"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """A url's host, its letters A-Z in lower case, and its path; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _share(spark: SparkSession, content: bytes) -> str:
    """Puts a file into the shared folder, unless it is there, and has Spark copy it to every executor; returns its name."""
    name = f"url-rules-{hashlib.sha256(content).hexdigest()}"
    path, partial = (spark._jvm.org.apache.hadoop.fs.Path(f"{table_root(spark)}/{n}") for n in (name, f"{name}-{uuid.uuid4().hex}"))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        out = files.create(partial, False)
        out.write(bytearray(content))
        out.close()
        files.rename(partial, path)
    spark.sparkContext.addFile(path.toString())
    return name


def write_rules(rules: DataFrame) -> list[str]:
    """Writes ``rules (rule, verdict)`` sorted by digest into files that every executor gets; returns their names.

    A file holds the number of its rules, their digests in order, the ends of
    their texts, whether each blocks, and the texts.  It lies in the shared
    folder, from where Spark copies it to each executor, later ones included.
    """
    spark = rules.sparkSession
    keyed = rules.select("rule", "verdict", F.xxhash64("rule").alias("digest"))
    files = max(1, -(-keyed.count() // IN_FILE))
    names: list[str] = []
    part: list[tuple[int, bytes, bool]] = []

    def flush() -> None:
        digests, texts, blocks = zip(*part)
        header = np.array([len(part), *digests, *np.cumsum([len(t) for t in texts])], "<i8").tobytes()
        names.append(_share(spark, header + np.array(blocks, np.uint8).tobytes() + b"".join(texts)))
        part.clear()

    # rows come from one partition at a time
    for row in keyed.repartitionByRange(files, "digest").sortWithinPartitions("digest", "rule").toLocalIterator():
        part.append((row["digest"], row["rule"].encode(), row["verdict"] == BLOCK))
        if len(part) == IN_FILE:
            flush()
    if part:
        flush()
    return names


class RuleFile:
    """One file of rules, mapped into memory: its pages are shared by all tasks of a machine."""

    def __init__(self, path: str):
        size = int(np.fromfile(path, "<i8", 1)[0])
        numbers = np.memmap(path, "<i8", "r", shape=1 + 2 * size)
        self.digests, self.ends = numbers[1 : 1 + size], numbers[1 + size :]
        rest = np.memmap(path, np.uint8, "r", offset=8 * (1 + 2 * size))
        self.blocks, self.texts = rest[:size], rest[size:]

    def find(self, digests: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``texts`` are rules, and whether those block; equal digests are told apart by the full text."""
        places = np.searchsorted(self.digests, digests)
        found, blocks = np.zeros(len(texts), bool), np.zeros(len(texts), bool)
        open_ = np.flatnonzero(places < len(self.digests))
        while len(open_ := open_[self.digests[places[open_]] == digests[open_]]):
            for k in open_.tolist():
                place = places[k]
                start = self.ends[place - 1] if place else 0
                if self.texts[start : self.ends[place]].tobytes() == texts[k].encode():
                    found[k], blocks[k] = True, self.blocks[place]
            places[open_] += 1
            open_ = open_[~found[open_] & (places[open_] < len(self.digests))]
        return found, blocks


def _lookup(names: list[str]):
    """For each url's possible rules, longest first: the first that exists, and its verdict."""

    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        files = [RuleFile(SparkFiles.get(name)) for name in names]
        for candidates, digests in batches:
            lengths = candidates.map(len).to_numpy(np.int64)
            row = np.repeat(np.arange(len(candidates)), lengths)
            texts = np.concatenate([*candidates, np.empty(0, object)])
            keys = np.concatenate([*digests, np.empty(0, np.int64)]).astype(np.int64)
            found, blocks = np.zeros(len(row), bool), np.zeros(len(row), bool)
            for file in files:
                here, blocking = file.find(keys, texts)
                found |= here
                blocks |= blocking
            hits = np.flatnonzero(found)
            rows, first = np.unique(row[hits], return_index=True)
            out = pd.DataFrame({"rule": None, "verdict": None}, index=range(len(candidates)), dtype=object)
            out.loc[rows, "rule"] = texts[hits[first]]
            out.loc[rows, "verdict"] = np.where(blocks[hits[first]], BLOCK, ALLOW)
            yield out

    return run


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = ALLOW) -> DataFrame:
    """Whether each url of ``pages (page_id, url)`` is allowed or blocked by ``rules (host, path, verdict)``.

    A rule fits its host and all hosts below it if the url's path starts with
    the rule's path.  Of several, the longest (host and path together) counts,
    then the one with the longer host.  Of repeated rules that disagree, the
    blocking one counts.  Returns ``page_id, host, path, rule, verdict``;
    where no rule fits, ``rule`` is null and the verdict ``otherwise``.

    Rules are kept as 64-bit digests in sorted files mapped into memory by
    every task.  A url's possible rules are the ends of its host with the
    starts of its path, of the lengths that paths of rules have; their digests
    are searched all at once and confirmed by the full text.

    A null url, or one without ``://``, has an empty host and path, which no
    rule fits.  Rules with a null host or path, or an empty host, fit nothing.
    Repeated rows and rows without ``page_id`` are judged like others; other
    columns are ignored; empty tables are fine.
    """
    spark = pages.sparkSession
    rules = rules.where("host <> '' and path is not null")
    joined = rules.groupBy(F.concat("host", "path").alias("rule")).agg(F.max("verdict").alias("verdict"))
    names = write_rules(joined)
    # one number for each length that a rule's path has
    lengths = sorted(row[0] for row in rules.select(F.length("path")).distinct().collect())
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    if not names:
        return urls.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    labels = F.split("host", r"\.")
    hosts = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), ".")
    )
    starts = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length("path"))
    possible = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda n: F.struct(
        (-F.length(h) - n).alias("order"), (-F.length(h)).alias("host_order"), F.concat(h, F.substring("path", F.lit(1), n)).alias("rule")
    ))))
    candidates = F.when(F.col("host") != "", F.array_sort(possible)["rule"]).otherwise(F.array().cast("array<string>"))
    look_up = F.pandas_udf(_lookup(names), "rule string, verdict string")
    judged = urls.withColumn("candidates", candidates).withColumn(
        "found", look_up("candidates", F.transform("candidates", lambda c: F.xxhash64(c)))
    )
    return judged.select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict")
    )
