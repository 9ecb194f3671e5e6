"""Exact BM25 top-k search with whole documents as queries, over sharded indexes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acqlens.sources.storage import materialize

K1, B = 1.2, 0.75
TOP = 10
#: Pairs of a query and one of its words sent to the tasks at a time, which bounds what is broadcast.
QUERY_ROWS = 4_000_000
#: An index is full when it has this many documents or bytes of text.
SHARD_DOCS = 4096
SHARD_BYTES = 24_000_000
#: Queries scored together.
TOGETHER = 128
#: Words in more than this share of an index's documents are added up by a matrix product, others by their postings.
COMMON = 0.04

#: Characters that separate words, besides the space.
PUNCTUATION = ".,;:!?()[]{}<>|\"'*#$%&\t\n\x0b\x0c\r"
HITS = "query_id long, doc_id long, score double"


def _plain(text: str) -> Column:
    """Lower-cased text with punctuation as spaces, the form in which all parts of the search see words."""
    return F.translate(F.lower(text), PUNCTUATION, " " * len(PUNCTUATION))


def _words(text: str) -> Column:
    return F.filter(F.split(_plain(text), " "), lambda w: w != "")


@dataclass
class QueryBlock:
    """Some queries as word numbers, sorted by query and number, and the words with their BM25 weights in order of number."""

    ids: np.ndarray
    terms: pa.Array
    weight: np.ndarray
    starts: np.ndarray
    term: np.ndarray


def _block(rows: pa.Table) -> QueryBlock:
    rows = rows.sort_by("word")
    sizes = rows["queries"].to_pandas().map(len).to_numpy()
    query, term = np.concatenate(rows["queries"].to_pandas().to_list()), np.repeat(np.arange(len(rows), dtype=np.int32), sizes)
    order = np.argsort(query, kind="stable")
    ids, starts = np.unique(query[order], return_index=True)
    return QueryBlock(ids, rows["word"].combine_chunks(), rows["weight"].to_numpy(), np.append(starts, len(order)), term[order])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges that begin at ``starts``, one range after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class Best:
    """Each query's best matches so far: scores and document ids, best first; a score of 0 marks a free place."""

    def __init__(self, queries: int, top: int):
        self.score = np.zeros((queries, top))
        self.doc = np.zeros((queries, top), dtype=np.int64)

    def add(self, query: int, doc: np.ndarray, score: np.ndarray) -> None:
        doc, score = np.append(self.doc[query], doc), np.append(self.score[query], score)
        leading = np.lexsort((doc, -score))[: self.doc.shape[1]]
        self.doc[query], self.score[query] = doc[leading], score[leading]


class Shard:
    """An index of some documents, limited to the words that queries ask for."""

    def __init__(self, docs: pa.Table, queries: QueryBlock, mean_length: float, top: int):
        docs = docs.sort_by("doc_id")
        # equal texts score the same and the smallest ids win, so further copies can't be among the best
        text = pd.Series(docs["plain"].combine_chunks().dictionary_encode().indices.to_numpy())
        docs = docs.filter(pa.array(text.groupby(text).cumcount().to_numpy() < top))
        self.queries, self.top = queries, top
        self.ids = docs["doc_id"].to_numpy()
        norm = K1 * (1 - B + B * pc.utf8_length(docs["plain"]).to_numpy() / mean_length)
        words = pc.split_pattern(docs["plain"].combine_chunks(), " ")
        number = pc.index_in(words.flatten(), value_set=queries.terms)
        owner = np.repeat(np.arange(len(docs)), pc.list_value_length(words).to_numpy())[number.is_valid().to_numpy(zero_copy_only=False)]
        keys, times = np.unique(owner * len(queries.terms) + number.drop_null().to_numpy(), return_counts=True)
        self.doc, self.term = np.divmod(keys, len(queries.terms))
        self.gain = queries.weight[self.term] * times * (K1 + 1) / (times + norm[self.doc])
        self.first = np.searchsorted(self.doc, np.arange(len(docs) + 1))

    def search(self, found: Best) -> None:
        """Add each query's best documents to ``found``; among equal scores the smallest ids win.

        All documents get a score in single precision.  Those that its rounding
        could have kept from the best, here and in earlier indexes, are scored
        again in double precision.
        """
        queries, many = self.queries, len(self.ids)
        held = np.bincount(self.term, minlength=len(queries.terms))
        common = np.flatnonzero(held > COMMON * many)
        column = np.full(len(held), -1)
        column[common] = np.arange(len(common))
        at = column[self.term]
        dense = np.zeros((len(common), many), dtype=np.float32)
        dense[at[at >= 0], self.doc[at >= 0]] = self.gain[at >= 0]
        order = np.argsort(self.term, kind="stable")
        doc, gain, first = self.doc[order], self.gain[order], np.cumsum(held) - held
        marked = np.zeros(len(held), dtype=bool)
        for low in range(0, len(queries.ids), TOGETHER):
            starts = queries.starts[low : low + TOGETHER + 1]
            sizes = np.diff(starts)
            term, query = queries.term[starts[0] : starts[-1]], np.repeat(np.arange(len(sizes)), sizes)
            at = column[term]
            asked = np.zeros((len(sizes), len(common)), dtype=np.float32)
            asked[query[at >= 0], at[at >= 0]] = 1
            scores = asked @ dense
            rare, owner = term[at < 0], query[at < 0]
            postings = _ranges(first[rare], held[rare])
            cells = np.repeat(owner * many, held[rare]) + doc[postings]
            scores += np.bincount(cells, weights=gain[postings], minlength=scores.size).reshape(scores.shape).astype(np.float32)
            least = np.partition(scores, many - self.top, axis=1)[:, many - self.top] if many > self.top else np.zeros(len(sizes))
            # sums of n positive numbers are off by n roundings at most
            limit = np.maximum(found.score[low : low + TOGETHER, -1], least) * (1 - (sizes + 8) * 2.0**-22)
            who, which = np.nonzero((scores >= limit[:, None]) & (scores > 0))
            cuts = np.searchsorted(who, np.arange(len(sizes) + 1))
            for k in np.flatnonzero(np.diff(cuts)):
                best = which[cuts[k] : cuts[k + 1]]
                own = term[starts[k] - starts[0] : starts[k + 1] - starts[0]]
                lengths = self.first[best + 1] - self.first[best]
                words = _ranges(self.first[best], lengths)
                marked[own] = True
                exact = np.bincount(np.repeat(np.arange(len(best)), lengths), weights=self.gain[words] * marked[self.term[words]], minlength=len(best))
                marked[own] = False
                found.add(low + k, self.ids[best], exact)


def _index_sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows, as many at a time as go into one index."""
    held: list[pa.RecordBatch] = []
    docs = size = 0
    for batch in batches:
        start = 0
        for k, length in enumerate(pc.binary_length(batch["plain"]).to_pylist(), 1):
            docs, size = docs + 1, size + length
            if docs == SHARD_DOCS or size >= SHARD_BYTES:
                yield pa.Table.from_batches([*held, batch.slice(start, k - start)])
                held, docs, size, start = [], 0, 0, k
        held.append(batch.slice(start))
    if docs:
        yield pa.Table.from_batches(held)


def _search_shards(queries, mean_length: float, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = queries.value
        found = Best(len(block.ids), top)
        for docs in _index_sized(batches):
            Shard(docs, block, mean_length, top).search(found)
        query, place = np.nonzero(found.score)
        columns = block.ids[query], found.doc[query, place], found.score[query, place]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "doc_id", "score"])

    return run


def query_words(docs: DataFrame, queries: Column) -> tuple[DataFrame, int, float]:
    """All words of the query documents, the number of blocks they come in, and the mean document length in characters.

    Each row has a block, a word, its BM25 weight and the block's queries that
    hold it.  Weights follow from the number of documents with the word.
    """
    rows = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    total, mean_length = rows.agg(F.count("*"), F.avg(F.length("text"))).first()
    # a plain explode would split every text once more, to leave out empty lists; their null words match nothing
    known = rows.select(F.col("doc_id").cast("long").alias("doc_id"), F.array_distinct(_words("text")).alias("words"), queries.alias("asked"))
    spread = known.select(F.explode_outer("words").alias("word")).groupBy("word").agg(F.count("*").alias("df"))
    asked = known.where("asked").select(F.col("doc_id").alias("query_id"), F.size("words").alias("n"), "words")
    blocks = max(1, -(-(asked.agg(F.sum("n")).first()[0] or 0) // QUERY_ROWS))
    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block")
    holders = asked.select(block, "query_id", F.explode_outer("words").alias("word")).groupBy("block", "word").agg(F.collect_set("query_id").alias("queries"))
    weight = F.log(1 + (F.lit(total) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    return holders.join(spread, "word").select("block", "word", weight.alias("weight"), "queries"), blocks, mean_length or 1.0


def search_similar(docs: DataFrame, queries: Column, top: int = TOP) -> DataFrame:
    """``(query_id, rank, doc_id, score)``: for every document that ``queries`` selects, its ``top`` BM25 matches among all.

    A query consists of all different words of its document.  Every task
    indexes the documents it reads, one index after another, and answers all
    queries on each; the tasks' best are merged into the exact overall best, with equal scores in
    order of ``doc_id``.  The query document itself counts as a match.

    Rows without ``doc_id`` or text are neither found nor searched for.  Rows
    that repeat a ``doc_id`` form one query and are found one by one.  Other
    columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    words, blocks, mean_length = query_words(docs, queries)
    words = materialize(words)
    plain = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), _plain("text").alias("plain"))
    # each task returns its best for every query, so there are no more tasks than run at once, however many documents there are
    plain = plain.coalesce(spark.sparkContext.defaultParallelism)
    found = None
    for k in range(blocks):
        rows = words.where(F.col("block") == k).drop("block").toArrow()
        if len(rows):
            hits = plain.mapInArrow(_search_shards(spark.sparkContext.broadcast(_block(rows)), mean_length, top), HITS)
            found = hits if found is None else found.unionByName(hits)
    if found is None:
        found = spark.createDataFrame([], HITS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "doc_id", "score")
