"""Aligning the tokens of two tokenizers over the same bytes, and how usual each aligned pair is in the corpus."""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acqlens.llm.packing import byte_level_encoder, byte_level_ids
from acqlens.sources.storage import materialize

#: A pair with more than one in this many links goes to every executor, so at most this many pairs do.
FREQUENT = 100_000
#: Characters of text that a task splits and tokenizes at once, unless one text has more.
AT_ONCE = 3_000_000
#: Different stretches that are tokenized as one text.
TOGETHER = 2000
#: Goes before stretches that are tokenized as one text, so that none of them is at its start.
LEAD = " a"
#: Marks a break in a text; ESCAPED stands for the mark's first character itself.
MARK, ESCAPED = "\x1f1", "\x1f0"
#: No token of either vocabulary crosses the place before a space or line break that follows a visible character.
VISIBLE = r"\pL\pN\pP\pS"

ALIGNED = pa.schema(
    [("doc_id", pa.int64())]
    + [(name, pa.int64()) for name in ("n_a", "n_b", "n_groups")]
    + [("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))]
)


def one_to_one_runs(a: array, b: array) -> list[tuple[int, int, int]]:
    """Runs ``(i, j, width)`` in which ``a[i + k] == b[j + k]``, holding all common values of two rising arrays.

    Both arrays end alike.  Where tokens match one to one, both indexes rise
    together: slices of doubling width are compared at the present distance
    of the indexes, and of halving width after the first difference.  Only
    the irregular stretch behind a run is walked token by token, which gives
    the new distance.
    """
    runs, i, j, until = [], 0, 0, len(a)
    while i < until:
        from_i, width, growing = i, 1, True
        while width := min(width, until - i):
            if a[i : i + width] == b[j : j + width]:
                i, j = i + width, j + width
            else:
                growing = False
            width = width * 2 if growing else width // 2
        if i > from_i:
            runs.append((from_i, j - i + from_i, i - from_i))
        if i < until:
            x, y = a[i], b[j]
            while x != y:
                if x < y:
                    i += 1
                    x = a[i]
                else:
                    j += 1
                    y = b[j]
    return runs


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, one after another."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class Aligner:
    """Tokenizes and aligns texts, working out each different stretch between breaks once."""

    def __init__(self, tokenizer_dir: str):
        self.folder = tokenizer_dir
        self.byte_level = byte_level_encoder(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(k) else piece.replace("▁", " ").encode()
            for k, piece in enumerate(map(self.pieces.id_to_piece, range(self.pieces.get_piece_size())))
        ]
        self.n_a, n_b = self.byte_level.n_vocab, len(self.b_bytes)
        self.a_sizes = np.zeros(self.n_a, np.int64)
        for token in self.byte_level.token_byte_values():
            self.a_sizes[self.byte_level.encode_single_token(token)] = len(token)
        self.b_sizes = np.array([len(b) for b in self.b_bytes])
        # each id as text with what follows it: inside and at the end of a group's A ids, then of its B ids
        self.shown = pa.array([f"{k}{end}" for size, ends in ((self.n_a, ",|"), (n_b, ",;")) for end in ends for k in range(size)])

    def tokenize(self, texts: list[str], parts: list[list[int]]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
        """Tokens in both vocabularies of LEAD and the texts of each part; a part that they don't spell comes text by text."""
        joined = [LEAD + "".join([texts[k] for k in part]) for part in parts]
        # the piece vocabulary adds the first space itself
        for part, text, b in zip(parts, joined, self.pieces.encode([text[1:] for text in joined], num_threads=1)):
            if b"".join([self.b_bytes[t] for t in b]) == text.encode():
                yield part, byte_level_ids(self.byte_level, self.folder, text, special=False), np.array(b)
            elif len(part) > 1:
                yield from self.tokenize(texts, [[k] for k in part])

    def stretches(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """For each text: its tokens in A and B and its groups (-1 where not spelt), their text; then the pairs' starts and pairs."""
        alone = pc.match_substring_regex(texts, rf"[^{VISIBLE}]\z|▁").to_numpy(zero_copy_only=False)
        regular = np.flatnonzero(~alone).tolist()
        parts = [regular[k : k + TOGETHER] for k in range(0, len(regular), TOGETHER)] + [[k] for k in np.flatnonzero(alone).tolist()]
        order, all_a, all_b = [], [], []
        for part, a, b in self.tokenize(texts.to_pylist(), parts):
            order += [len(texts), *part]
            all_a.append(a)
            all_b.append(b)
        counts, shown = np.zeros((len(texts) + 1, 3), np.int64), np.full(len(texts) + 1, -1)
        counts[:, 2] = -1
        if not order:
            return counts, np.zeros(len(texts) + 1, np.int64), np.empty(0, np.int64), pa.array([""]), shown
        a, b = np.concatenate(all_a).astype(np.int64), np.concatenate(all_b)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        runs = np.array(one_to_one_runs(array("q", a_ends.tobytes()), array("q", b_ends.tobytes())))
        last_a, last_b = _ranges(runs[:, 0], runs[:, 2]), _ranges(runs[:, 1], runs[:, 2])
        # the ids of A and B in the order of the groups, as numbers of ``shown``
        a_until, b_until = np.r_[0, last_a + 1], np.r_[0, last_b + 1]
        ids = np.empty(len(a) + len(b), np.int64)
        code_a, code_b = a.copy(), b + 2 * self.n_a
        code_a[last_a] += self.n_a
        code_b[last_b] += len(self.b_bytes)
        ids[np.arange(len(a)) + np.repeat(b_until[:-1], np.diff(a_until))] = code_a
        ids[np.arange(len(b)) + np.repeat(a_until[1:], np.diff(b_until))] = code_b
        sizes = np.append(pc.binary_length(texts).to_numpy(), len(LEAD))[order]
        borders = np.r_[0, np.searchsorted(a_ends[last_a], np.cumsum(sizes)) + 1]
        offsets = pa.array(a_until[borders] + b_until[borders], pa.int32())
        groups = pc.binary_join(pa.ListArray.from_arrays(offsets, self.shown.take(pa.array(ids))), "")
        counts[order] = np.stack([np.diff(a_until[borders]), np.diff(b_until[borders]), np.diff(borders)], axis=1)
        starts = np.zeros(len(texts) + 1, np.int64)
        starts[order], shown[order] = borders[:-1], np.arange(len(order))
        return counts, starts, a[last_a] << 32 | b[last_b], groups, shown

    def align(self, ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        """Per text: counts, the digest of the groups, and the different linked pairs with how often each occurs."""
        texts = pc.fill_null(texts, "")
        marked = pc.replace_substring(pc.binary_join_element_wise(" ", texts, ""), MARK[0], ESCAPED)
        marked = pc.replace_substring_regex(marked, rf"([{VISIBLE}])([ \n])", rf"\1{MARK}\2")
        split = pc.split_pattern(marked, MARK)
        different = split.flatten().dictionary_encode()
        counts, starts, pairs, groups, shown = self.stretches(pc.replace_substring(different.dictionary, ESCAPED, MARK[0]))
        found, borders = different.indices.to_numpy(), split.offsets.to_numpy() - split.offsets[0].as_py()
        spelt = (np.minimum.reduceat(counts[found, 2], borders[:-1]) > 0) & (pc.binary_length(texts).to_numpy() > 0)
        totals = np.add.reduceat(counts[found], borders[:-1]) * spelt[:, None]
        row = np.repeat(np.arange(len(texts)), np.diff(borders))
        found, row = found[spelt[row]], row[spelt[row]]
        offsets = np.r_[0, np.cumsum(np.bincount(row, minlength=len(texts)))]
        written = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), groups.take(pa.array(shown[found]))), "")
        digests = [hashlib.sha256(text.as_buffer()[:-1]).hexdigest() if ok else "" for text, ok in zip(written, spelt)]
        kinds, kind = np.unique(pairs, return_inverse=True)
        lengths = counts[found, 2]
        linked = np.repeat(row, lengths) * max(1, len(kinds)) + kind[_ranges(starts[found], lengths)]
        linked, times = np.unique(linked, return_counts=True)
        row, kind = np.divmod(linked, max(1, len(kinds)))
        offsets = pa.array(np.r_[0, np.cumsum(np.bincount(row, minlength=len(texts)))], pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(v, t)) for v, t in ((kinds[kind], pa.int64()), (times, pa.int32()))]
        return pa.RecordBatch.from_arrays([ids, *map(pa.array, totals.T), pa.array(digests, pa.string()), *lists], schema=ALIGNED)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with at most AT_ONCE characters, or one longer text."""
    first = size = 0
    for row, length in enumerate(pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_pylist()):
        if row > first and size + length > AT_ONCE:
            yield batch.slice(first, row - first)
            first, size = row, 0
        size += length
    if batch.num_rows > first:
        yield batch.slice(first)


def _aligned(tokenizer_dir: str | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        for batch in batches:
            for part in _parts(batch):
                yield aligner.align(*part.columns)

    return run


def align_tokenizers(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of ``docs (doc_id, text)`` in two vocabularies line up.

    A space and the text are tokenized by a byte-level vocabulary (A) and a
    piece vocabulary (B).  Where tokens of both end at the same byte, a group
    of tokens ends and its last two tokens are linked.  A pair of ids counts
    as often as it is linked in all documents.

    Returns per row ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``n_links``, ``n_best`` (links whose pair is the most frequent of its B
    id, ties included), ``count_sum`` (the counts of all links) and
    ``groups_sha256`` (a digest of ``a1,a2|b1;a3|b2,b3``: ids by group).

    Null and empty texts, and texts that the tokens don't spell exactly, have
    zeros and an empty digest.  Repeated rows and rows without ``doc_id`` each
    count; other columns are ignored; an empty table gives an empty result.
    A text is held whole; its tokens are found stretch by stretch.
    ``tokenizer_dir`` holds both vocabularies and defaults to the environment
    variable TOKENIZER_DIR.
    """
    schema = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<int>"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    aligned = texts.mapInArrow(_aligned(tokenizer_dir), schema).withColumn("row", F.monotonically_increasing_id())
    aligned = materialize(aligned)
    linked = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    totals = linked.groupBy("pair").agg(F.sum("times").alias("total"))
    # a B id has at most as many pairs as vocabulary A has ids
    same_b = Window.partitionBy(F.col("pair").bitwiseAND(2**32 - 1))
    counted = materialize(totals.withColumn("best", (F.col("total") == F.max("total").over(same_b)).cast("int")))
    links = counted.agg(F.sum("total")).first()[0] or 0
    is_frequent = F.col("total") * FREQUENT > links
    frequent = F.broadcast(counted.where(is_frequent))
    # pairs outside the broadcast are too rare to make a large group
    found = linked.join(frequent, "pair").unionByName(
        linked.join(frequent.select("pair"), "pair", "left_anti").join(counted.where(~is_frequent), "pair")
    )
    sums = found.groupBy("row").agg(
        F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("total")).alias("count_sum")
    )
    return aligned.drop("pairs", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_best", "count_sum")],
        "groups_sha256",
    )
