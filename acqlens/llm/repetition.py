"""Quality rules on repetition: how much of a text lies inside repeated word sequences and lines."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
#: Published limits for web text: largest share of a text's characters inside repeated n-grams, by words in the n-gram.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: The same for repeated lines: share of the lines, and of the characters.
LINE_LIMIT = 0.30
LINE_CHARS_LIMIT = 0.20
MIN_WORDS = 50
#: Largest share of words in repeated three-word windows, in percent.
REPEAT_PERCENT = 50
#: Words measured together in one set of arrays; a longer text gets arrays of its own.
BLOCK_WORDS = 500_000

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, dup_line_share double, dup_line_chars_share double, dup_ngram_shares array<double>"
)


def _mix(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit code for each small integer."""
    with np.errstate(over="ignore"):
        z = (values.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))


def _covered(hashes: np.ndarray, n: int, owner: np.ndarray, salt: np.ndarray, spare_first: bool) -> np.ndarray:
    """Which words lie in an ``n``-word window that its own text has more than once.

    ``spare_first`` leaves out windows at their first occurrence.
    """
    total = len(owner)
    inside = np.flatnonzero(owner[: total - n + 1] == owner[n - 1 :])
    keys = hashes[inside] ^ salt[owner[inside]]
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    repeated = np.append(same, False) | np.insert(same, 0, False)
    at = np.flatnonzero(repeated)
    starts = inside[order[at]]
    if spare_first and len(at):
        group = np.flatnonzero(np.insert(ranked[at][1:] != ranked[at][:-1], 0, True))
        firsts = np.minimum.reduceat(starts, group)
        starts = np.setdiff1d(starts, firsts, assume_unique=True)
    steps = np.zeros(total + 1, dtype=np.int64)
    steps[starts] += 1
    steps[starts + n] -= 1
    return np.cumsum(steps[:-1]) > 0


def _repeated_lines(text: str) -> tuple[int, int, int, int]:
    """Lines with a word, those equal to an earlier one, and the characters of both."""
    seen: set[str] = set()
    lines = again = chars = again_chars = 0
    for line in text.split("\n"):
        if WORD.search(line):
            lines += 1
            chars += len(line)
            if line in seen:
                again += 1
                again_chars += len(line)
            seen.add(line)
    return lines, again, chars, again_chars


def measure(texts: list[str], words: list[list[str]]) -> pd.DataFrame:
    """The measures and verdict of some texts, whose words are given, with one set of arrays for all."""
    counts = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    flat = [w for ws in words for w in ws]
    owner = np.repeat(np.arange(len(words)), counts)
    sizes = np.fromiter(map(len, flat), dtype=np.int64, count=len(flat))
    codes = _mix(pd.factorize(np.array(flat, dtype=object))[0]) if flat else np.zeros(0, dtype=np.uint64)
    salt = _mix(np.arange(len(words)) + (1 << 40))
    per_text = lambda values: np.bincount(owner, weights=values, minlength=len(words))
    chars = per_text(sizes)
    shares, repeat_words, rolled = [], np.zeros(len(words)), codes
    for n in range(2, max(NGRAM_LIMITS) + 1):
        if len(flat) < n:
            shares += [np.zeros(len(words))] * (n in NGRAM_LIMITS)
            continue
        with np.errstate(over="ignore"):
            rolled = rolled[:-1] * np.uint64(0xD6E8FEB86659FD93) + codes[n - 1 :]
        if n == 3:
            repeat_words = per_text(_covered(rolled, n, owner, salt, spare_first=False))
        if n in NGRAM_LIMITS:
            shares.append(per_text(sizes * _covered(rolled, n, owner, salt, spare_first=True)) / np.maximum(chars, 1))
    lines = np.array([_repeated_lines(t) for t in texts], dtype=np.int64).reshape(-1, 4)
    line_share, line_chars_share = lines[:, 1] / np.maximum(lines[:, 0], 1), lines[:, 3] / np.maximum(lines[:, 2], 1)
    by_length = np.stack(shares, axis=1)
    failed = (counts < MIN_WORDS) | (100 * repeat_words > REPEAT_PERCENT * counts)
    repetitive = (by_length > list(NGRAM_LIMITS.values())).any(axis=1) | (line_share > LINE_LIMIT) | (line_chars_share > LINE_CHARS_LIMIT)
    return pd.DataFrame(
        {
            "n_words": counts,
            "word_chars": chars.astype(np.int64),
            "n_symbols": [sum(map(t.count, SYMBOLS)) for t in texts],
            "n_dup_lines": lines[:, 1],
            "n_repeat_words": repeat_words.astype(np.int64),
            "base_failed": failed,
            "kept": ~failed & ~repetitive,
            "dup_line_share": line_share,
            "dup_line_chars_share": line_chars_share,
            "dup_ngram_shares": list(by_length),
        }
    )


def _measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids, texts, words, held = [], [], [], 0
        for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
            ids.append(doc_id)
            texts.append(text or "")
            words.append(WORD.findall(texts[-1]))
            held += len(words[-1])
            if held >= BLOCK_WORDS:
                yield measure(texts, words).assign(doc_id=pd.array(ids, dtype="Int64"))
                ids, texts, words, held = [], [], [], 0
        if ids:
            yield measure(texts, words).assign(doc_id=pd.array(ids, dtype="Int64"))


def repetition_quality(docs: DataFrame) -> DataFrame:
    """Repetition measures and a verdict for every row of ``docs (doc_id, text)``.

    ``kept`` is false for texts of fewer than 50 words, for those with over
    half their words in repeated three-word windows, and for those above the
    published limits on characters in repeated n-grams or lines.  The shares
    count what a reader meets again, so a first occurrence is not held against
    a text.  A null or empty text has no words and fails.  Repeated rows each
    give a row; other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(_measured, SCHEMA)
