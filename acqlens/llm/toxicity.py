"""Toxicity scores from averaged subword embeddings under a linear softmax."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+")
BUCKET_BITS = 17
DIMENSIONS = 4
#: Characters in a subword, with the word's ends marked.
NGRAMS = (3, 4, 5)
#: Labelled documents of each class that the classifier is fitted on, at most.
SAMPLE_PER_CLASS = 1000
#: Words in less than one of this many training documents, or in a single one, are left out of the fit; their subwords still count when scoring.
RARE = 500
STEPS = 60
RATE = 0.1
#: Share that all weights lose in a step, which keeps rare subwords near zero.
DECAY = 0.01
#: Added to the scale of a slope, so that subwords with hardly any slope hardly move.
SOFTEN = 1e-4
#: Averages over many words are small; they are multiplied by this before the softmax.
GAIN = 30.0
THRESHOLD = 0.7
#: Parts of the labelled texts that are scored by a classifier of the others to place the threshold.
FOLDS = 3
#: Flagging some share of the clean texts weighs this many times as much as missing the same share of the toxic ones.
CLEAN_WEIGHT = 2
#: Characters scored together, which bounds a task's memory.
BLOCK_CHARS = 500_000


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character n-grams of some words, and where each word's begin."""
    marked = [f"<{word}>" for word in words]
    sizes = np.fromiter(map(len, marked), dtype=np.int64, count=len(marked))
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), sizes)
    buckets, owners, rolled = [], [], codes
    for n in range(2, max(NGRAMS) + 1):
        rolled = rolled[:-1] * np.uint64(0x100000001B3) + codes[n - 1 :]
        if n in NGRAMS:
            inside = owner[: len(rolled)] == owner[n - 1 :]
            mixed = (rolled[inside] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
            buckets.append((mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
            owners.append(owner[: len(rolled)][inside])
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return np.concatenate(buckets)[order], np.searchsorted(owners[order], np.arange(len(words)))


def _bags(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Words of some texts: text and word number of each, the texts' lengths in words, and the different words."""
    found = [WORD.findall((text or "").lower()) for text in texts]
    counts = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
    word, different = pd.factorize(np.array([w for words in found for w in words], dtype=object))
    return np.repeat(np.arange(len(texts)), counts), word, counts, list(different)


@dataclass
class SubwordClassifier:
    """One number per subword bucket and a bias: the embeddings already multiplied with the softmax weights."""

    buckets: np.ndarray
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """How toxic each text is, from 0 to 1."""
        return 1 / (1 + np.exp(-np.clip(self.evidence(texts), -500, 500)))

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """The scores' log-odds, with arrays for some ``BLOCK_CHARS`` characters at a time."""
        ends = np.cumsum([len(text or "") for text in texts]) // BLOCK_CHARS
        cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1), len(texts)]
        return np.concatenate([self._evidence(texts[low:high]) for low, high in zip(cuts, cuts[1:])])

    def _evidence(self, texts: list[str | None]) -> np.ndarray:
        text, word, counts, words = _bags(texts)
        averages = np.zeros(len(texts))
        if words:
            bucket, starts = subwords(words)
            values = np.add.reduceat(self.buckets[bucket], starts) / np.diff(np.append(starts, len(bucket)))
            averages = np.bincount(text, weights=values[word], minlength=len(texts)) / np.maximum(counts, 1)
        return averages + self.bias


def fit(texts: list[str], toxic: list[int]) -> SubwordClassifier:
    """Trains embeddings and softmax together by Adam steps over all texts, with both classes weighing the same.

    Without texts of both classes every text scores 0.5.
    """
    labels = np.array(toxic, dtype=np.int64)
    nothing = SubwordClassifier(np.zeros(1 << BUCKET_BITS), 0.0)
    if len(set(toxic)) < 2:
        return nothing
    text, word, counts, words = _bags(texts)
    pairs, times = np.unique(text * len(words) + word, return_counts=True)
    text, word = np.divmod(pairs, max(1, len(words)))
    common = np.bincount(word, minlength=len(words)) >= max(2, len(texts) // RARE)
    if not common.any():
        return nothing
    used = common[word]
    text, word, share = text[used], (np.cumsum(common) - 1)[word[used]], (GAIN * times[used] / counts[text[used]])[:, None]
    bucket, starts = subwords([w for w, usual in zip(words, common) if usual])
    grams = np.diff(np.append(starts, len(bucket)))[:, None]
    owner = np.repeat(np.arange(len(grams)), grams[:, 0])
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))[:, None] / len(labels)

    def summed(values: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
        return np.stack([np.bincount(at, weights=v, minlength=size) for v in values.T], axis=1)

    random = np.random.default_rng(0)
    weights = [random.normal(0, 0.01, (1 << BUCKET_BITS, DIMENSIONS)), random.normal(0, 1, (DIMENSIONS, 2)), np.zeros((1, 2))]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        embedding, output, bias = weights
        vectors = np.add.reduceat(embedding[bucket], starts) / grams
        averages = summed(vectors[word] * share, text, len(texts))
        logits = averages @ output + bias
        chances = np.exp(logits - logits.max(axis=1, keepdims=True))
        wrong = (chances / chances.sum(axis=1, keepdims=True) - np.eye(2)[labels]) * balance
        to_words = summed((wrong @ output.T)[text] * share, word, len(grams)) / grams
        slopes = [summed(to_words[owner], bucket, 1 << BUCKET_BITS), averages.T @ wrong, wrong.sum(axis=0, keepdims=True)]
        for k, slope in enumerate(slopes):
            first[k] += 0.1 * (slope - first[k])
            second[k] += 0.01 * (slope**2 - second[k])
            weights[k] = (1 - DECAY) * weights[k] - RATE * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + SOFTEN)
    embedding, output, bias = weights
    return SubwordClassifier(GAIN * (embedding @ (output[:, 1] - output[:, 0])), float(bias[0, 1] - bias[0, 0]))


def best_cut(evidence: np.ndarray, labels: np.ndarray) -> float | None:
    """The log-odds that separate toxic from clean texts best, or None if no cut does better than flagging nothing."""
    values = np.unique(evidence)
    cuts = (values[1:] + values[:-1]) / 2
    missed, passed = [np.searchsorted(np.sort(evidence[labels == k]), cuts) / max(1, (labels == k).sum()) for k in (1, 0)]
    gains = (1 - missed) - CLEAN_WEIGHT * (1 - passed)
    return float(cuts[gains.argmax()]) if len(cuts) and gains.max() > 0 else None


def fit_to_threshold(texts: list[str], toxic: list[int]) -> SubwordClassifier:
    """``fit`` with its bias set so that a score of ``THRESHOLD`` separates toxic from clean texts.

    The best cut is found on scores from classifiers that have not seen the
    text, so it does not depend on how well the training texts are remembered.
    With fewer texts of a class than ``FOLDS``, the bias stays as fitted.
    """
    labels, model = np.array(toxic, dtype=np.int64), fit(texts, toxic)
    if min((labels == 0).sum(), (labels == 1).sum()) < FOLDS:
        return model
    # equal texts share a fold, and each fold gets its part of both classes
    fold = np.zeros(len(texts), dtype=np.int64)
    for k in (0, 1):
        fold[labels == k] = pd.factorize(np.array(texts, dtype=object)[labels == k])[0] % FOLDS
    evidence = np.zeros(len(texts))
    for k in range(FOLDS):
        inside = np.flatnonzero(fold == k)
        others = np.flatnonzero(fold != k)
        if len(inside):
            evidence[inside] = fit([texts[i] for i in others], [toxic[i] for i in others]).evidence([texts[i] for i in inside])
    cut = best_cut(evidence, labels)
    if cut is not None:
        model.bias += float(np.log(THRESHOLD / (1 - THRESHOLD))) - cut
    return model


def held_out(doc_id) -> F.Column:
    """A third of all documents, by a checksum of the id, never teaches the classifier."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> SubwordClassifier:
    """Fits on at most 1,000 labelled texts of each class, picked by hash of the id, outside the held-out third."""
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    usable = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = [usable.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS) for value in (0, 1)]
    sample = F.broadcast(picked[0].unionByName(picked[1]))  # at most twice SAMPLE_PER_CLASS rows
    rows = docs.select("doc_id", "text").join(sample, "doc_id").where("text IS NOT NULL").dropDuplicates(["doc_id"])
    taught = sorted((row["doc_id"], row["text"], row["toxic"]) for row in rows.collect())
    return fit_to_threshold([text for _, text, _ in taught], [toxic for _, _, toxic in taught])


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs (doc_id, text)``.

    ``labels (doc_id, toxic)`` teach the classifier; only the text decides a
    score.  ``predicted`` is 1 from a score of 0.7.  Null and empty texts get
    the classifier's base score.  Labels other than 0 and 1 are ignored; with
    only one class labelled, every score is 0.5.  Repeated rows each give a
    row; other columns are ignored.
    """
    score = _score(train(docs, labels))(F.col("text"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def _score(model: SubwordClassifier):
    buckets, bias = model.buckets.astype(np.float32), model.bias

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(SubwordClassifier(buckets, bias).score(list(texts)), dtype="float64")

    return score


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs``, all columns unchanged, without the rows whose text scores 0.7 or more."""
    rows = docs.select(F.struct("*").alias("row"), _score(train(docs, labels))(F.col("text")).alias("score"))
    return rows.where(F.col("score") < THRESHOLD).select("row.*")
