"""Packing in a given order, and the last stages of the pipeline together."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from acqlens.llm import packing


def made_up(pick, words):
    return " ".join(pick.choice(["alpha", "beta", "gamma", "delta"]) for _ in range(words))


def check_whole(found, tokens):
    """Every token of every row lies in one piece, and sequences have no gaps."""
    held, sequences = Counter(), defaultdict(list)
    for r in found:
        held[r["doc_id"]] += r["length"]
        assert r["doc_tokens"] == tokens[r["doc_id"]]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert held == tokens
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= packing.SEQUENCE
    return sequences


def test_sequences_follow_the_given_order(spark):
    pick = random.Random(4)
    rows = [(k, made_up(pick, pick.choice([3, 40, 300, 900, 3000])), f"{k:05d}") for k in range(600)]
    found = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, rank string"), place="rank").collect()
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sequences = check_whole(found, Counter({k: len(encoder.encode(text).ids) + 1 for k, text, _ in rows}))
    assert sorted(sequences) == list(range(len(sequences)))
    # pieces of a length class keep their order
    off = [abs(r["sequence_id"] / len(sequences) - r["doc_id"] / len(rows)) for r in found]
    assert np.mean(off) < 0.05 and max(off) < 0.25


def test_a_million_spaces_are_packed(spark):
    text = "a" + " " * 1_000_000 + "b"
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    check_whole(found, Counter({1: len(encoder.encode(text).ids) + 1}))


def test_packed_sequences_keep_the_source_mix(spark, scratch):
    pick = random.Random(8)
    # the larger source comes first in the table
    rows = [(k, made_up(pick, pick.randint(100, 900)), "en", "big" if k < 2700 else "small", 0) for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    corpus_pipeline.mixed(spark, docs, scratch).write.parquet(f"{scratch}/mixed")
    found = corpus_pipeline.packed(spark, spark.read.parquet(f"{scratch}/mixed"), scratch).collect()
    assert {r["doc_id"] for r in found} == {r[0] for r in rows}
    last = max(r["sequence_id"] for r in found) + 1
    small = np.zeros((4, 2))
    for r in found:
        small[4 * r["sequence_id"] // last] += r["length"] * (r["doc_id"] >= 2700), r["length"]
    weights = [(2700 * 500) ** 0.7, (1300 * 500) ** 0.7]
    shares = small[:, 0] / small[:, 1]
    # the mix holds until the source that is read faster than its size allows has ended
    assert shares[:3] == pytest.approx(np.full(3, weights[1] / sum(weights)), abs=0.08)
