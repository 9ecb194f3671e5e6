"""Alignment of two tokenizers against one that walks every token of whole texts."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from acqlens.llm.token_alignment import align_tokenizers, one_to_one_runs

FOLDER = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, pair string, row string, total string"


def test_runs_hold_exactly_the_common_values():
    pick = random.Random(3)
    for _ in range(300):
        end = pick.randint(1, 120)
        a, b = (sorted({*(pick.randint(1, end) for _ in range(pick.randint(0, 150))), end}) for _ in range(2))
        runs = one_to_one_runs(a, b)
        found = [(a[i + k], b[j + k]) for i, j, width in runs for k in range(width)]
        assert found == [(x, x) for x in sorted(set(a) & set(b))]


class Whole:
    """Tokenizes whole texts, with no text split before."""

    def __init__(self):
        self.a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.bytes = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*plain}))}

    def groups(self, text):
        if not text:
            return []
        a = self.a.encode(" " + text, add_special_tokens=False)
        b = self.b.encode(text)
        a_parts = [bytes(self.bytes[c] for c in token) for token in a.tokens]
        b_parts = [
            bytes([int(self.b.id_to_piece(t)[3:5], 16)]) if self.b.is_byte(t) else self.b.id_to_piece(t).replace("▁", " ").encode()
            for t in b
        ]
        if b"".join(a_parts) != (" " + text).encode() or b"".join(b_parts) != (" " + text).encode():
            return []
        ends = [{}, {}]
        for parts, at in zip((a_parts, b_parts), ends):
            total = 0
            for k, part in enumerate(parts):
                total += len(part)
                at[total] = k + 1
        out, i, j = [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            out.append((a.ids[i : ends[0][end]], b[j : ends[1][end]]))
            i, j = ends[0][end], ends[1][end]
        return out


def expected(rows):
    whole = Whole()
    groups = [whole.groups(text) for _, text in rows]
    counts = Counter((a[-1], b[-1]) for some in groups for a, b in some)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for (doc_id, _), some in zip(rows, groups):
        links = [(a[-1], b[-1]) for a, b in some]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in some)
        yield (
            doc_id, sum(len(a) for a, _ in some), sum(len(b) for _, b in some), len(some), len(some),
            sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links),
            hashlib.sha256(text.encode()).hexdigest() if some else "",
        )


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    characters = [*" \n\t\rab'}é▁1;", "　", "\xa0", "\x1f", "世", "ing", "The", " the", " a,", "<|endoftext|>", "<s>"]
    texts = ["".join(pick.choice(characters) for _ in range(pick.randint(1, 60))) for _ in range(600)]
    texts += ["the cat, the hat. Unbelievably so!\nThe end "] * 3
    texts += [None, "", " ", "\n", "a▁b", "x" * 5000, " " * 100_000 + "x", "long words here " * 20_000]
    return [*((k if k % 50 else None, text) for k, text in enumerate(texts)), (3, texts[3]), (3, texts[3])]


def test_alignment_matches_whole_texts(spark, rows):
    docs = spark.createDataFrame([(*r, "kept", "kept", "kept") for r in rows], SCHEMA)
    found = [tuple(r) for r in align_tokenizers(docs, FOLDER).collect()]
    assert sorted(found, key=str) == sorted(expected(rows), key=str)


def test_nothing_to_align(spark):
    assert align_tokenizers(spark.createDataFrame([], SCHEMA)).count() == 0
    blank = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert {tuple(r)[1:] for r in align_tokenizers(blank).collect()} == {(0, 0, 0, 0, 0, 0, "")}
