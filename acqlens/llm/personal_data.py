"""Personal data in texts: exact patterns, and a character tagger for forms the patterns miss."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: All kinds of personal data found here hold a digit or an at-sign, so the tagger reads around those.
SIGN = re.compile(r"[0-9@]")

#: Characters with an input of their own; others share one for digits, small and capital letters, and the rest.
OWN = "@.-+()_%:/=,;'\"[]{}#*&|\n "
#: Outside, then the first and the following characters of each kind.
TAGS = 1 + 2 * len(KINDS)
WINDOW = 64
HIDDEN = 16
EPOCHS = 12
RATE = 0.02
BATCH = 64
#: Documents whose spans teach the tagger, at most.
SAMPLE = 1500
#: Windows tagged together.
TOGETHER = 4096

SCHEMA = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_tagged long"

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def valid_card(text: str) -> bool:
    """13 to 19 digits whose Luhn sum is a multiple of ten."""
    digits = [int(c) for c in _digits(text)]
    doubled = sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Personal data in its usual forms, by kind, then start."""
    found: list[Span] = []
    done = 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
            done = m.end()
    found += [("ip", m.start(), m.end()) for m in ADDRESS.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    found += [("card", m.start(), m.end()) for m in CARD.finditer(text) if valid_card(m[0])]
    found += [("phone", m.start(), m.end()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def _inputs(text: str) -> np.ndarray:
    """The input number of each character; 0 is padding."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")
    return _TABLE[np.minimum(codes, 128)]


_TABLE = np.full(129, 4, dtype=np.int64)
_TABLE[ord("0") : ord("9") + 1] = 1
_TABLE[ord("a") : ord("z") + 1] = 2
_TABLE[ord("A") : ord("Z") + 1] = 3
_TABLE[[ord(c) for c in OWN]] = np.arange(5, 5 + len(OWN))
INPUTS = 5 + len(OWN)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


@dataclass
class Tagger:
    """A bidirectional LSTM over characters whose tag sequence a conditional random field chooses."""

    inputs: np.ndarray  # direction, character, gates
    hidden: np.ndarray  # direction, state, gates
    output: np.ndarray  # both states and one, tag
    moves: np.ndarray  # tag, next tag

    @classmethod
    def fresh(cls) -> "Tagger":
        random = np.random.default_rng(0)
        inputs = random.normal(0, 0.3, (2, INPUTS, 4 * HIDDEN))
        inputs[:, :, HIDDEN : 2 * HIDDEN] += 1  # remember at first
        return cls(inputs, random.normal(0, 0.2, (2, HIDDEN, 4 * HIDDEN)), random.normal(0, 0.2, (2 * HIDDEN + 1, TAGS)), np.zeros((TAGS, TAGS)))

    def _run(self, seen: np.ndarray, way: int) -> tuple[np.ndarray, list]:
        """States after each character, read forwards, and what training needs again."""
        state = memory = np.zeros((len(seen), HIDDEN), dtype=self.inputs.dtype)
        states, trace = np.empty((seen.shape[1], len(seen), HIDDEN), dtype=self.inputs.dtype), []
        for t in range(seen.shape[1]):
            gates = self.inputs[way][seen[:, t]] + state @ self.hidden[way]
            opened = _sigmoid(gates[:, : 3 * HIDDEN])
            enter, keep, leave = np.split(opened, 3, axis=1)
            new = np.tanh(gates[:, 3 * HIDDEN :])
            before, memory = memory, keep * memory + enter * new
            shown = np.tanh(memory)
            trace.append((state, before, enter, keep, leave, new, shown))
            state = leave * shown
            states[t] = state
        return states, trace

    def scores(self, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        """Score of each tag for each character (time first), with the states and traces behind it."""
        ahead, one = self._run(seen, 0)
        back, two = self._run(seen[:, ::-1], 1)
        states = np.concatenate([ahead, back[::-1], np.ones((*ahead.shape[:2], 1), dtype=ahead.dtype)], axis=2)
        return states @ self.output, states, [one, two]

    def tags(self, seen: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window."""
        scores = self.scores(seen)[0]
        best, back = scores[0], []
        for now in scores[1:]:
            ways = best[:, :, None] + self.moves
            back.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + now
        path = [best.argmax(axis=1)]
        for step in reversed(back):
            path.append(step[np.arange(len(seen)), path[-1]])
        return np.stack(path[::-1], axis=1)

    def slopes(self, seen: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean negative log-likelihood of the true tags."""
        scores, states, traces = self.scores(seen)
        steps, many = scores.shape[:2]

        def total(x: np.ndarray, axis: int) -> np.ndarray:
            top = x.max(axis=axis, keepdims=True)
            return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)

        ahead, behind = [scores[0]], [np.zeros_like(scores[0])]
        for t in range(1, steps):
            ahead.append(total(ahead[-1][:, :, None] + self.moves, 1) + scores[t])
            behind.append(total(self.moves + (behind[-1] + scores[steps - t])[:, None, :], 2))
        ahead, behind = np.stack(ahead), np.stack(behind[::-1])
        whole = total(ahead[-1], 1)
        wrong = np.exp(ahead + behind - whole[:, None])
        joint = np.exp(ahead[:-1, :, :, None] + self.moves + (scores[1:] + behind[1:])[:, :, None, :] - whole[:, None, None]).sum(axis=(0, 1))
        np.subtract.at(joint, (truth[:, :-1].ravel(), truth[:, 1:].ravel()), 1)
        wrong[np.arange(steps)[:, None], np.arange(many), truth.T] -= 1
        wrong /= many
        to_states = wrong @ self.output.T
        slopes = [np.zeros_like(self.inputs), np.zeros_like(self.hidden), np.einsum("tns,tnk->sk", states, wrong), joint / many]
        for way, trace in enumerate(traces):
            mine = to_states[:, :, way * HIDDEN : (way + 1) * HIDDEN][:: 1 - 2 * way]
            read = seen[:, :: 1 - 2 * way]
            later, memory = np.zeros((many, HIDDEN)), np.zeros((many, HIDDEN))
            for t in range(steps - 1, -1, -1):
                state, before, enter, keep, leave, new, shown = trace[t]
                out = mine[t] + later
                memory = memory + out * leave * (1 - shown**2)
                gates = np.concatenate(
                    [memory * new * enter * (1 - enter), memory * before * keep * (1 - keep), out * shown * leave * (1 - leave), memory * enter * (1 - new**2)], axis=1
                )
                slopes[0][way] += np.eye(INPUTS)[read[:, t]].T @ gates
                slopes[1][way] += state.T @ gates
                later, memory = gates @ self.hidden[way].T, memory * keep
        return slopes


def _variants(kind: str, text: str, random: np.random.Generator) -> tuple[str | None, str]:
    """A labelled span in a form that patterns miss, or a number that isn't personal, with its kind."""
    digits, pick = _digits(text), random.integers(4)
    if pick == 0:
        return kind, text
    if pick == 1:
        a, b, c, d = random.integers(1, 99, 4)
        return None, [f"{1950 + a}", f"{a}.{b}", f"{a},{100 + b} {c}", f"20{10 + a % 20}-{1 + b % 12:02d}-{1 + c % 28:02d}", f"{a}x{b}", f"{a}:{b % 60:02d}"][random.integers(6)]
    if kind == "phone" and len(digits) >= 10:
        area, near, last = digits[-10:-7], digits[-7:-4], digits[-4:]
        return kind, [f"({area}) {near}-{last}", f"{area}-{near}-{last}", f"{area}.{near}.{last}"][random.integers(3)]
    if kind == "email":
        return kind, text.replace("@", [" @ ", "[@]", "(@)"][random.integers(3)])
    if kind == "card":
        return kind, [".", "/", "_"][random.integers(3)].join(digits[i : i + 4] for i in range(0, len(digits), 4))
    return kind, text


def train_tagger(texts: list[str]) -> Tagger:
    """Fits the tagger on the spans that patterns find in ``texts``, partly rewritten into forms they miss."""
    random, seen, truth = np.random.default_rng(1), [], []
    for text in texts:
        known = pattern_spans(text)
        others = [("", m.start(), m.end()) for m in re.finditer(r"\S*[0-9]\S*", text) if not any(m.start() < e and s < m.end() for _, s, e in known)]
        for kind, start, end in known[:6] + others[:2]:
            label, body = _variants(kind, text[start:end], random) if kind else (None, text[start:end])
            left = int(random.integers(4, 28))
            before, after = text[max(0, start - left) : start], text[end : end + WINDOW]
            # neighbours that are personal data themselves would be labelled wrongly here
            before, after = re.sub(r"\S*[0-9@]\S*", "a", before), re.sub(r"\S*[0-9@]\S*", "a", after)
            window = (before + body + after)[:WINDOW]
            tags = np.zeros(WINDOW, dtype=np.int64)
            if label:
                first = 1 + 2 * KINDS.index(label)
                tags[len(before) : len(before) + len(body)] = first + 1
                tags[len(before) : len(before) + 1] = first
            seen.append(np.pad(_inputs(window), (0, WINDOW - len(window))))
            truth.append(tags)
    tagger = Tagger.fresh()
    if not seen:
        tagger.output[-1, 0] = 100  # nothing learnt: everything is outside
        return tagger
    seen, truth = np.stack(seen), np.stack(truth)
    weights = [tagger.inputs, tagger.hidden, tagger.output, tagger.moves]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(EPOCHS):
        order = random.permutation(len(seen))
        for at in range(0, len(order), BATCH):
            some, step = order[at : at + BATCH], step + 1
            for k, slope in enumerate(tagger.slopes(seen[some], truth[some])):
                slope = np.clip(slope, -1, 1)
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.01 * (slope**2 - second[k])
                weights[k] -= RATE * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return tagger


def _plausible(kind: str, text: str) -> bool:
    """Whether a tagged stretch has what its kind needs."""
    digits = _digits(text)
    if kind == "email":
        return bool(re.fullmatch(r"[\w.%+-]+\s?[\[(]?@[\])]?\s?[\w-]+(?:\.[\w-]+)+", text))
    if kind == "ip":
        return len(re.findall(r"[0-9]+", text)) == 4 and all(int(p) <= 255 for p in re.findall(r"[0-9]{1,9}", text))
    if kind == "card":
        return valid_card(text)
    return 10 <= len(digits) <= 15 and bool(re.fullmatch(r"[(+]?[0-9][0-9().\x20-]*[0-9]", text)) and bool(re.search(r"[0-9][^0-9]+[0-9]+[^0-9]+[0-9]", text))


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """What the tagger finds in each text.

    Windows of 64 characters start every 32.  Each character takes its tag from
    the window that has it in its middle half, so one tag sequence covers the
    whole text.  Reading starts around digits and at-signs, which all personal
    data has, and goes on to the next window while a span reaches its edge.
    """
    half, quarter = WINDOW // 2, WINDOW // 4
    jobs, inputs = [], {}
    for at, text in enumerate(texts):
        near = {(m.start() + quarter) // half + k for m in SIGN.finditer(text) for k in (-1, 0)}
        if near:
            inputs[at] = np.pad(_inputs(text), (quarter, WINDOW))
            jobs += [(at, block) for block in sorted(b for b in near if 0 <= b * half < len(text))]
    tags = {at: np.zeros(len(x) + half, dtype=np.int64) for at, x in inputs.items()}
    read = set(jobs)
    while jobs:
        beyond = set()
        for start in range(0, len(jobs), TOGETHER):
            some = jobs[start : start + TOGETHER]
            windows = np.stack([np.resize(inputs[at][b * half : b * half + WINDOW], WINDOW) for at, b in some])
            for (at, b), found in zip(some, tagger.tags(windows)[:, quarter : quarter + half]):
                tags[at][b * half : (b + 1) * half] = found
                beyond.update([(at, b - 1)] * bool(found[0]) + [(at, b + 1)] * bool(found[-1]))
        jobs = sorted((at, b) for at, b in beyond - read if 0 <= b * half < len(texts[at]))
        read.update(jobs)
    spans: list[list[Span]] = [[] for _ in texts]
    for at, found in tags.items():
        kinds = (found + 1) // 2
        edges = np.flatnonzero(np.insert((kinds[1:] != kinds[:-1]) | ((found[1:] % 2 == 1) & (found[1:] > 0)), 0, True))
        for low, high in zip(edges, np.append(edges[1:], len(found))):
            if kinds[low]:
                stretch = texts[at][low:high]
                low += len(stretch) - len(stretch.lstrip())
                stretch = stretch.strip()
                if stretch and _plausible(KINDS[kinds[low] - 1], stretch):
                    spans[at].append((KINDS[kinds[low] - 1], int(low), int(low) + len(stretch)))
    return spans


def describe(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def _sample(docs: DataFrame) -> list[str]:
    """At most ``SAMPLE`` texts with a digit or at-sign, picked by hash of the id; only picked texts reach the driver."""
    text_hash = F.xxhash64("text").alias("text_hash")
    signed = docs.where(F.col("text").rlike("[0-9@]")).select("doc_id", text_hash)
    picked = [r["text_hash"] for r in signed.orderBy(F.xxhash64("doc_id"), "doc_id", "text_hash").limit(SAMPLE).collect()]
    # copies of a text are sent once
    wanted = docs.select(text_hash, "text").where(F.col("text_hash").isin(picked))
    texts = {r["text_hash"]: r["text"] for r in wanted.groupBy("text_hash").agg(F.min("text").alias("text")).collect()}
    return [texts[h] for h in picked]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every row of ``docs (doc_id, text)``.

    Counts and ``base_sha256`` cover the usual written forms; ``spans`` lists
    all as ``kind:start:end`` in code points, ``n_tagged`` of them found by the
    tagger alone.  The tagger is trained on at most 1,500 documents picked by
    hash of the id.  Null and empty texts have none.  Repeated rows each give a
    row; other columns are ignored.
    """
    tagger = train_tagger(_sample(docs))
    small = Tagger(*(w.astype(np.float32) for w in (tagger.inputs, tagger.hidden, tagger.output, tagger.moves)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, rows = [t or "" for t in batch["text"]], []
            for text, tagged in zip(texts, tagged_spans(texts, small)):
                base = pattern_spans(text)
                more = [s for s in tagged if not any(s[1] < end and start < s[2] for _, start, end in base)]
                counts = [sum(s[0] == kind for s in base) for kind in KINDS]
                rows.append((*counts, hashlib.sha256(describe(base).encode()).hexdigest(), describe(base + more), len(more)))
            frame = pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "n_tagged"])
            yield frame.assign(doc_id=batch["doc_id"].astype("Int64").array)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(search, SCHEMA)
