"""Secrets in texts, including those behind nested URL, Unicode, base64 and compressed layers."""

from __future__ import annotations

import base64
import binascii
import bz2
import hashlib
import lzma
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_VALUE = 6

PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2}[^\s%]*)+")
ESCAPED = re.compile(r"(?:\\(?:u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2})[^\s\\]*)+")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: A further line of base64 that is wrapped over lines.
NEXT_LINE = re.compile(r"\r?\n[ \t]*([A-Za-z0-9+/_-]+={0,2})(?!\S)")
#: Up to two words on the same line after a stretch, which can hold the rest of an assignment.
AFTER = re.compile(r"\x20*\S*\x20*\S*")
#: Decompressed data is scanned in steps of this many bytes, with this overlap, so memory stays bounded.
STEP = 1 << 24
OVERLAP = 1 << 16

SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_decoded long"

Span = tuple[int, int, str]


def plain_secrets(text: str) -> list[Span]:
    """Secrets written openly, as ``(start, end, kind)``."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    found += [(m.start(), m.end(), kind) for kind, pattern in (("access", ACCESS), ("hex", HEX)) for m in pattern.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _readable(data: bytes) -> str | None:
    """``data`` as text, unless it holds control characters or isn't UTF-8."""
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return None
    return text if text and not re.search(r"[\x00-\x08\x0E-\x1F\x7F]", text) else None


def _unpacker(data: bytes):
    """What opens ``data``, judged by its first bytes, or None."""
    if data[:2] == b"\x1f\x8b":
        return zlib.decompressobj(31)
    if data[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    if data[:6] == b"\xfd7zXZ\x00":
        return lzma.LZMADecompressor()
    # a zlib header: method 8, a window of at most 32 KiB, no dictionary, and a multiple of 31
    if len(data) > 1 and data[0] & 15 == 8 and data[0] < 128 and not data[1] & 32 and (data[0] << 8 | data[1]) % 31 == 0:
        return zlib.decompressobj()
    return None


def _decompressed(source: Iterator[bytes], unpack) -> Iterator[bytes]:
    """The content of compressed data, in steps; it ends where the data is damaged."""
    try:
        for data in source:
            more = True
            while more and not unpack.eof:
                chunk = unpack.decompress(data, STEP)
                if chunk:
                    yield chunk
                data = getattr(unpack, "unconsumed_tail", b"")
                more = bool(data) or len(chunk) == STEP or not getattr(unpack, "needs_input", True)
            if unpack.eof:
                return
    except (zlib.error, OSError, EOFError, lzma.LZMAError, ValueError):
        return


def _unpacked(data: bytes) -> Iterator[str]:
    """The text inside ``data``: itself, and what is left when no compression remains, in overlapping steps."""
    text = _readable(data)
    if text:
        yield text
    first, source, opened = data, iter(()), set()
    while (unpack := _unpacker(first)) is not None:
        digest = hashlib.blake2b(first, digest_size=16).digest()
        inner = _decompressed(chain((first,), source), unpack)
        # data that unpacks to itself is opened once
        head = None if digest in opened else next(inner, None)
        if head is None:
            break
        opened.add(digest)
        first, source = head, inner
    tail = b""
    for chunk in chain((first,), source) if opened else ():
        yield (tail + chunk).decode("utf-8", "replace")
        tail = (tail + chunk)[-OVERLAP:]


def _from_base64(body: str) -> bytes:
    body = body.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return b"" if len(body) % 4 == 1 else base64.b64decode(body + "=" * (-len(body) % 4))
    except binascii.Error:
        return b""


def _base64_layers(text: str) -> Iterator[tuple[int, int, str]]:
    """Base64 stretches, over several lines where that gives something readable, and what they hold."""
    done = joined = 0
    for m in BASE64.finditer(text):
        if m.start() < done:
            continue
        lines, ends, width = [m[0]], [m.end()], 0
        # lines of a block that made no sense as a whole are joined again only where compressed data begins
        if m.start() >= joined or _unpacker(_from_base64(m[0][:16])) is not None:
            while not lines[-1].endswith("=") and (more := NEXT_LINE.match(text, ends[-1])):
                width = width or max(len(m[0]), len(more[1]))
                if len(more[1]) > width:
                    break
                lines.append(more[1])
                ends.append(more.end())
                if len(more[1]) < width:
                    break
            joined = max(joined, ends[-1])
        # a short last line may be a word that follows
        for n in sorted({len(lines), max(1, len(lines) - 1), 1}, reverse=True):
            inner = _unpacked(_from_base64("".join(lines[:n])))
            head = next(inner, None)
            if head is not None:
                done = ends[n - 1]
                for layer in chain((head,), inner):
                    yield m.start(), done, layer
                break


def _stretches(pattern: re.Pattern, text: str) -> Iterator[tuple[int, int]]:
    """Matches of ``pattern``, each widened to the left up to white space or the match before."""
    done = 0
    for m in pattern.finditer(text):
        start = m.start()
        while start > done and not text[start - 1].isspace():
            start -= 1
        done = m.end()
        yield start, done


def _around(text: str, start: int, end: int) -> tuple[str, str]:
    """The two words before and after a stretch, as far as they are on its line."""
    low = start
    for _ in range(2):
        while low > 0 and text[low - 1] == " ":
            low -= 1
        while low > 0 and not text[low - 1].isspace():
            low -= 1
    return text[low:start], AFTER.match(text, end)[0]


def _layers(text: str) -> Iterator[tuple[int, int, str, bool]]:
    """Encoded stretches of ``text``, what each decodes to, and whether that continues the text around it."""
    if "%" in text:
        for start, end in _stretches(PERCENT, text):
            raw = re.sub(rb"%([0-9A-Fa-f]{2})", lambda x: bytes([int(x[1], 16)]), text[start:end].encode("utf-8", "replace"))
            yield start, end, raw.decode("utf-8", "replace"), True
    if "\\" in text:
        for start, end in _stretches(ESCAPED, text):
            yield start, end, re.sub(r"\\(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))", lambda x: chr(int(x[1] or x[2], 16)), text[start:end]), True
    for start, end, inner in _base64_layers(text):
        yield start, end, inner, False


def _inside(text: str, before: str = "", after: str = "", place: tuple[int, int] | None = None) -> Iterator[tuple[int, int, str, str, str]]:
    """The layers of ``text``, each with the place to report it at and the words around it."""
    whole = before + text + after
    for start, end, layer, part in _layers(text):
        near = _around(whole, len(before) + start, len(before) + end) if part else ("", "")
        yield *(place or (start, end)), layer, *near


def find_secrets(text: str | None) -> tuple[list[Span], list[Span]]:
    """Open secrets of a text, and those found in its decoded layers.

    Each encoded stretch is decoded and searched for further ones until
    nothing new appears; a decoding seen before from the same stretch is
    skipped, which ends cycles.  The worklist holds one layer of each depth,
    and the next is decoded only when those inside it are done, so memory does
    not grow with the number of layers.  URL and Unicode escapes are read
    together with the words around them, so that a keyword outside counts for
    a value inside.  A secret in a layer is placed at the whole encoded stretch
    of the original text.
    """
    text = text or ""
    base = plain_secrets(text)
    hidden: set[Span] = set()
    seen: set[tuple[int, int, bytes]] = set()
    work = [_inside(text)]
    while work:
        found = next(work[-1], None)
        if found is None:
            work.pop()
            continue
        start, end, layer, before, after = found
        key = (start, end, hashlib.blake2b("\0".join((before, layer, after)).encode("utf-8", "surrogatepass"), digest_size=16).digest())
        if key in seen or layer == text[start:end]:
            continue
        seen.add(key)
        hidden.update((start, end, kind) for _, _, kind in plain_secrets(layer))
        if before or after:
            low, high = len(before), len(before) + len(layer)
            across = {kind for s, e, kind in plain_secrets(before + layer + after) if s < high and e > low and (s < low or e > high)}
            # a secret that is partly open is listed already
            hidden.update((start, end, kind) for kind in across if not any(k == kind and s < end and start < e for s, e, k in base))
        work.append(_inside(layer, before, after, (start, end)))
    return base, sorted(hidden - set(base))


def describe(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            base, hidden = find_secrets(text)
            every = sorted(base + hidden, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
            counts = [sum(s[2] == kind for s in base) for kind in KINDS]
            rows.append((*counts, hashlib.sha256(describe(base).encode()).hexdigest(), describe(every), len(hidden)))
        frame = pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_decoded"])
        yield frame.assign(doc_id=batch["doc_id"].astype("Int64").array)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every row of ``docs (doc_id, text)``.

    Counts and ``base_sha256`` cover secrets written openly; ``spans`` lists
    all as ``kind:start:end`` in code points, with those from ``n_decoded``
    decoded layers at their encoded stretch.  Null and empty texts have none.
    Repeated rows each give a row; other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(_scanned, SCHEMA)
