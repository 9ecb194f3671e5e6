"""The corpus operators against brute-force versions, on small tables with odd rows."""

import base64
import bz2
import gzip
import hashlib
import lzma
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from acqlens.llm import components, line_duplicates, mixing, near_duplicates, packing, passages, personal_data, repetition, search, secret_scan, toxicity

SCHEMA = "doc_id long, text string, source string, fp string, row string, line string"


def made_up(seed: int, words: int) -> str:
    """Invented words."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghijklmnop") for _ in range(pick.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    base = made_up(1, 300)
    words = base.split()
    near = " ".join([*words[:150], "changed", *words[151:]])
    return [
        (1, base, "a"),
        (2, near, "a"),
        (3, base, "b"),
        (4, made_up(2, 200) + "\n" + made_up(3, 60), "b"),
        (5, made_up(4, 90) + "\n" + made_up(3, 60), None),
        (5, made_up(4, 90) + "\n" + made_up(3, 60), None),
        (6, None, "a"),
        (7, "", "c"),
        (8, "one", "c"),
        (None, made_up(5, 120), "c"),
        (9, "é" * 700 + " " + made_up(6, 3000), "a"),
        (10, "x" * 900, "a"),
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with further columns whose names the operators use inside."""
    return spark.createDataFrame([(*r, "kept", "kept", "kept") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def simhash(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs, rows):
    prints = [simhash(text) for _, text, _ in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i in range(len(rows)):
            for j in range(len(rows)):
                if (prints[i] ^ prints[j]).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    lowest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted(map(str, ((r[0], p, lowest[g]) for r, p, g in zip(rows, prints, group)))) == sorted(
        str((r["doc_id"], r["fp"] % (1 << 64), r["component_id"])) for r in found
    )
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(group))


def test_close_links_connect_what_all_pairs_connect(spark):
    pick = random.Random(3)
    prints = {0}
    for _ in range(60):
        start = pick.getrandbits(64)
        for _ in range(6):
            start ^= sum(1 << b for b in pick.sample(range(64), pick.randint(1, 4)))
            prints.add(start)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = near_duplicates.close_links(spark.createDataFrame([(p,) for p in signed], "fp long"), 2)
    found = {r["node"]: r["root"] for r in components.connected_components(links).collect()}
    root = {p: p for p in signed}
    for _ in signed:
        changed = False
        for a in signed:
            for b in signed:
                if ((a ^ b) % (1 << 64)).bit_count() <= 2 and root[a] > root[b]:
                    root[a], changed = root[b], True
        if not changed:
            break
    assert {p: found.get(p, p) for p in signed} == root


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 101), (None, 5)], "a long, b long")
    assert {(r["node"], r["root"]) for r in components.connected_components(links).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_repetition_counts_match_plain_counting(spark):
    texts = ["a b c a b c " + made_up(1, 60), "same line\nsame line\n\nother # line", "", None, made_up(2, 80) + "\n" + made_up(3, 40) + "\n" + made_up(3, 40), "x\xa0y z"]
    found = {r["doc_id"]: r for r in repetition.repetition_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for k, text in enumerate(texts):
        words = repetition.WORD.findall(text or "")
        grams = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + j for i in range(len(words) - 2) for j in range(3) if grams[tuple(words[i : i + 3])] > 1}
        lines = [line for line in (text or "").split("\n") if repetition.WORD.search(line)]
        expected = (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        assert tuple(found[k][1:6]) == expected
        assert found[k]["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert found[0]["kept"] and not found[4]["kept"]


def test_packing_holds_every_token_once(docs, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = Counter()
    for doc_id, text, _ in rows:
        expected[doc_id, tuple(tokenizer.encode(text or "", add_special_tokens=False).ids) + (1,)] += 1
    whole = {doc_id: ids for doc_id, ids in expected}
    found = packing.pack_documents(docs).collect()
    assert sum(r["length"] for r in found) == sum(len(ids) * n for (_, ids), n in expected.items())
    sequences = defaultdict(list)
    for r in found:
        ids = whole[r["doc_id"]]
        assert r["doc_tokens"] == len(ids)
        assert r["ids_crc32"] == zlib.crc32(np.array(ids[r["start"] : r["start"] + r["length"]], dtype="<u4").tobytes())
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048


def test_packing_patterns_waste_little():
    demand = 10 * np.arange(130, 1, -1)
    demand[0] = 0
    plan = packing.sequence_patterns(demand)
    assert (sum(pattern * times for pattern, times in plan) == demand).all()
    assert all(pattern @ np.arange(129) <= 128 for pattern, _ in plan)
    assert sum(times for _, times in plan) <= 1.01 * (demand @ np.arange(129)) / 128 + 2


def test_every_block_runs_within_its_window():
    for weights in ({"a": 0.5, "b": 0.3, "c": 0.15, "d": 0.05}, {"big": 9.5} | {f"s{k}": 1 + k / 100 for k in range(19)}):
        total, length = sum(weights.values()), 20_000
        slots = mixing.block_slots(weights, {name: int(length * weight / total) + 2 for name, weight in weights.items()})
        used = sorted(slot for own in slots.values() for _, _, slot in own)
        assert used[:length] == list(range(length)) and len(set(used)) == len(used)
        for name, own in slots.items():
            assert all(release <= slot < due for release, due, slot in own)
            # before each time, the blocks served are less than one away from the given weight
            served = np.searchsorted([slot for _, _, slot in own], np.arange(length))
            assert np.abs(served - np.arange(length) * weights[name] / total).max() < 1 + 1e-6


def test_turns_of_an_ended_source_pass_unused():
    slots = mixing.block_slots({"a": 1, "b": 3, "none": 0}, {"a": 3, "b": 1, "none": 5, "other": 2})
    assert [slot // 4 for _, _, slot in slots["a"]] == [0, 1, 2]
    assert {name: len(own) for name, own in slots.items()} == {"a": 3, "b": 1}


def test_mix_keeps_every_row(docs, rows):
    found = mixing.mix_order(docs, {"a": 2, "": 1}).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(r[0] for r in rows)
    assert {r["source"] for r in found if r["slot"] is None} == {"b", "c"}
    assert Counter(r["doc_id"] for r in mixing.mix_documents(docs).collect()) == Counter(r[0] for r in rows)


def test_toxic_words_and_their_misspellings_score_high():
    common, pick = made_up(0, 150).split(), random.Random(1)
    usual = lambda: " ".join(pick.choices(common, k=60))
    clean, toxic = [usual() for _ in range(120)], [f"{usual()} nastyword {usual()} vileterm" for _ in range(120)]
    model = toxicity.fit(clean + toxic, [0] * 120 + [1] * 120)
    scores = model.score([usual(), usual() + " nastyword vileterm", usual() + " nastywordd viletterm", "", None])
    assert scores[0] < toxicity.THRESHOLD <= scores[2] <= scores[1]
    assert scores[3] == scores[4]


def test_few_toxic_labels_still_catch_toxic_texts(spark):
    common, bad, pick = made_up(0, 150).split(), [f"{w}zq" for w in made_up(8, 40).split()], random.Random(2)
    # one text in eight is toxic, and each of the words that show it is rare
    toxic = [k % 8 == 0 for k in range(900)]
    texts = [" ".join(pick.choices(common, k=60) + (pick.sample(bad, 4) if t else [])) for t in toxic]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(t)) for k, t in enumerate(toxic)], "doc_id long, toxic int")
    unseen = [r for r in toxicity.score_toxicity(docs, labels).collect() if r["held_out"]]
    flagged = {t: np.mean([r["predicted"] for r in unseen if toxic[r["doc_id"]] == t]) for t in (True, False)}
    assert flagged[True] >= 0.9 and flagged[False] <= 0.05


def test_toxicity_of_odd_rows(docs, rows, spark):
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 1), (4, 0), (4, 0)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, labels).collect()
    assert len(found) == len(rows)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in found)
    assert all(r["held_out"] == (r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in found)


def test_search_matches_scoring_every_document(spark, monkeypatch):
    texts = [(k, made_up(k % 23, 30) + " " + made_up(k, 10) + " common" * (k % 3)) for k in range(150)]
    texts += [(k, texts[40][1]) for k in range(150, 170)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    counts = {doc_id: Counter(text.split()) for doc_id, text in texts}
    spread = Counter(word for count in counts.values() for word in count)
    mean = sum(len(text) for _, text in texts) / len(texts)
    expected = {}
    for query in range(0, len(texts), 20):
        scores = []
        for doc_id, text in texts:
            count, norm = counts[doc_id], search.K1 * (1 - search.B + search.B * len(text) / mean)
            weights = {t: math.log(1 + (len(texts) - spread[t] + 0.5) / (spread[t] + 0.5)) for t in counts[query]}
            score = sum(w * count[t] * (search.K1 + 1) / (count[t] + norm) for t, w in weights.items())
            scores += [(-round(score, 9), doc_id)] * (score > 0)
        expected[query] = [(doc_id, -score) for score, doc_id in sorted(scores)[:10]]
    # one index for each task, then several small ones, with queries in several blocks
    for shard, rows in ((search.SHARD_DOCS, search.QUERY_ROWS), (15, 100)):
        monkeypatch.setattr(search, "SHARD_DOCS", shard)
        monkeypatch.setattr(search, "QUERY_ROWS", rows)
        found = defaultdict(list)
        for r in search.search_similar(docs, F.col("doc_id") % 20 == 0).orderBy("query_id", "rank").collect():
            found[r["query_id"]].append((r["doc_id"], round(r["score"], 9)))
        assert found == expected


def test_search_task_returns_each_query_s_best_once_however_many_indexes_it_builds(monkeypatch):
    monkeypatch.setattr(search, "SHARD_DOCS", 7)
    words = pa.table({"word": ["a", "b"], "weight": [1.0, 2.0], "queries": [[20, 40], [40]]})
    docs = pa.RecordBatch.from_pydict({"doc_id": list(range(100, 0, -1)), "plain": ["a b" if k % 9 else "a" for k in range(100, 0, -1)]})
    run = search._search_shards(SimpleNamespace(value=search._block(words)), 3.0, 4)
    hits = pa.Table.from_batches(run(iter([docs.slice(0, 30), docs.slice(30)]))).to_pydict()
    assert hits["query_id"] == [20] * 4 + [40] * 4
    assert hits["doc_id"] == [9, 18, 27, 36, 1, 2, 3, 4]



def test_personal_data_patterns():
    # names and numbers are made up for the test
    text = "Mail jo.doe@mail.example.com or 10.0.0.255, not 10.0.0.256; card 4111 1111 1111 1111, +1 (262) 555-6681."
    found = [(kind, text[start:end]) for kind, start, end in personal_data.pattern_spans(text)]
    assert found == [("email", "jo.doe@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (262) 555-6681")]
    assert personal_data.pattern_spans("a@b @c.d 1.2.3") == []
    assert personal_data.pattern_spans("@a.b@c.d") == [("email", 1, 8)]


def test_tagger_finds_forms_that_patterns_miss():
    # numbers are made up for the test
    pick = random.Random(5)
    number = lambda: f"+1 ({pick.randint(200, 999)}) 555-{pick.randint(1000, 9999)}"
    tagger = personal_data.train_tagger([f"{made_up(k, 12)} {number()} {made_up(-k, 12)}" for k in range(400)])
    texts = [f"{made_up(k, 9)} 262-555-{6000 + k} {made_up(-k, 9)}" for k in range(40)]
    found = personal_data.tagged_spans(texts + [made_up(7, 50) + " 1999 and 3.5"], tagger)
    assert sum(any(kind == "phone" for kind, _, _ in spans) for spans in found[:40]) >= 30
    assert found[40] == []


def test_tagged_spans_go_on_past_the_windows_around_a_sign():
    class Letters:
        """Tags everything but commas and padding as an address."""

        def tags(self, seen):
            return np.where((seen == personal_data._inputs(",")[0]) | (seen == 0), 0, 2)

    # the address is made up for the test
    address = "a.rather.long.name.of.more.than.thirty.letters@a.long.domain.with.many.parts.and.no.other.sign.example"
    texts = ["," * k + address + "," * 70 for k in range(64)]
    assert personal_data.tagged_spans(texts, Letters()) == [[("email", k, k + len(address))] for k in range(64)]


def test_line_dedup_matches_all_pairs(spark):
    words = made_up(1, 50).split()
    near = " ".join([*words[:-1], "changed"])
    texts = [(3, " ".join(words) + "\nthe end"), (1, made_up(2, 20) + "\n\n" + near), (2, "The End\nthe end\nthe"), (4, None), (5, ""), (6, made_up(2, 20)), (7, " ".join(words[:30]))]

    def shingles(line):
        ws = [w for w in line.lower().split(" ") if w]
        return {" ".join(ws[i : i + 5]) for i in range(max(1, len(ws) - 4))}

    kept, before = {}, []
    for doc_id, text in sorted(texts):
        left = []
        for line in (text or "").split("\n"):
            own = shingles(line)
            if not line.strip() or not any(10 * len(own & old) >= 8 * len(own | old) for old in before):
                left.append(line)
            if line.strip():
                before.append(own)
        kept[doc_id] = None if text is None else "\n".join(left)
    docs = spark.createDataFrame([(*t, "kept") for t in texts], "doc_id long, text string, line string")
    found = line_duplicates.drop_repeated_lines(docs)
    assert found.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in found.collect()} == kept


def test_line_dedup_finds_lines_unlike_the_first_holder(spark, monkeypatch):
    words = made_up(11, 60).split()
    # each line changes two more words than the one before, so only close ones are similar
    texts = [" ".join([f"new{k}" for k in range(2 * n)] + words[2 * n :]) for n in range(12)]
    docs = spark.createDataFrame([(n, text) for n, text in enumerate([*texts, texts[3]])], "doc_id long, text string")

    def shingles(line):
        ws = line.lower().split()
        return {tuple(ws[i : i + 5]) for i in range(len(ws) - 4)}

    sets = [shingles(text) for text in [*texts, texts[3]]]
    expected = {n for n, own in enumerate(sets) if any(10 * len(own & old) >= 8 * len(own | old) for old in sets[:n])}
    assert len(expected) > 5
    # with the smallest groups, holders of a token are looked through apart from each other
    for bits in (line_duplicates.GROUP_BITS, 0):
        monkeypatch.setattr(line_duplicates, "GROUP_BITS", bits)
        assert {r["doc_id"] for r in line_duplicates.drop_repeated_lines(docs).where("text = ''").collect()} == expected


def test_line_tokens_with_one_holder_go_no_further(spark, monkeypatch):
    """However frequent their words count as: only what two lines share is worth keeping."""
    monkeypatch.setattr(line_duplicates, "GROUP_BITS", 0)
    lines = [made_up(seed, 30) for seed in range(20)]
    lines.append(lines[0] + " longer")
    texts = spark.createDataFrame([(i, i, line) for i, line in enumerate(lines)], "line_hash long, doc_id long, line string")
    shared = line_duplicates._shared_tokens(texts, line_duplicates._frequency_classes(texts)).collect()
    assert {r["line_hash"] for r in shared} == {0, 20}


def test_secrets_behind_layers():
    # credentials are made up for the test
    secret = "password=abc123def"
    assert secret_scan.find_secrets(f"x {secret}")[0] == [(2, 20, "assign")]
    inner = base64.b64encode(gzip.compress(base64.b64encode(secret.encode() * 3))).decode()
    base, hidden = secret_scan.find_secrets(f"see {inner} here")
    assert (4, 4 + len(inner), "assign") in hidden
    assert secret_scan.find_secrets("pass%77ord%3Dabc123def")[1] == [(0, 22, "assign")]
    assert secret_scan.find_secrets("\\u0070assword=abc123def")[1] == [(0, 23, "assign")]
    assert secret_scan.find_secrets("ſecret=abc123def %41%42 AKIA12") == ([], [])
    assert secret_scan.find_secrets(None) == ([], [])


def test_secrets_behind_stacked_and_wrapped_layers():
    # credentials are made up for the test
    secret = b"password=abc123def " + made_up(3, 60).encode()
    encoded = lambda data: base64.b64encode(data).decode()
    packed = [gzip.compress(bz2.compress(lzma.compress(secret))), *(zlib.compress(secret, level) for level in range(10))]
    for blob in map(encoded, packed):
        assert secret_scan.find_secrets(f"see {blob} here")[1] == [(4, 4 + len(blob), "assign")]
        for width in (64, 76):
            wrapped = "\n".join(blob[i : i + width] for i in range(0, len(blob), width))
            assert secret_scan.find_secrets(f"see\n{wrapped}\nhere")[1] == [(4, 4 + len(wrapped), "assign")]
    late = gzip.compress(random.Random(1).randbytes(300) + b" password=abc123def", mtime=0)
    wrapped = base64.encodebytes(late).decode().strip()
    assert secret_scan.find_secrets(wrapped)[1] == [(0, len(wrapped), "assign")]
    for value in ("%68%75%6e%74%65%72%32%32", "%2568%2575%256e%2574%2565%2572", "\\u0068unter22"):
        text = f"my password = {value} is"
        assert (14, 14 + len(value), "assign") in secret_scan.find_secrets(text)[1]
    assert secret_scan.find_secrets("password %3D hunter22")[1] == [(9, 12, "assign")]


def assert_repeats_removed(docs, rows):
    """What is left equals what remains when every 400-byte window is compared with every other one."""
    data = [(text or "").encode() for _, text, *_ in rows]
    windows = Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    expected = []
    for (doc_id, *_), d in zip(rows, data):
        gone = np.zeros(len(d), dtype=bool)
        for i in range(len(d) - 399):
            if windows[d[i : i + 400]] > 1:
                gone[i : i + 400] = True
        kept = bytes(np.frombuffer(d, dtype=np.uint8)[~gone])
        runs = sum(bool(gone[i]) and (i == 0 or not gone[i - 1]) for i in range(len(d)))
        expected.append((doc_id, len(d), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    found = passages.remove_repeated_passages(docs).drop("kept").collect()
    assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in found)


def test_repeated_passages_match_every_window(docs, rows):
    assert_repeats_removed(docs, rows)


def test_passages_cut_at_any_place_match_every_window(spark):
    random.seed(5)
    common = made_up(77, 400)
    cuts = [(random.randrange(600), random.randrange(390, 700)) for _ in range(80)]
    rows = [(k, made_up(500 + k, 30) + common[at : at + size] + made_up(700 + k, 30)) for k, (at, size) in enumerate(cuts)]
    rows += [(90, "ab" * 500), (91, "x" + "ab" * 201), (92, "é" * 300)]
    assert_repeats_removed(spark.createDataFrame(rows, "doc_id long, text string"), rows)


def test_a_notice_in_many_surroundings_is_spread_over_tasks(spark):
    # 200 runs share an anchor; every second pair also shares the bytes around it
    notice = made_up(20, 60)[:200]
    data = [f"{made_up(100 + k // 2 if k % 4 < 2 else 900 + k, 60)[:150]}{notice}{made_up(2000 + k // 2, 60)[:150]}{k:03d}".encode() for k in range(200)]
    pieces = spark.createDataFrame([(7, k, bytearray(d)) for k, d in enumerate(data)], "anchor long, run long, data binary")
    windows = Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    expected = {(k, i) for k, d in enumerate(data) for i in range(len(d) - 399) if windows[d[i : i + 400]] > 1}
    found = passages.windows_in_common(pieces)
    assert {(r["run"], i) for r in found.collect() for i in range(r["low"], r["high"] + 1)} == expected
    assert expected
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(anchor#\d+L?, \d+\)", plan)


def test_empty_tables(nothing, spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [
        near_duplicates.near_duplicate_groups(nothing),
        near_duplicates.drop_near_duplicates(nothing),
        repetition.repetition_quality(nothing),
        packing.pack_documents(nothing),
        mixing.mix_order(nothing),
        toxicity.score_toxicity(nothing, labels),
        search.search_similar(nothing, F.col("doc_id") % 20 == 0),
        personal_data.find_personal_data(nothing),
        line_duplicates.drop_repeated_lines(nothing),
        secret_scan.scan_secrets(nothing),
        passages.remove_repeated_passages(nothing),
    ]
    assert all(r.count() == 0 for r in results)
