"""Url rules against trying every rule on every url."""

import random

import numpy as np
import pytest

from acqlens.llm import url_rules

PAGE = "page_id long, url string, rule string, host string, candidates string"


def judge(url, rules):
    rest = url.partition("://")[2] if url and "://" in url else ""
    before = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, rest = rest[:before], rest[before:]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    path = rest[: min([rest.find(c) for c in "?#" if c in rest], default=len(rest))]
    fitting = [
        (len(h) + len(p), len(h), h + p, verdict)
        for h, p, verdict in rules
        if h and p is not None and (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    *_, rule, verdict = max(fitting, default=(None, "allow"))
    return host, path, rule, verdict


@pytest.fixture(scope="module")
def urls():
    pick = random.Random(2)
    made = [
        f"http{pick.choice(['', 's'])}://{pick.choice(['', 'www.', 'A.b.', 'not'])}{pick.choice(['x.org', 'y.org', 'X.com', 'org', 'é.net'])}"
        f"{pick.choice(['', '/', '/a', '/a/1', '/ab/12', '?a', '#/a', '//a'])}{pick.choice(['', '?q=://x', '#top'])}"
        for _ in range(400)
    ]
    return [*made, None, "", "x.org/a", "://", "://org/", "http://org\n/a\n", "http://" + "a." * 3000 + "org/a", "http://org/" + "a" * 100_000]


RULES = [
    ("org", "/", "allow"), ("x.org", "/a", "block"), ("org", "/a/1", "allow"), ("com", "", "block"), ("b.x.com", "/ab", "allow"),
    ("é.net", "/", "block"), ("y.org", "/a", "allow"), ("y.org", "/a", "block"), ("", "/", "block"), (None, "/", "block"), ("org", None, "block"),
]


def test_urls_are_judged_by_the_longest_rule(spark, urls):
    pages = [(k % 300 or None, url) for k, url in enumerate(urls)]
    table = spark.createDataFrame([(*p, "kept", "kept", "kept") for p in pages], PAGE)
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = [tuple(r) for r in url_rules.judge_urls(table, rules).collect()]
    assert sorted(found, key=str) == sorted(((page_id, *judge(url, RULES)) for page_id, url in pages), key=str)


def test_rules_in_several_files(spark, urls, monkeypatch):
    monkeypatch.setattr(url_rules, "IN_FILE", 3)
    test_urls_are_judged_by_the_longest_rule(spark, urls)


def test_without_rules_or_pages(spark):
    none = spark.createDataFrame([], "host string, path string, verdict string")
    page = spark.createDataFrame([(1, "http://x.org/a")], "page_id long, url string")
    assert [tuple(r) for r in url_rules.judge_urls(page, none, "block").collect()] == [(1, "x.org", "/a", None, "block")]
    assert url_rules.judge_urls(page.limit(0), none).count() == 0


def test_equal_digests_are_told_apart(tmp_path):
    texts = [b"a/", b"b/", b"c/"]
    header = np.array([3, 7, 7, 9, 2, 4, 6], "<i8").tobytes()
    (tmp_path / "rules").write_bytes(header + bytes([0, 1, 0]) + b"".join(texts))
    file = url_rules.RuleFile(str(tmp_path / "rules"))
    found, blocks = file.find(np.array([7, 7, 7, 9, 10]), np.array(["a/", "b/", "c/", "c/", "c/"], object))
    assert found.tolist() == [True, True, False, True, False]
    assert blocks.tolist() == [False, True, False, False, False]
