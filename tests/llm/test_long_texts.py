"""Very long texts and odd rows; credentials and addresses are made up for the tests."""

import base64
import tracemalloc
import zlib

from acqlens.llm import line_duplicates, personal_data, secret_scan


def test_many_repeated_lines_of_one_text(spark):
    lines = [f"entry {k}" for k in range(10_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines * 5), 7), (2, None, 8), (3, "", 9)], "doc_id long, text string, line_nos int")
    found = {r["doc_id"]: r for r in line_duplicates.drop_repeated_lines(docs).collect()}
    assert found[1]["text"] == "\n".join(lines)
    assert (found[2]["text"], found[3]["text"], found[1]["line_nos"]) == (None, "", 7)


def test_memory_does_not_grow_with_the_number_of_layers():
    blobs = [base64.b64encode(zlib.compress(f"{k} password=abc123def ".encode() + b"filler " * 100_000)).decode() for k in range(40)]
    tracemalloc.start()
    try:
        base, hidden = secret_scan.find_secrets("\n\n".join(f"see {b} here" for b in blobs))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert not base and len(hidden) == 40
    assert peak < 12_000_000  # one layer has 700,000 characters, all have 28 million


def test_odd_rows_have_personal_data_and_secrets_of_their_own(spark):
    text = "mail ann@example.org or call +1 202 555 0147, password=abc123def"
    rows = [(1, text, "x"), (1, text, "x"), (None, text, None), (2, None, "y"), (3, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = personal_data.find_personal_data(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_email"], r["n_phone"]) for r in found) == [(0, 1, 1), (1, 1, 1), (1, 1, 1), (2, 0, 0), (3, 0, 0)]
    found = secret_scan.scan_secrets(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_assign"]) for r in found) == [(0, 1), (1, 1), (1, 1), (2, 0), (3, 0)]
