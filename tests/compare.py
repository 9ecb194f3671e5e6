"""Helpers that compare a Spark result with a plain-SQL statement run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

INPUT_TABLES = ("experts", "funnel_events", "engagements", "dated_payouts", "daily_channel_spend")

_SPARK_TO_DUCK = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
    "date": "DATE",
    "boolean": "BOOLEAN",
    "array<string>": "VARCHAR[]",
}


def duck_query(sql: str, base_dir: str):
    """Run ``sql`` over the input tables of ``base_dir``; return (column names, types, rows)."""
    con = duckdb.connect()
    for t in INPUT_TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names = list(rel.columns)
    types = [str(t) for t in rel.types]
    rows = rel.fetchall()
    con.close()
    return names, types, rows


def spark_type(t: str) -> str:
    if t.startswith("decimal"):
        return t.replace("decimal", "DECIMAL")
    return _SPARK_TO_DUCK.get(t, t)


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if v is None:
        return ("0", None)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat())
    return ("s", v)


def _sort_key(row):
    out = []
    for kind, v in row:
        if kind == "n":
            out.append((kind, round(v, 6)))
        elif kind == "0":
            out.append(("0", ""))
        else:
            out.append((kind, str(v)))
    return out


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "n":
        x, y = a[1], b[1]
        if math.isnan(x) and math.isnan(y):
            return True
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(p, q) for p, q in zip(a[1], b[1]))
    return a[1] == b[1]


def assert_same_result(df, sql: str, base_dir: str, check_types: bool = True) -> None:
    """Assert the Spark DataFrame equals the SQL result as a multiset of rows, with its column types."""
    names, types, expected = duck_query(sql, base_dir)
    assert df.columns == names, f"columns differ:\n spark {df.columns}\n sql   {names}"
    if check_types:
        got_types = [spark_type(f.dataType.simpleString()) for f in df.schema.fields]
        assert got_types == types, f"types differ:\n spark {got_types}\n sql   {types}"
    actual = [tuple(_norm(v) for v in r) for r in df.collect()]
    wanted = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(wanted), f"row counts differ: spark {len(actual)} sql {len(wanted)}"
    actual.sort(key=_sort_key)
    wanted.sort(key=_sort_key)
    for a, w in zip(actual, wanted):
        if not all(_close(x, y) for x, y in zip(a, w)):
            raise AssertionError(f"row differs:\n spark {a}\n sql   {w}")
