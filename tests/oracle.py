"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import re

import duckdb

TABLES = ("graph_sets", "edge_list", "edge_text", "item_events", "item_lines", "lineitem", "events")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", float(v)) if v != v.to_integral_value() else ("int", int(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("int", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan", 0)
        return ("int", int(v)) if v.is_integer() and abs(v) < 2**53 else ("num", v)
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if v is None:
        return ("null", 0)
    return ("str", str(v))


def _close(a, b, rel=1e-9) -> bool:
    if a[0] == "num" or b[0] == "num":
        if a[0] in ("num", "int") and b[0] in ("num", "int"):
            x, y = float(a[1]), float(b[1])
            return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
        return False
    return a == b


def _key(row):
    return tuple((k, round(v, 6) if k == "num" else v) for k, v in row)


def compare(spark_df, folder: str, sql: str) -> list[str]:
    """Differences between the Spark result and the SQL result, as multisets of rows ([] when equal)."""
    got_cols = spark_df.columns
    want_cols, want = duckdb_rows(folder, sql)
    problems = []
    if [c.lower() for c in got_cols] != [c.lower() for c in want_cols]:
        return [f"columns differ: {got_cols} vs {want_cols}"]
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in want]
    if len(got) != len(want):
        problems.append(f"row counts differ: spark {len(got)} vs sql {len(want)}")
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        if len(g) != len(w) or not all(_close(a, b) for a, b in zip(g, w)):
            problems.append(f"row differs: spark {g} vs sql {w}")
            if len(problems) > 5:
                break
    return problems


def snake(name: str) -> str:
    return re.sub(r"[^a-z0-9_]", "_", name.lower())
