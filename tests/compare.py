"""Comparing a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

LANDED = ("instruments", "prices", "trades", "fx_payloads", "prefixes")


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, Decimal):
        return round(float(v), places)
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def normalised(rows, places: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, sql: str, source_dir: str, places: int = 6, rel_float=1e-9):
    cols, expected = duckdb_rows(sql, source_dir)
    got_rows = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    g, e = normalised(got_rows, places), normalised(expected, places)
    assert len(g) == len(e), f"row counts differ: spark {len(g)} vs sql {len(e)}"
    mismatches = []
    for a, b in zip(g, e):
        if a != b:
            same = len(a) == len(b) and all(
                x == y
                or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=rel_float, abs_tol=1e-9))
                for x, y in zip(a, b)
            )
            if not same:
                mismatches.append((a, b))
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
