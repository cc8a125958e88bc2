"""Compare a Spark result with a reference SQL query run by DuckDB.

Rows are compared as multisets; doubles are rounded so that summation order
does not matter; timestamps and dates compare by value.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "odds_lines",
    "match_results",
    "matches",
    "houses",
    "game_features",
    "game_features_test",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), digits) + 0.0
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, data_dir: str, sql: str, digits: int = 6) -> None:
    cols, expected = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (
        spark_df.columns,
        cols,
    )
    got = normalise([tuple(r) for r in spark_df.collect()], digits)
    exp = normalise(expected, digits)
    assert len(got) == len(exp), (len(got), len(exp))
    mismatches = [(g, e) for g, e in zip(got, exp) if not _rows_close(g, e)]
    assert not mismatches, mismatches[:5]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def _rows_close(g, e) -> bool:
    return len(g) == len(e) and all(_close(a, b) for a, b in zip(g, e))
