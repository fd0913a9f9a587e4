"""Compare a Spark result with a DuckDB checking query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

LANDED = ("play_pages", "scrobble_pages", "export_files", "export_archives", "artist_lookups", "listener_settings")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with one view per landed table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (bool, int, str)):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(records, columns):
    return sorted(
        (tuple(_norm(r[c]) for c in columns) for r in records),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def spark_rows(df):
    cols = df.columns
    return cols, rows_of([r.asDict(recursive=True) for r in df.collect()], cols)


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    recs = [dict(zip(names, row)) for row in res.fetchall()]
    return rows_of(recs, columns)


def compare(df, con, sql):
    """Return (ok, message) comparing the Spark DataFrame with the SQL result."""
    cols, got = spark_rows(df)
    want = duck_rows(con, sql, cols)
    if got == want:
        return True, f"{len(got)} rows match"
    g, w = set(got), set(want)
    only_g = [r for r in got if r not in w][:3]
    only_w = [r for r in want if r not in g][:3]
    return False, f"spark {len(got)} rows, sql {len(want)} rows; only spark: {only_g}; only sql: {only_w}"
