"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "transactions", "message_log", "page_views", "ad_impressions", "ad_clicks", "production_items",
    "sensor_readings", "shape_items", "pair_rules", "people", "products", "purchases", "part",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, pd.Timestamp) or hasattr(v, "isoformat") and hasattr(v, "tzinfo"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql, cols):
    rel = con.sql(sql)
    got_cols = rel.columns
    assert list(got_cols) == list(cols), (got_cols, cols)
    return [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same(df, con, sql, rel_tol=1e-9):
    cols, got = rows_of_spark(df)
    exp = rows_of_duck(con, sql, cols)
    got_s = sorted(got, key=_key)
    exp_s = sorted(exp, key=_key)
    assert len(got_s) == len(exp_s), f"row count {len(got_s)} != {len(exp_s)}"
    for g, e in zip(got_s, exp_s):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6), (g, e)
            else:
                assert a == b, (g, e)
