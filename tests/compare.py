"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["order_lines", "order_lines_later", "customer_accounts", "order_headers", "product_catalog",
          "loaded_dates", "booked_sales"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    return v


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, duck_cols, duck_rows, places=2, ordered=False):
    cols = spark_df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in duck_cols], (cols, duck_cols)
    got = [tuple(_norm(v, places) for v in r) for r in rows_of(spark_df)]
    want = [tuple(_norm(v, places) for v in r) for r in duck_rows]
    if not ordered:
        key = lambda r: tuple((x is None, str(x)) for x in r)
        got, want = sorted(got, key=key), sorted(want, key=key)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
