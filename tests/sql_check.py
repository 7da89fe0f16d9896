"""Compares a Spark result with DuckDB SQL of the expected result over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "fact_sales",
    "order_export_raw",
    "customer_extract",
    "customer_batches",
    "sales_reps",
    "entitlements",
    "rep_quotas",
    "shop_customers",
    "shop_sales",
    "product_catalog",
    "geo_regions",
]


def duckdb_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, Decimal):
        return ("d", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return _norm(a) == _norm(b)
    return a == b


def assert_matches(df, source_dir: str, sql: str, rel: float = 1e-9, float_key_digits: int = 6):
    """Same column names, same row count, same multiset of rows (floats within `rel`)."""
    names, expected = duckdb_rows(source_dir, sql)
    assert df.columns == names, (df.columns, names)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))

    def sort_key(row):
        out = []
        for x in row:
            if isinstance(x, float):
                x = round(x, float_key_digits)
            if isinstance(x, dt.datetime) and x.tzinfo is not None:
                x = x.astimezone(dt.timezone.utc).replace(tzinfo=None)
            out.append((x is None, repr(x) if not isinstance(x, (int, Decimal)) else f"{float(x):+030.6f}"))
        return tuple(out)

    got_sorted = sorted(got, key=sort_key)
    exp_sorted = sorted(expected, key=sort_key)
    for g, e in zip(got_sorted, exp_sorted):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), (g, e)
