"""Comparison helpers: Spark results against DuckDB SQL or brute-force rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

SHOP_TABLES = [
    "shopper",
    "catalog_product",
    "purchase_order",
    "order_line",
    "order_line_dated",
    "order_payment",
    "order_status_change",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SHOP_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", str(v.quantize(decimal.Decimal("0.01"))) if v == v else "nan")
    if isinstance(v, float):
        if math.isnan(v):
            return ("num", "nan")
        return ("num", f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", str(decimal.Decimal(v).quantize(decimal.Decimal("0.01"))))
    return v


def rows_of_spark(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual, expected):
    a, e = Counter(actual), Counter(expected)
    missing = e - a
    extra = a - e
    assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]} (n={len(actual)} vs {len(expected)})"


def check_against_sql(df, folder, sql):
    con = duck(folder)
    assert [c for c in df.columns] == [d[0] for d in con.execute(sql).description]
    assert_same_rows(rows_of_spark(df), rows_of_sql(con, sql))
