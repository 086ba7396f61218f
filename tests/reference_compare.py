"""Run a query in Spark and its reference SQL in DuckDB over the same raw tables; compare."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

RAW_TABLES = ["raw_customers", "raw_products", "raw_order_headers", "raw_order_lines", "raw_inventory",
              "landing_files"]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, float):
        return "nan" if math.isnan(v) else f"{v:.9g}"
    if isinstance(v, int) and not isinstance(v, bool):
        return str(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(spark_df, sql: str, root: str) -> tuple[Counter, Counter]:
    """Rows only in Spark, rows only in DuckDB (multisets of normalised tuples)."""
    cols, rows = duckdb_rows(sql, root)
    assert cols == spark_df.columns, (cols, spark_df.columns)
    left = Counter(tuple(_norm(v) for v in r) for r in spark_df.collect())
    right = Counter(tuple(_norm(v) for v in r) for r in rows)
    return left - right, right - left
