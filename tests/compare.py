"""Comparing a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("bronze_sales", "bronze_sales_units", "bronze_inventory", "bronze_customers", "bronze_products",
          "bronze_stores", "watermark_control", "run_audit", "file_ledger")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    """Rows of a Spark DataFrame, timestamps read as UTC (the session zone)."""
    cols = df.columns
    out = Counter()
    for row in df.select(*[_as_utc_text(df, c) for c in cols]).collect():
        out[tuple(_norm(_from_text(v)) for v in row)] += 1
    return out


def _as_utc_text(df, c):
    from pyspark.sql import functions as F
    kind = dict(df.dtypes)[c]
    if kind.startswith("timestamp"):
        return F.date_format(F.col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias(c)
    return F.col(c)


def _from_text(v):
    if isinstance(v, str) and len(v) == 26 and v[10] == "T":
        try:
            return dt.datetime.fromisoformat(v)
        except ValueError:
            return v
    return v


def duck_rows(con, sql: str) -> Counter:
    out = Counter()
    for row in con.execute(sql).fetchall():
        out[tuple(_norm(v) for v in row)] += 1
    return out


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
