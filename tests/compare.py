"""Comparison of a Spark job's rows with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "acled_events", "gdelt_events", "gdeltcloud_events", "gdeltcloud_daily", "strike_log",
    "airspace_updates", "live_feed_items", "incident_reports", "map_strikes", "map_targets",
    "casualty_days", "rss_items", "documents", "embeddings", "labels", "events",
]


def duck_connection(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}") + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if isinstance(v, bool):
        return int(v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def spark_rows(df, digits=9):
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def duck_rows(con, sql, digits=9):
    return [tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()]


def diff(df, con, sql, digits=9, show=5):
    """Multiset difference of rows (Spark-only, DuckDB-only), with columns aligned by name."""
    rel = con.sql(sql)
    cols = rel.columns
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return ("columns", df.columns, cols)
    a = Counter(spark_rows(df, digits))
    b = Counter(duck_rows(con, sql, digits))
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    only_a, only_b = _pair_close(only_a, only_b)
    return (sum(a.values()), sum(b.values()), only_a[:show], only_b[:show], len(only_a), len(only_b))


def _close(x, y, rel: float = 1e-6) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    if isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y):
        return all(_close(u, v, rel) for u, v in zip(x, y))
    return x == y


def _pair_close(only_a: list, only_b: list) -> tuple[list, list]:
    """Drop pairs of leftover rows that differ only by floating-point summation order."""
    left = list(only_b)
    unmatched = []
    for row in only_a:
        for i, other in enumerate(left):
            if _close(row, other):
                del left[i]
                break
        else:
            unmatched.append(row)
    return unmatched, left
