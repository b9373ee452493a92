"""Helpers for comparing query results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["incident_reports", "zone_features", "zone_population", "zone_list", "traffic_calendar", "category_rules", "road_segments",
          "zone_population_yearly"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(spark_df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in spark_df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()]


def diff(got: list[tuple], want: list[tuple], limit: int = 5) -> str | None:
    """None when both hold the same rows (as multisets, floats within 1e-6); else a short report."""
    if len(got) != len(want):
        return f"row counts differ: {len(got)} vs {len(want)}"
    g, w = sorted(got, key=_key), sorted(want, key=_key)
    bad = [(a, b) for a, b in zip(g, w) if not _close(a, b)]
    if bad:
        return f"{len(bad)} rows differ, e.g. " + "; ".join(f"{a} != {b}" for a, b in bad[:limit])
    return None
