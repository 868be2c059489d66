"""Compare a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["customers", "purchases", "behavior", "engagement_events", "customer_updates"]


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(v) if v != v.to_integral_value() else int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", repr(x)) for x in row)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def diff(spark_df, root: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and a reference query (empty when equal)."""
    cols, ref = duckdb_rows(root, sql)
    got_cols = spark_df.columns
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        problems.append(f"columns differ: {got_cols} vs {cols}")
        return problems
    got = sorted((tuple(_norm_value(v) for v in r) for r in spark_df.collect()), key=_key)
    exp = sorted((tuple(_norm_value(v) for v in r) for r in ref), key=_key)
    if len(got) != len(exp):
        problems.append(f"row count {len(got)} vs {len(exp)}")
    for g, e in zip(got, exp):
        if len(problems) >= limit:
            break
        if not all(close(a, b) for a, b in zip(g, e)):
            problems.append(f"row {g} vs {e}")
    return problems
