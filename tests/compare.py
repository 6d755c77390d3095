"""Helpers that compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = [
    "graph_meta", "csr_indptr", "csr_indices", "node_map", "user_profiles", "bench_runs",
    "rss_samples", "run_logs", "phase_marks", "arc_changes",
    "graph_versions", "version_indptr", "version_indices", "rank_seeds",
]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if abs(v) < 1e-12:
            # Sums that cancel to about zero (e.g. one minus a rank total) keep only
            # rounding noise, which depends on summation order.
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2:
            return tuple(sorted((k, _norm(x, digits)) for k, x in v))
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.replace(tzinfo=None).isoformat() if hasattr(v, "tzinfo") else v.isoformat()
    return v


def as_bag(rows, columns, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(r[c], digits) for c in columns) for r in rows)


def spark_bag(df, digits: int = 9) -> tuple[list[str], Counter]:
    rows = [r.asDict() for r in df.collect()]
    return df.columns, as_bag(rows, df.columns, digits)


def sql_bag(con, sql: str, columns: list[str], digits: int = 9) -> Counter:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = [dict(zip(names, r)) for r in rel.fetchall()]
    return as_bag(rows, columns, digits)


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only in spark: {only_a}\nonly in sql: {only_b}"
