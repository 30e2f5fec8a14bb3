"""Helpers for checking a job against SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame

TABLE_NAMES = ("tx_messages", "tx_events", "metric_log", "anomaly_log")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB with the stored tables registered as views; UTC session."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        # Spark returns naive datetimes in the local zone; DuckDB returns aware ones.
        return value.astimezone(dt.timezone.utc)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if hasattr(value, "as_integer_ratio") and not isinstance(value, (int, float)):
        return float(value)
    return value


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def match_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> tuple[list, list]:
    """Match two row lists as multisets, floats within ``rel``; returns (unexpected, missing)."""
    def key(row):
        return tuple("<float>" if isinstance(v, float) else v for v in row)

    pool: dict = {}
    for row in got:
        pool.setdefault(key(row), []).append(row)
    missing = []
    for row in want:
        candidates = pool.get(key(row), [])
        for i, cand in enumerate(candidates):
            if all(_close(a, b, rel) for a, b in zip(cand, row)):
                candidates.pop(i)
                break
        else:
            missing.append(row)
    unexpected = [r for rows in pool.values() for r in rows]
    return unexpected, missing


def compare(df: DataFrame, data_dir: str, sql: str, rel: float = 1e-9) -> tuple[bool, str]:
    """Compare a DataFrame with SQL as multisets of rows (floats within a relative tolerance)."""
    cols, expected = duckdb_rows(data_dir, sql)
    if list(df.columns) != cols:
        return False, f"columns differ: {df.columns} vs {cols}"
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    unexpected, missing = match_rows(got, want, rel)
    if not unexpected and not missing:
        return True, f"{len(want)} rows match"
    return False, f"{len(got)} vs {len(want)} rows; unexpected {unexpected[:3]}; missing {missing[:3]}"
