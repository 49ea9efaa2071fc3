"""Compare Spark rows with rows from DuckDB, as multisets, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("concept_candidates", "condition_worklist", "grader_models", "model_replies", "review_results", "call_usage")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff_rows(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    """Differences between two row multisets; empty when they are equal."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs sql {len(right)}")
    for a, b in zip(left, right):
        if not _close(a, b):
            problems.append(f"spark {str(a)[:400]}\n   sql {str(b)[:400]}")
            if len(problems) >= limit:
                break
    return problems


def compare(df, con, sql: str) -> list[str]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    duck_rows = rel.fetchall()
    problems = []
    if names != df.columns:
        problems.append(f"columns differ: spark {df.columns} vs sql {names}")
    return problems + diff_rows([tuple(r) for r in df.collect()], duck_rows)
