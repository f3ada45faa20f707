"""Result comparison helpers: Spark DataFrames against DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["text_files", "wiki_dump", "friend_lists", "patents", "citations", "vectors",
          "responses", "baskets", "matrix_cells", "symbol_steps", "persons", "person_details"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v, digits: int = 7):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v.asDict().values())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def spark_rows(df, digits: int = 7) -> Counter:
    return Counter(tuple(norm(x, digits) for x in r) for r in df.collect())


def duck_rows(con, sql: str, digits: int = 7) -> Counter:
    return Counter(tuple(norm(x, digits) for x in r) for r in con.execute(sql).fetchall())


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    return x == y


def _coarse(v):
    if isinstance(v, float):
        return round(v, 3)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def assert_same(df, con, sql: str, digits: int = 7) -> None:
    """Spark rows equal the SQL rows as multisets; floats may differ in the last digits."""
    a, b = spark_rows(df, digits), duck_rows(con, sql, digits)
    only_a, only_b = a - b, b - a
    if not only_a and not only_b:
        return
    xs = sorted(only_a.elements(), key=lambda r: repr(_coarse(r)))
    ys = sorted(only_b.elements(), key=lambda r: repr(_coarse(r)))
    ok = len(xs) == len(ys) and all(_close(x, y) for x, y in zip(xs, ys))
    assert ok, (f"spark-only {len(only_a)} e.g. {list(only_a)[:3]}; "
                f"sql-only {len(only_b)} e.g. {list(only_b)[:3]}")
