"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["feed_a_extract", "feed_b_query_rows", "churn_training_rows", "prediction_rows",
          "holdout_scores", "published_scores", "table_writes", "customer", "orders"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def rows_of_sql(con, sql, columns):
    rel = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in columns)} FROM ({sql})")
    return rel.fetchall()


def _sort_key(row):
    """Exact values first, so that floats a rounding step apart don't change the order."""
    exact = [(v is not None, str(v)) for v in row if not isinstance(v, float)]
    return exact, [v for v in row if isinstance(v, float)]


def _same(x, y, digits: int) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-12, abs_tol=1.01 * 10.0 ** -digits)
    return x == y


def assert_same_rows(actual, expected, digits: int = 6):
    a = Counter(tuple(_norm(v, digits) for v in r) for r in actual)
    e = Counter(tuple(_norm(v, digits) for v in r) for r in expected)
    missing, extra = (sorted(x.elements(), key=_sort_key) for x in (e - a, a - e))
    if len(missing) != len(extra) or not all(
            _same(x, y, digits) for m, n in zip(missing, extra) for x, y in zip(m, n)):
        raise AssertionError(
            f"{sum(a.values())} rows vs {sum(e.values())} expected; "
            f"missing {missing[:5]}; unexpected {extra[:5]}")
