"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("weekly_sales", "score_rows", "store_weeks", "store_info", "holiday_weeks")


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _plain(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    return v


def _key(v, digits: int):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, f"{v:.{digits}g}")
    if isinstance(v, tuple):
        return (2, tuple(_key(x, digits) for x in v))
    return (3, str(v))


def _close(a, b, rel: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and a is not None and b is not None:
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, data_dir: str, sql: str, rel: float = 1e-9) -> int:
    """Equal column names, row counts and values (doubles to a relative tolerance)."""
    cols = spark_df.columns
    got = [tuple(_plain(x) for x in r) for r in spark_df.collect()]
    wcols, want = duck(data_dir, sql)
    want = [tuple(_plain(x) for x in r) for r in want]
    assert list(cols) == list(wcols), (list(cols), list(wcols))
    assert len(got) == len(want), (len(got), len(want))
    g = sorted(got, key=lambda r: tuple(_key(x, 6) for x in r))
    w = sorted(want, key=lambda r: tuple(_key(x, 6) for x in r))
    for i, (a, b) in enumerate(zip(g, w)):
        assert _close(a, b, rel), f"row {i}: spark {a} != duckdb {b}"
    return len(got)
