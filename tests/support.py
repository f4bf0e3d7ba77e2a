"""Helpers for comparing Spark results with DuckDB and with expectations."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def norm(v, digits: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):  # a struct, fields in declared order
        return tuple(norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def bag(rows) -> list:
    """Rows as comparable tuples, sorted by a coarser rounding so that
    float noise does not reorder them."""
    rows = [tuple(norm(x, 12) for x in r) for r in rows]
    return sorted(rows, key=lambda r: repr(tuple(norm(x, 4) if isinstance(x, (float, tuple)) else x for x in r)))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def close(a, b) -> bool:
    """Equal, with floats compared to a relative tolerance."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-5, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, expected: list[tuple]) -> None:
    got = bag(spark_rows(spark_df))
    want = bag(expected)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if not close(g, w)]
    assert not diff, f"{len(diff)} rows differ, first: {diff[0]}"
