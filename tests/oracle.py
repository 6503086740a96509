"""Compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ("people", "log_exports", "log_rows", "sheet_grids",
              "page_responses", "habit_rows", "shot_rows", "log_edits")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _is_null(v) -> bool:
    return (v is None or v is pd.NaT or v is pd.NA
            or (isinstance(v, float) and math.isnan(v)))


def _canon(v):
    if _is_null(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_canon(v) for v in r) for r in df.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(_as_date(x))) for x in r))


def _as_date(v):
    if isinstance(v, datetime.datetime):
        return v.date() if v.time() == datetime.time(0) else v
    return v


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)))
        except (TypeError, ValueError):
            return False
    if isinstance(a, datetime.date) and isinstance(b, datetime.date):
        return _as_date(a) == _as_date(b)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    return str(a) == str(b)


def assert_matches(spark_df, con, sql: str, tol: float = 1e-9) -> None:
    """Same columns, same number of rows and equal rows (floats within tol)."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(x, y) for x, y in zip(_rows(got), _rows(want))
           if not all(_same(a, b, tol) for a, b in zip(x, y))]
    assert not bad, bad[:3]
