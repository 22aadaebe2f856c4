"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import duckdb
import pandas as pd

TABLES = ("inbound_messages", "backfill_lines", "dead_letters", "shop_orders", "inventory_logs",
          "user_activity")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, date) and not isinstance(v, datetime):
        return datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (list, dict, str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=_key)


def spark_rows(df) -> list[tuple]:
    rows = []
    for r in df.collect():
        rows.append(tuple(_norm(v.asDict(recursive=True) if hasattr(v, "asDict") else v)
                          for v in r))
    return sorted(rows, key=_key)


def assert_same(spark_df, duck: pd.DataFrame, rel: float = 0.0) -> None:
    """Same columns and the same multiset of rows (floats within ``rel``)."""
    assert list(spark_df.columns) == list(duck.columns), (spark_df.columns, list(duck.columns))
    left, right = spark_rows(spark_df), rows_of(duck, list(duck.columns))
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)) and x is not None:
                assert math.isclose(x, y, rel_tol=rel, abs_tol=0.0 if rel == 0 else 1e-12), (a, b)
            else:
                assert x == y, (a, b)
