"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    out = rel.fetchall()
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in out), key=_key)


def assert_same_rows(spark_df, con, sql: str, limit_report: int = 5):
    cols = spark_df.columns
    got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql, cols)
    if got == want:
        return
    gs, ws = set(got), set(want)
    only_spark = [r for r in got if r not in ws][:limit_report]
    only_duck = [r for r in want if r not in gs][:limit_report]
    raise AssertionError(
        f"{len(got)} spark rows vs {len(want)} reference rows; columns {cols}\n"
        f"only in spark: {only_spark}\nonly in reference: {only_duck}"
    )
