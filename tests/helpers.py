"""Comparison helpers: run a statement in DuckDB over raw tables and compare rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ["masterlist", "update_lists", "export_records", "mention_records", "gkg_records", "code_lists"]


def duck(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(source_dir, t)}.parquet'")
    return con.sql(sql).df()


def _value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_value(x) for x in v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        t = pd.Timestamp(v)
        return t.date().isoformat() if t == t.normalize() else t.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, float, np.integer, np.floating)):
        return round(float(v), 6)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return str(v)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_value(x) for x in r) for r in df.astype(object).itertuples(index=False)), key=repr)


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    got = rows_of(spark_df.toPandas())
    want = rows_of(expected)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want
