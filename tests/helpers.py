"""Comparison helpers: a Spark result against DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    """Runs SQL in DuckDB with every table of ``folder`` registered as a view under its name."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    rel = con.sql(sql)
    return pd.DataFrame(rel.fetchall(), columns=rel.columns, dtype=object)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating, float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        return float(f"{f:.9g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, cols) -> Counter:
    out = Counter()
    for rec in pdf[list(cols)].itertuples(index=False, name=None):
        out[tuple(_norm(v) for v in rec)] += 1
    return out


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns, dtype=object)


def assert_same_rows(df, expected: pd.DataFrame, ignore=()) -> None:
    """Same columns (in order) and the same multiset of rows, floats to nine digits."""
    got = spark_rows(df)
    cols = [c for c in df.columns if c not in ignore]
    exp_cols = [c for c in expected.columns if c not in ignore]
    assert cols == exp_cols, f"columns differ: {cols} vs {exp_cols}"
    a, b = rows_of(got, cols), rows_of(expected, cols)
    if a != b:
        missing = list((b - a).items())[:5]
        extra = list((a - b).items())[:5]
        raise AssertionError(f"{sum((b - a).values())} rows missing, e.g. {missing}; "
                             f"{sum((a - b).values())} rows extra, e.g. {extra}")
