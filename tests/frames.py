"""Helpers to compare result tables as multisets with a float tolerance."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)) and math.isnan(v):
        return None
    if isinstance(v, (bool, np.bool_)):
        return float(v)
    if isinstance(v, (int, np.integer, float, np.floating)):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if hasattr(v, "isoformat"):
        s = pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S")
        return s
    return str(v)


def normalise(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in row) for row in pdf.itertuples(index=False, name=None)]

    def key(row):
        return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (2, v) for v in row)

    return sorted(rows, key=key)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6, abs_tol: float = 1e-6):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = normalise(actual), normalise(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        for j, (va, ve) in enumerate(zip(ra, re_)):
            if isinstance(va, float) and isinstance(ve, float):
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=abs_tol), (i, actual.columns[j], ra, re_)
            else:
                assert va == ve, (i, actual.columns[j], ra, re_)


def duckdb_run(data_dir: str, sql: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    for name in ["basket_orders", "basket_lines", "tip_labels", "predict_template"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql).df()
