"""Helpers for comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("patients", "procedures", "ed_coding", "admission_coding", "unit_ages", "header_labels")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_result(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value, digits: int):
    if isinstance(value, np.generic):
        value = value.item()
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, (pd.Timestamp, datetime.date, datetime.datetime)):
        return str(value)[:10]
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v, digits) for v in value)
    return value


def rows_of(df: pd.DataFrame, columns: list[str], digits: int = 6) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, digits: int = 6, rel: float = 1e-6):
    columns = list(expected.columns)
    assert list(actual.columns) == columns, (list(actual.columns), columns)
    a, e = rows_of(actual, columns, 12), rows_of(expected, columns, 12)
    assert len(a) == len(e), (len(a), len(e))
    for ra, re_ in zip(a, e):
        for col, va, ve in zip(columns, ra, re_):
            if isinstance(va, float) and isinstance(ve, float):
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=10 ** -digits), (col, ra, re_)
            else:
                assert va == ve, (col, ra, re_)
