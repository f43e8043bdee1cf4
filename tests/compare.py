"""Order-insensitive comparison of a Spark result with expected rows."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if type(v) is dt.date:
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    columns = list(actual.columns)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    a = sorted(rows_of(actual, columns), key=_key)
    e = sorted(rows_of(expected, columns), key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re in zip(a, e):
        for c, x, y in zip(columns, ra, re):
            if isinstance(x, float) and isinstance(y, (float, int)) and y is not None:
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (c, ra, re)
            else:
                assert x == y, (c, ra, re)
