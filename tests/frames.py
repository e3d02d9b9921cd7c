"""Comparison of a Spark result with an expected pandas frame, types normalised."""

import datetime
import decimal

import numpy as np
import pandas as pd


def canon(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date, np.datetime64)):
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, (decimal.Decimal, float, np.floating)):
        f = float(v)
        return None if f != f else round(f, 6)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(canon(x) for x in v)
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return sorted((tuple(canon(v) for v in r) for r in df[columns].astype(object).itertuples(
        index=False)), key=repr)


def assert_same(expected: pd.DataFrame, actual: pd.DataFrame) -> None:
    columns = list(expected.columns)
    assert set(columns) <= set(actual.columns), set(columns) - set(actual.columns)
    e, a = rows(expected, columns), rows(actual, columns)
    assert len(e) == len(a)
    for x, y in zip(e, a):
        for p, q, name in zip(x, y, columns):
            if isinstance(p, float) and isinstance(q, float):
                assert abs(p - q) <= 1e-9 * max(1.0, abs(p)), (name, x, y)
            else:
                assert p == q, (name, x, y)
