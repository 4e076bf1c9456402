"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math

import pandas as pd


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    """Round doubles to six places, drop negative zero, map NaN to None, sort rows."""
    df = df.copy()
    for col in df.columns:
        s = df[col]
        if pd.api.types.is_float_dtype(s):
            df[col] = s.map(lambda v: None if v is None or math.isnan(v) or math.isinf(v) else round(v, 6) + 0.0)
        elif pd.api.types.is_bool_dtype(s):
            df[col] = s.astype(object)
        elif pd.api.types.is_integer_dtype(s):
            df[col] = s.astype("Int64")
        elif pd.api.types.is_datetime64_any_dtype(s):
            df[col] = s.astype("datetime64[us]").astype(str).where(s.notna(), None)
        else:
            df[col] = s.map(lambda v: None if pd.isna(v) else str(v))
    df = df.astype(object).where(pd.notna(df), None)
    order = list(df.columns)
    return df.sort_values(order, key=lambda s: s.map(lambda v: (v is None, str(v)))).reset_index(drop=True)


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame) -> None:
    assert list(got.columns) == list(want.columns)
    a, b = normalise(got), normalise(want)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    if not a.equals(b):
        diff = (a != b) & ~(a.isna() & b.isna())
        cols = [c for c in a.columns if diff[c].any()]
        raise AssertionError(f"columns differ: {cols}\n{a[diff.any(axis=1)].head()}\n{b[diff.any(axis=1)].head()}")
