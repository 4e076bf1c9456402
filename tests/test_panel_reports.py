"""Per-series reports of a panel equal the same report of each series alone."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest
from barwise.operators.stats import adf_columns
from pyspark.sql import functions as F

COLS = ["ticker", "series", "n", "used_lag", "statistic", "p_value", "stationarity"]


def walk_panel():
    """Three series of unequal length; one is short, one holds nulls and NaN."""
    rng = np.random.default_rng(3)
    parts = []
    for ticker, n in (("long", 900), ("mid", 260), ("short", 3)):
        days = pd.bdate_range(dt.date(2019, 1, 1), periods=n)
        part = pd.DataFrame(
            {
                "ticker": ticker,
                "d": [x.date() for x in days],
                "level": np.cumsum(rng.normal(0, 1, n)),
                "noise": rng.normal(0, 1, n),
            }
        )
        parts.append(part)
    pdf = pd.concat(parts, ignore_index=True)
    pdf.loc[pdf.index[5], "level"] = None
    pdf.loc[pdf.index[950], "noise"] = float("nan")
    return pdf


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_reports_equal(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for k in g.asDict():
            assert same(g[k], w[k]), (k, g, w)


def test_keyed_adf_equals_each_series_alone(spark):
    df = spark.createDataFrame(walk_panel())
    names = ["level", "noise"]
    panel = adf_columns(df, names, "d", keys=["ticker"]).select(*COLS).orderBy("ticker", "series").collect()
    alone = []
    for ticker in ("long", "mid", "short"):
        one = adf_columns(df.where(F.col("ticker") == ticker), names, "d").orderBy("series").collect()
        alone += [dict(ticker=ticker, **r.asDict()) for r in one]
    assert_reports_equal(panel, [{k: r[k] for k in COLS} for r in alone])
    short = [r for r in panel if r["ticker"] == "short"]
    assert all(r["statistic"] is None for r in short)
