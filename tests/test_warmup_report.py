"""Warm-up report of a feature matrix against a brute-force pandas count."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
from pyspark.sql import types as T

from barwise.operators.stats import warmup_report
from barwise.plans.features import build_all_features

from test_feature_matrix import random_walks

SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("Date", T.DateType()),
        T.StructField("ret", T.DoubleType()),
        T.StructField("it's", T.LongType()),
        T.StructField("a.b", T.DoubleType()),
    ]
)


def odd_rows():
    """Two series with nulls, NaN, infinity, a repeated date and a fully missing column value."""
    d = dt.date
    nan = float("nan")
    return [
        ("x", d(2020, 1, 1), None, None, 1.0),
        ("x", d(2020, 1, 2), nan, 5, 2.0),
        ("x", d(2020, 1, 3), 0.1, None, 3.0),
        ("x", d(2020, 1, 3), 0.1, None, 3.0),
        ("x", d(2020, 1, 6), 0.2, 7, None),
        ("x", d(2020, 1, 7), float("inf"), 8, 4.0),
        ("y", d(2020, 1, 2), 0.3, 1, nan),
        ("y", d(2020, 1, 3), None, 2, nan),
        ("y", d(2020, 1, 6), 0.4, 3, 5.0),
        ("z", d(2020, 1, 2), None, None, None),
    ]


def brute_force(rows, feats):
    out = []
    for ticker in sorted({r[0] for r in rows}):
        mine = [r for r in rows if r[0] == ticker]

        def missing(v):
            return v is None or (isinstance(v, float) and math.isnan(v))

        flags = [[missing(v) for v in r[2:]] for r in mine]
        kept = sum(1 for f in flags if not any(f))
        for i, name in enumerate(feats):
            present = [r[1] for r, f in zip(mine, flags) if not f[i]]
            out.append(
                {
                    "ticker": ticker,
                    "position": i + 1,
                    "feature": name,
                    "first_date": min(present) if present else None,
                    "missing_rows": sum(f[i] for f in flags),
                    "sole_missing_rows": sum(1 for f in flags if f[i] and sum(f) == 1),
                    "rows": len(mine),
                    "kept_rows": kept,
                }
            )
    return out


def test_report_matches_brute_force_on_odd_rows(spark):
    rows = odd_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = [r.asDict() for r in warmup_report(df, "Date", ["ticker"]).orderBy("ticker", "position").collect()]
    assert got == brute_force(rows, ["ret", "it's", "a.b"])


def test_report_without_keys_is_one_series(spark):
    rows = [r[1:] for r in odd_rows()]
    df = spark.createDataFrame(rows, T.StructType(SCHEMA.fields[1:]))
    got = warmup_report(df, "Date").orderBy("position").collect()
    want = brute_force([("all", *r) for r in rows], ["ret", "it's", "a.b"])
    assert [r.asDict() for r in got] == [{k: v for k, v in w.items() if k != "ticker"} for w in want]


def test_kept_rows_equal_the_matrix_rows(spark):
    pdf = random_walks(["petr4", "ibov", "brent"], n=420, seed=11)
    pdf.loc[[30, 200], "brent"] = 0.0
    df = spark.createDataFrame(pdf)
    args = dict(
        target_price_col="petr4", exog_price_cols=["ibov", "brent"], volume_col="Volume",
        vix_col="vix", econ_ind=["selic"], windows=[5, 22, 63], lags=[1, 5, 22], on_bad_prices="null",
    )
    full = build_all_features(df, drop_warmup=False, **args)
    report = warmup_report(full, "Date").toPandas()
    assert len(report) == len(full.columns) - 1
    assert set(report["kept_rows"]) == {build_all_features(df, **args).count()}
    assert set(report["rows"]) == {len(pdf)}
    local = full.toPandas()
    for row in report.itertuples():
        present = local.loc[local[row.feature].notna(), "Date"]
        assert row.missing_rows == len(local) - len(present)
        assert row.first_date == (present.min() if len(present) else None)
    assert isinstance(report["first_date"].iloc[0], (dt.date, pd.Timestamp))


def test_rows_that_miss_the_same_columns_are_counted_together_first(spark):
    # 3,000 rows with two patterns of missing columns: the counts per column see two rows.
    df = spark.range(0, 3000, 1, 2).selectExpr("id AS t", "IF(id < 20, NULL, id) AS late", "1.5D AS full")
    report = warmup_report(df, "t")
    assert {r.feature: tuple(r)[2:] for r in report.collect()} == {"late": (20, 20, 20, 3000, 2980), "full": (0, 0, 0, 3000, 2980)}
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Aggregate [__missing") > plan.index("Aggregate [")
