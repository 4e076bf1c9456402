"""Shape, warm-up, key independence and plan of the full feature matrix."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from barwise.plans.features import build_all_features

from helpers import assert_frames_match


def random_walks(names, n=2500, seed=5, start=dt.date(2016, 1, 4)):
    """Seeded random-walk prices on business days, positive volume, a step-like rate."""
    rng = np.random.default_rng(seed)
    days = pd.bdate_range(start, periods=n)
    data = {"Date": [d.date() for d in days]}
    for i, name in enumerate(names):
        data[name] = 50.0 * np.exp(np.cumsum(rng.normal(0, 0.01, n)))
    data["Volume"] = rng.integers(1_000, 100_000, n)
    data["vix"] = 15.0 + 10.0 * np.abs(np.sin(np.arange(n) / 50.0)) + rng.normal(0, 0.5, n)
    data["selic"] = np.repeat(np.arange(n // 50 + 1) * 0.25 + 10.0, 50)[:n]
    return pd.DataFrame(data)


def frame(spark, pdf):
    return spark.createDataFrame(pdf)


def test_full_scenario_has_163_columns_and_125_warmup_rows(spark):
    pdf = random_walks(["petr4", "ibov", "sp500", "brent", "x_rate"])
    df = frame(spark, pdf)
    out = build_all_features(
        df, "petr4", ["ibov", "sp500", "brent", "x_rate"], volume_col="Volume", vix_col="^VIX",
        econ_ind=["selic"], windows=[5, 22, 63], lags=[5, 10, 22],
    )
    assert len(out.columns) == 163
    assert out.columns[0] == "Date"
    assert out.count() == len(pdf) - 125


def test_medium_scenario_has_90_columns(spark):
    pdf = random_walks(["petr4", "ibov", "petroleo"]).drop(columns=["selic"])
    out = build_all_features(
        frame(spark, pdf), "petr4", ["ibov", "petroleo"], volume_col="Volume", vix_col="^VIX",
        econ_ind=None, windows=[5, 22, 63], lags=[1, 5, 22],
    )
    assert len(out.columns) == 90


def test_vix_flags_run_when_the_column_exists(spark):
    pdf = random_walks(["petr4", "ibov"])
    out = build_all_features(frame(spark, pdf), "petr4", ["ibov"], volume_col="Volume", vix_col="vix")
    assert {"vix_regime_low", "vix_regime_high", "vix_spike", "vix_calm_down"} <= set(out.columns)


def test_keys_do_not_affect_each_other(spark):
    a = random_walks(["p", "m"], n=400, seed=1)
    b = random_walks(["p", "m"], n=300, seed=2, start=dt.date(2017, 3, 1))
    a["ticker"], b["ticker"] = "A", "B"
    both = frame(spark, pd.concat([a, b])).repartition(3)
    kwargs = dict(volume_col="Volume", vix_col="vix", econ_ind=["selic"], windows=[5, 22], lags=[1, 5])
    together = build_all_features(both, "p", ["m"], keys=["ticker"], **kwargs).toPandas()
    alone = build_all_features(frame(spark, a.drop(columns=["ticker"])), "p", ["m"], **kwargs).toPandas()
    got = together[together["ticker"] == "A"].drop(columns=["ticker"]).reset_index(drop=True)
    assert_frames_match(got[list(alone.columns)], alone)


def test_feature_plan_runs_python_only_for_quantiles(spark):
    pdf = random_walks(["petr4", "ibov"], n=300)
    out = build_all_features(frame(spark, pdf), "petr4", ["ibov"], volume_col="Volume", vix_col="vix",
                             econ_ind=["selic"], windows=[5, 22], lags=[1])
    plan = out._jdf.queryExecution().executedPlan().toString()
    # No row-at-a-time or grouped Python; the one Arrow-batched step is the
    # rolling quantile stream of the volatility regimes.
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert node not in plan
    assert plan.count("MapInPandas") == 1


def test_bad_price_modes(spark):
    pdf = random_walks(["petr4", "ibov"], n=400)
    pdf.loc[200, "ibov"] = 0.0
    df = frame(spark, pdf)
    with pytest.raises(ValueError, match="ibov"):
        build_all_features(df, "petr4", ["ibov"], volume_col="Volume", windows=[5, 22], lags=[1])
    out = build_all_features(df, "petr4", ["ibov"], volume_col="Volume", windows=[5, 22], lags=[1], on_bad_prices="null")
    dates = {r["Date"] for r in out.select("Date").collect()}
    assert pdf.loc[200, "Date"] not in dates and pdf.loc[399, "Date"] in dates


def test_appending_rows_keeps_earlier_features(spark):
    a = random_walks(["p", "m"], n=500, seed=9)
    b = random_walks(["p", "m"], n=450, seed=10, start=dt.date(2016, 2, 1))
    a["ticker"], b["ticker"] = "A", "B"
    full = pd.concat([a, b])
    cut = dt.date(2017, 3, 1)
    kwargs = dict(volume_col="Volume", vix_col="vix", econ_ind=["selic"], windows=[5, 22, 63], lags=[1, 5],
                  keys=["ticker"])
    later = build_all_features(frame(spark, full), "p", ["m"], **kwargs).toPandas()
    earlier = build_all_features(frame(spark, full[full["Date"] < cut]), "p", ["m"], **kwargs).toPandas()
    kept = later[later["Date"] < cut].reset_index(drop=True)
    assert len(earlier) > 0
    assert_frames_match(kept[list(earlier.columns)], earlier)


def test_a_bad_price_costs_one_row(spark):
    days = pd.date_range("2024-01-01", periods=120)
    rows = [(d.date(), 10.0 + i % 7, 20.0 + i % 5, 100 + i % 11) for i, d in enumerate(days)]
    bad = [(d, 0.0 if i == 60 else a, None if i == 80 else -1.0 if i == 90 else b, v) for i, (d, a, b, v) in enumerate(rows)]
    build = lambda data: build_all_features(
        spark.createDataFrame(data, "Date date, a double, b double, Volume bigint"), "a", ["b"], volume_col="Volume", windows=[5, 22], lags=[1], on_bad_prices="drop"
    )
    assert build(rows).count() - build(bad).count() == 3


def test_statistics_of_all_blocks_share_one_pass(spark):
    pdf = random_walks(["petr4", "ibov"], n=300)
    out = build_all_features(frame(spark, pdf), "petr4", ["ibov"], volume_col="Volume", vix_col="vix",
                             econ_ind=["selic"], windows=[5, 22], lags=[1])
    plan = out._jdf.queryExecution().executedPlan().toString()
    # Every window copies all rows; only what looks back a fixed number of rows may need one.
    assert plan.count("- Window ") <= 4
