"""Running-sum rolling statistics and the distributed ADF test against direct computations."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from barwise.operators import rolling as R
from barwise.operators.rolling import add_rolling
from barwise.operators.stats import adf_maxlag, adf_pvalue, adf_test
from barwise.operators.windows import rolling_corr, rolling_mean, rolling_std, rolling_sum

START = dt.date(2020, 1, 1)


def panel(spark, n=400, keys=("a", "b", "c"), seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for k in keys:
        x = rng.normal(0, 1, n)
        y = 0.5 * x + rng.normal(0, 1, n)
        x[rng.integers(0, n, 12)] = np.nan
        x[100:130] = 4.25  # a constant stretch
        y[200:205] = np.nan
        for i in range(n):
            rows.append((k, START + dt.timedelta(days=i), None if np.isnan(x[i]) else float(x[i]),
                         None if np.isnan(y[i]) else float(y[i])))
    # A key with only two rows.
    rows.append(("short", START, 1.0, 2.0))
    rows.append(("short", START + dt.timedelta(days=1), 2.0, 1.0))
    return spark.createDataFrame(rows, "k string, d date, x double, y double")


def test_running_sums_match_frames(spark):
    df = panel(spark)
    specs, direct = [], []
    for w in (1, 3, 22, 63):
        specs += [R.mean("x", w, f"m{w}"), R.total("x", w, f"s{w}"), R.std("x", w, f"sd{w}"), R.corr("x", "y", w, f"c{w}")]
        direct += [
            rolling_mean("x", w, ["k"], "d").alias(f"m{w}"),
            rolling_sum("x", w, ["k"], "d").alias(f"s{w}"),
            rolling_std("x", w, ["k"], "d").alias(f"sd{w}"),
            rolling_corr("x", "y", w, ["k"], "d").alias(f"c{w}"),
        ]
    got = add_rolling(df, specs, ["k"], "d").orderBy("k", "d").toPandas()
    want = df.select("*", *direct).orderBy("k", "d").toPandas()
    for s in specs:
        g, e = got[s.name].to_numpy(dtype=float), want[s.name].to_numpy(dtype=float)
        if s.kind == "corr":
            # The frame form divides by a rounding-level deviation on constant stretches.
            sd_x = want[f"sd{s.window}"].to_numpy(dtype=float)
            e = np.where(sd_x > 1e-9, e, np.nan)
        assert np.array_equal(np.isnan(g), np.isnan(e)), (s.name, np.where(np.isnan(g) != np.isnan(e))[0][:5])
        assert np.nanmax(np.abs(g - e), initial=0.0) < 1e-9, s.name


def direct_adf(y: np.ndarray):
    """ADF with constant and AIC lag choice, fitted with least squares row by row."""
    n = len(y)
    maxlag = adf_maxlag(n)
    dy = np.diff(y)

    def design(p, first):
        rows = range(first, n - 1)
        X = [[1.0, y[t]] + [dy[t - i] for i in range(1, p + 1)] for t in rows]
        return np.array(X), np.array([dy[t] for t in rows])

    best = None
    for p in range(maxlag + 1):
        X, target = design(p, maxlag)
        beta, *_ = np.linalg.lstsq(X, target, rcond=None)
        ssr = float(np.sum((target - X @ beta) ** 2))
        m = len(target)
        ic = m * math.log(ssr / m) + 2 * (p + 2)
        if best is None or ic < best[0]:
            best = (ic, p)
    p = best[1]
    X, target = design(p, p)
    beta, *_ = np.linalg.lstsq(X, target, rcond=None)
    resid = target - X @ beta
    sigma2 = float(resid @ resid) / (len(target) - X.shape[1])
    cov = sigma2 * np.linalg.inv(X.T @ X)
    return p, beta[1] / math.sqrt(cov[1, 1])


def test_adf_matches_direct_fit(spark):
    rng = np.random.default_rng(11)
    noise = rng.normal(0, 1, 600)
    walk = np.cumsum(rng.normal(0, 1, 500)) + 50.0
    rows = [("noise", START + dt.timedelta(days=i), float(v)) for i, v in enumerate(noise)]
    rows += [("walk", START + dt.timedelta(days=i), float(v)) for i, v in enumerate(walk)]
    rows += [("flat", START + dt.timedelta(days=i), 3.0) for i in range(50)]
    rows += [("tiny", START + dt.timedelta(days=i), float(i % 2)) for i in range(5)]
    df = spark.createDataFrame(rows, "s string, d date, v double")
    out = {r["s"]: r for r in adf_test(df, [], "s", "d", "v").collect()}
    for name, y in (("noise", noise), ("walk", walk)):
        p, t = direct_adf(y)
        assert out[name]["used_lag"] == p
        assert abs(out[name]["statistic"] - t) < 1e-8
        assert abs(out[name]["p_value"] - adf_pvalue(t)) < 1e-12
    assert out["noise"]["stationarity"] == "stationary"
    assert out["walk"]["stationarity"] == "non-stationary"
    assert out["flat"]["statistic"] is None and out["flat"]["stationarity"] is None
    assert out["tiny"]["statistic"] is None


def test_adf_passes_once_over_series_of_any_length(spark):
    rng = np.random.default_rng(5)
    series = {name: rng.normal(0, 1, n).cumsum() for name, n in (("a", 500), ("b", 90), ("c", 7), ("d", 400))}
    rows = [(name, START + dt.timedelta(days=i), float(v)) for name, y in series.items() for i, v in enumerate(y)]
    df = spark.createDataFrame(rows, "s string, d date, v double").repartition(3)
    # Small Arrow batches, so that series begin and end within them and reach over several.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "11")
    try:
        tested = adf_test(df, [], "s", "d", "v")
        out = {r["s"]: r for r in tested.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {name: r["n"] for name, r in out.items()} == {name: len(y) for name, y in series.items()}
    for name in ("a", "b", "d"):
        p, t = direct_adf(series[name])
        assert out[name]["used_lag"] == p and abs(out[name]["statistic"] - t) < 1e-8
    # Rows don't carry a copy of each lagged value, and sums don't move between tasks.
    plan = tested._jdf.queryExecution().executedPlan().toString()
    assert "lag(" not in plan and "FlatMapGroupsInPandas" not in plan


def test_mackinnon_critical_levels():
    for t, p in ((-3.43, 0.0100), (-2.86, 0.0502), (-2.57, 0.0994)):
        assert abs(adf_pvalue(t) - p) < 5e-4
    assert adf_pvalue(3.0) == 1.0 and adf_pvalue(-20.0) == 0.0


def test_mean_of_cancelling_values_is_no_negative_zero():
    found = R.Roll.compute({"x": np.array([-0.1, -0.2, 0.3])}, [R.mean("x", 3, "m")])["m"]
    assert found[2] == 0 and not np.signbit(found[2])
