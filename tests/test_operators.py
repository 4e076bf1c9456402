"""Operator semantics on small series built in the test."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from barwise.operators.align import asof_join, month_end_resample
from barwise.operators.ewm import Ewm, add_ewm
from barwise.operators.stats import bad_price_counts, check_prices
from barwise.operators.windows import (
    add_change_events,
    add_lagged_diffs,
    add_lags,
    add_log_returns,
    add_moving_averages,
    add_dynamic_corr,
    rolling_quartiles,
)
from barwise.plans.features import add_market_regimes, build_all_features

START = dt.date(2024, 1, 1)


def series(spark, values, name="x", extra=None):
    """One daily series starting 2024-01-01; integer extra columns become bigint."""
    extra = extra or {}
    fields = ["Date date", f"`{name}` double"]
    for k, col in extra.items():
        kind = "bigint" if all(isinstance(v, int) for v in col) else "double"
        fields.append(f"`{k}` {kind}")
    rows = []
    for i, v in enumerate(values):
        rows.append((START + dt.timedelta(days=i), None if v is None else float(v), *[col[i] for col in extra.values()]))
    return spark.createDataFrame(rows, ", ".join(fields))


def column(df, name, order="Date"):
    return [r[0] for r in df.orderBy(order).select(f"`{name}`").collect()]


def close(a, b, tol=1e-6):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        if x is None or y is None:
            assert x is None and y is None, (a, b)
        else:
            assert abs(x - y) < tol, (a, b)


def test_log_return(spark):
    df = add_log_returns(series(spark, [100, 110, 99]), "x")
    close(column(df, "x_logreturns"), [None, 0.095310, -0.105361])


def test_sign_change_gives_nulls_without_error(spark):
    df = add_log_returns(series(spark, [10, -5, 10]), "x")
    assert column(df, "x_logreturns") == [None, None, None]


def test_zero_or_null_price_fails_the_guard(spark):
    with pytest.raises(ValueError):
        check_prices(series(spark, [1, 0, 2]), ["x"])
    with pytest.raises(ValueError):
        check_prices(series(spark, [1, None, 2]), ["x"])
    counts = {r["series"]: r["bad"] for r in bad_price_counts(series(spark, [1, 0, -2]), ["x"]).collect()}
    assert counts == {"x": 1}


def test_moving_average_warm_up_and_flag(spark):
    df = add_moving_averages(series(spark, [1, 2, 3, 4]), "x", [3])
    close(column(df, "x_ma_3"), [None, None, 2.0, 3.0])
    assert column(df, "x_above_ma_3") == [0, 0, 1, 1]


def test_moving_average_needs_all_values(spark):
    df = add_moving_averages(series(spark, [1, None, 3, 4, 5]), "x", [2, 3])
    close(column(df, "x_ma_2"), [None, None, None, 3.5, 4.5])
    close(column(df, "x_spread_ma_2_3"), [None, None, None, None, 0.5])


def test_ewm_mean_and_std(spark):
    df = add_ewm(series(spark, [1, 2, 3]), [Ewm("x", 5, "mean", "m"), Ewm("x", 5, "std", "s")], [], "Date")
    close(column(df, "m"), [1.0, 1.6, 2.263158])
    close(column(df, "s"), [None, 0.707107, 0.986754])


def test_ewm_over_a_null(spark):
    df = add_ewm(series(spark, [1, None, 3]), [Ewm("x", 5, "mean", "m")], [], "Date")
    close(column(df, "m"), [1.0, 1.0, 2.384615])


def test_ewm_long_series_matches_recursion(spark):
    rng = np.random.default_rng(7)
    values = list(rng.normal(0, 0.02, 2500))
    for i in (0, 17, 18, 900):
        values[i] = None
    for i in range(1200, 1330):
        values[i] = None
    df = add_ewm(
        series(spark, values),
        [Ewm("x", 5, "std", "s5", 5, math.sqrt(252)), Ewm("x", 63, "std", "s63", 63, math.sqrt(252)), Ewm("x", 21, "mean", "m21")],
        [],
        "Date",
    )
    got = df.orderBy("Date").toPandas()
    ref = pd.Series([np.nan if v is None else v for v in values])
    for name, want in (
        ("s5", ref.ewm(span=5, min_periods=5).std() * math.sqrt(252)),
        ("s63", ref.ewm(span=63, min_periods=63).std() * math.sqrt(252)),
        ("m21", ref.ewm(span=21).mean()),
    ):
        g = got[name].to_numpy(dtype=float)
        w = want.to_numpy()
        assert np.all(np.isfinite(g) == np.isfinite(w)), name
        assert np.nanmax(np.abs(g - w)) < 1e-9, name


def test_constant_window_correlation_is_null(spark):
    df = series(spark, [1, 1, 1], "a", {"b": [2.0, 3.0, 5.0]})
    out = add_dynamic_corr(df, "a", ["b"], [3])
    assert column(out, "corr_a_b_3") == [None, None, None]


def test_correlation_of_a_linear_pair(spark):
    df = series(spark, [1, 2, 3, 5], "a", {"b": [2.0, 4.0, 6.0, 10.0]})
    out = add_dynamic_corr(df, "a", ["b"], [3])
    close(column(out, "corr_a_b_3"), [None, None, 1.0, 1.0])


def test_quartile_gate(spark):
    values = [float(i % 17) for i in range(202)]
    df = series(spark, values)
    q = df.select("Date", rolling_quartiles("x", [], "Date").alias("q")).orderBy("Date").collect()
    assert q[199]["q"] is None
    assert q[200]["q"] is not None
    window = np.array(values[:201])
    assert abs(q[200]["q"][0] - np.quantile(window, 0.25)) < 1e-12
    assert abs(q[200]["q"][1] - np.quantile(window, 0.75)) < 1e-12


def test_vix_levels_spike_and_calm_down(spark):
    df = add_market_regimes(series(spark, [14.9, 15, 25, 25.1], "vix"), "vix", "none", [], "Date")
    assert column(df, "vix_regime_low") == [1, 0, 0, 0]
    assert column(df, "vix_regime_high") == [0, 0, 0, 1]
    spikes = add_market_regimes(series(spark, [10, None, 13, 0, 5], "vix"), "vix", "none", [], "Date")
    # Filled values 10, 10, 13, 0, 5: +30% counts, a rise from zero counts.
    assert column(spikes, "vix_spike") == [0, 0, 1, 0, 1]
    calm = add_market_regimes(series(spark, [30, 24, None, 10], "vix"), "vix", "none", [], "Date")
    assert column(calm, "vix_calm_down") == [0, 1, 0, 0]


def test_rate_event(spark):
    df = add_change_events(series(spark, [10, 10, 10.5], "selic"), "selic", [1])
    assert column(df, "selic_event") == [1, 0, 1]
    assert column(df, "selic_event_lag_1") == [None, 1, 0]


def test_lags_and_diffs(spark):
    df = add_lags(series(spark, [1, 2, 4, 7]), "x", [0, 1, -1])
    assert column(df, "x_lag_0") == [1, 2, 4, 7]
    assert column(df, "x_lag_1") == [None, 1, 2, 4]
    assert column(df, "x_lag_-1") == [2, 4, 7, None]
    diffs = add_lagged_diffs(series(spark, [1, 2, 4, 7]), "x", [1])
    assert column(diffs, "diff_1_x_lag_1") == [None, None, 1, 2]


def test_month_end_gap_and_asof(spark):
    obs = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), 1.0), (1, dt.date(2024, 2, 1), 2.0), (1, dt.date(2024, 4, 1), 4.0)],
        "code int, ref_date date, value double",
    )
    monthly = month_end_resample(obs).orderBy("month_end").collect()
    assert [(r["month_end"], r["value"]) for r in monthly] == [
        (dt.date(2024, 1, 31), 1.0),
        (dt.date(2024, 2, 29), 2.0),
        (dt.date(2024, 3, 31), None),
        (dt.date(2024, 4, 30), 4.0),
    ]
    reads = [dt.date(2024, 1, 15), dt.date(2024, 1, 31), dt.date(2024, 2, 15), dt.date(2024, 3, 15),
             dt.date(2024, 4, 15), dt.date(2024, 4, 30), dt.date(2024, 6, 3)]
    dates = spark.createDataFrame([(d,) for d in reads], "date date")
    labelled = month_end_resample(obs).select("month_end", "value")
    out = asof_join(dates, labelled, "date", "month_end", ["value"]).orderBy("date")
    assert [r["value"] for r in out.collect()] == [None, 1.0, 1.0, 2.0, None, 4.0, 4.0]


def test_asof_grid_keeps_null_observation(spark):
    dates = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (1, 2, 3, 5)], "date date")
    obs = spark.createDataFrame(
        [(7, dt.date(2024, 1, 2), 1.0), (7, dt.date(2024, 1, 3), None)], "code int, obs_date date, value double"
    )
    series_df = spark.createDataFrame([(7,), (8,)], "code int")
    grid = asof_join(dates, obs, "date", "obs_date", ["value"], by=["code"], series=series_df)
    got = sorted((r["date"].day, r["code"], r["value"]) for r in grid.collect())
    assert got == [(1, 7, None), (1, 8, None), (2, 7, 1.0), (2, 8, None), (3, 7, None), (3, 8, None),
                   (5, 7, None), (5, 8, None)]


def test_filter_order_keeps_return_across_removed_row(spark):
    rows = 300
    # Pad with a long clean history so the final null filter keeps the last rows.
    pdf = pd.DataFrame({
        "Date": [START + dt.timedelta(days=i) for i in range(rows)],
        "p": [100.0 * (1.001 ** i) for i in range(rows)],
        "Volume": [5] * rows,
    })
    pdf.loc[rows - 2, "Volume"] = 0
    df = spark.createDataFrame(pdf, "Date date, p double, Volume bigint")
    out = build_all_features(df, "p", None, volume_col="Volume", windows=[5], lags=[1]).orderBy("Date").collect()
    last = out[-1]
    assert abs(last["log_return"] - math.log(pdf["p"].iloc[-1] / pdf["p"].iloc[-2])) < 1e-12
    assert out[-2]["Date"] == pdf["Date"].iloc[-3]


def test_volume_listed_as_price_is_rejected(spark):
    df = series(spark, [1, 2, 3], "p", {"Volume": [1, 2, 3]})
    with pytest.raises(ValueError):
        build_all_features(df, "p", ["Volume"], volume_col="Volume")


def test_awkward_names(spark):
    pdf = pd.DataFrame({
        "Date": [START + dt.timedelta(days=i) for i in range(40)],
        "A.SA": [10.0 + i for i in range(40)],
        "^IDX": [20.0 + (i % 7) for i in range(40)],
        "CL=F": [30.0 + (i % 5) for i in range(40)],
        "Adj Close": [40.0 + (i % 3) for i in range(40)],
    })
    df = spark.createDataFrame(pdf)
    out = build_all_features(df, "A.SA", ["^IDX", "CL=F", "Adj Close"], windows=[3, 5], lags=[1])
    assert "corr_log_return_^IDX_logreturns_3" in out.columns
    assert "CL=F_logreturns_lag_1" in out.columns
    assert out.count() > 0
