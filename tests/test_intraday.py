"""Intraday features: the same for any division, and equal to the operators for daily series.  Prices are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barwise.operators.long_series import number_rows
from barwise.plans.bar_jobs import ewm_volatility, log_returns, vol_quartile_regimes, volume_features
from barwise.plans.intraday import BLOCK, clean_intraday_bars, intraday_features
from barwise.operators.windows import add_moving_averages

START = dt.datetime(2024, 3, 1, 10)


@pytest.fixture(scope="module")
def bars(spark):
    """9,000 seconds with gaps, of a price that often stands still."""
    draw = np.random.default_rng(5)
    seconds = np.cumsum(draw.choice([1, 1, 1, 2, 900], 9000, p=[0.4, 0.3, 0.2, 0.09, 0.01]))
    close = 100 + np.cumsum(draw.choice([-0.01, 0, 0, 0.01], 9000))
    rows = [("A", START + dt.timedelta(seconds=int(s)), float(round(p, 2)), int(v)) for s, p, v in zip(seconds, close, draw.integers(1, 900, 9000), strict=True)]
    rows += [("B", START, 5.0, 7), ("C", START, 5.0, 7), ("C", START + dt.timedelta(days=1), 6.0, 7)]
    return spark.createDataFrame(rows, "ticker string, bar_time timestamp_ntz, close double, volume bigint").repartition(6).checkpoint()


def ordered(df) -> pd.DataFrame:
    return df.toPandas().sort_values(["ticker", "bar_time"], ignore_index=True)


def test_rows_are_numbered_in_time_order(bars):
    for span in ("1 hour", "10 minutes"):
        found = number_rows(bars, ["ticker"], "bar_time", span).toPandas().sort_values(["ticker", "bar_time"])
        assert found["row"].tolist() == [*range(9000), 0, 0, 1]


def test_division_does_not_matter(bars):
    whole = ordered(intraday_features(bars, 100))
    for blocks in (3, 4):
        pd.testing.assert_frame_equal(whole, ordered(intraday_features(bars, blocks)), check_exact=True)
    assert len(whole) == 9003 and len(whole) > 2 * 3 * BLOCK


def test_equal_to_the_operators_for_daily_series(spark, bars):
    found = ordered(intraday_features(bars, 3))
    daily = bars.withColumn("adj_close", F.col("close"))
    returns = log_returns(daily, time_col="bar_time")
    parts = [
        add_moving_averages(returns, ["log_return"], [5, 22, 63], ["ticker"], "bar_time"),
        ewm_volatility(returns, time_col="bar_time"),
        vol_quartile_regimes(returns, time_col="bar_time").withColumnsRenamed({f"{k}_vol_regime": f"log_return_{k}_vol_regime" for k in ("high", "low")}),
        volume_features(daily, time_col="bar_time"),
    ]
    compared = set()
    for part in map(ordered, parts):
        for name in set(part.columns) & set(found.columns) - {"ticker", "bar_time"}:
            compared.add(name)
            if "above_ma" in name:  # a return and its mean can be equal but for rounding
                close = (found["log_return"] - found[name.replace("above_", "")]).abs() < 1e-12
                assert (found[name] == part[name])[~close].all() and not found.loc[close, name].any()
            elif "regime" in name:
                assert (found[name] == part[name]).mean() > 0.999
            else:
                np.testing.assert_allclose(found[name].astype(float), part[name].astype(float), atol=1e-7, err_msg=name)
    assert set(found.columns) - compared == {"ticker", "bar_time", "close", "log_return_vol_ratio_5_63"}
    ratio = found["log_return_vol_5"] / found["log_return_vol_63"]
    np.testing.assert_allclose(found["log_return_vol_ratio_5_63"], ratio)


def test_corrections_replace_bars(spark):
    rows = [(1, "a ", START, 5.0, 1.0), (1, "a ", START, 5.0, 1.0), (3, "A", START, 6.0, 2.0)]
    rows += [(i, "A", START + dt.timedelta(seconds=i), price, volume) for i, price, volume in ((4, None, 1.0), (5, math.nan, 1.0), (6, 1.0, None), (7, 1.0, 0.0), (8, -1.0, 1.0))]
    rows += [(9, "A", START + dt.timedelta(seconds=9), 1.0, 1.0), (10, "A", START + dt.timedelta(seconds=9), None, 1.0)]
    df = spark.createDataFrame(rows, "bar_id bigint, ticker string, bar_time timestamp_ntz, close double, volume double")
    assert [tuple(r) for r in clean_intraday_bars(df).collect()] == [("A", START, 6.0, 2.0)]
    assert intraday_features(clean_intraday_bars(df.where("false"))).count() == 0
