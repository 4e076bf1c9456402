"""Feature blocks and the full feature matrix of an aligned dataset.

Each block is a ``DataFrame -> DataFrame`` function that appends named
columns; the names are the interface later blocks and models rely on.  Every
block takes ``keys`` so one job computes the features of many instruments at
once (``keys=[]`` is a single series), and ``time_col`` for the row order.

The whole matrix is one lazy plan partitioned by ``keys`` once.  What looks
back a fixed number of rows comes from Spark's windows while rows are narrow;
all weighted, rolling and quantile statistics are computed in one pass (see
:mod:`barwise.operators.statistics`); the rest is built-in expressions.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.calendar import calendar_columns
from barwise.functions.columns import (
    as_list,
    c,
    drop_incomplete,
    flag,
    log_ratio,
    order_window,
    quote,
    require_columns,
    running,
    spread_by,
)
from barwise.operators.ewm import Ewm, add_ewm
from barwise.operators.stats import bad_price_counts, check_prices
from barwise.operators.windows import (
    add_change_events,
    add_columns,
    add_dynamic_corr,
    add_lagged_diffs,
    add_lags,
    add_log_returns,
    add_moving_averages,
    average_specs,
    correlation_specs,
)
from barwise.operators import rolling as R
from barwise.operators.quantiles import Quantile, add_rolling_quantiles
from barwise.operators.rolling import add_rolling
from barwise.operators.statistics import Statistic, add_statistics, columns_last

log = logging.getLogger(__name__)

DEFAULT_WINDOWS = (5, 22, 63)
DEFAULT_LAGS = (1, 5, 22)
# Fixed windows of the volume block: EWM spans / deviation windows, and momentum windows.
VOLUME_WINDOWS = (5, 21)
MOMENTUM_WINDOWS = (3, 5)
ANNUALISE = math.sqrt(252.0)
# Rolling one-year window of the volatility quartiles and the values it needs.
QUARTILE_WINDOW = 252
QUARTILE_MIN_COUNT = 201
# VIX stress thresholds: calm and stressed levels, one-day rise, one-day log fall.
VIX_LOW, VIX_HIGH, VIX_SPIKE, VIX_CALM = 15.0, 25.0, 0.2, -0.15


def add_temporal_features(df: DataFrame, time_col: str = "Date") -> DataFrame:
    """Month, weekday (Monday = 0), quarter, calendar month end and cyclical month."""
    return add_columns(df, calendar_columns(c(time_col)))


def add_volume_change(df: DataFrame, log_volume_col: str, keys: Sequence[str] = (), time_col: str = "Date") -> DataFrame:
    """Change of log volume from the previous row, as the last column."""
    v, d = log_volume_col, f"{log_volume_col}_diff_1"
    if d in df.columns:
        return columns_last(df, [d])
    return add_columns(df, [(c(v) - F.lag(c(v), 1).over(order_window(keys, time_col))).alias(d)])


def volume_statistics(
    v: str, windows: Sequence[int] = VOLUME_WINDOWS, momentum_windows: Sequence[int] = MOMENTUM_WINDOWS
) -> list[Statistic]:
    """Weighted means of log volume ``v``, then sums and deviations of its change."""
    d = f"{v}_diff_1"
    return [
        *[Ewm(v, w, "mean", f"{v}_ewm_{w}") for w in windows],
        *[R.total(d, w, f"{v}_momentum_{w}") for w in momentum_windows],
        *[R.std(d, w, f"{v}_volatility_{w}") for w in windows],
    ]


def add_volume_features(
    df: DataFrame,
    log_volume_col: str,
    keys: Sequence[str] = (),
    time_col: str = "Date",
    windows: Sequence[int] = VOLUME_WINDOWS,
    momentum_windows: Sequence[int] = MOMENTUM_WINDOWS,
) -> DataFrame:
    """Change, EWM means, buzz, momentum, rolling volatility and the spike flag of log volume."""
    v = log_volume_col
    require_columns(df, [v])
    df = add_volume_change(df, v, keys, time_col)
    specs = volume_statistics(v, windows, momentum_windows)
    df = add_statistics(df, specs, keys, time_col)
    means, rolls = specs[: len(windows)], specs[len(windows) :]
    df = add_ewm(df, means, keys, time_col)
    df = add_columns(df, [(c(v) - c(f"{v}_ewm_{w}")).alias(f"{v}_buzz_{w}") for w in windows])
    df = add_rolling(df, rolls, keys, time_col)
    return add_columns(df, [flag(c(f"{v}_buzz_{max(windows)}") > F.log(F.lit(2.0))).alias("volume_spike")])


def vol_statistics(target: str, features: Sequence[str], windows: Sequence[int]) -> tuple[list[Ewm], list[R.Roll], list[Quantile]]:
    """Volatilities, their correlations with the target's, and their one-year quartiles (``__q25_0``, ``__q75_0``, ...)."""
    assets, hi = [target, *features], max(windows)
    return (
        [Ewm(a, w, "std", f"{a}_vol_{w}", w, ANNUALISE) for a in assets for w in windows],
        [R.corr(f"{target}_vol_{hi}", f"{f}_vol_{hi}", hi, f"vol_corr_{target}_{f}_{hi}") for f in features],
        [
            Quantile(f"{a}_vol_{hi}", q / 100, f"__q{q}_{i}", QUARTILE_WINDOW, QUARTILE_MIN_COUNT)
            for i, a in enumerate(assets)
            for q in (25, 75)
        ],
    )


def add_vol_features(
    df: DataFrame,
    target: str | Sequence[str],
    features: str | Sequence[str],
    windows: int | Sequence[int] = DEFAULT_WINDOWS,
    keys: Sequence[str] = (),
    time_col: str = "Date",
    allow_no_features: bool = False,
    clustered: bool = False,
) -> DataFrame:
    """Volatility block: EWM volatilities, short/long ratios, spreads, correlations, regimes.

    ``{s}_vol_{w}`` is the bias-corrected EWM deviation of span ``w`` times
    ``sqrt(252)``, null until ``w`` values were seen.  Regime flags compare
    ``{s}_vol_{hi}`` with its rolling one-year quartiles and read 0 while those
    are null.  A list target uses its first element.
    """
    targets = as_list(target)
    feats = as_list(features)
    if not targets or targets[0] == "":
        raise ValueError("target must not be empty")
    if not feats and not allow_no_features:
        raise ValueError("features must not be empty")
    t = targets[0]
    windows = [int(w) for w in as_list(windows)]
    assets = [t, *feats]
    require_columns(df, assets)
    vols, corrs, quartiles = vol_statistics(t, feats, windows)
    df = add_statistics(df, [*vols, *corrs, *quartiles], keys, time_col)
    df = add_ewm(df, vols, keys, time_col)
    layer = []
    if len(windows) >= 2:
        lo, hi = min(windows), max(windows)
        layer += [
            F.try_divide(c(f"{a}_vol_{lo}"), c(f"{a}_vol_{hi}")).alias(f"{a}_vol_ratio_{lo}_{hi}")
            for a in assets
        ]
    layer += [
        (c(f"{t}_vol_{w}") - c(f"{f}_vol_{w}")).alias(f"vol_spread_{t}_{f}_{w}") for f in feats for w in windows
    ]
    hi = max(windows)
    df = add_columns(df, layer)
    df = add_rolling(df, corrs, keys, time_col)
    outputs = {s.name: (s.source, s.q) for s in quartiles}
    df = add_rolling_quantiles(df, outputs, keys, time_col, QUARTILE_WINDOW, QUARTILE_MIN_COUNT, clustered=True)
    regimes = []
    for i, a in enumerate(assets):
        vol = c(f"{a}_vol_{hi}")
        regimes.append(flag(vol > F.col(f"__q75_{i}")).alias(f"{a}_high_vol_regime"))
        regimes.append(flag(vol < F.col(f"__q25_{i}")).alias(f"{a}_low_vol_regime"))
    return add_columns(df, regimes).drop(*outputs)


def add_market_regimes(
    df: DataFrame,
    vix_col: str = "^VIX",
    vix_logret_col: str = "VIX_logreturns",
    keys: Sequence[str] = (),
    time_col: str = "Date",
) -> DataFrame:
    """Four stress flags of a volatility index: low and high level, spike, calm-down.

    The spike compares each value with the previous one after filling nulls
    forward (a rise from 0 counts); the calm-down uses the log return column
    when present, otherwise the log return of ``vix_col`` itself.
    """
    require_columns(df, [vix_col])
    w = order_window(keys, time_col)
    vix = c(vix_col)
    if vix_logret_col in df.columns:
        logret = c(vix_logret_col)
    else:
        logret = log_ratio(vix, F.lag(vix, 1).over(w))
    filled = F.last(vix, True).over(running(keys, time_col))
    df = add_columns(df, [filled.alias("__vix_filled")])
    cur, prev = F.col("__vix_filled"), F.lag(F.col("__vix_filled"), 1).over(w)
    rise = F.try_divide(cur, prev) - 1 > VIX_SPIKE
    from_zero = (prev == 0) & (cur > 0)
    out = add_columns(
        df,
        [
            flag(vix < VIX_LOW).alias("vix_regime_low"),
            flag(vix > VIX_HIGH).alias("vix_regime_high"),
            flag(rise | from_zero).alias("vix_spike"),
            flag(logret < VIX_CALM).alias("vix_calm_down"),
        ],
    )
    return out.drop("__vix_filled")


def add_diffs(
    df: DataFrame,
    variables: str | Sequence[str],
    lags: int | Sequence[int],
    keys: Sequence[str] = (),
    time_col: str = "Date",
) -> DataFrame:
    """Lagged first differences ``diff_1_{v}_lag_{k}`` of each variable."""
    variables = as_list(variables)
    if not variables:
        raise ValueError("variables must not be empty")
    return add_lagged_diffs(df, variables, lags, keys, time_col)


def null_bad_prices(df: DataFrame, prices: Sequence[str]) -> DataFrame:
    """Report bad price values (null, NaN, zero) per column and turn them into NULL."""
    for row in bad_price_counts(df, prices).collect():
        if not row["passes"]:
            log.warning("price column %r holds %d null or zero values; treated as missing", row["series"], row["bad"])
    return df.select(
        *[
            F.when(~(F.isnan(c(n)) | (c(n) == 0)), c(n)).alias(n) if n in set(prices) else c(n)
            for n in df.columns
        ]
    )


def drop_bad_prices(df: DataFrame, prices: Sequence[str]) -> DataFrame:
    """Report bad price values per column and leave out rows with a price that is not above 0.

    Returns then reach over the gap, so a bad price costs its own row and not
    every row whose windows would hold it.
    """
    for row in bad_price_counts(df, prices).collect():
        if not row["passes"]:
            log.warning("price column %r holds %d null or zero values; these rows are left out", row["series"], row["bad"])
    return df.where(" and ".join(f"{quote(n)} > 0 and not isnan({quote(n)})" for n in prices))


def build_all_features(
    df: DataFrame,
    target_price_col: str,
    exog_price_cols: str | Sequence[str] | None = None,
    volume_col: str | None = None,
    vix_col: str = "^VIX",
    econ_ind: str | Sequence[str] | dict | None = None,
    windows: Sequence[int] | None = None,
    lags: Sequence[int] | None = None,
    keys: Sequence[str] = (),
    time_col: str = "Date",
    event_cols: Sequence[str] = ("selic",),
    on_bad_prices: str = "raise",
    drop_warmup: bool = True,
) -> DataFrame:
    """Full feature matrix of an aligned dataset, warm-up rows removed.

    Order of work: log returns (before the volume filter, so a return may span
    a removed row), volume filter and log volume, lags of the other returns and
    of log volume (the target's return gets none), calendar, volume block,
    volatility block, correlations, moving averages of returns, VIX flags (only
    when a column named exactly ``vix_col`` exists), lagged differences of the
    indicators, change events of ``event_cols`` among them, and finally every
    row with a null anywhere is dropped.  ``time_col`` comes first.

    A price column with a null, NaN or zero value stops the build with
    ``ValueError`` (``on_bad_prices="raise"``).  With ``"null"`` such values are
    logged and treated as missing, so the returns next to them are null and
    the final filter removes the rows they affect; with ``"drop"`` rows with a
    price that is not above 0 are left out before anything is computed;
    ``"ignore"`` skips the check.
    ``drop_warmup=False`` keeps the incomplete rows, for reporting what the
    final filter would remove.
    """
    exog = as_list(exog_price_cols)
    econ = as_list(econ_ind)
    windows = [int(w) for w in (windows or DEFAULT_WINDOWS)]
    lags = [int(k) for k in (lags or DEFAULT_LAGS)]
    if volume_col and volume_col in exog:
        raise ValueError(f"volume column {volume_col!r} is not a price and gets no return")
    prices = [target_price_col, *exog]
    require_columns(df, [time_col, *keys, *prices, *econ])
    if on_bad_prices == "raise":
        check_prices(df, prices)
    elif on_bad_prices == "null":
        df = null_bad_prices(df, prices)
    elif on_bad_prices == "drop":
        df = drop_bad_prices(df, prices)
    elif on_bad_prices != "ignore":
        raise ValueError(f"unknown on_bad_prices {on_bad_prices!r}")

    ret_names = ["log_return", *[f"{p}_logreturns" for p in exog]]
    # One hash partitioning by the series keys serves every window below.
    df = spread_by(df, list(keys))
    df = add_log_returns(df, prices, keys, time_col, names=ret_names)
    exog_rets = ret_names[1:]

    has_volume = volume_col is not None and volume_col in df.columns
    if has_volume:
        df = df.where(c(volume_col) > 0)
        df = df.select(
            *[c(n) for n in df.columns if n != volume_col], F.log(c(volume_col)).alias("log_volume")
        )
    lag_cols = exog_rets + (["log_volume"] if has_volume else [])
    df = add_lags(df, lag_cols, lags, keys, time_col)
    # What needs Spark's windows comes first, while rows are narrow and in
    # order; these blocks take their usual place at the end afterwards.
    before_last = set(df.columns)
    if vix_col in df.columns:
        df = add_market_regimes(df, vix_col, keys=keys, time_col=time_col)
    else:
        log.warning("no column named %r; VIX regime flags skipped", vix_col)
    if econ:
        df = add_diffs(df, econ, lags, keys, time_col)
        events = [e for e in econ if e in set(event_cols)]
        if events:
            df = add_change_events(df, events, lags, keys, time_col)
    last = [n for n in df.columns if n not in before_last]

    # One pass computes the statistics of all blocks, which then find them.
    specs = [s for kind in vol_statistics("log_return", exog_rets, windows) for s in kind]
    if has_volume:
        df = add_volume_change(df, "log_volume", keys, time_col)
        specs += volume_statistics("log_volume")
    specs += [*correlation_specs("log_return", exog_rets, windows), *average_specs(ret_names, windows)]
    df = add_statistics(df, specs, keys, time_col)
    df = add_temporal_features(df, time_col)
    if has_volume:
        df = add_volume_features(df, "log_volume", keys, time_col)
    df = add_vol_features(
        df, "log_return", exog_rets, windows, keys, time_col, allow_no_features=True, clustered=True
    )
    if exog_rets:
        df = add_dynamic_corr(df, "log_return", exog_rets, windows, keys, time_col)
    df = add_moving_averages(df, ret_names, windows, keys, time_col)
    df = columns_last(df, last)
    if drop_warmup:
        df = drop_incomplete(df)
    first = [*keys, time_col]
    return df.select(*[c(n) for n in first], *[c(n) for n in df.columns if n not in first])
