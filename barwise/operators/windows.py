"""Row-based window operators over ordered series.

Every operator takes ``keys`` (columns that identify a series, ``[]`` for a
single series) and ``time_col``; frames count rows, not days, trail and
include the current row.  A rolling value is NULL unless its frame holds the
full number of non-null inputs, so warm-up rows never carry partial figures.

All columns of one dependency layer are added in a single ``select`` so the
optimiser sees one projection and one window node per frame shape.  Windows
partition by ``keys``: one series is sorted inside one task, which for daily
bars is bounded by the number of trading days in the history.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.operators.rolling import Roll, add_rolling, corr, mean
from barwise.functions.columns import (
    as_list,
    c,
    flag,
    log_ratio,
    order_window,
    require_columns,
    trailing,
)


def add_columns(df: DataFrame, cols: Sequence[Column]) -> DataFrame:
    """Append columns in one projection (no ``withColumn`` chains)."""
    return df.select("*", *cols) if cols else df


def lag_col(name: str, k: int, keys: Sequence[str], time_col: str) -> Column:
    """Value ``k`` rows earlier; ``k = 0`` copies, a negative ``k`` looks ahead."""
    if k == 0:
        return c(name)
    w = order_window(keys, time_col)
    return F.lag(c(name), k).over(w) if k > 0 else F.lead(c(name), -k).over(w)


def add_lags(
    df: DataFrame,
    cols: str | Sequence[str],
    lags: int | Sequence[int],
    keys: Sequence[str] = (),
    time_col: str = "Date",
) -> DataFrame:
    """Add ``{c}_lag_{k}`` for every column and lag; empty lags is a no-op."""
    cols, lags = as_list(cols), as_list(lags)
    if not lags or not cols:
        return df
    require_columns(df, cols)
    return add_columns(
        df,
        [lag_col(n, int(k), keys, time_col).alias(f"{n}_lag_{int(k)}") for n in cols for k in lags],
    )


def log_return_col(name: str, keys: Sequence[str], time_col: str) -> Column:
    """``ln(x / previous x)``; NULL on the first row, for NULL or zero prices and ratios <= 0."""
    return log_ratio(c(name), F.lag(c(name), 1).over(order_window(keys, time_col)))


def add_log_returns(
    df: DataFrame,
    cols: str | Sequence[str],
    keys: Sequence[str] = (),
    time_col: str = "Date",
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``{c}_logreturns`` (or the given names) for each price column."""
    cols = as_list(cols)
    require_columns(df, cols)
    names = list(names) if names is not None else [f"{n}_logreturns" for n in cols]
    return add_columns(df, [log_return_col(n, keys, time_col).alias(o) for n, o in zip(cols, names)])


def add_lagged_diffs(
    df: DataFrame,
    cols: str | Sequence[str],
    lags: int | Sequence[int],
    keys: Sequence[str] = (),
    time_col: str = "Date",
) -> DataFrame:
    """Add ``diff_1_{c}_lag_{k}`` = value ``k`` rows earlier minus value ``k+1`` rows earlier."""
    cols, lags = as_list(cols), as_list(lags)
    require_columns(df, cols)
    w = order_window(keys, time_col)
    out = []
    for n in cols:
        for k in lags:
            k = int(k)
            cur = c(n) if k == 0 else F.lag(c(n), k).over(w)
            out.append((cur - F.lag(c(n), k + 1).over(w)).alias(f"diff_1_{n}_lag_{k}"))
    return add_columns(df, out)


def change_event_col(name: str, keys: Sequence[str], time_col: str) -> Column:
    """0 when the value equals the previous row's, otherwise 1 (NULL on either side gives 1)."""
    prev = F.lag(c(name), 1).over(order_window(keys, time_col))
    return F.when(c(name) - prev == 0, F.lit(0)).otherwise(F.lit(1)).cast("int")


def add_change_events(
    df: DataFrame,
    cols: str | Sequence[str],
    lags: int | Sequence[int] = (),
    keys: Sequence[str] = (),
    time_col: str = "Date",
) -> DataFrame:
    """Add ``{c}_event`` flags of a changed value, then their lags ``{c}_event_lag_{k}``."""
    cols = as_list(cols)
    require_columns(df, cols)
    df = add_columns(df, [change_event_col(n, keys, time_col).alias(f"{n}_event") for n in cols])
    return add_lags(df, [f"{n}_event" for n in cols], lags, keys, time_col)


def rolling_full(agg: Column, of: Column, w: int, keys: Sequence[str], time_col: str) -> Column:
    """Rolling aggregate over a ``w``-row frame, NULL unless all ``w`` inputs are non-null.

    The frame forms below re-aggregate each row's frame (cost rows times
    window); jobs use :func:`barwise.operators.rolling.add_rolling`, and these
    direct definitions are its brute-force check in the tests.
    """
    frame = trailing(keys, time_col, w)
    return F.when(F.count(of).over(frame) == w, agg.over(frame))


def rolling_mean(name: str, w: int, keys: Sequence[str], time_col: str) -> Column:
    return rolling_full(F.avg(c(name)), c(name), w, keys, time_col)


def rolling_sum(name: str, w: int, keys: Sequence[str], time_col: str) -> Column:
    return rolling_full(F.sum(c(name)), c(name), w, keys, time_col)


def rolling_std(name: str, w: int, keys: Sequence[str], time_col: str) -> Column:
    """Rolling sample standard deviation (not annualised)."""
    return rolling_full(F.stddev_samp(c(name)), c(name), w, keys, time_col)


def rolling_corr(x: str, y: str, w: int, keys: Sequence[str], time_col: str) -> Column:
    """Pearson correlation over ``w`` rows.

    NULL unless all ``w`` rows hold both values, and NULL when either side is
    constant in the frame (zero deviation), instead of the divide-by-zero
    error of ``corr`` under ANSI mode.
    """
    frame = trailing(keys, time_col, w)
    pairs = F.count(F.when(c(x).isNotNull() & c(y).isNotNull(), F.lit(1))).over(frame)
    value = F.try_divide(
        F.covar_samp(c(x), c(y)).over(frame),
        F.stddev_samp(c(x)).over(frame) * F.stddev_samp(c(y)).over(frame),
    )
    return F.when(pairs == w, value)


def average_specs(cols: Sequence[str], windows: Sequence[int]) -> list[Roll]:
    """Rolling means ``{c}_ma_{w}``, in list order."""
    return [mean(n, w, f"{n}_ma_{w}") for n in cols for w in windows]


def add_moving_averages(
    df: DataFrame,
    cols: str | Sequence[str],
    windows: int | Sequence[int],
    keys: Sequence[str] = (),
    time_col: str = "Date",
) -> DataFrame:
    """Add ``{c}_ma_{w}``, ``{c}_above_ma_{w}`` and ``{c}_spread_ma_{lo}_{hi}``.

    The flag is 1 when the value is strictly above its average and 0 otherwise,
    including while the average warms up; the spread needs two or more windows.
    """
    cols, windows = as_list(cols), [int(w) for w in as_list(windows)]
    require_columns(df, cols)
    if not windows:
        raise ValueError("windows must not be empty")
    df = add_rolling(df, average_specs(cols, windows), keys, time_col)
    layer = [flag(c(n) > c(f"{n}_ma_{w}")).alias(f"{n}_above_ma_{w}") for n in cols for w in windows]
    if len(windows) >= 2:
        lo, hi = min(windows), max(windows)
        layer += [(c(f"{n}_ma_{lo}") - c(f"{n}_ma_{hi}")).alias(f"{n}_spread_ma_{lo}_{hi}") for n in cols]
    return add_columns(df, layer)


def correlation_specs(target: str, features: Sequence[str], windows: Sequence[int]) -> list[Roll]:
    """Target-to-feature correlations, then each unordered feature pair, in list order."""
    out = [corr(target, f, w, f"corr_{target}_{f}_{w}") for f in features for w in windows]
    out += [corr(a, b, w, f"corr_{a}_{b}_{w}") for a, b in combinations(features, 2) for w in windows]
    return out


def add_dynamic_corr(
    df: DataFrame,
    target: str | Sequence[str],
    features: str | Sequence[str],
    windows: int | Sequence[int],
    keys: Sequence[str] = (),
    time_col: str = "Date",
) -> DataFrame:
    """Add every rolling correlation of the target and among the features.

    A list target uses its first element only.
    """
    targets, features = as_list(target), as_list(features)
    if not targets or not features:
        raise ValueError("target and features must not be empty")
    target = targets[0]
    require_columns(df, [target, *features])
    windows = [int(w) for w in as_list(windows)]
    return add_rolling(df, correlation_specs(target, features, windows), keys, time_col)


def rolling_quartiles(
    name: str,
    keys: Sequence[str],
    time_col: str,
    window: int = 252,
    min_count: int = 201,
) -> Column:
    """Exact, linearly interpolated 0.25 and 0.75 quantiles of the last ``window`` rows.

    Returns an array ``[q25, q75]`` from one ``percentile`` evaluation, or NULL
    while fewer than ``min_count`` non-null values are in the frame.
    """
    frame = trailing(keys, time_col, window)
    return F.when(
        F.count(c(name)).over(frame) >= min_count,
        F.percentile(c(name), F.array(F.lit(0.25), F.lit(0.75))).over(frame),
    )
