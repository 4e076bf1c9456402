"""Features of one-second bars: one instrument's series, spread over many tasks.

Every value depends on its row's position in the series and a fixed number of
rows before it, never on where a part of the work begins, so results are the
same however the series is divided.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.functions.columns import normalize_ticker
from barwise.operators.long_series import ROW, by_part, number_rows
from barwise.plans import scenarios as S
from barwise.plans.features import ANNUALISE, MOMENTUM_WINDOWS, QUARTILE_MIN_COUNT, QUARTILE_WINDOW, VOLUME_WINDOWS
from barwise.plans.inputs import raw, saved_table

#: Weighted sums start anew every so many rows and add what the block before left.  A weight of span 63 falls below 1e-16 in 1,161 rows.
BLOCK = 1280
#: Rows that a task works on, in whole blocks.
PART_BLOCKS = 100

DOUBLES = (
    ["close", "log_return"]
    + [f"log_return_vol_{w}" for w in S.WINDOWS]
    + ["log_return_vol_ratio_5_63"]
    + [f"log_return_ma_{w}" for w in S.WINDOWS]
    + ["log_return_spread_ma_5_63", "log_volume", "log_volume_diff_1"]
    + [f"log_volume_{kind}_{w}" for kind, windows in (("ewm", VOLUME_WINDOWS), ("buzz", VOLUME_WINDOWS), ("momentum", MOMENTUM_WINDOWS), ("volatility", VOLUME_WINDOWS)) for w in windows]
)
COLUMNS = [
    "ticker", "bar_time", *DOUBLES[:6], "log_return_high_vol_regime", "log_return_low_vol_regime", *DOUBLES[6:9],
    *[f"log_return_above_ma_{w}" for w in S.WINDOWS], *DOUBLES[9:], "volume_spike",
]


def clean_intraday_bars(bars: DataFrame) -> DataFrame:
    """One bar per ticker and time, the latest delivery, if it has a price and a volume above 0.

    A correction without a usable price or volume removes the bar.  NaN counts
    as no price.
    """
    latest = bars.groupBy(normalize_ticker(F.col("ticker")).alias("ticker"), "bar_time").agg(F.max_by(F.struct("close", "volume"), "bar_id").alias("bar"))
    usable = (F.col("bar.close") > 0) & ~F.isnan("bar.close") & (F.col("bar.volume") > 0)
    return latest.where(usable).select("ticker", "bar_time", F.col("bar.close").alias("close"), F.col("bar.volume").alias("volume"))


def earlier(values: np.ndarray, rows: int) -> np.ndarray:
    """Each row's value ``rows`` rows before it, NaN where there is none."""
    out = np.full(len(values), np.nan)
    out[rows:] = values[: max(0, len(values) - rows)]
    return out


def weighted_sums(terms: np.ndarray, decay: float, first_row: int) -> np.ndarray:
    """Running sums in which a term loses ``1 - decay`` of its weight per row; NaN terms count as 0.

    Blocks are counted from the start of the series.  Rows before ``first_row``
    are unknown, so the first two blocks are exact only if nothing came before.
    """
    lead = first_row % BLOCK
    blocks = -(-(lead + len(terms)) // BLOCK)
    grid = np.zeros(blocks * BLOCK)
    grid[lead : lead + len(terms)] = np.nan_to_num(terms)
    grid = np.ascontiguousarray(grid.reshape(blocks, BLOCK).T)
    for i in range(1, BLOCK):
        grid[i] += decay * grid[i - 1]
    before = np.append(0.0, grid[-1, :-1])
    grid += decay ** np.arange(1, BLOCK + 1)[:, None] * before
    return grid.T.ravel()[lead : lead + len(terms)]


def volatility(returns: np.ndarray, rows: np.ndarray, span: int) -> np.ndarray:
    """Annualised bias-corrected exponentially weighted deviation, from ``span`` returns on."""
    decay = 1 - 2 / (span + 1)
    known = (~np.isnan(returns)).astype(float)
    s0, s1, s2 = (weighted_sums(t, decay, rows[0]) for t in (known, returns, returns**2))
    correction = s0**2 - weighted_sums(known, decay**2, rows[0])
    with np.errstate(divide="ignore", invalid="ignore"):
        variance = np.where(correction > 0, np.maximum(s0 * s2 - s1**2, 0) / correction, np.nan)
    return np.where(rows >= span, np.sqrt(variance) * ANNUALISE, np.nan)  # only the first row has no return


def part_features(part: pd.DataFrame) -> pd.DataFrame:
    """All features of consecutive rows (``ticker, bar_time, close, volume, row``)."""
    rows, close = part[ROW].to_numpy(), part["close"].to_numpy(float)
    out = {"ticker": part["ticker"], "bar_time": part["bar_time"], "close": close}
    # A sum of log returns is the log of the price ratio, and so is their mean.
    grown = {w: np.log(close / earlier(close, w)) for w in (1, *S.WINDOWS)}
    returns = out["log_return"] = grown[1]
    low, high = min(S.WINDOWS), max(S.WINDOWS)
    for w in S.WINDOWS:
        out[f"log_return_vol_{w}"] = volatility(returns, rows, w)
        out[f"log_return_ma_{w}"] = grown[w] / w
        out[f"log_return_above_ma_{w}"] = (returns > grown[w] / w).astype(np.int32)
    vol = pd.Series(out[f"log_return_vol_{high}"])
    short = out[f"log_return_vol_{low}"]
    out[f"log_return_vol_ratio_{low}_{high}"] = np.divide(short, vol, out=np.full(len(vol), np.nan), where=vol.to_numpy() > 0)
    window = vol.rolling(QUARTILE_WINDOW, min_periods=QUARTILE_MIN_COUNT)
    out["log_return_high_vol_regime"] = (vol > window.quantile(0.75)).astype(np.int32)
    out["log_return_low_vol_regime"] = (vol < window.quantile(0.25)).astype(np.int32)
    out[f"log_return_spread_ma_{low}_{high}"] = out[f"log_return_ma_{low}"] - out[f"log_return_ma_{high}"]

    volume = out["log_volume"] = np.log(part["volume"].to_numpy(float))
    change = out["log_volume_diff_1"] = volume - earlier(volume, 1)
    for w in VOLUME_WINDOWS:
        decay = 1 - 2 / (w + 1)
        mean = weighted_sums(volume, decay, rows[0]) / weighted_sums(np.ones(len(part)), decay, rows[0])
        out[f"log_volume_ewm_{w}"], out[f"log_volume_buzz_{w}"] = mean, volume - mean
        middle = (volume - earlier(volume, w)) / w
        squares = sum((earlier(change, i) - middle) ** 2 for i in range(w))
        out[f"log_volume_volatility_{w}"] = np.sqrt(squares / (w - 1))
    for w in MOMENTUM_WINDOWS:
        out[f"log_volume_momentum_{w}"] = volume - earlier(volume, w)
    out["volume_spike"] = (out[f"log_volume_buzz_{max(VOLUME_WINDOWS)}"] > np.log(2)).astype(np.int32)
    return pd.DataFrame(out)[COLUMNS]


def intraday_features(bars: DataFrame, part_blocks: int = PART_BLOCKS) -> DataFrame:
    """Return, volatility, average, regime and volume features of clean intraday bars, by ticker.

    ``bars`` comes from :func:`clean_intraday_bars` and should be stored.
    Windows count rows, across sessions and gaps.  Values whose window is not
    yet full are null, their flags 0.
    """
    kinds = {"ticker": T.StringType(), "bar_time": bars.schema["bar_time"].dataType}
    schema = T.StructType([T.StructField(n, kinds.get(n, T.DoubleType() if n in DOUBLES else T.IntegerType())) for n in COLUMNS])
    # Quartiles look back into the block before, whose sums need one block more and the price before it.
    return by_part(number_rows(bars, ["ticker"], "bar_time"), ["ticker"], part_features, schema, part_blocks * BLOCK, 2 * BLOCK + 1)


def run_intraday_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features of the one-second bars of the market index."""
    return intraday_features(saved_table(spark, base_dir, "intraday_bars", lambda: clean_intraday_bars(raw(spark, base_dir, "intraday_bars"))))
