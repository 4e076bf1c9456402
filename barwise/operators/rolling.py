"""Rolling means, sums, deviations and correlations from running sums.

A sliding frame in Spark re-aggregates every row's frame, so its cost is
rows times window.  Here each input column gets running sums (values, squares,
count, number of value changes) and each correlated pair a running sum of
products; the sum over the last ``w`` rows is then the running sum minus its
value ``w`` rows earlier.  Cost is linear in rows whatever the windows, and
every statistic of every window shares one pass over the series.

Rules kept from the frame definitions:

* a statistic is NULL unless all ``w`` rows of the window hold a value (both
  values, for a correlation);
* a window whose values never change is recognised exactly (from the integer
  count of changes, not from rounding): its mean is that value, its
  deviation is 0 and any correlation with it is NULL;
* other means are carried to ``MEAN_DECIMALS`` places, so that strict
  comparisons with the mean (value above its average) do not depend on the
  order of summation when a window's values cancel out.

Differences of running sums lose about ``1e-16`` times the running total;
over daily histories that is far below the six decimals features carry.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from barwise.operators.statistics import Columns, add_statistics

# Decimal places a rolling mean is carried to (far below any feature's precision).
MEAN_DECIMALS = 12


@dataclass(frozen=True)
class Roll:
    """One rolling output: ``kind`` is ``mean``, ``sum``, ``std`` or ``corr`` (``y`` needed)."""

    kind: str
    x: str
    window: int
    name: str
    y: str | None = None

    @property
    def sources(self) -> tuple[str, ...]:
        return (self.x, self.y) if self.y else (self.x,)

    @staticmethod
    def compute(columns: Columns, specs: Sequence[Roll]) -> Columns:
        """Every rolling statistic of one series."""
        place = {n: i for i, n in enumerate(dict.fromkeys(n for s in specs for n in s.sources))}
        pairs = {p: i for i, p in enumerate(dict.fromkeys((s.x, s.y) for s in specs if s.y))}
        x = np.stack([columns[n] for n in place])
        known = ~np.isnan(x)
        filled = np.where(known, x, 0.0)
        changed = np.zeros(x.shape, bool)
        changed[:, 1:] = (x[:, 1:] != x[:, :-1]) & known[:, 1:] & known[:, :-1]
        products = np.stack([filled[place[a]] * filled[place[b]] for a, b in pairs]) if pairs else filled[:0]
        running = [_running(v) for v in (known, filled, filled * filled, changed, products)]
        out = {}
        for w in dict.fromkeys(s.window for s in specs):
            count, total, squares, _, both = (_last_rows(r, w) for r in running)
            full, constant = count == w, _last_rows(running[3], w - 1) == 0
            variance = np.maximum((squares - total * total / w) / (w - 1), 0.0) if w > 1 else np.full(x.shape, np.nan)
            deviation = np.where(constant & (w > 1), 0.0, np.sqrt(variance))
            for s in (s for s in specs if s.window == w):
                i = place[s.x]
                if s.kind == "mean":
                    rounded = np.round(total[i] / w, MEAN_DECIMALS) + 0.0  # no negative zero
                    value = np.where(constant[i], x[i], rounded)
                elif s.kind == "sum":
                    value = total[i]
                elif s.kind == "std":
                    value = deviation[i]
                else:
                    j = place[s.y]
                    spread = deviation[i] * deviation[j]
                    value = (both[pairs[s.x, s.y]] - total[i] * total[j] / w) / max(w - 1, 1) / np.where(spread > 0, spread, np.nan)
                    value = np.where(full[j], value, np.nan)
                out[s.name] = np.where(full[i], value, np.nan)
        return out


def _running(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, 2, ... values of every row of a matrix."""
    return np.concatenate([np.zeros((len(values), 1)), np.cumsum(values, axis=1, dtype=float)], axis=1)


def _last_rows(running: np.ndarray, w: int) -> np.ndarray:
    """Sums over the last ``w`` values, or over all while there are fewer."""
    out = running[:, 1:].copy()
    out[:, w:] -= running[:, 1 : max(running.shape[1] - w, 1)]
    return out


def mean(x: str, w: int, name: str) -> Roll:
    return Roll("mean", x, w, name)


def total(x: str, w: int, name: str) -> Roll:
    return Roll("sum", x, w, name)


def std(x: str, w: int, name: str) -> Roll:
    return Roll("std", x, w, name)


def corr(x: str, y: str, w: int, name: str) -> Roll:
    return Roll("corr", x, w, name, y)


def add_rolling(df: DataFrame, specs: Sequence[Roll], keys: Sequence[str] = (), time_col: str = "Date") -> DataFrame:
    """Append every rolling statistic in ``specs`` (trailing ``w`` rows, current included)."""
    for s in specs:
        if s.kind not in ("mean", "sum", "std", "corr") or s.window < 1:
            raise ValueError(f"bad rolling spec {s}")
        if s.kind == "corr" and not s.y:
            raise ValueError("a correlation needs two columns")
    return add_statistics(df, specs, keys, time_col) if specs else df
