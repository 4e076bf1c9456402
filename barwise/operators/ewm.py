"""Exponentially weighted mean and standard deviation of series.

The weights follow the adjusted definition: at row ``n`` a non-null value at
row ``i`` has weight ``u = b^(n-i)`` with ``b = 1 - 2/(span+1)``, where the
distance counts null rows too.  With ``S0 = sum u``, ``S1 = sum u x``,
``S2 = sum u x^2`` and ``Q = sum u^2``::

    mean = S1 / S0
    var  = (S0 S2 - S1^2) / (S0^2 - Q)       (bias-corrected)

A null input row repeats the previous row's value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame

from barwise.operators.statistics import Columns, add_statistics

EPS_WEIGHT = 1e-16


@dataclass(frozen=True)
class Ewm:
    """One exponentially weighted output column.

    ``kind`` is ``"mean"`` or ``"std"``; ``min_periods`` is the number of
    non-null values required so far; ``scale`` multiplies the result
    (``sqrt(252)`` annualises a daily deviation).
    """

    source: str
    span: float
    kind: str
    name: str
    min_periods: int = 0
    scale: float = 1.0

    @property
    def decay(self) -> float:
        return 1.0 - 2.0 / (self.span + 1.0)

    @property
    def sources(self) -> tuple[str, ...]:
        return (self.source,)

    @staticmethod
    def compute(columns: Columns, specs: Sequence[Ewm]) -> Columns:
        """Every weighted statistic of one series."""
        out = {}
        for s in specs:
            weighted = pd.Series(columns[s.source]).ewm(span=s.span, min_periods=s.min_periods)
            out[s.name] = (weighted.mean() if s.kind == "mean" else weighted.std()).to_numpy() * s.scale
        return out


def block_size(decay: float) -> int:
    """Rows after which a weight falls below ``EPS_WEIGHT``."""
    return max(1, math.ceil(math.log(EPS_WEIGHT) / math.log(decay)))


def add_ewm(
    df: DataFrame,
    specs: Sequence[Ewm],
    keys: Sequence[str] = (),
    time_col: str = "Date",
) -> DataFrame:
    """Append every exponentially weighted column in ``specs`` to ``df``."""
    for s in specs:
        if s.kind not in ("mean", "std"):
            raise ValueError(f"unknown kind {s.kind!r}")
        if s.span < 1:
            raise ValueError("span must be at least 1")
    return add_statistics(df, specs, keys, time_col) if specs else df


def ewm_mean(source: str, span: float, name: str | None = None, min_periods: int = 0) -> Ewm:
    return Ewm(source, span, "mean", name or f"{source}_ewm_{span:g}", min_periods)


def ewm_std(
    source: str, span: float, name: str | None = None, min_periods: int = 0, scale: float = 1.0
) -> Ewm:
    return Ewm(source, span, "std", name or f"{source}_ewmstd_{span:g}", min_periods, scale)
