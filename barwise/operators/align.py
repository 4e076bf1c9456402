"""Aligning assets and indicators on trading dates.

* :func:`align_on_common_dates` keeps the dates on which the target and every
  other asset have a bar, with one conditional aggregation grouped by date
  (one shuffle; a date's group holds one row per requested ticker).
* :func:`asof_join` attaches to each date the latest observation on or before
  it.  Each observation is valid from its own date until the next one; the
  interval is expanded into its calendar days and equi-joined on the date, so
  there is no range join, no cross join and no pairing inside a group.  The
  expanded side holds at most one row per series and calendar day.
* :func:`month_end_resample` gives one value per calendar month, labelled at
  the month's last day, with empty months kept as nulls.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import c


def _to_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def in_range(col: str, start: str | None, end: str | None):
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.to_date(F.lit(str(start))))
    if end is not None:
        cond = cond & (F.col(col) < F.to_date(F.lit(str(end))))
    return cond


def assets_on_common_dates(
    bars: DataFrame,
    assets: Mapping[str, str],
    start: str | None = None,
    end: str | None = None,
    price_col: str = "adj_close",
    date_col: str = "date",
) -> DataFrame:
    """One row per date on which every asset has a bar; a price column per asset.

    ``assets`` maps ticker to output name.  A present bar with a null price
    keeps its date (the price is null); a missing bar removes the date.
    """
    tickers = list(assets)
    rows = bars.where(F.col("ticker").isin(tickers) & in_range(date_col, start, end))
    aggs = []
    for t, name in assets.items():
        is_t = F.col("ticker") == t
        aggs.append(F.max(F.when(is_t, F.lit(1))).alias(f"__has_{name}"))
        aggs.append(F.max(F.when(is_t, F.col(price_col))).alias(name))
    out = rows.groupBy(F.col(date_col).alias(date_col)).agg(*aggs)
    present = F.lit(True)
    for name in assets.values():
        present = present & F.col(f"__has_{name}").isNotNull()
    return out.where(present).select(date_col, *[c(n) for n in assets.values()])


def target_rows(
    bars: DataFrame,
    tickers: Sequence[str] | None,
    start: str | None,
    end: str | None,
    positive_volume: bool = True,
    date_col: str = "date",
) -> DataFrame:
    """Bars of the target ticker(s) in range; volume above 0 (null dropped) when asked."""
    cond = in_range(date_col, start, end)
    if tickers is not None:
        cond = cond & F.col("ticker").isin(list(tickers))
    if positive_volume:
        cond = cond & (F.col("volume") > 0)
    return bars.where(cond)


def align_on_common_dates(
    bars: DataFrame,
    target: str,
    target_name: str,
    others: Mapping[str, str],
    start: str | None = None,
    end: str | None = None,
    volume_name: str | None = "Volume",
    date_col: str = "date",
) -> DataFrame:
    """Target price (and volume) with each other asset on their common dates.

    Target rows need a volume above 0.  The other assets form a table with one
    row per date, broadcast under the calendar bound of the range, so the
    target side is never shuffled for the join.
    """
    tgt = target_rows(bars, [target], start, end, positive_volume=True, date_col=date_col)
    cols = [F.col(date_col), F.col("adj_close").alias(target_name)]
    if volume_name:
        cols.append(F.col("volume").alias(volume_name))
    tgt = tgt.select(*cols)
    if not others:
        return tgt
    market = assets_on_common_dates(bars, others, start, end, date_col=date_col)
    return tgt.join(market, date_col, "inner")


def month_end_resample(
    obs: DataFrame,
    keys: Sequence[str] = ("code",),
    date_col: str = "ref_date",
    value_col: str = "value",
) -> DataFrame:
    """Last non-null value per calendar month, labelled at the month end.

    Every month from a series' first to its last observation appears; a month
    without a non-null observation gets NULL.  Output: keys, ``month_end``,
    value.
    """
    keys = list(keys)
    month_end = F.last_day(F.col(date_col))
    monthly = (
        obs.where(F.col(value_col).isNotNull())
        .groupBy(*keys, month_end.alias("month_end"))
        .agg(F.max(F.struct(F.col(date_col), F.col(value_col))).alias("__last"))
        .select(*keys, "month_end", F.col(f"__last.{value_col}").alias(value_col))
    )
    spine = (
        obs.groupBy(*keys)
        .agg(F.min(date_col).alias("__lo"), F.max(date_col).alias("__hi"))
        .select(
            *keys,
            F.explode(
                F.sequence(
                    F.trunc("__lo", "month"), F.trunc("__hi", "month"), F.expr("INTERVAL 1 MONTH")
                )
            ).alias("__month"),
        )
        .select(*keys, F.last_day("__month").alias("month_end"))
    )
    return spine.join(monthly, [*keys, "month_end"], "left")


def _bounds(dates: DataFrame, date_col: str) -> tuple[dt.date, dt.date] | None:
    row = dates.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"], row["hi"]


def _expand_days(intervals: DataFrame, by: Sequence[str], values: Sequence[str], lo, hi, out_col: str) -> DataFrame:
    """Rows ``(by, day, values)`` for each day of ``[_from, _to)`` clipped to ``[lo, hi]``."""
    first = F.greatest(F.col("_from"), F.lit(lo))
    last = F.least(F.coalesce(F.date_sub(F.col("_to"), 1), F.lit(hi)), F.lit(hi))
    return (
        intervals.where(first <= last)
        .select(*by, F.explode(F.sequence(first, last)).alias(out_col), *values)
    )


def asof_join(
    dates: DataFrame,
    obs: DataFrame,
    date_col: str = "date",
    obs_date_col: str = "ref_date",
    values: Sequence[str] = ("value",),
    by: Sequence[str] = (),
    series: DataFrame | None = None,
    lo: dt.date | str | None = None,
    hi: dt.date | str | None = None,
) -> DataFrame:
    """Backward as-of join of observations onto dates, without tolerance.

    Each date gets the values of the observation with the greatest
    ``obs_date_col`` on or before it, even when those values are NULL (an older
    value is never used instead).  ``dates`` must be unique per date.

    Without ``series`` the result is ``dates`` left-joined (nulls before the
    first observation).  With ``series`` (a table of ``by`` keys) the result is
    one row per date and series, including series without observations.

    ``lo`` and ``hi`` (inclusive) bound the dates; when either is not given it
    is measured from ``dates`` with one small aggregation.
    """
    by, values = list(by), list(values)
    if lo is None or hi is None:
        bounds = _bounds(dates, date_col)
        if bounds is None:
            types = dict(obs.dtypes)
            return dates.select(
                "*", *[F.lit(None).cast(types[k]).alias(k) for k in (by if series is not None else [])],
                *[F.lit(None).cast(types[v]).alias(v) for v in values],
            )
        lo = lo if lo is not None else bounds[0]
        hi = hi if hi is not None else bounds[1]
    lo, hi = _to_date(lo), _to_date(hi)
    order = Window.partitionBy(*[F.col(b) for b in by]).orderBy(F.col(obs_date_col))
    intervals = obs.select(
        *by,
        F.col(obs_date_col).alias("_from"),
        F.lead(obs_date_col).over(order).alias("_to"),
        *values,
    )
    if series is not None:
        first_obs = obs.groupBy(*by).agg(F.min(obs_date_col).alias("__first"))
        types = dict(obs.dtypes)
        leading = series.select(*by).distinct().join(first_obs, by, "left").select(
            *by,
            F.lit(lo).alias("_from"),
            F.coalesce(F.col("__first"), F.date_add(F.lit(hi), 1)).alias("_to"),
            *[F.lit(None).cast(types[v]).alias(v) for v in values],
        )
        intervals = intervals.unionByName(leading)
    days = _expand_days(intervals, by, values, lo, hi, date_col)
    if series is not None:
        return dates.join(days, date_col, "inner")
    return dates.join(days, [date_col, *by] if by else date_col, "left")
