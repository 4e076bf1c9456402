"""Aligned datasets: a target, other assets on common dates, macro indicators.

:func:`build_main_dataset` is the single-target build; :func:`build_panel_dataset`
builds the same thing for many targets at once.  In both, the table of other
assets and indicators has one row per trading date of the range, so its size
is bounded by the calendar and the planner can broadcast it to the target side.
"""

from __future__ import annotations

import datetime as dt
import logging
import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.columns import c, drop_incomplete, normalize_ticker, spread_by
from barwise.operators.align import (
    asof_join,
    assets_on_common_dates,
    in_range,
    month_end_resample,
    target_rows,
)
from barwise.sources.indicators import POLICY_RATE

log = logging.getLogger(__name__)


class MissingTarget(ValueError):
    """The target of a dataset has no bars in its range."""


def present_tickers(bars: DataFrame, tickers: Sequence[str], start: str | None, end: str | None) -> list[str]:
    """Requested tickers that have at least one bar in range (a short list)."""
    rows = (
        bars.where(F.col("ticker").isin(list(tickers)) & in_range("date", start, end))
        .select("ticker")
        .distinct()
        .collect()
    )
    have = {r["ticker"] for r in rows}
    return [t for t in tickers if t in have]


def resolve_indicators(
    indicator_catalog: DataFrame, names: Sequence[str], latest: DataFrame, start: str | None, end: str | None
) -> list[tuple[int, str]]:
    """``(code, requested name)`` for each name found exactly in the catalog, with an observation in range.

    Any other name is reported and skipped, so it removes no rows.
    """
    if not names:
        return []
    observed = latest.where(in_range("ref_date", start, end)).select("code")
    rows = (
        indicator_catalog.where(F.col("name").isin(list(names))).select("code", "name").join(observed, "code", "left_semi").collect()
    )
    codes = {r["name"]: int(r["code"]) for r in rows}
    out = []
    for name in names:
        if name in codes:
            out.append((codes[name], name))
        else:
            log.warning("indicator %r has no observations in range; skipped", name)
    return out


def indicator_observations(
    latest: DataFrame,
    indicators: Sequence[tuple[int, str]],
    start: str | None,
    end: str | None,
    daily_indicators: Sequence[str] = (POLICY_RATE,),
) -> DataFrame:
    """Observations ``(code, obs_date, value)`` to align, one source per indicator.

    Daily-treated indicators (matched case-insensitively) keep their own dates;
    every other one is first resampled to month ends, so a month's value is
    visible from its last calendar day.
    """
    daily = {d.lower() for d in daily_indicators}
    rows = latest.where(in_range("ref_date", start, end)).select("code", "ref_date", "value")
    daily_codes = [code for code, name in indicators if name.lower() in daily]
    monthly_codes = [code for code, name in indicators if name.lower() not in daily]
    parts = []
    if daily_codes:
        parts.append(
            rows.where(F.col("code").isin(daily_codes)).select(
                "code", F.col("ref_date").alias("obs_date"), "value"
            )
        )
    if monthly_codes:
        parts.append(
            month_end_resample(rows.where(F.col("code").isin(monthly_codes))).select(
                "code", F.col("month_end").alias("obs_date"), "value"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def indicators_by_date(
    spark: SparkSession,
    dates: DataFrame,
    latest: DataFrame,
    indicators: Sequence[tuple[int, str]],
    start: str | None,
    end: str | None,
    daily_indicators: Sequence[str] = (POLICY_RATE,),
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """One row per date with one as-of column per indicator (NULL before its first value)."""
    if not indicators:
        return dates
    obs = indicator_observations(latest, indicators, start, end, daily_indicators)
    series = spark.createDataFrame([(code,) for code, _ in indicators], "code int")
    lo = start
    hi = (dt.date.fromisoformat(end) - dt.timedelta(days=1)) if end is not None else None
    grid = asof_join(dates, obs, "date", "obs_date", ["value"], by=["code"], series=series, lo=lo, hi=hi)
    names = names or {}
    aggs = [
        F.max(F.when(F.col("code") == code, F.col("value"))).alias(names.get(name, name))
        for code, name in indicators
    ]
    return grid.groupBy("date").agg(*aggs)


def build_main_dataset(
    spark: SparkSession,
    bars: DataFrame,
    latest: DataFrame,
    indicator_catalog: DataFrame,
    target: str,
    target_name: str,
    others: Mapping[str, str],
    start: str | None,
    end: str | None,
    indicators: Sequence[str] = (),
    daily_indicators: Sequence[str] = (POLICY_RATE,),
    drop_nulls: bool = True,
) -> DataFrame:
    """Aligned dataset of one target: ``date``, target price, ``Volume``, others, indicators.

    Target rows need a volume above 0; other assets keep only common dates;
    indicators are attached as of each date.  Rows with a null or NaN anywhere
    are dropped.  Raises :class:`MissingTarget` when the target has no bars; a missing
    other ticker or indicator is reported and skipped.
    """
    present = present_tickers(bars, [target, *others], start, end)
    if target not in present:
        raise MissingTarget(f"target {target!r} has no bars in range")
    kept = [t for t in others if t in present]
    for t in others:
        if t not in kept:
            log.warning("ticker %r has no bars; skipped", t)
    others = {t: others[t] for t in kept}
    tgt = target_rows(bars, [target], start, end).select(
        "date", F.col("adj_close").alias(target_name), F.col("volume").alias("Volume")
    )
    if others:
        market = assets_on_common_dates(bars, others, start, end)
        aligned = tgt.join(market, "date", "inner")
        # Indicators are attached on the market's dates (a superset of the
        # aligned dates), so the target join is not computed a second time.
        dates = market.select("date")
    else:
        aligned = tgt
        dates = tgt.select("date")
    found = resolve_indicators(indicator_catalog, list(indicators), latest, start, end)
    if found:
        ind = indicators_by_date(spark, dates, latest, found, start, end, daily_indicators)
        aligned = aligned.join(ind, "date", "left")
    cols = ["date", target_name, "Volume", *others.values(), *[n for _, n in found]]
    aligned = aligned.select(*[c(n) for n in cols])
    return drop_incomplete(aligned) if drop_nulls else aligned


def build_panel_dataset(
    spark: SparkSession,
    bars: DataFrame,
    targets: DataFrame,
    latest: DataFrame,
    indicator_catalog: DataFrame,
    others: Mapping[str, str],
    start: str | None,
    end: str | None,
    indicators: Sequence[str] = (),
    daily_indicators: Sequence[str] = (POLICY_RATE,),
    indicator_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Aligned dataset of every target at once: ``ticker, date, price, volume``, others, indicators.

    ``targets`` is a one-column table of tickers.  The market side (other
    assets on common dates plus as-of indicators) is built once per date; each target's rows depend only on its
    own bars and that shared table.
    """
    kept = present_tickers(bars, list(others), start, end)
    for t in others:
        if t not in kept:
            log.warning("ticker %r has no bars; skipped", t)
    others = {t: name for t, name in others.items() if t in kept}
    found = resolve_indicators(indicator_catalog, list(indicators), latest, start, end)
    names = dict(indicator_names or {})
    market = assets_on_common_dates(bars, others, start, end)
    if found:
        ind = indicators_by_date(spark, market.select("date"), latest, found, start, end, daily_indicators, names)
        market = market.join(ind, "date", "left")
    tgt = target_rows(bars, None, start, end).join(
        targets.select(normalize_ticker(F.col("ticker")).alias("ticker")).distinct(), "ticker", "left_semi"
    )
    panel = tgt.select(
        "ticker", "date", F.col("adj_close").alias("price"), "volume"
    ).join(market, "date", "inner")
    cols = ["ticker", "date", "price", "volume", *others.values(), *[names.get(n, n) for _, n in found]]
    return drop_incomplete(panel.select(*[c(n) for n in cols]))


@dataclass(frozen=True)
class Request:
    """One dataset to build: a target, other assets (ticker to name), indicators and a range."""

    name: str
    target: str
    target_name: str
    others: Mapping[str, str]
    indicators: Sequence[str]
    start: str
    end: str


def build_requested(
    spark: SparkSession, bars: DataFrame, latest: DataFrame, indicator_catalog: DataFrame, requests: Sequence[Request]
) -> tuple[DataFrame, list[tuple[str, str]]]:
    """The datasets of several requests in one long table, and what could not be served.

    The table has one row per ``request``, ``date`` and ``series`` with its
    ``value``.  The report lists ``(request, series)`` for every skipped series,
    and for the target of a failed request, which gives no rows and leaves the
    others untouched.
    """
    table = spark.createDataFrame([], "request string, date date, series string, value double")
    missing = []
    for r in requests:
        try:
            df = build_main_dataset(spark, bars, latest, indicator_catalog, r.target, r.target_name, r.others, r.start, r.end, r.indicators)
        except MissingTarget:
            log.warning("request %r failed: target %r has no bars in range", r.name, r.target)
            missing.append((r.name, r.target_name))
            continue
        missing += [(r.name, n) for n in (*r.others.values(), *r.indicators) if n not in df.columns]
        series = [n for n in df.columns if n != "date"]
        long = df.select("date", *[c(n).cast("double").alias(n) for n in series]).unpivot("date", series, "series", "value")
        table = table.unionByName(long.withColumn("request", F.lit(r.name)))
    return table, missing


def save_dataset(df: DataFrame, out_dir: str, name: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> str:
    """Overwrite the saved dataset ``{out_dir}/{name}`` (date first) and return its path."""
    path = posixpath.join(out_dir, name)
    if partition_by:
        df = spread_by(df, list(partition_by))
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)
    return path
