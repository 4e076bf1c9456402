"""Summaries and statistical tests over series: price guard, ranges, ADF test.

The augmented Dickey-Fuller test runs as a Spark job.  Series are unpivoted to
long form, and Spark brings the values of a series together in time order.
Python then passes over them once: it forms the lagged differences of a batch
of rows, adds up their products, and solves a series when its last row is in.
Only the sums and the last few values are held between batches, so series may
be of any length; nothing but the result leaves the pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import c, order_window, quote, require_columns, spread_by

# MacKinnon (1994) approximate p-value of the constant-only ADF statistic
# (one series): bounds, switch point and the small-p / large-p polynomials
# in the statistic, lowest power first.
ADF_TAU_MAX = 2.74
ADF_TAU_MIN = -18.83
ADF_TAU_STAR = -1.61
ADF_SMALLP = (2.1659, 1.4412, 0.038269)
ADF_LARGEP = (1.7339, 0.93202, -0.12745, -0.010368)
# p-value at or below which a series is reported stationary.
ADF_LEVEL = 0.05
# A residual below this share of the differences' sum of squares is rounding: the fit is exact.
EXACT_FIT = 1e-12


def bad_price_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per price column: ``series``, ``bad`` (null, NaN or exactly 0), ``passes``."""
    require_columns(df, cols)
    aggs = []
    for n in cols:
        x = c(n)
        bad = x.isNull() | F.isnan(x) | (x == 0)
        aggs.append(F.count_if(bad).cast("bigint").alias(f"__bad{len(aggs)}"))
    counts = df.agg(*aggs)
    entries = [F.struct(F.lit(n).alias("series"), F.col(f"__bad{i}").alias("bad")) for i, n in enumerate(cols)]
    out = counts.select(F.posexplode(F.array(*entries)).alias("pos", "s"))
    return out.orderBy("pos").select("s.series", "s.bad", (F.col("s.bad") == 0).alias("passes"))


def check_prices(df: DataFrame, cols: Sequence[str]) -> None:
    """Raise ``ValueError`` naming the first price column with a null, NaN or zero."""
    if not cols:
        return
    for row in bad_price_counts(df, cols).collect():
        if not row["passes"]:
            raise ValueError(f"price column {row['series']!r} holds {row['bad']} null or zero values")


def keys_with_bad_prices(df: DataFrame, cols: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Series (by ``keys``) in which any price column holds a null, NaN or zero."""
    bad = F.lit(False)
    for n in cols:
        x = c(n)
        bad = bad | x.isNull() | F.isnan(x) | (x == 0)
    return df.where(bad).select(*[c(k) for k in keys]).distinct()


def series_ranges(df: DataFrame, series: Sequence[str], time_col: str = "date") -> DataFrame:
    """Per series column: first and last date, smallest and largest value, row count.

    Nulls are skipped.  One unpivot to long form and one grouped aggregation.
    """
    require_columns(df, [time_col, *series])
    long = df.select(
        c(time_col).alias("__t"),
        *[c(s).cast("double").alias(s) for s in series],
    ).unpivot("__t", list(series), "series", "value")
    long = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    order = {s: i for i, s in enumerate(series)}
    pos = F.create_map(*[x for s in series for x in (F.lit(s), F.lit(order[s]))])
    return (
        long.groupBy("series")
        .agg(
            F.min("__t").alias("first_date"),
            F.max("__t").alias("last_date"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.count(F.lit(1)).cast("bigint").alias("rows"),
        )
        .orderBy(pos[F.col("series")])
    )


def _sql_text(value: str) -> str:
    """A SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def warmup_report(df: DataFrame, time_col: str = "Date", keys: Sequence[str] = ()) -> DataFrame:
    """Why rows fall out of a feature matrix: one row per series and feature column.

    ``df`` is a matrix before incomplete rows are removed.  A value is missing
    when it is NULL or (for floating columns) NaN, the rule of
    ``drop_incomplete``.  Per series (``keys``) and feature column the report
    gives its 1-based ``position`` among the feature columns, ``first_date``
    (first time the column has a value), ``missing_rows``,
    ``sole_missing_rows`` (rows in which it is the only missing column, so it
    alone removes them), and the series' ``rows`` and ``kept_rows`` (rows
    without any missing value).

    Rows of a series that miss the same columns are counted together first.
    There are few such patterns, so the many counts per column add up little;
    only the one row per series is then unpivoted with ``stack``.
    """
    keys = list(keys)
    require_columns(df, [time_col, *keys])
    types = dict(df.dtypes)
    feats = [n for n in df.columns if n not in {time_col, *keys}]
    if not feats:
        raise ValueError("the matrix has no feature columns")

    def missing(name: str) -> str:
        q = quote(name)
        if types[name] in ("double", "float"):
            return f"({q} IS NULL OR isnan({q}))"
        return f"({q} IS NULL)"

    pattern = f"array({', '.join(missing(n) for n in feats)}) AS __missing"
    marked = df.selectExpr(*[quote(k) for k in keys], f"{quote(time_col)} AS __t", pattern)
    alike = marked.groupBy(*[c(k) for k in keys], "__missing").agg(F.count(F.lit(1)).alias("__rows"), F.min("__t").alias("__t"))
    alike = alike.selectExpr("*", "size(array_remove(__missing, false)) AS __n")
    total = lambda condition: F.sum(F.when(condition, F.col("__rows")).otherwise(0))
    aggs = [F.coalesce(F.sum("__rows"), F.lit(0)).alias("rows"), total(F.col("__n") == 0).alias("kept_rows")]
    for i in range(len(feats)):
        m = F.col("__missing")[i]
        aggs += [
            F.min(F.when(~m, F.col("__t"))).alias(f"__f{i}"),
            total(m).alias(f"__s{i}"),
            total(m & (F.col("__n") == 1)).alias(f"__o{i}"),
        ]
    per_series = alike.groupBy(*[c(k) for k in keys]).agg(*aggs)
    triples = ", ".join(
        f"{i + 1}, {_sql_text(n)}, __f{i}, __s{i}, __o{i}" for i, n in enumerate(feats)
    )
    return per_series.selectExpr(
        *[quote(k) for k in keys],
        f"stack({len(feats)}, {triples}) AS (position, feature, first_date, missing_rows, sole_missing_rows)",
        "rows",
        "kept_rows",
    )


def adf_maxlag(n: int) -> int:
    """Default lag bound: ``min(ceil(12 (n/100)^0.25), n div 2 - 2)``."""
    return min(math.ceil(12.0 * (n / 100.0) ** 0.25), n // 2 - 2)


def adf_pvalue(stat: float) -> float:
    """MacKinnon approximate p-value for the constant-only test."""
    if stat > ADF_TAU_MAX:
        return 1.0
    if stat < ADF_TAU_MIN:
        return 0.0
    coef = ADF_SMALLP if stat <= ADF_TAU_STAR else ADF_LARGEP
    z = sum(a * stat**i for i, a in enumerate(coef))
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


class LaggedSums:
    """Sums behind the test regressions of one series of ``n`` values, fed in time order.

    The regressors of a row are a constant, the level before it and the lagged
    differences; its own difference comes last.  The first ``maxlag`` rows, which
    only some regressions use, are kept apart.
    """

    def __init__(self, n: int):
        self.n, self.maxlag = n, adf_maxlag(n)
        self.lags = max(self.maxlag, 0)
        self.common = np.zeros((self.lags + 3, self.lags + 3))
        self.early = np.zeros((0, self.lags + 3))
        self.past, self.rows = np.zeros(0), 0

    def add(self, values: np.ndarray) -> None:
        """Add the next values of the series."""
        level = np.concatenate([self.past, values])
        difference = np.concatenate([np.zeros(self.lags + 1), np.diff(level)])
        at = np.arange(max(len(self.past), 1), len(level))  # the first value has no difference
        if len(at):
            recent = np.lib.stride_tricks.sliding_window_view(difference, self.lags + 1)[at]
            inputs = np.column_stack([np.ones(len(at)), level[at - 1], recent[:, -2::-1] if self.lags else recent[:, :0], recent[:, -1]])
            early = self.rows + at - len(self.past) <= self.maxlag
            self.early = np.concatenate([self.early, inputs[early]])
            self.common += inputs[~early].T @ inputs[~early]
        self.past, self.rows = level[-(self.lags + 1) :], self.rows + len(values)

    def solve(self) -> tuple[int | None, float | None]:
        """Lag choice by AIC on the common sample, then the refit and its t-ratio."""
        used = self.n - 1 - self.maxlag
        if self.maxlag < 0 or used <= 0:
            return None, None
        # A unit diagonal makes the rank test and the solve independent of the series' unit.
        norm = np.sqrt(np.diag(self.common) + (self.early**2).sum(axis=0))
        norm[~(norm > 0)] = 1.0
        common, early = self.common / np.outer(norm, norm), self.early / norm
        best, best_ic = None, None
        for p, left in enumerate(_residuals(common)):
            if left is None:
                continue
            ic = used * (math.log(left / used) if left > 0 else -math.inf) + 2 * (p + 2)
            if best_ic is None or ic < best_ic:
                best, best_ic = p, ic
        if best is None:
            return None, None
        refit, k = common + early[best:].T @ early[best:], best + 2
        products = refit[:k, :k]
        if not _independent(products):
            return best, None
        beta = np.linalg.solve(products, refit[:k, -1])
        left = max(float(refit[-1, -1] - beta @ refit[:k, -1]), 0.0)
        free = (self.n - 1 - best) - k
        if free <= 0 or left <= EXACT_FIT * refit[-1, -1]:
            return best, None
        variance = np.linalg.inv(products)[1, 1] * (left / free)
        return best, float(beta[1] / math.sqrt(variance)) if variance > 0 else None


def _independent(products: np.ndarray) -> bool:
    """Whether the regressors behind a matrix of products do not depend on each other."""
    return bool(np.all(np.isfinite(products))) and np.linalg.matrix_rank(products, hermitian=True) == len(products)


def _residuals(sums: np.ndarray) -> list[float | None]:
    """Residual sums of squares with 0, 1, ... lagged differences; None for dependent regressors."""
    products, with_value, total = sums[:-1, :-1], sums[:-1, -1], sums[-1, -1]
    if _independent(products):  # then every smaller set is independent too, and one factor serves all
        explained = np.linalg.solve(np.linalg.cholesky(products), with_value) ** 2
        return list(np.maximum(total - np.cumsum(explained)[1:], 0.0))
    found = []
    for k in range(2, len(products) + 1):
        few = products[:k, :k]
        found.append(max(float(total - with_value[:k] @ np.linalg.solve(few, with_value[:k])), 0.0) if _independent(few) else None)
    return found


def adf_test(
    df: DataFrame,
    keys: Sequence[str],
    series_col: str,
    time_col: str,
    value_col: str,
) -> DataFrame:
    """ADF test (constant, lag order by AIC) of every series in long form.

    ``df`` holds one row per (keys, series, time) with a non-null value.  The
    result has one row per series: keys, series, ``n``, ``used_lag``,
    ``statistic``, ``p_value`` and ``stationarity``; short, constant or
    singular series get nulls.
    """
    group = [*keys, series_col]
    data = spread_by(df, group).where(F.col(value_col).isNotNull() & ~F.isnan(value_col)).select(
        *[c(k) for k in group], c(time_col).alias("__t"), F.col(value_col).cast("double").alias("__y")
    )
    order = order_window(group, "__t")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = data.select(
        *[c(k).alias(f"__k{i}") for i, k in enumerate(group)],
        F.row_number().over(order).alias("__row"),
        F.count(F.lit(1)).over(whole).alias("__n"),
        (F.col("__y") - F.avg("__y").over(whole)).alias("__yc"),
    )
    knames = [f"__k{i}" for i in range(len(group))]
    results = ["n", "used_lag", "statistic", "p_value"]

    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row per series; a batch may end within a series."""
        key, sums = None, None

        def result() -> tuple:
            lag, statistic = sums.solve()
            return (*key, sums.n, lag, statistic, None if statistic is None else adf_pvalue(statistic))

        for batch in batches:
            found = []
            values, starts = batch["__yc"].to_numpy(float), np.flatnonzero(batch["__row"].to_numpy() == 1)
            if sums is not None:
                sums.add(values[: starts[0] if len(starts) else len(values)])
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                if sums is not None:
                    found.append(result())
                key, sums = tuple(batch[knames].iloc[start]), LaggedSums(int(batch["__n"].iloc[start]))
                sums.add(values[start:end])
            yield pd.DataFrame(found, columns=[*knames, *results])
        if sums is not None:
            yield pd.DataFrame([result()], columns=[*knames, *results])

    key_ddl = ", ".join(f"{k} {df.schema[g].dataType.simpleString()}" for k, g in zip(knames, group))
    solved = rows.mapInPandas(test, f"{key_ddl}, n bigint, used_lag int, statistic double, p_value double").toDF(*group, *results)
    out = solved.select(
        *[c(k) for k in group],
        "n",
        F.col("used_lag").cast("int").alias("used_lag"),
        "statistic",
        "p_value",
    )
    return out.withColumn(
        "stationarity",
        F.when(F.col("p_value").isNull(), F.lit(None).cast("string"))
        .when(F.col("p_value") <= ADF_LEVEL, F.lit("stationary"))
        .otherwise(F.lit("non-stationary")),
    )


def adf_columns(df: DataFrame, names: Sequence[str], time_col: str = "Date", keys: Sequence[str] = ()) -> DataFrame:
    """ADF report of wide columns: one typed row per (keys, series)."""
    require_columns(df, [time_col, *keys, *names])
    long = df.select(
        *[c(k) for k in keys], c(time_col), *[c(n).cast("double").alias(n) for n in names]
    ).unpivot([*keys, time_col], list(names), "series", "value")
    return adf_test(long, list(keys), "series", time_col, "value")


def adf_display(report: DataFrame, names: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Display form: rows ``statistics``, ``p-value``, ``stationarity``; one text column per series."""
    rows = report.select(
        *[c(k) for k in keys],
        "series",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("pos"), F.lit("statistics").alias("info"), F.col("statistic").cast("string").alias("text")),
                F.struct(F.lit(1).alias("pos"), F.lit("p-value").alias("info"), F.col("p_value").cast("string").alias("text")),
                F.struct(F.lit(2).alias("pos"), F.lit("stationarity").alias("info"), F.col("stationarity").alias("text")),
            )
        ).alias("r"),
    )
    wide = (
        rows.groupBy(*[c(k) for k in keys], F.col("r.pos").alias("pos"), F.col("r.info").alias("info"))
        .pivot("series", list(names))
        .agg(F.first("r.text"))
    )
    return wide.orderBy(*[c(k) for k in keys], "pos").drop("pos")
