"""Jobs over daily bars: the current table, stores, scans, checks and per-ticker features.

Each ``run_*`` function takes the session and the folder of raw tables and
returns the job's result.  Per-ticker features partition their windows by
ticker, so any number of instruments is processed by one job; each ticker's
series is bounded by its number of trading days.  The ``*_SQL`` constants
state the same results in plain SQL over the raw tables, for testing.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.functions.calendar import calendar_columns
from barwise.functions.columns import flag, log_ratio, order_window, spread_by
from barwise.operators.align import assets_on_common_dates
from barwise.operators.ewm import Ewm, add_ewm
from barwise.operators.stats import adf_test
from barwise.operators import rolling as R
from barwise.operators.rolling import add_rolling
from barwise.operators.quantiles import add_rolling_quantiles
from barwise.operators.windows import add_columns, add_lags, add_moving_averages
from barwise.plans import scenarios as S
from barwise.plans.features import add_market_regimes, add_volume_features
from barwise.plans.inputs import daily_bars, output_dir, raw, refresh_bar_table, usable_daily
from barwise.sources import bars as B
from barwise.sources.bar_files import ingest_bar_files, write_ingested

log = logging.getLogger(__name__)

KEYS = ["ticker"]
TIME = "date"


def _current_bars_sql(interval: str) -> str:
    return f"""
usable AS (
    SELECT upper(trim(b.ticker, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS ticker, b.date,
           CASE WHEN isnan(b.open) THEN NULL ELSE b.open END AS open,
           CASE WHEN isnan(b.high) THEN NULL ELSE b.high END AS high,
           CASE WHEN isnan(b.low) THEN NULL ELSE b.low END AS low,
           CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AS close,
           CASE WHEN isnan(b.adj_close) THEN NULL ELSE b.adj_close END AS adj_close,
           b.volume, b.fetch_id, f.fetched_at
    FROM bars_raw b JOIN bar_fetches f ON b.fetch_id = f.fetch_id
    WHERE f.status = 'ok' AND f.interval = '{interval}' AND f.auto_adjust = false
),
current_bars AS (
    SELECT ticker, date, open, high, low, close, adj_close, volume, fetch_id
    FROM (SELECT *, row_number() OVER (PARTITION BY ticker, date
                                       ORDER BY fetched_at DESC, fetch_id DESC) AS rn
          FROM usable)
    WHERE rn = 1
)"""


# Common table expressions: usable daily deliveries and the current daily bars.
CURRENT_BARS_CTE = _current_bars_sql("1d")
CURRENT_BARS_SQL = f"WITH {CURRENT_BARS_CTE} SELECT * FROM current_bars"
CURRENT_WEEKLY_BARS_SQL = f"WITH {_current_bars_sql('1wk')} SELECT * FROM current_bars"

# Per-ticker log return over consecutive current bars.
LOG_RETURNS_CTE = f"""{CURRENT_BARS_CTE},
log_returns AS (
    SELECT ticker, date, adj_close,
           CASE WHEN prev <> 0 AND adj_close / prev > 0 THEN ln(adj_close / prev) END AS log_return
    FROM (SELECT *, lag(adj_close) OVER (PARTITION BY ticker ORDER BY date) AS prev FROM current_bars)
)"""
LOG_RETURNS_SQL = f"WITH {LOG_RETURNS_CTE} SELECT * FROM log_returns"


def run_current_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the current daily bar table (partitioned by ticker) and read it back."""
    return B.read_bar_table(spark, refresh_bar_table(spark, base_dir, "1d"))


def run_current_weekly_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the separate current weekly bar table and read it back."""
    return B.read_bar_table(spark, refresh_bar_table(spark, base_dir, "1wk"))


FIRST_WINS_SQL = f"""
WITH {CURRENT_BARS_CTE}
SELECT ticker, date, open, high, low, close, adj_close, volume, fetch_id
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at, fetch_id) AS rn FROM usable)
WHERE rn = 1
"""


def run_store_bars_first_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append every usable daily fetch, oldest first, to a first-wins store and read it.

    Fetches are appended in two groups (fetched before and after the median
    fetch time of the log) to exercise incremental appends; the store is the
    same for any grouping and a rerun appends nothing.
    """
    path = output_dir(spark, base_dir, "bar_store_first_wins")
    bars = usable_daily(spark, base_dir)
    cut = bars.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    if cut is None:
        B.append_first_wins(spark, bars, path)
    else:
        B.append_first_wins(spark, bars.where(F.col("fetched_at") <= F.lit(cut)), path)
        B.append_first_wins(spark, bars.where(F.col("fetched_at") > F.lit(cut)), path)
    return B.read_bar_table(spark, path)


STORED_FILE_NAMES_SQL = """
WITH names AS (
    SELECT fetch_id,
           replace(replace(ticker || '_' || strftime(range_start, '%Y-%m-%d') || '_'
                           || strftime(range_end, '%Y-%m-%d'), '^', ''), '=', '_') || '.csv' AS file_name
    FROM bar_fetches WHERE status = 'ok'
)
SELECT n.fetch_id, n.file_name,
       EXISTS (SELECT 1 FROM bar_files f WHERE f.path = 'data/raw/' || n.file_name) AS stored
FROM names n
"""


def run_stored_file_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.stored_file_names(raw(spark, base_dir, "bar_fetches"), raw(spark, base_dir, "bar_files"))


# Requested tickers of the ticker scan, as typed by a user.
SCAN_REQUEST = ("^MKTX", "crd=f", "LCY=X ", "NONE9.SA")

SCAN_TICKERS_SQL = f"""
WITH {CURRENT_BARS_CTE}
SELECT ticker, date, adj_close, volume FROM current_bars
WHERE ticker IN ('^MKTX', 'CRD=F', 'LCY=X', 'NONE9.SA')
  AND date >= DATE '{S.HISTORY_START}' AND date < DATE '{S.HISTORY_END}'
"""


def run_scan_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scan the requested tickers over the default range; report those without rows."""
    rows = B.scan_tickers(daily_bars(spark, base_dir), SCAN_REQUEST)
    for r in B.tickers_without_rows(spark, rows, SCAN_REQUEST).collect():
        log.warning("ticker %r returned no rows; skipped", r["ticker"])
    return rows


MISSING_TICKERS_SQL = f"""
WITH {CURRENT_BARS_CTE},
listed AS (SELECT DISTINCT upper(trim(ticker, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS ticker FROM instruments),
missing AS (SELECT ticker FROM listed WHERE ticker NOT IN (SELECT ticker FROM current_bars)),
hist AS (
    SELECT upper(trim(ticker, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS ticker, count(*) AS fetches,
           arg_max(status, (fetched_at, fetch_id)) AS last_status
    FROM bar_fetches GROUP BY 1
)
SELECT m.ticker, coalesce(h.fetches, 0) AS fetches, h.last_status
FROM missing m LEFT JOIN hist h USING (ticker)
"""


def run_missing_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.missing_tickers(raw(spark, base_dir, "instruments"), raw(spark, base_dir, "bar_fetches"), daily_bars(spark, base_dir))


BAR_QUALITY_SQL = f"""
WITH {CURRENT_BARS_CTE},
counts AS (
    SELECT ticker, count(*) AS rows,
           count(*) FILTER (WHERE adj_close IS NULL) AS null_price,
           count(*) FILTER (WHERE adj_close = 0) AS zero_price,
           count(*) FILTER (WHERE adj_close < 0) AS negative_price,
           count(*) FILTER (WHERE volume IS NULL OR volume <= 0) AS bad_volume,
           count(*) FILTER (WHERE dayofweek(date) IN (0, 6)) AS weekend
    FROM current_bars GROUP BY ticker
),
repeats AS (
    SELECT ticker, count(*) AS repeated_dates
    FROM (SELECT ticker, fetch_id, date FROM usable GROUP BY ALL HAVING count(*) > 1)
    GROUP BY ticker
)
SELECT c.*, coalesce(r.repeated_dates, 0) AS repeated_dates,
       c.null_price = 0 AND c.zero_price = 0 AS passes
FROM counts c LEFT JOIN repeats r USING (ticker)
"""


def run_bar_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.bar_quality_report(daily_bars(spark, base_dir), usable_daily(spark, base_dir))


HEAD_ROWS_SQL = f"""
WITH {CURRENT_BARS_CTE}
SELECT * FROM (
    SELECT ticker, date, adj_close, volume,
           CAST(row_number() OVER (PARTITION BY ticker ORDER BY date) AS INTEGER) AS row_number
    FROM current_bars)
WHERE row_number <= 5
"""


def head_rows(bars: DataFrame, n: int = 5, keys=KEYS, time_col: str = TIME) -> DataFrame:
    """First ``n`` rows of each series in time order, numbered from 1.

    ``row_number() <= n`` is planned as a per-group limit that is applied
    before the shuffle, so each task sends at most ``n`` rows per series.
    """
    rn = F.row_number().over(order_window(keys, time_col))
    return (
        bars.select(*keys, time_col, "adj_close", "volume", rn.alias("row_number"))
        .where(F.col("row_number") <= n)
        .withColumn("row_number", F.col("row_number").cast("int"))
    )


def run_head_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return head_rows(daily_bars(spark, base_dir))


def log_returns(bars: DataFrame, keys=KEYS, time_col: str = TIME) -> DataFrame:
    """Per-series ``ln(adj_close / previous adj_close)`` over consecutive rows."""
    prev = F.lag("adj_close", 1).over(order_window(keys, time_col))
    return bars.select(*keys, time_col, "adj_close", log_ratio(F.col("adj_close"), prev).alias("log_return"))


def run_log_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_returns(daily_bars(spark, base_dir))


LAG_FEATURES_SQL = f"""
WITH {LOG_RETURNS_CTE}
SELECT ticker, date, log_return,
       lag(log_return, 1) OVER w AS log_return_lag_1,
       lag(log_return, 5) OVER w AS log_return_lag_5,
       lag(log_return, 22) OVER w AS log_return_lag_22
FROM log_returns WINDOW w AS (PARTITION BY ticker ORDER BY date)
"""


def run_lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    rets = log_returns(spread_by(daily_bars(spark, base_dir), KEYS)).drop("adj_close")
    return add_lags(rets, ["log_return"], list(S.DEFAULT_LAGS), KEYS, TIME)


RETURN_ABOVE_AVERAGE_SQL = f"""
WITH {CURRENT_BARS_CTE},
kept AS (SELECT * FROM current_bars WHERE volume > 0),
r AS (
    SELECT ticker, date,
           CASE WHEN prev <> 0 AND adj_close / prev > 0 THEN ln(adj_close / prev) END AS log_return
    FROM (SELECT *, lag(adj_close) OVER (PARTITION BY ticker ORDER BY date) AS prev FROM kept)
),
m AS (
    SELECT *, CASE WHEN count(log_return) OVER w = 22 THEN CASE WHEN min(log_return) OVER w = max(log_return) OVER w
                THEN log_return ELSE round(avg(log_return) OVER w, 12) END END AS ma_22
    FROM r WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 21 PRECEDING AND CURRENT ROW)
)
SELECT ticker, date, log_return, ma_22, CAST(log_return > ma_22 AS INTEGER) AS above_ma_22
FROM m WHERE log_return IS NOT NULL AND ma_22 IS NOT NULL
"""


def return_above_average(bars: DataFrame, window: int = 22, keys=KEYS, time_col: str = TIME) -> DataFrame:
    """Log return over rows with positive volume and whether it beats its rolling mean."""
    kept = bars.where(F.col("volume") > 0)
    rets = log_returns(kept, keys, time_col).drop("adj_close")
    ma = f"ma_{window}"
    out = add_rolling(rets, [R.mean("log_return", window, ma)], keys, time_col)
    out = add_columns(out, [flag(F.col("log_return") > F.col(ma)).alias(f"above_ma_{window}")])
    return out.where(F.col("log_return").isNotNull() & F.col(ma).isNotNull())


def run_return_above_average(spark: SparkSession, base_dir: str) -> DataFrame:
    return return_above_average(daily_bars(spark, base_dir))


# Means of constant windows are the value itself; other means carry 12 decimals.
MOVING_AVERAGES_SQL = f"""
WITH {LOG_RETURNS_CTE},
m AS (
    SELECT ticker, date, log_return,
           CASE WHEN count(log_return) OVER w5 = 5 THEN CASE WHEN min(log_return) OVER w5 = max(log_return) OVER w5 THEN log_return ELSE round(avg(log_return) OVER w5, 12) END END AS ma5,
           CASE WHEN count(log_return) OVER w22 = 22 THEN CASE WHEN min(log_return) OVER w22 = max(log_return) OVER w22 THEN log_return ELSE round(avg(log_return) OVER w22, 12) END END AS ma22,
           CASE WHEN count(log_return) OVER w63 = 63 THEN CASE WHEN min(log_return) OVER w63 = max(log_return) OVER w63 THEN log_return ELSE round(avg(log_return) OVER w63, 12) END END AS ma63
    FROM log_returns
    WINDOW w5 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
           w22 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 21 PRECEDING AND CURRENT ROW),
           w63 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 62 PRECEDING AND CURRENT ROW)
)
SELECT ticker, date, log_return, ma5 AS log_return_ma_5, ma22 AS log_return_ma_22, ma63 AS log_return_ma_63,
       CAST(coalesce(log_return > ma5, false) AS INTEGER) AS log_return_above_ma_5,
       CAST(coalesce(log_return > ma22, false) AS INTEGER) AS log_return_above_ma_22,
       CAST(coalesce(log_return > ma63, false) AS INTEGER) AS log_return_above_ma_63,
       ma5 - ma63 AS log_return_spread_ma_5_63
FROM m
"""


def run_moving_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    rets = log_returns(spread_by(daily_bars(spark, base_dir), KEYS)).drop("adj_close")
    return add_moving_averages(rets, ["log_return"], list(S.WINDOWS), KEYS, TIME)


def volume_features(bars: DataFrame, keys=KEYS, time_col: str = TIME) -> DataFrame:
    """Log-volume signals over rows with positive volume."""
    kept = bars.where(F.col("volume") > 0).select(*keys, time_col, F.log(F.col("volume")).alias("log_volume"))
    return add_volume_features(kept, "log_volume", keys, time_col)


def run_volume_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return volume_features(spread_by(daily_bars(spark, base_dir), KEYS))


CALENDAR_FEATURES_SQL = f"""
WITH {CURRENT_BARS_CTE}
SELECT date, CAST(month(date) AS INTEGER) AS month, CAST((dayofweek(date) + 6) % 7 AS INTEGER) AS weekday,
       CAST(quarter(date) AS INTEGER) AS quarter, CAST(date = last_day(date) AS INTEGER) AS is_month_end,
       sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos
FROM (SELECT DISTINCT date FROM current_bars)
"""


def run_calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    dates = daily_bars(spark, base_dir).select("date").distinct()
    return dates.select("date", *calendar_columns(F.col("date")))


def ewm_volatility(rets: DataFrame, spans=S.WINDOWS, keys=KEYS, time_col: str = TIME, col: str = "log_return") -> DataFrame:
    """Annualised bias-corrected EWM volatility of a return column, gated on ``span`` values."""
    specs = [Ewm(col, w, "std", f"{col}_vol_{w}", w, math.sqrt(252.0)) for w in spans]
    return add_ewm(rets, specs, keys, time_col)


def run_ewm_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    rets = log_returns(spread_by(daily_bars(spark, base_dir), KEYS)).drop("adj_close")
    return ewm_volatility(rets)


def vol_quartile_regimes(rets: DataFrame, keys=KEYS, time_col: str = TIME) -> DataFrame:
    """High/low regime flags of the 63-span volatility against its rolling one-year quartiles."""
    vol = ewm_volatility(rets, (63,), keys, time_col).select(
        *keys, time_col, F.col("log_return_vol_63").alias("vol_63")
    )
    q = add_rolling_quantiles(vol, {"q25": ("vol_63", 0.25), "q75": ("vol_63", 0.75)}, keys, time_col)
    return q.select(
        *keys,
        time_col,
        "vol_63",
        "q25",
        "q75",
        flag(F.col("vol_63") > F.col("q75")).alias("high_vol_regime"),
        flag(F.col("vol_63") < F.col("q25")).alias("low_vol_regime"),
    )


def run_vol_quartile_regimes(spark: SparkSession, base_dir: str) -> DataFrame:
    rets = log_returns(spread_by(daily_bars(spark, base_dir), KEYS)).drop("adj_close")
    return vol_quartile_regimes(rets)


VIX_REGIMES_SQL = f"""
WITH {CURRENT_BARS_CTE},
v AS (
    SELECT date, adj_close AS vix,
           last_value(adj_close IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled,
           lag(adj_close) OVER (ORDER BY date) AS prev
    FROM current_bars WHERE ticker = '^VOLX'
),
f AS (SELECT *, lag(filled) OVER (ORDER BY date) AS prev_filled FROM v)
SELECT date, vix,
       CAST(coalesce(vix < 15, false) AS INTEGER) AS vix_regime_low,
       CAST(coalesce(vix > 25, false) AS INTEGER) AS vix_regime_high,
       CAST(coalesce(CASE WHEN prev_filled <> 0 THEN filled / prev_filled - 1 > 0.2 END, false)
            OR coalesce(prev_filled = 0 AND filled > 0, false) AS INTEGER) AS vix_spike,
       CAST(coalesce(CASE WHEN prev <> 0 AND vix / prev > 0 THEN ln(vix / prev) < -0.15 END, false) AS INTEGER)
           AS vix_calm_down
FROM f
"""


def run_vix_regimes(spark: SparkSession, base_dir: str) -> DataFrame:
    vix = (
        daily_bars(spark, base_dir)
        .where(F.col("ticker") == S.VOLATILITY_INDEX)
        .select("date", F.col("adj_close").alias("vix"))
    )
    return add_market_regimes(vix, "vix", vix_logret_col="__none", keys=[], time_col="date")


def pairwise_correlations(bars: DataFrame, assets=tuple(S.MARKET_SERIES), window: int = 63) -> DataFrame:
    """Rolling return correlation of every pair of assets on their common dates, in long form."""
    names = {t: f"p{i}" for i, t in enumerate(assets)}
    common = assets_on_common_dates(bars, names)
    w = Window.orderBy("date")
    rets = common.select(
        "date", *[log_ratio(F.col(n), F.lag(n, 1).over(w)).alias(f"r_{n}") for n in names.values()]
    )
    pairs = [(a, b) for i, a in enumerate(assets) for b in assets[i + 1:]]
    corr = add_rolling(
        rets, [R.corr(f"r_{names[a]}", f"r_{names[b]}", window, f"c{k}") for k, (a, b) in enumerate(pairs)], [], "date"
    )
    long = corr.select(
        "date",
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"c{k}").alias(f"corr_{window}")) for k, (a, b) in enumerate(pairs)])
        ).alias("p"),
    )
    return long.select("date", "p.*")


def run_pairwise_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    return pairwise_correlations(daily_bars(spark, base_dir))


def adf_statistics(bars: DataFrame, keys=KEYS, time_col: str = TIME) -> DataFrame:
    """ADF test of each series' log price (positive prices) and its non-null log returns."""
    rets = log_returns(bars, keys, time_col)
    prices = rets.where(F.col("adj_close") > 0).select(
        *keys, time_col, F.lit("log_price").alias("series"), F.log("adj_close").alias("value")
    )
    returns = rets.where(F.col("log_return").isNotNull()).select(
        *keys, time_col, F.lit("log_return").alias("series"), F.col("log_return").alias("value")
    )
    return adf_test(prices.unionByName(returns), keys, "series", time_col, "value")


def run_adf_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    return adf_statistics(daily_bars(spark, base_dir))


INGEST_BAR_FILES_SQL = """
WITH files AS (
    SELECT path, list_transform(string_split(body, chr(10)), lambda x: rtrim(x, chr(13))) AS lines FROM bar_files
),
headed AS (
    SELECT path, lines, string_split(lines[1], ',') AS header,
           CASE WHEN starts_with(lines[1], 'Price') THEN 3 ELSE 1 END AS skip
    FROM files
),
numbered AS (
    SELECT path, header, skip, unnest(lines) AS line, unnest(generate_series(0, len(lines) - 1)) AS line_no
    FROM headed
),
cells AS (
    SELECT path, line_no, string_split(line, ',') AS cell, header
    FROM numbered WHERE line_no >= skip AND length(trim(line)) > 0
),
texts AS (
    SELECT path, line_no,
           nullif(cell[CASE WHEN coalesce(list_position(header, 'Date'), 0) = 0 THEN 1
                            ELSE list_position(header, 'Date') END], '') AS d,
           nullif(cell[coalesce(list_position(header, 'Open'), 0)], '') AS o,
           nullif(cell[coalesce(list_position(header, 'High'), 0)], '') AS h,
           nullif(cell[coalesce(list_position(header, 'Low'), 0)], '') AS l,
           nullif(cell[coalesce(list_position(header, 'Close'), 0)], '') AS c,
           nullif(cell[coalesce(list_position(header, 'Adj Close'), 0)], '') AS a,
           nullif(cell[coalesce(list_position(header, 'Volume'), 0)], '') AS v
    FROM cells
),
typed AS (
    SELECT path, line_no, TRY_CAST(d AS DATE) AS date,
           TRY_CAST(o AS DOUBLE) AS open, TRY_CAST(h AS DOUBLE) AS high, TRY_CAST(l AS DOUBLE) AS low,
           TRY_CAST(c AS DOUBLE) AS close, TRY_CAST(a AS DOUBLE) AS adj_close, TRY_CAST(v AS BIGINT) AS volume,
           o, h, l, c, a, v
    FROM texts
),
good AS (
    SELECT * FROM typed
    WHERE date IS NOT NULL AND (o IS NULL OR open IS NOT NULL) AND (h IS NULL OR high IS NOT NULL)
      AND (l IS NULL OR low IS NOT NULL) AND (c IS NULL OR close IS NOT NULL)
      AND (a IS NULL OR adj_close IS NOT NULL) AND (v IS NULL OR volume IS NOT NULL)
)
SELECT path, regexp_extract(path, '([^/]+)_[^_/]+_[^_/]+\\.csv$', 1) AS ticker, date,
       open, high, low, close, adj_close, volume
FROM (SELECT *, row_number() OVER (PARTITION BY path, date ORDER BY line_no DESC) AS rn FROM good)
WHERE rn = 1
"""


def run_ingest_bar_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse the stored CSV files, write typed bars and quarantined lines, read the bars back."""
    bars, quarantine = ingest_bar_files(raw(spark, base_dir, "bar_files"))
    bars_path = output_dir(spark, base_dir, "ingested_bars")
    write_ingested(bars, quarantine, bars_path, output_dir(spark, base_dir, "ingest_quarantine"))
    out = spark.read.parquet(bars_path)
    return out.select("path", F.col("ticker").cast("string"), "date", "open", "high", "low", "close", "adj_close", "volume")


PRICE_REVISIONS_SQL = f"""
WITH {CURRENT_BARS_CTE},
per_fetch AS (SELECT DISTINCT ticker, date, fetch_id, fetched_at, adj_close FROM usable)
SELECT ticker, date, count(*) AS fetches,
       arg_min_null(adj_close, (fetched_at, fetch_id)) AS first_adj_close,
       arg_max_null(adj_close, (fetched_at, fetch_id)) AS last_adj_close,
       CASE WHEN arg_min_null(adj_close, (fetched_at, fetch_id)) <> 0
            THEN arg_max_null(adj_close, (fetched_at, fetch_id)) / arg_min_null(adj_close, (fetched_at, fetch_id)) END
           AS revision_ratio
FROM per_fetch GROUP BY ticker, date HAVING count(*) > 1
"""


def price_revisions(usable: DataFrame) -> DataFrame:
    """Per (ticker, date) delivered by several fetches: first and last adjusted close and their ratio.

    Later fetches carry dividends applied after earlier ones, so the ratio
    audits how much adjusted history was revised.  One partial aggregation.
    """
    per = usable.select("ticker", "date", "fetch_id", "fetched_at", "adj_close")
    key = F.struct("fetched_at", "fetch_id", "adj_close")
    agg = per.groupBy("ticker", "date").agg(
        F.count_distinct("fetch_id").alias("fetches"), F.min(key).alias("first"), F.max(key).alias("last")
    )
    return agg.where(F.col("fetches") > 1).select(
        "ticker",
        "date",
        F.col("fetches").cast("bigint").alias("fetches"),
        F.col("first.adj_close").alias("first_adj_close"),
        F.col("last.adj_close").alias("last_adj_close"),
        F.try_divide(F.col("last.adj_close"), F.when(F.col("first.adj_close") != 0, F.col("first.adj_close"))).alias(
            "revision_ratio"
        ),
    )


def run_price_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_revisions(usable_daily(spark, base_dir))
