"""Jobs over macro indicators: current values, selection, month-end resampling, as-of alignment.

Indicator tables are small next to the bar tables (their size depends on the
number of series, not on the number of instruments), but every step is still
a distributed aggregation or equi-join; nothing is collected except the short
list of requested names.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.operators.align import asof_join, month_end_resample
from barwise.operators.windows import change_event_col
from barwise.plans import scenarios as S
from barwise.plans.bar_jobs import CURRENT_BARS_CTE
from barwise.plans.inputs import daily_bars, latest_indicators, raw
from barwise.sources.indicators import POLICY_RATE, scan_indicators, warn_unmatched

log = logging.getLogger(__name__)

# Current value per series and reference date: latest release, non-null first, then larger.
LATEST_CTE = """
latest AS (
    SELECT o.code, c.name, o.ref_date, o.value, o.published_at
    FROM (SELECT *, row_number() OVER (PARTITION BY code, ref_date
                                       ORDER BY published_at DESC, (value IS NOT NULL) DESC, value DESC) AS rn
          FROM indicator_obs) o
    LEFT JOIN indicator_catalog c USING (code)
    WHERE o.rn = 1
)"""
LATEST_INDICATOR_VALUES_SQL = f"WITH {LATEST_CTE} SELECT * FROM latest"


def run_latest_indicator_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_indicators(spark, base_dir)


# Named series of the indicator scan (one deliberately unknown) and its range.
SCAN_NAMES = ("Selic", "cpi_index", "no_such_series")
SCAN_START, SCAN_END = S.DATASET_START, S.DATASET_END

SCAN_INDICATORS_SQL = f"""
WITH {LATEST_CTE}
SELECT name, ref_date, value FROM latest
WHERE name IN ('Selic', 'cpi_index', 'no_such_series')
  AND ref_date >= DATE '{SCAN_START}' AND ref_date < DATE '{SCAN_END}'
"""


def run_scan_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the requested series in range; unknown names are reported and skipped."""
    catalog = raw(spark, base_dir, "indicator_catalog")
    warn_unmatched(spark, catalog, SCAN_NAMES)
    return scan_indicators(latest_indicators(spark, base_dir), catalog, SCAN_NAMES, SCAN_START, SCAN_END)


def _not_policy_rate() -> F.Column:
    return F.coalesce(F.lower(F.col("name")), F.lit("")) != POLICY_RATE


def _is_policy_rate() -> F.Column:
    return F.lower(F.col("name")) == POLICY_RATE


MONTH_END_CTE = """
monthly_src AS (SELECT * FROM latest WHERE coalesce(lower(name), '') <> 'selic'),
months AS (
    SELECT code, unnest(generate_series(date_trunc('month', min(ref_date)), date_trunc('month', max(ref_date)),
                                        INTERVAL 1 MONTH)) AS m
    FROM monthly_src GROUP BY code
),
month_vals AS (
    SELECT code, last_day(ref_date) AS month_end, arg_max(value, ref_date) AS value
    FROM monthly_src WHERE value IS NOT NULL GROUP BY ALL
),
month_end AS (
    SELECT m.code, CAST(last_day(m.m) AS DATE) AS month_end, v.value
    FROM months m LEFT JOIN month_vals v ON m.code = v.code AND CAST(last_day(m.m) AS DATE) = v.month_end
)"""
MONTH_END_RESAMPLE_SQL = f"WITH {LATEST_CTE}, {MONTH_END_CTE} SELECT * FROM month_end"


def month_end_series(latest: DataFrame) -> DataFrame:
    """Month-end values of every series not treated as the daily policy rate."""
    return month_end_resample(latest.where(_not_policy_rate()), ["code"], "ref_date", "value")


def run_month_end_resample(spark: SparkSession, base_dir: str) -> DataFrame:
    return month_end_series(latest_indicators(spark, base_dir))


def market_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trading dates of the market index."""
    return daily_bars(spark, base_dir).where(F.col("ticker") == S.MARKET_INDEX).select("date")


ASOF_DAILY_SQL = f"""
WITH {CURRENT_BARS_CTE}, {LATEST_CTE},
dates AS (SELECT date FROM current_bars WHERE ticker = '^MKTX'),
rate AS (SELECT ref_date, value FROM latest WHERE lower(name) = 'selic')
SELECT d.date, r.value AS selic FROM dates d ASOF LEFT JOIN rate r ON d.date >= r.ref_date
"""


def run_asof_daily_indicator(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policy rate as of every trading date of the market index."""
    latest = latest_indicators(spark, base_dir)
    rate = latest.where(_is_policy_rate()).select("ref_date", "value")
    out = asof_join(market_dates(spark, base_dir), rate, "date", "ref_date", ["value"])
    return out.select("date", F.col("value").alias("selic"))


INDICATORS_ON_TRADING_DAYS_CTE = f"""{CURRENT_BARS_CTE}, {LATEST_CTE}, {MONTH_END_CTE},
dates AS (SELECT date FROM current_bars WHERE ticker = '^MKTX'),
obs AS (
    SELECT code, ref_date AS obs_date, value FROM latest WHERE lower(name) = 'selic'
    UNION ALL
    SELECT code, month_end AS obs_date, value FROM month_end
),
grid AS (SELECT d.date, c.code, c.name FROM dates d CROSS JOIN indicator_catalog c),
on_days AS (
    SELECT g.date, g.code, g.name, o.value
    FROM grid g ASOF LEFT JOIN obs o ON g.code = o.code AND g.date >= o.obs_date
)"""
INDICATORS_ON_TRADING_DAYS_SQL = f"WITH {INDICATORS_ON_TRADING_DAYS_CTE} SELECT * FROM on_days"


def indicators_on_days(spark: SparkSession, dates: DataFrame, latest: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every catalog series on every date: daily as-of for the policy rate, month-end as-of otherwise."""
    daily = latest.where(_is_policy_rate()).select("code", F.col("ref_date").alias("obs_date"), "value")
    monthly = month_end_series(latest).select("code", F.col("month_end").alias("obs_date"), "value")
    obs = daily.unionByName(monthly)
    series = catalog.select("code", "name")
    obs = obs.join(series, "code", "left_semi")
    grid = asof_join(dates, obs, "date", "obs_date", ["value"], by=["code"], series=series)
    return grid.join(series, "code", "left").select("date", "code", "name", "value")


def run_indicators_on_trading_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators_on_days(
        spark, market_dates(spark, base_dir), latest_indicators(spark, base_dir), raw(spark, base_dir, "indicator_catalog")
    )


INDICATOR_CHANGE_EVENTS_SQL = f"""
WITH {INDICATORS_ON_TRADING_DAYS_CTE}
SELECT date, code, name, value,
       CASE WHEN value = lag(value) OVER (PARTITION BY code ORDER BY date) THEN 0 ELSE 1 END AS event
FROM on_days
"""


def run_indicator_change_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series, 1 on trading days whose aligned value differs from the previous day's."""
    days = run_indicators_on_trading_days(spark, base_dir)
    return days.select("*", change_event_col("value", ["code"], "date").alias("event"))


INDICATORS_AS_PUBLISHED_SQL = f"""
WITH {CURRENT_BARS_CTE},
dates AS (SELECT date FROM current_bars WHERE ticker = '^MKTX'),
known AS (
    SELECT d.date, o.*, row_number() OVER (PARTITION BY d.date, o.code ORDER BY o.ref_date DESC, o.published_at DESC,
                                           (o.value IS NOT NULL) DESC, o.value DESC) AS rn
    FROM dates d JOIN indicator_obs o ON o.published_at < d.date
)
SELECT d.date, c.code, c.name, k.value, k.ref_date, k.published_at
FROM dates d CROSS JOIN indicator_catalog c LEFT JOIN known k ON k.date = d.date AND k.code = c.code AND k.rn = 1
"""


def indicators_as_published(dates: DataFrame, observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every catalog series on every date, as it was known when that date began.

    Of the observations published before the date, the one with the latest
    reference date counts, in its latest release.  What is known changes only
    on the day after a publication, so later releases change no earlier row.
    """
    release = F.struct("ref_date", "published_at", F.col("value").isNotNull().alias("has_value"), "value")
    daily = observations.groupBy("code", F.date_add(F.to_date("published_at"), 1).alias("known_from")).agg(F.max(release).alias("best"))
    so_far = Window.partitionBy("code").orderBy("known_from").rowsBetween(Window.unboundedPreceding, 0)
    known = daily.select("code", "known_from", F.max("best").over(so_far).alias("best"))
    known = known.select("code", "known_from", "best.value", "best.ref_date", "best.published_at")
    series = catalog.select("code", "name")
    grid = asof_join(dates, known.join(series, "code", "left_semi"), "date", "known_from", ["value", "ref_date", "published_at"], by=["code"], series=series)
    return grid.join(series, "code").select("date", "code", "name", "value", "ref_date", "published_at")


def run_indicators_as_published(spark: SparkSession, base_dir: str) -> DataFrame:
    """Macro values that were already published on each trading date of the market index."""
    return indicators_as_published(market_dates(spark, base_dir), raw(spark, base_dir, "indicator_obs"), raw(spark, base_dir, "indicator_catalog"))
