"""One consistent price history per ticker from many deliveries of adjusted prices.

A delivery adjusts its prices for the dividends known on its day, so prices of
two deliveries lie on different bases.  Taking the latest price of each date
puts a false return where one delivery ends and another begins.  Here a return
always compares two prices of one delivery, and prices are chained backwards
from the latest one by these returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.functions.columns import log_ratio, order_window, part_count, running, spread_by
from barwise.plans.bar_jobs import CURRENT_BARS_CTE
from barwise.plans.inputs import usable_daily

SPLICED_PRICES_SQL = f"""
WITH {CURRENT_BARS_CTE},
prices AS (SELECT DISTINCT ticker, date, fetch_id, fetched_at, adj_close FROM usable WHERE adj_close > 0 AND isfinite(adj_close)),
dates AS (
    SELECT ticker, date, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS before,
           arg_max(adj_close, (fetched_at, fetch_id)) AS latest
    FROM prices GROUP BY ticker, date
),
returns AS (
    SELECT now.ticker, now.date, arg_max(ln(now.adj_close / past.adj_close), (now.fetched_at, now.fetch_id)) AS log_return
    FROM dates JOIN prices now ON now.ticker = dates.ticker AND now.date = dates.date
    JOIN prices past ON past.ticker = now.ticker AND past.fetch_id = now.fetch_id AND past.date = dates.before
    GROUP BY now.ticker, now.date
),
segments AS (
    SELECT ticker, date, latest, log_return,
           CAST(sum(CASE WHEN log_return IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY ticker ORDER BY date) AS INTEGER) AS segment
    FROM dates LEFT JOIN returns USING (ticker, date)
)
SELECT ticker, date,
       last_value(latest) OVER whole / exp(coalesce(sum(log_return) OVER later, 0)) AS price, log_return, segment
FROM segments
WINDOW whole AS (PARTITION BY ticker, segment ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING),
       later AS (PARTITION BY ticker, segment ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
"""


def spliced_prices(deliveries: DataFrame) -> DataFrame:
    """Returns and chained prices of every ticker: ``ticker, date, price, log_return, segment``.

    ``deliveries`` needs ``ticker, date, fetch_id, fetched_at`` and
    ``adj_close``; rows whose price is null, not finite or not above 0 are left
    out.  The return of a date comes from the latest delivery that also holds
    the ticker's date before.  Where none does, it is null and a new segment
    begins, whose prices cannot be compared with those before.

    Deliveries are spread by ticker and fetch, so a ticker with many of them
    is shared by many tasks; only one row per date is ordered by ticker.  The
    number of parts grows with the deliveries, so that each fits in memory.
    """
    delivery, parts = ["ticker", "fetch_id"], part_count(deliveries)
    usable = spread_by(deliveries.where("adj_close > 0 and adj_close < double('infinity')"), delivery, parts)
    prices = usable.groupBy(*delivery, "date").agg(F.max("fetched_at").alias("fetched_at"), F.max("adj_close").alias("adj_close"))
    by_date = order_window(delivery, "date")
    before = F.lag("date").over(by_date)
    steps = prices.withColumns({"before": before, "step": log_ratio(F.col("adj_close"), F.lag("adj_close").over(by_date))})
    # A delivery that holds the ticker's date before has the largest ``before`` of all.
    best = spread_by(steps, ["ticker", "date"], parts).groupBy("ticker", "date").agg(
        F.max(F.struct("fetched_at", "fetch_id", "adj_close")).alias("latest"),
        F.max(F.when(F.col("before").isNotNull(), F.struct("before", "fetched_at", "fetch_id", "step"))).alias("best"),
    )
    best = spread_by(best, ["ticker"], parts)
    same = F.col("best.before") == F.lag("date").over(order_window(["ticker"], "date"))
    returns = best.select("ticker", "date", F.col("latest.adj_close").alias("latest"), F.when(same, F.col("best.step")).alias("log_return"))
    breaks = F.sum(F.col("log_return").isNull().cast("int")).over(running(["ticker"], "date"))
    backwards = Window.partitionBy("ticker", "segment").orderBy(F.desc("date"))
    later = F.sum("log_return").over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    price = F.first("latest").over(backwards) * F.exp(-F.coalesce(later, F.lit(0.0)))
    return returns.withColumn("segment", breaks.cast("int")).select("ticker", "date", price.alias("price"), "log_return", "segment")


def run_spliced_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adjusted daily prices of every ticker on one basis."""
    return spliced_prices(usable_daily(spark, base_dir))
