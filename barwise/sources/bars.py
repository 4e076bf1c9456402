"""Daily and weekly bar tables built from raw provider deliveries.

Every delivered bar belongs to one fetch.  A bar is *usable* when its fetch
succeeded, has the requested interval and carries unadjusted prices.  The
current table keeps one bar per (ticker, date): the one from the latest
fetch, so re-downloads with revised adjusted prices replace older values.

Resolution is a single partial aggregation ``max(struct(fetched_at,
fetch_id, values...))`` on (ticker, date): rows are combined map-side before
the shuffle, so a ticker that is re-fetched on every run (and therefore holds
a large share of all raw rows) costs one small record per date and task, not
one per delivered copy.

The table of all tickers spreads the deliveries by ticker and date before that,
because there few rows can be combined and large splits would be sorted whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from barwise.functions.columns import normalize_ticker, null_if_nan, clustered

PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")

BAR_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("fetch_id", T.LongType()),
    ]
)
BAR_COLUMNS = tuple(f.name for f in BAR_SCHEMA.fields)

# Defaults of a ticker scan: first and (exclusive) last date of the history.
DEFAULT_START = "2015-01-01"
DEFAULT_END = "2025-11-13"


def usable_fetches(bar_fetches: DataFrame, interval: str = "1d") -> DataFrame:
    """Successful fetches of one interval whose prices are not auto-adjusted."""
    return bar_fetches.where(
        (F.col("status") == "ok")
        & (F.col("interval") == interval)
        & (F.col("auto_adjust") == F.lit(False))
    ).select("fetch_id", "fetched_at")


def usable_bars(bars_raw: DataFrame, bar_fetches: DataFrame, interval: str = "1d") -> DataFrame:
    """Raw bars of usable fetches, ticker normalised and NaN prices as NULL.

    Carries ``fetched_at`` of the delivering fetch for recency decisions.
    The fetch log is joined by key; Spark's adaptive planner broadcasts it at
    run time only when its measured size is below the broadcast threshold.
    """
    fetches = usable_fetches(bar_fetches, interval)
    return bars_raw.join(fetches, "fetch_id", "inner").select(
        normalize_ticker(F.col("ticker")).alias("ticker"),
        F.col("date"),
        *[null_if_nan(F.col(p)).alias(p) for p in PRICE_COLUMNS],
        F.col("volume").cast("bigint").alias("volume"),
        F.col("fetch_id"),
        F.col("fetched_at"),
    )


def resolve_bars(bars: DataFrame, latest: bool = True) -> DataFrame:
    """One bar per (ticker, date) from the latest (or earliest) fetch.

    Ties on ``fetched_at`` go to the larger (or smaller) ``fetch_id``; exact
    repeated rows inside a fetch collapse because they share the whole struct.
    """
    pick = F.max if latest else F.min
    best = pick(
        F.struct(
            F.col("fetched_at"),
            F.col("fetch_id"),
            *[F.col(p) for p in PRICE_COLUMNS],
            F.col("volume"),
        )
    ).alias("best")
    return bars.groupBy("ticker", "date").agg(best).select(
        "ticker",
        "date",
        *[F.col(f"best.{p}").alias(p) for p in PRICE_COLUMNS],
        F.col("best.volume").alias("volume"),
        F.col("best.fetch_id").alias("fetch_id"),
    )


def current_bars(bars_raw: DataFrame, bar_fetches: DataFrame, interval: str = "1d") -> DataFrame:
    """Current bar per (ticker, date): latest usable delivery of the interval wins."""
    return resolve_bars(usable_bars(bars_raw, bar_fetches, interval), latest=True)


def current_weekly_bars(bars_raw: DataFrame, bar_fetches: DataFrame) -> DataFrame:
    """Current weekly bars, kept apart so weekly and daily bars never mix."""
    return current_bars(bars_raw, bar_fetches, interval="1wk")


def write_bar_table(bars: DataFrame, path: str) -> None:
    """Overwrite a bar table at ``path``, clustered by ticker and sorted within files.

    The number of files doesn't grow with the number of tickers.  The content is a pure function of the input, so a rerun over the same
    input rewrites identical rows.
    """
    clustered(bars.select(*BAR_COLUMNS), "ticker", "date").write.mode("overwrite").parquet(path)


def read_bar_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a bar table written by :func:`write_bar_table` with its fixed schema."""
    return spark.read.schema(BAR_SCHEMA).parquet(path).select(*BAR_COLUMNS)


def refresh_current_bars(
    spark: SparkSession,
    bars_raw: DataFrame,
    bar_fetches: DataFrame,
    path: str,
    interval: str = "1d",
) -> DataFrame:
    """Rebuild the current bar table of one interval at ``path`` and read it back."""
    write_bar_table(current_bars(bars_raw, bar_fetches, interval), path)
    return read_bar_table(spark, path)


def append_first_wins(spark: SparkSession, bars: DataFrame, store_path: str) -> int:
    """Append bars to a store without ever replacing a stored (ticker, date).

    ``bars`` are usable bars with ``fetched_at``.  Within the appended group the
    earliest fetch wins (fetches are appended in order of ``fetched_at``, ties by
    ``fetch_id``); pairs already in the store are dropped by an anti-join, so
    appending the same fetches again, in any grouping, adds nothing.  Returns
    the number of rows appended.
    """
    first = resolve_bars(bars, latest=False)
    if _exists(spark, store_path):
        stored = read_bar_table(spark, store_path).select("ticker", "date")
        first = first.join(stored, ["ticker", "date"], "left_anti")
    # Checkpoint the new rows so the count and the write see one computation and
    # the append does not re-read the store it is extending.
    new_rows = first.select(*BAR_COLUMNS).checkpoint(eager=True)
    added = new_rows.count()
    if added:
        clustered(new_rows, "ticker", "date").write.mode("append").parquet(store_path)
    return added


def store_bars_first_wins(
    spark: SparkSession,
    bars_raw: DataFrame,
    bar_fetches: DataFrame,
    store_path: str,
    groups: Sequence[Sequence[int]] | None = None,
) -> DataFrame:
    """Fill a first-wins bar store from all usable daily fetches and read it.

    ``groups`` optionally splits the appends by lists of ``fetch_id``; the final
    store is the same for any grouping.
    """
    bars = usable_bars(bars_raw, bar_fetches, "1d")
    if groups:
        for ids in groups:
            append_first_wins(spark, bars.where(F.col("fetch_id").isin(list(ids))), store_path)
    else:
        append_first_wins(spark, bars, store_path)
    return read_bar_table(spark, store_path)


def _exists(spark: SparkSession, path: str) -> bool:
    """True when a readable table exists at ``path``."""
    try:
        spark.read.schema(BAR_SCHEMA).parquet(path).limit(0).collect()
    except AnalysisException:
        return False
    return True


def normalize_requested(tickers: Iterable[str]) -> list[str]:
    """Trimmed, upper-cased, de-duplicated ticker list in request order."""
    seen: list[str] = []
    for t in tickers:
        n = t.strip().upper()
        if n and n not in seen:
            seen.append(n)
    return seen


def scan_tickers(
    bars: DataFrame,
    tickers: Iterable[str],
    start: str | None = None,
    end: str | None = None,
    columns: Sequence[str] = ("ticker", "date", "adj_close", "volume"),
) -> DataFrame:
    """Current bars of the requested tickers with ``start <= date < end``.

    Missing bounds take the default history range.  The ticker filter is an
    ``IN`` list on the column a stored table is sorted by, so other parts of
    its files are skipped.
    """
    wanted = normalize_requested(tickers)
    start = start or DEFAULT_START
    end = end or DEFAULT_END
    return bars.where(
        F.col("ticker").isin(wanted)
        & (F.col("date") >= F.to_date(F.lit(start)))
        & (F.col("date") < F.to_date(F.lit(end)))
    ).select(*columns)


def tickers_without_rows(spark: SparkSession, scanned: DataFrame, tickers: Iterable[str]) -> DataFrame:
    """Requested tickers (normalised) for which a scan returned no row."""
    wanted = spark.createDataFrame([(t,) for t in normalize_requested(tickers)], "ticker string")
    present = scanned.select("ticker").distinct()
    return wanted.join(present, "ticker", "left_anti")


def stored_file_names(bar_fetches: DataFrame, bar_files: DataFrame, folder: str = "data/raw/") -> DataFrame:
    """File name a successful fetch is stored under, and whether it exists.

    The name is ``{ticker}_{start}_{end}.csv`` with the ticker exactly as typed,
    ``^`` removed and ``=`` replaced by ``_``; interval and adjustment are not
    part of it.  Existence is an exact left join on the full path.
    """
    names = bar_fetches.where(F.col("status") == "ok").select(
        "fetch_id",
        F.concat(
            # '=' becomes '_'; '^' has no replacement character and is dropped.
            F.translate(
                F.concat_ws(
                    "_",
                    F.col("ticker"),
                    F.date_format("range_start", "yyyy-MM-dd"),
                    F.date_format("range_end", "yyyy-MM-dd"),
                ),
                "=^",
                "_",
            ),
            F.lit(".csv"),
        ).alias("file_name"),
    )
    paths = bar_files.select(F.col("path")).distinct().withColumn("stored", F.lit(True))
    return names.join(
        paths, F.concat(F.lit(folder), names["file_name"]) == paths["path"], "left"
    ).select("fetch_id", "file_name", F.coalesce(F.col("stored"), F.lit(False)).alias("stored"))


def missing_tickers(instruments: DataFrame, bar_fetches: DataFrame, bars: DataFrame) -> DataFrame:
    """Listed instruments without any current daily bar, with their fetch history.

    ``fetches`` counts every fetch of the normalised ticker, any status or
    interval; ``last_status`` is the status of the latest of them.
    """
    listed = instruments.select(normalize_ticker(F.col("ticker")).alias("ticker")).distinct()
    have = bars.select("ticker").distinct()
    missing = listed.join(have, "ticker", "left_anti")
    history = bar_fetches.groupBy(normalize_ticker(F.col("ticker")).alias("ticker")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.max(F.struct("fetched_at", "fetch_id", "status")).alias("last"),
    )
    return missing.join(history, "ticker", "left").select(
        "ticker",
        F.coalesce(F.col("fetches"), F.lit(0)).cast("bigint").alias("fetches"),
        F.col("last.status").alias("last_status"),
    )


def bar_quality_report(bars: DataFrame, usable: DataFrame) -> DataFrame:
    """Per-ticker validation counts over current bars with a pass verdict.

    ``usable`` is :func:`usable_bars` output; ``repeated_dates`` counts the
    (fetch_id, date) pairs delivered more than once.  A ticker passes when it
    has no null and no zero price, the condition for computing returns.
    """
    px = F.col("adj_close")
    counts = bars.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(px.isNull() | F.isnan(px)).alias("null_price"),
        F.count_if(px == 0).alias("zero_price"),
        F.count_if(px < 0).alias("negative_price"),
        F.count_if(F.col("volume").isNull() | (F.col("volume") <= 0)).alias("bad_volume"),
        F.count_if(F.dayofweek("date").isin(1, 7)).alias("weekend"),
    )
    repeats = (
        usable.groupBy("ticker", "fetch_id", "date")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("repeated_dates"))
    )
    out = counts.join(repeats, "ticker", "left").select(
        "ticker",
        *[
            F.col(n).cast("bigint").alias(n)
            for n in ("rows", "null_price", "zero_price", "negative_price", "bad_volume", "weekend")
        ],
        F.coalesce(F.col("repeated_dates"), F.lit(0)).cast("bigint").alias("repeated_dates"),
    )
    return out.withColumn("passes", (F.col("null_price") == 0) & (F.col("zero_price") == 0))
