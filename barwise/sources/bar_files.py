"""Typed bars from CSV files stored as text (one file per row of ``bar_files``).

Each file body is split into lines inside its own row, the header is read per
file (a one-line ``Date,...`` header, or three lines ``Price`` / ``Ticker`` /
``Date`` whose first line names the fields), and each field is found by name,
so columns may come in any order and unknown columns are ignored.  Values
are parsed with ``try_cast``; a line whose date or numbers do not parse goes
to a quarantine table with its path and text instead of failing the job.

A file is at most a few hundred kilobytes, so splitting it inside one row is
cheap, and files spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.columns import normalize_ticker, null_if_nan, spread_by

# CSV header names of the bar fields and the typed column each fills.
FIELDS = (
    ("Date", "date"),
    ("Open", "open"),
    ("High", "high"),
    ("Low", "low"),
    ("Close", "close"),
    ("Adj Close", "adj_close"),
    ("Volume", "volume"),
)
NUMERIC = ("open", "high", "low", "close", "adj_close")


def ticker_from_path(path: Column) -> Column:
    """File name without folder and ``.csv``, minus its two trailing ``_``-separated dates."""
    return F.regexp_extract(path, r"([^/]+)_[^_/]+_[^_/]+\.csv$", 1)


def _parsed_lines(bar_files: DataFrame) -> DataFrame:
    lines = F.split(F.col("body"), "\r?\n")
    # The header is the first line with text; empty lines before it do not count.
    first = F.coalesce(F.get(F.filter(lines, lambda line: F.length(F.trim(line)) > 0), F.lit(0)), F.lit(""))
    before = F.array_position(lines, first).cast("int") - 1
    is_three_line = first.startswith("Price")
    header = F.split(first, ",")
    files = bar_files.select(
        "path",
        (before + F.when(is_three_line, F.lit(3)).otherwise(F.lit(1))).alias("skip"),
        header.alias("header"),
        lines.alias("lines"),
    )
    exploded = files.select(
        "path", "skip", "header", F.posexplode("lines").alias("line_no", "line")
    ).where((F.col("line_no") >= F.col("skip")) & (F.length(F.trim(F.col("line"))) > 0))
    cells = F.split(F.col("line"), ",", -1)
    cols = [F.col("path"), F.col("line_no"), F.col("line")]
    for name, out in FIELDS:
        # The three-line header names its first column "Price"; it holds the date.
        pos = F.array_position(F.col("header"), F.lit(name))
        if name == "Date":
            pos = F.when(pos == 0, F.lit(1)).otherwise(pos)
        text = F.when(pos > 0, F.get(cells, (pos - 1).cast("int")))
        cols.append(F.when(F.length(text) > 0, text).alias(f"{out}_text"))
    return exploded.select(*cols)


def _typed(lines: DataFrame) -> DataFrame:
    cols = [
        F.col("path"),
        F.col("line_no"),
        F.col("line"),
        F.try_to_date(F.col("date_text"), "yyyy-MM-dd").alias("date"),
        *[F.col(f"{n}_text").try_cast("double").alias(n) for n in NUMERIC],
        F.col("volume_text").try_cast("bigint").alias("volume"),
    ]
    typed = lines.select(*cols, *[F.col(f"{n}_text") for _, n in FIELDS])
    bad = F.col("date").isNull()
    for n in (*NUMERIC, "volume"):
        bad = bad | (F.col(f"{n}_text").isNotNull() & F.col(n).isNull())
    return typed.withColumn("bad", bad)


def ingest_bar_files(bar_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse stored CSV files into ``(bars, quarantine)``.

    ``bars`` has one row per (path, date): path, ticker, date, open, high, low,
    close, adj_close, volume; a date repeated with identical fields counts once
    (repeats that disagree keep the last line).  ``quarantine`` holds path,
    line number, line text and the reason for every line that did not parse.
    """
    typed = _typed(_parsed_lines(bar_files))
    good = typed.where(~F.col("bad"))
    values = [F.col("date"), *[F.col(n) for n in NUMERIC], F.col("volume")]
    bars = (
        good.groupBy("path", "date")
        .agg(F.max_by(F.struct(*values[1:]), F.col("line_no")).alias("v"))
        .select(
            "path",
            ticker_from_path(F.col("path")).alias("ticker"),
            "date",
            *[F.col(f"v.{n}").alias(n) for n in (*NUMERIC, "volume")],
        )
    )
    reason = F.when(F.col("date").isNull(), F.lit("date")).otherwise(F.lit("number"))
    quarantine = typed.where(F.col("bad")).select("path", "line_no", "line", reason.alias("reason"))
    return bars, quarantine


def write_ingested(bars: DataFrame, quarantine: DataFrame, bars_path: str, quarantine_path: str) -> None:
    """Overwrite the typed bar table (by ticker) and the quarantine table."""
    spread_by(bars, ["ticker"]).write.mode("overwrite").partitionBy("ticker").parquet(bars_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)


def read_stored_files(spark: SparkSession, folder: str) -> DataFrame:
    """Whole CSV files below ``folder``: ``path, body``.

    Files that lie in folders named ``path=...`` keep that path.
    """
    files = spark.read.text(folder, wholetext=True)
    path = F.col("path").cast("string") if "path" in files.columns else F.col("_metadata.file_path")
    return files.select(path.alias("path"), F.col("value").alias("body"))


def audit_stored_files(files: DataFrame, current: DataFrame) -> DataFrame:
    """Compare stored CSV files (``path, body``) with the current bars, one row per file.

    ``rows`` counts the file's dates, ``unknown`` those without a current bar,
    ``revised`` those with another adjusted close, and ``missing`` the current
    bars between its first and last date that it lacks.  A ``stale`` file needs
    a new download.  File names hold tickers without ``^`` and with ``_`` for
    ``=``; of several tickers that fit, the alphabetically first counts.
    """
    current = current.select("ticker", "date", null_if_nan(F.col("adj_close")).alias("current_close"))
    names = current.groupBy(F.translate("ticker", "=^", "_").alias("stored")).agg(F.min("ticker").alias("known"))
    stored = normalize_ticker(ticker_from_path(F.col("path"))).alias("stored")
    tickers = files.select("path", stored).join(names, "stored", "left").select("path", F.coalesce("known", "stored").alias("ticker"))
    bars = ingest_bar_files(files)[0].select("path", "date", null_if_nan(F.col("adj_close")).alias("stored_close"), F.lit(True).alias("is_stored"))
    ranges = bars.groupBy("path").agg(F.min("date").alias("first"), F.max("date").alias("last")).join(tickers, "path")
    expected = ranges.join(current, "ticker").where("date between first and last").select("path", "date", "current_close", F.lit(True).alias("is_current"))
    both = bars.join(expected, ["path", "date"], "full")
    counts = both.groupBy("path").agg(
        F.count("is_stored").alias("rows"),
        F.count_if(F.col("is_current").isNull()).alias("unknown"),
        F.count_if(F.expr("is_stored and is_current and not stored_close <=> current_close")).alias("revised"),
        F.count_if(F.col("is_stored").isNull()).alias("missing"),
    )
    found = tickers.join(counts, "path", "left").na.fill(0, ["rows", "unknown", "revised", "missing"])
    return found.select("path", "ticker", "rows", "unknown", "revised", "missing", F.expr("rows = 0 or revised > 0 or missing > 0").alias("stale"))


def read_bar_csv(spark, paths: str | list[str]) -> DataFrame:
    """Read stored CSV bar files from files or folders.

    Each file is read as it is and its columns are bound by its own header, so
    files with different layouts mix.  The ticker comes from the file's name
    as stored (``{ticker}_{start}_{end}.csv``).
    """
    files = spark.read.text(paths, wholetext=True).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))
    typed = _typed(_parsed_lines(files)).where(F.col("date").isNotNull())
    return typed.select(ticker_from_path(F.col("path")).alias("ticker"), *[out for _, out in FIELDS])


def flatten_bars(bars: DataFrame, ticker: str) -> DataFrame:
    """Reduce a two-level ``(field, ticker)`` layout to plain field columns.

    A column that is a struct keyed by ticker (``Adj Close.ABC``) becomes the
    field alone (``Adj Close``); flat columns pass through unchanged.
    """
    cols = []
    for field in bars.schema.fields:
        if field.dataType.typeName() == "struct" and ticker in field.dataType.fieldNames():
            cols.append(F.col(f"`{field.name}`").getField(ticker).alias(field.name))
        else:
            cols.append(F.col(f"`{field.name}`"))
    return bars.select(*cols)
