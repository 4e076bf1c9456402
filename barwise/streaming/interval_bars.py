"""Bars of one minute, hour and day, kept up to date while one-second bars arrive as a stream.

Every micro-batch adds its seconds to the store, finds the days they belong
to, and builds the bars of these days anew from all their seconds.  So a bar
is right however late a second arrives, and a correction can lower a high.
What a batch writes lies in folders of its own: one that is run again after a
stop replaces only these, and nothing is counted twice.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barwise.functions.columns import normalize_ticker, null_if_nan

SECOND_SCHEMA = "bar_id bigint, ticker string, bar_time timestamp_ntz, open double, high double, low double, close double, volume bigint"
VALUES = ("open", "high", "low", "close", "volume")
BAR_SCHEMA = "ticker string, interval string, bar_start timestamp_ntz, open double, high double, low double, close double, volume bigint, seconds bigint"
BAR_COLUMNS = ("ticker", "interval", "bar_start", *VALUES, "seconds")


def latest_seconds(bars: DataFrame) -> DataFrame:
    """One row per ticker and second: the one with the largest ``bar_id``, its nulls included."""
    value = F.max_by(F.struct(*VALUES), "bar_id").alias("bar")
    return bars.groupBy("ticker", "bar_time").agg(F.max("bar_id").alias("bar_id"), value).select("bar_id", "ticker", "bar_time", "bar.*")


def _merged(order: str, seconds: Column) -> list[Column]:
    known = lambda name: F.when(F.col(name).isNotNull(), F.col(order))
    return [
        F.min_by("open", known("open")).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", known("close")).alias("close"), F.sum("volume").alias("volume"), seconds.alias("seconds"),
    ]


def interval_bars(seconds: DataFrame) -> DataFrame:
    """Bars of one minute (``1m``), hour (``1h``) and day (``1d``) from one row per ticker and second.

    Each value skips nulls and is null if there are only nulls; NaN counts as
    null.  Hours and days are merged from the minutes.  Times are cut without
    a time zone, so the session's zone does not matter.
    """
    prices = {n: null_if_nan(F.col(n)) for n in VALUES if n != "volume"}
    minute = F.expr("bar_time - make_dt_interval(0, 0, 0, extract(second from bar_time))")
    minutes = seconds.withColumns(prices).groupBy("ticker", minute.alias("minute")).agg(*_merged("bar_time", F.count("*")))
    starts = F.expr("""inline(array(
        struct('1m' as interval, minute as bar_start),
        struct('1h' as interval, minute - make_dt_interval(0, 0, extract(minute from minute)) as bar_start),
        struct('1d' as interval, cast(cast(minute as date) as timestamp_ntz) as bar_start)))""")
    spread = minutes.select("*", starts)
    return spread.groupBy("ticker", "interval", "bar_start").agg(*_merged("minute", F.sum("seconds"))).select(*BAR_COLUMNS)


def store_seconds(batch: DataFrame, batch_id: int, store_path: str) -> None:
    """Add one batch of seconds to the store and renew the bars of the days it touches."""
    spark = batch.sparkSession
    seconds_path = posixpath.join(store_path, "seconds")
    normal = batch.where("bar_time is not null").withColumn("ticker", normalize_ticker(F.col("ticker")))
    mine = posixpath.join(seconds_path, f"batch={batch_id}")
    latest_seconds(normal).withColumn("day", F.to_date("bar_time")).repartition("day").write.mode("overwrite").partitionBy("day").parquet(mine)
    stored = spark.read.schema(f"{SECOND_SCHEMA}, batch bigint, day date").option("basePath", seconds_path)
    days = [r.day for r in stored.parquet(mine).select("day").distinct().collect()]  # one value per day of the batch
    if days:
        # Later batches can only be there if this one is run again; their days are renewed by their own run.
        touched = stored.parquet(seconds_path).where(F.col("day").isin(days) & (F.col("batch") <= batch_id))
        interval_bars(latest_seconds(touched)).write.mode("overwrite").parquet(posixpath.join(store_path, "bars", f"batch={batch_id}"))


def read_interval_bars(spark: SparkSession, store_path: str) -> DataFrame:
    """The current bars: of each, the one from the latest batch that renewed it.

    A store that no batch has reached yet has no folder to read.
    """
    stored = spark.read.schema(f"{BAR_SCHEMA}, batch bigint").parquet(posixpath.join(store_path, "bars"))
    keys = BAR_COLUMNS[:3]
    latest = F.max_by(F.struct(*BAR_COLUMNS[3:]), "batch").alias("bar")
    return stored.groupBy(*keys).agg(latest).select(*keys, "bar.*")


def start_interval_bars(spark: SparkSession, landing_dir: str, store_path: str, checkpoint_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream from the Parquet files that land in ``landing_dir`` to the store.

    It resumes from ``checkpoint_dir`` after a stop.
    """
    reader = spark.readStream.schema(SECOND_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    writer = reader.parquet(landing_dir).writeStream.foreachBatch(lambda batch, batch_id: store_seconds(batch, batch_id, store_path))
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()
