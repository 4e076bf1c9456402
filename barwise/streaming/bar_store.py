"""Maintain the current daily bar table from bar deliveries arriving as a stream.

Deliveries land as Parquet files in a folder.  A Structured Streaming query
reads them (stream-static join with the fetch log to keep usable fetches) and
stores the winners of every micro-batch, the latest fetch of each ticker and
date, in a folder of the batch's own.  Reading the store takes the latest
fetch over all batches, so a replayed batch, a late row for an old date or a
row from an older fetch can never displace a later fetch's values.  Source
offsets and batch commits live in the checkpoint folder, so a stopped query
resumes where it left off and the table equals a batch rebuild.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from barwise.functions.columns import spread_by
from barwise.sources.bars import BAR_COLUMNS, BAR_SCHEMA, usable_bars

RAW_BAR_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

# The store keeps the delivery time of each winning row for later merges.
STORE_SCHEMA = T.StructType([*BAR_SCHEMA.fields, T.StructField("fetched_at", T.TimestampNTZType())])
STORE_COLUMNS = tuple(f.name for f in STORE_SCHEMA.fields)


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The maintained table with the current-bar columns: the latest delivery over all stored batches."""
    # Spread by ticker and date, so that no task reads or sorts more as the store grows.
    return _latest_with_time(spread_by(_stored(spark, store_path), ["ticker", "date"])).select(*BAR_COLUMNS)


def _stored(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).option("recursiveFileLookup", True).parquet(store_path)


def _latest_with_time(bars: DataFrame) -> DataFrame:
    best = F.max(F.struct("fetched_at", "fetch_id", "open", "high", "low", "close", "adj_close", "volume")).alias("b")
    return bars.groupBy("ticker", "date").agg(best).select(
        "ticker", "date", *[F.col(f"b.{n}").alias(n) for n in STORE_COLUMNS if n not in ("ticker", "date")]
    )


def store_batch(batch: DataFrame, batch_id: int, store_path: str) -> None:
    """Store the winners of one batch of usable bars (with ``fetched_at``) in a folder of their own.

    A batch that is run again after a stop replaces its own folder and touches
    no other, so nothing that was stored before can get lost.
    """
    _latest_with_time(batch).select(*STORE_COLUMNS).write.mode("overwrite").parquet(posixpath.join(store_path, f"batch-{batch_id}"))


def compact_store(spark: SparkSession, store_path: str, compacted_path: str) -> None:
    """Write the current winners of a store, clustered by ticker, as one batch of a new store.

    The old store stays as it is; a stream continues in the new one with its
    checkpoint.
    """
    winners = _latest_with_time(_stored(spark, store_path)).select(*STORE_COLUMNS)
    winners.repartition("ticker").sortWithinPartitions("ticker", "date").write.mode("error").parquet(posixpath.join(compacted_path, "compacted"))


def start_bar_store(
    spark: SparkSession,
    landing_dir: str,
    bar_fetches: DataFrame,
    store_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps ``store_path`` equal to the current daily bars.

    ``landing_dir`` receives raw bar files; ``bar_fetches`` is the fetch log,
    read in full as a lookup table.
    """
    reader = spark.readStream.schema(RAW_BAR_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    deliveries = reader.parquet(landing_dir)
    usable = usable_bars(deliveries, bar_fetches, "1d")

    def process(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, batch_id, store_path)

    writer = usable.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
