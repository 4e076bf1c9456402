"""The stream of one-second bars: late seconds, corrections, stops and batches that run twice."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from barwise.streaming.interval_bars import SECOND_SCHEMA, interval_bars, latest_seconds, read_interval_bars, start_interval_bars, store_seconds

FIRST = [
    (1, "^idx ", dt.datetime(2024, 3, 10, 2, 30, 1), 5.0, 9.0, 4.0, 6.0, 10),
    (2, "^IDX", dt.datetime(2024, 3, 10, 2, 30, 59), 6.0, 7.0, math.nan, None, 5),
    (3, "^IDX", dt.datetime(2024, 3, 10, 2, 31, 0), None, 8.0, 3.0, 7.0, None),
    (4, "^IDX", dt.datetime(2024, 3, 11, 10, 0, 0), None, None, None, None, None),
]
SECOND = [
    (5, "^IDX", dt.datetime(2024, 3, 10, 2, 30, 1), 5.0, 6.5, 4.0, 6.0, 20),  # a correction that lowers the high
    (6, "^IDX", dt.datetime(2024, 3, 10, 2, 30, 0), 4.5, 5.0, 4.5, 5.0, 1),  # late
    (1, "^idx ", dt.datetime(2024, 3, 10, 2, 30, 1), 5.0, 9.0, 4.0, 6.0, 10),  # a copy
]


@pytest.fixture
def new_york(spark):
    """A zone in which 02:30 on 10 March 2024 does not exist."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", zone)


def bars(df) -> dict:
    return {(r.interval, r.bar_start): tuple(r)[3:] for r in df.collect()}


def test_bars_follow_late_and_corrected_seconds(spark, scratch, new_york):
    landing, store, checkpoint = (f"{scratch}/{n}" for n in ("landing", "store", "checkpoint"))
    day, hour, minute = dt.datetime(2024, 3, 10), dt.datetime(2024, 3, 10, 2), dt.datetime(2024, 3, 10, 2, 30)
    spark.createDataFrame(FIRST, SECOND_SCHEMA).write.parquet(landing)
    start_interval_bars(spark, landing, store, checkpoint).awaitTermination()
    found = bars(read_interval_bars(spark, store))
    assert found[("1m", minute)] == (5.0, 9.0, 4.0, 6.0, 15, 2)
    assert found[("1h", hour)] == found[("1d", day)] == (5.0, 9.0, 3.0, 7.0, 15, 3)
    assert found[("1d", dt.datetime(2024, 3, 11))] == (None, None, None, None, None, 1)

    spark.createDataFrame(SECOND, SECOND_SCHEMA).write.mode("append").parquet(landing)
    for _ in range(2):  # the second start finds nothing new
        start_interval_bars(spark, landing, store, checkpoint).awaitTermination()
    found = bars(read_interval_bars(spark, store))
    assert found[("1m", minute)] == (4.5, 7.0, 4.0, 6.0, 26, 3)
    assert found[("1h", hour)] == found[("1d", day)] == (4.5, 8.0, 3.0, 7.0, 26, 4)
    everything = latest_seconds(spark.createDataFrame(FIRST + SECOND, SECOND_SCHEMA).withColumn("ticker", F.lit("^IDX")))
    assert found == bars(interval_bars(everything))


def test_a_repeated_batch_changes_nothing(spark, scratch):
    first, second = (spark.createDataFrame(rows, SECOND_SCHEMA) for rows in (FIRST, SECOND))
    store_seconds(first, 0, scratch)
    store_seconds(second, 1, scratch)
    store_seconds(first.limit(0), 2, scratch)
    once = bars(read_interval_bars(spark, scratch))
    store_seconds(second, 1, scratch)
    assert bars(read_interval_bars(spark, scratch)) == once and len(once) == 7
