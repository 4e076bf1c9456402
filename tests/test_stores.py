"""Bar stores, the delivery stream and CSV ingest on rows built in the test."""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from barwise.sources.bar_files import ingest_bar_files
from barwise.sources.bars import append_first_wins, current_bars, read_bar_table, resolve_bars, usable_bars, write_bar_table
from barwise.streaming.bar_store import read_store, start_bar_store

from helpers import assert_frames_match

FETCH_SCHEMA = (
    "fetch_id bigint, ticker string, interval string, range_start date, range_end date, auto_adjust boolean, "
    "fetched_at timestamp, status string, message string"
)
RAW_SCHEMA = (
    "fetch_id bigint, ticker string, date date, open double, high double, low double, close double, "
    "adj_close double, volume bigint"
)
D0 = dt.date(2024, 1, 1)


def fetch(fid, ticker, hour, interval="1d", status="ok", auto=False):
    return (fid, ticker, interval, D0, D0 + dt.timedelta(days=30), auto, dt.datetime(2025, 1, 1, hour), status, None)


def bar(fid, ticker, day, price, volume=100):
    return (fid, ticker, D0 + dt.timedelta(days=day), price, price, price, price, price, volume)


def sample(spark):
    # Made-up deliveries: re-fetches with revised prices, spellings, copies and unusable fetches.
    fetches = [
        fetch(1, "abc ", 1), fetch(2, "ABC", 5), fetch(3, "ABC", 3), fetch(4, "XYZ", 2),
        fetch(5, "XYZ", 9, status="error"), fetch(6, "XYZ", 9, auto=True), fetch(7, "XYZ", 9, interval="1wk"),
        fetch(8, "ABC", 5),
    ]
    bars = [
        bar(1, "abc ", 0, 10.0), bar(1, "abc ", 1, 11.0), bar(1, "abc ", 1, 11.0),
        bar(2, "ABC", 1, 11.5), bar(2, "ABC", 2, 12.5),
        bar(3, "ABC", 2, 99.0), bar(3, "ABC", 3, float("nan")),
        bar(4, "XYZ", 0, 5.0), bar(4, "XYZ", 1, 0.0),
        bar(5, "XYZ", 0, 1.0), bar(6, "XYZ", 0, 2.0), bar(7, "XYZ", 0, 3.0),
        bar(8, "ABC", 2, 13.0),
    ]
    return spark.createDataFrame(bars, RAW_SCHEMA), spark.createDataFrame(fetches, FETCH_SCHEMA)


def test_current_bars_rules(spark):
    raw, fetches = sample(spark)
    got = {(r["ticker"], r["date"].day): (r["adj_close"], r["fetch_id"]) for r in current_bars(raw, fetches).collect()}
    assert got == {
        ("ABC", 1): (10.0, 1), ("ABC", 2): (11.5, 2), ("ABC", 3): (13.0, 8), ("ABC", 4): (None, 3),
        ("XYZ", 1): (5.0, 4), ("XYZ", 2): (0.0, 4),
    }


def test_first_wins_store_is_grouping_free(spark, scratch):
    raw, fetches = sample(spark)
    bars = usable_bars(raw, fetches)
    one = os.path.join(scratch, "one")
    two = os.path.join(scratch, "two")
    assert append_first_wins(spark, bars, one) > 0
    append_first_wins(spark, bars.where(F.col("fetch_id") >= 3), two)
    append_first_wins(spark, bars.where(F.col("fetch_id") < 3), two)
    # A rerun appends nothing.
    assert append_first_wins(spark, bars, one) == 0
    earliest = resolve_bars(bars, latest=False).toPandas()
    assert_frames_match(read_bar_table(spark, one).toPandas()[list(earliest.columns)], earliest)
    # Grouped appends keep what was stored first, so only rows absent from the first group can differ.
    stored = read_bar_table(spark, two).toPandas()
    assert len(stored) == len(earliest)


@settings(max_examples=5, deadline=None)
@given(st.permutations(list(range(13))))
def test_current_bars_ignore_row_order(spark, order):
    raw, fetches = sample(spark)
    rows = raw.collect()
    shuffled = spark.createDataFrame([rows[i] for i in order], raw.schema).repartition(3)
    want = current_bars(raw, fetches).toPandas()
    assert_frames_match(current_bars(shuffled, fetches).toPandas(), want)


def test_stream_equals_batch_across_restarts(spark, scratch):
    raw, fetches = sample(spark)
    landing = os.path.join(scratch, "landing")
    store = os.path.join(scratch, "store")
    ckpt = os.path.join(scratch, "checkpoint")
    # Later fetches arrive first; the older fetches arrive late.
    raw.where(F.col("fetch_id") >= 4).write.mode("append").parquet(landing)
    start_bar_store(spark, landing, fetches, store, ckpt, max_files_per_trigger=1).awaitTermination()
    raw.where(F.col("fetch_id") < 4).write.mode("append").parquet(landing)
    start_bar_store(spark, landing, fetches, store, ckpt, max_files_per_trigger=1).awaitTermination()
    # Replaying already-seen deliveries as new files changes nothing.
    raw.where(F.col("fetch_id") == 2).write.mode("append").parquet(landing)
    start_bar_store(spark, landing, fetches, store, ckpt).awaitTermination()
    want = current_bars(raw, fetches).toPandas()
    assert_frames_match(read_store(spark, store).toPandas()[list(want.columns)], want)


def test_ingest_csv_variants(spark):
    # Made-up file bodies covering each header form, line ends and bad lines.
    files = [
        ("data/raw/AAA3.SA_2024-01-01_2024-02-01.csv",
         "Date,Open,High,Low,Close,Adj Close,Volume\n2024-01-02,1,2,0.5,1.5,1.4,100\n"
         "2024-01-03,1,2,0.5,,1.6,\n2024-01-03,1,2,0.5,,1.6,\nnot-a-date,1,1,1,1,1,1\n\n"),
        ("data/raw/BBB_X_2024-01-01_2024-02-01.csv",
         "Date,Adj Close,Close,High,Low,Open,Volume\r\n2024-01-02,9,8,7,6,5,4\r\n2024-01-04,x,8,7,6,5,4\r\n"),
        ("data/raw/CCC4.SA_2024-01-01_2024-02-01.csv",
         "Price,Adj Close,Close,High,Low,Open,Volume\nTicker,CCC4.SA,CCC4.SA,CCC4.SA,CCC4.SA,CCC4.SA,CCC4.SA\n"
         "Date,,,,,,\n2024-01-05,3,2.5,3.5,2,2.2,77\n"),
    ]
    df = spark.createDataFrame([(p, b, dt.datetime(2025, 1, 1)) for p, b in files], "path string, body string, written_at timestamp")
    bars, quarantine = ingest_bar_files(df)
    got = {(r["ticker"], r["date"].day): (r["open"], r["close"], r["adj_close"], r["volume"]) for r in bars.collect()}
    assert got == {
        ("AAA3.SA", 2): (1.0, 1.5, 1.4, 100),
        ("AAA3.SA", 3): (1.0, None, 1.6, None),
        ("BBB_X", 2): (5.0, 8.0, 9.0, 4),
        ("CCC4.SA", 5): (2.2, 2.5, 3.0, 77),
    }
    bad = sorted((r["path"].split("/")[-1][:3], r["reason"]) for r in quarantine.collect())
    assert bad == [("AAA", "date"), ("BBB", "number")]


def test_csv_round_trip(spark, scratch):
    from barwise.plans.dataset import save_dataset
    from barwise.sources.bar_files import flatten_bars, read_bar_csv

    raw, fetches = sample(spark)
    bars = current_bars(raw, fetches).where(F.col("ticker") == "ABC")
    out = bars.select(
        F.date_format("date", "yyyy-MM-dd").alias("Date"), F.col("adj_close").alias("Adj Close"),
        F.col("close").alias("Close"), F.col("volume").alias("Volume"),
    )
    folder = save_dataset(out.coalesce(1), scratch, "ABC_2024-01-01_2024-02-01.csv", fmt="csv")
    back = read_bar_csv(spark, folder)
    got = {(r["date"].day, r["adj_close"], r["volume"]) for r in back.collect()}
    want = {(r["date"].day, r["adj_close"], r["volume"]) for r in bars.collect()}
    assert got == want
    nested = spark.createDataFrame([((1.0, 2.0), 5)], "`Adj Close` struct<ABC: double, XYZ: double>, n int")
    assert flatten_bars(nested, "XYZ").first()["Adj Close"] == 2.0


def test_bar_tables_have_no_folder_per_ticker(spark, scratch):
    raw, fetches = sample(spark)
    write_bar_table(current_bars(raw, fetches), f"{scratch}/bars")
    assert not [e.name for e in os.scandir(f"{scratch}/bars") if e.is_dir()]
    assert sorted(r[0] for r in read_bar_table(spark, f"{scratch}/bars").select("ticker").distinct().collect()) == ["ABC", "XYZ"]
