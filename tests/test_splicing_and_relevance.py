"""Spliced prices, rank relevance of features and compared forecasts on small rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from barwise.functions import columns
from barwise.operators.statistics import add_next
from barwise.plans.price_splicing import spliced_prices

DELIVERIES = "ticker string, fetch_id bigint, fetched_at timestamp_ntz, date date, adj_close double"


def delivered(prices: dict[int, dict[int, float | None]], order: dict[int, int] | None = None) -> list[tuple]:
    """Rows of ``{fetch: {day: price}}``; ``order`` gives the day of a fetch where it is not its number."""
    time = lambda fetch: dt.datetime(2024, 1, (order or {}).get(fetch, fetch))
    return [("A", fetch, time(fetch), dt.date(2023, 1, day), price) for fetch, days in prices.items() for day, price in days.items()]


def spliced(spark, rows: list[tuple]) -> list[tuple]:
    found = spliced_prices(spark.createDataFrame(rows, DELIVERIES)).orderBy("date").collect()
    return [(r.date.day, r.price, r.log_return, r.segment) for r in found]


def test_returns_come_from_one_delivery_each(spark):
    first, second = {1: 10.0, 2: 11.0, 3: 12.1}, {3: 6.05, 4: 6.05, 5: 12.1}
    rows = delivered({1: first, 2: second, 3: {6: 7.0, 7: None, 8: math.nan, 9: 0.0}})
    found = spliced(spark, rows + rows[:2])
    assert [d for d, *_ in found] == [1, 2, 3, 4, 5, 6]
    assert [p for _, p, *_ in found] == pytest.approx([5.0, 5.5, 6.05, 6.05, 12.1, 7.0])
    assert [s for *_, s in found] == [1, 1, 1, 1, 1, 2]
    assert found[0][2] is None and found[5][2] is None
    assert [r for _, _, r, _ in found[1:5]] == pytest.approx([math.log(1.1), math.log(1.1), 0.0, math.log(2)])


def test_the_latest_delivery_that_holds_both_dates_counts(spark):
    prices = {1: {1: 1.0, 2: 2.0}, 2: {1: 1.0, 2: 3.0}, 3: {2: 50.0}, 4: {1: 9.0, 3: 9.0}}
    assert spliced(spark, delivered(prices))[1][2] == pytest.approx(math.log(3))
    assert spliced(spark, delivered(prices, {1: 5}))[1][2] == pytest.approx(math.log(2))
    assert spliced(spark, delivered(prices, {1: 2}))[1][2] == pytest.approx(math.log(3))  # a tie goes to the larger fetch
    scaled = delivered(prices | {2: {day: 7 * p for day, p in prices[2].items()}})
    assert [r for _, _, r, _ in spliced(spark, scaled)][1] == pytest.approx(math.log(3))
    # No delivery holds dates 2 and 3, though one spans them.
    assert [s for *_, s in spliced(spark, delivered(prices))] == [1, 1, 2]
    assert spliced(spark, []) == []


def average_ranks(values: list[float]) -> list[float]:
    return [sum(w < v for w in values) + (sum(w == v for w in values) + 1) / 2 for v in values]


def test_next_values_cross_batches_and_end_with_their_series(spark):
    rows = [(None, 1, 1.5), (None, 2, None), ("a", 1, 3.0), ("a", 2, 4.0), ("a", 3, 5.0), ("b", 1, 6.0)]
    df = spark.createDataFrame(rows, "`k.1` string, day int, x double").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        found = [tuple(r) for r in add_next(df, ["k.1"], "x", "next").collect()]
        ends = [r.next for r in add_next(df, [], "day", "next").collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == [(*r, after) for r, after in zip(rows, [None, None, 4.0, 5.0, None, None], strict=True)]
    assert ends == [2, 1, 2, 3, 1, None]


def test_splicing_spreads_large_deliveries_into_more_parts(spark, scratch, monkeypatch):
    rows = delivered({f: {d: 10.0 + d for d in range(1, 29)} for f in range(1, 20)})
    spark.createDataFrame(rows, DELIVERIES).write.parquet(f"{scratch}/deliveries")
    monkeypatch.setattr(columns, "BYTES_OF_PART", 100)
    found = spliced_prices(spark.read.parquet(f"{scratch}/deliveries"))
    assert found.count() == 28
    assert found.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
