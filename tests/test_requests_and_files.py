"""Datasets with missing series, published indicators, stored files and table versions.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from barwise.plans.dataset import Request, build_main_dataset, build_requested
from barwise.plans.indicator_jobs import indicators_as_published
from barwise.sources.bar_files import audit_stored_files, read_stored_files

DAY = dt.date(2024, 5, 1)
DAYS = [DAY + dt.timedelta(days=i) for i in range(6)]


@pytest.fixture(scope="module")
def tables(spark):
    bars = [(t, d, 1.0 + i, 10) for t in ("T", "U=X") for i, d in enumerate(DAYS)]
    latest = [(1, "rate", d, 0.5, None) for d in DAYS] + [(2, "old", DAY - dt.timedelta(days=900), 1.0, None)]
    return (
        spark.createDataFrame(bars, "ticker string, date date, adj_close double, volume bigint"),
        spark.createDataFrame(latest, "code int, name string, ref_date date, value double, published_at timestamp_ntz"),
        spark.createDataFrame([(1, "rate"), (2, "old"), (3, "empty")], "code int, name string"),
    )


def test_indicators_without_observations_remove_no_rows(spark, tables):
    df = build_main_dataset(spark, *tables, "T", "t", {"U=X": "u", "NONE": "n"}, "2024-01-01", "2025-01-01", ["rate", "old", "empty", "unknown"], ("rate",))
    assert df.columns == ["date", "t", "Volume", "u", "rate"] and df.count() == 6


def test_a_failed_request_leaves_the_others(spark, tables):
    ask = lambda name, target, **more: Request(name, target, "t", {"U=X": "u", **more}, ["empty"], "2024-01-01", "2024-05-04")
    table, missing = build_requested(spark, *tables, [ask("a", "T", NONE="n"), ask("b", "NONE"), ask("c", "T")])
    assert {(r.request, r.series): r["count"] for r in table.groupBy("request", "series").count().collect()} == {(q, s): 3 for q in "ac" for s in ("t", "u", "Volume")}
    assert missing == [("a", "n"), ("a", "empty"), ("b", "t"), ("c", "empty")]


def test_releases_change_no_earlier_day(spark, tables):
    at = lambda day, hour: dt.datetime.combine(DAYS[day], dt.time(hour))
    releases = [(1, DAYS[0], 1.0, at(1, 0)), (1, DAYS[0], 2.0, at(3, 23)), (1, DAYS[2], None, at(4, 5)), (1, DAYS[1], 9.0, at(4, 6)), (1, DAYS[0], 1.0, at(1, 0))]
    dates = spark.createDataFrame([(d,) for d in DAYS], "date date")

    def known(rows):
        obs = spark.createDataFrame(rows, "code int, ref_date date, value double, published_at timestamp_ntz")
        return {(r.date, r.code): (r.value, r.ref_date, r.published_at) for r in indicators_as_published(dates, obs, tables[2]).collect()}

    found = known(releases)
    assert len(found) == 18 and all(v == (None, None, None) for (_, code), v in found.items() if code > 1)
    nothing = (None, None, None)
    first, second, third = (1.0, DAYS[0], at(1, 0)), (2.0, DAYS[0], at(3, 23)), (None, DAYS[2], at(4, 5))
    assert [found[d, 1] for d in DAYS] == [nothing, nothing, first, first, second, third]
    fewer = known(releases[:1])
    assert all(found[d, 1] == fewer[d, 1] for d in DAYS[:4])


def test_audit_finds_gaps_and_revisions_in_any_layout(spark, tables, scratch):
    lines = {0: "1.0", 1: "2.0", 2: "", 4: "5.0"}
    plain = "Date,Open,High,Low,Close,Adj Close,Volume\n" + "".join(f"{DAYS[i]},1,1,1,1,{v},5\n" for i, v in lines.items())
    turned = "Volume,Adj Close,Date\r\n" + "".join(f"5,{v},{DAYS[i]}\r\n" for i, v in lines.items()) + "\r\n"
    three = "Price,Adj Close,Close\nTicker,T,T\nDate,,\n" + "".join(f"{DAYS[i]},{v},1\n" for i, v in lines.items())
    whole = "Date,Adj Close\n" + "".join(f"{d},{1.0 + i}\n" for i, d in enumerate(DAYS[:3])) + "2031-01-01,1\n"
    bodies = {"x/T_a_b.csv": plain, "x/u_X_a_b.csv": turned, "y/t _a_b.csv": three, "y/T_c_d.csv": whole.replace("2031-01-01,1\n", ""), "y/V_a_b.csv": "Date,Adj Close\n"}
    folder = os.path.join(scratch, "files")
    spark.createDataFrame(list(bodies.items()), "path string, body string").write.partitionBy("path").text(folder)
    found = {r.path: tuple(r)[1:] for r in audit_stored_files(read_stored_files(spark, folder), tables[0]).collect()}
    same = (4, 0, 1, 1, True)
    assert found == {"x/T_a_b.csv": ("T", *same), "x/u_X_a_b.csv": ("U=X", *same), "y/t _a_b.csv": ("T", *same), "y/T_c_d.csv": ("T", 3, 0, 0, 0, False), "y/V_a_b.csv": ("V", 0, 0, 0, 0, True)}
