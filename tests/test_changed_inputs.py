"""Results follow their input: late and revised bars, changed tables, mixed file layouts, other units."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from barwise.operators.stats import adf_test
from barwise.sources.bar_files import read_bar_csv


def test_csv_files_of_different_layouts_and_empty_first_lines(spark, scratch):
    bodies = {
        "ABC_2024-01-01_2024-02-01.csv": "Date,Open,High,Low,Close,Adj Close,Volume\n2024-01-02,1,2,3,4,5,6\n",
        "DEF_2024-01-01_2024-02-01.csv": "\nVolume,Adj Close,Date,Open,High,Low,Close\n6,5,2024-01-02,1,2,3,4\n",
    }
    for name, body in bodies.items():
        with open(os.path.join(scratch, name), "w") as file:
            file.write(body)
    rows = read_bar_csv(spark, scratch).orderBy("ticker").collect()
    assert [tuple(r)[2:] for r in rows] == [(1.0, 2.0, 3.0, 4.0, 5.0, 6)] * 2


def test_stationarity_does_not_depend_on_the_unit(spark):
    values = np.cumsum(np.random.default_rng(1).normal(size=300)) * 0.1 + np.random.default_rng(2).normal(size=300)
    rows = [(unit, i, float(v * unit)) for unit in (1.0, 1e8, 1e-8) for i, v in enumerate(values)]
    report = adf_test(spark.createDataFrame(rows, "unit double, t int, v double"), [], "unit", "t", "v")
    found = [r[0] for r in report.select(F.round("statistic", 6)).collect()]
    assert None not in found and len(set(found)) == 1
