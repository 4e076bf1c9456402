"""Working on a single series that is too long for one task.

Rows are numbered in time order without sorting the whole series: each span of
time counts its own rows, and the small table of counts gives every span its
first number.  The numbered series is then cut into parts of equal length.
Each part carries copies of the rows before it, as many as its features look
back, and is computed on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.functions.columns import c

ROW = "row"
PART = "part"


def number_rows(df: DataFrame, keys: Sequence[str], time_col: str, span: str = "1 hour") -> DataFrame:
    """Add ``row``: the position of each row in its series, from 0, in time order.

    ``df`` is read twice and should be stored.  A task sorts the rows of one
    ``span`` (a whole number of seconds, minutes, hours or days) of a series.
    """
    amount, unit = span.split()
    start = F.expr(f"timestampdiff({unit.rstrip('s')}, timestamp_ntz'1970-01-01 00:00:00', cast(`{time_col}` as timestamp_ntz))")
    spanned = df.withColumn("_span", F.floor(start / int(amount)))
    groups = [*[c(k) for k in keys], F.col("_span")]
    counts = spanned.groupBy(*groups).agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(*[c(k) for k in keys]).orderBy("_span")) - F.col("_rows")
    firsts = counts.select(*groups, before.alias("_first"))
    within = F.row_number().over(Window.partitionBy(*groups).orderBy(c(time_col)))
    placed = spanned.withColumn("_within", within - 1).join(firsts, [*keys, "_span"])
    return placed.withColumn(ROW, F.col("_first") + F.col("_within")).drop("_span", "_within", "_first")


def by_part(
    df: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pd.DataFrame], pd.DataFrame],
    schema: T.StructType,
    part_rows: int,
    carried: int,
) -> DataFrame:
    """Apply ``compute`` to consecutive parts of numbered series.

    ``compute`` gets up to ``part_rows`` rows in order, after up to ``carried``
    rows that stand before them, and returns one row per given row with the
    columns of ``schema``; results for carried rows are dropped.
    """
    if carried > part_rows:
        raise ValueError("a part must be at least as long as the rows it carries")
    own = F.floor(F.col(ROW) / part_rows)
    is_carried = F.col(ROW) % part_rows >= part_rows - carried
    parts = df.withColumn(PART, F.explode(F.when(is_carried, F.array(own, own + 1)).otherwise(F.array(own))))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(ROW, ignore_index=True)
        new = rows[ROW] >= rows[PART].iloc[0] * part_rows
        return compute(rows)[new] if new.any() else compute(rows).iloc[:0]

    return parts.groupBy(*[c(k) for k in keys], PART).applyInPandas(run, schema)
