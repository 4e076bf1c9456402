"""Window statistics of many series in one pass.

Spark's window operators copy every row once per window, which costs most on
wide feature matrices.  Here Spark brings the rows of a series together, and
numpy adds all statistics to them at once.  A task holds a few series at a time;
daily series are bounded by the calendar, longer ones go through
:mod:`barwise.operators.long_series`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.functions.columns import order_window, quote, require_columns

Columns = dict[str, np.ndarray]


class Statistic(Protocol):
    """One output column ``name``, a function of the columns ``sources`` of its series."""

    name: str

    @property
    def sources(self) -> tuple[str, ...]: ...

    @staticmethod
    def compute(columns: Columns, specs: Sequence) -> Columns:
        """The columns of several specs of this kind, in time order; NaN stands for NULL."""


def columns_last(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``df`` with the columns ``names`` moved to the end."""
    moved = set(names)
    return df.selectExpr(*[quote(n) for n in df.columns if n not in moved], *[quote(n) for n in names])


def add_statistics(df: DataFrame, specs: Sequence[Statistic], keys: Sequence[str] = (), time_col: str = "Date") -> DataFrame:
    """Append the column of every spec, computed over each series in time order.

    A spec may use the columns of specs of another kind before it.  Columns
    that ``df`` already holds are not computed again, only moved to the end, so
    that a caller can compute the statistics of several blocks together.
    """
    present = set(df.columns)
    missing = [s for s in specs if s.name not in present]
    if missing:
        made = {s.name for s in missing}
        sources = list(dict.fromkeys(n for s in missing for n in s.sources if n not in made))
        require_columns(df, [*keys, time_col, *sources])
        df = _computed(df, missing, sources, list(keys), time_col)
    return columns_last(df, [s.name for s in specs])


def _computed(df: DataFrame, specs: Sequence[Statistic], sources: list[str], keys: list[str], time_col: str) -> DataFrame:
    # The row number brings a series together in time order and marks its start.
    rows = df.select("*", F.row_number().over(order_window(keys, time_col)).alias("__row_of_series"))
    # Plain positional names for the pandas step (names may hold dots or spaces).
    given = [f"c{i}" for i in range(len(df.columns))]
    made = [f"s{i}" for i in range(len(specs))]
    fields = [T.StructField(at, f.dataType) for at, f in zip(given, df.schema.fields)]
    schema = T.StructType([*fields, *[T.StructField(at, T.DoubleType()) for at in made]])
    kinds = [(kind, list(some)) for kind, some in groupby(specs, type)]
    inputs = [(n, given[df.columns.index(n)]) for n in sources]

    def with_statistics(frame: pd.DataFrame) -> pd.DataFrame:
        """Whole series, one after the other, with their statistics."""
        found = np.empty((len(specs), len(frame)))
        starts = np.flatnonzero(frame["row"].to_numpy() == 1)
        values = {n: frame[at].to_numpy(float) for n, at in inputs}
        for start, end in zip(starts, [*starts[1:], len(frame)]):
            columns = {n: v[start:end] for n, v in values.items()}
            with np.errstate(divide="ignore", invalid="ignore"):
                for kind, some in kinds:
                    columns |= kind.compute(columns, some)
            for i, s in enumerate(specs):
                found[i, start:end] = columns[s.name]
        return pd.concat([frame[given].reset_index(drop=True), pd.DataFrame(found.T, columns=made)], axis=1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        begun: list[pd.DataFrame] = []  # rows of the series that the next batch may continue
        for batch in batches:
            starts = np.flatnonzero(batch["row"].to_numpy() == 1)
            if len(starts):
                whole = pd.concat([*begun, batch.iloc[: starts[-1]]], ignore_index=True)
                if len(whole):
                    yield with_statistics(whole)
                begun = [batch.iloc[starts[-1] :]]
            elif len(batch):
                begun.append(batch)
        if begun:
            yield with_statistics(pd.concat(begun, ignore_index=True))

    plain = rows.toDF(*given, "row")
    return plain.mapInPandas(run, schema).toDF(*df.columns, *[s.name for s in specs])


def add_next(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Append ``name``: ``value`` in the next row of the series, NULL in its last one.

    The rows of a series must lie together and in order, as
    :func:`add_statistics` leaves them and filters keep them.  Then wide rows need
    no second shuffle and sort, which a window would add.
    """
    require_columns(df, [*keys, value])
    places = [df.columns.index(n) for n in (*keys, value)]
    schema = T.StructType([*[T.StructField(f"c{i}", f.dataType) for i, f in enumerate(df.schema.fields)], T.StructField("next", df.schema[value].dataType)])

    def with_next(batch: pa.RecordBatch, after: pa.RecordBatch) -> pa.RecordBatch:
        narrow = pa.Table.from_batches([batch.select(places), after.select(places)])
        *series, values = narrow.rename_columns([str(i) for i in range(len(places))]).to_pandas().items()
        later = values[1].groupby([s for _, s in series], dropna=False, sort=False).shift(-1) if series else values[1].shift(-1)
        following = pa.array(later.iloc[: len(batch)], narrow.schema.types[-1], from_pandas=True)
        return pa.RecordBatch.from_arrays([*batch.columns, following], names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # its last row may go on in the next batch
        for batch in filter(len, batches):
            if held is not None:
                yield with_next(held, batch.slice(0, 1))
            held = batch
        if held is not None:
            yield with_next(held, held.slice(0, 0))

    return df.toDF(*schema.names[:-1]).mapInArrow(run, schema).toDF(*df.columns, name)
