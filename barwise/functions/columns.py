"""Column helpers shared by every operator.

Column names are the public interface of the feature matrix and may hold
spaces, dots, ``^`` and ``=`` (``Adj Close``, ``CL=F``, ``A.SA``).  Spark reads
an unquoted dot as field access, so every reference goes through :func:`c`.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of Parquet files behind one part of a shuffle: some 400,000 daily rows.
BYTES_OF_PART = 8_000_000


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and symbols are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def c(name: str) -> Column:
    """Column reference that is safe for names such as ``A.SA`` or ``CL=F``."""
    return F.col(quote(name))


def as_list(value: str | Iterable | None) -> list:
    """Normalise a name or a collection of names to a list (``None`` gives ``[]``)."""
    if value is None:
        return []
    if isinstance(value, (str, int)):
        return [value]
    if isinstance(value, dict):
        return list(value.keys())
    return list(value)


def require_columns(df: DataFrame, names: Sequence[str], what: str = "column") -> None:
    """Raise ``ValueError`` when a name is empty or absent, matching case exactly."""
    present = set(df.columns)
    for name in names:
        if not isinstance(name, str) or name == "":
            raise ValueError(f"{what} names must be non-empty strings, got {name!r}")
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"{what}(s) not found: {missing}")
    lowered: dict[str, str] = {}
    for name in df.columns:
        other = lowered.setdefault(name.lower(), name)
        if other != name and (name in names or other in names):
            raise ValueError(f"columns {other!r} and {name!r} differ only by case")


def null_if_nan(col: Column) -> Column:
    """Turn a floating NaN into NULL so comparisons and aggregates skip it."""
    return F.when(~F.isnan(col), col)


def flag(cond: Column) -> Column:
    """0/1 integer flag that reads 0 when the condition is NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def safe_div(num: Column, den: Column) -> Column:
    """Division that yields NULL for a zero or NULL divisor instead of failing."""
    return F.try_divide(num, den)


def log_ratio(cur: Column, prev: Column) -> Column:
    """``ln(cur / prev)``; NULL for a NULL side, a zero divisor or a ratio <= 0."""
    ratio = F.try_divide(cur, prev)
    return F.when(ratio > 0, F.log(ratio))


def normalize_ticker(col: Column) -> Column:
    """Canonical ticker text: surrounding white space removed, upper-cased."""
    return F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))


def order_window(keys: Sequence[str], time_col: str):
    """``Window.partitionBy(keys).orderBy(time)``, the base of every series operator."""
    from pyspark.sql import Window

    return Window.partitionBy(*[c(k) for k in keys]).orderBy(c(time_col))


def trailing(keys: Sequence[str], time_col: str, rows: int):
    """Trailing frame of ``rows`` rows that includes the current row."""
    return order_window(keys, time_col).rowsBetween(-(rows - 1), 0)


def running(keys: Sequence[str], time_col: str):
    """Frame from the first row of the series up to the current row."""
    from pyspark.sql import Window

    return order_window(keys, time_col).rowsBetween(Window.unboundedPreceding, 0)


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep rows without NULL or NaN in any (or the given) column; infinity survives."""
    names = list(subset) if subset is not None else df.columns
    types = dict(df.dtypes)
    conds = []
    for name in names:
        cond = f"{quote(name)} IS NOT NULL"
        if types[name] in ("double", "float"):
            cond += f" AND NOT isnan({quote(name)})"
        conds.append(cond)
    # One SQL condition: a single call however many columns the matrix has.
    return df.where(" AND ".join(conds)) if conds else df


def clustered(df: DataFrame, key: str, *then: str) -> DataFrame:
    """Rows of a key in one partition, sorted by the key and ``then``: the layout of stored tables."""
    return spread_by(df, [key]).sortWithinPartitions(c(key), *[c(n) for n in then])


def part_count(df: DataFrame) -> int:
    """Parts into which to spread ``df``: ``spark.sql.shuffle.partitions``, or more if it reads large files.

    Then the rows of a part can be sorted in memory however large the tables are.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files = [unquote(f) for f in df.inputFiles()]
    if not files:
        return least
    size = df.sparkSession.read.format("binaryFile").load(files).agg(F.sum("length")).first()[0]
    return max(least, math.ceil(size / BYTES_OF_PART))


def spread_by(df: DataFrame, keys: Sequence[str], parts: int | None = None) -> DataFrame:
    """Hash-partition by the series keys into ``parts``, by default :func:`part_count`.

    Window operators need exactly this clustering, so no exchange is added;
    the explicit count also stops adaptive execution from merging a small but
    compute-heavy window stage into one or two tasks.
    """
    if not keys:
        return df
    return df.repartition(parts or part_count(df), *[c(k) for k in keys])
