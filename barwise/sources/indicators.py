"""Macro indicator observations: revisions resolved, series selected by name.

Observations arrive with revisions (same series and reference date, later
publication) and exact repeats.  The current value per (code, ref_date) comes
from one partial aggregation, so repeats and revisions are folded map-side.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Name of the daily policy-rate series, matched case-insensitively when
# choosing daily (rather than month-end) alignment.
POLICY_RATE = "selic"


def latest_indicator_values(indicator_obs: DataFrame, indicator_catalog: DataFrame) -> DataFrame:
    """Currently published value per (code, ref_date).

    The row with the latest ``published_at`` wins; among rows published at the
    same time a non-null value beats null, then the larger value.  A null that
    is the latest release stays null.  ``name`` comes from the catalog.
    """
    best = indicator_obs.groupBy("code", "ref_date").agg(
        F.max(
            F.struct(
                F.col("published_at"),
                F.col("value").isNotNull().alias("has_value"),
                F.col("value"),
            )
        ).alias("best")
    )
    names = indicator_catalog.select("code", "name")
    return best.join(names, "code", "left").select(
        F.col("code").cast("int").alias("code"),
        "name",
        "ref_date",
        F.col("best.value").alias("value"),
        F.col("best.published_at").alias("published_at"),
    )


def scan_indicators(
    latest: DataFrame,
    indicator_catalog: DataFrame,
    names: Iterable[str],
    start: str,
    end: str,
) -> DataFrame:
    """Rows of the named series with ``start <= ref_date < end``, labelled by name.

    Names are matched exactly against the catalog; unmatched names contribute
    nothing (see :func:`unmatched_indicator_names`).
    """
    wanted = list(dict.fromkeys(names))
    codes = indicator_catalog.where(F.col("name").isin(wanted)).select("code", F.col("name").alias("label"))
    rows = latest.where(
        (F.col("ref_date") >= F.to_date(F.lit(start))) & (F.col("ref_date") < F.to_date(F.lit(end)))
    )
    return rows.join(codes, "code", "inner").select(
        F.col("label").alias("name"), "ref_date", "value"
    )


def unmatched_indicator_names(
    spark: SparkSession, indicator_catalog: DataFrame, names: Iterable[str]
) -> DataFrame:
    """Requested names that match no catalog series."""
    wanted = spark.createDataFrame([(n,) for n in dict.fromkeys(names)], "name string")
    return wanted.join(indicator_catalog.select("name"), "name", "left_anti")


def warn_unmatched(spark: SparkSession, indicator_catalog: DataFrame, names: Iterable[str]) -> list[str]:
    """Log and return requested names without a series (a short list of names)."""
    missing = [r["name"] for r in unmatched_indicator_names(spark, indicator_catalog, names).collect()]
    for name in missing:
        log.warning("indicator %r is not available; skipped", name)
    return missing


def policy_rate_codes(indicator_catalog: DataFrame, name: str = POLICY_RATE) -> DataFrame:
    """Codes whose catalog name equals ``name`` in any case."""
    return indicator_catalog.where(F.lower(F.col("name")) == name.lower()).select("code")
