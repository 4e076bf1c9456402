"""Reading the raw tables and locating the shared folder for written tables.

Raw inputs are Parquet tables named after their content (``bars_raw``,
``bar_fetches``, ``indicator_obs``...) inside one folder.  Written tables
(current bars, saved datasets, stores) go under the cluster's shared
checkpoint folder, which every executor can reach.
"""

from __future__ import annotations

import logging
import posixpath
import tempfile

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

RAW_TABLES = (
    "instruments",
    "bar_fetches",
    "bars_raw",
    "bar_files",
    "indicator_catalog",
    "indicator_obs",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(posixpath.join(base_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """Folder under the shared checkpoint directory named by the session.

    The checkpoint directory is the one location a cluster guarantees to be
    visible from every executor, so written tables live below it.
    """
    base = None
    try:
        base = spark.sparkContext.getCheckpointDir()
    except Exception:
        base = None
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base and spark.sparkContext.master.startswith("local"):
        # A single-machine session: every task shares this machine's disk.
        base = tempfile.mkdtemp(prefix="barwise-")
        spark.sparkContext.setCheckpointDir(base)
        log.warning("spark.checkpoint.dir is not set; using %s for this local session", base)
        base = spark.sparkContext.getCheckpointDir() or base
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return posixpath.join(base.rstrip("/"), "barwise", *parts)
