"""How many parts large tables are spread into.  Rows are made up for the tests."""

from __future__ import annotations

from barwise.functions import columns
from barwise.functions.columns import part_count, spread_by


def test_parts_grow_with_the_files_behind_a_table(spark, scratch, monkeypatch):
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.range(2000).selectExpr("id", "id % 50 as k").repartition(2).write.parquet(f"{scratch}/with space=1")
    table = spark.read.parquet(f"{scratch}/with space=1")
    assert part_count(table) == part_count(spark.range(5)) == least
    monkeypatch.setattr(columns, "BYTES_OF_PART", 500)
    spread = spread_by(table.where("k > 0"), ["k"])
    assert spread.rdd.getNumPartitions() > least
    assert spread.count() == 1960
