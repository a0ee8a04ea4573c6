"""Rows that a small table may concern."""

from __future__ import annotations

from pyspark.sql import functions as F

from loomkg.plans.marks import split_by_marks


def test_no_match_is_lost_and_few_other_rows_are_looked_at(spark):
    rows = spark.range(100_000).select("id", F.lit("text").alias("text"))
    sought = spark.range(0, 100_000, 20).select(F.xxhash64("id").alias("key"))
    unclear, others = split_by_marks(rows, F.xxhash64("id"), sought)
    assert unclear.where("id % 20 = 0").count() == 5000 and unclear.count() < 15_000
    assert unclear.union(others).distinct().count() == 100_000 and others.columns == rows.columns
    unclear, others = split_by_marks(rows, F.xxhash64("id"), sought.limit(0))
    assert unclear.isEmpty() and others.count() == 100_000
