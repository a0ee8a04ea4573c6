"""Operators on plain triples."""

from __future__ import annotations

from loomkg.operators import triples as TR


def test_tasks_that_remove_repeats_grow_in_number_not_in_size(spark):
    rows = spark.createDataFrame([(f"s{i % 2000}", "p", "o") for i in range(3000)], "s string, p string, o string")
    found = TR.distinct_triples_in_parts(rows, rows=100)
    sizes = found.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    assert sum(sizes) == 2000
    assert len(sizes) == 31 and max(sizes) < 200
