"""What written steps leave on disk."""

from __future__ import annotations

import time
from pathlib import Path

from loomkg.session import cut_lineage


def _shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def test_a_written_step_frees_its_shuffle_files(spark):
    before = _shuffle_files(spark)
    step = cut_lineage(spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count())
    until = time.time() + 20
    while (left := _shuffle_files(spark) - before) and time.time() < until:
        time.sleep(0.1)
    assert not left
    assert step.count() == 7


def test_only_replaced_steps_are_removed(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    given = spark.read.parquet(str(tmp_path / "input"))
    first, other = cut_lineage(given, "first"), cut_lineage(given, "other")
    folder = Path(first.inputFiles()[0].removeprefix("file://")).parent
    second = cut_lineage(first.selectExpr("id + 1 AS id"), "second", instead_of=[first, given])
    assert not folder.exists()
    assert given.count() == other.count() == second.count() == 3
