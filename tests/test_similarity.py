"""Jaro-Winkler values against published reference pairs, and the column
form on rows the test builds (nulls and empty strings give null)."""
from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from loomkg.functions.similarity import jaro_winkler, jaro_winkler_col
from loomkg.jobs import revisions


@pytest.mark.parametrize(
    "a,b,want",
    [("MARTHA", "MARHTA", 0.9611), ("DWAYNE", "DUANE", 0.84), ("DIXON", "DICKSONX", 0.8133), ("abc", "abc", 1.0), ("abc", "xyz", 0.0)],
)
def test_reference_values(a, b, want):
    assert jaro_winkler(a, b) == pytest.approx(want, abs=1e-4)


def test_column(spark):
    df = spark.createDataFrame([("MARTHA", "MARHTA"), (None, "x"), ("", "x"), ("é", "é")], "a string, b string")
    got = [r.s for r in df.select(jaro_winkler_col(F.col("a"), F.col("b")).alias("s")).collect()]
    assert got[0] == pytest.approx(0.9611, abs=1e-4)
    assert got[1] is None and got[2] is None
    assert got[3] == 1.0


def test_tail_similarity_bounds(spark):
    rows = revisions.tail_label_similarity(spark, os.path.join(data_root(), "sf0.001")).collect()
    assert len(rows) == len({r.rev_id for r in rows})
    for r in rows:
        for v in (r.label_sim, r.sitelink_sim, r.parent_sim):
            assert v is None or 0.0 <= v <= 1.0
