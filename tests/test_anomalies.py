"""Cohort building blocks on small made-up cohorts, and the MinHash
variants on the smallest knowledge base."""
from __future__ import annotations

import os

from conftest import data_root
from loomkg.jobs import kb
from loomkg.operators import anomalies as AN


def test_maximal_cohorts_drop_strict_subsets(spark):
    members = spark.createDataFrame(
        [(1, 10), (1, 11), (2, 10), (2, 11), (2, 12), (3, 12), (3, 13), (4, 10), (4, 11), (4, 12)],
        "cohort long, pid long",
    )
    kept = {r.cohort for r in AN.maximal_cohorts(members).select("cohort").distinct().collect()}
    # 1 is inside 2 and 4; 2 and 4 are equal sets, neither strictly larger
    assert kept == {2, 3, 4}


def test_minhash_outliers_are_candidates(spark):
    base = os.path.join(data_root(), "sf0.001")
    found = kb.numeric_anomalies_minhash(spark, base)
    cand = kb.numeric_literal_candidates(spark, base)
    assert found.select("s", "p", "o").exceptAll(cand.select("s", "p", "o")).count() == 0
    assert found.filter("cohorts < 1").count() == 0
    maximal = kb.numeric_anomalies_maximal_cohorts(spark, base)
    assert maximal.groupBy("s", "p", "o").count().filter("count > 1").count() == 0


def test_subjects_without_numbers_count_as_members(spark):
    # Ten towns that are alike; the last one has no population, the ninth an absurd one.
    typed = [(f"<t{i}>", "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>", "<http://kb.example.org/ontology/Town>") for i in range(10)]
    values = [
        (f"<t{i}>", "<http://kb.example.org/ontology/population>", f'"{v}"^^<http://www.w3.org/2001/XMLSchema#integer>')
        for i, v in enumerate([10, 11, 12, 10, 11, 12, 10, 11, 90000])
    ]
    found = AN.exact_cohort_outliers(spark.createDataFrame(typed + values, "s string, p string, o string")).collect()
    assert [(r.s, r.value, r.cohorts) for r in found] == [("<t8>", 90000.0, 1)]
    fewer = spark.createDataFrame(typed[:9] + values, "s string, p string, o string")
    assert AN.exact_cohort_outliers(fewer).collect() == []
