"""Scores from the stream (features against the history restricted to the
batch's items and contributors) equal scores computed with features over
the whole history."""
from __future__ import annotations

import os

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from conftest import data_root
from loomkg.jobs import streams
from loomkg.operators import vandalism as VD
from loomkg.streaming import ingest as ST
from loomkg.streaming import scoring as SC


def test_stream_scores_match_batch(spark, tmp_path):
    base = os.path.join(data_root(), "sf0.001")
    revs = spark.read.parquet(f"{base}/revisions.parquet")
    meta = spark.read.parquet(f"{base}/revision_meta.parquet")
    truth = spark.read.parquet(f"{base}/revision_truth.parquet")
    feats = VD.feature_table(revs, meta, truth)
    model = VD.fit(VD.labelled(feats, truth), "tree")
    out, ck = str(tmp_path / "scores"), str(tmp_path / "ck")
    SC.run_scoring(model, ST.file_stream(spark, f"{base}/revisions.parquet"), revs, meta, truth, out, ck)
    got = {r.rev_id: r.score for r in spark.read.parquet(f"{out}/batch=*").collect()}
    want = {
        r.rev_id: r.score
        for r in model.transform(feats.withColumn("label", F.lit(0)))
        .select("rev_id", vector_to_array("probability")[1].alias("score"))
        .collect()
    }
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9)


def test_training_reads_a_written_table(spark, monkeypatch):
    """Training goes over its rows many times; their features are computed once."""

    class Seen(Exception):
        pass

    def fit(train):
        assert "Join" not in train._jdf.queryExecution().optimizedPlan().toString()
        raise Seen

    monkeypatch.setattr(VD, "fit", fit)
    with pytest.raises(Seen):
        streams.revision_stream_scoring(spark, os.path.join(data_root(), "sf0.001"))
