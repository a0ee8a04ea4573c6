"""Vandalism scores for revisions arriving as a stream.

A pipeline model trained beforehand (and saved) scores each micro-batch.
Features that look at other revisions (parent, per-item and per-user
activity) are computed against the known revision history, restricted by a
semi-join to the items and contributors the micro-batch touches, so the
work per batch follows the batch and not the whole history. Each batch's
scores go to a folder named by its batch id; a replayed batch overwrites
its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkg.operators import vandalism as VD
from loomkg.streaming.ingest import _run


def score_batch(model, batch: DataFrame, history: DataFrame, meta: DataFrame, truth: DataFrame) -> DataFrame:
    b = batch.dropDuplicates(["rev_id"])
    items = b.select("item_id").distinct()
    users = b.filter(F.col("contributor_id").isNotNull()).select("contributor_id").distinct()
    context = history.join(items, "item_id", "left_semi").unionByName(
        history.join(users, "contributor_id", "left_semi")
    ).unionByName(b.select(*history.columns))
    feats = VD.feature_table(context, meta, truth).join(b.select("rev_id"), "rev_id", "left_semi")
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(feats.withColumn("label", F.lit(0)))
    return scored.select("rev_id", vector_to_array("probability")[1].alias("score"))


def run_scoring(model, revisions: DataFrame, history: DataFrame, meta: DataFrame, truth: DataFrame,
                out: str, checkpoint: str, trigger_once: bool = True):
    def write(batch: DataFrame, batch_id: int) -> None:
        score_batch(model, batch, history, meta, truth).withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode(
            "overwrite"
        ).parquet(f"{out}/batch={batch_id}")

    return _run(revisions.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), trigger_once)
