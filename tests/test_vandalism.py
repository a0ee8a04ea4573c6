"""Vandalism scoring: held-out revisions only, scores in [0, 1], and the
area under the ROC curve of the default model at least 0.75."""
from __future__ import annotations

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from conftest import data_root
from loomkg.jobs import revisions


def test_classifier_quality(spark):
    base = os.path.join(data_root(), "sf0.01")
    scored = revisions.vandalism_classifier(spark, base)
    assert scored.filter(F.pmod("rev_id", F.lit(5)) != 0).count() == 0
    assert scored.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert scored.groupBy("rev_id").count().filter("count > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(
        scored.withColumn("label", F.col("label").cast("double"))
    )
    assert auc >= 0.75


def test_feature_table_has_no_label(spark):
    base = os.path.join(data_root(), "sf0.001")
    cols = set(revisions.vandalism_feature_table(spark, base).columns)
    assert not cols & {"rollback", "undo_restore", "rollback_reverted", "undo_restore_reverted", "label"}
