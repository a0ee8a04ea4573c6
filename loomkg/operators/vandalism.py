"""Vandalism scoring of wiki revisions: one feature table from the comment,
item-body, change, contributor and activity features, and Spark ML
classifiers trained on it.

Every feature table is keyed by rev_id and built by projections and
aggregates; they are joined once on rev_id. Categorical columns are
indexed and every numeric column is imputed inside the ML pipeline, so
the same fitted pipeline scores new revisions (batch or stream).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkg.operators import revision_features as RF
from loomkg.operators import revisions as RV
from loomkg.session import cut_lineage

CATEGORICAL = ["content_type", "action_class", "continent_code"]


def feature_table(revs: DataFrame, meta: DataFrame, truth: DataFrame) -> DataFrame:
    """One row per distinct revision: about a hundred numeric features
    (double, nulls kept) and the categorical columns of :data:`CATEGORICAL`.
    The truth table is only read for the enrichment join; no label column
    becomes a feature. Bodies are measured row by row and never shuffled."""
    r = cut_lineage(RV.distinct_revisions(revs.drop("body")), "revisions")
    bodies = cut_lineage(RF.body_measures(revs, RV.body_counts(revs).drop("item_number")), "body-measures")
    changes = RV.change_features(r, bodies)
    parts = [
        RV.character_features(r),
        RF.tail_classes(r),
        RV.word_features(r),
        RF.comment_content(r),
        bodies,
        RF.body_changes(r, bodies),
        changes,
        RV.contributor_features(r, meta).drop("country_code"),
        RV.comment_fields(r).select("rev_id", "action_class"),
        RV.tail_label_similarity(revs),
        RV.enrich(r, meta, truth).select(
            "rev_id", "contributor_changed", "user_items", "item_revisions", "item_users",
            F.hour("ts").alias("hour"), F.dayofweek("ts").alias("weekday"),
        ),
    ]
    joined = reduce(lambda a, b: a.join(b, "rev_id", "left"), parts)
    out = []
    for name, dtype in joined.dtypes:
        if name == "rev_id" or name in CATEGORICAL:
            out.append(F.col(name))
        elif dtype == "boolean":
            out.append(F.col(name).cast("double").alias(name))
        elif dtype in ("int", "bigint", "double", "float", "smallint"):
            out.append(F.col(name).cast("double").alias(name))
    return joined.select(*out)


def numeric_columns(features: DataFrame) -> list[str]:
    return [c for c in features.columns if c not in ["rev_id", "label"] + CATEGORICAL]


def labelled(features: DataFrame, truth: DataFrame) -> DataFrame:
    """Features of the revisions with a truth row; label 1 for a rollback."""
    t = truth.select("rev_id", (F.col("rollback_reverted") == "T").cast("int").alias("label"))
    return features.join(t, "rev_id")


def pipeline(features: DataFrame, model: str = "forest", seed: int = 7):
    """An unfitted pipeline: index categoricals, impute numerics, assemble,
    then the chosen classifier."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import (
        DecisionTreeClassifier,
        GBTClassifier,
        LogisticRegression,
        MultilayerPerceptronClassifier,
        RandomForestClassifier,
    )
    from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler

    nums = numeric_columns(features)
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    imp = Imputer(inputCols=nums, outputCols=[f"{c}_f" for c in nums], strategy="median")
    stages = idx + [imp]
    cat_cols = [f"{c}_ix" for c in CATEGORICAL]
    if model in ("logistic", "perceptron"):
        stages.append(OneHotEncoder(inputCols=cat_cols, outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep"))
        cat_cols = [f"{c}_oh" for c in CATEGORICAL]
    stages.append(VectorAssembler(inputCols=[f"{c}_f" for c in nums] + cat_cols, outputCol="raw", handleInvalid="keep"))
    if model in ("logistic", "perceptron"):
        stages.append(StandardScaler(inputCol="raw", outputCol="features"))
    else:
        stages[-1].setOutputCol("features")
    # Trees need a bin for each category, and one for those not seen in training.
    bins = max(64, 2 + max(features.agg(*(F.count_distinct(c) for c in CATEGORICAL)).first()))
    if model == "forest":
        clf = RandomForestClassifier(numTrees=100, maxDepth=8, seed=seed, maxBins=bins)
    elif model == "tree":
        clf = DecisionTreeClassifier(maxDepth=6, seed=seed, maxBins=bins)
    elif model == "boosted":
        clf = GBTClassifier(maxIter=40, maxDepth=4, seed=seed, maxBins=bins)
    elif model == "logistic":
        clf = LogisticRegression(maxIter=100, regParam=0.01)
    elif model == "perceptron":
        # the input width is set by fit() once the encoded width is known
        clf = MultilayerPerceptronClassifier(maxIter=200, seed=seed)
    else:
        raise ValueError(f"unknown model {model}")
    stages.append(clf.setLabelCol("label").setFeaturesCol("features"))
    return Pipeline(stages=stages)


def fit(train: DataFrame, model: str = "forest", seed: int = 7):
    p = pipeline(train, model, seed)
    if model == "perceptron":
        # the input layer must match the assembled width: fit the
        # preparation stages once to read it
        from pyspark.ml import Pipeline

        prep = Pipeline(stages=p.getStages()[:-1]).fit(train)
        width = prep.transform(train.limit(1)).select("features").first()[0].size
        p.getStages()[-1].setLayers([width, 16, 2])
    return p.fit(train)


def scores(model, test: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    return model.transform(test).select(
        "rev_id", F.col("label").cast("int").alias("label"), vector_to_array("probability")[1].alias("score"),
        F.col("prediction"),
    )


def metrics(scored: DataFrame) -> DataFrame:
    """Area under ROC and PR, accuracy, weighted precision and recall."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator

    s = scored.select(F.col("score").alias("rawPrediction"), F.col("label").cast("double").alias("label"), "prediction")
    b = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label")
    m = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    spark = scored.sparkSession
    row = {
        "auc_roc": b.setMetricName("areaUnderROC").evaluate(s),
        "auc_pr": b.setMetricName("areaUnderPR").evaluate(s),
        "accuracy": m.setMetricName("accuracy").evaluate(s),
        "weighted_precision": m.setMetricName("weightedPrecision").evaluate(s),
        "weighted_recall": m.setMetricName("weightedRecall").evaluate(s),
    }
    return spark.createDataFrame([row])
