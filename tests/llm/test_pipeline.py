"""The stages of the corpus pipeline on odd rows."""

import os

import pytest

import corpus_pipeline
from loomkg.llm import quality_classifier


@pytest.fixture
def folder(spark, tmp_path):
    """A few documents, some of them odd, and labels for them."""
    good = " ".join(f"word{i % 83} and{i % 71} text{i}" for i in range(60)) + "."
    texts = [good, good, None, "", " \n", "#$% " * 80, good.replace("text7", "other"), " ".join(f"fresh{i} line" for i in range(90))]
    rows = [(i, t, "en", "web", len(t or ""), "clash", i) for i, t in enumerate(texts)] + [(0, texts[0], "en", "web", 1, "clash", 0)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, score bigint"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i != 5)) for i in range(8)], "doc_id bigint, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_stages_keep_columns_and_end_in_packed_pieces(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder)
        assert docs.columns == before.columns, name
        assert {r.doc_id for r in docs.collect()} <= {r.doc_id for r in before.collect()}
    assert 5 not in {r.doc_id for r in docs.collect()}
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_empty_corpus(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_kept_documents_are_those_predicted_good(spark, folder):
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    predicted = [r.doc_id for r in quality_classifier.classify_quality(docs, labels).where("predicted = 1").collect()]
    assert sorted(r.doc_id for r in quality_classifier.keep_good_documents(docs, labels).collect()) == sorted(predicted)
