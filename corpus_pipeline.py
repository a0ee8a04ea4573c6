"""Prepare a corpus of documents for training, from raw texts to packed sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkg.llm import line_dedup, near_duplicates, packing, quality_classifier, quality_rules
from loomkg.session import cut_lineage, read_table


def fit_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality rules together find fit."""
    return quality_rules.keep_fit_documents(docs)


def good_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that look like those labelled good."""
    return quality_classifier.keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that stand in an earlier document too; ``n_chars`` follows the text."""
    return line_dedup.remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give all words left their places in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", fit_by_rules),
    ("quality classifier", good_by_classifier),
    ("line dedup", without_repeated_lines),
    ("near duplicates", one_of_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each works on what the one before has written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
