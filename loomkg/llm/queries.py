"""Corpus queries over the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkg.llm import byte_bpe, exact_dedup, html_text, language_model, license_scan, line_dedup, minhash, near_duplicates, packing, quality_classifier, quality_rules
from loomkg.session import read_table, work_path


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are copies of one another, and which one of each group stays."""
    index = exact_dedup.DigestIndex(spark, work_path(spark, "digest-index"))
    return exact_dedup.deduplicate(read_table(spark, sf_dir, "documents"), index)


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices found in each document."""
    return license_scan.license_report(read_table(spark, sf_dir, "documents"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures of each document and whether the rules together keep it."""
    judged = quality_rules.judge_quality(read_table(spark, sf_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "fit"
    )


def token_digests(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of each document, and digests of its token ids and of the text they decode to.

    ``tokenizer_dir`` holds the vocabulary; by default the environment variable TOKENIZER_DIR names it.
    """
    ranks = byte_bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(read_table(spark, sf_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learned quality score of each document."""
    return quality_classifier.classify_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's words go in training sequences of equal length."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents"))


def text_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of each document under a language model of the corpus."""
    return language_model.score_texts(read_table(spark, sf_dir, "documents"))


def without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents without passages that stand in an earlier document too."""
    return line_dedup.remove_repeated_lines(read_table(spark, sf_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class of near-duplicates and number of links of each document."""
    return near_duplicates.near_duplicates(read_table(spark, sf_dir, "documents"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of each web page."""
    return html_text.extract_text(read_table(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents similar texts connect, by word 3-grams, and which one of each component stays."""
    return minhash.near_duplicate_components(read_table(spark, sf_dir, "documents"))
