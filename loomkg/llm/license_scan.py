"""Find licence phrases and notices in documents by diagonal voting.

Every rolling k-gram of words of a document is joined, by its hash, to the
places of the same k-gram in the licence templates. A k-gram at word ``i`` of
the document and word ``j`` of a template votes for the diagonal ``i - j``,
the word at which a full copy of the template would start. Votes are summed
per diagonal, neighbouring diagonals (a copy with words added or left out)
are merged, and a span counts when enough of its template has voted; a short
phrase must be there in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkg.llm.text import ascii_lower, computed_once, whole_text
from loomkg.session import cut_lineage

#: Words are runs of a-z, 0-9 and all characters beyond ASCII.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that must stand word by word, with their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Further public licence names and notices; the long ones may differ in a few words.
NOTICES = {
    "mit license": "mit",
    "apache license": "apache",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "you may not use this file except in compliance with the license": "apache",
}

#: Templates of fewer words must be there in full.
LONG = 4
#: Words in a k-gram: with 2, a changed word costs a notice no more than two votes.
GRAM = 2


def _grams(words: Column) -> Column:
    """Hashes of the k-grams, one per start; the last k-1 starts are incomplete and match nothing."""
    return F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + j) for j in range(1, GRAM)]))


def template_grams(spark: SparkSession, base: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per k-gram of each template: ``gram, template, label, is_base, length, grams, at``."""
    rows = [
        F.struct(F.lit(t).alias("template"), F.lit(label).alias("label"), F.lit(is_base).alias("is_base"))
        for is_base, group in ((True, base), (False, notices))
        for t, label in group.items()
    ]
    templates = computed_once(spark.range(1).select(F.inline(F.array(*rows))), words=F.split("template", " "))
    length = F.size("words")
    return (
        templates.withColumn("length", length)
        .withColumn("grams", length - GRAM + 1)
        .select("*", F.posexplode(_grams(F.col("words"))).alias("at", "gram"))
        .where("at < grams")
        .drop("words")
    )


def license_spans(
    docs: DataFrame,
    base: dict[str, str] | None = None,
    notices: dict[str, str] | None = None,
    min_coverage: float = 0.6,
    slack: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every place where a licence phrase or notice stands.

    Returns ``doc_id, label, is_base, first_word, coverage``, words counted
    from 0. Diagonals at most ``slack`` words apart belong to one copy of a
    notice, which counts from ``min_coverage`` of the notice's k-grams on.
    The templates are few and given by the caller, so they are broadcast.

    Null and empty texts have no spans. Rows that repeat one id, or have
    none, are searched as one document; other columns are ignored.
    """
    base = BASE_PHRASES if base is None else base
    notices = NOTICES if notices is None else notices
    templates = template_grams(docs.sparkSession, base, notices)
    words = computed_once(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")),
        words=F.filter(F.split(ascii_lower(F.col("text")), NOT_WORD), lambda w: w != ""),
    )
    places = words.select("doc_id", F.posexplode(_grams(F.col("words"))).alias("word", "gram"))
    diagonals = cut_lineage(
        places.join(F.broadcast(templates), "gram")
        .groupBy("doc_id", "template", "label", "is_base", "length", "grams", (F.col("word") - F.col("at")).alias("diagonal"))
        .agg(F.collect_set("at").alias("votes")),
        "diagonals",
    )
    phrases = diagonals.where(F.col("length") < LONG).where(F.size("votes") == F.col("grams"))
    by_copy = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    notice = (
        diagonals.where(F.col("length") >= LONG)
        .withColumn("starts", (F.col("diagonal") - F.lag("diagonal", 1, -(10**9)).over(by_copy) > slack).cast("int"))
        .withColumn("copy", F.sum("starts").over(by_copy))
        .groupBy("doc_id", "template", "label", "is_base", "grams", "copy")
        .agg(F.min("diagonal").alias("diagonal"), F.size(F.array_distinct(F.flatten(F.collect_list("votes")))).alias("n"))
        .withColumn("coverage", F.col("n") / F.col("grams"))
        .where(F.col("coverage") >= min_coverage)
    )
    columns = ["doc_id", "label", "is_base", F.greatest("diagonal", F.lit(0)).cast("long").alias("first_word")]
    return phrases.select(*columns, F.lit(1.0).alias("coverage")).unionByName(notice.select(*columns, "coverage"))


def license_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row per document with what ``license_spans`` found in it.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score``: places of base phrases, the smallest and largest of their
    starts (null without any), distinct sorted labels joined by commas (empty
    without any) and the best coverage, 0 without any span.
    """
    found = license_spans(docs, id_col=id_col, text_col=text_col, **options).groupBy(F.col("doc_id").alias("found_id")).agg(
        F.count(F.when(F.col("is_base"), 1)).alias("n_base"),
        F.min(F.when(F.col("is_base"), F.col("first_word"))).alias("first_word"),
        F.max(F.when(F.col("is_base"), F.col("first_word"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("is_base"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("coverage").alias("score"),
    )
    counts = docs.select(
        F.col(id_col).alias("doc_id"),
        F.regexp_count(whole_text(F.col(text_col)), F.lit(WORD_ANY_CASE)).cast("long").alias("n_words"),
    )
    return counts.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
