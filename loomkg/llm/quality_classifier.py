"""Classify documents by quality with regularised quadratic discriminants.

Each class is a normal distribution over transformed document statistics. Its
covariance is shrunk towards that of both classes together and towards a
diagonal, so that statistics which hardly vary within a class do no harm. The
Cholesky factors are inverted once; a score needs only the two squared
Mahalanobis distances they give.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkg.llm.quality_rules import text_measures
from loomkg.session import cut_lineage

#: Statistic -> expression over the text measures; square roots and logarithms make them less skewed.
STATISTICS = {
    "length": "ln(1 + n_words)",
    "word_length": "ln((1 + word_chars) / (1 + n_words))",
    "symbols": "sqrt(least(1, n_symbols / (1 + n_words)))",
    "capitals": "sqrt(n_capitals / (1 + word_chars))",
    "shouts": "sqrt(least(1, n_shouts / (1 + n_words)))",
    "repeated_words": "sqrt(n_repeat_words / (1 + n_words))",
    "repeated_lines": "sqrt(n_dup_lines / (1 + n_lines))",
}


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and one number per statistic for every document, computed once and written out."""
    measures = text_measures(docs, id_col, text_col)
    return cut_lineage(measures.select("doc_id", *[F.expr(e).alias(name) for name, e in STATISTICS.items()]), "statistics")


def fit_discriminants(labelled: DataFrame, label_col: str, shrink: float = 0.1, floor: float = 1e-3) -> list[dict]:
    """Prior, mean and inverted Cholesky factor of each class, 0 first.

    One aggregate over all labelled rows gives counts, sums and products.
    ``shrink`` is the weight of the common covariance in each class, and
    ``floor`` is added to every variance. A class without rows gets the mean
    and covariance of all and the prior of half a row; null labels are left out.
    """
    names = list(STATISTICS)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[: i + 1]]
    sums = labelled.where(F.col(label_col).isin(0, 1)).groupBy(F.col(label_col).cast("int").alias("label")).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(a) for a in names]).alias("x"), F.array(*[F.sum(F.col(a) * F.col(b)) for a, b in pairs]).alias("xx")
    )
    d = len(names)
    n, x, xx = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    for row in sums.collect():  # two rows at most
        n[row["label"]], x[row["label"]] = row["n"], row["x"]
        for (a, b), value in zip(pairs, row["xx"]):
            i, j = names.index(a), names.index(b)
            xx[row["label"], i, j] = xx[row["label"], j, i] = value
    total = max(n.sum(), 1)
    middle = x.sum(0) / total
    common = xx.sum(0) / total - np.outer(middle, middle)
    classes = []
    for c in (0, 1):
        mean = x[c] / n[c] if n[c] else middle
        own = xx[c] / n[c] - np.outer(mean, mean) if n[c] else common
        covariance = (1 - shrink) * own + shrink * common + floor * np.eye(d)
        inverse = np.linalg.inv(np.linalg.cholesky(covariance))
        classes.append({"prior": (n[c] + 0.5) / (total + 1), "mean": mean, "inverse": inverse})
    return classes


def quality_score(classes: list[dict]) -> Column:
    """Probability of class 1 from the difference of the two log densities."""
    names = list(STATISTICS)

    def log_density(model: dict) -> Column:
        constant = np.log(model["prior"]) + np.log(np.diag(model["inverse"])).sum()
        distance = F.lit(0.0)
        for row in range(len(names)):
            weights = model["inverse"][row, : row + 1]
            shift = float(weights @ model["mean"][: row + 1])
            z = sum((F.col(a) * float(w) for a, w in zip(names, weights)), F.lit(-shift))
            distance = distance + z * z
        return F.lit(float(constant)) - distance / 2

    return 1 / (1 + F.exp(F.least(log_density(classes[0]) - log_density(classes[1]), F.lit(700.0))))


def held_out(doc_id: Column, folds: int = 5, fold: int = 0) -> Column:
    """Whether a document belongs to the fold that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def classify_quality(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", threshold: float = 0.3,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``.

    The classes are learned from the labelled documents outside the held-out
    fold. ``predicted`` is 1 from ``threshold`` on. Null texts count as empty
    and are scored as such; a document without id is scored but never learned
    from. Without any labels every score is 0.5. Other columns are ignored.
    """
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label"))
    return _scored(document_statistics(docs, id_col, text_col), known, threshold).select("doc_id", "held_out", "score", "predicted")


def _scored(statistics: DataFrame, known: DataFrame, threshold: float) -> DataFrame:
    learned = statistics.select("doc_id", *STATISTICS).where(~held_out(F.col("doc_id"))).join(known, "doc_id")
    classes = fit_discriminants(learned, "label")
    return statistics.withColumn("held_out", held_out(F.col("doc_id"))).withColumn("score", quality_score(classes)).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def keep_good_documents(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", threshold: float = 0.3,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """The documents predicted to be of quality 1, with all their columns.

    Each document is written once beside its statistics and filtered there, so no text is shuffled.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    statistics = document_statistics(rows, "row", "text").withColumnRenamed("doc_id", "row")
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label"))
    return _scored(statistics.withColumn("doc_id", F.col("row")[id_col]), known, threshold).where("predicted = 1").select("row.*")
