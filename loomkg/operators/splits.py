"""Repeatable splits of the distinct triples for training and evaluation.

Every split is a pure function of the triple and a seed (a hash), so the
same input gives the same split on every run and after any executor loss,
with no driver-side sampling. The k-fold and bootstrap splits number the
triples in hash order with distributed range partitioning first, which
makes fold sizes exact and the bootstrap take exactly n draws.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkg.plans.ranking import global_positions

_SCALE = 1 << 30


def _unit(seed: int, *cols: str) -> F.Column:
    """A repeatable pseudo-random number in [0, 1) from the given columns."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(_SCALE)) / float(_SCALE)


def holdout(triples: DataFrame, rate: float = 0.1, seed: int = 42) -> DataFrame:
    if not 0 <= rate < 1:
        raise ValueError("rate must be in [0, 1)")
    t = triples.select("s", "p", "o").distinct()
    return t.select("s", "p", "o", F.when(_unit(seed, "s", "p", "o") < rate, "test").otherwise("train").alias("fold"))


def _numbered(triples: DataFrame, seed: int) -> DataFrame:
    t = triples.select("s", "p", "o").distinct().withColumn("_h", F.xxhash64(F.lit(seed), "s", "p", "o"))
    return global_positions(t, ["_h", "s", "p", "o"])


def kfold(triples: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Fold 1..k; folds are slices of the hash order, sizes differ by at most 1."""
    if not isinstance(k, int) or not 2 <= k <= 10:
        raise ValueError("k must be an integer from 2 to 10")
    n = _numbered(triples, seed)
    return n.select("s", "p", "o", (F.pmod(F.col("_pos"), F.lit(k)) + 1).cast("int").alias("fold"))


def bootstrap(triples: DataFrame, seed: int = 42) -> DataFrame:
    """Draw n times with replacement from the n triples.

    Draw i (one per triple position) picks position hash(i) mod n; the
    draws are counted per picked position with a partial aggregate and
    joined back. Exactly n draws are made.
    """
    num = _numbered(triples, seed)
    n = num.count()
    picks = (
        num.select(F.pmod(F.xxhash64(F.lit(seed + 1), "_pos"), F.lit(n)).alias("_pos"))
        .groupBy("_pos")
        .agg(F.count(F.lit(1)).alias("draws"))
    )
    return num.join(picks, "_pos", "left").select(
        "s", "p", "o", F.coalesce("draws", F.lit(0)).cast("int").alias("draws"), F.col("draws").isNull().alias("test")
    )
