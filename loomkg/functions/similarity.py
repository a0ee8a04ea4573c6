"""String similarity as a vectorised (Arrow-batched) pandas UDF.

Spark has no built-in Jaro-Winkler similarity, so the per-pair comparison
is a small Python helper applied to whole Arrow batches; everything around
it (which strings are compared) stays in Spark expressions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def jaro_winkler(a: str, b: str, prefix_scale: float = 0.1, max_prefix: int = 4) -> float:
    """Jaro-Winkler similarity on code points, case-sensitive."""
    la, lb = len(a), len(b)
    if la == 0 or lb == 0:
        return 0.0
    window = max(max(la, lb) // 2 - 1, 0)
    used = [False] * lb
    matched_a = []
    for i, ch in enumerate(a):
        lo, hi = max(0, i - window), min(lb, i + window + 1)
        for j in range(lo, hi):
            if not used[j] and b[j] == ch:
                used[j] = True
                matched_a.append(ch)
                break
    m = len(matched_a)
    if m == 0:
        return 0.0
    matched_b = [b[j] for j in range(lb) if used[j]]
    transpositions = sum(1 for x, y in zip(matched_a, matched_b) if x != y) / 2
    jaro = (m / la + m / lb + (m - transpositions) / m) / 3
    prefix = 0
    for x, y in zip(a[:max_prefix], b[:max_prefix]):
        if x != y:
            break
        prefix += 1
    return jaro + prefix * prefix_scale * (1 - jaro)


def _jw_batch(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(
        [None if (x is None or y is None or x == "" or y == "") else jaro_winkler(x, y) for x, y in zip(a, b)],
        dtype="float64",
    )


def jaro_winkler_col(a: Column, b: Column) -> Column:
    """Jaro-Winkler similarity of two string columns; null when either side
    is null or empty. (The UDF is built here, on the driver, so importing
    this module on an executor needs no session.)"""
    return pandas_udf(_jw_batch, "double")(a, b)
