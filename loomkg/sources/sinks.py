"""Writers for tables, N-Triples text and JSON cluster reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> str:
    """Write ``df`` as Parquet at ``path`` and return the path."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def ntriples_lines(triples: DataFrame) -> DataFrame:
    """One N-Triples line per row of ``s, p, o`` (terms already in notation)."""
    return triples.select(F.concat_ws(" ", "s", "p", "o", F.lit(".")).alias("line"))


def write_ntriples(triples: DataFrame, path: str, files: int | None = None) -> str:
    """Write triples as N-Triples text files in the folder ``path``.

    ``files`` optionally reduces the number of part files without a shuffle.
    """
    lines = ntriples_lines(triples)
    if files:
        lines = lines.coalesce(files)
    lines.write.mode("overwrite").text(path)
    return path


def write_json(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").json(path)
    return path
