"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A batch of
documents is reduced to one row per digest, the digests the index already
holds are removed by a sort-merge anti-join that reads the index without a
shuffle, and the rest is appended. Running the same batch again adds nothing,
so a run that died half-way can simply be repeated.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkg.llm.text import ascii_lower
from loomkg.session import cut_lineage


class DigestIndex:
    """The digests seen so far, each with the id of the document that stays.

    ``path`` must be on storage that all executors share. ``buckets`` counts
    only when the index is made; by default it is the session's number of
    shuffle partitions.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None, id_type: str = "bigint"):
        self.spark, self.path = spark, path
        self.table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id {id_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {n} BUCKETS LOCATION '{path}'"
        )

    def append_new(self, batch: DataFrame) -> None:
        """Add the rows (digest, keep_id) whose digest the index lacks."""
        seen = self.spark.table(self.table).select("digest").hint("merge")
        batch.join(seen, "digest", "left_anti").select("digest", "keep_id").write.insertInto(self.table)

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Mark the copies in a batch of documents and add its new texts to the index.

    Texts are equal when they are identical after lower-casing A-Z. The
    document that stays is the one the index already knows, else the largest
    id of the batch. Returns one row for every input row: ``doc_id, keep_id,
    group_size, kept, text_sha256``; ``group_size`` counts the batch's rows
    with that text.

    A null text counts as an empty one. Among equal texts a null id never
    stays while another id exists. Rows that repeat one id share its decision.
    An empty batch gives an empty result; other columns are ignored.
    """
    rows = cut_lineage(
        docs.select(
            F.col(id_col).alias("doc_id"), F.unhex(F.sha2(ascii_lower(F.col(text_col)), 256)).alias("digest")
        ),
        "digests",
    )
    batch = rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    index.append_new(batch)
    # Written out, so that the last join shuffles both sides and a text with
    # very many copies can be split over several tasks.
    groups = cut_lineage(batch.drop("keep_id").join(index.rows().hint("merge"), "digest"), "digest-groups")
    return rows.join(groups.hint("merge"), "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


#: The same decisions for one batch and an empty index.
EXACT_DEDUP_SQL = """
WITH d AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS h
  FROM documents)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, h AS text_sha256
FROM d WINDOW g AS (PARTITION BY h)
"""
