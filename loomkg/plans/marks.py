"""Find the few rows that a small table may concern, without a shuffle.

A join of wide rows with a table that concerns few of them shuffles them all.
Here the keys of that table become a bitmap, two bytes for each key, which every
task gets. A row whose bit is not set has no match for certain; only the others
need the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
#: Bits in one value of Spark's bitmap functions.
BITMAP = 8 * 4096


def split_by_marks(rows: DataFrame, key: Column, marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that may have a match, rows that have none).

    ``key`` is a hash of a row, and the only column of ``marked`` holds the hashes
    sought. About one in seventeen rows without a match is in the first part too.
    ``marked`` is read twice, ``rows`` once for each part.
    """
    size = BITMAP * max(1, -(-marked.count() * BITS_PER_KEY // BITMAP))

    def place(value: Column) -> Column:
        return F.pmod(value, F.lit(size)) + 1

    sought = place(F.col("_key"))
    bitmaps = marked.toDF("_key").groupBy(F.bitmap_bucket_number(sought).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(sought)).alias("_bits"))
    placed = rows.withColumn("_place", place(key)).withColumn("_bucket", F.bitmap_bucket_number("_place"))
    at = F.bitmap_bit_position("_place").cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, at % 8) == 1, F.lit(False))
    looked_up = placed.join(F.broadcast(bitmaps), "_bucket", "left")
    return looked_up.where(found).select(*rows.columns), looked_up.where(~found).select(*rows.columns)
