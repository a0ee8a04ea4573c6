"""Distributed global ranking.

A dense 1..n numbering or a per-group rank over a total order is usually
written as ``row_number() OVER (ORDER BY ...)``, which Spark runs in a
single task. Here the order is established by range partitioning instead:
each partition holds a contiguous, sorted slice; per-partition row counts
(one row per partition, so their size is bounded by the partition count)
give each slice its offset. Hot keys are spread over several partitions
because the range bounds include the ordering value itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomkg.session import cut_lineage


def global_positions(df: DataFrame, order_cols: list[str], out: str = "_pos", partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row in the total order.

    Rows equal in every ``order_cols`` value get distinct, arbitrary
    consecutive positions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
    )
    # Materialise once so the counts and the rows see the same partitioning.
    ordered = cut_lineage(ordered)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(out, F.col("_off") + F.col("_local"))
        .drop("_pid", "_local", "_off")
    )


def dense_ids(terms: DataFrame, term_col: str, out: str = "id") -> DataFrame:
    """Number the distinct values of ``term_col`` 1..n in byte order."""
    distinct = terms.select(term_col).distinct()
    return global_positions(distinct, [term_col]).select(term_col, (F.col("_pos") + 1).alias(out))


def group_ranks(df: DataFrame, keys: list[str], value: str, out: str = "_rank") -> DataFrame:
    """Add the 1-based rank of ``value`` within each group of ``keys`` and the
    group size ``_n``. Works for groups of any size (a hot group is split
    over several partitions)."""
    pos = global_positions(df, keys + [value])
    bounds = pos.groupBy(*keys).agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n"))
    return pos.join(bounds, keys).withColumn(out, F.col("_pos") - F.col("_start") + 1).drop("_pos", "_start")


def group_quartile_fences(df: DataFrame, keys: list[str], value: str, min_size: int = 1) -> DataFrame:
    """Exact quartiles per group by the p*(n+1) rule with clamping.

    For q in (0.25, 0.75): pos = q*(n+1); x1 if pos < 1, xn if pos >= n,
    else x_floor(pos) + frac*(x_floor(pos)+1 - x_floor(pos)). Returns one row
    per group with ``n, q1, q3``. Only the few rows at the needed ranks are
    carried past the ranking step.
    """
    ranked = group_ranks(df.select(*keys, value), keys, value)
    ranked = ranked.filter(F.col("_n") >= min_size)

    def lo_hi(q: float):
        pos = F.lit(q) * (F.col("_n") + 1)
        lo = F.when(pos < 1, 1).when(pos >= F.col("_n"), F.col("_n")).otherwise(F.floor(pos))
        hi = F.when(pos < 1, 1).when(pos >= F.col("_n"), F.col("_n")).otherwise(F.floor(pos) + 1)
        frac = F.when((pos < 1) | (pos >= F.col("_n")), 0.0).otherwise(pos - F.floor(pos))
        return lo, hi, frac

    l1, h1, f1 = lo_hi(0.25)
    l3, h3, f3 = lo_hi(0.75)
    r = F.col("_rank")
    needed = ranked.filter((r == l1) | (r == h1) | (r == l3) | (r == h3))
    v = F.col(value).cast("double")
    agg = needed.groupBy(*keys).agg(
        F.first("_n").alias("n"),
        F.max(F.when(r == l1, v)).alias("_l1"),
        F.max(F.when(r == h1, v)).alias("_h1"),
        F.max(F.when(r == l3, v)).alias("_l3"),
        F.max(F.when(r == h3, v)).alias("_h3"),
        F.first(f1).alias("_f1"),
        F.first(f3).alias("_f3"),
    )
    return agg.select(
        *keys,
        "n",
        (F.col("_l1") + F.col("_f1") * (F.col("_h1") - F.col("_l1"))).alias("q1"),
        (F.col("_l3") + F.col("_f3") * (F.col("_h3") - F.col("_l3"))).alias("q3"),
    )
