"""Structured Streaming jobs: N-Triples and revision ingest, live predicate
statistics and hourly item edits.

Every query keeps its progress in a checkpoint folder, so a stop and
restart with the same folder resumes where it left off:

* ingest queries de-duplicate on their key with streaming state
  (``dropDuplicates``) and append to a file sink, which commits each
  micro-batch exactly once;
* predicate statistics keep a table of the facts seen and add up what each
  micro-batch brings to it: joins with that table cost far less per fact
  than three keys each in streaming state;
* hourly edits de-duplicate tagged keys (a revision or an editor of an
  item-hour) and count them in one streaming aggregate. Its changed rows are written per micro-batch into a folder
  named by the batch id (a replayed batch overwrites its own folder), and
  the current table is the newest row per key across those folders.

No watermark is set on purpose: late and clock-skewed records must still
count in their own window, so state is kept for every key. Unless the
session names another provider, that state lives in RocksDB on the
executors' disks rather than in the JVM heap.
"""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkg.sources import ntriples as NT

#: A micro-batch takes files up to this size together. Each batch opens and commits the state
#: of every partition, so the number of batches follows the input's size, not its number of files.
BATCH_BYTES = 1 << 30

_STATE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
}


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def file_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path``; the schema is taken from the
    files already there. ``path`` is a table folder, or a single file, which
    is then streamed from its folder with a file-name filter. A batch has
    ``files_per_batch`` files, or as many as fit into ``BATCH_BYTES``."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Queries started inside keep their state on disk, unless the session has a provider of its own."""
    kept = {k: spark.conf.get(k, None) for k in STATE_ON_DISK}
    if any(kept.values()):
        yield
        return
    for k, v in STATE_ON_DISK.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k in STATE_ON_DISK:
            spark.conf.unset(k)


def _run(writer, trigger_once: bool = True):
    with _state_on_disk(writer._spark):
        q = writer.trigger(availableNow=True).start() if trigger_once else writer.start()
    if trigger_once:
        q.awaitTermination()
    return q


def ingest_ntriples(lines: DataFrame, out: str, quarantine: str, checkpoint: str, trigger_once: bool = True):
    """Parse streamed lines; each line_no is written once to ``out`` or to
    ``quarantine``. Returns the two streaming queries."""
    once = lines.dropDuplicates(["line_no"])
    parsed, bad = NT.parse_lines(once)
    q1 = _run(
        parsed.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/parsed").option("path", out),
        trigger_once,
    )
    q2 = _run(
        bad.select("line_no", "file_name", "line")
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .option("path", quarantine),
        trigger_once,
    )
    return q1, q2


def ingest_revisions(revisions: DataFrame, out: str, checkpoint: str, trigger_once: bool = True):
    """Append every distinct rev_id once to the revision table at ``out``."""
    return _run(
        revisions.dropDuplicates(["rev_id"])
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", out),
        trigger_once,
    )


def _write_changes(out: str, keys: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{out}/batch={batch_id}"
        )

    return write


def current_table(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """Newest row per key across the per-batch change folders."""
    changes = spark.read.option("basePath", out).parquet(f"{out}/batch=*")
    value_cols = [c for c in changes.columns if c not in keys and c not in ("_batch", "batch")]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col("_batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def _unseen(rows: DataFrame, seen: DataFrame | None, keys: list[str]) -> DataFrame:
    """The distinct ``keys`` of ``rows`` that ``seen`` lacks; nulls are equal."""
    new = rows.select(*keys).distinct()
    if seen is None:
        return new
    old = seen.select(*[F.col(k).alias(f"_{k}") for k in keys])
    return new.join(old, reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]), "left_anti")


def count_new_facts(batch: DataFrame, batch_id: int, out: str) -> None:
    """Add a batch to the fact table and its new facts, subjects and objects to the counts per predicate."""
    spark = batch.sparkSession
    facts = f"{out}/facts"
    seen = spark.read.parquet(facts).filter(F.col("batch") < batch_id) if batch_id else None
    _unseen(batch, seen, ["s", "p", "o"]).write.mode("overwrite").parquet(f"{facts}/batch={batch_id}")
    new = spark.read.parquet(f"{facts}/batch={batch_id}")
    counts = [
        rows.groupBy("p").agg(F.count(F.lit(1)).alias(name))
        for name, rows in (("facts", new), ("subjects", _unseen(new, seen, ["p", "s"])), ("objects", _unseen(new, seen, ["p", "o"])))
    ]
    reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts).groupBy("p").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("facts", "subjects", "objects")]
    ).write.mode("overwrite").parquet(f"{out}/counts/batch={batch_id}")


def run_predicate_stats(triples: DataFrame, out: str, checkpoint: str, trigger_once: bool = True):
    return _run(
        triples.select("s", "p", "o")
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: count_new_facts(batch, batch_id, out)),
        trigger_once,
    )


def predicate_stats_table(spark: SparkSession, out: str) -> DataFrame:
    cur = spark.read.parquet(f"{out}/counts").groupBy("p").agg(*[F.sum(c).alias(c) for c in ("facts", "subjects", "objects")])
    return cur.select(
        "p",
        "facts",
        "subjects",
        "objects",
        (F.col("subjects") / F.col("facts")).alias("functionality"),
        (F.col("objects") / F.col("facts")).alias("inverse_functionality"),
    )


def hourly_item_edits(revisions: DataFrame) -> DataFrame:
    """Streaming edits, editors and anonymous edits per item and UTC hour."""
    r = revisions.select(
        "rev_id", "item_id", "contributor_id",
        F.date_trunc("hour", F.col("ts").cast("timestamp_ntz")).alias("window_start"),
    )
    tagged = r.select(
        "item_id", "window_start", F.lit("rev").alias("kind"), F.col("rev_id").alias("key"),
        F.col("contributor_id").isNull().alias("anon"),
    ).unionByName(
        r.filter(F.col("contributor_id").isNotNull()).select(
            "item_id", "window_start", F.lit("editor").alias("kind"), F.col("contributor_id").alias("key"),
            F.lit(False).alias("anon"),
        )
    )
    return (
        tagged.dropDuplicates(["item_id", "window_start", "kind", "key"])
        .groupBy("item_id", "window_start")
        .agg(
            F.sum(F.when(F.col("kind") == "rev", 1).otherwise(0)).cast("bigint").alias("edits"),
            F.sum(F.when(F.col("kind") == "editor", 1).otherwise(0)).cast("bigint").alias("editors"),
            F.sum(F.when((F.col("kind") == "rev") & F.col("anon"), 1).otherwise(0)).cast("bigint").alias("anonymous"),
        )
    )


def run_hourly_item_edits(revisions: DataFrame, out: str, checkpoint: str, trigger_once: bool = True):
    return _run(
        hourly_item_edits(revisions)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_changes(out, ["item_id", "window_start"])),
        trigger_once,
    )
