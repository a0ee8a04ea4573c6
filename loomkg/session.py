"""Session-level helpers: table access, the shared work folder, lineage cuts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

#: The folders that :func:`cut_lineage` wrote in this run, by the table read from them.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``{base}/{name}.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def _checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        # Single-process mode only: every task runs on this machine.
        root = tempfile.mkdtemp(prefix="loomkg-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the cluster's shared checkpoint folder.

    Each call returns a new path, so concurrent or repeated runs never write
    into one another's output.
    """
    root = _checkpoint_root(spark)
    return f"{root.rstrip('/')}/loomkg/{name}-{uuid.uuid4().hex[:12]}"


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def cut_lineage(df: DataFrame, name: str = "step", instead_of: Iterable[DataFrame] = ()) -> DataFrame:
    """Write ``df`` as a table under the shared checkpoint folder and read it back.

    Used by iterative operators so the plan of round *n* does not carry all
    earlier rounds (a checkpointed RDD still keeps its original plan for
    statistics, which grows with every round), and so a lost executor only
    recomputes from the last written table.

    The shuffle files of ``df`` are freed once it is written. Tables of earlier
    calls that nothing reads any more can be given as ``instead_of``: they are
    removed then, so that the disk needed doesn't grow with the number of rounds.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    for table in instead_of:
        if table in _folders:
            _remove(spark, _folders.pop(table))
    written = spark.read.parquet(path)
    _folders[written] = path
    return written
