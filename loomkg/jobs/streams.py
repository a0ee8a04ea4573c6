"""Streaming jobs run over the stored tables as their file source.

Each job streams the table's files, runs to the end of the available input
(``availableNow``), and returns the resulting table. The output and the
checkpoint live under the session's shared checkpoint folder; a caller
that keeps the same ``out`` and ``checkpoint`` paths across runs gets a
query that resumes instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomkg.session import work_path
from loomkg.streaming import ingest as ST


def _src(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def ntriples_stream_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = out or work_path(spark, "nt_stream")
    lines = ST.file_stream(spark, _src(base, "nt_lines"))
    ST.ingest_ntriples(lines, f"{out}/triples", f"{out}/quarantine", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/triples")


def revision_stream_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = out or work_path(spark, "revision_stream")
    revs = ST.file_stream(spark, _src(base, "revisions"))
    ST.ingest_revisions(revs, f"{out}/revisions", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/revisions")


def predicate_stats_stream(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = out or work_path(spark, "predicate_stream")
    triples = ST.file_stream(spark, _src(base, "kb_triples"))
    ST.run_predicate_stats(triples, f"{out}/stats", f"{out}/_checkpoint")
    return ST.predicate_stats_table(spark, f"{out}/stats")


def item_hourly_edits(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = out or work_path(spark, "hourly_stream")
    revs = ST.file_stream(spark, _src(base, "revisions"))
    ST.run_hourly_item_edits(revs, f"{out}/edits", f"{out}/_checkpoint")
    return ST.current_table(spark, f"{out}/edits", ["item_id", "window_start"])


def revision_stream_scoring(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Train a vandalism model on the labelled revisions whose rev_id is not
    a multiple of 5, save it, then score the revision stream with it."""
    from pyspark.ml import PipelineModel
    from pyspark.sql import functions as F

    from loomkg.operators import vandalism as VD
    from loomkg.session import cut_lineage, read_table
    from loomkg.streaming import scoring as SC

    out = out or work_path(spark, "revision_scoring")
    revs = read_table(spark, base, "revisions")
    meta = read_table(spark, base, "revision_meta")
    truth = read_table(spark, base, "revision_truth")
    train = VD.labelled(VD.feature_table(revs, meta, truth), truth).filter(F.pmod("rev_id", F.lit(5)) != 0)
    # Training reads its table many times over.
    VD.fit(cut_lineage(train, "training-revisions")).save(f"{out}/model")
    model = PipelineModel.load(f"{out}/model")
    stream = ST.file_stream(spark, _src(base, "revisions"))
    SC.run_scoring(model, stream, revs, meta, truth, f"{out}/scores", f"{out}/_checkpoint")
    scores = spark.read.option("basePath", f"{out}/scores").parquet(f"{out}/scores/batch=*")
    return scores.groupBy("rev_id").agg(F.max_by("score", "_batch").alias("score"))


# Reference SQL (DuckDB dialect) over the input tables: the batch results
# the streams must end with.

PREDICATE_STATS_STREAM_SQL = """
WITH f AS (SELECT DISTINCT s, p, o FROM kb_triples)
SELECT p, count(*) AS facts, count(DISTINCT s) AS subjects, count(DISTINCT o) AS objects,
       count(DISTINCT s) / count(*) AS functionality, count(DISTINCT o) / count(*) AS inverse_functionality
FROM f GROUP BY p
"""

ITEM_HOURLY_EDITS_SQL = """
WITH r AS (SELECT DISTINCT rev_id, item_id, contributor_id, date_trunc('hour', ts) AS window_start FROM revisions)
SELECT item_id, window_start, count(DISTINCT rev_id) AS edits, count(DISTINCT contributor_id) AS editors,
       count(DISTINCT rev_id) FILTER (WHERE contributor_id IS NULL) AS anonymous
FROM r GROUP BY item_id, window_start
"""

REVISION_STREAM_INGEST_SQL = """
SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (PARTITION BY rev_id) AS k FROM revisions) WHERE k = 1
"""
