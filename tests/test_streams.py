"""Streaming jobs resumed from their checkpoint: the input arrives as
several files in two runs, with repeated records across files; the final
tables must equal the batch results over all the input."""
from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import data_root, table_rows
from loomkg.jobs import kb, streams
from loomkg.streaming import ingest as ST


def _split(src: str, dst: str, parts: int, repeat_first: bool = True) -> list[str]:
    """Write ``src`` as ``parts`` files in ``dst``; the last file repeats the
    first rows of the first one (a delivery seen twice)."""
    os.makedirs(dst, exist_ok=True)
    t = pq.read_table(src)
    n = t.num_rows
    paths = []
    step = (n + parts - 1) // parts
    for i in range(parts):
        path = os.path.join(dst, f"part-{i}.parquet")
        chunk = t.slice(i * step, step)
        if repeat_first and i == parts - 1:
            chunk = pa.concat_tables([chunk, t.slice(0, 50)])
        paths.append((path, chunk))
    return paths


def _deliver(paths, which):
    for i in which:
        path, chunk = paths[i]
        pq.write_table(chunk, path)


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.001")


def test_revision_ingest_restart(spark, base, tmp_path):
    src = os.path.join(base, "revisions.parquet")
    parts = _split(src, str(tmp_path / "in"), 4)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _deliver(parts, [0, 1])
    ST.ingest_revisions(ST.file_stream(spark, str(tmp_path / "in"), 1), out, ck)
    _deliver(parts, [2, 3])
    ST.ingest_revisions(ST.file_stream(spark, str(tmp_path / "in"), 1), out, ck)
    got = spark.read.parquet(out)
    want = spark.read.parquet(src).dropDuplicates(["rev_id"])
    assert got.count() == want.count() == got.select("rev_id").distinct().count()
    assert got.exceptAll(want).count() == 0


def test_predicate_stats_restart(spark, base, tmp_path):
    src = os.path.join(base, "kb_triples.parquet")
    parts = _split(src, str(tmp_path / "in"), 3)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _deliver(parts, [0])
    ST.run_predicate_stats(ST.file_stream(spark, str(tmp_path / "in"), 1), out, ck)
    _deliver(parts, [1, 2])
    ST.run_predicate_stats(ST.file_stream(spark, str(tmp_path / "in"), 1), out, ck)
    got = ST.predicate_stats_table(spark, out).toPandas()
    want = kb.predicate_statistics(spark, base).select(*got.columns).toPandas()
    assert table_rows(got) == table_rows(want)


def test_hourly_edits_restart(spark, base, tmp_path):
    src = os.path.join(base, "revisions.parquet")
    parts = _split(src, str(tmp_path / "in"), 3)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _deliver(parts, [2])  # the newest-looking file first, older ones arrive late
    ST.run_hourly_item_edits(ST.file_stream(spark, str(tmp_path / "in"), 1), out, ck)
    _deliver(parts, [0, 1])
    ST.run_hourly_item_edits(ST.file_stream(spark, str(tmp_path / "in"), 1), out, ck)
    got = ST.current_table(spark, out, ["item_id", "window_start"]).toPandas()
    want = streams.item_hourly_edits(spark, base).toPandas()
    assert table_rows(got) == table_rows(want)


@pytest.mark.parametrize(
    "job,table,key,log",
    [
        (streams.item_hourly_edits, "revisions", ["item_id", "window_start"], "_checkpoint"),
        (streams.ntriples_stream_ingest, "nt_lines", ["line_no"], "_checkpoint/parsed"),
        (streams.predicate_stats_stream, "kb_triples", ["p"], "_checkpoint"),
        (streams.revision_stream_ingest, "revisions", ["rev_id"], "_checkpoint"),
    ],
    ids=lambda x: getattr(x, "__name__", None),
)
def test_small_files_share_a_batch(spark, base, tmp_path, job, table, key, log):
    parts = _split(os.path.join(base, f"{table}.parquet"), str(tmp_path / f"{table}.parquet"), 4)
    _deliver(parts, range(4))
    got = job(spark, str(tmp_path), str(tmp_path / "out")).select(*key)
    assert got.count() == got.distinct().count() == job(spark, base).count()
    assert [f for f in os.listdir(tmp_path / "out" / log / "commits") if f.isdigit()] == ["0"]


def test_replayed_batch_counts_once(spark, tmp_path):
    # made-up facts; the second batch is delivered again after a stop
    first = spark.createDataFrame([("a", "p", "x"), ("a", "p", "y"), ("b", "q", "x")], "s string, p string, o string")
    second = spark.createDataFrame([("a", "p", "x"), ("c", "p", "y"), ("c", "p", "y")], "s string, p string, o string")
    for batch_id, batch in ((0, first), (1, second), (1, second)):
        ST.count_new_facts(batch, batch_id, str(tmp_path))
    got = ST.predicate_stats_table(spark, str(tmp_path)).select("p", "facts", "subjects", "objects")
    assert sorted(map(tuple, got.collect())) == [("p", 3, 2, 2), ("q", 1, 1, 1)]


def test_ntriples_stream_matches_batch(spark, base):
    got = streams.ntriples_stream_ingest(spark, base).toPandas()
    want = kb.ntriples_load(spark, base).toPandas()
    assert table_rows(got) == table_rows(want[got.columns])
