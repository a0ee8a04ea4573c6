"""Find stretches of words that repeat with a period, such as a phrase said over and over.

A run is a stretch with smallest period q, at least four periods long, that no
neighbouring word extends. Runs are found by string synchronising sets, one for
each power of two t, which serves the periods from t to 2t - 1. The set holds
the positions whose hash of t words is the least within the t + 1 windows from
there on, or whose last window's is. So whether a position belongs to it depends
on the next 2t words only, and a run that repeats its words repeats its positions,
too. Two successive positions with the same 2t words lie one period apart: they
propose it, and the run grows from there to both sides as far as words agree.

Windows that lie in a run of a much smaller period would all be chosen. They are
left out, since a smaller scale has found that run already.

All texts of a batch are searched as one sequence, parted by marks that occur once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkg.llm.batches import by_size
from loomkg.llm.near_duplicates import _mixed, _WordHashes

PERIODS = 4
SHORTEST = 6
BATCH_BYTES = 1_000_000

_LEFT, _RIGHT, _MARK = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
_OMITTED = np.uint64(2**64 - 1)


def _marks(n: int, kind: int) -> np.ndarray:
    """``n`` numbers that equal no other hash."""
    return _mixed(_mixed(np.arange(1, n + 1, dtype=np.uint64) * _MARK) + np.uint64(kind))


def _window_hashes(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each power of two up to ``longest``, a hash of that many words from each position on."""
    levels = [words]
    while 2 ** len(levels) <= longest:
        half, last = 2 ** (len(levels) - 1), levels[-1]
        joined = _mixed(last[:-half] * _LEFT + last[half:] * _RIGHT)
        levels.append(np.concatenate([joined, _marks(half, len(levels))]))
    return levels


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` successive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:])


def _covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``n`` positions lie in one of the stretches."""
    return (np.bincount(starts, minlength=n + 1)[:n] - np.bincount(ends, minlength=n + 1)[:n]).cumsum() > 0


def _grown(levels: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the longest stretch around ``at`` whose words equal those a period later."""
    start, end = at.copy(), at + period
    for k in reversed(range(len(levels))):
        size, names = 2**k, levels[k]
        end += size * (names[end] == names[end - period])
        before = np.maximum(start - size, 0)
        start -= size * ((start >= size) & (names[before] == names[before + period]))
    return start, end


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Rows ``start, length, period`` of the runs, by start and period.

    ``words`` are hashes of words that end with a mark; no stretch between two marks is over ``longest``.
    """
    levels = _window_hashes(words, longest)
    found = np.empty((0, 3), np.int64)
    for k in range(len(levels) - 2):
        size = 2**k
        names = levels[k].copy()
        small = found[(PERIODS * found[:, 2] <= size) & (found[:, 1] >= size)]
        if len(small):
            names[_covered(len(words), small[:, 0], small[:, 0] + small[:, 1] - size + 1)] = _OMITTED
        least = _least(names, size + 1)
        chosen = np.flatnonzero(((least == names[:-size]) | (least == names[size:])) & (least != _OMITTED))
        context = levels[k + 1][chosen]
        order = np.argsort(context, kind="stable")
        alike = context[order[1:]] == context[order[:-1]]
        at = chosen[order[:-1][alike]]
        period = chosen[order[1:][alike]] - at
        served = (period >= size) & (period < 2 * size)
        at, period = at[served], period[served]
        start, end = _grown(levels, at, period)
        runs = np.stack([start, end - start, period], 1)[end - start >= PERIODS * period]
        found = np.concatenate([found, np.unique(runs, axis=0)])
    found = found[found[:, 1] >= SHORTEST]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = _WordHashes()
    for batch in by_size(batches, "text", BATCH_BYTES):
        texts = [(t or b"").split() for t in batch.column("text").to_pylist()]
        sizes = np.array([len(t) for t in texts], np.int64)
        first = np.cumsum(sizes + 1) - sizes - 1
        words = np.empty(int(sizes.sum()) + len(texts), np.uint64)
        for at, text in zip(first.tolist(), texts):
            words[at : at + len(text)] = np.fromiter(map(hashes.__getitem__, text), np.uint64, len(text))
        words[first + sizes] = _marks(len(texts), 0)
        runs = find_runs(words, int(sizes.max(initial=0)))
        of = np.searchsorted(first, runs[:, 0], side="right") - 1
        kept = ~_covered(len(words), runs[:, 0] + runs[:, 2], runs[:, 0] + runs[:, 1])
        changed = set(of.tolist())
        collapsed = [
            b" ".join(compress(text, kept[first[i] : first[i] + len(text)].tolist()) if i in changed else text)
            for i, text in enumerate(texts)
        ]
        parts = [runs[:, 0] - first[of], runs[:, 1], runs[:, 2]]
        offsets = np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(p) for p in parts], ["start", "length", "period"])),
                pa.array(collapsed, pa.binary()),
            ],
            names=["doc_id", "runs", "collapsed"],
        )


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The runs in every text, and the text without their repeats: ``doc_id, runs, collapsed``.

    ``runs`` lists ``start, length, period`` in words, numbered from 0, by start
    and period. It has every run of at least four periods and six words.
    ``collapsed`` keeps the first period of each run and all words outside of
    runs, joined by one blank.

    A null or empty text, or one of white space, has no runs and collapses to an
    empty text. Repeated rows and null ids give a row each; other columns are
    ignored. A text is searched in one task, in about 150 bytes of memory a word.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed binary"
    return rows.mapInArrow(_search, schema).withColumn("collapsed", F.col("collapsed").cast("string"))


def run_report(docs: DataFrame, **columns: str) -> DataFrame:
    """One row per text: how many runs it has, the one with most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first counts, then the one with the
    shorter period. Without runs, the columns that describe it are null.
    """
    run = lambda r: F.struct((r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    found = periodic_runs(docs, **columns).withColumn("most", F.array_max(F.transform("runs", run)))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("most.start")).alias("start"),
        F.col("most.length").alias("length"),
        (-F.col("most.period")).alias("period"),
        F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
