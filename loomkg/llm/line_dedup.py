"""Remove runs of lines that occurred before, in the same or another document.

Documents are sequences of lines, and lines are numbered by their order in the
corpus's set of repeated lines. Prefix doubling gives every position its rank
among all suffixes by their first 1, 2, 4, ... lines: the rank for twice as
many lines follows from the ranks at a position and so many lines later. A
longest-common-prefix interval, the positions whose next lines are the same,
is then a group of equal ranks. Of each interval deep enough to hold
``min_words`` words the first position stays, the later copies go; overlapping
intervals add up to maximal repeated runs.

A line with text has a word at least, so ranks are needed only up to a depth
of ``min_words`` lines. A position whose lines are unique leaves the doubling.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomkg.llm.batches import by_size
from loomkg.llm.text import free_name, whole_text
from loomkg.plans.marks import split_by_marks
from loomkg.session import cut_lineage

MIN_WORDS = 50
WORD = r"[^ \t-\r]+"
#: A row of the input: its id and a hash of its text, since ids may repeat.
DOC = ["doc_id", "version"]


def _version(text: Column) -> Column:
    return F.xxhash64(whole_text(text))


def numbered_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per line with a word: document, place ``at`` among these lines, original ``line`` number, ``digest``, ``n_words``."""
    rows = docs.select(F.col(id_col).alias("doc_id"), _version(F.col(text_col)).alias("version"), F.col(text_col).cast("binary").alias("text"))
    names = [*DOC, "at", "line", "digest", "n_words"]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            row, at, line, digest, n_words = [], [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                place = 0
                for k, x in enumerate((text or b"").split(b"\n")):
                    if n := len(x.split()):
                        row.append(i)
                        at.append(place)
                        line.append(k)
                        digest.append(hashlib.blake2b(x, digest_size=16).digest())
                        n_words.append(n)
                        place += 1
            ids = batch.select(DOC).take(pa.array(row, pa.int64()))
            columns = [*ids.columns, pa.array(at, pa.int32()), pa.array(line, pa.int32()), pa.array(digest, pa.binary()), pa.array(n_words, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(number, f"doc_id {id_type}, version bigint, at int, line int, digest binary, n_words bigint")


def _ranked(rows: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Rank the positions by ``keys``; those with unique keys, or none, are left out.

    Only the distinct keys are sorted, so a line that stands in very many
    documents is one row there. They are then joined back to the positions.
    Ranks rise with the keys but aren't consecutive.
    """
    place = F.struct(*DOC, "at")
    repeated = rows.dropna(subset=keys).groupBy(*keys).agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a < b")
    in_order = repeated.select(*keys).repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranks = cut_lineage(in_order.withColumn(out, F.monotonically_increasing_id()), "ranks")
    return rows.join(ranks.hint("merge"), keys)


def suffix_ranks(lines: DataFrame, depth: int) -> DataFrame:
    """``doc_id, version, at, level, rank``: equal ranks mean that the next 2**level lines are the same.

    Levels end at the last power of two up to ``depth``, or with the last repeated run.
    """
    ranks = cut_lineage(_ranked(lines.select(*DOC, "at", "digest"), ["digest"], "rank").select(*DOC, "at", "rank"), "suffixes")
    levels = [ranks]
    while 2 ** len(levels) <= depth and not ranks.isEmpty():
        ahead = 2 ** (len(levels) - 1)
        later = Window.partitionBy(*DOC).orderBy("at").rangeBetween(ahead, ahead)
        pairs = ranks.select(*DOC, "at", F.col("rank").alias("here"), F.max("rank").over(later).alias("next"))
        ranks = cut_lineage(_ranked(pairs, ["here", "next"], "rank").select(*DOC, "at", "rank"), "suffixes")
        levels.append(ranks)
    return reduce(DataFrame.unionByName, [r.withColumn("level", F.lit(level)) for level, r in enumerate(levels)])


def _windows(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of ``min_words`` words or more that begin, and that end, at each line: ``start`` and ``end``."""
    in_doc = Window.partitionBy(*DOC)
    upto = F.sum("n_words").over(in_doc.orderBy("at"))
    lines = lines.withColumn("upto", upto).withColumn("before", F.col("upto") - F.col("n_words"))
    ahead = in_doc.orderBy("before").rangeBetween(0, min_words - 1)
    back = in_doc.orderBy("upto").rangeBetween(1 - min_words, 0)
    begin = lines.select(*DOC, F.col("at").alias("start"), F.max("at").over(ahead).alias("end"), (F.max("upto").over(ahead) - F.col("before")).alias("n"))
    end = lines.select(*DOC, F.min("at").over(back).alias("start"), F.col("at").alias("end"), (F.col("upto") - F.min("before").over(back)).alias("n"))
    return begin.union(end).where(F.col("n") >= min_words).select(*DOC, "start", "end").distinct()


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of lines, ``min_words`` words or more, that stand earlier in the corpus too.

    Returns ``doc_id, version, first_line, last_line``, lines counted from 0;
    runs may overlap. Documents are in the order of their ids.
    """
    lines = cut_lineage(numbered_lines(docs, id_col, text_col), "lines")
    ranks = cut_lineage(suffix_ranks(lines, min_words), "suffix-ranks")
    level = F.floor(F.log2(F.col("end") - F.col("start") + 1.5)).cast("int")
    windows = _windows(lines, min_words).withColumn("level", level)
    windows = windows.withColumn("half", F.col("end") + 1 - F.pow(F.lit(2), F.col("level")).cast("int"))

    def at(place: str, name: str) -> DataFrame:
        return ranks.withColumnsRenamed({"at": place, "rank": name})

    # Two overlapping stretches of 2**level lines identify a run of any length.
    known = windows.join(at("start", "head"), [*DOC, "start", "level"]).join(at("half", "tail"), [*DOC, "half", "level"])
    known = cut_lineage(known.select(*DOC, "start", "end", (F.col("end") - F.col("start")).alias("length"), "head", "tail"), "runs")
    same, place = ["length", "head", "tail"], F.struct(*DOC, "start")
    firsts = known.groupBy(*same).agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    copies = known.join(cut_lineage(firsts.drop("last"), "first-runs").hint("merge"), same).where(place > F.col("first"))
    numbers = lines.select(*DOC, "at", "line")
    return (
        copies.select(*DOC, "start", "end")
        .join(numbers.withColumnsRenamed({"at": "start", "line": "first_line"}), [*DOC, "start"])
        .join(numbers.withColumnsRenamed({"at": "end", "line": "last_line"}), [*DOC, "end"])
        .select(*DOC, "first_line", "last_line")
    )


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, without the later copies of repeated line runs.

    The first copy stays: the one in the document with the smallest id, or the
    first in a document. A document of which no word is left is removed.

    Lines are equal when they are identical; blank lines neither make nor break
    a run and go when they lie inside one. Null and empty texts stay as they
    are. Rows equal in id and text are one document and keep the same lines;
    documents without id are taken for one another's copies only if their texts differ.
    """
    spans = later_copies(docs, min_words, id_col, text_col)
    gone = (
        spans.distinct()
        .groupBy(*DOC)
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.sequence("first_line", "last_line"))))).alias("gone"))
        .select(F.struct(*DOC).alias("of"), "gone")
    )
    gone = cut_lineage(gone, "removed-lines")
    # Most documents lose nothing: their texts stay where they are.
    docs, whole = split_by_marks(docs, F.xxhash64(id_col, _version(F.col(text_col))), gone.select(F.xxhash64("of.doc_id", "of.version")))
    lines, removed, bounds = free_name(docs, "lines"), free_name(docs, "gone"), free_name(docs, "bounds")
    joined = docs.join(
        gone.withColumnRenamed("gone", removed),
        docs[id_col].eqNullSafe(gone["of.doc_id"]) & (_version(docs[text_col]) == gone["of.version"]),
        "left",
    ).select(*[docs[c] for c in docs.columns], removed)
    # What is left are the slices between one removed line and the next.
    touched = F.col(removed).isNotNull()
    split = F.when(touched, F.split(F.col(text_col), "\n"))
    edges = F.concat(F.array(F.lit(-1)), F.col(removed), F.array(F.size(split)))
    once = joined.select("*", F.inline(F.array(F.struct(split.alias(lines), edges.alias(bounds)))))
    slices = F.transform(
        F.slice(F.col(bounds), 2, F.size(bounds) - 1),
        lambda end, i: F.slice(F.col(lines), F.get(F.col(bounds), i) + 2, end - F.get(F.col(bounds), i) - 1),
    )
    left = once.withColumn(text_col, F.when(touched, F.array_join(F.flatten(slices), "\n")).otherwise(F.col(text_col)))
    return left.where(~touched | F.col(text_col).rlike(WORD)).select(*docs.columns).union(whole)
