"""N-Triples input: raw lines to triples, with bad lines set apart.

Parsing is one projection with regular expressions, so it runs as a
narrow, codegen'd stage right after the scan; no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkg.functions import terms as T

_TRIMMED = "_trimmed"


def _classify(lines: DataFrame, line_col: str = "line") -> DataFrame:
    trimmed = F.regexp_replace(F.col(line_col), r"^\s+|\s+$", "")
    return lines.withColumn(_TRIMMED, trimmed).withColumn(
        "_skip", (F.col(_TRIMMED) == "") | F.col(_TRIMMED).startswith("#")
    ).withColumn("_valid", F.col(_TRIMMED).rlike(T.TRIPLE_LINE_RE))


def split_terms(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split lines into their three terms exactly as written.

    Returns ``(triples, rejected)``. ``triples`` keeps every input column
    plus ``s, p, o`` (brackets, quotes and suffixes kept); ``rejected`` holds
    the non-blank, non-comment lines that are not a valid triple.
    """
    c = _classify(lines, line_col)
    keep = [x for x in lines.columns]
    good = c.filter(~F.col("_skip") & F.col("_valid")).select(
        *keep,
        *[
            F.regexp_extract(F.col(_TRIMMED), T.TRIPLE_LINE_RE, i).alias(n)
            for i, n in ((1, "s"), (2, "p"), (3, "o"))
        ],
    )
    bad = c.filter(~F.col("_skip") & ~F.col("_valid")).select(*keep)
    return good, bad


def parse_lines(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Parse N-Triples lines into typed rows.

    ``lines`` has ``line_no`` and the line text (and optionally
    ``file_name``). Returns ``(parsed, quarantine)``: parsed rows are
    ``line_no, s, p, o, o_kind, o_datatype, o_lang`` with brackets removed
    and literal escapes decoded; quarantine rows are the invalid lines with
    their ``line_no``, ``file_name`` and text.
    """
    terms, bad = split_terms(lines, line_col)
    o = F.col("o")
    kind = T.term_kind(o)
    parsed = terms.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        T.iri_body("s").alias("s"),
        T.iri_body("p").alias("p"),
        F.when(kind == "literal", T.unescape(T.literal_lex(o)))
        .otherwise(T.iri_body(o))
        .alias("o"),
        kind.alias("o_kind"),
        F.when(kind == "literal", T.literal_datatype(o)).alias("o_datatype"),
        F.when(kind == "literal", T.literal_lang(o)).alias("o_lang"),
    )
    return parsed, bad


def read_ntriples_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of N-Triples files, and the folders in it, as numbered lines.

    The files that writers leave beside their output, ``_SUCCESS`` and those
    ending in ``.crc``, are skipped by their own name; folders may have any.
    ``file_name`` is the place of a file within the folder. ``line_no`` is
    unique across the input (partition-local ids, no shuffle).
    """
    folder = f"/{path.rstrip('/').rsplit('/', 1)[-1]}/"
    place = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .text(path)
        .filter((F.col("_metadata.file_name") != "_SUCCESS") & ~F.col("_metadata.file_name").endswith(".crc"))
        .select(F.substr(place, F.instr(place, F.lit(folder)) + len(folder)).alias("file_name"), F.col("value").alias("line"))
    )
    return raw.select(F.monotonically_increasing_id().alias("line_no"), "file_name", "line")


def folder_triples(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The distinct triples of a folder of dump files, and the invalid lines.

    A blank node label means a node of its file only. So triples with one have
    their ``file``; all others have none and are one across files. ``lines``
    counts the valid lines that hold a triple.
    """
    good, bad = split_terms(read_ntriples_text(spark, path))
    local = F.col("s").startswith("_:") | F.col("o").startswith("_:")
    counted = good.groupBy("s", "p", "o", F.when(local, F.col("file_name")).alias("file")).agg(F.count(F.lit(1)).alias("lines"))
    return counted, bad.select("file_name", "line")
