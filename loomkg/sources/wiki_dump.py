"""Read the XML dump of a wiki's items into one row per revision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_ELEMENTS = """id string, parentid string, timestamp string, contributor struct<ip: string, username: string, id: string>,
comment string, model string, format string, text string, sha1 string"""


def _text(element: str) -> Column:
    """Line breaks turn into one blank, blanks and tabs around the text go; nothing left is null."""
    one_line = F.regexp_replace(element, r"[\r\n]+", " ")
    return F.nullif(F.trim(one_line, F.lit(" \t")), F.lit(""))


def read_revisions(spark: SparkSession, path: str) -> DataFrame:
    """Every ``<revision>`` of the XML files under ``path``, repeated ones included.

    Returns ``rev_id, parent_id, ts, comment, contributor_ip, contributor_id,
    contributor_name, body, model, format, sha1``. An element that is missing or
    empty gives null, and so does a number or a time that can't be read.
    """
    rows = (
        spark.read.format("xml")
        .options(rowTag="revision", excludeAttribute=True, ignoreSurroundingSpaces=False)
        .schema(_ELEMENTS)
        .load(path)
    )
    number = lambda element: _text(element).try_cast("bigint")
    return rows.select(
        number("id").alias("rev_id"),
        number("parentid").alias("parent_id"),
        _text("timestamp").try_cast("timestamp").alias("ts"),
        _text("comment").alias("comment"),
        _text("contributor.ip").alias("contributor_ip"),
        number("contributor.id").alias("contributor_id"),
        _text("contributor.username").alias("contributor_name"),
        _text("text").alias("body"),
        _text("model").alias("model"),
        _text("format").alias("format"),
        _text("sha1").alias("sha1"),
    )
