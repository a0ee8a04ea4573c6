"""Column functions for revision comments and their free-text tails.

A structured comment looks like ``/* action-subaction:n|lang */ tail``.
All features are built-in expressions with Java regular expressions
(Unicode classes such as ``\\p{Lu}`` or ``\\p{IsCyrillic}``), so they run
inside generated code without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utrim(col) -> Column:
    """Trim Unicode white space at both ends."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def _after_first_close(c: Column) -> Column:
    # substring_index(..., -1) would take the text after the *last* '*/'
    return c.substr(F.locate("*/", c) + 2, F.lit(1 << 30))


def tail(col) -> Column:
    """Free text of a comment: after the first '*/' (trimmed), else the whole
    trimmed comment; null for a null comment."""
    c = _c(col)
    return F.when(c.isNull(), None).when(c.contains("*/"), utrim(_after_first_close(c))).otherwise(utrim(c))


def feature_tail(col) -> Column:
    """Tail used by the text features: as :func:`tail`, except that a comment
    with an unterminated '/*' is taken whole and untrimmed."""
    c = _c(col)
    return (
        F.when(c.isNull(), None)
        .when(c.contains("*/"), utrim(_after_first_close(c)))
        .when(c.contains("/*"), c)
        .otherwise(utrim(c))
    )


def structured_part(col) -> Column:
    """Text between the first '/*' and the next '*/', trimmed; null if none."""
    part = F.regexp_extract(_c(col), r"(?s)/\*(.*?)\*/", 1)
    return F.when(_c(col).rlike(r"(?s)/\*.*?\*/"), utrim(part))


def action(col) -> Column:
    head = F.substring_index(structured_part(col), ":", 1)
    return F.when(head.isNotNull() & (head != ""), F.substring_index(head, "-", 1))


def subaction(col) -> Column:
    head = F.substring_index(structured_part(col), ":", 1)
    return F.when(head.contains("-"), head.substr(F.locate("-", head) + 1, F.lit(1 << 30)))


def comment_lang(col) -> Column:
    part = structured_part(col)
    lang = F.when(part.contains("|"), F.substring_index(part, "|", -1))
    return F.when(utrim(lang) != "", utrim(lang))


def action_class(col) -> Column:
    c = _c(col)
    lc = F.lower(utrim(c))
    act = action(c)
    return (
        F.when(lc.startswith("reverted edits by"), "rollback")
        .when(lc.startswith("undid revision"), "undo")
        .when(lc.startswith("restored revision"), "restore")
        .when(lc.startswith("created page"), "page_creation")
        .when(lc.contains("protected"), "protection")
        .when(c.isNull() | (utrim(c) == ""), "empty")
        .when(act.isNotNull(), act)
        .otherwise("unknown")
    )


def _extract_or_null(col: Column, pattern: str, group: int = 1) -> Column:
    return F.when(col.rlike(pattern), F.regexp_extract(col, pattern, group))


def property_ref(tail_col) -> Column:
    return _extract_or_null(_c(tail_col), r"\[\[Property:(P\d+)\]\]")


def item_ref(tail_col) -> Column:
    return _extract_or_null(_c(tail_col), r"\]\]: \[\[(Q\d+)")


def reverted_user(col) -> Column:
    return _extract_or_null(_c(col), r"\[\[Special:Contributions/(.*?)(?:\||\]\])")


def undone_revision(col) -> Column:
    return _extract_or_null(_c(col), r"Undid revision (\d+)").cast("bigint")


# Character classes of the tail features (Java regular expressions).
CHAR_CLASSES = {
    "upper": r"\p{Lu}",
    "lower": r"\p{Ll}",
    "digit": r"\p{Nd}",
    "latin": r"[\p{IsLatin}&&\p{L}]",
    "cyrillic": r"\p{IsCyrillic}",
    "han": r"\p{IsHan}",
    "arabic": r"\p{IsArabic}",
    "whitespace": r"\p{IsWhite_Space}",
    "punctuation": r"\p{P}",
    "non_ascii": r"[^\x00-\x7F]",
}


def char_ratios(tail_col) -> list[Column]:
    t = _c(tail_col)
    n = F.char_length(t)
    return [
        F.when(n > 0, F.round(F.regexp_count(t, F.lit(rx)) / n, 4)).alias(name)
        for name, rx in CHAR_CLASSES.items()
    ]


def longest_run(tail_col) -> Column:
    """Length of the longest run of one repeated code point (0 if empty)."""
    runs = F.regexp_extract_all(_c(tail_col), F.lit(r"(?s)((.)\2*)"), 1)
    return F.coalesce(F.array_max(F.transform(runs, lambda r: F.char_length(r))), F.lit(0)).cast("int")


def words(tail_col) -> Column:
    """Maximal runs of non-white-space."""
    return F.coalesce(F.regexp_extract_all(_c(tail_col), F.lit(r"(?U)\S+"), 0), F.array().cast("array<string>"))
