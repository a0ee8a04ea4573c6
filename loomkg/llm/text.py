"""Column expressions shared by the corpus operators: letters, words, texts."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of characters other than blank, tab, line ends and form feeds.
WHITE_SPACE = r"[ \t-\r]+"


def whole_text(text: Column) -> Column:
    """The text itself; a missing one counts as empty."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; letters beyond ASCII stay as they are."""
    return F.translate(whole_text(text), string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """The words of a text in order, as an array without empty strings."""
    return F.filter(F.split(whole_text(text), separators), lambda w: w != "")


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` doesn't use yet, so added columns never clash."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns whose expressions run once for each row.

    The optimiser may copy a column's expression into the higher-order
    functions that use it and so run it again for each element of an array.
    Columns that a generator makes can't be copied.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))
