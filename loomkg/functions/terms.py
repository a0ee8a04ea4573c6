"""Column functions over terms written in N-Triples notation.

Triples are stored with each term as written: IRIs ``<...>``, blank nodes
``_:x`` and literals ``"lex"``, ``"lex"@lang`` or ``"lex"^^<datatype>``.
All functions here are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RDF_TYPE = "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>"
RDFS_LABEL = "<http://www.w3.org/2000/01/rdf-schema#label>"
XSD = "http://www.w3.org/2001/XMLSchema#"

# Pieces of one N-Triples line (Java regular expressions).
IRI_RE = r"<[^<>\s\"]*>"
BNODE_RE = r"_:[^\s<>\"]+?"
# Possessive, so that the length of a literal doesn't use up the stack.
QUOTED_RE = r"[^\"\\]*+(?:\\.[^\"\\]*+)*+"
LITERAL_RE = rf"\"{QUOTED_RE}\"(?:@[A-Za-z]+(?:-[A-Za-z0-9]+)*|\^\^<[^<>\s\"]*>)?"
TRIPLE_LINE_RE = (
    rf"^({IRI_RE}|{BNODE_RE})\s+({IRI_RE})\s+({IRI_RE}|{BNODE_RE}|{LITERAL_RE})\s*\.$"
)

# \\uXXXX for one character: a plain code or a pair of surrogates, never half a pair.
CODE_UNIT_RE = (
    r"\\u(?:[0-9A-CEFa-cef][0-9A-Fa-f]{3}|[Dd][0-7][0-9A-Fa-f]{2}"
    r"|[Dd][89ABab][0-9A-Fa-f]{2}\\u[Dd][C-Fc-f][0-9A-Fa-f]{2})"
)

# A plain decimal number: sign, digits, optional fraction, optional exponent.
NUMBER_RE = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
INTEGER_RE = r"^[+-]?\d+$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_literal(col) -> Column:
    return _c(col).startswith('"')


def is_iri(col) -> Column:
    return _c(col).startswith("<")


def is_bnode(col) -> Column:
    return _c(col).startswith("_:")


def term_kind(col) -> Column:
    c = _c(col)
    return (
        F.when(c.startswith("<"), F.lit("uri"))
        .when(c.startswith("_:"), F.lit("bnode"))
        .otherwise(F.lit("literal"))
    )


def literal_lex(col) -> Column:
    """Lexical form between the quotes, escapes still encoded."""
    return F.regexp_extract(_c(col), rf'^"({QUOTED_RE})"', 1)


def literal_datatype(col) -> Column:
    """Datatype IRI of a typed literal without brackets, else null."""
    dt = F.regexp_extract(_c(col), r'"\^\^<([^<>]*)>$', 1)
    return F.when(dt != "", dt)


def literal_lang(col) -> Column:
    """Language tag of a literal, lower-cased, else null."""
    lang = F.regexp_extract(_c(col), r'"@([A-Za-z]+(?:-[A-Za-z0-9]+)*)$', 1)
    return F.when(lang != "", F.lower(lang))


def unescape(col) -> Column:
    """Decode N-Triples string escapes (``\\" \\\\ \\n \\t \\uXXXX``); anything else stays as written."""
    c = _c(col)
    pieces = F.regexp_extract_all(c, F.lit(rf"(?:{CODE_UNIT_RE})++|\\[\s\S]?|[^\\]++"), F.lit(0))

    def decoded(x: Column) -> Column:
        return (
            F.when(x.rlike(rf"^(?:{CODE_UNIT_RE})"), F.decode(F.unhex(F.regexp_replace(x, r"\\u", "")), "UTF-16BE"))
            .when(x == "\\n", "\n")
            .when(x == "\\t", "\t")
            .when(x.isin('\\"', "\\\\"), F.substring(x, 2, 1))
            .otherwise(x)
        )

    return F.when(c.contains("\\"), F.array_join(F.transform(pieces, decoded), "")).otherwise(c)


def iri_body(col) -> Column:
    """IRI text without the angle brackets; other terms unchanged."""
    c = _c(col)
    return F.when(
        c.startswith("<") & c.endswith(">"), c.substr(F.lit(2), F.length(c) - 2)
    ).otherwise(c)


def local_name(col) -> Column:
    """Text after the last '/', without the closing '>'."""
    return F.substring_index(F.regexp_replace(_c(col), ">$", ""), "/", -1)


def is_number_text(col) -> Column:
    return _c(col).rlike(NUMBER_RE)
