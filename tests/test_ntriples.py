"""N-Triples parsing on lines the test writes, valid and broken."""
from __future__ import annotations

from loomkg.sources import ntriples as NT

LINES = [
    (1, "f", '<http://e/s> <http://e/p> <http://e/o> .'),
    (2, "f", '  _:b1 <http://e/p> "Hello \\"World\\"\\n"@EN .\r'),
    (3, "f", '<http://e/s> <http://e/p> "42"^^<http://www.w3.org/2001/XMLSchema#integer> .'),
    (4, "f", "# a comment line"),
    (5, "f", "   "),
    (6, "f", "<http://e/s> <http://e/p> ."),  # missing object: broken on purpose
    (7, "f", '<http://e/s> _:notapredicate "x" .'),  # blank node predicate: broken on purpose
    (8, "f", '<http://e/s> <http://e/p> _:b2 .'),
    (9, "f", '<http://e/s> <http://e/p> "caf\\u00e9  Bar" .'),
    (10, "f", '<http://e/s> <http://e/p> <http://e/o> .'),
]


def test_parse_lines(spark):
    df = spark.createDataFrame(LINES, "line_no long, file_name string, line string")
    parsed, bad = NT.parse_lines(df)
    got = {r.line_no: tuple(r)[1:] for r in parsed.collect()}
    assert got[1] == ("http://e/s", "http://e/p", "http://e/o", "uri", None, None)
    assert got[2] == ("_:b1", "http://e/p", 'Hello "World"\n', "literal", None, "en")
    assert got[3] == ("http://e/s", "http://e/p", "42", "literal", "http://www.w3.org/2001/XMLSchema#integer", None)
    assert got[8][2:4] == ("_:b2", "bnode")
    assert got[9][2] == "café  Bar"
    assert got[10] == got[1]
    assert sorted(got) == [1, 2, 3, 8, 9, 10]
    assert sorted(r.line_no for r in bad.collect()) == [6, 7]
    assert set(bad.columns) >= {"line_no", "file_name", "line"}


def test_long_literals_and_odd_escapes(spark):
    """Made-up literals: very long ones, and escapes that are wrong on purpose."""
    long, quoted = "x" * 100_000, '\\"y' * 20_000
    objects = [long, quoted, "a\\u12G4b", "\\ud83d\\ude00 \\ud83d \\\\n \\q \\t"]
    rows = [(i, "f", f'<http://e/s> <http://e/p> "{o}" .') for i, o in enumerate(objects)]
    parsed, bad = NT.parse_lines(spark.createDataFrame(rows, "line_no long, file_name string, line string"))
    got = {r.line_no: r.o for r in parsed.collect()}
    assert got == {0: long, 1: '"y' * 20_000, 2: "a\\u12G4b", 3: "\U0001f600 \\ud83d \\n \\q \t"}
    assert bad.isEmpty()
