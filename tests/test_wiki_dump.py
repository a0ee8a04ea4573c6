"""Reading a small hand-written dump."""

from datetime import datetime

from loomkg.sources.wiki_dump import read_revisions

DUMP = """<?xml version="1.0" encoding="UTF-8"?>
<mediawiki xmlns="http://www.mediawiki.org/xml/export-0.10/" xml:lang="en">
  <page>
    <title>Q1</title><id>99</id>
    <revision>
      <id>7</id><parentid>6</parentid>
      <timestamp>2024-03-01T12:00:00.000250Z</timestamp>
      <contributor><username> Ann  B </username><id>41</id></contributor>
      <comment>closes &lt;/revision&gt; &amp; <![CDATA[<id>5</id>]]></comment>
      <model>wikibase-item</model><format>application/json</format>
      <text xml:space="preserve" bytes="20">	one

two &lt;revision&gt; drei ü  </text>
      <sha1 />
    </revision>
    <revision><timestamp>soon</timestamp><contributor><ip>192.0.2.7</ip></contributor><id>8</id><text> </text></revision>
    <revision><timestamp>soon</timestamp><contributor><ip>192.0.2.7</ip></contributor><id>8</id><text> </text></revision>
  </page>
  <page><title>Q2</title></page>
</mediawiki>
"""


def test_each_revision_is_a_row(spark, tmp_path):
    (tmp_path / "dump.xml").write_text(DUMP)
    first, *copies = sorted(read_revisions(spark, str(tmp_path)).collect(), key=lambda r: r.rev_id)
    assert tuple(first) == (
        7, 6, datetime(2024, 3, 1, 12, 0, 0, 250), "closes </revision> & <id>5</id>", None, 41, "Ann  B",
        "one two <revision> drei ü", "wikibase-item", "application/json", None,
    )
    assert [tuple(r) for r in copies] == [(8, None, None, None, "192.0.2.7", *[None] * 6)] * 2


def test_long_texts_come_back_whole(spark, tmp_path):
    text = "&lt;a&gt; &amp; b " * 200_000
    (tmp_path / "dump.xml").write_text(f"<mediawiki><page><revision><id>1</id><text>{text}</text></revision></page></mediawiki>")
    assert read_revisions(spark, str(tmp_path)).first().body == ("<a> & b " * 200_000).strip()
