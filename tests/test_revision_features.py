"""Further revision features on hand-made revisions, and the whole table without gaps."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from loomkg.jobs import revisions as jobs
from loomkg.operators import revision_features as RF
from loomkg.operators import revisions as RV

SCHEMA = "rev_id bigint, parent_id bigint, comment string, contributor_ip string, contributor_name string, body string"

# Made-up revisions of one item; the second one adds a link and a qualifier.
REVISIONS = [
    (1, None, "/* wbcreateclaim-create:2|pt-br */ [[Property:P18]]: a#b", None, "HelperBot2", '{"claims":[]}'),
    (2, 1, "Restored revision 77 by [[Special:Contributions/A|A]]", "2001:db8::1", None, '{"claims":{"P1":[{"qualifiers":{},"x":"Q5 http://a","id":"Q5"}]}}'),
    (3, 9, None, None, "Ann", ""),
    (4, 1, "/* wbsetclaim-update:1|de */ [[Property:P641]]: [[Q41466]]", None, "Ann", "{}"),
    (5, 1, "(ab1_", None, "Ann", "{}"),
]


def by_id(df):
    return {r.rev_id: r for r in df.collect()}


def test_comment_content(spark):
    got = by_id(RF.comment_content(spark.createDataFrame(REVISIONS, SCHEMA)))
    first, restored, empty, sport = (got[i] for i in (1, 2, 3, 4))
    assert (first.has_structured_part, first.has_hash, first.regional_language, first.latin_language, first.bot_name) == (True,) * 5
    assert (first.parameter, first.property_number, first.linked_item, first.literal_length) == (2, 18, 0, 3)
    assert (restored.is_restore, restored.restored_revision, restored.links_contributions, restored.ipv6) == (True, 77, True, True)
    assert (sport.mentions_sport, sport.mentions_football, sport.linked_item, sport.literal_length) == (True, True, 41466, 0)
    assert not any(v for k, v in empty.asDict().items() if k != "rev_id")


def test_tail_classes(spark):
    got = by_id(RF.tail_classes(spark.createDataFrame(REVISIONS, SCHEMA)))
    assert {k: v for k, v in got[5].asDict().items() if v} == {
        "rev_id": 5, "alphanumeric": 0.6, "ascii": 1.0, "bracket": 0.2, "symbol": 0.2, "alphabetic": 0.4, "visible": 1.0, "printable": 1.0, "hex": 0.6
    }
    assert sum(v for k, v in got[3].asDict().items() if k != "rev_id") == 0


def test_body_measures_and_changes(spark):
    revs = spark.createDataFrame(REVISIONS + REVISIONS[:2], SCHEMA + "").withColumn("item_id", F.lit("Q1"))
    measures = RF.body_measures(revs, RV.body_counts(revs))
    got = by_id(measures)
    assert (got[2].qualifiers, got[2].item_links, got[2].urls, got[2].claims, got[2].size) == (1, 1, 1, 1, len(REVISIONS[1][5]))
    changes = RF.body_changes(revs.dropDuplicates(["rev_id"]), measures).collect()
    assert len(changes) == 5
    change = {r.rev_id: r for r in changes}
    assert change[2].urls_change == 0.5 and change[2].size_change == pytest.approx((got[2].size - 13) / (got[2].size + 1))
    assert change[3].size_change == 0


def test_listed_words(spark):
    lists = spark.createDataFrame([("language", "German"), ("language", "german"), ("bad", "DRAT")], "list string, word string")
    revs = spark.createDataFrame([(1, "/* x:1 */ German"), (2, "drat and drat"), (3, None), (4, "fine")], "rev_id bigint, comment string")
    got = {(r.rev_id, r.list): (r.share, r.whole) for r in RF.listed_words(revs, lists).collect()}
    assert got == {(1, "language"): (1.0, True), (2, "bad"): (pytest.approx(2 / 3), False)}


def test_feature_table_is_wide_and_whole(spark):
    base = os.path.join(data_root(), "sf0.001")
    table = jobs.vandalism_feature_table(spark, base)
    assert len(table.columns) >= 95
    gaps = table.agg(*(F.count_if(F.col(c).isNull()).alias(c) for c in table.columns)).first().asDict()
    assert not any(gaps.values())
    assert table.count() == spark.read.parquet(f"{base}/revisions.parquet").select("rev_id").distinct().count()
