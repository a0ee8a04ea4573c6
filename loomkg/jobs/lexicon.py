"""Jobs over the word-sense lexicon and its synset links.

Lookups take a word; when none is given they use the word(s) with the most
senses in the lexicon, found with a top-n aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomkg.operators import lexicon as LX
from loomkg.session import read_table


def _links(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "synset_links")


def _senses(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "lexicon_senses")


def lemma_synsets(spark: SparkSession, base: str, lemma: str | None = None, pos: str | None = None) -> DataFrame:
    senses = _senses(spark, base)
    word = lemma if lemma is not None else LX.most_polysemous(senses, 1)[0]
    return LX.lemma_synsets(senses, word, pos)


def synset_relations(spark: SparkSession, base: str) -> DataFrame:
    return LX.synset_relations(_links(spark, base))


def hypernym_closure(spark: SparkSession, base: str) -> DataFrame:
    return LX.hypernym_closure(_links(spark, base))


def hypernym_paths(spark: SparkSession, base: str) -> DataFrame:
    return LX.hypernym_paths(_links(spark, base))


def synset_depths(spark: SparkSession, base: str) -> DataFrame:
    return LX.synset_depths(_links(spark, base))


def wu_palmer_similarity(spark: SparkSession, base: str) -> DataFrame:
    return LX.wu_palmer(_links(spark, base), _senses(spark, base))


def path_similarity(spark: SparkSession, base: str, word1: str | None = None, word2: str | None = None) -> DataFrame:
    senses = _senses(spark, base)
    if word1 is None or word2 is None:
        top = LX.most_polysemous(senses, 2)
        word1 = word1 if word1 is not None else top[0]
        word2 = word2 if word2 is not None else top[-1]
    return LX.path_similarity(_links(spark, base), senses, word1, word2)


# Reference SQL (DuckDB dialect) over the input tables.

_HIERARCHY = """
e AS (SELECT DISTINCT src AS x, dst AS parent FROM synset_links WHERE link_type = 'hypernym'),
syn AS (SELECT src AS s FROM synset_links UNION SELECT dst FROM synset_links),
r(x, ancestor, up) AS (SELECT x, parent, [x, parent] FROM e WHERE x <> parent
                       UNION ALL SELECT r.x, e.parent, list_append(r.up, e.parent) FROM r JOIN e ON e.x = r.ancestor
                       WHERE NOT list_contains(r.up, e.parent)),
clo AS (SELECT x AS synset, ancestor, min(len(up) - 1)::INT AS min_steps, max(len(up) - 1)::INT AS max_steps,
               ancestor NOT IN (SELECT x FROM e) AS is_root FROM r GROUP BY x, ancestor),
dep AS (SELECT s AS synset, coalesce(min(min_steps), 0)::INT AS min_depth, coalesce(max(max_steps), 0)::INT AS max_depth,
               coalesce(count(DISTINCT ancestor), 0)::INT AS roots0
        FROM syn LEFT JOIN clo ON clo.synset = syn.s AND clo.is_root GROUP BY s)
"""

_WORDS = """
sk AS (SELECT *, replace(lower(trim(lemma)), ' ', '_') AS k FROM lexicon_senses),
ranked AS (SELECT k, row_number() OVER (ORDER BY count(*) DESC, k) AS rk
           FROM (SELECT DISTINCT k, pos, sense_no FROM sk) GROUP BY k)
"""

HYPERNYM_CLOSURE_SQL = "WITH RECURSIVE " + _HIERARCHY + "SELECT * FROM clo"

SYNSET_DEPTHS_SQL = (
    "WITH RECURSIVE " + _HIERARCHY
    + "SELECT synset, min_depth, max_depth, CASE WHEN roots0 = 0 THEN 1 ELSE roots0 END AS roots FROM dep"
)

HYPERNYM_PATHS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT src AS x, dst AS parent FROM synset_links WHERE link_type = 'hypernym'),
syn AS (SELECT src AS s FROM synset_links UNION SELECT dst FROM synset_links),
p(synset, head, up) AS (SELECT s, s, [s] FROM syn
                        UNION ALL SELECT p.synset, e.parent, list_append(p.up, e.parent) FROM p JOIN e ON e.x = p.head
                        WHERE NOT list_contains(p.up, e.parent))
SELECT DISTINCT synset, list_reverse(up) AS path FROM p WHERE head NOT IN (SELECT x FROM e)
"""

SYNSET_RELATIONS_SQL = """
WITH l AS (SELECT DISTINCT src, link_type, dst FROM synset_links),
m(t, mt) AS (VALUES ('hypernym', 'hyponym'), ('hyponym', 'hypernym'), ('part_meronym', 'part_holonym'),
             ('part_holonym', 'part_meronym'), ('substance_meronym', 'substance_holonym'),
             ('substance_holonym', 'substance_meronym'), ('member_holonym', 'member_meronym'),
             ('member_meronym', 'member_holonym'), ('antonym', 'antonym'))
SELECT src AS synset, link_type AS relation, dst AS other FROM l
UNION
SELECT dst, mt, src FROM l JOIN m ON m.t = l.link_type
"""

WU_PALMER_SIMILARITY_SQL = "WITH RECURSIVE " + _HIERARCHY + """,
nouns AS (SELECT DISTINCT synset_id AS x FROM lexicon_senses WHERE pos = 'n'),
anc AS (SELECT synset AS x, ancestor AS c, min_steps AS dist FROM clo UNION ALL SELECT s, s, 0 FROM syn),
na AS (SELECT anc.x, anc.c, anc.dist, dep.min_depth AS depth FROM anc JOIN nouns USING (x) JOIN dep ON dep.synset = anc.c),
j AS (SELECT a.x AS a, b.x AS b, a.c, a.dist AS da, b.dist AS db, a.depth FROM na a JOIN na b ON a.c = b.c AND a.x < b.x),
best AS (SELECT a, b, arg_min({'c': c, 'da': da, 'db': db, 'depth': depth}, (da + db, -depth, c)) AS m FROM j GROUP BY a, b)
SELECT a, b, m.c AS lcs,
       CASE WHEN m.da + m.db + 2 * m.depth = 0 THEN 0.0 ELSE 2.0 * m.depth / (m.da + m.db + 2 * m.depth) END AS similarity
FROM best
"""

LEMMA_SYNSETS_SQL = "WITH " + _WORDS + """,
w AS (SELECT k FROM ranked WHERE rk = 1),
hits AS (SELECT DISTINCT pos, sense_no, synset_id FROM sk WHERE k = (SELECT k FROM w)),
syn AS (SELECT synset_id, list_sort(list_distinct(list(lemma))) AS synonyms FROM sk
        WHERE k <> (SELECT k FROM w) AND synset_id IN (SELECT synset_id FROM hits) GROUP BY synset_id)
SELECT pos, sense_no::INT AS sense_no, synset_id, coalesce(synonyms, []::VARCHAR[]) AS synonyms
FROM hits LEFT JOIN syn USING (synset_id)
"""

PATH_SIMILARITY_SQL = "WITH RECURSIVE " + _HIERARCHY + "," + _WORDS + """,
anc AS (SELECT synset AS x, ancestor AS c, min_steps AS dist FROM clo UNION ALL SELECT s, s, 0 FROM syn),
w1 AS (SELECT DISTINCT synset_id FROM sk WHERE k = (SELECT k FROM ranked WHERE rk = 1)),
w2 AS (SELECT DISTINCT synset_id FROM sk WHERE k = (SELECT k FROM ranked WHERE rk = 2)),
a1 AS (SELECT w1.synset_id AS s1, anc.c, anc.dist AS d1 FROM w1 JOIN anc ON anc.x = w1.synset_id
       UNION SELECT synset_id, synset_id, 0 FROM w1),
a2 AS (SELECT w2.synset_id AS s2, anc.c, anc.dist AS d2 FROM w2 JOIN anc ON anc.x = w2.synset_id
       UNION SELECT synset_id, synset_id, 0 FROM w2),
d AS (SELECT s1, s2, min(d1 + d2) AS distance FROM a1 JOIN a2 USING (c) GROUP BY s1, s2)
SELECT s1, s2, distance::INT AS distance,
       CASE WHEN distance = 0 THEN 'infinity'::DOUBLE ELSE 1.0 / distance END AS similarity FROM d
"""
