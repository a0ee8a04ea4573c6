"""Knowledge-base jobs: loading, merging, exporting, dictionaries and statistics.

Each job takes ``(spark, base)`` where ``base`` is the folder holding the
input tables as ``{name}.parquet``, and returns a DataFrame. The ``*_SQL``
constants state the same results in plain SQL over the input tables; the
tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkg.operators import triples as TR
from loomkg.plans.ranking import group_quartile_fences
from loomkg.session import read_table, work_path
from loomkg.sources import ntriples as NT
from loomkg.sources.sinks import write_ntriples, write_table


def _kb(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "kb_triples").select("s", "p", "o")


def ntriples_load(spark: SparkSession, base: str) -> DataFrame:
    """Parse the incoming N-Triples lines into typed rows.

    Invalid lines go to a quarantine table (line number, file, text); the
    parsed rows are written as a table and returned from it.
    """
    lines = read_table(spark, base, "nt_lines")
    parsed, bad = NT.parse_lines(lines)
    out = work_path(spark, "ntriples_load")
    write_table(bad.select("line_no", "file_name", "line"), f"{out}/quarantine")
    write_table(parsed, f"{out}/triples")
    return spark.read.parquet(f"{out}/triples")


def incoming_triples(spark: SparkSession, base: str) -> DataFrame:
    """Terms of the valid incoming lines, exactly as written."""
    good, _ = NT.split_terms(read_table(spark, base, "nt_lines"))
    return good.select("s", "p", "o")


def kb_merge_incoming(spark: SparkSession, base: str) -> DataFrame:
    """Merge valid incoming triples into the knowledge base as a set, write the
    new knowledge-base table and record how many triples were new."""
    kb = _kb(spark, base)
    inc = incoming_triples(spark, base)
    merged = TR.merge_incoming(kb, inc)
    out = work_path(spark, "kb_merge")
    write_table(merged, f"{out}/kb_triples")
    result = spark.read.parquet(f"{out}/kb_triples")
    new_count = TR.new_triples(kb, inc).groupBy().count().withColumnRenamed("count", "new_triples")
    write_table(new_count, f"{out}/merge_report")
    return result


def load_ntriples_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder of dump files as one set of triples; invalid lines are written as a table beside it."""
    triples, invalid = NT.folder_triples(spark, folder)
    out = work_path(spark, "ntriples_folder")
    write_table(triples, f"{out}/triples")
    write_table(invalid, f"{out}/invalid")
    return spark.read.parquet(f"{out}/triples")


def kb_ntriples_export(spark: SparkSession, base: str) -> DataFrame:
    """Write the distinct triples as N-Triples text files; return the lines."""
    facts = TR.distinct_triples_in_parts(_kb(spark, base))
    out = work_path(spark, "kb_export")
    write_ntriples(facts, out)
    return spark.read.text(out).withColumnRenamed("value", "line")


def triple_pattern_lookup(
    spark: SparkSession,
    base: str,
    s: str | None = None,
    p: str | None = "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>",
    o: str | None = "<http://kb.example.org/ontology/Person>",
) -> DataFrame:
    return TR.pattern_lookup(_kb(spark, base), s, p, o)


def entity_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Dense ids for entities and relations; also writes the integer-encoded
    triples next to the dictionary."""
    kb = _kb(spark, base)
    out = work_path(spark, "dictionary")
    write_table(TR.entity_dictionary(kb), f"{out}/dictionary")
    dictionary = spark.read.parquet(f"{out}/dictionary")
    write_table(TR.integer_triples(kb, dictionary), f"{out}/integer_triples")
    return dictionary


def integer_triples(spark: SparkSession, base: str) -> DataFrame:
    kb = _kb(spark, base)
    out = work_path(spark, "dictionary")
    write_table(TR.entity_dictionary(kb), f"{out}/dictionary")
    return TR.integer_triples(kb, spark.read.parquet(f"{out}/dictionary"))


def kb_summary(spark: SparkSession, base: str) -> DataFrame:
    return TR.summary(_kb(spark, base))


def predicate_statistics(spark: SparkSession, base: str) -> DataFrame:
    return TR.predicate_statistics(_kb(spark, base))


def predicate_distinct_approx(spark: SparkSession, base: str) -> DataFrame:
    return TR.predicate_distinct_approx(_kb(spark, base))


def relation_overlap(spark: SparkSession, base: str) -> DataFrame:
    return TR.relation_overlap(_kb(spark, base))


def vertex_degrees(spark: SparkSession, base: str) -> DataFrame:
    return TR.vertex_degrees(_kb(spark, base))


def entity_labels(spark: SparkSession, base: str) -> DataFrame:
    return TR.entity_labels(_kb(spark, base))


def incoming_new_triples(spark: SparkSession, base: str) -> DataFrame:
    return TR.new_triples(_kb(spark, base), incoming_triples(spark, base))


def functional_predicates(spark: SparkSession, base: str, min_fun: float = 0.95) -> DataFrame:
    return TR.functional_violations(_kb(spark, base), min_fun)


def malformed_numeric_literals(spark: SparkSession, base: str) -> DataFrame:
    """Invalid numeric literals, also written as a quarantine table."""
    bad = TR.malformed_numeric_literals(_kb(spark, base))
    out = work_path(spark, "malformed_literals")
    write_table(bad, out)
    return spark.read.parquet(out)


def numeric_literal_candidates(spark: SparkSession, base: str) -> DataFrame:
    return TR.numeric_candidates(_kb(spark, base))


def subject_type_profiles(spark: SparkSession, base: str) -> DataFrame:
    return TR.subject_type_profiles(_kb(spark, base))


def property_quantiles_approx(spark: SparkSession, base: str, accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles and median per numeric property (Greenwald-Khanna
    sketches merged per predicate; exact count, min and max)."""
    cand = TR.numeric_candidates(_kb(spark, base))
    return cand.groupBy("p").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("value").alias("min"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.max("value").alias("max"),
    ).select("p", "n", "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max")


def class_property_outliers(spark: SparkSession, base: str, min_sample: int = 10) -> DataFrame:
    """Interquartile outliers of every numeric property within every ontology
    class of the subject. Quartiles are exact, computed by a distributed
    ranking, so a class holding a third of all subjects is still split over
    many tasks."""
    kb = _kb(spark, base)
    cand = TR.numeric_candidates(kb)
    samples = cand.join(TR.ontology_types(kb), "s")
    fences = group_quartile_fences(samples, ["t", "p"], "value", min_size=min_sample)
    iqr = F.col("q3") - F.col("q1")
    return (
        samples.join(fences, ["t", "p"])
        .filter((F.col("value") < F.col("q1") - 1.5 * iqr) | (F.col("value") > F.col("q3") + 1.5 * iqr))
        .select("t", "s", "p", "o", "value", "q1", "q3")
    )


def numeric_anomalies_exact(spark: SparkSession, base: str, threshold: float = 0.6, min_members: int = 10) -> DataFrame:
    """Numeric outliers among cohorts of subjects with similar type profiles,
    written as a table and returned from it."""
    from loomkg.operators import anomalies as AN

    found = AN.exact_cohort_outliers(_kb(spark, base), threshold, min_members)
    out = work_path(spark, "numeric_anomalies")
    write_table(found, out)
    return spark.read.parquet(out)


def numeric_anomalies_minhash(spark: SparkSession, base: str, max_distance: float = 0.45, min_members: int = 10) -> DataFrame:
    """Numeric outliers among cohorts found by hashed profile features and a
    MinHash similarity join."""
    from loomkg.operators import anomalies as AN

    found = AN.minhash_cohort_outliers(_kb(spark, base), "hashing", max_distance, min_members)
    out = work_path(spark, "numeric_anomalies_minhash")
    write_table(found, out)
    return spark.read.parquet(out)


def numeric_anomalies_maximal_cohorts(
    spark: SparkSession, base: str, max_distance: float = 0.45, min_members: int = 10
) -> DataFrame:
    """Numeric outliers among maximal cohorts found by count-vectorised
    profiles and a MinHash similarity join."""
    from loomkg.operators import anomalies as AN

    found = AN.minhash_cohort_outliers(_kb(spark, base), "count", max_distance, min_members, maximal=True)
    out = work_path(spark, "numeric_anomalies_maximal")
    write_table(found, out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the input tables.

KB_SUMMARY_SQL = """
SELECT count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT s, p, o FROM kb_triples)) AS triples,
       count(DISTINCT s) AS subjects, count(DISTINCT o) AS objects, count(DISTINCT p) AS predicates,
       (SELECT count(*) FROM (SELECT s FROM kb_triples UNION SELECT o FROM kb_triples WHERE o NOT LIKE '"%')) AS entities,
       count(DISTINCT o) FILTER (WHERE o LIKE '"%') AS literals
FROM kb_triples
"""

TRIPLE_PATTERN_LOOKUP_SQL = """
SELECT s, p, o FROM kb_triples
WHERE p = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>' AND o = '<http://kb.example.org/ontology/Person>'
"""

KB_NTRIPLES_EXPORT_SQL = """
SELECT DISTINCT s || ' ' || p || ' ' || o || ' .' AS line FROM kb_triples
"""

PREDICATE_STATISTICS_SQL = """
SELECT p, count(*) AS facts, count(DISTINCT s) AS subjects, count(DISTINCT o) AS objects,
       count(DISTINCT s) / count(*) AS functionality, count(DISTINCT o) / count(*) AS inverse_functionality
FROM (SELECT DISTINCT s, p, o FROM kb_triples) GROUP BY p
"""

RELATION_OVERLAP_SQL = """
WITH subj AS (SELECT DISTINCT p, s AS t FROM kb_triples),
     obj AS (SELECT DISTINCT p, o AS t FROM kb_triples)
SELECT a.p AS p1, b.p AS p2, 'ss' AS kind, count(*) AS shared FROM subj a JOIN subj b USING (t) GROUP BY 1, 2
UNION ALL
SELECT a.p, b.p, 'so', count(*) FROM subj a JOIN obj b USING (t) GROUP BY 1, 2
UNION ALL
SELECT a.p, b.p, 'oo', count(*) FROM obj a JOIN obj b USING (t) GROUP BY 1, 2
"""

VERTEX_DEGREES_SQL = """
WITH e AS (SELECT DISTINCT s, p, o FROM kb_triples WHERE o NOT LIKE '"%'),
     ends AS (SELECT s AS node, o AS other FROM e UNION ALL SELECT o, s FROM e)
SELECT node, count(DISTINCT other) FILTER (WHERE other <> node) AS neighbours, count(*) AS endpoints
FROM ends GROUP BY node
"""

ENTITY_DICTIONARY_SQL = """
SELECT 'entity' AS kind, term, row_number() OVER (ORDER BY term) AS id
FROM (SELECT s AS term FROM kb_triples UNION SELECT o FROM kb_triples)
UNION ALL
SELECT 'relation', term, row_number() OVER (ORDER BY term)
FROM (SELECT DISTINCT p AS term FROM kb_triples)
"""

INTEGER_TRIPLES_SQL = """
WITH ent AS (SELECT term, row_number() OVER (ORDER BY term) AS id
             FROM (SELECT s AS term FROM kb_triples UNION SELECT o FROM kb_triples)),
     rel AS (SELECT term, row_number() OVER (ORDER BY term) AS id FROM (SELECT DISTINCT p AS term FROM kb_triples))
SELECT es.id AS s_id, r.id AS p_id, eo.id AS o_id
FROM (SELECT DISTINCT s, p, o FROM kb_triples) t
JOIN ent es ON es.term = t.s JOIN rel r ON r.term = t.p JOIN ent eo ON eo.term = t.o
"""

FUNCTIONAL_PREDICATES_SQL = """
WITH f AS (SELECT DISTINCT s, p, o FROM kb_triples),
     ps AS (SELECT p, s, count(*) AS objects FROM f GROUP BY p, s),
     pp AS (SELECT p, count(*) / sum(objects) AS functionality FROM ps GROUP BY p)
SELECT ps.p, ps.s, ps.objects, pp.functionality FROM ps JOIN pp USING (p)
WHERE pp.functionality >= 0.95 AND ps.objects >= 2
"""

_TYPED_SQL = """
typed AS (
  SELECT s, p, o, regexp_extract(o, '^"((?:[^"\\\\]|\\\\.)*)"', 1) AS lex,
         nullif(regexp_extract(o, '"\\^\\^<([^<>]*)>$', 1), '') AS datatype
  FROM (SELECT DISTINCT s, p, o FROM kb_triples) WHERE o LIKE '"%')
"""

MALFORMED_NUMERIC_LITERALS_SQL = (
    "WITH "
    + _TYPED_SQL
    + """
SELECT s, p, o, lex, datatype FROM typed
WHERE datatype IN ('http://www.w3.org/2001/XMLSchema#double', 'http://www.w3.org/2001/XMLSchema#integer',
                   'http://www.w3.org/2001/XMLSchema#nonNegativeInteger', 'http://www.w3.org/2001/XMLSchema#gYear',
                   'http://kb.example.org/datatype/squareKilometre')
  AND NOT CASE
    WHEN datatype = 'http://www.w3.org/2001/XMLSchema#nonNegativeInteger' THEN regexp_full_match(lex, '\\+?[0-9]+')
    WHEN datatype IN ('http://www.w3.org/2001/XMLSchema#integer', 'http://www.w3.org/2001/XMLSchema#gYear')
      THEN regexp_full_match(lex, '[+-]?[0-9]+')
    ELSE regexp_full_match(lex, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') END
"""
)

NUMERIC_LITERAL_CANDIDATES_SQL = (
    "WITH "
    + _TYPED_SQL
    + """
SELECT s, p, o, CAST(lex AS DOUBLE) AS value FROM typed
WHERE datatype IN ('http://www.w3.org/2001/XMLSchema#double', 'http://www.w3.org/2001/XMLSchema#integer',
                   'http://www.w3.org/2001/XMLSchema#nonNegativeInteger', 'http://kb.example.org/datatype/squareKilometre')
  AND p NOT LIKE '%wikiPageID%' AND p NOT LIKE '%wikiPageRevisionID%'
  AND regexp_full_match(lex, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
  AND isfinite(CAST(lex AS DOUBLE))
"""
)

SUBJECT_TYPE_PROFILES_SQL = """
WITH e AS (
  SELECT DISTINCT s, regexp_replace(regexp_extract(o, '[^/]*$'), '>$', '') AS e, false AS h FROM kb_triples
  WHERE p = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>' AND o LIKE '%http://kb.example.org/ontology%'
  UNION
  SELECT DISTINCT s, regexp_replace(regexp_extract(o, '[^/]*$'), '>$', '') || 'hypernym', true FROM kb_triples
  WHERE p = '<http://purl.example.org/linguistics/gold/hypernym>')
SELECT s, list_sort(list_distinct(list(e))) AS profile,
       coalesce(list_sort(list_distinct(list(e) FILTER (WHERE h))), []) AS hypernyms
FROM e GROUP BY s
"""

CLASS_PROPERTY_OUTLIERS_SQL = (
    "WITH "
    + _TYPED_SQL
    + """,
cand AS (
  SELECT s, p, o, CAST(lex AS DOUBLE) AS value FROM typed
  WHERE datatype IN ('http://www.w3.org/2001/XMLSchema#double', 'http://www.w3.org/2001/XMLSchema#integer',
                     'http://www.w3.org/2001/XMLSchema#nonNegativeInteger', 'http://kb.example.org/datatype/squareKilometre')
    AND p NOT LIKE '%wikiPageID%' AND p NOT LIKE '%wikiPageRevisionID%'
    AND regexp_full_match(lex, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(CAST(lex AS DOUBLE))),
types AS (SELECT DISTINCT s, o AS t FROM kb_triples
          WHERE p = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>' AND o LIKE '%http://kb.example.org/ontology%'),
samp AS (SELECT t, c.s, c.p, c.o, c.value FROM cand c JOIN types USING (s)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY t, p ORDER BY value) AS r, count(*) OVER (PARTITION BY t, p) AS n FROM samp),
pos AS (SELECT DISTINCT t, p, n, 0.25 * (n + 1) AS p1, 0.75 * (n + 1) AS p3 FROM ranked WHERE n >= 10),
q AS (
  SELECT pos.t, pos.p,
    CASE WHEN p1 < 1 THEN max(value) FILTER (WHERE r = 1) WHEN p1 >= pos.n THEN max(value) FILTER (WHERE r = pos.n)
         ELSE max(value) FILTER (WHERE r = floor(p1)) + (p1 - floor(p1)) * (max(value) FILTER (WHERE r = floor(p1) + 1) - max(value) FILTER (WHERE r = floor(p1))) END AS q1,
    CASE WHEN p3 < 1 THEN max(value) FILTER (WHERE r = 1) WHEN p3 >= pos.n THEN max(value) FILTER (WHERE r = pos.n)
         ELSE max(value) FILTER (WHERE r = floor(p3)) + (p3 - floor(p3)) * (max(value) FILTER (WHERE r = floor(p3) + 1) - max(value) FILTER (WHERE r = floor(p3))) END AS q3
  FROM pos JOIN ranked USING (t, p) GROUP BY pos.t, pos.p, pos.n, p1, p3)
SELECT samp.t, s, samp.p, o, value, q1, q3 FROM samp JOIN q USING (t, p)
WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)
"""
)

NUMERIC_ANOMALIES_EXACT_SQL = f"""
WITH cand AS ({NUMERIC_LITERAL_CANDIDATES_SQL}),
prof AS ({SUBJECT_TYPE_PROFILES_SQL}),
sim AS (SELECT a.s AS i, b.s AS j FROM prof a JOIN prof b
        ON (len(a.hypernyms) > 0 AND a.hypernyms = b.hypernyms)
        OR len(list_intersect(a.profile, b.profile)) / len(list_distinct(list_concat(a.profile, b.profile))) > 0.6),
coh AS (SELECT i, list_sort(list(j)) AS members FROM sim GROUP BY i),
dc AS (SELECT DISTINCT members FROM coh WHERE len(members) >= 10),
mem AS (SELECT members AS cohort, unnest(members) AS s FROM dc),
samp AS (SELECT cohort, c.s, c.p, c.o, c.value FROM mem JOIN cand c USING (s)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY cohort, p ORDER BY value) AS r,
                  count(*) OVER (PARTITION BY cohort, p) AS n FROM samp),
pos AS (SELECT DISTINCT cohort, p, n, 0.25 * (n + 1) AS p1, 0.75 * (n + 1) AS p3 FROM ranked),
q AS (
  SELECT pos.cohort, pos.p,
    CASE WHEN p1 < 1 THEN max(value) FILTER (WHERE r = 1) WHEN p1 >= pos.n THEN max(value) FILTER (WHERE r = pos.n)
         ELSE max(value) FILTER (WHERE r = floor(p1)) + (p1 - floor(p1)) * (max(value) FILTER (WHERE r = floor(p1) + 1) - max(value) FILTER (WHERE r = floor(p1))) END AS q1,
    CASE WHEN p3 < 1 THEN max(value) FILTER (WHERE r = 1) WHEN p3 >= pos.n THEN max(value) FILTER (WHERE r = pos.n)
         ELSE max(value) FILTER (WHERE r = floor(p3)) + (p3 - floor(p3)) * (max(value) FILTER (WHERE r = floor(p3) + 1) - max(value) FILTER (WHERE r = floor(p3))) END AS q3
  FROM pos JOIN ranked USING (cohort, p) GROUP BY pos.cohort, pos.p, pos.n, p1, p3)
SELECT s, samp.p, o, value, count(*) AS cohorts FROM samp JOIN q USING (cohort, p)
WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)
GROUP BY s, samp.p, o, value
"""
