"""Operators over a triple table ``s, p, o`` whose terms are in N-Triples notation.

Every operator is a plain DataFrame plan. Set semantics (``distinct``)
are applied where the meaning asks for it, so repeated rows in the input
never change a result that is defined over the set of triples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkg.functions import terms as T
from loomkg.plans.ranking import dense_ids

SPO = ["s", "p", "o"]


def distinct_triples(triples: DataFrame) -> DataFrame:
    return triples.select(*SPO).distinct()


def distinct_triples_in_parts(triples: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """:func:`distinct_triples` by tasks of about ``rows`` rows each, however many there are.

    Repeats are few, so looking for them in each part of the input first would
    fill a task's memory with triples for little.
    """
    n = triples.count()
    parts = max(1 + n // rows, min(1 + n // 50_000, triples.sparkSession.sparkContext.defaultParallelism))
    return distinct_triples(triples.select(*SPO).repartition(parts, *SPO))


def pattern_lookup(triples: DataFrame, s: str | None = None, p: str | None = None, o: str | None = None) -> DataFrame:
    """Rows whose terms equal every given term; absent terms are free.

    Equality filters are pushed into the Parquet scan.
    """
    out = triples.select(*SPO)
    for name, value in (("s", s), ("p", p), ("o", o)):
        if value is not None:
            out = out.filter(F.col(name) == F.lit(value))
    return out


def summary(triples: DataFrame) -> DataFrame:
    """One-row size summary: rows, distinct triples, subjects, objects,
    predicates, entities (subjects and non-literal objects) and literals."""
    o_lit = T.is_literal("o")
    # One (kind, term) row per distinct thing counted; a newline cannot occur
    # inside an N-Triples term, so it separates the parts of a triple key.
    kinds = triples.select(
        F.explode(
            F.array(
                F.struct(F.lit("triples").alias("k"), F.concat_ws("\n", "s", "p", "o").alias("t")),
                F.struct(F.lit("subjects").alias("k"), F.col("s").alias("t")),
                F.struct(F.lit("objects").alias("k"), F.col("o").alias("t")),
                F.struct(F.lit("predicates").alias("k"), F.col("p").alias("t")),
                F.struct(F.lit("entities").alias("k"), F.col("s").alias("t")),
                F.struct(F.lit("entities").alias("k"), F.when(~o_lit, F.col("o")).alias("t")),
                F.struct(F.lit("literals").alias("k"), F.when(o_lit, F.col("o")).alias("t")),
            )
        ).alias("x")
    ).select("x.k", "x.t").filter(F.col("t").isNotNull())
    per_kind = kinds.distinct().groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    rows = triples.groupBy().agg(F.count(F.lit(1)).alias("n")).select(F.lit("rows").alias("k"), "n")
    allk = per_kind.unionByName(rows)
    names = ["rows", "triples", "subjects", "objects", "predicates", "entities", "literals"]
    return allk.groupBy().agg(
        *[F.coalesce(F.max(F.when(F.col("k") == n, F.col("n"))), F.lit(0)).cast("bigint").alias(n) for n in names]
    )


def predicate_statistics(triples: DataFrame) -> DataFrame:
    """Per predicate: distinct facts, subjects, objects and (inverse) functionality."""
    facts = distinct_triples(triples)
    return (
        facts.groupBy("p")
        .agg(
            F.count(F.lit(1)).alias("facts"),
            F.count_distinct("s").alias("subjects"),
            F.count_distinct("o").alias("objects"),
        )
        .select(
            "p",
            "facts",
            "subjects",
            "objects",
            (F.col("subjects") / F.col("facts")).alias("functionality"),
            (F.col("objects") / F.col("facts")).alias("inverse_functionality"),
        )
    )


def predicate_distinct_approx(triples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per predicate: exact row count and HyperLogLog++ estimates of distinct
    subjects and objects (capped at the row count). One pass, partial
    aggregation before the shuffle, no set of terms is ever built."""
    return (
        triples.groupBy("p")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("s", rsd).alias("_s"),
            F.approx_count_distinct("o", rsd).alias("_o"),
        )
        .select(
            "p",
            "rows",
            F.least("_s", "rows").alias("subjects"),
            F.least("_o", "rows").alias("objects"),
        )
    )


def relation_overlap(triples: DataFrame) -> DataFrame:
    """Shared subject-subject, subject-object and object-object terms for every
    ordered predicate pair. Joins on the term, where each term has at most one
    row per predicate, so no key can be hotter than the predicate count."""
    subj = triples.select("p", F.col("s").alias("t")).distinct()
    obj = triples.select("p", F.col("o").alias("t")).distinct()

    def pairs(a: DataFrame, b: DataFrame, kind: str) -> DataFrame:
        return (
            a.withColumnRenamed("p", "p1")
            .join(b.withColumnRenamed("p", "p2"), "t")
            .groupBy("p1", "p2")
            .agg(F.count(F.lit(1)).alias("shared"))
            .select("p1", "p2", F.lit(kind).alias("kind"), "shared")
        )

    return pairs(subj, subj, "ss").unionByName(pairs(subj, obj, "so")).unionByName(pairs(obj, obj, "oo"))


def vertex_degrees(triples: DataFrame) -> DataFrame:
    """Degree of every node over distinct non-literal triples: distinct
    neighbours (either direction, self-loops excluded) and edge endpoints."""
    edges = distinct_triples(triples).filter(~T.is_literal("o"))
    ends = edges.select(F.col("s").alias("node"), F.col("o").alias("other")).unionByName(
        edges.select(F.col("o").alias("node"), F.col("s").alias("other"))
    )
    return ends.groupBy("node").agg(
        F.count_distinct(F.when(F.col("other") != F.col("node"), F.col("other"))).alias("neighbours"),
        F.count(F.lit(1)).alias("endpoints"),
    )


def entity_dictionary(triples: DataFrame) -> DataFrame:
    """Dense 1-based ids for entities (s and o terms) and relations (p terms),
    in byte order of the term, without a single-task global sort."""
    ents = triples.select(F.col("s").alias("term")).unionByName(triples.select(F.col("o").alias("term")))
    rels = triples.select(F.col("p").alias("term"))
    return (
        dense_ids(ents, "term")
        .select(F.lit("entity").alias("kind"), "term", "id")
        .unionByName(dense_ids(rels, "term").select(F.lit("relation").alias("kind"), "term", "id"))
    )


def integer_triples(triples: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Encode distinct triples by the dictionary's ids."""
    ent = dictionary.filter(F.col("kind") == "entity").select("term", "id")
    rel = dictionary.filter(F.col("kind") == "relation").select("term", "id")
    facts = distinct_triples(triples)
    return (
        facts.join(ent.withColumnRenamed("term", "s").withColumnRenamed("id", "s_id"), "s")
        .join(rel.withColumnRenamed("term", "p").withColumnRenamed("id", "p_id"), "p")
        .join(ent.withColumnRenamed("term", "o").withColumnRenamed("id", "o_id"), "o")
        .select(
            F.col("s_id").cast("bigint"), F.col("p_id").cast("bigint"), F.col("o_id").cast("bigint")
        )
    )


def decode_integer_triples(encoded: DataFrame, dictionary: DataFrame) -> DataFrame:
    ent = dictionary.filter(F.col("kind") == "entity").select("term", "id")
    rel = dictionary.filter(F.col("kind") == "relation").select("term", "id")
    return (
        encoded.join(ent.withColumnRenamed("id", "s_id").withColumnRenamed("term", "s"), "s_id")
        .join(rel.withColumnRenamed("id", "p_id").withColumnRenamed("term", "p"), "p_id")
        .join(ent.withColumnRenamed("id", "o_id").withColumnRenamed("term", "o"), "o_id")
        .select(*SPO)
    )


def entity_labels(triples: DataFrame) -> DataFrame:
    """One trimmed label per (entity, language): the smallest, with the number
    of distinct labels the entity has in that language."""
    lab = triples.filter((F.col("p") == T.RDFS_LABEL) & T.is_literal("o")).select(
        "s",
        F.coalesce(T.literal_lang("o"), F.lit("")).alias("lang"),
        F.regexp_replace(T.unescape(T.literal_lex("o")), r"^\s+|\s+$", "").alias("label"),
    ).filter(F.col("label") != "")
    return lab.groupBy("s", "lang").agg(
        F.min("label").alias("label"), F.count_distinct("label").alias("labels")
    )


def merge_incoming(kb: DataFrame, incoming: DataFrame) -> DataFrame:
    """Set union of the knowledge base and incoming triples (one shuffle)."""
    return kb.select(*SPO).unionByName(incoming.select(*SPO)).distinct()


def new_triples(kb: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming triples the knowledge base lacks, flagging subjects it has
    never seen as a subject."""
    new = incoming.select(*SPO).distinct().join(kb.select(*SPO), SPO, "left_anti")
    known = kb.select("s").distinct().withColumn("_known", F.lit(True))
    return new.join(known, "s", "left").select(
        *SPO, F.col("_known").isNull().alias("new_subject")
    )


def functional_violations(triples: DataFrame, min_fun: float = 0.95) -> DataFrame:
    """Subjects with two or more objects for a predicate whose functionality
    (distinct subjects / distinct facts) is at least ``min_fun``."""
    per_ps = distinct_triples(triples).groupBy("p", "s").agg(F.count(F.lit(1)).alias("objects"))
    per_p = per_ps.groupBy("p").agg(
        (F.count(F.lit(1)) / F.sum("objects")).alias("functionality")
    )
    # Only multi-object subjects travel to the join with the small per-predicate table.
    return (
        per_ps.filter(F.col("objects") >= 2)
        .join(per_p.filter(F.col("functionality") >= min_fun), "p")
        .select("p", "s", "objects", "functionality")
    )


NUMERIC_DATATYPES = [
    # XML Schema numeric types, and the unit datatype used for areas
    "http://www.w3.org/2001/XMLSchema#double",
    "http://www.w3.org/2001/XMLSchema#integer",
    "http://www.w3.org/2001/XMLSchema#nonNegativeInteger",
    "http://kb.example.org/datatype/squareKilometre",
]
GYEAR = "http://www.w3.org/2001/XMLSchema#gYear"
INTEGER_LIKE = [
    "http://www.w3.org/2001/XMLSchema#integer",
    "http://www.w3.org/2001/XMLSchema#nonNegativeInteger",
    GYEAR,
]
DECIMAL_RE = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$"
WHOLE_RE = r"^[+-]?\d+$"
NON_NEGATIVE_RE = r"^\+?\d+$"
BOOKKEEPING = ["wikiPageID", "wikiPageRevisionID"]


def _typed(triples: DataFrame) -> DataFrame:
    return distinct_triples(triples).filter(T.is_literal("o")).select(
        *SPO, T.literal_lex("o").alias("lex"), T.literal_datatype("o").alias("datatype")
    )


def malformed_numeric_literals(triples: DataFrame) -> DataFrame:
    """Typed numeric literals whose lexical form is not a valid number of
    their datatype."""
    t = _typed(triples).filter(F.col("datatype").isin(NUMERIC_DATATYPES + [GYEAR]))
    dt, lex = F.col("datatype"), F.col("lex")
    valid = (
        F.when(dt.endswith("#nonNegativeInteger"), lex.rlike(NON_NEGATIVE_RE))
        .when(dt.isin(INTEGER_LIKE), lex.rlike(WHOLE_RE))
        .otherwise(lex.rlike(DECIMAL_RE))
    )
    return t.filter(~valid).select(*SPO, "lex", "datatype")


def numeric_candidates(triples: DataFrame) -> DataFrame:
    """Triples with a usable numeric literal: numeric datatype, no wiki
    bookkeeping predicate, strictly numeric and finite lexical form."""
    t = _typed(triples).filter(F.col("datatype").isin(NUMERIC_DATATYPES))
    for word in BOOKKEEPING:
        t = t.filter(~F.col("p").contains(word))
    t = t.filter(F.col("lex").rlike(DECIMAL_RE)).withColumn("value", F.col("lex").cast("double"))
    return t.filter(~F.isnan("value") & (F.abs("value") < float("inf"))).select(*SPO, "value")


ONTOLOGY_NS = "http://kb.example.org/ontology"
HYPERNYM = "<http://purl.example.org/linguistics/gold/hypernym>"


def ontology_types(triples: DataFrame) -> DataFrame:
    """Distinct (s, t) for rdf:type objects in the ontology namespace."""
    return (
        triples.filter((F.col("p") == T.RDF_TYPE) & F.col("o").contains(ONTOLOGY_NS))
        .select("s", F.col("o").alias("t"))
        .distinct()
    )


def subject_type_profiles(triples: DataFrame) -> DataFrame:
    """Per subject: sorted ontology type names and hypernym names (suffixed
    'hypernym'), and the hypernym part alone."""
    types = triples.filter((F.col("p") == T.RDF_TYPE) & F.col("o").contains(ONTOLOGY_NS)).select(
        "s", T.local_name("o").alias("e"), F.lit(False).alias("h")
    )
    hyp = triples.filter(F.col("p") == HYPERNYM).select(
        "s", F.concat(T.local_name("o"), F.lit("hypernym")).alias("e"), F.lit(True).alias("h")
    )
    elems = types.unionByName(hyp).distinct()
    return elems.groupBy("s").agg(
        F.array_sort(F.array_distinct(F.collect_list("e"))).alias("profile"),
        F.array_sort(F.array_distinct(F.collect_list(F.when(F.col("h"), F.col("e"))))).alias("hypernyms"),
    )
