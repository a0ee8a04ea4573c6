"""Word senses and the synset hierarchy: lookups, mirrored relations,
hypernym closure, paths, depths and hierarchy-based similarities.

The hierarchy is walked level by level with joins (one join per hypernym
step, each level written out before the next), so the work is spread over
the cluster and the plan stays short however deep the hierarchy is.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkg.plans.pairs import salted_join
from loomkg.session import cut_lineage

HYPERNYM = "hypernym"

# Each link type and its mirror (read both ways); entailment has none.
MIRRORS = [
    ("hypernym", "hyponym"),
    ("part_meronym", "part_holonym"),
    ("substance_meronym", "substance_holonym"),
    ("member_holonym", "member_meronym"),
    ("antonym", "antonym"),
]


def normal_lemma(col) -> F.Column:
    """Lemma key: trimmed, lower-cased, blanks read as '_'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.lower(F.trim(c)), " ", "_")


def lemma_synsets(senses: DataFrame, lemma: str, pos: str | None = None) -> DataFrame:
    key = normal_lemma(F.lit(lemma))
    s = senses.select("lemma", "pos", "sense_no", "synset_id", normal_lemma("lemma").alias("_k"))
    hits = s.filter(F.col("_k") == key)
    if pos is not None:
        hits = hits.filter(F.col("pos") == pos)
    hits = hits.select("pos", "sense_no", "synset_id").distinct()
    others = s.filter(F.col("_k") != key).select("synset_id", F.col("lemma").alias("_o"))
    syn = hits.select("synset_id").distinct().join(others, "synset_id").groupBy("synset_id").agg(
        F.array_sort(F.collect_set("_o")).alias("synonyms")
    )
    return hits.join(syn, "synset_id", "left").select(
        "pos",
        F.col("sense_no").cast("int"),
        "synset_id",
        F.coalesce("synonyms", F.array().cast("array<string>")).alias("synonyms"),
    )


def synset_relations(links: DataFrame) -> DataFrame:
    l = links.select("src", "link_type", "dst").distinct()
    pairs = MIRRORS + [(b, a) for a, b in MIRRORS if a != b]
    mirror = F.lit(None).cast("string")
    for a, b in reversed(pairs):
        mirror = F.when(F.col("link_type") == a, F.lit(b)).otherwise(mirror)
    fwd = l.select(F.col("src").alias("synset"), F.col("link_type").alias("relation"), F.col("dst").alias("other"))
    back = l.select(F.col("dst").alias("synset"), mirror.alias("relation"), F.col("src").alias("other")).filter(
        F.col("relation").isNotNull()
    )
    return fwd.unionByName(back).distinct()


def hypernym_edges(links: DataFrame) -> DataFrame:
    """Distinct (x, parent) pairs: x has hypernym parent."""
    return links.filter(F.col("link_type") == HYPERNYM).select(F.col("src").alias("x"), F.col("dst").alias("parent")).distinct()


def synsets(links: DataFrame) -> DataFrame:
    return links.select(F.col("src").alias("synset")).union(links.select(F.col("dst").alias("synset"))).distinct()


def synsets_on_cycles(edges: DataFrame) -> DataFrame:
    """``parent``: the synsets that lie on a cycle of hypernyms, or between two.

    Edges that lead nowhere further, up or down, are taken away until none is left to take.
    """
    n = edges.count()
    while n:
        up = edges.select(F.col("x").alias("parent")).distinct()
        down = edges.select(F.col("parent").alias("x")).distinct()
        edges = cut_lineage(edges.join(up, "parent", "left_semi").join(down, "x", "left_semi"), "cyclic_edges")
        before, n = n, edges.count()
        if n == before:
            break
    return edges.select("parent").union(edges.select("x")).distinct()


def closure_levels(edges: DataFrame) -> list[DataFrame]:
    """Ancestors reached by a chain of exactly k hypernym steps, k = 1, 2, ...:
    a list of tables (x, ancestor, k). Ends when a level is empty.

    No chain visits a synset twice. Only synsets on cycles can come up again,
    so ``seen`` holds those alone; elsewhere a pair is one row per level,
    however many chains join it.
    """
    e = cut_lineage(edges, "hypernym_edges")
    cyclic = synsets_on_cycles(e).withColumn("cyclic", F.lit(True))
    up = cut_lineage(
        e.join(cyclic, "parent", "left").select(F.col("x").alias("ancestor"), "parent", F.coalesce("cyclic", F.lit(False)).alias("cyclic")),
        "hypernym_edges",
    )
    level = e.select("x").distinct().select("x", F.col("x").alias("ancestor"), F.array("x").alias("seen"))
    levels = []
    for k in count(1):
        seen = F.when(F.col("cyclic"), F.array_sort(F.concat("seen", F.array("parent")))).otherwise(F.array().cast("array<string>"))
        level = cut_lineage(
            level.join(up, "ancestor")
            .filter(~F.array_contains("seen", F.col("parent")))
            .select("x", F.col("parent").alias("ancestor"), F.lit(k).alias("k"), seen.alias("seen"))
            .distinct(),
            "closure",
        )
        levels.append(level)
        if level.isEmpty():
            return levels


def hypernym_closure(links: DataFrame) -> DataFrame:
    edges = hypernym_edges(links)
    levels = closure_levels(edges)
    allk = reduce(DataFrame.unionByName, levels)
    has_parent = edges.select(F.col("x").alias("ancestor")).distinct().withColumn("_hp", F.lit(True))
    return (
        allk.groupBy("x", "ancestor")
        .agg(F.min("k").alias("min_steps"), F.max("k").alias("max_steps"))
        .join(has_parent, "ancestor", "left")
        .select(
            F.col("x").alias("synset"),
            "ancestor",
            F.col("min_steps").cast("int"),
            F.col("max_steps").cast("int"),
            F.col("_hp").isNull().alias("is_root"),
        )
    )


def synset_depths(links: DataFrame, closure: DataFrame | None = None) -> DataFrame:
    c = closure if closure is not None else hypernym_closure(links)
    up = c.filter("is_root").groupBy("synset").agg(
        F.min("min_steps").alias("min_depth"), F.max("max_steps").alias("max_depth"), F.count_distinct("ancestor").alias("roots")
    )
    return synsets(links).join(up, "synset", "left").select(
        "synset",
        F.coalesce("min_depth", F.lit(0)).cast("int").alias("min_depth"),
        F.coalesce("max_depth", F.lit(0)).cast("int").alias("max_depth"),
        F.coalesce("roots", F.lit(1)).cast("int").alias("roots"),
    )


def hypernym_paths(links: DataFrame) -> DataFrame:
    """Every simple path (no synset twice) from a synset up to a root,
    written root first."""
    e = cut_lineage(hypernym_edges(links), "hypernym_edges")
    has_parent = e.select(F.col("x").alias("head")).distinct().withColumn("_hp", F.lit(True))
    active = synsets(links).select("synset", F.col("synset").alias("head"), F.array("synset").alias("up"))
    done = []
    while True:
        tagged = cut_lineage(active.join(has_parent, "head", "left"), "paths")
        done.append(tagged.filter(F.col("_hp").isNull()).select("synset", "up"))
        grow = tagged.filter(F.col("_hp").isNotNull()).drop("_hp")
        if grow.limit(1).count() == 0:
            break
        active = (
            grow.join(e.withColumnRenamed("x", "head"), "head")
            .filter(~F.array_contains("up", F.col("parent")))
            .select("synset", F.col("parent").alias("head"), F.concat("up", F.array("parent")).alias("up"))
        )
    allp = reduce(DataFrame.unionByName, done)
    return allp.select("synset", F.reverse("up").alias("path")).distinct()


def ancestors_or_self(links: DataFrame, closure: DataFrame | None = None) -> DataFrame:
    """(x, c, dist): every ancestor c of x with the fewest steps, and (x, x, 0)."""
    c = closure if closure is not None else hypernym_closure(links)
    up = c.select(F.col("synset").alias("x"), F.col("ancestor").alias("c"), F.col("min_steps").alias("dist"))
    return up.unionByName(synsets(links).select(F.col("synset").alias("x"), F.col("synset").alias("c"), F.lit(0).alias("dist")))


def wu_palmer(links: DataFrame, senses: DataFrame) -> DataFrame:
    """Wu-Palmer similarity and lowest common hypernym of all noun pairs
    that share an ancestor.

    The pairs come from a join of (synset, ancestor) rows on the ancestor;
    a root is shared by a large part of the hierarchy, so ancestors are
    split into slices (see :func:`loomkg.plans.pairs.salted_join`). The
    best ancestor per pair is an aggregate with map-side partial results.
    """
    closure = cut_lineage(hypernym_closure(links), "closure")
    depth = synset_depths(links, closure).select(F.col("synset").alias("c"), F.col("min_depth").alias("depth"))
    nouns = senses.filter(F.col("pos") == "n").select(F.col("synset_id").alias("x")).distinct()
    anc = cut_lineage(ancestors_or_self(links, closure).join(nouns, "x").join(depth, "c"), "noun_ancestors")
    a = anc.select(F.col("x").alias("a"), "c", F.col("dist").alias("da"), "depth")
    b = anc.select(F.col("x").alias("b"), "c", F.col("dist").alias("db"))
    j = salted_join(a, b, ["c"], "a").filter(F.col("a") < F.col("b"))
    best = j.groupBy("a", "b").agg(
        F.min(F.struct((F.col("da") + F.col("db")).alias("_s"), (-F.col("depth")).alias("_nd"), "c", "da", "db", "depth")).alias("m")
    )
    d1 = F.col("m.da") + F.col("m.depth")
    d2 = F.col("m.db") + F.col("m.depth")
    return best.select(
        "a",
        "b",
        F.col("m.c").alias("lcs"),
        F.when(d1 + d2 == 0, F.lit(0.0)).otherwise(2.0 * F.col("m.depth") / (d1 + d2)).alias("similarity"),
    )


def word_synsets(senses: DataFrame, word: str) -> DataFrame:
    return senses.filter(normal_lemma("lemma") == normal_lemma(F.lit(word))).select("synset_id").distinct()


def path_similarity(links: DataFrame, senses: DataFrame, word1: str, word2: str) -> DataFrame:
    anc = ancestors_or_self(links)
    s1 = word_synsets(senses, word1).select(F.col("synset_id").alias("s1"))
    s2 = word_synsets(senses, word2).select(F.col("synset_id").alias("s2"))
    # a sense with no links still is its own ancestor
    self1 = s1.select("s1", F.col("s1").alias("c"), F.lit(0).alias("d1"))
    self2 = s2.select("s2", F.col("s2").alias("c"), F.lit(0).alias("d2"))
    a1 = s1.join(anc.select(F.col("x").alias("s1"), "c", F.col("dist").alias("d1")), "s1").unionByName(self1).distinct()
    a2 = s2.join(anc.select(F.col("x").alias("s2"), "c", F.col("dist").alias("d2")), "s2").unionByName(self2).distinct()
    d = a1.join(a2, "c").groupBy("s1", "s2").agg(F.min(F.col("d1") + F.col("d2")).alias("distance"))
    return d.select(
        "s1",
        "s2",
        F.col("distance").cast("int"),
        F.when(F.col("distance") == 0, F.lit(float("inf"))).otherwise(1.0 / F.col("distance")).alias("similarity"),
    )


def most_polysemous(senses: DataFrame, n: int = 1) -> list[str]:
    """The ``n`` lemma keys with the most senses (ties: smallest key).

    A top-n aggregate: one small row per lemma reaches the final sort, and
    only ``n`` strings come back to the driver.
    """
    top = (
        senses.select(normal_lemma("lemma").alias("k"), "pos", "sense_no")
        .distinct()
        .groupBy("k")
        .count()
        .orderBy(F.col("count").desc(), F.col("k"))
        .limit(n)
        .collect()
    )
    return [r.k for r in top]
