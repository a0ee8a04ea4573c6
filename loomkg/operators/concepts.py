"""Members of nested class expressions, and decision trees that learn a class from them.

Membership has three values: 1 for a member, -1 for a non-member, 0 where the
ontology doesn't say. Tables hold the decided pairs only, so an expression costs
as much as its parts have decided members, not as many as there are individuals.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkg.operators.ontology import known_members, role_membership, signature
from loomkg.session import cut_lineage

#: A class name, or ("not", C), ("and", C, ...), ("or", C, ...), ("some", R, C), ("all", R, C), ("has", P, literal).
Concept = str | tuple


class Ontology:
    """The decided memberships, roles and data of an axiom table, each written once."""

    def __init__(self, axioms: DataFrame):
        names = cut_lineage(signature(axioms), "signature")
        self.individuals = names.where("kind = 'individual'").select(F.col("name").alias("individual"))
        self.classes = names.where("kind = 'class'").select(F.col("name").alias("class"))
        self.properties = names.where("kind = 'object_property'").select(F.col("name").alias("role"))
        self.members = cut_lineage(known_members(axioms, self.classes), "members")
        self.roles = cut_lineage(role_membership(axioms).select("role", "a", "b"), "roles")
        self.data = axioms.where("axiom_type = 'DataPropertyAssertion'").select("arg1", F.col("arg2").alias("individual"), "arg3").distinct()


def _quantified(linked: DataFrame, keys: Sequence[str], some: bool) -> DataFrame:
    """The largest (``some``) or smallest value of ``member`` over all ``of`` linked ones; undecided ones have no row."""
    strong = 1 if some else -1
    counts = linked.groupBy(*keys).agg(F.max(F.col("member") == strong).alias("any"), F.count(F.lit(1)).alias("decided"), F.first("of").alias("of"))
    member = F.when(F.col("any"), strong).when(F.col("decided") == F.col("of"), -strong)
    return counts.select(*keys, member.alias("member")).where("member is not null")


def concept_members(ontology: Ontology, concept: Concept) -> DataFrame:
    """``individual, member`` for those whose membership in ``concept`` is decided.

    Names that the ontology doesn't have decide nothing.
    """
    if isinstance(concept, str):
        return ontology.members.where(F.col("class") == concept).select("individual", "member")
    kind, *parts = concept
    if kind == "not":
        (part,) = parts
        return concept_members(ontology, part).select("individual", (-F.col("member")).alias("member"))
    if kind in ("and", "or"):
        decided = reduce(DataFrame.union, [concept_members(ontology, p) for p in parts])
        return _quantified(decided.withColumn("of", F.lit(len(parts))), ["individual"], some=kind == "or")
    if kind in ("some", "all"):
        role, part = parts
        pairs = ontology.roles.where(F.col("role") == role)
        degrees = pairs.groupBy("a").agg(F.count(F.lit(1)).alias("of"))
        linked = pairs.join(concept_members(ontology, part).withColumnRenamed("individual", "b"), "b").join(degrees, "a")
        return _quantified(linked, ["a"], some=kind == "some").withColumnRenamed("a", "individual")
    if kind == "has":
        name, value = parts
        return ontology.data.where((F.col("arg1") == name) & (F.col("arg3") == value)).select("individual", F.lit(1).alias("member"))
    raise ValueError(f"unknown kind of concept: {kind}")


def concept_instances(axioms: DataFrame, concepts: Sequence[Concept]) -> DataFrame:
    """``concept_no, individual, member`` of every individual in each of ``concepts``, numbered from 1."""
    ontology = Ontology(axioms)
    decided = [concept_members(ontology, c).select(F.lit(i).alias("concept_no"), "individual", "member") for i, c in enumerate(concepts, 1)]
    numbers = F.explode(F.lit(list(range(1, len(concepts) + 1)))).alias("concept_no")
    rows = ontology.individuals.select("individual", numbers).join(reduce(DataFrame.union, decided), ["concept_no", "individual"], "left")
    return rows.select("concept_no", "individual", F.coalesce("member", F.lit(0)).alias("member"))


def candidate_members(ontology: Ontology) -> DataFrame:
    """``concept, individual, member`` for every class C and every ``some R.C``."""
    named = ontology.members.select(F.col("class").alias("concept"), "individual", "member")
    degrees = ontology.roles.groupBy("role", "a").agg(F.count(F.lit(1)).alias("of"))
    linked = ontology.roles.join(ontology.members.withColumnRenamed("individual", "b"), "b").join(degrees, ["role", "a"])
    some = _quantified(linked, ["role", "class", "a"], some=True)
    return named.union(some.select(_some("role", "class"), F.col("a"), F.col("member")))


def _some(role: str, name: str) -> Column:
    return F.concat(F.lit("some "), F.col(role), F.lit("."), F.col(name)).alias("concept")


_KINDS = {"p": 1, "n": -1, "u": 0}


def _with_gain(sides: DataFrame) -> DataFrame:
    """Add ``gain`` to the counts ``pl, nl, pr, nr``: how evenly a concept splits examples, times how well it parts their kinds."""
    left, right = F.col("pl") + F.col("nl") + 0.001, F.col("pr") + F.col("nr") + 0.001
    total = left + right

    def parted(kind: str) -> Column:
        here, there = F.col(f"{kind}l") / left, F.col(f"{kind}r") / right
        return F.when(here + there > 0, F.abs(here - there) / (here + there))

    gain = left / total * (right / total) * F.pow(parted("p") + parted("n"), 2)
    return sides.withColumn("gain", F.coalesce(gain, F.lit(0.0)))


def _totals(examples: DataFrame, node: Sequence[str]) -> DataFrame:
    return examples.groupBy(*node).agg(*(F.count_if(F.col("label") == v).alias(k) for k, v in _KINDS.items()))


def _decided_counts(examples: DataFrame, candidates: DataFrame, node: Sequence[str]) -> DataFrame:
    """For each node and candidate, the examples of each kind that are members (``+``) or non-members (``-``)."""
    sides = {"in": 1, "out": -1}
    counts = [
        F.count_if((F.col("label") == v) & (F.col("member") == m)).alias(f"{k}_{side}") for k, v in _KINDS.items() for side, m in sides.items()
    ]
    return examples.join(candidates, "individual").groupBy(*node, "concept").agg(*counts)


def _sides(counts: DataFrame, *keys: str) -> DataFrame:
    """Examples on each side: members go left, non-members right and undecided ones to both."""
    left = [(F.col(k) - F.coalesce(f"{k}_out", F.lit(0))).alias(f"{k}l") for k in _KINDS]
    right = [(F.col(k) - F.coalesce(f"{k}_in", F.lit(0))).alias(f"{k}r") for k in _KINDS]
    return _with_gain(counts.select(*keys, *left, *right))


def labelled_examples(ontology: Ontology, target: str, among: str) -> DataFrame:
    """``individual, label``: the members of ``among`` with their membership in ``target``."""
    label = concept_members(ontology, target).withColumnRenamed("member", "label")
    return concept_members(ontology, among).where("member = 1").select("individual").join(label, "individual", "left").fillna(0, ["label"])


def split_gains(axioms: DataFrame, target: str, among: str) -> DataFrame:
    """How each class and each ``some R.C`` would split the members of ``among`` to tell those of ``target``.

    Returns ``concept, pl, nl, ul, pr, nr, ur, gain``: positive, negative and
    undefined examples on the left and on the right.
    """
    ontology = Ontology(axioms)
    examples = cut_lineage(labelled_examples(ontology, target, among), "examples")
    some = ontology.properties.crossJoin(ontology.classes).select(_some("role", "class"))
    concepts = ontology.classes.select(F.col("class").alias("concept")).union(some)
    counts = concepts.join(_decided_counts(examples, candidate_members(ontology), []), "concept", "left").crossJoin(_totals(examples, []))
    return _sides(counts, "concept")


def grow_trees(examples: DataFrame, candidates: DataFrame, max_depth: int = 5) -> DataFrame:
    """Grow a decision tree for each ``tree`` of the table ``tree, individual, label``, all of them level by level.

    At every node, the candidate with the largest gain splits the examples (ties:
    the first name). Undecided examples go to both sides. A node without examples
    of both kinds, or without a useful candidate, is a leaf; so is each at
    ``max_depth``. Returns ``tree, node, concept, gain, label``: the children of
    node n are 2n and 2n + 1, leaves have a label and no concept.
    """
    at = ["tree", "node"]
    here = cut_lineage(examples.withColumn("node", F.lit(1).cast("long")), "tree-examples")
    nodes = []
    for depth in range(max_depth + 1):
        totals = _totals(here, at)
        mixed = totals.where(f"p > 0 and n > 0 and {depth} < {max_depth}")
        gains = _sides(_decided_counts(here, candidates, at).join(mixed, at), *at, "concept").where("gain > 0")
        best = gains.groupBy(*at).agg(F.min(F.struct((-F.col("gain")).alias("loss"), "concept")).alias("best"))
        label = F.when(F.col("best").isNull(), F.signum(F.col("p") - F.col("n")).cast("int"))
        level = totals.join(best, at, "left").select(*at, "best.concept", (-F.col("best.loss")).alias("gain"), label.alias("label"))
        nodes.append(cut_lineage(level, "tree-level"))
        splits = nodes[-1].where("concept is not null").select(*at, "concept")
        if splits.isEmpty():
            break
        here = cut_lineage(_descended(here, splits, candidates), "tree-examples")
    return reduce(DataFrame.union, nodes)


def _descended(rows: DataFrame, splits: DataFrame, candidates: DataFrame) -> DataFrame:
    """The rows at the children of their nodes."""
    decided = rows.join(splits, ["tree", "node"]).join(candidates, ["concept", "individual"], "left")
    left, right = 2 * F.col("node"), 2 * F.col("node") + 1
    children = F.when(F.col("member") == 1, F.array(left)).when(F.col("member") == -1, F.array(right)).otherwise(F.array(left, right))
    return decided.withColumn("node", F.explode(children)).select(rows.columns)


def classify(individuals: DataFrame, nodes: DataFrame, candidates: DataFrame) -> DataFrame:
    """``tree, individual, member`` of ``tree, individual``: the label of all leaves that an individual comes to, 0 if they differ."""
    here = individuals.withColumn("node", F.lit(1).cast("long"))
    leaves = nodes.where("label is not null").select("tree", "node", "label")
    splits = nodes.where("concept is not null").select("tree", "node", "concept")
    reached = []
    while True:
        reached.append(here.join(leaves, ["tree", "node"]).select("tree", "individual", "label"))
        here = cut_lineage(_descended(here, splits, candidates), "descended")
        if here.isEmpty():
            break
    labels = reduce(DataFrame.union, reached).groupBy("tree", "individual").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    return labels.select("tree", "individual", F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(0).alias("member"))


def decision_tree(axioms: DataFrame, target: str, among: str, max_depth: int = 5) -> tuple[DataFrame, DataFrame]:
    """Learn ``target`` from the other concepts and decide about every individual.

    Classes whose members are decided along with the target's, being above, below
    or disjoint with it, are no candidates. Returns ``individual, known, member`` and the
    tree's nodes; ``known`` is what the ontology says itself.
    """
    ontology = Ontology(axioms)
    examples = cut_lineage(labelled_examples(ontology, target, among), "examples")
    related = axioms.where(F.col("axiom_type").isin("SubClassOf", "DisjointClasses") & ((F.col("arg1") == target) | (F.col("arg2") == target)))
    excluded = related.select(F.explode(F.array("arg1", "arg2")).alias("concept")).union(examples.sparkSession.createDataFrame([(target,)], "concept string"))
    candidates = cut_lineage(candidate_members(ontology).join(excluded, "concept", "left_anti"), "candidates")
    nodes = grow_trees(examples.select(F.lit(1).alias("tree"), "individual", "label"), candidates, max_depth)
    answers = classify(ontology.individuals.select(F.lit(1).alias("tree"), "individual"), nodes, candidates)
    known = concept_members(ontology, target).withColumnRenamed("member", "known")
    decided = ontology.individuals.join(known, "individual", "left").join(answers.drop("tree"), "individual", "left")
    return decided.select("individual", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("known", "member"))), nodes.drop("tree")


def bootstrap_experiment(axioms: DataFrame, among: str, queries: int = 6, folds: int = 3, seed: int = 1) -> DataFrame:
    """How well trees recover random concepts, learned from bootstrap samples of ``among`` and tested on the rest.

    Each query concept joins two candidates that have both members and non-members by
    "and" or "or". Returns ``query, concept, tested, match, omission, commission, induction``,
    rates over all folds: equal answers, decided members left undecided, opposite answers, and
    undecided ones that the tree decides.
    """
    ontology = Ontology(axioms)
    examples = cut_lineage(concept_members(ontology, among).where("member = 1").select("individual"), "examples")
    candidates = cut_lineage(candidate_members(ontology), "candidates")
    useful = candidates.join(examples, "individual").groupBy("concept").agg(F.count_if(F.col("member") == 1).alias("p"), F.count_if(F.col("member") == -1).alias("n"))
    useful = useful.where("p > 0 and n > 0").select("concept")
    drawn = [useful.orderBy(F.xxhash64("concept", F.lit(seed + k)), "concept").limit(queries).select("concept", F.monotonically_increasing_id().alias("query")) for k in (0, 1)]
    pairs = cut_lineage(drawn[0].join(drawn[1].withColumnRenamed("concept", "other"), "query").where("concept <> other"), "queries")
    parts = pairs.select("query", F.explode(F.array("concept", "other")).alias("concept")).join(candidates, "concept")
    either = parts.withColumn("of", F.lit(2))
    even = F.col("query") % 2 == 0
    truth = _quantified(either.where(even), ["query", "individual"], some=False).union(_quantified(either.where(~even), ["query", "individual"], some=True))
    rows = pairs.select("query").crossJoin(examples).join(truth, ["query", "individual"], "left").fillna(0, ["member"]).withColumnRenamed("member", "label")
    rows = rows.select("query", "individual", "label", F.explode(F.lit(list(range(folds)))).alias("fold")).withColumn("tree", F.col("query") * folds + F.col("fold"))
    # How often a sample of as many rows with replacement draws one: a Poisson number.
    chance = F.pmod(F.xxhash64("individual", "tree", F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    times = sum((chance >= limit).cast("int") for limit in (0.367879, 0.735759, 0.919699, 0.981012))
    rows = cut_lineage(rows.withColumn("times", times), "folds")
    sample = rows.where("times > 0").select("tree", "individual", "label", F.explode(F.sequence(F.lit(1), "times")).alias("copy")).drop("copy")
    # A query's own parts are candidates for its tree: it has to find how they go together.
    nodes = grow_trees(sample, candidates)
    tested = rows.where("times = 0").select("query", "tree", "individual", "label")
    judged = tested.join(classify(tested.select("tree", "individual"), nodes, candidates), ["tree", "individual"])
    rate = lambda condition: (F.count_if(F.expr(condition)) / F.count(F.lit(1)))
    rates = judged.groupBy("query").agg(
        F.count(F.lit(1)).alias("tested"),
        rate("member = label").alias("match"),
        rate("label <> 0 and member = 0").alias("omission"),
        rate("member * label = -1").alias("commission"),
        rate("label = 0 and member <> 0").alias("induction"),
    )
    name = F.concat(F.lit("("), "concept", F.when(even, ") and (").otherwise(") or ("), "other", F.lit(")")).alias("concept")
    return pairs.select("query", name).join(rates, "query")
