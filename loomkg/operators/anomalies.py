"""Numeric outliers within cohorts of similar subjects.

Subjects with a type profile are grouped into cohorts of subjects with
similar profiles, whether they have numbers or not; the numeric candidate
triples of each cohort and predicate form a sample, and values outside the interquartile fences are reported.

Similarity depends on the profile only, so the work runs over distinct
profiles: profile pairs come from a join on shared profile elements (hot
elements such as a common top class are split into slices), and a cohort is
named by an order-free fingerprint of its member profiles built by an
aggregate, so no member list is gathered in one place. Quartiles are exact
and computed with a distributed ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkg.operators import triples as TR
from loomkg.plans.pairs import salted_join
from loomkg.plans.ranking import global_positions, group_quartile_fences
from loomkg.session import cut_lineage

_HASH_RANGE = 1 << 40


def profiled_subjects(triples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(candidates, subjects): numeric candidates, and all subjects with a type
    profile, with a profile id ``pid``."""
    cand = TR.numeric_candidates(triples)
    prof = TR.subject_type_profiles(triples)
    groups = global_positions(prof.select("profile", "hypernyms").distinct(), ["profile", "hypernyms"]).withColumnRenamed(
        "_pos", "pid"
    )
    subjects = cut_lineage(prof.join(groups, ["profile", "hypernyms"]), "profiled_subjects")
    return cand, subjects


def similar_profiles(subjects: DataFrame, threshold: float = 0.6) -> DataFrame:
    """(pa, pb) with sim > threshold, both orders and pa = pb included.

    sim = 1.0 for equal non-empty hypernym sets, else Jaccard of profiles.
    """
    groups = subjects.select("pid", "profile", "hypernyms").distinct()
    elems = groups.select("pid", F.explode("profile").alias("e"))
    a = elems.select(F.col("pid").alias("pa"), "e")
    b = elems.select(F.col("pid").alias("pb"), "e")
    inter = salted_join(a, b, ["e"], "pa").groupBy("pa", "pb").agg(F.count(F.lit(1)).alias("i"))
    ga = groups.select(F.col("pid").alias("pa"), F.size("profile").alias("na"), F.col("hypernyms").alias("ha"))
    gb = groups.select(F.col("pid").alias("pb"), F.size("profile").alias("nb"), F.col("hypernyms").alias("hb"))
    scored = inter.join(ga, "pa").join(gb, "pb").withColumn(
        "sim",
        F.when((F.size("ha") > 0) & (F.col("ha") == F.col("hb")), F.lit(1.0)).otherwise(
            F.col("i") / (F.col("na") + F.col("nb") - F.col("i"))
        ),
    )
    return scored.filter(F.col("sim") > threshold).select("pa", "pb")


def cohorts(subjects: DataFrame, pairs: DataFrame, min_members: int = 10) -> DataFrame:
    """(cohort, pid): member profiles of every distinct cohort with at least
    ``min_members`` subjects; ``cohort`` is the id of one profile whose
    similar set it is."""
    per_profile = subjects.groupBy("pid").agg(F.count(F.lit(1)).alias("_subjects"))
    fp = (
        pairs.join(per_profile.withColumnRenamed("pid", "pb"), "pb")
        .groupBy("pa")
        .agg(
            F.count(F.lit(1)).alias("_k"),
            F.sum(F.pmod(F.xxhash64(F.lit(1), "pb"), F.lit(_HASH_RANGE))).alias("_h1"),
            F.sum(F.pmod(F.xxhash64(F.lit(2), "pb"), F.lit(_HASH_RANGE))).alias("_h2"),
            F.sum("_subjects").alias("_members"),
        )
        .filter(F.col("_members") >= min_members)
    )
    reps = fp.groupBy("_k", "_h1", "_h2").agg(F.min("pa").alias("cohort"))
    return reps.join(pairs.withColumnRenamed("pa", "cohort"), "cohort").select("cohort", F.col("pb").alias("pid"))


def cohort_outliers(cand: DataFrame, subjects: DataFrame, members: DataFrame) -> DataFrame:
    """(s, p, o, value, cohorts): candidates outside the fences of at least
    one (cohort, predicate) sample."""
    samples = cut_lineage(
        members.join(subjects.select("pid", "s"), "pid").join(cand, "s").select("cohort", "s", "p", "o", "value"),
        "cohort_samples",
    )
    fences = group_quartile_fences(samples, ["cohort", "p"], "value")
    iqr = F.col("q3") - F.col("q1")
    out = samples.join(fences, ["cohort", "p"]).filter(
        (F.col("value") < F.col("q1") - 1.5 * iqr) | (F.col("value") > F.col("q3") + 1.5 * iqr)
    )
    return out.groupBy("s", "p", "o", "value").agg(F.count(F.lit(1)).alias("cohorts"))


def exact_cohort_outliers(triples: DataFrame, threshold: float = 0.6, min_members: int = 10) -> DataFrame:
    cand, subjects = profiled_subjects(triples)
    pairs = cut_lineage(similar_profiles(subjects, threshold), "profile_pairs")
    return cohort_outliers(cand, subjects, cohorts(subjects, pairs, min_members))


def minhash_pairs(
    subjects: DataFrame, features: str = "hashing", max_distance: float = 0.45, tables: int = 5, seed: int = 7
) -> DataFrame:
    """(pa, pb) of profiles within Jaccard distance ``max_distance`` by a
    MinHash similarity join, both orders and pa = pb included.

    ``features`` is 'hashing' (hashed profile elements, one pass, no
    vocabulary) or 'count' (a fitted vocabulary of profile elements).
    Identical profiles were already merged, so no bucket holds copies.
    """
    from pyspark.ml.feature import CountVectorizer, HashingTF, MinHashLSH

    groups = subjects.select("pid", "profile").distinct()
    if features == "hashing":
        vec = HashingTF(inputCol="profile", outputCol="features", binary=True).transform(groups)
    else:
        vec = CountVectorizer(inputCol="profile", outputCol="features", binary=True, vocabSize=2**31 - 1).fit(groups).transform(groups)
    vec = cut_lineage(vec.select("pid", "features"), "profile_vectors")
    model = MinHashLSH(inputCol="features", outputCol="hashes", numHashTables=tables, seed=seed).fit(vec)
    joined = model.approxSimilarityJoin(vec, vec, max_distance, distCol="dist")
    pairs = joined.select(F.col("datasetA.pid").alias("pa"), F.col("datasetB.pid").alias("pb"))
    return pairs.unionByName(groups.select(F.col("pid").alias("pa"), F.col("pid").alias("pb"))).distinct()


def maximal_cohorts(members: DataFrame) -> DataFrame:
    """Keep the cohorts not strictly contained in another cohort.

    Cohorts sharing a member profile are paired by a join on that profile
    (a profile in very many cohorts is split into slices); A is dropped
    when it shares all its members with a larger B.
    """
    size = members.groupBy("cohort").agg(F.count(F.lit(1)).alias("n"))
    a = members.select(F.col("cohort").alias("ca"), "pid")
    b = members.select(F.col("cohort").alias("cb"), "pid")
    shared = (
        salted_join(a, b, ["pid"], "ca")
        .filter(F.col("ca") != F.col("cb"))
        .groupBy("ca", "cb")
        .agg(F.count(F.lit(1)).alias("i"))
    )
    dominated = (
        shared.join(size.select(F.col("cohort").alias("ca"), F.col("n").alias("na")), "ca")
        .join(size.select(F.col("cohort").alias("cb"), F.col("n").alias("nb")), "cb")
        .filter((F.col("i") == F.col("na")) & (F.col("nb") > F.col("na")))
        .select(F.col("ca").alias("cohort"))
        .distinct()
    )
    return members.join(dominated, "cohort", "left_anti")


def minhash_cohort_outliers(
    triples: DataFrame, features: str = "hashing", max_distance: float = 0.45, min_members: int = 10, maximal: bool = False
) -> DataFrame:
    cand, subjects = profiled_subjects(triples)
    pairs = cut_lineage(minhash_pairs(subjects, features, max_distance), "profile_pairs")
    members = cut_lineage(cohorts(subjects, pairs, min_members), "cohorts")
    if maximal:
        members = maximal_cohorts(members)
    return cohort_outliers(cand, subjects, members)
