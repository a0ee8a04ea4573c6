"""Hierarchy similarities on a small hand-made lexicon (two roots, a synset
with two hypernyms, a repeated link, a word written with a blank), checked
against the SQL statement of the same result and against hand values."""
from __future__ import annotations

import pandas as pd
import pytest

from conftest import assert_same_rows, duck
from loomkg.jobs import lexicon
from loomkg.operators import lexicon as LX

LINKS = [
    ("n_dog", "hypernym", "n_canine"),
    ("n_dog", "hypernym", "n_pet"),
    ("n_canine", "hypernym", "n_animal"),
    ("n_pet", "hypernym", "n_animal"),
    ("n_cat", "hypernym", "n_pet"),
    ("n_cat", "hypernym", "n_pet"),
    ("n_animal", "hypernym", "n_entity"),
    ("n_rock", "hypernym", "n_thing"),
    ("n_dog", "antonym", "n_cat"),
    ("v_run", "entailment", "v_move"),
]
SENSES = [
    ("dog", "n", 1, "n_dog"),
    ("Hot dog", "n", 2, "n_dog"),
    ("cat", "n", 1, "n_cat"),
    ("pet", "n", 1, "n_pet"),
    ("canine", "n", 1, "n_canine"),
    ("animal", "n", 1, "n_animal"),
    ("entity", "n", 1, "n_entity"),
    ("rock", "n", 1, "n_rock"),
    ("thing", "n", 1, "n_thing"),
    ("run", "v", 1, "v_run"),
    ("dog", "v", 1, "v_run"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    d = tmp_path_factory.mktemp("lexicon")
    pd.DataFrame(LINKS, columns=["src", "link_type", "dst"]).to_parquet(d / "synset_links.parquet")
    senses = pd.DataFrame(SENSES, columns=["lemma", "pos", "sense_no", "synset_id"]).astype({"sense_no": "int32"})
    senses.to_parquet(d / "lexicon_senses.parquet")
    return str(d)


@pytest.mark.parametrize(
    "job,sql",
    [
        (lexicon.wu_palmer_similarity, lexicon.WU_PALMER_SIMILARITY_SQL),
        (lexicon.hypernym_closure, lexicon.HYPERNYM_CLOSURE_SQL),
        (lexicon.hypernym_paths, lexicon.HYPERNYM_PATHS_SQL),
        (lexicon.synset_depths, lexicon.SYNSET_DEPTHS_SQL),
        (lexicon.synset_relations, lexicon.SYNSET_RELATIONS_SQL),
    ],
)
def test_small_lexicon_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), sql, duck(folder))


def test_wu_palmer_values(spark, folder):
    rows = {(r.a, r.b): (r.lcs, r.similarity) for r in lexicon.wu_palmer_similarity(spark, folder).collect()}
    # dog and cat share pet (1 step each); depth(pet) = 2 (pet, animal, entity)
    assert rows[("n_cat", "n_dog")] == ("n_pet", pytest.approx(2 * 2 / (3 + 3)))
    # no common ancestor across the two roots
    assert ("n_dog", "n_rock") not in rows
    assert rows[("n_entity", "n_pet")] == ("n_entity", 0.0)


def test_lemma_lookup_normalises(spark, folder):
    got = {(r.pos, r.sense_no): (r.synset_id, list(r.synonyms)) for r in lexicon.lemma_synsets(spark, folder, " HOT_dog ").collect()}
    assert got == {("n", 2): ("n_dog", ["dog"])}
    both = lexicon.lemma_synsets(spark, folder, "dog").collect()
    assert sorted((r.pos, r.sense_no) for r in both) == [("n", 1), ("v", 1)]


def test_path_similarity_values(spark, folder):
    rows = {(r.s1, r.s2): (r.distance, r.similarity) for r in lexicon.path_similarity(spark, folder, "dog", "cat").collect()}
    assert rows[("n_dog", "n_cat")] == (2, 0.5)
    same = lexicon.path_similarity(spark, folder, "cat", "cat").collect()
    assert [(r.distance, r.similarity) for r in same] == [(0, float("inf"))]


def test_long_chains_and_cycles_are_followed_in_full(spark):
    """A chain of 70 steps, and a cycle a, b, c with d below it and t and u above b."""
    chain = [(f"n{i}", "hypernym", f"n{i + 1}") for i in range(70)]
    cycle = [(x, "hypernym", y) for x, y in ("ab", "bc", "ca", "da", "bt", "tu")]
    links = spark.createDataFrame(chain + cycle, "src string, link_type string, dst string")
    got = {(r.synset, r.ancestor): (r.min_steps, r.max_steps, r.is_root) for r in LX.hypernym_closure(links).collect()}
    assert got["n0", "n70"] == (70, 70, True) and sum(x[0] == "n" for x, _ in got) == 70 * 71 // 2
    steps = {x + y: low for (x, y), (low, high, _) in got.items() if x[0] != "n" and low == high}
    assert steps == {
        "ab": 1, "ac": 2, "at": 2, "au": 3, "bc": 1, "ba": 2, "bt": 1, "bu": 2, "ca": 1, "cb": 2, "ct": 3, "cu": 4,
        "da": 1, "db": 2, "dc": 3, "dt": 3, "du": 4, "tu": 1,
    }
    assert {y for (_, y), r in got.items() if r[2]} == {"n70", "u"}
