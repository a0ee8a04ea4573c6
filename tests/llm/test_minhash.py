"""Components of near-duplicates against a comparison of all pairs."""

import random

import numpy as np

from loomkg.llm import minhash
from loomkg.llm.minhash import near_duplicate_components

SCHEMA = "doc_id bigint, text string"


def grams(text):
    words = [w.decode().lower() if w.isascii() else w.decode() for w in (text or "").encode().split()]
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def components_by_all_pairs(rows):
    """For each row the size of its set and the smallest id that links lead to."""
    sets = [grams(text) for _, text in rows]
    name = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                old, new = name[i], name[j]
                name = [new if n == old else n for n in name]
    ids = [[rows[j][0] for j in range(len(rows)) if name[j] == name[i] and rows[j][0] is not None] for i in range(len(rows))]
    return [(doc_id, len(s), min(near, default=None)) for (doc_id, _), s, near in zip(rows, sets, ids)]


def made_up_texts():
    draw = random.Random(5)
    texts = ["", None, " \n\t", "One", "one", "ONE two", "one two", "one two three", "É a b c d e f", "é a b c d e f"]
    for family in range(12):
        base = [f"w{draw.randrange(4000)}" for _ in range(draw.choice([8, 40, 150, 600]))]
        for _ in range(12):
            words = list(base)
            for _ in range(draw.choice([0, 1, 2, len(base) // 40, len(base) // 12])):
                words[draw.randrange(len(words))] = f"x{draw.randrange(4000)}"
            texts.append(" ".join(words))
    return texts


def sorted_rows(rows):
    return sorted(rows, key=lambda r: tuple((x is None, x) for x in r))


def test_components_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_SETS", 5)
    rows = [(1000 - i, text) for i, text in enumerate(made_up_texts())]
    rows += [rows[20], rows[20], (None, rows[30][1]), (rows[40][0], "another text with the same id"), (None, "alone with no id")]
    got = near_duplicate_components(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert sorted_rows((r.doc_id, r.n_shingles, r.component_id) for r in got) == sorted_rows(components_by_all_pairs(rows))
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_empty_table_and_clashing_columns(spark):
    rows = spark.createDataFrame([(1, "a b c d", 7, "x"), (2, "A b c  D", 7, "x")], SCHEMA + ", n int, digest string")
    assert sorted(tuple(r) for r in near_duplicate_components(rows).collect()) == [(1, 2, 1, True), (2, 2, 1, False)]
    assert near_duplicate_components(rows.limit(0)).collect() == []


def test_share_of_equal_ranges_follows_the_similarity():
    # Sets of 10 to 2,000 hashes that have three quarters in common.
    draw = np.random.default_rng(1)
    for size in (8, 80, 1600):
        equal = []
        for _ in range(60):
            drawn = draw.integers(0, 2**64, size, np.uint64)
            a, b = np.sort(drawn[: size * 7 // 8]), np.sort(drawn[size // 8 :])
            equal.append((minhash.sketch(a) == minhash.sketch(b)).mean())
        assert abs(np.mean(equal) - 0.75) < 0.05
