"""Concept membership against three-valued logic in plain Python, split gains and a tree worked out by hand."""

import random

import pytest

from loomkg.operators import concepts

SCHEMA = "axiom_type string, arg1 string, arg2 string, arg3 string"

# Trains 1 to 3 go east, 4 to 6 west, 7 is unknown. Those that go east have a short car.
TRAINS = [
    ("DisjointClasses", "East", "West", None),
    ("DisjointClasses", "Short", "Long", None),
    *[("ClassAssertion", "Train", f"t{i}", None) for i in range(1, 8)],
    *[("ClassAssertion", "East" if i < 4 else "West", f"t{i}", None) for i in range(1, 7)],
    *[("ObjectPropertyAssertion", "has", f"t{i}", f"c{i}") for i in range(1, 8)],
    *[("ClassAssertion", "Short" if i < 4 or i == 7 else "Long", f"c{i}", None) for i in range(1, 8)],
    ("ObjectPropertyAssertion", "has", "t1", "c8"),
    ("ClassAssertion", "Long", "c8", None),
    ("ObjectPropertyAssertion", "has", "t2", "c9"),
    ("ClassAssertion", "Short", "c1", None),
    ("DataPropertyAssertion", "wheels", "c1", '"3"'),
]


def value(expression, who, members, roles, data):
    if isinstance(expression, str):
        return members.get((expression, who), 0)
    kind, *parts = expression
    if kind == "has":
        return int((parts[0], who, parts[1]) in data)
    if kind in ("some", "all"):
        of = [value(parts[1], b, members, roles, data) for role, a, b in roles if (role, a) == (parts[0], who)]
        return (max if kind == "some" else min)(of, default=0)
    of = [value(p, who, members, roles, data) for p in parts]
    return {"not": lambda x: -x[0], "and": min, "or": max}[kind](of)


def drawn_concept(draw, depth):
    if depth == 0 or draw.random() < 0.2:
        return draw.choice(["A", "B", "C", "Unknown", ("has", "size", '"1"')])
    kind = draw.choice(["not", "and", "or", "some", "all"])
    parts = [drawn_concept(draw, depth - 1) for _ in range({"and": draw.choice([2, 3]), "or": 2}.get(kind, 1))]
    return (kind, draw.choice("rs"), *parts) if kind in ("some", "all") else (kind, *parts)


def test_nested_concepts_follow_three_valued_logic(spark):
    draw = random.Random(4)
    names = [f"i{k}" for k in range(12)]
    # Disjoint with a class of its own, an individual can be known to be outside of A, B or C.
    axioms = [("DisjointClasses", c, f"no{c}", None) for c in "ABC"]
    members, roles, data = {}, set(), set()
    for name in names:
        for c in "ABC":
            members[c, name] = draw.choice([-1, 0, 1])
            if members[c, name]:
                axioms.append(("ClassAssertion", c if members[c, name] == 1 else f"no{c}", name, None))
    for _ in range(20):
        role, a, b = draw.choice("rs"), draw.choice(names), draw.choice(names)
        roles.add((role, a, b))
        axioms.append(("ObjectPropertyAssertion", role, a, b))
    for name in names[::2]:
        data.add(("size", name, '"1"'))
        axioms.append(("DataPropertyAssertion", "size", name, '"1"'))
    expressions = [drawn_concept(draw, 3) for _ in range(12)] + [("not", ("some", "r", "A")), ("all", "r", ("not", "A"))]
    got = concepts.concept_instances(spark.createDataFrame(axioms + axioms[:5], SCHEMA), expressions).collect()
    assert len(got) == len(expressions) * len(names)
    for r in got:
        assert r.member == value(expressions[r.concept_no - 1], r.individual, members, roles, data), expressions[r.concept_no - 1]


def test_split_gains_by_hand(spark):
    got = {r.concept: tuple(r)[1:] for r in concepts.split_gains(spark.createDataFrame(TRAINS, SCHEMA), "East", "Train").collect()}
    # Five classes, and each of them behind the one property.
    assert len(got) == 10
    assert got["East"][:6] == (3, 0, 1, 0, 3, 1)
    assert got["some has.Short"][:6] == (3, 0, 1, 0, 3, 0)
    # t1 has a long car too; nobody knows about c9, so t2 is on both sides.
    assert got["some has.Long"][:6] == (2, 3, 0, 2, 0, 1)
    assert got["some has.West"] == (3, 3, 1, 3, 3, 1, 0.0)
    assert got["Train"][:6] == (3, 3, 1, 0, 0, 0)
    left, right = 5.001, 2.001
    parted = abs(2 / left - 2 / right) / (2 / left + 2 / right) + 1
    assert got["some has.Long"][6] == pytest.approx(left / 7.002 * right / 7.002 * parted**2)


def test_tree_finds_the_short_car(spark):
    answers, nodes = concepts.decision_tree(spark.createDataFrame(TRAINS, SCHEMA), "East", "Train")
    assert {(r.node, r.concept, r.label) for r in nodes.collect()} == {(1, "some has.Short", None), (2, None, 1), (3, None, -1)}
    got = {r.individual: (r.known, r.member) for r in answers.collect()}
    assert {k: v for k, v in got.items() if k[0] == "t"} == {
        **{f"t{i}": (1, 1) for i in (1, 2, 3)}, **{f"t{i}": (-1, -1) for i in (4, 5, 6)}, "t7": (0, 1)
    }
    assert got["c1"] == (0, 0)


def test_bootstrap_rates_add_up(spark):
    rows = concepts.bootstrap_experiment(spark.createDataFrame(TRAINS, SCHEMA), "Train", queries=3, folds=2).collect()
    assert rows
    for r in rows:
        assert r.tested > 0 and r.match + r.omission + r.commission + r.induction == pytest.approx(1)
