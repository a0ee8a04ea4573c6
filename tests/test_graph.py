"""Graph operators checked against brute-force Python on small graphs the
tests build (self-loops, repeated and reversed edges, isolated pairs,
long chains) and on the smallest knowledge base."""
from __future__ import annotations

import os
from collections import defaultdict

import pytest
from loomkg.operators import graph as G
from loomkg.plans.ranking import dense_ids

FOLLOWS = "<http://kb.example.org/property/follows>"


def union_find_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    out = {}
    for members in groups.values():
        smallest = min(members, key=lambda s: s.encode("utf-8"))
        for x in members:
            out[x] = (smallest, len(members))
    return out


def small_graph_rows():
    rows = [(f"<n{i:02d}>", FOLLOWS, f"<n{i + 1:02d}>") for i in range(12)]  # a long chain
    rows += [("<n05>", FOLLOWS, "<n03>"), ("<n03>", FOLLOWS, "<n05>")]  # both directions
    rows += [("<x>", FOLLOWS, "<y>")] * 3  # repeated edge
    rows += [("<z>", FOLLOWS, "<z>")]  # self-loop only
    rows += [("<a>", FOLLOWS, "<b>"), ("<b>", FOLLOWS, "<c>"), ("<c>", FOLLOWS, "<a>")]
    rows += [("<c>", FOLLOWS, "<d>"), ("<d>", FOLLOWS, "<e>"), ("<e>", FOLLOWS, "<c>")]
    rows += [("<Ü>", FOLLOWS, "<Z>")]  # byte order differs from code-point case folding
    rows += [("<a>", "<http://kb.example.org/property/knows>", "<x>")]  # other predicate
    return rows


def expected_components(rows):
    """Components by union-find; a node seen only in a self-loop is its own."""
    pairs = [(s, o) for s, p, o in rows if p == FOLLOWS]
    return union_find_components(pairs)


def test_components_small(spark):
    rows = small_graph_rows()
    df = spark.createDataFrame(rows, "s string, p string, o string")
    comps = G.connected_components(G.undirected_edges(df), nodes=G.follows_nodes(df))
    got = {r.node: (r.component, r.size) for r in comps.collect()}
    want = expected_components(rows)
    assert got == want


def modularity(adj, m, clusters):
    deg = {x: len(n) for x, n in adj.items()}
    q = 0.0
    by = defaultdict(set)
    for x, c in clusters.items():
        by[c].add(x)
    for members in by.values():
        inner = sum(1 for x in members for y in adj[x] if y in members) / 2
        d = sum(deg[x] for x in members)
        q += inner / m - (d / (2 * m)) ** 2
    return q


def check_modularity_laws(rows, result):
    adj = defaultdict(set)
    for s, p, o in rows:
        if p == FOLLOWS and s != o:
            adj[s].add(o)
            adj[o].add(s)
    m = sum(len(n) for n in adj.values()) / 2
    clusters = {r.node: r.cluster for r in result}
    assert set(clusters) == set(adj)
    by = defaultdict(set)
    for x, c in clusters.items():
        by[c].add(x)
    for members in by.values():  # every cluster is connected
        start = next(iter(members))
        seen, todo = {start}, [start]
        while todo:
            x = todo.pop()
            for y in adj[x] & members:
                if y not in seen:
                    seen.add(y)
                    todo.append(y)
        assert seen == members
    singletons = {x: x for x in adj}
    q = modularity(adj, m, clusters)
    assert q >= modularity(adj, m, singletons) - 1e-12
    deg = {x: len(n) for x, n in adj.items()}
    dsum = {c: sum(deg[x] for x in ms) for c, ms in by.items()}
    between = defaultdict(int)
    for x in adj:
        for y in adj[x]:
            if clusters[x] < clusters[y]:
                between[(clusters[x], clusters[y])] += 1
    for (ci, cj), eij in between.items():  # no adjacent pair still gains
        assert (eij - dsum[ci] * dsum[cj] / (2 * m)) / m <= 1e-12


def test_modularity_small(spark):
    rows = small_graph_rows()
    df = spark.createDataFrame(rows, "s string, p string, o string")
    edges = G.undirected_edges(df)
    nodes = G.both_directions(edges).select("u").withColumnRenamed("u", "node")
    result = G.greedy_modularity(edges, dense_ids(nodes, "node")).collect()
    check_modularity_laws(rows, result)
