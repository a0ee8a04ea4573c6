"""Graph operators over an edge table, written as iterated joins.

Edges come from one predicate of the triple table. Iterative algorithms
cut their lineage every round (checkpoint to the shared folder), so the
plan of a round never grows with the number of rounds and a lost executor
only recomputes from the last cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomkg.session import cut_lineage

FOLLOWS = "<http://kb.example.org/property/follows>"


def directed_edges(triples: DataFrame, predicate: str = FOLLOWS) -> DataFrame:
    """Distinct (src, dst) pairs of ``predicate`` with self-loops dropped."""
    return (
        triples.filter(F.col("p") == predicate)
        .select(F.col("s").alias("src"), F.col("o").alias("dst"))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )


def undirected_edges(triples: DataFrame, predicate: str = FOLLOWS) -> DataFrame:
    """Each unordered pair once as (a, b) with a < b."""
    d = directed_edges(triples, predicate)
    return d.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def both_directions(edges: DataFrame) -> DataFrame:
    """Adjacency (u, v) in both directions from an (a, b) edge list."""
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def follows_nodes(triples: DataFrame, predicate: str = FOLLOWS) -> DataFrame:
    """Every node named as subject or object of ``predicate`` (self-loops included)."""
    f = triples.filter(F.col("p") == predicate)
    return f.select(F.col("s").alias("node")).union(f.select(F.col("o").alias("node"))).distinct()


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Label every node with the smallest node of its component.

    Min-label propagation over the adjacency, each round followed by a
    pointer-jumping step (label of the label), which shortens long chains
    to a logarithmic number of rounds; rounds end when no label changes. Returns ``node, component, size``.
    ``nodes`` optionally adds nodes without edges (their own component).
    """
    adj = cut_lineage(both_directions(edges))
    labels = adj.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("_m")).select(
        "node", F.least("node", "_m").alias("label")
    )
    labels = cut_lineage(labels)
    changed = True
    while changed:
        prop = (
            adj.join(labels.withColumnRenamed("node", "u"), "u")
            .groupBy(F.col("v").alias("node"))
            .agg(F.min("label").alias("_nl"))
        )
        step = labels.join(prop, "node").select("node", F.least("label", "_nl").alias("label"))
        jumped = (
            step.alias("x")
            .join(step.alias("y"), F.col("x.label") == F.col("y.node"))
            .select(F.col("x.node").alias("node"), F.least("x.label", "y.label").alias("label"))
        )
        jumped = cut_lineage(jumped)
        changed = not jumped.join(labels.withColumnRenamed("label", "_old"), "node").filter(
            F.col("label") != F.col("_old")
        ).isEmpty()
        labels = jumped
    if nodes is not None:
        alone = nodes.select("node").join(labels, "node", "left_anti")
        labels = labels.unionByName(alone.select("node", F.col("node").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), F.col("size").cast("bigint"))


def node_degrees(edges: DataFrame) -> DataFrame:
    return both_directions(edges).groupBy(F.col("u").alias("node")).agg(F.count(F.lit(1)).alias("degree"))


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Triangles through every node of an undirected graph.

    Edges are oriented from the lower to the higher (degree, node) end; each
    triangle is then found exactly once as a wedge u->v, u->w closed by v->w.
    Out-degrees in this orientation are at most sqrt(2m), so a hub never
    expands into a quadratic number of wedges.
    """
    deg = node_degrees(edges)
    e = (
        edges.join(deg.select(F.col("node").alias("a"), F.col("degree").alias("da")), "a")
        .join(deg.select(F.col("node").alias("b"), F.col("degree").alias("db")), "b")
    )
    lower_a = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = cut_lineage(
        e.select(
            F.when(lower_a, F.col("a")).otherwise(F.col("b")).alias("x"),
            F.when(lower_a, F.col("b")).otherwise(F.col("a")).alias("y"),
        )
    )
    wedges = (
        oriented.alias("e1")
        .join(oriented.alias("e2"), F.col("e1.x") == F.col("e2.x"))
        .filter(F.col("e1.y") < F.col("e2.y"))
        .select(F.col("e1.x").alias("u"), F.col("e1.y").alias("v"), F.col("e2.y").alias("w"))
    )
    closing = oriented.select(F.col("x").alias("c1"), F.col("y").alias("c2"))
    tri = _close_wedges(wedges, closing)
    per_node = (
        tri.select(F.explode(F.array("u", "v", "w")).alias("node"))
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("triangles"))
    )
    out = deg.join(per_node, "node", "left").fillna(0, subset=["triangles"])
    pairs = F.col("degree") * (F.col("degree") - 1) / 2
    return out.select(
        "node",
        F.col("degree").cast("bigint"),
        F.col("triangles").cast("bigint"),
        F.when(F.col("degree") < 2, F.lit(0.0)).otherwise(F.col("triangles") / pairs).alias("clustering"),
    )


def _close_wedges(wedges: DataFrame, closing: DataFrame) -> DataFrame:
    # The closing edge v-w is stored oriented either way; test both with two
    # equi-joins instead of one disjunctive (non-equi) join.
    fwd = wedges.join(closing, (F.col("v") == F.col("c1")) & (F.col("w") == F.col("c2")), "left_semi")
    bwd = wedges.join(closing, (F.col("w") == F.col("c1")) & (F.col("v") == F.col("c2")), "left_semi")
    return fwd.unionByName(bwd)


def common_out_neighbours(pairs: DataFrame, adjacency: DataFrame, x: str = "a", y: str = "b") -> DataFrame:
    """For each pair (x, y), the number of nodes adjacent from both.

    ``adjacency`` is (u, v). For every pair the smaller neighbour list is
    walked and probed against the other, so the work is the sum over pairs of
    the smaller degree. Pairs with no common neighbour get 0.
    """
    deg = adjacency.groupBy("u").agg(F.count(F.lit(1)).alias("d"))
    p = (
        pairs.select(x, y)
        .join(deg.select(F.col("u").alias(x), F.col("d").alias("_dx")), x, "left")
        .join(deg.select(F.col("u").alias(y), F.col("d").alias("_dy")), y, "left")
        .fillna(0, subset=["_dx", "_dy"])
    )
    x_small = (F.col("_dx") < F.col("_dy")) | ((F.col("_dx") == F.col("_dy")) & (F.col(x) <= F.col(y)))
    piv = p.select(
        x, y,
        F.when(x_small, F.col(x)).otherwise(F.col(y)).alias("_piv"),
        F.when(x_small, F.col(y)).otherwise(F.col(x)).alias("_oth"),
    )
    walked = piv.join(adjacency.select(F.col("u").alias("_piv"), F.col("v").alias("_c")), "_piv")
    hits = walked.join(
        adjacency.select(F.col("u").alias("_oth"), F.col("v").alias("_c")), ["_oth", "_c"], "left_semi"
    )
    common = hits.groupBy(x, y).agg(F.count(F.lit(1)).alias("common"))
    return pairs.select(x, y).join(common, [x, y], "left").fillna(0, subset=["common"])


def neighbour_similarity(directed: DataFrame) -> DataFrame:
    """Set similarities of the out-neighbour sets of both ends of each edge."""
    adj = directed.select(F.col("src").alias("u"), F.col("dst").alias("v"))
    edges = directed.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    deg = adj.groupBy("u").agg(F.count(F.lit(1)).alias("d"))
    c = (
        common_out_neighbours(edges, adj)
        .join(deg.select(F.col("u").alias("a"), F.col("d").alias("da")), "a", "left")
        .join(deg.select(F.col("u").alias("b"), F.col("d").alias("db")), "b", "left")
        .fillna(0, subset=["da", "db"])
    )
    i = F.col("common").cast("double")
    xo = (F.col("da") - F.col("common")).cast("double")
    yo = (F.col("db") - F.col("common")).cast("double")

    def ratio(num, den):
        return F.when(den == 0, F.lit(0.0)).otherwise(num / den)

    return c.select(
        "a",
        "b",
        F.col("common").cast("bigint").alias("shared"),
        (F.col("da") - F.col("common")).cast("bigint").alias("a_only"),
        (F.col("db") - F.col("common")).cast("bigint").alias("b_only"),
        ratio(i, i + xo + yo).alias("jaccard"),
        ratio(i, 0.8 * xo + 0.2 * yo + i).alias("rodriguez_egenhofer"),
        ratio(i, i + 0.5 * xo + 0.5 * yo).alias("tversky"),
        F.log2(1 + ratio(xo + yo, xo + yo + i)).alias("batet"),
    )


def closed_jaccard(edges: DataFrame) -> DataFrame:
    """Jaccard of the closed neighbourhoods of the two ends of every edge."""
    adj = both_directions(edges)
    deg = adj.groupBy("u").agg(F.count(F.lit(1)).alias("d"))
    c = (
        common_out_neighbours(edges, adj)
        .join(deg.select(F.col("u").alias("a"), F.col("d").alias("da")), "a")
        .join(deg.select(F.col("u").alias("b"), F.col("d").alias("db")), "b")
    )
    inter = F.col("common") + 2
    union = F.col("da") + 1 + F.col("db") + 1 - inter
    return c.select("a", "b", (inter / union).alias("sim"))


def graph_silhouette(edges: DataFrame, clusters: DataFrame) -> DataFrame:
    """Silhouette of each node from edge similarities.

    ``clusters`` is (node, cluster). a = mean similarity over edges into the
    own cluster, c = best mean similarity over edges into another cluster.
    """
    sim = closed_jaccard(edges)
    both = sim.select(F.col("a").alias("node"), F.col("b").alias("other"), "sim").unionByName(
        sim.select(F.col("b").alias("node"), F.col("a").alias("other"), "sim")
    )
    cl = clusters.select("node", "cluster")
    lab = both.join(cl, "node").join(
        cl.select(F.col("node").alias("other"), F.col("cluster").alias("ocl")), "other"
    )
    per = lab.groupBy("node", "cluster", "ocl").agg(F.avg("sim").alias("m"))
    agg = per.groupBy("node").agg(
        F.max(F.when(F.col("cluster") == F.col("ocl"), F.col("m"))).alias("a"),
        F.max(F.when(F.col("cluster") != F.col("ocl"), F.col("m"))).alias("c"),
    )
    a, c = F.col("a"), F.col("c")
    s = (
        F.when(a.isNull() & c.isNull(), 0.0)
        .when(c.isNull(), 1.0)
        .when(a.isNull(), -1.0)
        .when(a > c, 1 - c / a)
        .when(a == c, 0.0)
        .otherwise(a / c - 1)
    )
    return cl.join(agg, "node", "left").select("node", s.alias("silhouette"))


def modularity_gains(edges: DataFrame) -> DataFrame:
    """Gain of merging the two singleton clusters of every edge."""
    deg = node_degrees(edges)
    m = edges.count()
    g = (
        edges.join(deg.select(F.col("node").alias("a"), F.col("degree").alias("da")), "a")
        .join(deg.select(F.col("node").alias("b"), F.col("degree").alias("db")), "b")
        .select("a", "b", ((1.0 - F.col("da") * F.col("db") / (2.0 * m)) / m).alias("delta_q"))
    )
    g = cut_lineage(g)
    best = g.agg(F.max("delta_q")).first()[0]
    return g.withColumn("best", F.col("delta_q") == F.lit(best))


def greedy_modularity(edges: DataFrame, node_ids: DataFrame, max_merges: int | None = None) -> DataFrame:
    """Agglomerative modularity clustering in rounds of gain-checked group merges.

    Each round every cluster points to its best adjacent partner (largest
    positive gain, ties to the smallest id). A mutually best pair names its
    smaller cluster the root; every cluster pointing at a root joins it. As
    modularity is a sum over clusters, the exact gain of such a group is
    (internal edges between its members - (D_S^2 - sum D_i^2) / 4m) / m; a
    group with a non-positive gain only takes its single best member. The
    globally best pair is always mutual, so each round makes at least the
    greedy merge; modularity strictly rises, every cluster stays connected,
    and the loop ends when no adjacent pair has a positive gain.
    ``node_ids`` maps node -> id (BIGINT); labels are node ids.
    """
    m = float(edges.count())
    ids = node_ids.select("node", "id")
    e = cut_lineage(
        edges.join(ids.select(F.col("node").alias("a"), F.col("id").alias("ia")), "a")
        .join(ids.select(F.col("node").alias("b"), F.col("id").alias("ib")), "b")
        .select("ia", "ib")
    )
    deg = both_directions(e.select(F.col("ia").alias("a"), F.col("ib").alias("b"))).groupBy(
        F.col("u").alias("id")
    ).agg(F.count(F.lit(1)).alias("d"))
    member = cut_lineage(deg.select("id", F.col("id").alias("c"), "d"))
    merges = 0
    while True:
        cd = member.groupBy("c").agg(F.sum("d").alias("D"))
        ce = (
            e.join(member.select(F.col("id").alias("ia"), F.col("c").alias("ci")), "ia")
            .join(member.select(F.col("id").alias("ib"), F.col("c").alias("cj")), "ib")
            .filter(F.col("ci") != F.col("cj"))
            .select(F.least("ci", "cj").alias("ci"), F.greatest("ci", "cj").alias("cj"))
            .groupBy("ci", "cj")
            .agg(F.count(F.lit(1)).alias("eij"))
        )
        ce = cut_lineage(
            ce.join(cd.select(F.col("c").alias("ci"), F.col("D").alias("Di")), "ci")
            .join(cd.select(F.col("c").alias("cj"), F.col("D").alias("Dj")), "cj")
            .withColumn("g", (F.col("eij") - F.col("Di") * F.col("Dj") / (2.0 * m)) / m)
        )
        pos = ce.filter(F.col("g") > 0)
        both = pos.select(F.col("ci").alias("c"), F.col("cj").alias("o"), "g").unionByName(
            pos.select(F.col("cj").alias("c"), F.col("ci").alias("o"), "g")
        )
        choice = both.groupBy("c").agg(
            F.max_by(F.struct("o", "g"), F.struct(F.col("g"), -F.least("c", "o"), -F.greatest("c", "o"))).alias("b")
        ).select("c", F.col("b.o").alias("o"), F.col("b.g").alias("g"))
        roots = (
            choice.alias("x")
            .join(choice.alias("y"), (F.col("x.o") == F.col("y.c")) & (F.col("y.o") == F.col("x.c")))
            .filter(F.col("x.c") < F.col("x.o"))
            .select(F.col("x.c").alias("root"))
        )
        joiners = choice.join(roots.withColumnRenamed("root", "o"), "o", "left_semi").select(
            "c", F.col("o").alias("gid"), "g"
        )
        if joiners.limit(1).count() == 0:
            break
        grp = joiners.select("c", "gid").unionByName(roots.select(F.col("root").alias("c"), F.col("root").alias("gid")))
        internal = (
            ce.join(grp.select(F.col("c").alias("ci"), F.col("gid").alias("gi")), "ci")
            .join(grp.select(F.col("c").alias("cj"), F.col("gid").alias("gj")), "cj")
            .filter(F.col("gi") == F.col("gj"))
            .groupBy(F.col("gi").alias("gid"))
            .agg(F.sum("eij").alias("ein"))
        )
        dstat = grp.join(cd, "c").groupBy("gid").agg(
            F.sum("D").alias("sd"), F.sum(F.col("D") * F.col("D")).alias("sd2")
        )
        ggain = dstat.join(internal, "gid", "left").fillna(0, subset=["ein"]).select(
            "gid", ((F.col("ein") - (F.col("sd") * F.col("sd") - F.col("sd2")) / (4.0 * m)) / m).alias("gg")
        )
        ranked = joiners.join(ggain, "gid").withColumn(
            "_r", F.row_number().over(Window.partitionBy("gid").orderBy(F.col("g").desc(), F.col("c")))
        )
        moves = ranked.filter((F.col("gg") > 0) | (F.col("_r") == 1)).select("c", "gid", "g")
        if max_merges is not None:
            room = max_merges - merges
            if room <= 0:
                break
            moves = moves.orderBy(F.col("g").desc(), "gid", "c").limit(room)
        if max_merges is not None:
            merges += moves.count()
        member = cut_lineage(
            member.join(moves.drop("g"), "c", "left").select("id", F.coalesce("gid", "c").alias("c"), "d")
        )
    return member.join(ids, "id").select("node", F.col("c").cast("bigint").alias("cluster"))


def follower_top_k(triples: DataFrame, k: int = 100, predicate: str = FOLLOWS,
                   nationality: str = "<http://kb.example.org/ontology/nationality>") -> DataFrame:
    """The k nodes with most distinct followers, with their smallest nationality."""
    foll = directed_edges(triples, predicate).groupBy(F.col("dst").alias("person")).agg(
        F.count(F.lit(1)).alias("followers")
    )
    top = foll.orderBy(F.col("followers").desc(), F.col("person").asc()).limit(k)
    nat = (
        triples.filter(F.col("p") == nationality)
        .join(top.select(F.col("person").alias("s")), "s", "left_semi")
        .groupBy(F.col("s").alias("person"))
        .agg(F.min("o").alias("nationality"))
    )
    w = Window.orderBy(F.col("followers").desc(), F.col("person").asc())
    return top.join(nat, "person", "left").select(
        F.row_number().over(w).cast("int").alias("rank"), "person", F.col("followers").cast("bigint"), "nationality"
    )
