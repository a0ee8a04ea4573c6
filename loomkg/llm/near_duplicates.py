"""Join documents whose word 5-grams overlap by a Jaccard similarity of 0.8 or more.

Documents with the same set of 5-grams are one set with several copies. Sets
are joined along chosen paths: every set keeps a sketch of 64 tokens, sampled
so that two sets share each with a probability equal to their similarity. At a
node of the search tree a hash picks a few pairs of these positions, the same
ones for all sets, and a set goes on to one child for each pair of tokens.
Pairs part documents that merely have a passage in common sooner than single
tokens would. Children with few sets are compared directly, larger ones are
split again. Similar sets stay together in some leaf with a known probability,
and as many trees are searched as the target recall needs.

That gives candidate groups. In these, real 5-gram sets are compared, large
groups in pairs of blocks, so that links are exact and no task holds a group.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkg.llm.batches import by_size
from loomkg.operators.graph import connected_components
from loomkg.plans.marks import split_by_marks
from loomkg.session import cut_lineage

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
TOKENS = 64
#: Expected number of token pairs picked at a node that two sets of the least similarity share.
SHARED = 1.6
#: Sets that a leaf may hold.
LEAF = 100
#: A child with this share of its parent's sets holds sets so alike that splitting doesn't help.
DENSE = 0.5
#: Estimates from sketches are off by less than this.
MARGIN = 0.2
#: Sets, and 5-grams in them, that are compared in one step with each other or with as many others.
BLOCK_SETS, BLOCK_GRAMS = 2048, 1_000_000
REMEMBERED_WORDS = 500_000

_ODD = np.random.default_rng(5).integers(0, 2**63, TOKENS + WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: bytes | None, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct hashes of a text's word 5-grams, in lower case (A-Z only); a shorter text is one gram."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if len(values) < WORDS:
        values = np.append(values, np.zeros(WORDS - len(values), np.uint64))
    n = len(values) - WORDS + 1
    grams = np.zeros(n, np.uint64)
    for k in range(WORDS):
        grams += values[k : k + n] * _ODD[TOKENS + k]
    return np.unique(_mixed(grams))


def sketch(grams: np.ndarray) -> np.ndarray:
    """One sampled gram for each of 64 orders of all grams, as 32-bit numbers."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max)
    for start in range(0, len(grams), 2048):
        np.minimum(least, (grams[start : start + 2048, None] * _ODD[:TOKENS]).min(0), out=least)
    return _mixed(least).astype(np.uint32).view(np.int32)


def _sketches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in by_size(batches, "text"):
            sets = [shingles(t, hashes) for t in batch.column("text").to_pylist()]
            tokens = np.concatenate([sketch(s) for s in sets]) if sets else np.empty(0, np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.ListArray.from_arrays(np.arange(0, len(tokens) + 1, TOKENS, np.int32), pa.array(tokens)),
                ],
                names=["doc_id", "digest", "n_grams", "sketch"],
            )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(describe, f"doc_id {id_type}, digest binary, n_grams bigint, sketch array<int>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, TOKENS)


def _children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes below ``path`` that a set goes on to."""
    positions = np.arange(1, TOKENS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    limit = np.uint64(SHARED / SIMILARITY**2 / TOKENS * 2**64)
    for whole in batches:
        for start in range(0, whole.num_rows, 4096):
            batch = whole.slice(start, 4096)
            path = batch.column("path").to_numpy().view(np.uint64)[:, None]
            picks = _mixed(path ^ positions)
            row, position = np.nonzero(picks < limit)
            pick = picks[row, position]
            other = (position + 1 + (_mixed(pick) % np.uint64(TOKENS - 1)).astype(np.int64)) % TOKENS
            tokens = _matrix(batch.column("sketch")).view(np.uint32).astype(np.uint64)
            both = _mixed(tokens[row, position] * _ODD[0] + tokens[row, other] * _ODD[1])
            child = _mixed(pick + both).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), batch.column("size").take(pa.array(row)), pa.array(child)], names=["id", "size", "path"]
            )


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Rows of equal ``key``, which must come one after the other, as one batch each."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if waiting and keys[start] != last:
                yield pa.concat_batches(waiting)
                waiting = []
            waiting.append(batch.slice(start, end - start))
            last = keys[start]
    if waiting:
        yield pa.concat_batches(waiting)


def _forest(n: int, pairs: Iterator[tuple[int, int]]) -> tuple[list[int], list[tuple[int, int]]]:
    """Root of each of ``n`` nodes, and the pairs that were needed to join them."""
    root = list(range(n))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    used = []
    for a, b in pairs:
        x, y = find(a), find(b)
        if x != y:
            root[max(x, y)] = min(x, y)
            used.append((a, b))
    return [find(i) for i in range(n)], used


def _leaf_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that connect the sets of a leaf whose sketches are alike."""
    out_a, out_b = [], []
    for leaf in _groups(batches, "path"):
        ids, tokens = leaf.column("id").to_pylist(), _matrix(leaf.column("sketch"))
        alike = (tokens[:, None] == tokens[None]).mean(2) >= SIMILARITY - MARGIN
        for a, b in _forest(len(ids), zip(*(x.tolist() for x in np.nonzero(np.triu(alike, 1)))))[1]:
            out_a.append(ids[a])
            out_b.append(ids[b])
        if len(out_a) > 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(out_a, pa.int64()), pa.array(out_b, pa.int64())], names=["a", "b"])
            out_a, out_b = [], []
    yield pa.RecordBatch.from_arrays([pa.array(out_a, pa.int64()), pa.array(out_b, pa.int64())], names=["a", "b"])


def _in_order(rows: DataFrame, key: str, work: Callable, schema: str) -> DataFrame:
    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(work, schema)


def _needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the links ``a, b`` in each batch: every node with the smallest one that they connect it to."""
    for batch in batches:
        nodes, ends = np.unique(np.stack([c.to_numpy() for c in batch.columns]), return_inverse=True)
        root = np.array(_forest(len(nodes), zip(*ends.reshape(2, -1).tolist()))[0], np.int64)
        linked = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[root[linked]]), pa.array(nodes[linked])], names=["a", "b"])


def connecting_links(links: DataFrame) -> DataFrame:
    """Fewer links with the same connected groups.

    A large group has many nodes that are linked to most others. Batches of its
    links come to the same smallest node, so such a node keeps one link, not one for each batch.
    """
    return _in_order(links, "b", _needed, "a bigint, b bigint").distinct()


def candidate_links(sets: DataFrame, recall: float = RECALL) -> DataFrame:
    """Links ``a, b`` that put similar sets in one connected group, from ``id`` and ``sketch``."""
    survival = 0.5
    for _ in range(100):  # chance that a pair of the least similarity stays together down any number of levels
        survival = 1 - math.exp(-SHARED * survival)
    trees = math.ceil(math.log(1 - recall) / math.log(1 - survival))
    level = sets.select("id", "sketch", F.lit(None).cast("long").alias("size"), F.explode(F.expr(f"sequence(1L, {trees}L)")).alias("path"))
    links, leaves = [], []
    while True:
        children = cut_lineage(level.mapInArrow(_children, "id bigint, size bigint, path bigint"), "children").distinct()
        mark = F.xxhash64("id")
        sizes = children.groupBy("path").agg(
            F.count(F.lit(1)).alias("n"), F.max("size").alias("size"), F.min("id").alias("first"), F.bit_xor(mark).alias("members")
        )
        # Most leaves hold the same few sets as a leaf of another tree: one of each is enough.
        leaf = sizes.where("n > 1 and n <= %d" % LEAF).groupBy("n", "members").agg(F.min("path").alias("path"))
        large = sizes.where("n > %d" % LEAF).withColumn("dense", F.coalesce(F.col("n") >= DENSE * F.col("size"), F.lit(False)))
        chosen = cut_lineage(
            leaf.select("path", "n", F.lit(None).cast("long").alias("first"), F.lit(False).alias("dense")).unionByName(large.select("path", "n", "first", "dense")),
            "nodes",
        )
        members = cut_lineage(children.select("id", "path").join(chosen.hint("merge"), "path"), "members")
        leaves.append(members.where(F.col("n") <= LEAF).select("id", "path"))
        links.append(members.where("dense and id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")))
        split = members.where((F.col("n") > LEAF) & ~F.col("dense"))
        if split.isEmpty():
            break
        level = split.select("id", F.col("n").alias("size"), "path").join(sets.select("id", "sketch"), "id")
    for more in leaves[1:]:
        leaves[0] = leaves[0].union(more)
    links.append(_in_order(leaves[0].join(sets.select("id", "sketch"), "id"), "path", _leaf_links, "a bigint, b bigint"))
    for more in links[1:]:
        links[0] = links[0].union(more)
    return connecting_links(links[0])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact links within a pair of blocks: for each set the documents it is linked to, and pairs that connect them."""
    for group in _groups(batches, "pair"):
        ids, side = group.column("id").to_pylist(), group.column("side").to_numpy()
        copies = group.column("copies").to_numpy()
        grams = group.column("grams")
        size = np.diff(grams.offsets.to_numpy())
        first = np.cumsum(size) - size
        values, tokens = np.unique(grams.flatten().to_numpy(), return_inverse=True)
        seen = np.zeros(len(values), np.int32)
        linked, pairs = np.zeros(len(ids), np.int64), []
        both = group.column("two_blocks")[0].as_py()  # one of them may hold no set
        for i in range(len(ids)):
            own = tokens[first[i] : first[i] + size[i]]
            seen[own] = 1
            shared = np.add.reduceat(seen[tokens], first)
            seen[own] = 0
            # |A and B| / |A or B| >= 4/5, in whole numbers
            alike = 100 * shared >= round(100 * SIMILARITY) * (size[i] + size - shared)
            alike &= (side != side[i]) if both else np.arange(len(ids)) != i
            linked[i] = copies[alike].sum()
            pairs += [(i, j) for j in np.flatnonzero(alike).tolist() if i < j] if linked[i] else []
        used = _forest(len(ids), iter(pairs))[1]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([*ids, *(ids[a] for a, _ in used)], pa.int64()),
                pa.array([*[None] * len(ids), *(ids[b] for _, b in used)], pa.int64()),
                pa.array([*linked.tolist(), *[0] * len(used)], pa.int64()),
            ],
            names=["a", "b", "linked"],
        )


def near_duplicates(docs: DataFrame, recall: float = RECALL, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The near-duplicate class of every document: ``doc_id, class_id, n_links``.

    Documents are linked when the Jaccard similarity of their word 5-grams is
    0.8 or more; ``n_links`` counts a document's links, copies included. A
    class holds all that links connect and is named by its smallest id. Links
    between different texts are found with a probability of at least
    ``recall``, those of copies always.

    A null or empty text, or one of white space, has no 5-gram and no links.
    Texts of fewer than five words are linked only to the same words. Repeated
    rows are copies of each other, ids that are null never name a class that
    has another id. Other columns are ignored.
    """
    described = cut_lineage(_sketches(docs, id_col, text_col), "sketches")
    sets = described.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.first("n_grams").alias("n_grams"), F.first("sketch").alias("sketch")
    )
    sets = cut_lineage(sets.withColumn("id", F.monotonically_increasing_id()), "sets")
    candidates = connected_components(cut_lineage(candidate_links(sets, recall), "candidate-links"))
    members = cut_lineage(
        candidates.select(F.col("node").alias("id"), "component").join(sets.select("id", "doc_id", "copies", "n_grams"), "id"), "members"
    )
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("n_grams") / BLOCK_GRAMS))
    members = members.join(cut_lineage(members.groupBy("component").agg(blocks.alias("blocks")), "blocks").hint("merge"), "component")
    links = cut_lineage(_exact_links(docs, members, id_col, text_col), "links")
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("linked").alias("linked"))
    classes = connected_components(connecting_links(links.where("b is not null").select("a", "b"))).select(F.col("node").alias("id"), "component")
    named = sets.select("id", "digest", "doc_id", "copies").join(classes, "id", "left").join(counts, "id", "left")
    named = cut_lineage(named.withColumn("component", F.coalesce("component", "id")), "classes")
    names = named.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    by_set = cut_lineage(
        named.join(names, "component").select(F.col("digest").alias("of"), "class_id", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links")),
        "named-sets",
    )
    return described.select("doc_id", "digest").join(by_set.hint("merge"), F.col("digest") == F.col("of"), "left").select(
        "doc_id", F.when(F.col("of").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def _exact_links(docs: DataFrame, members: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Compare the 5-grams of all members of a component, each pair of sets once."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    compared, _ = split_by_marks(texts, F.xxhash64("doc_id"), members.select(F.xxhash64("doc_id")))
    texts = compared.join(members.select("doc_id", "id", "component", "blocks", "copies"), "doc_id")

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in by_size(batches, "text"):
            sets = [shingles(t, hashes).view(np.int64) for t in batch.column("text").to_pylist()]
            names = ["id", "component", "blocks", "copies"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(sets, pa.list_(pa.int64()))], names=[*names, "grams"])

    schema = "id bigint, component bigint, blocks bigint, copies bigint, grams array<bigint>"
    # An id that repeats with another text would give a second set: the first is kept.
    sets = texts.select("text", "id", "component", "blocks", "copies").mapInArrow(grams, schema)
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    pairs = sets.select("id", "copies", "grams", "component", own.alias("side"), other)
    pair = F.xxhash64("component", F.least("side", "other"), F.greatest("side", "other"))
    two_blocks = (F.col("side") != F.col("other")).alias("two_blocks")
    pairs = pairs.select("id", "copies", "grams", "side", two_blocks, pair.alias("pair"))
    return _in_order(pairs, "pair", _compare, "a bigint, b bigint, linked bigint")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents, with all their columns, without those that resemble the one naming their class."""
    named = near_duplicates(docs, id_col=id_col, text_col=text_col, **options)
    names_class = F.bool_or(F.col("doc_id").eqNullSafe(F.col("class_id")))
    dropped = cut_lineage(named.groupBy(F.col("doc_id").alias("dropped_id")).agg(names_class.alias("kept")).where("not kept").drop("kept"), "dropped")
    # Few documents are dropped: the texts of all others stay where they are.
    unclear, kept = split_by_marks(docs, F.xxhash64(id_col), dropped.select(F.xxhash64("dropped_id")))
    return unclear.join(dropped, unclear[id_col].eqNullSafe(dropped["dropped_id"]), "left_anti").union(kept)
