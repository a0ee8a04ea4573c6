"""Link documents whose word 3-grams overlap by a Jaccard similarity of 0.85 or more.

Each set of 3-grams is hashed once. The least hash in each of 252 ranges makes
up its sketch; an empty range borrows from another, chosen by a hash of its own
number, so that short texts have full sketches too. Six neighbouring ranges form
a band, and sets that agree in a band share a bucket.

In a bucket, one set is the hub, and only its edges to the others are candidates:
as many as there are sets, not as pairs. Each edge is confirmed on the full sets.
The hub is done then, and a bucket whose other sets are all connected needs
nothing more. The others take a new hub. What is left after a few hubs is
compared within tasks, in blocks, so that no link is lost to the choice of hubs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkg.llm.batches import by_size
from loomkg.llm.near_duplicates import _forest, _groups, _in_order, _mixed, _WordHashes
from loomkg.operators.graph import connected_components
from loomkg.session import cut_lineage

WORDS = 3
#: Least similarity of linked sets, in percent.
PERCENT = 85
BANDS, ROWS = 42, 6
BINS = BANDS * ROWS
#: Hubs that each bucket gets before the rest is compared.
HUBS = 2
#: Sets, and 3-grams in them, that a block may have.
BLOCK_SETS, BLOCK_GRAMS = 2048, 1_000_000

_draw = np.random.default_rng(11)
_ODD = _draw.integers(0, 2**63, WORDS + ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_EDGES = np.array([i * 2**64 // BINS for i in range(BINS)], np.uint64)
#: For each range, those that it borrows from if it is empty, in this order.
_LENDERS = _draw.integers(0, BINS, (BINS, 4096)).astype(np.int16)


def shingles(text: bytes | None, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct hashes of a text's word 3-grams, in lower case (A-Z only); a shorter text is one gram."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if len(values) < WORDS:
        values = np.append(values, np.zeros(WORDS - len(values), np.uint64))
    n = len(values) - WORDS + 1
    return np.unique(_mixed(sum(values[k : k + n] * _ODD[k] for k in range(WORDS))))


def sketch(grams: np.ndarray) -> np.ndarray:
    """The least of the sorted ``grams`` in each range."""
    first = np.searchsorted(grams, _EDGES)
    filled = first < np.append(first[1:], len(grams))
    source, empty = np.arange(BINS), np.flatnonzero(~filled)
    for lenders in (_LENDERS[:, :16], _LENDERS[:, 16:]):
        able = filled[lenders[empty]]
        lender = able.argmax(1)
        found = able[np.arange(len(empty)), lender]
        source[empty[found]] = lenders[empty[found], lender[found]]
        empty = empty[~found]
    source[empty] = np.flatnonzero(filled)[0]
    return grams[first[source]]


def bands(least: np.ndarray) -> np.ndarray:
    """A number for each band of a sketch; equal ones mean equal bands."""
    return _mixed((least.reshape(BANDS, ROWS) * _ODD[WORDS:]).sum(1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _described(rows: DataFrame) -> DataFrame:
    """Size, digest and bands of each text's set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in by_size(batches, "text"):
            sets = [shingles(t, hashes) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("content"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([bands(sketch(s)) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                names=["doc_id", "content", "n", "digest", "bands"],
            )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(describe, f"doc_id {id_type}, content bigint, n bigint, digest binary, bands array<bigint>")


def _full_sets(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The 3-grams of the sets ``id``, from one of the texts that have them."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in by_size(batches, "text"):
            sets = [shingles(t, hashes).view(np.int64) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.list_(pa.int64()))], names=["id", "grams"])

    same = rows["doc_id"].eqNullSafe(wanted["of"]) & (rows["content"] == wanted["of_content"])
    return rows.join(wanted, same).select("id", "text").mapInArrow(grams, "id bigint, grams array<bigint>").dropDuplicates(["id"])


def _buckets(sets: DataFrame) -> DataFrame:
    """``bucket, id, n`` for the sets that share a band with others; of buckets with the same sets one is enough."""
    cells = sets.select("id", "n", F.explode("bands").alias("bucket"))
    sizes = cells.groupBy("bucket").agg(F.count(F.lit(1)).alias("sets"), F.bit_xor(F.xxhash64("id")).alias("members"))
    chosen = sizes.where("sets > 1").groupBy("sets", "members").agg(F.min("bucket").alias("bucket"))
    return cells.join(chosen.select("bucket"), "bucket")


def _confirmed(edges: DataFrame, grams: DataFrame) -> DataFrame:
    """The edges ``a, b`` whose full sets are similar enough."""
    first = grams.select(F.col("id").alias("a"), F.col("grams").alias("of_a"))
    second = grams.select(F.col("id").alias("b"), F.col("grams").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    alike = 100 * shared >= PERCENT * (F.size("of_a") + F.size("of_b") - shared)
    return edges.join(first, "a").join(second, "b").where(alike).select("a", "b")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the sets of a block that aren't connected yet, as few as connect them."""
    for group in _groups(batches, "block"):
        ids, component = group.column("id").to_pylist(), group.column("component").to_numpy()
        grams = group.column("grams")
        size = np.diff(grams.offsets.to_numpy())
        first = np.cumsum(size) - size
        values, tokens = np.unique(grams.flatten().to_numpy(), return_inverse=True)
        seen = np.zeros(len(values), np.int32)
        names, counts = np.unique(component, return_counts=True)
        pairs = []
        for i in np.flatnonzero(component != names[counts.argmax()]).tolist():
            own = tokens[first[i] : first[i] + size[i]]
            seen[own] = 1
            shared = np.add.reduceat(seen[tokens], first)
            seen[own] = 0
            alike = (100 * shared >= PERCENT * (size[i] + size - shared)) & (component != component[i])
            pairs += [(i, j) for j in np.flatnonzero(alike).tolist()]
        used = _forest(len(ids), iter(pairs))[1]
        yield pa.RecordBatch.from_arrays([pa.array([ids[p[k]] for p in used], pa.int64()) for k in (0, 1)], names=["a", "b"])


def _links(buckets: DataFrame, grams: DataFrame) -> DataFrame:
    """Confirmed links ``a, b`` that connect all similar sets which share a bucket."""
    links = None
    for turn in range(HUBS):
        place = F.struct(F.xxhash64("id", F.lit(turn)).alias("place"), "id", "n")
        hubs = buckets.groupBy("bucket").agg(F.min(place).alias("hub"))
        rest = buckets.join(hubs, "bucket").where("id <> hub.id")
        near = 100 * F.least("n", "hub.n") >= PERCENT * F.greatest("n", "hub.n")
        edges = rest.where(near).select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct()
        found = _confirmed(edges, grams)
        links = cut_lineage(found if links is None else links.unionByName(found), "links")
        components = connected_components(links).select(F.col("node").alias("id"), "component")
        rest = rest.select("bucket", "id", "n").join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
        rest = cut_lineage(rest, "open-buckets")
        blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("n") / BLOCK_GRAMS)).alias("blocks")
        parted = rest.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), blocks).where("low <> high")
        rest = rest.join(parted.select("bucket", "blocks"), "bucket")
        buckets = rest.select("bucket", "id", "n")
    own = F.pmod(F.xxhash64("id"), "blocks")
    dealt = rest.select("id", "component", "bucket", own.alias("own"), F.explode(F.expr("sequence(0L, blocks - 1)")).alias("other"))
    block = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    blocks = dealt.select("id", "component", block.alias("block")).join(grams, "id")
    return links.unionByName(_in_order(blocks, "block", _compare, "a bigint, b bigint"))


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The component of every document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id that links lead to, ``kept`` whether it is
    the document's own. ``n_shingles`` counts its distinct word 3-grams. Links are
    confirmed on full sets. Similar sets share a bucket with a probability of over
    0.999, copies always.

    A null or empty text, or one of white space, has no 3-gram and no link. A text
    of one or two words is linked only to the same words. Repeated rows are
    linked to each other, and a null id never names a component that has another
    id. Other columns are ignored.
    """
    text = F.col(text_col).cast("binary")
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.coalesce(F.xxhash64(text), F.lit(0)).alias("content"))
    described = cut_lineage(_described(rows), "described")
    source = F.min(F.struct("doc_id", "content")).alias("source")
    sets = described.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id"), source, F.first("n").alias("n"), F.first("bands").alias("bands"))
    sets = cut_lineage(sets.withColumn("id", F.monotonically_increasing_id()), "sets")
    buckets = cut_lineage(_buckets(sets), "buckets")
    wanted = sets.join(buckets.select("id").distinct(), "id", "left_semi")
    grams = cut_lineage(_full_sets(rows, wanted.select("id", F.col("source.doc_id").alias("of"), F.col("source.content").alias("of_content"))), "full-sets")
    components = connected_components(cut_lineage(_links(buckets, grams), "links")).select(F.col("node").alias("id"), "component")
    named = cut_lineage(sets.select("id", "digest", "doc_id").join(components, "id"), "named")
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = named.join(names, "component").select("digest", F.col("component_id").alias("linked_to"))
    alone = sets.select("digest", F.col("doc_id").alias("linked_to")).join(linked.select("digest"), "digest", "left_anti")
    by_set = cut_lineage(linked.unionByName(alone), "components")
    component = F.when(F.col("n") > 0, F.col("linked_to")).otherwise(F.col("doc_id"))
    return (
        described.select("doc_id", "n", "digest")
        .join(by_set.hint("merge"), "digest", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
