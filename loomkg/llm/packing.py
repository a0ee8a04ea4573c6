"""Pack documents into training sequences of a fixed length.

Documents are packed best-fit decreasing: each goes into the sequence with the
least room that still holds it. Two documents of one source or of one group of
copies never share a sequence. Open sequences are ordered by the room left and
carry bitmaps of the sources and groups inside; the search starts at the
tightest that is large enough and goes on to the next until one has no bit in
common with the document.

Texts are only measured where they are read. Their sizes are then spread over
the tasks that pack them, so that neighbours in the input, often of one source,
don't have to be packed with each other.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomkg.llm.batches import by_size
from loomkg.session import cut_lineage

#: Words that a sequence holds, a separator after each document included.
CAPACITY = 2048
#: Pieces that a task packs, about; more fill sequences hardly better.
PIECES = 16_384


def best_fit(pieces: list[tuple[int, int]], capacity: int) -> list[int]:
    """The bin of each piece ``(size, bits)``; pieces with a common bit never share a bin.

    Sizes must not be above ``capacity``. Larger pieces are placed first, equal ones in the given order.
    """
    bins: list[int] = [0] * len(pieces)
    rooms: list[int] = []  # what is left in open bins, in order
    open_bins: dict[int, dict[int, list[int]]] = {}  # room left -> bits inside -> bins: those alike are tried once
    n_bins = 0
    for k in sorted(range(len(pieces)), key=lambda k: -pieces[k][0]):
        size, bits = pieces[k]
        left, inside, chosen = capacity, 0, n_bins
        for at in range(bisect_left(rooms, size), len(rooms)):
            alike = open_bins[rooms[at]]
            found = next((other for other in alike if not other & bits), None)
            if found is not None:
                left, inside, chosen = rooms[at], found, alike[found].pop()
                if not alike[found]:
                    del alike[found]
                if not alike:
                    del open_bins[rooms.pop(at)]
                break
        n_bins += chosen == n_bins
        bins[k] = chosen
        left -= size
        if left:
            if left not in open_bins:
                insort(rooms, left)
            open_bins.setdefault(left, {}).setdefault(inside | bits, []).append(chosen)
    return bins


def pack_documents(
    docs: DataFrame, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """The place of every document in training sequences of ``capacity`` words.

    Returns ``sequence, doc_id, first_word, n_words``: the words ``first_word``
    to ``first_word + n_words - 1`` of that document belong to that sequence.
    Every word of every document has exactly one place. A document longer than
    a sequence fills whole sequences first; only its rest is packed with others.

    Copies are texts equal after lower-casing A-Z. A null source conflicts
    with no other. Null and empty texts have nothing to pack and give no row.
    Repeated rows are packed one by one, as copies of each other. Sequences
    are numbered by task, without gaps only within one.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).cast("string").alias("source"),
        F.col(text_col).cast("binary").alias("text"),
    )
    id_field = rows.schema["doc_id"]
    place = [T.StructField("first_word", T.LongType()), T.StructField("n_words", T.LongType())]
    measured = T.StructType([id_field, *place, rows.schema["source"], T.StructField("copies", T.LongType())])
    schema = T.StructType([T.StructField("sequence", T.LongType()), id_field, *place])
    most = capacity - 1  # the separator takes one place

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            lowered = [(text or b"").lower() for text in batch.column("text").to_pylist()]  # on bytes, A-Z only
            size = np.array([len(text.split()) for text in lowered], np.int64)
            copies = np.array([xxhash.xxh3_64_intdigest(text) for text in lowered], np.uint64).view(np.int64)
            n_pieces = -(-size // most)
            row = np.repeat(np.arange(len(size)), n_pieces)
            first = (np.arange(len(row)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)) * most
            columns = [batch.column("doc_id").take(pa.array(row)), first, np.minimum(size[row] - first, most), batch.column("source").take(pa.array(row)), copies[row]]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=measured.names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if not pieces:
            return
        copies, n_words = pieces["copies"].to_pylist(), pieces["n_words"].to_pylist()
        repeated = {c for c, n in Counter(copies).items() if n > 1}
        bit: dict = {None: 0}

        def bits(key: object) -> int:
            return bit.setdefault(key, 1 << len(bit))

        conflicts = [bits(source) | (bits(("copies", c)) if c in repeated else 0) for source, c in zip(pieces["source"].to_pylist(), copies)]
        packed = best_fit([(n + 1, b) for n, b in zip(n_words, conflicts)], capacity)
        sequences = pa.array(np.array(packed, np.int64) + (TaskContext.get().partitionId() << 40))
        yield from pieces.select(["doc_id", "first_word", "n_words"]).add_column(0, "sequence", sequences).to_batches()

    pieces = cut_lineage(rows.mapInArrow(measure, measured), "pieces")
    tasks = math.ceil(pieces.count() / PIECES) or 1
    return pieces.repartition(tasks, F.xxhash64("doc_id", "first_word", "copies")).mapInArrow(pack, schema)
