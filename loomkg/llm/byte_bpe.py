"""Byte-level BPE: texts to token ids and back.

Encoding replays the merges over all distinct words of a batch at once. Words
of common length are rows of a matrix, and each step merges the lowest-ranked
pair of every row. For longer words an inverted index leads from each rank to the
places where a pair of that rank stands; the lowest rank is applied at all its
places. Both look up again only the pairs next to a merged one. Pieces of text met
before are taken from a cache.
"""

from __future__ import annotations

import base64
import heapq
import sys
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomkg.llm.batches import by_size

#: How texts are cut into words before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A blank beside other white space: how such a run is cut depends on all of it.
CROWDED_BLANK = r" \s|\s |\x00"
#: Pieces of text a task remembers; when there are more, only those of the current batch stay.
CACHED_PIECES = 500_000
#: Longest words, in bytes, that share a matrix; words beyond the last are merged by index.
WIDTHS = (6, 10, 16, 32)
#: Rank of a pair that is no token.
NEVER = np.iinfo(np.int32).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Token -> rank from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_words(words: Iterable[bytes], ranks: dict[bytes, int]) -> dict[bytes, list[int]]:
    """Token ids of each word.

    The order is that of merging each word alone: always its lowest-ranked
    pair, the leftmost of equals. Where a merge makes a pair of the same or a
    lower rank, that pair takes its turn before the places still waiting.
    """
    done = {w: [ranks[w]] for w in words if w in ranks}
    todo = [w for w in words if w and w not in done]
    token: list[bytes | None] = []
    left: list[int] = []
    right: list[int] = []
    starts = []
    places: dict[int, list[int]] = defaultdict(list)
    for w in todo:
        first = len(token)
        starts.append(first)
        token += [w[i : i + 1] for i in range(len(w))]
        left += [-1, *range(first, len(token) - 1)]
        right += [*range(first + 1, len(token)), -1]
        for i in range(len(w) - 1):
            rank = ranks.get(w[i : i + 2])
            if rank is not None:
                places[rank].append(first + i)
    waiting = list(places)
    heapq.heapify(waiting)
    while waiting:
        rank = heapq.heappop(waiting)
        spots = sorted(places.pop(rank, ()))
        for k, i in enumerate(spots):
            j = right[i]
            if token[i] is None or j < 0 or ranks.get(token[i] + token[j]) != rank:
                continue  # an earlier merge took one of the two
            merged = token[i] = token[i] + token[j]
            token[j] = None
            after, before = right[j], left[i]
            right[i] = after
            lowest = rank + 1
            if after >= 0:
                left[after] = i
            for at, pair in ((i, after >= 0 and merged + token[after]), (before, before >= 0 and token[before] + merged)):
                new = ranks.get(pair) if pair else None
                if new is not None:
                    if new not in places:
                        heapq.heappush(waiting, new)
                    places[new].append(at)
                    lowest = min(lowest, new)
            if lowest <= rank and k + 1 < len(spots):
                if rank not in places:
                    heapq.heappush(waiting, rank)
                places[rank] += spots[k + 1 :]
                break
    for w, i in zip(todo, starts):
        ids = done[w] = []
        while i >= 0:
            ids.append(ranks[token[i]])
            i = right[i]
    return done


class Pairs:
    """Rank of the token that two tokens make, looked up for many pairs at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.none = max(ranks.values()) + 1
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        halves = [
            (left * (self.none + 1) + right, rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if (left := ranks.get(token[:i])) is not None and (right := ranks.get(token[i:])) is not None
        ]
        keys, values = np.array(sorted(halves), np.int64).reshape(-1, 2).T
        self.keys, self.values = np.append(keys, np.iinfo(np.int64).max), np.append(values, NEVER).astype(np.int32)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * (self.none + 1) + right
        at = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[at] == wanted, self.values[at], np.int32(NEVER))


def merge_short_words(words: list[bytes], width: int, pairs: Pairs) -> list[bytes]:
    """Token ids of words of up to ``width`` bytes, each as the bytes of 32-bit numbers.

    Every step merges one pair in each word that has any: the lowest-ranked, the leftmost of equals.
    """
    n, row = len(words), width + 2  # a place without a token at either end
    size = np.fromiter(map(len, words), np.int64, n)
    letters = np.frombuffer(b"".join([w.ljust(width, b"\0") for w in words]), np.uint8).reshape(n, width)
    token = np.full((n, row), pairs.none, np.int64)
    token[:, 1:-1] = np.where(np.arange(width) < size[:, None], pairs.single[letters], pairs.none)
    rank = np.full((n, row), NEVER, np.int32)
    rank[:, :-1] = pairs(token[:, :-1], token[:, 1:])
    place = np.arange(n * row)
    left, right = place - 1, place + 1
    first, flat, ranked = place[::row], token.reshape(-1), rank.reshape(-1)
    gone = np.zeros(n * row, bool)
    while len(first):
        at = first + rank.argmin(1) if len(first) == n else first + rank[first // row].argmin(1)
        lowest = ranked[at]
        some = lowest < NEVER
        first, at, lowest = first[some], at[some], lowest[some].astype(np.int64)
        taken, before = right[at], left[at]
        after = right[taken]
        flat[at], gone[taken], ranked[taken] = lowest, True, NEVER
        right[at], left[after] = after, at
        ranked[at], ranked[before] = pairs(lowest, flat[after]), pairs(flat[before], lowest)
    kept = ~gone.reshape(n, row) & (token != pairs.none)
    ids = token[kept].astype(np.int32).tobytes()
    ends = (4 * np.cumsum(kept.sum(1))).tolist()
    return [ids[start:end] for start, end in zip([0, *ends], ends)]


def word_ids(words: Iterable[bytes], ranks: dict[bytes, int], pairs: Pairs) -> dict[bytes, bytes]:
    """Token ids of each word as the bytes of 32-bit numbers."""
    by_width = defaultdict(list)
    for w in words:
        by_width[0 if w in ranks else bisect_left(WIDTHS, len(w)) + 1].append(w)
    whole, longer = by_width.pop(0, []), by_width.pop(len(WIDTHS) + 1, [])
    ids = {w: np.array(own, np.int32).tobytes() for w, own in merge_words(longer, ranks).items()}
    ids.update((w, ranks[w].to_bytes(4, sys.byteorder)) for w in whole)
    for k, some in by_width.items():
        ids.update(zip(some, merge_short_words(some, WIDTHS[k - 1], pairs)))
    return ids


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every document: ``doc_id, ids`` (array of int).

    A null or empty text has no tokens. Special tokens are ordinary text.
    ``ranks`` is a vocabulary, whose size doesn't depend on the documents; it
    must hold all 256 single bytes. Every input row gives one row; other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, Pairs(ranks)))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType(), False))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        split, crowded = regex.compile(SPLIT_PATTERN).findall, regex.compile(CROWDED_BLANK).search
        (ranks, pairs), cache = shared.value, {}

        def pieces(text: str) -> list[str]:
            """Parts that are cut into words on their own: a single blank always begins a word."""
            return split(text) if crowded(text) else text.replace(" ", "\0 ").split("\0")

        for batch in by_size(batches, "text"):
            texts = [pieces(t or "") for t in batch.column("text").to_pylist()]
            used = set().union(*texts)
            new = used.difference(cache)
            if len(cache) + len(new) > CACHED_PIECES:
                cache = {piece: cache[piece] for piece in used.difference(new)}
            words = {piece: [w.encode() for w in split(piece)] for piece in new}
            merged = word_ids(set().union(*words.values()), ranks, pairs)
            cache.update((piece, b"".join([merged[w] for w in own])) for piece, own in words.items())
            ids = [b"".join(map(cache.__getitem__, parts)) for parts in texts]
            offsets = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, values)], names=["doc_id", "ids"]
            )

    return rows.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded`` (binary), the bytes that the tokens in ``ids`` stand for.

    Null ``ids`` give null, none give no bytes; an id outside the vocabulary is an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = [b""] * (max(shared.value.values()) + 1)
        for token, rank in shared.value.items():
            tokens[rank] = token
        vocabulary = pa.array(tokens, pa.binary())
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                ids = batch.column("ids")
                lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
                parts = pa.ListArray.from_arrays(np.cumsum([0, *lengths]).astype(np.int32), vocabulary.take(ids.flatten()))
                decoded = pc.if_else(ids.is_valid(), pc.binary_join(parts, b""), None)
                yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, schema)
