"""Score texts by a log-bilinear language model over word classes.

The most frequent words are classes of their own, the more of them the larger
the corpus; the others share classes by their endings. A log-bilinear model
learns how likely each class follows two others; within its class a word has
the share of its count. Both factors are normalised, so a text's score is a
true log probability.

The model's log scores are sums of a part for each of the two former classes.
So the likelihood of all sequences of three classes in the corpus, and its
slope, follow exactly from the counts of pairs of classes next to each other
and one apart, and every step of training learns from the whole corpus.

Words frequent enough to be few are looked up inside the tasks that read the
texts; all others are joined to the table of counts.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkg.llm.batches import by_size
from loomkg.llm.quality_classifier import held_out
from loomkg.session import cut_lineage

#: Class numbers: what stands before the first word of a text, its end, endings of words, and from ``FIRST_OWN`` on single words.
START, END, FIRST_ENDING, ENDINGS = 0, 1, 2, 64
FIRST_OWN = FIRST_ENDING + ENDINGS
#: Words with a class of their own in a small corpus.
LEAST_OWN = 256
#: A word is frequent from one in so many tokens on, so there are no more frequent words than that.
FREQUENT = 1_000_000
#: Words a task counts before it passes the counts on.
COUNTED = 500_000


def _ending_class(word: bytes) -> int:
    return FIRST_ENDING + zlib.crc32(word[-2:]) % ENDINGS


def own_classes(n_tokens: int) -> int:
    """How many words get a class of their own: the cube root of the tokens, so that a step of training takes time in proportion to the corpus."""
    return max(LEAST_OWN, math.ceil(n_tokens ** (1 / 3)))


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))


def _split(batch: pa.RecordBatch) -> list[list[bytes]]:
    """Words of each text; on bytes, lower() changes A-Z only and split() cuts at the six ASCII white spaces."""
    return [(t or b"").lower().split() for t in batch.column("text").to_pylist()]


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (binary) and its count ``n`` over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

        for batch in by_size(batches, "text"):
            for words in _split(batch):
                seen.update(words)
            if len(seen) > COUNTED:
                yield out()
                seen.clear()
        yield out()

    return texts.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class _Frequent(dict):
    """Word -> its number; for any other word, the class of its ending as a negative number."""

    def __missing__(self, word: bytes) -> int:
        return -_ending_class(word)


def _classes(texts: list[list[bytes]], numbers: _Frequent, class_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the words of all texts, each text followed by its end: word numbers (-1: the end), classes, and where each text starts."""
    lengths = np.array([len(words) + 1 for words in texts])
    starts = np.cumsum(lengths) - lengths
    number = np.full(lengths.sum(), -END, np.int32)
    for start, words in zip(starts, texts):
        number[start : start + len(words)] = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
    return number, np.where(number < 0, -number, class_of[np.maximum(number, 0)]), starts


def _before(classes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class two places before each, and the one just before it."""
    near = np.roll(classes, 1)
    near[starts] = START
    far = np.roll(near, 1)
    far[starts] = START
    return far, near


def count_pairs(texts: DataFrame, numbers: dict[bytes, int], class_of: np.ndarray, n_classes: int) -> np.ndarray:
    """How often each class (last axis) stands two places (first matrix) and one place (second) after each other class."""
    shared = texts.sparkSession.sparkContext.broadcast((numbers, class_of))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, class_of = shared.value
        numbers = _Frequent(numbers)
        total = np.zeros((2, n_classes * n_classes), np.int64)
        for batch in by_size(batches, "text"):
            if batch.num_rows:
                _, classes, starts = _classes(_split(batch), numbers, class_of)
                for counts, before in zip(total, _before(classes, starts)):
                    np.add.at(counts, before.astype(np.int64) * n_classes + classes, 1)
        codes = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(total.ravel()[codes])], names=["code", "n"])

    found = texts.select("text").mapInArrow(count, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros((2, n_classes, n_classes))
    pairs.ravel()[found["code"].to_numpy()] = found["n"].to_numpy()
    return pairs


def train_log_bilinear(pairs: np.ndarray, width: int = 32, steps: int = 200, rate: float = 0.05, seed: int = 7) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log10 probability of class ``t`` after ``f`` and ``n``, as ``far[f, t] + near[n, t] - norm[f, n]``.

    A context vector is the sum of the two former classes' vectors, each
    through its position's matrix; its product with a class's vector, plus the
    class's bias, is the log score. Every step follows the slope of the
    likelihood of all sequences counted in ``pairs``, see ``count_pairs``.
    """
    rng = np.random.default_rng(seed)
    n_classes = pairs.shape[1]
    total = max(pairs[1].sum(), 1.0)
    frequency = pairs[1].sum(0) + 0.5
    frequency[START] = 0
    # After each class but the end comes another one, with this class just before it.
    contexts = pairs[1].copy()
    contexts[:, END] = 0
    contexts[START, START] = pairs[1][START].sum()
    far_n, near_n, contexts = ((x / total).astype(np.float32) for x in (*pairs, contexts))
    with np.errstate(divide="ignore"):
        bias = np.log(frequency / frequency.sum())  # nothing is followed by a start
    weights = {
        "context": rng.normal(0, 0.1, (n_classes, width)),
        "far": np.eye(width),
        "near": np.eye(width),
        "target": rng.normal(0, 0.1, (n_classes, width)),
        "bias": bias,
    }
    weights = {k: v.astype(np.float32) for k, v in weights.items()}
    means, squares = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))

    def parts() -> tuple[np.ndarray, ...]:
        """Log scores by the far and the near class, and the same as shares of each row's largest."""
        w = weights
        far, near = w["context"] @ w["far"] @ w["target"].T, w["context"] @ w["near"] @ w["target"].T + w["bias"]
        return far, near, np.exp(far - far.max(1, keepdims=True)), np.exp(near - near.max(1, keepdims=True))

    for step in range(1, steps + 1 if pairs.any() else 1):
        w = weights
        _, _, far, near = parts()
        share = contexts / np.maximum(far @ near.T, 1e-30)
        far_error, near_error = far * (share @ near) - far_n, near * (share.T @ far) - near_n
        to_far, to_near = far_error @ w["target"], near_error @ w["target"]
        slopes = {
            "context": to_far @ w["far"].T + to_near @ w["near"].T,
            "far": w["context"].T @ to_far,
            "near": w["context"].T @ to_near,
            "target": far_error.T @ (w["context"] @ w["far"]) + near_error.T @ (w["context"] @ w["near"]),
            "bias": near_error.sum(0),
        }
        for k, slope in slopes.items():
            means[k] += 0.1 * (slope - means[k])
            squares[k] += 0.01 * (slope**2 - squares[k])
            w[k] -= rate * (1 - step / (steps + 1)) * means[k] / (1 - 0.9**step) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-8)
    far, near, far_share, near_share = parts()
    norm = np.log(np.maximum(far_share @ near_share.T, 1e-30)) + far.max(1)[:, None] + near.max(1)
    return tuple((x / np.log(10)).astype(np.float32) for x in (far, near, norm))


def score_texts(docs: DataFrame, folds: int = 5, fold: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under the model and under word frequencies alone.

    Learns from the documents outside the held-out fold. Returns ``doc_id,
    held_out, n_tokens, n_known, train_tokens, base_score, score``. Tokens are
    the words in lower case (A-Z only) and one end for each text; ``n_known``
    of them occur in the texts learned from.

    A null text counts as empty and has only its end. A document without id is
    learned from. Repeated rows are counted and scored one by one. With nothing
    to learn from, every token is unknown. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = _texts(docs, id_col, text_col)
    learned = texts.where(~held_out(F.col("doc_id"), folds, fold))
    counts = cut_lineage(count_words(learned), "word-counts")
    n_ends = learned.count()
    sums = counts.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).first()
    total, distinct = (sums["n"] or 0) + n_ends, sums["v"] + bool(n_ends)

    is_frequent = F.col("n") * FREQUENT >= total
    frequent = counts.where(is_frequent).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    numbers = {w: i for i, w in enumerate(frequent["word"].to_pylist())}
    own = min(len(numbers), own_classes(total))
    n_classes = FIRST_OWN + own
    class_of = np.array([FIRST_OWN + i if i < own else _ending_class(w) for w, i in numbers.items()] or [END], np.int32)
    log_count = np.log10(np.append(frequent["n"].to_numpy(), n_ends) + 0.5)  # the last one: the end
    far, near, norm = train_log_bilinear(count_pairs(learned, numbers, class_of, n_classes))

    # What a class's words share: their counts, half a count each, and half a count for an unknown word.
    ending = (F.crc32(F.substring("word", -2, 2)) % ENDINGS + FIRST_ENDING).cast("int")
    by_ending = counts.groupBy(ending.alias("class")).agg(F.sum(F.col("n") + 0.5).alias("n")).collect()  # 64 rows at most
    share = np.full(n_classes, 0.5)
    for row in by_ending:
        share[row["class"]] += row["n"]
    for word, i in list(numbers.items())[:own]:
        share[FIRST_OWN + i] = 10 ** log_count[i]
        share[_ending_class(word)] -= share[FIRST_OWN + i]
    share[END] = n_ends + 0.5
    near -= np.log10(share).astype(np.float32)

    shared = spark.sparkContext.broadcast((numbers, class_of, log_count, far, near, norm))
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, class_of, log_count, far, near, norm = shared.value
        numbers = _Frequent(numbers)
        row = TaskContext.get().partitionId() << 40
        for batch in by_size(batches, "text"):
            if not batch.num_rows:
                continue
            words = _split(batch)
            number, classes, starts = _classes(words, numbers, class_of)
            f, n = _before(classes, starts)
            steps = far[f, classes].astype(np.float64) + near[n, classes] - norm[f, n]
            ends = np.append(starts[1:], len(number)) - 1
            known = number >= 0
            log_c = np.where(known, log_count[np.maximum(number, 0)], 0.0)
            log_c[ends] = log_count[-1]
            rare = [[w for w, k in zip(ws, known[s : s + len(ws)].tolist()) if not k] for ws, s in zip(words, starts)]
            columns = {
                "doc_id": batch.column("doc_id"),
                "row": pa.array(np.arange(row, row + batch.num_rows)),
                "n_tokens": pa.array(ends - starts + 1),
                "frequent": pa.array(np.add.reduceat(known.astype(np.int64), starts)),
                "log_counts": pa.array(np.add.reduceat(log_c, starts)),
                "steps": pa.array(np.add.reduceat(steps, starts)),
                "rare": pa.array(rare, pa.list_(pa.binary())),
            }
            row += batch.num_rows
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    schema = f"doc_id {id_type}, row bigint, n_tokens bigint, frequent bigint, log_counts double, steps double, rare array<binary>"
    scored = cut_lineage(texts.mapInArrow(score, schema), "scored-texts")
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts.where(~is_frequent), "word", "left")
        .groupBy("row")
        .agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_log_counts"))
    )
    log_counts: Column = F.col("log_counts") + F.coalesce("rare_log_counts", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        held_out(F.col("doc_id"), folds, fold).alias("held_out"),
        "n_tokens",
        (F.col("frequent") + F.coalesce("rare_known", F.lit(0)) + int(n_ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1)))).alias("base_score"),
        (log_counts + F.col("steps")).alias("score"),
    )
