"""Repair the order of speakers in conversations at the least cost.

A sound conversation may begin with a system turn, then user and assistant take
turns, the assistant last. A turn can be kept, given to another speaker or
deleted, and empty turns can be inserted. Blank and repeated turns must go.

What an edit costs depends on the role and the fault of a turn alone. So every
conversation becomes a string of such symbols, and the pairs of symbols that
occur most often over all conversations become rules of a grammar (Re-Pair).
For each rule, a matrix holds the cheapest edits from each state of the speakers'
order to each other one. It is the min-plus product of its two halves and worked
out once, whatever the number of conversations that use it.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkg.llm.batches import by_size
from loomkg.session import cut_lineage

#: What edits cost. A cut-off turn that stays costs ``CUT_OFF`` on top.
RENAME, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: Most rules of the grammar, and the least number of places that a rule must shorten.
RULES, USES = 128, 16
#: Symbols of a conversation that are written as one string; longer ones have several.
PIECE = 4096

WHITE_SPACE = " \t\n\x0b\f\r"
SOUND, CUT, BLANK, REPEATED = range(4)
INITIALS = "sua"
_FIRST_SYMBOL, _FIRST_RULE = 65, 0xE000
# States: nothing said yet, then the last speaker.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}


class Rope:
    """Two texts in a row that are joined only when someone reads them."""

    __slots__ = ("left", "right", "text")

    def __init__(self, left: Rope | str, right: Rope | str):
        self.left, self.right, self.text = left, right, None

    def __str__(self) -> str:
        if self.text is None:
            parts, todo = [], [self.right, self.left]
            while todo:
                part = todo.pop()
                if isinstance(part, Rope) and part.text is None:
                    todo += (part.right, part.left)
                else:
                    parts.append(str(part))
            self.text = "".join(parts)
        return self.text

    def __lt__(self, other: Rope | str) -> bool:
        return str(self) < str(other)

    def __gt__(self, other: Rope | str) -> bool:
        return str(self) > str(other)


#: For each pair of states the cost and the edits of the cheapest way between them.
Matrix = dict[tuple[int, int], tuple[int, Rope | str]]


def _product(first: Matrix, second: Matrix) -> Matrix:
    """Of equally cheap edits, the alphabetically first stay.

    They can be chosen before the rest is known: edits of the same turns that
    cost the same never continue one another.
    """
    found: Matrix = {}
    for (a, b), (cost, edits) in first.items():
        for (c, d), (more, then) in second.items():
            if b == c:
                way = (cost + more, Rope(edits, then))
                if (a, d) not in found or way < found[a, d]:
                    found[a, d] = way
    return found


def _inserts() -> Matrix:
    one = {(a, a): (0, "") for a in range(4)} | {(a, b): (INSERT, "I") for a, b in _NEXT.items()}
    return _product(one, one)


INSERTS = _inserts()


def _kept(state: int, initial: str) -> int | None:
    """The state after a turn that stays as it is, if it may stand there."""
    to = INITIALS.find(initial) + 1 if initial else 0
    return to if to == _NEXT[state] or (state, to) == (_START, _SYSTEM) else None


def _turn(symbol: str) -> Matrix:
    """The edits of one turn, and of those inserted before it."""
    fault, role = divmod(ord(symbol) - _FIRST_SYMBOL, 4)
    ways: Matrix = {(a, a): (DELETE, "D") for a in range(4)}
    if fault in (SOUND, CUT):
        extra = CUT_OFF if fault == CUT else 0
        for a, b in _NEXT.items():
            ways[a, b] = (RENAME + extra, "R")
            to = _kept(a, INITIALS[role : role + 1])
            if to is not None:
                ways[a, to] = (extra, "K")
    return _product(INSERTS, ways)


class Grammar:
    """Pairs of symbols that stand for one symbol each, and the matrices of all symbols."""

    def __init__(self, rules: list[str]):
        self.rules = rules
        self.matrices: dict[str, Matrix] = {}

    def shorten(self, symbols: str) -> str:
        for i, pair in enumerate(self.rules):
            symbols = symbols.replace(pair, chr(_FIRST_RULE + i))
        return symbols

    def matrix(self, symbol: str) -> Matrix:
        """The rules before this one come first, so halves are at hand."""
        if symbol not in self.matrices:
            rule = ord(symbol) - _FIRST_RULE
            self.matrices[symbol] = _turn(symbol) if rule < 0 else _product(*map(self.matrix, self.rules[rule]))
        return self.matrices[symbol]


def learn_grammar(sequences: DataFrame) -> Grammar:
    """Make rules of the most frequent pairs of neighbours in ``symbols``, each counted ``n`` times.

    Every round adds the frequent pairs that have no symbol in common. The number
    of rules is limited; what they don't cover stays spelled out.
    """
    grammar = Grammar([])
    while len(grammar.rules) < RULES:

        def pairs(batches: Iterator[pa.RecordBatch], grammar: Grammar = grammar) -> Iterator[pa.RecordBatch]:
            counts: Counter[str] = Counter()
            for batch in batches:
                for symbols, n in zip(batch.column("symbols").to_pylist(), batch.column("n").to_pylist()):
                    short = grammar.shorten(symbols)
                    for pair in map("".join, zip(short, short[1:])):
                        counts[pair] += n
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["pair", "n"])

        totals = sequences.select("symbols", "n").mapInArrow(pairs, "pair string, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
        taken: set[str] = set()
        rules = []
        for pair, _ in totals.where(F.col("n") >= USES).orderBy(F.desc("n"), "pair").limit(RULES).collect():
            if taken.isdisjoint(pair):
                taken.update(pair)
                rules.append(pair)
        if not rules:
            break
        grammar = Grammar((grammar.rules + rules)[:RULES])
    return grammar


def _in_order(turns: DataFrame) -> tuple[DataFrame, list[str]]:
    """The turns with what they are sorted by: turn, then role and digest of the text."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.withColumn("digest", F.md5(F.col("text").cast("binary"))), ["turn", "role", "digest"]


def _symbol(fault: Column) -> Column:
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return F.char(F.lit(_FIRST_SYMBOL) + 4 * fault + role)


def turn_symbols(turns: DataFrame) -> DataFrame:
    """Role and fault of each turn as ``symbols``, several where equal turns stand side by side."""
    rows, order = _in_order(turns)
    said = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = F.when(said == "", BLANK).when(F.substring(said, -1, 1).isin(*".!?"), SOUND).otherwise(CUT)
    rows = rows.groupBy("conv_id", *order, fault.alias("fault")).agg(F.count(F.lit(1)).alias("n"))
    place = F.struct(F.col("turn").isNotNull().alias("known"), F.col("turn").alias("turn"))
    repeats = rows.groupBy(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), F.col("digest").alias("_digest")).agg(
        F.min(place).alias("first"), F.count(F.lit(1)).alias("places")
    )
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest"))
    rows = rows.join(repeats.where("places > 1"), same, "left")
    again = F.when(F.col("fault") == BLANK, BLANK).otherwise(REPEATED)
    first = F.when(place > F.col("first"), again).otherwise(F.col("fault"))
    symbols = F.concat(_symbol(first), F.repeat(_symbol(again), F.col("n").cast("int") - 1))
    return rows.select("conv_id", *order, symbols.alias("symbols"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the symbols of successive turns; note how many different turn numbers there are, the first and the last."""
    names = ["conv_id", "symbols", "first", "last", "numbers"]
    waiting: list = []
    for batch in batches:
        done = []
        for conv, turn, symbols in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "symbols"))):
            if waiting and (waiting[0] != conv or len(waiting[1]) >= PIECE):
                done.append(waiting)
                waiting = []
            if not waiting:
                waiting = [conv, "", turn, None, 0]
            waiting[1] += symbols
            if turn is not None:
                waiting[2] = turn if waiting[2] is None else waiting[2]
                waiting[4] += turn != waiting[3]
                waiting[3] = turn
        columns = zip(*done) if done else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _piece_types(batch))], names=names)
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(waiting, _piece_types(batch))], names=names)


def _piece_types(batch: pa.RecordBatch) -> list[pa.DataType]:
    turn = batch.schema.field("turn").type
    return [batch.schema.field("conv_id").type, pa.string(), turn, turn, pa.int64()]


def _illegal(roles: str) -> int:
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


_ROLE_OF = {_FIRST_SYMBOL + 4 * fault + role: f"{INITIALS}?"[role] for fault in range(4) for role in range(4)}
_FAULT_OF = {_FIRST_SYMBOL + 4 * fault + role: str(fault) for fault in range(4) for role in range(4)}


def _finished(conv: object, ways: Matrix, counts: Counter, first: int | None, last: int | None) -> tuple:
    cost, edits = min(way for (_, to), way in _product(ways, INSERTS).items() if to in (_START, _ASSISTANT))
    gaps = 0 if first is None else last - first + 1 - counts["numbers"]
    return conv, gaps, counts[str(BLANK)], counts[str(REPEATED)], counts[str(CUT)], counts["illegal"], cost, str(edits)


def _cheapest(batches: Iterator[pa.RecordBatch], grammar: Grammar) -> Iterator[pa.RecordBatch]:
    """Go through each conversation's pieces in order, with the cheapest edits so far for each state."""
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    begun, conv = False, None
    for batch in batches:
        types = [batch.schema.field("conv_id").type, *[pa.int64()] * 6, pa.string()]
        done = []
        for piece in batch.to_pylist():
            if not begun or piece["conv_id"] != conv:
                if begun:
                    done.append(_finished(conv, ways, counts, first, last))
                begun, conv, ways, counts, first, last, role = True, piece["conv_id"], {(_START, _START): (0, "")}, Counter(), None, None, ""
            for symbol in grammar.shorten(piece["symbols"]):
                ways = _product(ways, grammar.matrix(symbol))
            roles = role + piece["symbols"].translate(_ROLE_OF)
            counts += Counter(piece["symbols"].translate(_FAULT_OF))
            counts["illegal"] += _illegal(roles)
            counts["numbers"] += piece["numbers"] - (last is not None and last == piece["first"])
            role = roles[-1]
            first = piece["first"] if first is None else first
            last = last if piece["last"] is None else piece["last"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done) if done else [[]] * 8, types)], names=names)
    if begun:
        yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(_finished(conv, ways, counts, first, last), types)], names=names)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The faults of each conversation and its cheapest repair.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. Turns
    are taken in the order of ``turn``, missing numbers first, then by role.
    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``:
    ``gaps`` are missing turn numbers, ``illegal`` counts neighbours who can't
    follow one another, and ``audit`` has a letter for each edit in order: K keeps
    a turn, R gives it to the speaker whose turn it is, D deletes it and I inserts
    an empty one. Of equally cheap repairs the alphabetically first is chosen.

    A missing text is blank, a missing role that of nobody. Turns with a null id
    form a conversation. A repeated row is a repeated turn.
    """
    id_type, turn_type = (turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn"))
    order = ["conv_id", "turn", "role", "digest"]
    # By range, so that one very long conversation is dealt out to many tasks.
    rows = turn_symbols(turns).repartitionByRange(*order).sortWithinPartitions(*order)
    schema = f"conv_id {id_type}, symbols string, first {turn_type}, last {turn_type}, numbers bigint"
    pieces = cut_lineage(rows.mapInArrow(_pieces, schema).withColumn("place", F.monotonically_increasing_id()), "turn-symbols")
    grammar = learn_grammar(cut_lineage(pieces.groupBy("symbols").agg(F.count(F.lit(1)).alias("n")), "turn-sequences"))
    schema = f"conv_id {id_type}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
    return pieces.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(lambda batches: _cheapest(batches, grammar), schema)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out the edits; the row with a conversation's audit comes before its turns."""
    names = ["conv_id", "turn", "role", "text", "edit"]
    conv, audit, at, state = None, "", 0, _START
    out: list[tuple] = []

    def inserted() -> None:
        nonlocal at, state
        while audit[at : at + 1] == "I":
            state = _NEXT[state]
            out.append((conv, None, _NAMES[state], "", "I"))
            at += 1

    for batch in by_size(batches, "text"):
        types = [*(batch.schema.field(c).type for c in names[:2]), *[pa.string()] * 3]
        for row in batch.to_pylist():
            if row["audit"] is not None:
                inserted()
                conv, audit, at, state = row["conv_id"], row["audit"], 0, _START
                continue
            inserted()
            edit, role = audit[at], row["role"]
            at += 1
            if edit == "D":
                continue
            state = _NEXT[state] if edit == "R" else _kept(state, role[:1])
            out.append((conv, row["turn"], _NAMES[state] if edit == "R" else role, row["text"], edit))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, types)], names=names)
        out.clear()
    inserted()
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns after the repairs of ``plan_repairs``: ``conv_id, turn, role, text, edit``.

    Inserted turns have no number and no text. The turns of a conversation stand
    one after the other in one partition, in their order.
    """
    rows, order = _in_order(turns)
    rows = rows.withColumn("audit", F.lit(None).cast("string"))
    rows = repairs.select("conv_id", "audit").unionByName(rows, allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *order)
    id_type, turn_type = (turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn"))
    return rows.select("conv_id", "turn", "role", "text", "audit").mapInArrow(_edited, f"conv_id {id_type}, turn {turn_type}, role string, text string, edit string")


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest = None, None
    for batch in batches:
        done = []
        for key, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if digest is None or key != conv:
                if digest is not None:
                    done.append((conv, digest.hexdigest()))
                conv, digest = key, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        types = [batch.schema.field("conv_id").type, pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done) if done else [[]] * 2, types)], names=["conv_id", "sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([conv], types[0]), pa.array([digest.hexdigest()])], names=["conv_id", "sha256"])


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair, and a digest of the repaired ``role:text`` lines."""
    repairs = cut_lineage(plan_repairs(turns), "repairs")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    digests = repaired_turns(turns, repairs).select("conv_id", "role", "text").mapInArrow(_hashed, f"_conv {id_type}, sha256 string")
    return repairs.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").select(
        *repairs.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
