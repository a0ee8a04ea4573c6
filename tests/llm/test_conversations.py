"""Repair of made-up conversations against a plain search over single edits."""

import hashlib
import random

from loomkg.llm.conversations import plan_repairs, repair_report, repaired_turns

SCHEMA = "conv_id bigint, turn int, role string, text string"
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def repaired_by_search(rows):
    """Fault counts, cost, audit and turns, one turn after the other with all states of the order."""
    # Rows of one turn number are the same here, so the order of roles doesn't matter.
    rows = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0))
    faults, seen = [], set()
    for _, _, role, text in rows:
        said = (text or "").strip(" \t\n\x0b\f\r")
        again = (role, text) in seen
        seen.add((role, text))
        faults.append("blank" if not said else "duplicate" if again else "" if said[-1] in ".!?" else "truncated")

    def with_inserts(ways):
        for _ in range(2):
            for state, (cost, audit, out) in list(ways.items()):
                to = FOLLOWS[state]
                way = (cost + 3, audit + "I", [*out, (NAMES[to], "")])
                ways[to] = min(ways.get(to, way), way)
        return ways

    ways = with_inserts({"": (0, "", [])})
    for (_, _, role, text), fault in zip(rows, faults):
        found = {}

        def offer(state, cost, audit, out):
            found[state] = min(found.get(state, (cost, audit, out)), (cost, audit, out))

        for state, (cost, audit, out) in ways.items():
            offer(state, cost + 4, audit + "D", out)
            if fault in ("", "truncated"):
                more, to, own = 3 * (fault == "truncated"), FOLLOWS[state], (role or "")[:1]
                offer(to, cost + 3 + more, audit + "R", [*out, (NAMES[to], text)])
                if own == to or (own, state) == ("s", ""):
                    offer(own, cost + more, audit + "K", [*out, (role, text)])
        ways = with_inserts(found)
    cost, audit, out = min(ways[s] for s in ("", "a") if s in ways)
    numbers = [r[1] for r in rows if r[1] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    pairs = [(a[2] or "?")[0] + (b[2] or "?")[0] for a, b in zip(rows, rows[1:])]
    illegal = sum(p not in ("su", "ua", "au") for p in pairs)
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit), out


def made_up_conversations():
    draw = random.Random(7)
    rows = []
    for conv in range(200):
        turn = 0
        for _ in range(draw.choice([1, 2, 5, 9])):
            turn += draw.choice([1, 1, 1, 3])
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = draw.choice(["Yes.", "No!", f"Why {turn}?", f"It is {turn}", " \n", "", None])
            rows += [(conv, None if turn == 2 and conv % 9 == 0 else turn, role, text)] * draw.choice([1, 1, 1, 2])
    return rows


def grouped(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[0], []).append(row)
    return groups


def test_repairs_equal_a_plain_search(spark):
    rows = made_up_conversations()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    repairs = plan_repairs(turns)
    got = {r.conv_id: tuple(r)[1:] for r in repairs.collect()}
    lines = {}
    for r in repaired_turns(turns, repairs).collect():
        lines.setdefault(r.conv_id, []).append((r.role, r.text))
    digests = {r.conv_id: r.repaired_sha256 for r in repair_report(turns).collect()}
    assert len(got) == 200
    for conv, group in grouped(rows).items():
        want, out = repaired_by_search(group)
        assert got[conv] == want
        assert lines.get(conv, []) == out
        assert digests[conv] == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()


def test_a_conversation_longer_than_a_piece(spark):
    rows = [(None, i, ["user", "assistant", "tool"][i % 3 if i % 7 == 0 else i % 2], f"Number {i}.") for i in range(9000)]
    row = plan_repairs(spark.createDataFrame(rows, SCHEMA)).first()
    assert (row.conv_id, tuple(row)[1:]) == (None, repaired_by_search(rows)[0])


def test_empty_table_and_other_columns(spark):
    turns = spark.createDataFrame([(1, 1, "user", "Hi.", 5, "x"), (1, 2, "assistant", "Hi.", 5, "x")], SCHEMA + ", cost int, audit string")
    row = repair_report(turns).first()
    assert (row.cost, row.audit) == (0, "KK")
    assert repair_report(turns.limit(0)).collect() == []
